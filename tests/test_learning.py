"""Tests that evaluate the models against simple baselines on held-out entries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, count, explode, lit, mode, sequence, substr, when

from hourloom.entries.facts import get_current_facts
from hourloom.entries.lookups import link_people, person_lookup
from hourloom.learning.forecast import forecast_hours
from hourloom.learning.logistic import fit_logistic
from hourloom.learning.people import (
    _clue_pairs,
    _shared_clues,
    _find_pairs_sharing_two_keys,
    suggest_person_matches,
)
from hourloom.learning.work_patterns import HABIT_FEATURES, with_clusters
from hourloom.plans import models
from hourloom.plans.models import CUTOFF
from hourloom.session import create_summary_df
from hourloom.sources.landing import LandingZone
from tests.support import (
    make_entry,
    make_landed_df,
    collect_plan_metrics,
    rows_of,
    sample_data_path,
    settings,
    write_landing,
)

ALTERNATE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def landing(spark):
    return LandingZone(spark, sample_data_path("sf0.01"))


@pytest.fixture(scope="module")
def facts(landing):
    current = get_current_facts(landing.table("time_entries"), ["billable"])
    before_cutoff = (col("date") < CUTOFF).eqNullSafe(True).alias("early")
    label = col("billable").cast("double").alias("flag")
    return (
        current.select("entry_id", "user_id", "project_id", label, before_cutoff)
        .toPandas()
        .set_index("entry_id")
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_billable_model_beats_project_billable_rate_baseline(spark, landing, facts):
    scores = (
        models.predict_billable(spark, landing.folder)
        .toPandas()
        .set_index("entry_id")
        .probability
    )
    train = facts[facts.early & facts.flag.notna()]
    held_out = facts[~facts.early & facts.flag.notna()]
    baseline = held_out.project_id.map(train.groupby("project_id").flag.mean()).fillna(
        train.flag.mean()
    )
    assert sorted(scores.index) == sorted(facts.index.difference(train.index))
    assert (
        area_under_curve(scores[held_out.index], held_out.flag)
        > area_under_curve(baseline, held_out.flag) + 0.05
    )


def test_scored_entry_label_and_amount_do_not_leak_into_model(spark, tmp_path):
    train = [
        make_entry(f"k{n}", 1, "2024-05-01", billable=n < 10, taskName=str(n < 10))
        for n in range(20)
    ]
    scores = []
    for label in (True, False):
        scored = make_entry(
            "new",
            1,
            billable=label,
            billableAmount=100.0 * label,
            taskName="True",
            extract_no=2,
        )
        earlier_version = make_entry(
            "new", 1, "2024-05-01", billable=label, taskName="True"
        )
        folder = write_landing(
            tmp_path / str(label), time_entries=[*train, earlier_version, scored]
        )
        scores.append(
            rows_of(models.predict_billable(spark, folder), "probability", "predicted")
        )
    assert scores[0] == scores[1] and scores[0][0][1] is True


def test_project_suggestions_beat_most_frequent_project_baseline(spark, landing, facts):
    suggested = (
        models.suggest_project(spark, landing.folder).toPandas().set_index("entry_id")
    )
    train, held_out = (
        facts[(facts.early == early) & (facts.project_id != "")]
        for early in (True, False)
    )
    top_project_by_user = train.groupby("user_id").project_id.agg(
        lambda projects: projects.mode()[0]
    )
    baseline = held_out.user_id.map(top_project_by_user).fillna(
        train.project_id.mode()[0]
    )
    is_correct = suggested.suggested_project_id[held_out.index] == held_out.project_id
    assert is_correct.mean() > (baseline == held_out.project_id).mean()
    assert (
        area_under_curve(suggested.confidence[held_out.index], is_correct.astype(int))
        > 0.6
    )
    assert (
        suggested.suggested_project_id.isin(train.project_id).all()
        and suggested.confidence.between(0, 1).all()
    )


def test_forecast_beats_historical_mean_without_lookahead(spark, landing):
    forecast = models.forecast_project_hours(spark, landing.folder)
    weeks = forecast.toPandas()
    errors = {
        name: (weeks[name] - weeks.actual_hours).abs().sum()
        for name in ("forecast_hours", "baseline_hours")
    }
    assert (
        errors["forecast_hours"] < errors["baseline_hours"]
        and (weeks.forecast_hours >= 0).all()
    )

    history = landing.linked_entries().where(col("date") < CUTOFF)
    history_only_forecast = forecast_hours(
        history, landing.current("assignments"), CUTOFF, 4
    )
    assert rows_of(history_only_forecast.drop("actual_hours")) == rows_of(
        forecast.drop("actual_hours")
    )


def test_actual_and_baseline_hours_match_python_sums(spark, dirty_landing):
    linked = (
        LandingZone(spark, dirty_landing)
        .linked_entries()
        .dropna(subset=["plan_project_id", "date"])
    )
    entries = rows_of(linked, "plan_project_id", "date", "duration_seconds")

    def sum_hours(project, start, days):
        return (
            sum(
                seconds
                for project_id, day, seconds in entries
                if project_id == project and (day - start).days in days
            )
            / 3600
        )

    weeks = models.forecast_project_hours(spark, dirty_landing).collect()
    assert len(weeks) == 4 * len(
        {project for project, day, _ in entries if day < CUTOFF}
    )
    for week in weeks:
        assert week.actual_hours == sum_hours(
            week.project_id, week.week_start, range(7)
        )
        assert week.baseline_hours == pytest.approx(
            sum_hours(week.project_id, CUTOFF, range(-22 * 7, 0)) / 22
        )
        assert week.forecast_hours >= 0


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, landing
):
    users = models.cluster_work_patterns(spark, landing.folder).toPandas()
    points = users[list(HABIT_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [points[users.cluster_no == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.cluster_no).mean() >= 0.98
    assert distances[users.index, users.cluster_no].sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize(
    ("users", "distinct_points"), [(1, 1), (2, 2), (200, 1), (200, 3), (200, 4)]
)
def test_cluster_count_equals_distinct_point_count_up_to_k(
    spark, users, distinct_points
):
    rows = [
        (f"u{n}", float(min(n, distinct_points - 1)), 0.1, 0.0, 1.0)
        for n in range(users)
    ]
    features = create_summary_df(
        spark,
        rows,
        ", ".join(["user_id string", *(f"{name} double" for name in HABIT_FEATURES)]),
    )
    assert set(rows_of(with_clusters(features, 4), "cluster_no")) == {
        (n,) for n in range(distinct_points)
    }


def test_matching_recovers_masked_links_despite_typos_and_shared_account(landing):
    linked = landing.linked_entries()
    expected = dict(
        rows_of(
            linked.dropna(subset="plan_person_id")
            .groupBy("user_id")
            .agg(mode("plan_person_id", True))
        )
    )
    masked_users = sorted(filter(None, expected))[::3]
    is_masked = col("user_id").isin(masked_users)
    has_typo = col("user_id").isin(masked_users[::2])
    masked_df = linked.withColumns(
        {
            "plan_person_id": when(~is_masked, col("plan_person_id")),
            "user_name": substr("user_name", when(has_typo, 2).otherwise(1)),
        }
    )
    shared_account = linked.withColumn("user_id", lit("everyone"))
    masked_df = masked_df.union(shared_account)
    suggestions = suggest_person_matches(
        masked_df, landing.current("people"), landing.current("assignments"), 0.5
    )
    matches = dict(rows_of(suggestions, "user_id", "plan_person_id"))
    assert np.mean([matches[user] == expected[user] for user in masked_users]) >= 0.8


def test_matching_disambiguates_same_names_by_project_and_uses_all_user_names(spark):
    names = {
        n: ("Ann", "Lee") if n <= 3 else (f"First{chr(96 + n) * 3}", f"Last{n % 4}")
        for n in range(1, 25)
    }
    projects = {1: [10, 12], 2: [11, 12], 3: [10, 11]} | {
        n: [20 + n % 5, 30 + n % 7] for n in range(4, 25)
    }
    people = make_landed_df(
        spark,
        "people",
        [
            {"id": n, "firstName": first, "lastName": last}
            for n, (first, last) in names.items()
        ],
    )
    assignments = make_landed_df(
        spark,
        "assignments",
        [{"personId": n, "projectId": p} for n in projects for p in projects[n]],
    )
    rows = [
        (f"u{n}", " ".join(names[n]), project, n)
        for n in range(5, 25)
        for project in projects[n]
    ]
    rows += [
        ("ann", "lee, ÁNN", 10, None),
        ("ann", "Ann Lee", 11, None),
        ("either", "Ann Lee", None, None),
    ]
    rows += [
        ("renamed", name, project, None)
        for name in ("Admin", " ".join(names[4]))
        for project in projects[4]
    ]
    linked = create_summary_df(
        spark,
        rows,
        "user_id string, user_name string, plan_project_id bigint, plan_person_id bigint",
    )
    matches = rows_of(
        suggest_person_matches(linked, people, assignments, 0.5),
        "user_id",
        "plan_person_id",
    )
    assert matches == [("ann", 3), ("either", None), ("renamed", 4)]


def make_company_data(spark, names, projects, unlinked):
    """Build entry, people and assignment DataFrames. Each person with id >= 10 has a linked user."""
    people = make_landed_df(
        spark,
        "people",
        [
            {"id": n, "firstName": first, "lastName": last}
            for n, (first, last) in names.items()
        ],
    )
    assignments = make_landed_df(
        spark,
        "assignments",
        [{"personId": n, "projectId": p} for n in projects for p in projects[n]],
    )
    rows = [
        (f"u{n}", " ".join(names[n]), project, n)
        for n in names
        if n >= 10
        for project in projects[n]
    ]
    rows += [(*row, None) for row in unlinked]
    linked = create_summary_df(
        spark,
        rows,
        "user_id string, user_name string, plan_project_id bigint, plan_person_id bigint",
    )
    return linked, people, assignments


def test_best_match_is_found_when_its_id_is_neither_min_nor_max(spark):
    # The names are synthetic test data.
    names = {
        n: (first, "Lee")
        for n, first in enumerate(["Dan", "Adam", "Ann", "Amy", "Ian"], 1)
    }
    names |= {
        n: (f"{chr(87 + n) * 3}first", f"Last{chr(97 + n % 4) * 2}")
        for n in range(10, 30)
    }
    projects = {n: [7 if n < 10 else 20 + n % 5] for n in names}
    suggestions = suggest_person_matches(
        *make_company_data(spark, names, projects, [("an", "An Lee", 7)]), 0.0
    )
    assert rows_of(suggestions, "user_id", "plan_person_id") == [("an", 3)]


def test_blocking_matches_all_pairs_scoring_for_common_names_and_large_projects(
    spark, monkeypatch
):
    # The names are synthetic test data.
    first_names = ["Ann", "Ann", "Amy", "Dan", "Ian"]
    last_names = ["Lee", "Lee", "Kim"]
    names = {
        n: (first_names[n % 5], last_names[n % 3] if n % 7 else f"Rare{n}")
        for n in range(1, 220)
    }
    projects = {
        n: [1 + n % 2, 10 + n % 31, *([3] if n % 11 < 6 else [])] for n in names
    }
    unlinked = [
        (f"x{n}", " ".join(names[n])[n % 2 :], project)
        for n in range(100, 115)
        for project in projects[n]
    ]
    unlinked += [
        ("surname", "Lee", None),
        ("one project", None, 3),
        ("two", None, 1),
        ("two", None, 3),
    ]
    tables = make_company_data(spark, names, projects, unlinked)
    actual = suggest_person_matches(*tables, 0.0)

    def join_all_pairs(user_keys, person_keys):
        key_counts = person_keys.groupBy("kind", "clue").agg(count("*").alias("fits"))
        pairs = user_keys.join(key_counts, ["kind", "clue"]).join(
            person_keys, ["kind", "clue"]
        )
        return pairs.withColumn("people", lit(1))

    monkeypatch.setattr("hourloom.learning.people._shared_clues", join_all_pairs)
    columns = ("user_id", "plan_person_id", "evidence", "probability")
    actual, expected = rows_of(actual, *columns), rows_of(
        suggest_person_matches(*tables, 0.0), *columns
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=5e-3
    )


def test_candidate_count_scales_linearly_when_all_users_share_two_projects(spark):
    key_expr = "explode(array('all', 'hands', string(id))) AS clue"
    for size in (500, 2000):
        users = spark.range(size).selectExpr(
            "string(id) AS user_id", "'project' AS kind", key_expr, "0.3 AS share"
        )
        people = spark.range(size).selectExpr(
            "id AS person_id", "'project' AS kind", key_expr
        )
        candidates = (
            _shared_clues(users, people)
            .select("user_id", "person_id", "people")
            .distinct()
        )
        assert rows_of(candidates.groupBy("people").count()) == [
            (1, size),
            (size - 1, size),
        ]


def test_user_or_person_on_every_project_keeps_all_matches_without_quadratic_blowup(
    spark, monkeypatch
):
    def make_keys_df(projects_by_id, id_column):
        rows = [
            (entity_id, "project", str(project))
            for entity_id, projects in projects_by_id.items()
            for project in projects
        ]
        return create_summary_df(
            spark, rows, f"{id_column} bigint, kind string, clue string"
        )

    def spy_key_pairs(*args):
        pairs = _clue_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    users = {n: {0, n, n + 1} for n in range(1, 300)} | {-1: set(range(2000)), -2: {7}}
    groups = {n: {n % 2, n + 1, n + 2} for n in range(1, 300)} | {
        -1: set(range(1, 2000)),
        -2: {5, 9999},
    }
    pair_counts = []
    monkeypatch.setattr("hourloom.learning.people._clue_pairs", spy_key_pairs)
    actual = rows_of(
        _find_pairs_sharing_two_keys(
            make_keys_df(users, "user_id"), make_keys_df(groups, "first")
        ).distinct()
    )
    assert actual == sorted(
        (user, group)
        for user in users
        for group in groups
        if len(users[user] & groups[group]) > 1
    )
    assert pair_counts == [3 * 299, 3 * 299 + 1]


def test_partner_matching_with_masked_emails_has_high_recall_and_few_false_matches(
    spark, tmp_path
):
    # The smaller sample has too few users to split into training and held-out sets.
    landing = LandingZone(spark, sample_data_path("sf0.1"))
    entries = landing.table("partner_entries")
    linked = link_people(
        get_current_facts(entries), person_lookup(landing.newest("partner_people"))
    )
    expected = dict(
        rows_of(
            linked.dropna(subset="plan_person_id")
            .groupBy("user_id")
            .agg(mode("plan_person_id", True))
        )
    )
    masked_users = sorted(filter(None, expected))[::3]
    tables = {
        name: landing.table(name) for name in ("partner_people", "partner_assignments")
    }
    masked_email = when(~col("userId").isin(masked_users), col("userEmail"))
    tables["partner_entries"] = entries.withColumn("userEmail", masked_email)
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    matches = dict(
        rows_of(
            models.match_partner_people(spark, str(tmp_path)),
            "user_id",
            "plan_person_id",
        )
    )
    assert np.mean([matches[user] == expected[user] for user in masked_users]) >= 0.7
    assert (
        np.mean([matches[user] not in (None, expected[user]) for user in masked_users])
        <= 0.1
    )


def test_weighted_logistic_fit_matches_fit_on_repeated_rows(spark):
    rows = [([0.0], False, 9), ([0.0], True, 1), ([1.0], False, 2), ([1.0], True, 5)]
    weighted = create_summary_df(
        spark, rows, "point array<double>, label boolean, n int"
    )
    weighted = weighted.withColumn("features", array_to_vector("point"))
    repeated = weighted.withColumn("n", explode(sequence(lit(1), "n")))
    assert (
        fit_logistic(weighted, 0.5, times="n").first()
        == fit_logistic(repeated, 0.5).first()
    )


def test_logistic_fit_converges_to_optimum(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(400, 12))
        @ np.triu(np.ones((12, 12)))
        @ np.triu(np.ones((12, 12)))
        / 10
    )
    labels = points @ rng.normal(size=12) + rng.logistic(size=400) > 0
    train_df = create_summary_df(
        spark,
        zip(points.tolist(), labels.tolist(), strict=True),
        "point array<double>, label boolean",
    )
    intercept, weights = fit_logistic(
        train_df.withColumn("features", array_to_vector("point")), 0.01
    ).first()

    design = np.c_[points, np.ones(400)]
    penalty = np.diag([0.01] * 12 + [0])
    optimum = np.zeros(13)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ optimum))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + penalty
        optimum -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ optimum
        )

    def loss(coefs):
        return (
            np.logaddexp(0, design @ coefs) - labels * (design @ coefs)
        ).sum() + coefs @ penalty @ coefs / 2

    assert loss(np.array([*weights, intercept])) == pytest.approx(
        loss(optimum), rel=1e-3
    )


@pytest.mark.parametrize(
    "job",
    [
        models.predict_billable,
        models.suggest_project,
        models.forecast_project_hours,
        models.cluster_work_patterns,
        models.learned_person_matching,
    ],
)
def test_model_job_is_deterministic_across_partitionings_and_handles_empty_input(
    spark, empty_landing, job
):
    first_run = rows_of(job(spark, sample_data_path("sf0.001")))
    with settings(spark, ALTERNATE_SHUFFLE_CONF):
        assert rows_of(job(spark, sample_data_path("sf0.001"))) == first_run != []
    assert job(spark, empty_landing).isEmpty()


def test_candidate_shuffle_excludes_unshared_match_keys(spark):
    num_people, unique_keys_per_person = 40, 30
    key_rows = [
        (n, "name_part", key)
        for n in range(num_people)
        for key in ("kim", *(f"{n}.{k}" for k in range(unique_keys_per_person)))
    ]
    person_keys = create_summary_df(
        spark, key_rows, "person_id bigint, kind string, clue string"
    )
    user_keys = person_keys.withColumnRenamed("person_id", "user_id").withColumn(
        "share", lit(1)
    )
    expected = [
        (user, person, "kim", num_people, 1)
        for user in range(num_people)
        for person in range(num_people)
    ]
    expected += [(n, n, key, 1, 1) for n, _, key in key_rows if key != "kim"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shared_keys = _shared_clues(user_keys, person_keys)
        assert max(collect_plan_metrics(shared_keys, "shuffleRecordsWritten")) <= len(
            expected
        )
    assert rows_of(
        shared_keys, "user_id", "person_id", "clue", "fits", "people"
    ) == sorted(expected)

"""Jobs that train models on logged time. Those with a cutoff train on earlier entries and hold out the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hourloom.entries.facts import get_current_facts
from hourloom.entries.lookups import Lookups, person_lookup, project_lookup
from hourloom.learning.billable import score_billable, train_billable_model
from hourloom.learning.forecast import forecast_hours
from hourloom.learning.people import suggest_person_matches
from hourloom.learning.projects import learn_project_rules, suggest_projects
from hourloom.learning.work_patterns import compute_habit_features, with_clusters
from hourloom.sources.landing import LandingZone
from hourloom.storage import materialize_partitioned
from hourloom.warehouse import Warehouse

CUTOFF = date(2024, 6, 3)


def _train_test_split(
    facts_df: DataFrame, has_label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split facts into a training set of labelled rows dated before the cutoff and a test set of all other rows."""
    split_df = materialize_partitioned(
        facts_df.withColumn(
            "known", (has_label & (col("date") < cutoff)).eqNullSafe(True)
        ),
        "known",
    )
    return split_df.filter("known"), split_df.filter(~col("known"))


def predict_billable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the probability that each recent or unlabelled entry is billable, to suggest or audit its flag."""
    facts_df = get_current_facts(
        LandingZone(spark, data_dir).table("time_entries"), ["billable"]
    ).select(
        "entry_id",
        "billable",
        "is_billable",
        "date",
        "project_id",
        "client_id",
        "task_name",
        "tags",
        "description",
    )
    train_df, test_df = _train_test_split(facts_df, col("billable").isNotNull(), cutoff)
    warehouse = Warehouse(spark, out_dir)
    train_billable_model(train_df, warehouse)
    return score_billable(test_df, warehouse).select(
        "entry_id", "billable", "probability", "predicted"
    )


def suggest_project(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Suggest a project for each entry that is recent or has no project, based on historical entries."""
    input_cols = ["entry_id", "project_id", "date", "user_id", "description"]
    facts_df = LandingZone(spark, data_dir).current_entries().select(*input_cols)
    train_df, test_df = _train_test_split(facts_df, col("project_id") != "", cutoff)
    return suggest_projects(test_df, learn_project_rules(train_df))


def forecast_project_hours(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, weeks: int = 4
) -> DataFrame:
    """Forecast each project's hours for the coming weeks from its history and planned assignments."""
    landing = LandingZone(spark, data_dir)
    return forecast_hours(
        landing.daily_project_time(), landing.current("assignments"), cutoff, weeks
    )


def cluster_work_patterns(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster users by how they log time: long or short entries, weekend work and billable share."""
    return with_clusters(
        compute_habit_features(LandingZone(spark, data_dir).current_entries()), clusters
    )


def learned_person_matching(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Suggest a planner person for each tracker user with no email match, based on their name and projects."""
    landing = LandingZone(spark, data_dir)
    people_df = landing.current("people")
    assignments_df = landing.current("assignments")
    return suggest_person_matches(
        landing.linked_entries(), people_df, assignments_df, min_probability
    )


def match_partner_people(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Suggest a planner person for each unmatched partner firm user. Their names are free text and often not unique."""
    landing = LandingZone(spark, data_dir)
    projects_df = landing.newest("partner_assignments").selectExpr(
        "seq", "projectId AS id", "projectName AS name"
    )
    lookups = Lookups(
        person_lookup(landing.newest("partner_people")), project_lookup(projects_df)
    )
    linked_df = lookups.link(get_current_facts(landing.table("partner_entries")))
    people_df = landing.current("partner_people")
    assignments_df = landing.current("partner_assignments")
    return suggest_person_matches(linked_df, people_df, assignments_df, min_probability)

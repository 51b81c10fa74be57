"""Tests that compare sketch-based approximate reports with exact counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, pmod, xxhash64

from hourloom.entries.facts import flatten
from hourloom.entries.profile import profile
from hourloom.plans.reports import (
    approx_active_users,
    approx_duration_quantiles,
    approx_profile,
)
from hourloom.reports.estimates import active_users, duration_quantiles
from hourloom.sources.landing import LandingZone
from tests.support import rows_of, sample_data_path


@pytest.fixture(params=["sample", "dirty"])
def folder(request, dirty_landing):
    return dirty_landing if request.param == "dirty" else sample_data_path("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, folder):
    facts_df = flatten(LandingZone(spark, folder).table("time_entries"), ["extract_no"])
    exact = {
        row.extract_no: row for row in profile(facts_df, ["extract_no"]).collect()
    } | {None: profile(facts_df).first()}
    estimates = approx_profile(spark, folder).collect()
    assert {row.extract_no: row.entries for row in estimates} == {
        key: row.total_entries for key, row in exact.items()
    }
    for row in estimates:
        for metric in ("unique_users", "unique_projects", "unique_ids"):
            assert row[metric] == pytest.approx(exact[row.extract_no][metric], rel=0.05)


def test_estimates_are_zero_for_empty_input(spark, empty_landing):
    assert rows_of(approx_profile(spark, empty_landing)) == [(None, 0, 0, 0, 0)]


def assert_ranks_are_close(estimates_df, facts_df):
    durations = defaultdict(list)
    for seconds, project_id in rows_of(
        facts_df.filter("duration_seconds > 0"), "duration_seconds", "project_id"
    ):
        durations[project_id].append(seconds)
        durations[None].append(seconds)
    rows = estimates_df.collect()
    assert {row.project_id: row.entries for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for project_id, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(durations[project_id], value) + 1,
                bisect_right(durations[project_id], value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    assert_ranks_are_close(
        approx_duration_quantiles(spark, folder),
        LandingZone(spark, folder).current_entries(),
    )


def test_small_active_user_counts_are_exact(spark, folder):
    facts_df = (
        LandingZone(spark, folder)
        .current_entries()
        .filter("user_id != '' AND date IS NOT NULL")
    )
    activity_by_client = defaultdict(set)
    for client_id, day, user_id in rows_of(facts_df, "client_id", "date", "user_id"):
        activity_by_client[client_id].add((day, user_id))
    expected = {
        (client_id, day): len(
            {
                user_id
                for active_day, user_id in activity
                if 0 <= (day - active_day).days < 28
            }
        )
        for client_id, activity in activity_by_client.items()
        for day in {day for day, _ in activity}
    }
    assert {
        row[:2]: row.users_28d for row in approx_active_users(spark, folder).collect()
    } == expected


def test_estimates_are_within_tolerance_for_high_cardinality_groups(spark):
    facts_df = spark.range(120_000).select(
        lit("c").alias("client_id"),
        lit("p").alias("project_id"),
        col("id").cast("string").alias("user_id"),
        date_add(lit(date(2024, 1, 1)), (col("id") % 40).cast("int")).alias("date"),
        pmod(xxhash64("id"), lit(50_000)).alias("duration_seconds"),
    )
    user_counts = [
        count for _, count in rows_of(active_users(facts_df, 28), "date", "users_28d")
    ]
    assert user_counts == pytest.approx(
        [3000 * min(days, 28) for days in range(1, 41)], rel=0.05
    )
    assert_ranks_are_close(duration_quantiles(facts_df), facts_df)

"""Tests for the physical plan properties that keep jobs fast on a cluster."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array_contains, col, date_add, lit, when, xxhash64

from hourloom.entries.validation import with_rule_violations
from hourloom.operators.date_ranges import max_over_covering_ranges
from hourloom.operators.dedupe import keep_first, keep_latest
from hourloom.operators.joins import lookup_join, sparse_lookup_join
from hourloom.operators.merge import upsert_rows
from hourloom.plans.catalog import JOBS
from hourloom.sources import pages
from hourloom.storage import materialize
from tests.support import (
    make_entry,
    executed_plan,
    make_landed_df,
    collect_plan_metrics,
    rows_of,
    settings,
    write_landing,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def final_plan(df):
    return executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    return spark.range(20_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, hot_rows):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in final_plan(
            lookup_join(hot_rows, hot_rows.groupBy("key").count(), "key")
        )


def test_upsert_splits_skewed_target_partition(spark, hot_rows):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in final_plan(
            upsert_rows(hot_rows, keep_latest(hot_rows, "key"), "key")
        )


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    plan = final_plan(keep_first(hot_rows, ["key"], ["value"]))
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_deduplication_and_upsert_shuffle_each_side_once(spark, hot_rows):
    target = keep_latest(hot_rows, "key")
    batch = keep_latest(hot_rows.where("value > 0"), "key")
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            final_plan(upsert_rows(target, batch, "key", unique=True)).count(
                "Exchange hashpartitioning"
            )
            == 2
        )


def test_validation_shuffles_only_duplicate_entries(spark):
    entries = [
        make_entry(f"e{i % 1980}", 60, description="x" * 1000) for i in range(2000)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        validated_df = with_rule_violations(
            materialize(make_landed_df(spark, "time_entries", entries))
        )
        assert sum(collect_plan_metrics(validated_df, "shuffleRecordsWritten")) < 200
    assert validated_df.count() == 2000
    duplicates_df = validated_df.where(array_contains("broken_rules", "repeated_id"))
    assert rows_of(duplicates_df, "seq") == [(seq,) for seq in range(1981, 2001)]


@pytest.mark.parametrize("words", [1, 16, 4096])
def test_sparse_lookup_join_matches_left_join_for_any_bitmap_size(spark, words):
    df = spark.range(3000).selectExpr("id AS _word", "nullif(id % 1000, 7) AS key")
    full_lookup_df = spark.range(0, 1200, 7).selectExpr(
        "int(nullif(id, 14)) AS key", "id AS found"
    )
    for lookup_df in (full_lookup_df, full_lookup_df.limit(0)):
        expected = df.join(lookup_df, "key", "left").select("_word", "key", "found")
        assert rows_of(sparse_lookup_join(df, lookup_df, ["key"], words)) == rows_of(
            expected
        )


def test_report_bodies_are_read_and_parsed_once(spark, dirty_landing, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(pages, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans.append(final_plan(JOBS["scan_report_pages"](spark, dirty_landing)))
    assert (
        "".join(plans).count("parseJson(") == "".join(plans).count("body:string") == 1
    )


@pytest.mark.parametrize(
    ("job", "tables"), [("first_per_key", 1), ("latest_per_key", 5)]
)
def test_deduplication_jobs_scan_and_shuffle_each_table_once(
    spark, dirty_landing, job, tables
):
    plan = final_plan(JOBS[job](spark, dirty_landing))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == tables


def test_many_open_ended_ranges_for_one_person_avoid_join_explosion(spark):
    start_date = date(2000, 1, 1)
    ranges_df = spark.range(3000).select(
        (col("id") * 0).alias("person"),
        date_add(lit(start_date), col("id").cast("int")).alias("startDate"),
        when(col("id") % 3 == 0, lit(date.max))
        .otherwise(col("startDate"))
        .alias("endDate"),
        (col("id") % 1000).alias("value"),
    )
    dates_df = ranges_df.select("person", col("startDate").alias("date"))
    result_df = max_over_covering_ranges(ranges_df, dates_df, ["person"], "value")
    expected = [
        (start_date + timedelta(n), max(k % 1000 for k in [n, *range(0, n, 3)]))
        for n in range(3000)
    ]
    assert sorted((row.date, row.value) for row in result_df.collect()) == expected
    assert not re.search(
        r"hashpartitioning\(person#\d+L?, \d+\)", final_plan(result_df)
    )


def test_report_prunes_columns_and_pushes_down_extract_filter(spark, dirty_landing):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(JOBS["person_project_hours"](spark, dirty_landing))
    assert "timeInterval:struct<duration:bigint>" in plan and "description" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(extract_no", plan)


def test_date_filter_is_pushed_down_and_handles_timezone_offsets(spark, tmp_path):
    in_range_starts = ["2024-03-31T18:00:00-06:00", "2024-07-01T05:29:59.999999+05:30"]
    out_of_range_starts = ["2024-04-01T05:29:59+05:30", "2024-06-30T18:00:00-06:00"]
    entries = [
        {"timeInterval": {"start": start}}
        for start in in_range_starts + out_of_range_starts
    ]
    filtered_df = JOBS["filter_date_window"](
        spark, write_landing(tmp_path, time_entries=entries)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "GreaterThanOrEqual(timeInterval.start" in executed_plan(filtered_df)
    assert rows_of(filtered_df, "seq") == [(1,), (2,)]


@pytest.mark.parametrize(
    "job",
    [
        name
        for name, job in JOBS.items()
        if job.__module__.endswith(("reports", "audits"))
    ],
)
def test_reports_and_audits_avoid_python_udfs_and_nested_loop_joins(
    spark, empty_landing, job
):
    plan = (
        JOBS[job](spark, empty_landing)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )

"""Tests for merges into partitioned tables: stored results and avoidance of unnecessary reads and writes."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from hourloom.layouts import KeyRanges, Months
from hourloom.operators.merge import Precedence
from hourloom.session import create_summary_df
from hourloom.sync import merging
from hourloom.sync.history import sync_entry_history
from hourloom.sync.merging import PartitionChanges, prepare_merge
from hourloom.sync.tables import copy_table, upsert_table
from hourloom.sync.time_entries import ENTRY_LAYOUT, prepare_entries, sync_entries
from hourloom.warehouse import Warehouse
from tests.support import (
    data_files,
    make_entry,
    executed_plan,
    make_landed_df,
    make_lookups,
    rows_of,
    settings,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
FULL_YEAR_ENTRIES = [
    make_entry(f"e{number}", 1, f"2023-{number % 12 + 1:02d}-05")
    for number in range(600)
]


def partition_values(files):
    return sorted({re.search("=([^/]*)/", file)[1] for file in files})


@pytest.fixture
def sync(spark, warehouse):
    lookups = make_lookups(spark, {}, {})
    return lambda *entries, run=sync_entries: run(
        warehouse, "t", make_landed_df(spark, "time_entries", entries), lookups
    )


def test_sync_rewrites_only_changed_partitions_and_counts_moved_entry_once(
    spark, warehouse, sync
):
    sync(*FULL_YEAR_ENTRIES)
    before = data_files(warehouse, "t")
    merge = sync(
        make_entry("e0", 9, "2023-07-01"),
        make_entry("e1", 2, "2023-02-05"),
        *FULL_YEAR_ENTRIES[2:],
    ).merge
    after = data_files(warehouse, "t")

    assert (
        partition_values(before - after)
        == partition_values(after - before)
        == ["2023-01", "2023-02", "2023-07"]
    )
    assert merge.changes["2023-01"] == PartitionChanges(
        moved_out=1, unchanged=49, rows=49
    )
    assert merge.changes["2023-02"] == PartitionChanges(edited=1, unchanged=49, rows=50)
    assert (merge.rows_written, warehouse.count("t")) == (150, 600)
    assert rows_of(
        warehouse.read("t").filter("entry_id = 'e0'"), "date", "duration_seconds"
    ) == [(date(2023, 7, 1), 9)]
    assert (
        sync(*FULL_YEAR_ENTRIES[2:]).merge.rows_written == 0
        and data_files(warehouse, "t") == after
    )

    july = spark.sql(
        f"SELECT * FROM {warehouse.name('t')} WHERE entry_month = '2023-07'"
    )
    assert partition_values(july.inputFiles()) == ["2023-07"]


@pytest.mark.parametrize("lasting", [True, False])
def test_row_comparison_is_deferred_to_write_for_partition_with_new_entry(
    spark, tmp_path, monkeypatch, lasting
):
    warehouse = Warehouse(spark, str(tmp_path) if lasting else None)
    lookups = make_lookups(spark, {}, {})
    original_count_changes = merging._count_changes
    compared_columns = set()

    def spy_count_changes(merged, layout):
        compared_columns.update(merged.columns)
        return original_count_changes(merged, layout)

    monkeypatch.setattr(merging, "_count_changes", spy_count_changes)
    february = [
        *(make_entry(entry_id, 2, "2023-02-05") for entry_id in ("new", "e0", "e1")),
        *FULL_YEAR_ENTRIES[13::12],
    ]
    for batch in (FULL_YEAR_ENTRIES, february):
        merge = sync_entries(
            warehouse, "t", make_landed_df(spark, "time_entries", batch), lookups
        ).merge

    assert "duration_seconds" not in compared_columns
    assert merge.changes == {
        "2023-01": PartitionChanges(moved_out=1, rows=49),
        "2023-02": PartitionChanges(
            inserted=1, edited=1, moved_in=1, unchanged=49, rows=52
        ),
    }
    assert warehouse.read("t").columns == merge.schema.names


def test_batch_is_shuffled_once_unless_hot_key_needs_deduplication(
    spark, warehouse, sync, monkeypatch
):
    sync(*FULL_YEAR_ENTRIES[::12])
    warehouse.replace("t", warehouse.read("t"), Months("entry_id", buckets=2))
    batch = [make_entry("e0", seconds, "2023-01-05") for seconds in range(2, 12)]
    for max_rows_per_key, expected_shuffles in ((10, 1), (9, 2)):
        monkeypatch.setattr(merging, "_MOST_COPIES", max_rows_per_key, raising=False)
        merged = sync(*batch, run=prepare_entries).merge.rows
        plan = executed_plan(merged).partition("== Initial Plan ==")[0]
        assert plan.count("Exchange") == expected_shuffles
        assert rows_of(
            merged.filter("duration_seconds > 1"), "entry_id", "duration_seconds"
        ) == [("e0", 2)]


def test_table_with_duplicates_is_written_from_merge_buckets_without_reshuffle(
    spark, warehouse, monkeypatch
):
    day = date(2024, 1, 9)
    schema = "entry_id string, date date, updatedAt int"
    stored = [("a", day, 1), ("a", day, 2), ("b", day, 5), (None, day, 1)]
    warehouse.replace("t", create_summary_df(spark, stored, schema))
    monkeypatch.setattr(
        Months,
        "arranged",
        lambda *_: pytest.fail("the merged rows were shuffled again"),
    )
    batch = create_summary_df(spark, [("b", day, 3), ("c", day, 4)], schema)
    prepare_merge(
        warehouse, "t", batch, ENTRY_LAYOUT, distinct=True, batch_rows=50_000
    ).commit()

    assert warehouse.layout("t").buckets == 4
    prepare_merge(warehouse, "t", batch, ENTRY_LAYOUT).commit()
    assert rows_of(warehouse.read("t"), "entry_id", "updatedAt") == [
        ("a", 2),
        ("b", 3),
        ("c", 4),
    ]


def test_matched_target_rows_are_found_without_shuffling_table(spark, warehouse):
    upsert_table(warehouse, "t", spark.range(40_000).select(lit(0).alias("v"), "id"))
    keys = spark.range(39_998, 40_002)
    with settings(spark, NO_BROADCAST_CONF):
        matched = prepare_merge(
            warehouse, "t", keys.withColumn("new", lit(1)), KeyRanges("id")
        ).stored_rows_of(keys)
        assert "Exchange" not in executed_plan(matched).partition("FileScan")[0]
    assert rows_of(matched) == [(0, 39_998, None), (0, 39_999, None)]


def test_partition_is_cleared_when_its_last_entry_moves_out(spark, warehouse):
    entries = [
        make_entry("a", 5, "2024-01-09"),
        make_entry("b", 7, "unreadable"),
        make_entry("a", 6, "2024-02-09", extract_no=2),
    ]
    raw = make_landed_df(spark, "time_entries", entries)
    lookups = make_lookups(spark, {}, {})
    assert rows_of(sync_entry_history(warehouse, "t", raw, lookups)) == [
        (1, "2024-01", 1, 0, 0, 0, True, 1, 5, 0),
        (1, "unknown", 1, 0, 0, 0, True, 1, 7, 0),
        (2, "2024-01", 0, 0, 0, 1, True, 0, 0, 0),
        (2, "2024-02", 0, 0, 1, 0, True, 1, 6, 0),
        (2, "unknown", 0, 0, 0, 0, False, 1, 7, 0),
    ]
    files = data_files(warehouse, "t")
    assert partition_values(files) == ["2024-02", "unknown"]
    assert (
        rows_of(
            sync_entry_history(warehouse, "t", raw, lookups), "extract_no", "rewritten"
        )
        == [(2, False)] * 2
    )
    assert data_files(warehouse, "t") == files


def test_failed_batch_write_leaves_existing_files_intact(spark, warehouse):
    warehouse.replace(
        "t", spark.range(40).withColumn("v", lit("old")), KeyRanges("id", 2, 4, 10)
    )
    files = data_files(warehouse, "t")
    failing_expr = when(col("id") < 39, "new").otherwise(raise_error("boom"))
    with pytest.raises(Exception, match="boom"):
        warehouse.overwrite_partitions(
            "t", spark.table(warehouse.name("t")).withColumn("v", failing_expr)
        )
    with pytest.raises(Exception, match="boom"):
        upsert_table(
            warehouse,
            "t",
            spark.range(40).withColumns({"v": failing_expr, "added": lit(1)}),
        )
    assert data_files(warehouse, "t") == files
    assert rows_of(warehouse.read("t")) == [(number, "old") for number in range(40)]


def test_rerun_repairs_interrupted_cross_partition_move(warehouse, sync):
    sync(make_entry("a", 1, "2024-01-09"))
    moved = make_entry("a", 2, "2024-02-09")
    warehouse.overwrite_partitions("t", sync(moved, run=prepare_entries).merge.rows)
    assert warehouse.count("t") == 2
    sync(moved)
    assert rows_of(warehouse.read("t"), "date", "duration_seconds") == [
        (date(2024, 2, 9), 2)
    ]


def test_upsert_of_adjacent_ids_rewrites_one_partition_without_shuffling_target(
    spark, warehouse
):
    upsert_table(warehouse, "t", spark.range(400_000).withColumn("v", lit(0)))
    before = data_files(warehouse, "t")
    batch = spark.range(100_000, 100_200).withColumn("v", lit(1))
    with settings(spark, NO_BROADCAST_CONF):
        merge = prepare_merge(warehouse, "t", batch, KeyRanges("id"))
        plan = executed_plan(merge.rows).partition("== Initial Plan ==")[0]
        merge.commit()

    stored_side, _, batch_side = plan.partition("FileScan")
    assert (
        "Exchange" not in stored_side
        and batch_side.count("Exchange") == 1
        and "Bucketed: true" in batch_side
    )
    assert (
        merge.rows_written == 16_384
        and len(partition_values(before - data_files(warehouse, "t"))) == 1
    )
    assert rows_of(warehouse.read("t").groupBy("v").count()) == [(0, 399_800), (1, 200)]


def test_table_is_repartitioned_when_it_outgrows_its_layout(spark, warehouse):
    upsert_table(warehouse, "t", spark.range(10))
    assert upsert_table(warehouse, "t", spark.range(5000)).draft is None
    upsert_table(warehouse, "t", spark.range(100_000))
    assert (warehouse.layout("t"), warehouse.count("t")) == (
        KeyRanges("id", buckets=4, ranges=8),
        100_000,
    )


@pytest.mark.parametrize("rows", [600_000, 6_000_000, 36_000_000, 1_000_000_000])
@pytest.mark.parametrize(
    ("kind", "most"), [(ENTRY_LAYOUT, 250_000), (KeyRanges("id"), 1_000_000)]
)
def test_rows_per_merge_task_stay_bounded_as_table_grows(kind, most, rows):
    layout = kind.sized_for(rows)
    assert not layout.is_outgrown_by(2 * rows)
    assert layout.is_outgrown_by(most * layout.buckets + 1)


def test_oversized_batch_is_not_joined_in_existing_buckets(
    spark, warehouse, monkeypatch
):
    entries = spark.range(600_000).selectExpr(
        "string(id) AS entry_id", "DATE '2024-01-09' AS date"
    )
    warehouse.replace("t", entries.limit(10), Months("entry_id", buckets=2))
    original_draft = warehouse.draft
    rows_per_task = []

    def spy_draft(table, rows, layout):
        rows_per_task.extend(
            count for _, count in rows.groupBy(spark_partition_id()).count().collect()
        )
        return original_draft(table, rows, layout)

    monkeypatch.setattr(warehouse, "draft", spy_draft)
    prepare_merge(warehouse, "t", entries, ENTRY_LAYOUT).commit()
    assert max(rows_per_task) < 125_000
    assert sum(rows_per_task) == warehouse.read("t").distinct().count() == 600_000


def test_stale_row_is_not_inserted_when_newer_version_is_in_unchanged_partition(
    spark, warehouse
):
    version_precedence = Precedence(
        ["version"], lambda incoming, stored: incoming["version"] > stored["version"]
    )
    january = date(2024, 1, 9)
    february = date(2024, 2, 9)

    def merge(*rows):
        batch = create_summary_df(
            spark, rows, "entry_id string, date date, version int"
        )
        prepare_merge(
            warehouse, "t", batch, ENTRY_LAYOUT, precedence=version_precedence
        ).commit()
        return data_files(warehouse, "t")

    before = merge(("moved", february, 2))
    after = merge(("moved", january, 1), ("new", january, 1))
    assert rows_of(warehouse.read("t")) == [("moved", february, 2), ("new", january, 1)]
    assert before < after


def test_table_with_hot_key_is_unbucketed_to_allow_skew_join(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merging, "ROWS_PER_BUCKET", 1000)
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS id", "xxhash64(id) AS filler"
    )
    copy_table(warehouse, "t", skewed_df, KeyRanges("id"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        warehouse.replace("t", skewed_df)
        merge = prepare_merge(
            warehouse, "t", spark.range(2).withColumn("v", lit(1)), KeyRanges("id")
        )
        assert "skew=true" in executed_plan(merge.rows)
    merge.commit()
    assert rows_of(warehouse.read("t").groupBy("v").count()) == [
        (None, 1999),
        (1, 18_002),
    ]


key_strategy = st.integers(-4, 9)
values = st.none() | st.integers(0, 1)


@examples(max_examples=8)
@given(
    st.lists(st.tuples(st.none() | key_strategy, values, values), min_size=6),
    st.dictionaries(key_strategy, values),
    st.booleans(),
)
def test_partitioned_merge_matches_row_by_row_merge(
    spark, warehouse, target, batch, use_string_key
):
    def make_df(rows, columns):
        df = create_summary_df(spark, rows, f"`my.key` bigint, {columns}")
        return (
            df.withColumn("my.key", col("`my.key`").cast("string"))
            if use_string_key
            else df
        )

    warehouse.replace(
        "t",
        make_df(target, "v int, old int"),
        KeyRanges("my.key", buckets=2, ranges=3, width=2),
    )
    upsert_table(
        warehouse,
        "t",
        make_df(list(batch.items()), "v int").withColumn("new", col("v")),
        "my.key",
    )

    expected = [
        (k, batch[k], old, batch[k]) if k in batch else (k, v, old, None)
        for k, v, old in target
    ]
    expected += [
        (k, v, None, v) for k, v in batch.items() if k not in {row[0] for row in target}
    ]
    stored = warehouse.read("t").withColumn("my.key", col("`my.key`").cast("bigint"))
    assert Counter(rows_of(stored)) == Counter(expected)

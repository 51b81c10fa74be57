"""Tests for merges that crash during a partition overwrite. No subsequent operation may lose stored rows."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from hourloom.layouts import KeyRanges
from hourloom.sources.pages import PAGE_TABLES
from hourloom.sync.manifest import sync_manifest
from hourloom.sync.merging import prepare_merge, prepare_replacement
from hourloom.sync.tables import evolve_table, upsert_table
from hourloom.sync.time_entries import prepare_entries, sync_entries
from hourloom.warehouse import Warehouse
from tests.support import (
    reopen_with_empty_catalog,
    data_files,
    make_entry,
    make_landed_df,
    make_lookups,
    rows_of,
)

TWO_KEY_RANGE_LAYOUT = KeyRanges("id", buckets=1, ranges=3, width=2)
MERGED_ROWS = [(0, "old"), (1, "new"), (2, "new"), (3, "old"), (4, "old"), (5, "old")]


def make_range_df(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).withColumn("v", lit(value))


def read_catalog_rows(warehouse, *columns):
    return rows_of(warehouse.spark.table(warehouse.name("t")), *columns)


def recovery_files(warehouse):
    return list(Path(warehouse.root).glob("_merges/*/*.parquet"))


def crash_in_swap(commit, partition):
    """Run `commit`, simulating a crash after the old partition is deleted but before it is replaced."""

    def delete_partition_and_fail(warehouse, table_name, *_):
        (partition_dir,) = Path(warehouse.root).glob(f"*/{table_name}/*={partition}")
        shutil.rmtree(partition_dir)
        raise RuntimeError("crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="crash"
    ):
        patch.setattr(Warehouse, "overwrite_partitions", delete_partition_and_fail)
        commit()


@pytest.fixture
def crashed(spark, warehouse):
    warehouse.replace("t", make_range_df(spark, 0, 6, "old"), TWO_KEY_RANGE_LAYOUT)
    merge = prepare_merge(
        warehouse, "t", make_range_df(spark, 1, 3, "new"), TWO_KEY_RANGE_LAYOUT
    )
    crash_in_swap(lambda: merge.commit(pull=2), partition=0)
    return warehouse


def test_read_after_crash_returns_merged_rows_without_writing(crashed):
    for reader in (crashed, reopen_with_empty_catalog(crashed)):
        files_before = set(Path(reader.root).rglob("*.parquet"))
        assert (rows_of(reader.read("t")), reader.notes("t")) == (
            MERGED_ROWS,
            {"pull": 2},
        )
        assert set(Path(reader.root).rglob("*.parquet")) == files_before


def test_next_merge_recovers_partitions_it_does_not_modify(spark, crashed):
    reopened = reopen_with_empty_catalog(crashed)
    evolve_table(reopened, "t", reopened.read("t").withColumn("added", lit(1)).schema)
    upsert_table(reopened, "t", make_range_df(spark, 5, 6, "last"))
    assert read_catalog_rows(reopened, "id", "v") == [*MERGED_ROWS[:5], (5, "last")]

    prepare_replacement(
        crashed,
        "t",
        spark.range(5, 6),
        make_range_df(spark, 0, 0, ""),
        TWO_KEY_RANGE_LAYOUT,
    ).commit()
    assert read_catalog_rows(crashed, "id", "v") == MERGED_ROWS[:5]


def test_next_sync_completes_merge_even_with_empty_extract(spark, crashed):
    manifest_df = make_landed_df(
        spark,
        "sync_manifest",
        [{"table_name": "t", "run_order": 1, "endpoint": "things"}],
    )
    reopened = reopen_with_empty_catalog(crashed)
    sync_manifest(
        manifest_df,
        *[make_landed_df(spark, name, []) for name in PAGE_TABLES],
        reopened,
    ).raise_for_error()
    assert read_catalog_rows(reopened, "id", "v") == MERGED_ROWS


def test_rewrite_keeps_recovery_rows_and_truncate_discards_them(crashed):
    reopened = reopen_with_empty_catalog(crashed)
    reopened.replace("t", reopened.read("t").filter("id != 1"))
    assert (
        read_catalog_rows(reopened, "id", "v")
        == rows_of(reopened.read("t"))
        == [MERGED_ROWS[0], *MERGED_ROWS[2:]]
    )

    crashed.truncate("t")
    assert read_catalog_rows(crashed) == rows_of(crashed.read("t")) == []


def test_recovery_keeps_entry_missing_from_extract_without_duplicating_moved_entry(
    spark, warehouse
):
    lookups = make_lookups(spark, {}, {})
    first_extract_df = make_landed_df(
        spark,
        "time_entries",
        [make_entry("moved", 1, "2024-01-09"), make_entry("unlisted", 2, "2024-02-09")],
    )
    second_extract_df = make_landed_df(
        spark, "time_entries", [make_entry("moved", 3, "2024-02-10", extract_no=2)]
    )
    sync_entries(warehouse, "t", first_extract_df, lookups)
    crash_in_swap(
        prepare_entries(warehouse, "t", second_extract_df, lookups).commit,
        partition="2024-02",
    )

    reopened = reopen_with_empty_catalog(warehouse)
    assert (
        sync_entries(reopened, "t", second_extract_df, lookups).merge.rows_written == 0
    )
    assert read_catalog_rows(reopened, "entry_id", "date") == [
        ("moved", date(2024, 2, 10)),
        ("unlisted", date(2024, 2, 9)),
    ]


def test_failed_write_leaves_table_unchanged_and_merge_leaves_no_recovery_files(
    spark, warehouse
):
    warehouse.replace("t", make_range_df(spark, 0, 2, "old"), TWO_KEY_RANGE_LAYOUT)
    files_before = data_files(warehouse, "t")
    failing_df = spark.table(warehouse.name("t")).withColumn(
        "added", raise_error("boom").cast("int")
    )
    with pytest.raises(Exception, match="boom"):
        warehouse.merge_partitions("t", failing_df, {0: 2}, pull=2)
    assert (
        data_files(warehouse, "t"),
        warehouse.read("t").columns,
        warehouse.notes("t"),
    ) == (files_before, ["id", "v"], {})

    upsert_table(warehouse, "t", make_range_df(spark, 1, 2, "new"))
    assert (read_catalog_rows(warehouse, "id", "v"), recovery_files(warehouse)) == (
        MERGED_ROWS[:2],
        [],
    )

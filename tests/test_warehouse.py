from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from hourloom.audits.deployment import inspect_tables
from hourloom.layouts import ByColumn, KeyRanges
from hourloom.operators.schema import TypeChangeError
from hourloom.session import create_summary_df
from hourloom.storage import FileSystem, scratch_folder
from hourloom.sync.merging import prepare_replacement
from hourloom.sync.tables import (
    evolve_table,
    remove_duplicates,
    drop_retired_tables,
    upsert_table,
)
from hourloom.warehouse import Warehouse
from tests.support import reopen_with_empty_catalog, data_files, rows_of

TWO_KEY_RANGE_LAYOUT = KeyRanges("id", buckets=2, ranges=4, width=2)


def list_parquet_files(warehouse):
    return set(Path(warehouse.root).rglob("*.parquet"))


@contextmanager
def dying_in_write(monkeypatch, number):
    """Simulate a crash on call `number` (1-based) to `FileSystem.overwrite_text`, leaving the file half written."""
    call_counter = count(1)
    original_write = FileSystem.overwrite_text

    def crashing_write(fs, path, text):
        should_crash = next(call_counter) == number
        original_write(fs, path, text[: len(text) // 2] if should_crash else text)
        if should_crash:
            raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(FileSystem, "overwrite_text", crashing_write)
        yield


def test_sql_query_by_table_name_reflects_latest_writes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, database="firm")
    query = "SELECT count(*), sum(id) FROM firm.t"
    warehouse.replace("t", spark.range(2))
    warehouse.replace(
        "t", warehouse.read("t").withColumn("id", col("id") + 10), TWO_KEY_RANGE_LAYOUT
    )
    assert rows_of(spark.sql(query)) == [(2, 21)]
    upsert_table(Warehouse(spark, tmp_path), "t", spark.range(3))
    assert (
        rows_of(spark.sql(query)) == rows_of(spark.newSession().sql(query)) == [(5, 24)]
    )
    assert warehouse.counts(["t", "other"]) == {"t": 5, "other": None}
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, tmp_path / "elsewhere", database="firm")


def test_failed_or_unpublished_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        warehouse.replace("t", failing_df)
    files_before = list_parquet_files(warehouse)
    draft = warehouse.draft("t", spark.range(5))
    assert rows_of(Warehouse(spark, warehouse.root).read("t")) == [(0,)]
    warehouse.discard(draft)
    assert list_parquet_files(warehouse) <= files_before


def test_reopened_warehouse_restores_tables_views_and_metadata_and_merges_in_place(
    spark, warehouse
):
    warehouse.replace("t", spark.range(6), TWO_KEY_RANGE_LAYOUT)
    warehouse.note("t", last_extract=3)
    evolve_table(warehouse, "t", StructType().add("${system:user.name} a.b", "string"))
    warehouse.create_view("large", "t", "SELECT id FROM {source} WHERE id > 3")

    reopened = reopen_with_empty_catalog(warehouse)
    files_before = data_files(reopened, "t")
    upsert_table(reopened, "t", spark.range(7, 8))
    assert files_before < data_files(reopened, "t")
    prepare_replacement(
        reopened, "t", spark.range(2), reopened.read("t").limit(0), TWO_KEY_RANGE_LAYOUT
    ).commit()

    reopened_again = reopen_with_empty_catalog(reopened)
    assert rows_of(reopened_again.read("t"), "id") == [(2,), (3,), (4,), (5,), (7,)]
    assert (reopened_again.read("t").columns, reopened_again.notes("t")) == (
        ["id", "${system:user.name} a.b"],
        {"last_extract": 3},
    )
    assert rows_of(reopened_again.read("large")) == [(4,), (5,), (7,)]


@pytest.mark.parametrize(
    ("statement", "rows"), [("DROP TABLE", 1), ("ALTER TABLE", 3), ("REPAIR TABLE", 3)]
)
def test_interrupted_publish_leaves_old_or_new_table(
    spark, warehouse, monkeypatch, statement, rows
):
    def crashing_sql(query, *args, original_sql=spark.sql):
        if query.startswith(statement):
            raise RuntimeError("crash")
        return original_sql(query, *args)

    warehouse.replace("t", spark.range(1))
    draft = warehouse.draft("t", spark.range(3), TWO_KEY_RANGE_LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(spark, "sql", crashing_sql)
        warehouse.publish(draft)
    assert reopen_with_empty_catalog(warehouse).count("t") == 3
    warehouse.discard(draft)
    assert warehouse.count("t") == rows


def test_interrupted_metadata_write_leaves_old_or_new_definition(
    spark, warehouse, monkeypatch
):
    warehouse.publish(warehouse.draft("t", spark.range(3)), pull=0)
    for pull, (write_number, expected_pull) in enumerate(
        [(1, 0), (2, 2), (1, 2), (2, 4), (1, 4)], 1
    ):
        with dying_in_write(monkeypatch, write_number):
            warehouse.note("t", pull=pull)
        assert warehouse.notes("t") == {"pull": expected_pull}

    warehouse.note("t", pull=9)
    # Corrupt the file without updating its checksum.
    Path(warehouse.root, "_tables", "t.json").write_text('{"ho')
    reopened = reopen_with_empty_catalog(warehouse)
    assert (reopened.tables(), reopened.count("t"), reopened.notes("t")) == (
        ["t"],
        3,
        {"pull": 9},
    )


def test_write_text_creates_file_atomically(spark, tmp_path, monkeypatch):
    fs = FileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/notice"
    with dying_in_write(monkeypatch, 1):
        fs.write_text(path, "first")
    assert fs.children(str(tmp_path)) == []
    fs.write_text(path, "second")
    with pytest.raises(FileExistsError):
        fs.write_text(path, "third")
    assert (fs.children(str(tmp_path)), fs.read_text(path)) == (["notice"], "second")


def test_applications_with_separate_catalogs_can_alternate_writes(
    spark, warehouse, tmp_path
):
    warehouse.replace("t", spark.range(2), TWO_KEY_RANGE_LAYOUT)
    # A symlink to the same directory maps to a different database, which simulates a second application.
    (tmp_path / "link").symlink_to(warehouse.root)
    other_warehouse = Warehouse(spark, tmp_path / "link")
    upsert_table(other_warehouse, "t", spark.range(1, 3).withColumn("v", lit(1)))
    upsert_table(warehouse, "t", spark.range(3, 4))
    assert (
        rows_of(other_warehouse.read("t"))
        == rows_of(warehouse.read("t"))
        == [(0, None), (1, 1), (2, 1), (3, None)]
    )
    other_warehouse.replace("t", spark.range(7))
    assert warehouse.count("t") == 7
    warehouse.drop("t")
    assert not other_warehouse.exists("t")


def test_special_table_names_do_not_collide_or_escape_warehouse_root(spark, warehouse):
    names = [
        "..",
        "../up",
        "a b/c*{d}",
        "_hidden",
        "Case",
        "case",
        "1e3",
        "x; DROP TABLE y",
    ]
    for row_count, name in enumerate(names):
        warehouse.replace(name, spark.range(row_count, numPartitions=1))
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.counts(reopened.tables()) == {
        name: row_count for row_count, name in enumerate(names)
    }
    assert [path.name for path in Path(warehouse.root).parent.iterdir()] == [
        "warehouse"
    ]


def test_drop_retired_tables_removes_table_and_staging_with_data_and_metadata(
    spark, warehouse
):
    warehouse.replace("kept", spark.range(1))
    files_before = list_parquet_files(warehouse)
    for name in ("old", "_stg__old"):
        warehouse.publish(warehouse.draft(name, spark.range(1)), last_extract=1)
    assert drop_retired_tables(warehouse, ["old", "never_there"]) == [
        "old",
        "_stg__old",
    ]
    assert (
        not spark.catalog.tableExists(warehouse.name("old"))
        and list_parquet_files(warehouse) == files_before
    )
    assert (
        warehouse.tables() == reopen_with_empty_catalog(warehouse).tables() == ["kept"]
    )
    warehouse.replace("old", spark.range(1))
    assert warehouse.notes("old") == {}


def test_truncate_deletes_data_files_and_preserves_schema_and_layout(spark, warehouse):
    warehouse.replace("t", spark.range(5), TWO_KEY_RANGE_LAYOUT)
    warehouse.truncate("t")
    assert (
        list_parquet_files(warehouse),
        warehouse.read("t").columns,
        warehouse.layout("t"),
    ) == (set(), ["id"], TWO_KEY_RANGE_LAYOUT)
    upsert_table(warehouse, "t", spark.range(2))
    assert warehouse.count("t") == 2


def test_inherited_tables_are_read_in_place_without_modifying_source_files(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "old"))
    source_df = spark.read.parquet(str(tmp_path / "old"))
    warehouse = Warehouse(spark, None, dict.fromkeys("abc", source_df))
    assert warehouse.count("a") == 3
    for table in ("a", "missing"):
        warehouse.truncate(table)
    warehouse.drop("b")
    upsert_table(warehouse, "c", spark.range(4))
    assert (warehouse.counts(warehouse.tables()), warehouse.read("a").columns) == (
        {"a": 0, "c": 4},
        ["id"],
    )
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3


def test_unmanaged_files_remain_after_drop_truncate_or_replace(
    spark, warehouse, caplog
):
    caplog.set_level("INFO", "hourloom")
    for table in "abc":
        warehouse.replace(table, spark.range(2))
    reopened = reopen_with_empty_catalog(warehouse)
    files_before = list_parquet_files(reopened)
    reopened.drop("a")
    reopened.truncate("b")
    reopened.replace("c", spark.range(3))
    assert (
        files_before < list_parquet_files(reopened) and "left in place" in caplog.text
    )
    assert reopen_with_empty_catalog(reopened).counts("abc") == {
        "a": None,
        "b": 0,
        "c": 3,
    }


def test_rejects_changes_to_externally_created_table(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.name("theirs"))
    for operation in (
        warehouse.drop,
        warehouse.truncate,
        lambda table: warehouse.replace(table, spark.range(1)),
    ):
        with pytest.raises(PermissionError):
            operation("theirs")
    assert warehouse.count("theirs") == 2


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    warehouse.create("t", StructType.fromDDL("v string, run int"), ByColumn("run"))
    for rows in ([("a", 1), ("b", 2)], [("c", 2)]):
        warehouse.overwrite_partitions(
            "t", create_summary_df(spark, rows, "v string, run int")
        )
    assert rows_of(warehouse.read("t")) == [("a", 1), ("c", 2)]


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    scratch_dir = scratch_folder(spark, "test")
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in scratch_dir


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_deduplication_rewrites_table_only_if_it_has_duplicate_keys(spark, warehouse):
    assert remove_duplicates(warehouse, "t", "id") is None

    warehouse.replace("t", create_summary_df(spark, [(1,), (2,), (None,)], "id int"))
    files_before = list_parquet_files(warehouse)
    assert remove_duplicates(warehouse, "t", "id").duplicates == 0
    assert (warehouse.count("t"), list_parquet_files(warehouse)) == (3, files_before)

    warehouse.replace("t", create_summary_df(spark, [(1,), (1,), (None,)], "id int"))
    assert remove_duplicates(warehouse, "t", "id").factor == "2.00x"
    assert rows_of(warehouse.read("t")) == [(1,)]
    assert rows_of(spark.sql(f"SHOW TABLES IN {warehouse.database}"), "tableName") == [
        ("t",)
    ]


def test_lossy_upsert_fails_before_writing(spark, warehouse):
    upsert_table(warehouse, "t", create_summary_df(spark, [(1, 5)], "id int, v bigint"))
    with pytest.raises(TypeChangeError):
        upsert_table(
            warehouse, "t", create_summary_df(spark, [(1, "x")], "id int, v string")
        )
    assert rows_of(warehouse.read("t")) == [(1, 5)]


def test_creating_table_and_adding_columns_write_no_data_files(spark, warehouse):
    evolve_table(warehouse, "t", StructType.fromDDL("id bigint"))
    assert (warehouse.count("t"), list_parquet_files(warehouse)) == (0, set())
    upsert_table(warehouse, "t", spark.range(1))
    files_before = list_parquet_files(warehouse)
    for _ in range(2):
        evolve_table(
            warehouse,
            "t",
            StructType.fromDDL("tags array<struct<name: string>>, untyped void"),
        )
    assert warehouse.read("t").dtypes == [
        ("id", "bigint"),
        ("tags", "array<struct<name:string>>"),
        ("untyped", "void"),
    ]
    assert (rows_of(warehouse.read("t")), list_parquet_files(warehouse)) == (
        [(0, None, None)],
        files_before,
    )

    evolve_table(
        warehouse, "t", StructType.fromDDL("tags array<struct<id: int>>, untyped date")
    )
    assert warehouse.read("t").dtypes[1:] == [
        ("tags", "array<struct<name:string,id:int>>"),
        ("untyped", "date"),
    ]
    assert rows_of(warehouse.read("t")) == [(0, None, None)]


def test_inspect_tables_finds_only_tables_registered_in_catalog(spark):
    warehouse = Warehouse(spark, None, {"inherited": spark.range(1)})
    durations_df = spark.range(4).selectExpr("id", "id AS duration_seconds")
    warehouse.publish(
        warehouse.draft("t", durations_df, TWO_KEY_RANGE_LAYOUT), last_extract=2
    )
    warehouse.create("bare", StructType.fromDDL("b int, A int"))
    assert rows_of(inspect_tables(warehouse, ["t", "bare", "inherited"])) == [
        ("bare", True, 0, ["A", "b"], None, None),
        ("inherited", False, None, None, None, None),
        ("t", True, 4, ["duration_seconds", "id"], 6, 2),
    ]

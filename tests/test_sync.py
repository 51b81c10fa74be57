from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from hourloom.entries.facts import flatten
from hourloom.functions.columns import json_key, disambiguate_case
from hourloom.operators.schema import TypeChangeError, refuse_change, widen_type
from hourloom.plans.runs import migrate_changed_types, migrate_retyped_fields
from hourloom.session import create_summary_df
from hourloom.sources.landing import LandingZone
from hourloom.sync.collections import (
    CollectionBatches,
    prepare_collection,
    sync_collection,
)
from hourloom.sync.export import export_by_month, read_export
from hourloom.sync.manifest import sync_landing
from hourloom.sync.migration import migrate_collections
from hourloom.sync.tables import upsert_table
from hourloom.sync.time_entries import backfill_entries, sync_entries
from hourloom.warehouse import Warehouse
from tests.support import (
    make_collection_page,
    make_entry,
    make_landed_df,
    make_lookups,
    make_report_page,
    rows_of,
    write_landing,
)


def make_pulls(spark, *pulls):
    pages = [
        make_collection_page("things", records, extract_no=extract_no)
        for extract_no, records in enumerate(pulls, 1)
    ]
    return make_landed_df(spark, "collection_pages", pages)


def sync_things(warehouse, *pulls, **options):
    return sync_collection(
        warehouse,
        "t",
        CollectionBatches(make_pulls(warehouse.spark, *pulls)),
        "things",
        **options,
    )


def test_collection_sync_adds_columns_and_preserves_types(warehouse):
    first_pull = [
        {"id": 1, "rate": 1.5, "gone": "x", "later": None, "extra": {}},
        {"id": 2, "rate": 2.5, "note": "a"},
    ]
    second_pull = [
        {"id": 1, "rate": 3, "later": [1], "extra": {"a": 1}, "note": 5},
        {"id": 1},
        {"rate": 9},
    ]
    assert sync_things(warehouse, first_pull, second_pull) == 5
    assert rows_of(
        warehouse.read("t"), "id", "rate", "gone", "later", "extra", "note"
    ) == [
        (1, 3.0, "x", [1], {"a": 1}, "5"),
        (2, 2.5, None, None, None, "a"),
    ]


def test_full_refresh_preserves_columns_and_empty_batch_preserves_rows(warehouse):
    sync_things(warehouse, [{"id": 1, "old": "x"}], [{"id": 2}], [], full_refresh=True)
    assert rows_of(warehouse.read("t")) == [(2, None)]


def test_records_without_id_are_counted_but_not_stored(warehouse):
    assert sync_things(warehouse, [{}], [{"a": 1}], [{"id": 1}]) == 3
    assert rows_of(warehouse.read("t"), "id", "a") == [(1, None)]


def test_json_keys_differing_only_in_case_map_to_separate_columns(warehouse):
    first_pull = [{"id": 1, "ID": "x", "userId": "a", "more": {"k": 1, "K": 2}}]
    sync_things(
        warehouse,
        first_pull,
        [{"id": 2, "userID": "b", "userId": "c", "more": {"k": 3}}],
    )
    result_df = warehouse.read("t")
    assert [json_key(name) for name in result_df.columns] == [
        "id",
        "ID",
        "more",
        "userId",
        "userID",
    ]
    lowercase_k = disambiguate_case("k")
    assert rows_of(result_df) == [
        (1, "x", {"K": 2, lowercase_k: 1}, "a", None),
        (2, None, {"K": None, lowercase_k: 3}, "c", "b"),
    ]


@pytest.mark.parametrize("ids", [[1, "x"], [1, "x", "y"], ["x"]])
def test_ids_with_wrong_type_are_dropped_and_counted_regardless_of_proportion(
    spark, warehouse, ids
):
    batches = CollectionBatches(make_pulls(spark, [{"id": value} for value in ids]))
    load = prepare_collection(warehouse, "t", batches, "things", 1).commit()
    assert rows_of(warehouse.read("t")) == [(1,)] * ids.count(1)
    assert (load.rows_processed, load.findings["nulled_values"]) == (
        len(ids),
        {"id": len(ids) - ids.count(1)},
    )


def test_string_ids_raise_or_widen_key_depending_on_policy(warehouse):
    warehouse.replace("t", warehouse.spark.range(1))
    with pytest.raises(
        TypeChangeError, match="id is stored as bigint but arrives as string"
    ):
        sync_things(warehouse, [{"id": "a-1"}], full_refresh=True, policy=refuse_change)
    sync_things(warehouse, [{"id": "a-1"}, {"id": 0}], policy=widen_type)
    sync_things(warehouse, [{"id": "007"}])
    assert rows_of(warehouse.read("t")) == [("0",), ("007",), ("a-1",)]


def test_stale_pull_is_skipped_even_after_other_writes(spark, warehouse):
    sync_things(warehouse, [], [{"id": 1, "v": "new"}])
    upsert_table(warehouse, "t", spark.range(2, 3))
    warehouse.replace("t", warehouse.read("t").withColumn("repaired", lit(True)))
    assert sync_things(warehouse, [{"id": 1, "v": "old"}], full_refresh=True) == 0
    assert rows_of(warehouse.read("t")) == [(1, "new", True), (2, None, True)]


def test_all_type_change_policies_apply_to_documented_fields(spark, tmp_path):
    records = [
        {"id": 1, "roleId": "R-3", "projectId": [4], "tags": [{"id": "x"}, {"id": 2}]},
        {"id": 2, "projectId": 5},
    ]
    manifest = [{"table_name": "t", "run_order": 1, "endpoint": "assignments"}]
    landing_dir = write_landing(
        tmp_path,
        sync_manifest=manifest,
        collection_pages=[make_collection_page("assignments", records)],
    )
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark)

    assert isinstance(
        sync_landing(landing, warehouse, policy=refuse_change).error, TypeChangeError
    )
    assert warehouse.tables() == []
    assert sync_landing(landing, warehouse).as_dict()["nulled_values"] == {
        "t": {"projectId": 1, "roleId": 1, "tags": 1}
    }
    assert (
        "nulled_values"
        not in sync_landing(landing, warehouse, policy=widen_type)
        .raise_for_error()
        .as_dict()
    )
    stored_rows = rows_of(warehouse.read("t"), "roleId", "projectId", "tags.id")
    assert stored_rows == [(None, [5], None), ("R-3", [4], ["x", "2"])]


def test_rejected_type_change_leaves_table_unchanged(warehouse):
    with pytest.raises(TypeChangeError):
        sync_things(
            warehouse, [{"id": 1, "v": 1}], [{"id": 1, "v": "x"}], policy=refuse_change
        )
    assert rows_of(warehouse.read("t")) == [(1, 1)]


def test_migration_widens_columns_without_data_loss(spark, warehouse):
    responses_df = make_pulls(
        spark,
        [
            {
                "id": 1,
                "code": 7,
                "owner": 5,
                "rate": 1,
                "due": "2024-03-04",
                "more": {"size": 1},
            }
        ],
        [
            {
                "id": 2,
                "code": "B-8",
                "owner": [5, 6],
                "rate": 1.5,
                "due": "soon",
                "more": {"size": "L"},
            }
        ],
        [{"id": 3, "code": 9, "owner": 7}, {"id": 4, "owner": None}],
    )
    report_df = migrate_collections(
        make_landed_df(spark, "sync_manifest", []), responses_df, warehouse
    )
    changes = rows_of(report_df, "extract_no", "column_name", "new_type", "migrated")
    assert (2, "owner", "array<bigint>", True) in changes and (
        3,
        "code",
        "string",
        False,
    ) in changes
    assert rows_of(
        warehouse.read("things"), "id", "code", "owner", "rate", "due", "more"
    ) == [
        (1, "7", [5], 1.0, "2024-03-04", {"size": "1"}),
        (2, "B-8", [5, 6], 1.5, "soon", {"size": "L"}),
        (3, "9", [7], None, None, None),
        (4, None, None, None, None, None),
    ]


def test_migration_widens_existing_table_named_in_manifest(spark, warehouse):
    warehouse.replace("t", create_summary_df(spark, [(1, 7)], "id bigint, code bigint"))
    manifest_df = make_landed_df(
        spark,
        "sync_manifest",
        [{"table_name": "t", "run_order": 1, "endpoint": "things"}],
    )
    report_df = migrate_collections(
        manifest_df, make_pulls(spark, [{"id": 2, "code": "B-8"}]), warehouse
    )
    assert rows_of(report_df) == [
        ("t", 1, "code", "bigint", "string", "string", True, 2, 2)
    ]
    assert rows_of(warehouse.read("t")) == [(1, "7"), (2, "B-8")]


@pytest.mark.parametrize(
    ("job", "pages"),
    [
        (migrate_changed_types, "collection_pages"),
        (migrate_retyped_fields, "upgraded_pages"),
    ],
)
def test_migration_jobs_preserve_stored_assignments_when_id_type_changes(
    spark, tmp_path, warehouse, job, pages
):
    pulls = [
        [{"id": 1, "minutesPerDay": 7.5}],
        [{"id": "2", "projectId": [8, 9]}, {"id": "A-3", "projectId": 8}],
    ]
    landing_dir = write_landing(
        tmp_path / "landing",
        sync_manifest=[
            {
                "table_name": "plan_assignments",
                "run_order": 1,
                "endpoint": "assignments",
            }
        ],
        stored_assignments=[
            {"id": 1, "projectId": 4, "legacyCode": "x"},
            {"id": 2, "minutesPerDay": 60},
        ],
        **{
            pages: [
                make_collection_page("assignments", records, extract_no=n)
                for n, records in enumerate(pulls, 1)
            ]
        },
    )
    assert rows_of(
        job(spark, landing_dir, warehouse.root), "extract_no", "column_name", "new_type"
    ) == [
        (1, "minutesPerDay", "double"),
        (2, "id", "string"),
        (2, "projectId", "array<bigint>"),
    ]
    stored_rows = rows_of(
        warehouse.read("plan_assignments"),
        "id",
        "projectId",
        "minutesPerDay",
        "legacyCode",
    )
    assert stored_rows == [
        ("1", [4], 7.5, "x"),
        ("2", [8, 9], 60.0, None),
        ("A-3", [8], None, None),
    ]


def test_entry_sync_reports_quality_issues_but_still_loads(spark, warehouse, caplog):
    existing_rows = [
        ("a", 1, "approved"),
        ("a", 2, "draft"),
        ("z", 3, None),
        (None, 4, None),
    ]
    warehouse.replace(
        "t",
        create_summary_df(
            spark,
            existing_rows,
            "entry_id string, duration_seconds bigint, approval string",
        ),
    )
    raw_df = make_landed_df(
        spark,
        "time_entries",
        [
            make_entry("a", 600, userEmail="a@x.test"),
            make_entry("a", 7200),
            make_entry("b", 60),
        ],
    )
    for _ in range(2):
        load = sync_entries(
            warehouse, "t", raw_df, make_lookups(spark, {7: "a@x.test"}, {})
        )
        stored_rows = rows_of(
            warehouse.read("t"),
            "entry_id",
            "duration_seconds",
            "approval",
            "plan_person_id",
        )
        assert stored_rows == [
            ("a", 600, "approved", 7),
            ("b", 60, None, None),
            ("z", 3, None, None),
        ]
    assert (
        load.rows_processed,
        load.findings["total_entries"],
        load.findings["people_percentage"],
    ) == (2, 3, "33.3%")
    assert (
        load.findings["non_billable_hours"],
        load.findings["fact_non_billable_hours"],
    ) == (2.18, 0.19)
    assert (
        "1 entries repeat an id" in caplog.text
        and "sent 2.18h, but 0.19h are loaded" in caplog.text
    )


def test_empty_or_failed_full_refresh_leaves_entries_unchanged(spark, warehouse):
    warehouse.replace(
        "t", create_summary_df(spark, [("a",), ("a",)], "entry_id string")
    )
    lookups = make_lookups(spark, {}, {})
    assert (
        sync_entries(
            warehouse,
            "t",
            make_landed_df(spark, "time_entries", []),
            lookups,
            full_refresh=True,
        ).merge
        is None
    )
    failing_df = make_landed_df(spark, "time_entries", [make_entry("b", 1)]).withColumn(
        "userId", raise_error("boom").cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        sync_entries(warehouse, "t", failing_df, lookups, full_refresh=True)
    assert (warehouse.tables(), rows_of(warehouse.read("t"))) == (
        ["t"],
        [("a",), ("a",)],
    )


def test_backfill_loads_entries_whose_latest_version_is_in_date_range(spark, warehouse):
    entries = [
        make_entry("kept", 1),
        make_entry("kept", 2, extract_no=2),
        make_entry("moved", 3),
    ]
    raw_df = make_landed_df(
        spark,
        "time_entries",
        [*entries, make_entry("moved", 4, "2024-07-01", extract_no=2)],
    )
    for _ in range(2):
        backfill_entries(
            warehouse,
            "t",
            raw_df,
            make_lookups(spark, {}, {}),
            date(2024, 6, 1),
            date(2024, 6, 30),
        )
    assert rows_of(warehouse.read("t"), "entry_id", "duration_seconds") == [("kept", 2)]


@pytest.fixture
def landing(spark, tmp_path):
    manifest = [
        {"table_name": "last", "run_order": 4, "endpoint": "teams"},
        {
            "table_name": "time",
            "run_order": 3,
            "endpoint": "actuals",
            "source_kind": "tracker",
        },
        {"table_name": "plan_actuals", "run_order": 2, "endpoint": "actuals"},
        {"table_name": "first", "run_order": 1, "endpoint": "people"},
    ]
    collection_pages = [
        make_collection_page(endpoint, [{"id": 1}, {"id": 1}])
        for endpoint in ("people", "teams", "actuals")
    ]
    report_pages = [make_report_page([{"_id": "a"}, {"_id": "a"}, {"id": None}])]
    tables = {
        "sync_manifest": manifest,
        "collection_pages": collection_pages,
        "report_pages": report_pages,
    }
    return LandingZone(spark, write_landing(tmp_path / "landing", **tables))


def snapshot_tables(warehouse):
    return {table: rows_of(warehouse.read(table)) for table in warehouse.tables()}


def test_failed_run_keeps_committed_tables_and_restart_matches_uninterrupted_run(
    spark, landing, warehouse
):
    def fail_on_time_table(load):
        if load.table == "time":
            raise RuntimeError("out of quota")

    warehouse.replace("plan_actuals", spark.range(1))
    failed_run = sync_landing(
        landing, warehouse, before_commit=fail_on_time_table
    ).as_dict()
    assert (failed_run["status"], failed_run["message"], failed_run["total_rows"]) == (
        "error",
        "out of quota",
        2,
    )
    assert [table for table in warehouse.tables() if not table.startswith("_")] == [
        "first"
    ]
    assert warehouse.exists("_stg__time")
    assert spark.sql(f"SHOW TABLES IN {warehouse.database} LIKE 'draft*'").isEmpty()

    restarted_run = sync_landing(landing, Warehouse(spark, warehouse.root)).as_dict()
    assert restarted_run["status"] == "ok"
    assert list(restarted_run["per_table"].items()) == [
        ("first", 2),
        ("plan_actuals", 0),
        ("time", 2),
        ("last", 2),
    ]
    baseline_warehouse = Warehouse(spark)
    sync_landing(landing, baseline_warehouse).raise_for_error()
    assert snapshot_tables(warehouse) == snapshot_tables(baseline_warehouse)


def test_export_round_trips(spark, dirty_landing, tmp_path):
    facts_df = LandingZone(spark, dirty_landing).linked_entries()
    export_by_month(facts_df, str(tmp_path))
    assert rows_of(read_export(spark, str(tmp_path)), *facts_df.columns) == rows_of(
        facts_df
    )


def test_reexport_overwrites_entire_month_and_preserves_other_months(spark, tmp_path):
    for entries in (
        [make_entry("may", 1, "2024-05-01"), make_entry("june", 1, billable=True)],
        [make_entry("june", 1)],
    ):
        export_by_month(
            flatten(make_landed_df(spark, "time_entries", entries)), str(tmp_path)
        )
    exported_rows = rows_of(
        read_export(spark, str(tmp_path)), "entry_month", "billable", "entry_id"
    )
    assert exported_rows == [("2024-05", False, "may"), ("2024-06", False, "june")]

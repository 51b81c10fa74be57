"""Tests for the streaming jobs, with input files delivered one at a time in worst-case order."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from hourloom.functions.columns import disambiguate_case
from hourloom.plans import loads
from hourloom.plans.streams import stream_quality_monitor, stream_sync_dataset
from hourloom.sources.outcomes import FailedPullError
from hourloom.sources.pages import PAGE_TABLES, union_page_tables
from hourloom.sources.schemas import LANDED_TABLE_SCHEMAS
from hourloom.streaming.batches import run_until_drained, log_table_name
from hourloom.streaming.collections import collection_table
from hourloom.streaming.dataset import DatasetStream
from hourloom.streaming.entries import (
    daily_project_totals,
    entry_sightings,
    entry_table,
    revised_entries,
)
from hourloom.streaming.inbox import read_inbox, read_pulls
from hourloom.streaming.page_ledger import read_quarantine
from hourloom.streaming.quality import quality_counters
from hourloom.streaming.report_pages import fact_table
from hourloom.streaming.run_log import RUN_LOG_TABLE
from hourloom.streaming.sessions import work_sessions
from hourloom.sync.time_entries import sync_entries
from hourloom.warehouse import Warehouse
from tests.support import (
    PULLED_AT,
    make_arrow_table,
    make_collection_page,
    data_files,
    make_entry,
    make_landed_df,
    make_lookups,
    make_report_page,
    rows_of,
    write_landing,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that raises after writing the job's output, before Spark commits the micro-batch."""

    def overwrite_partitions(self, table, *args):
        super().overwrite_partitions(table, *args)
        if table in ("t", log_table_name("t")):
            raise RuntimeError("crash")


def count_logged_rows(warehouse, log_name):
    """Return the number of rows each micro-batch added to a log table."""
    return dict(
        rows_of(warehouse.read(log_table_name(log_name)).groupBy("batch_no").count())
    )


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a factory for functions that land one file, restart the job from its checkpoint and read its table."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def make_ingest(table, job, *args):
        def ingest(*rows, warehouse_cls=Warehouse):
            if rows:
                pq.write_table(
                    make_arrow_table(table, rows),
                    inbox / f"{len(list(inbox.iterdir()))}.parquet",
                )
            stream_df = read_inbox(spark, str(inbox), LANDED_TABLE_SCHEMAS[table])
            run_until_drained(
                job(stream_df, warehouse_cls(spark, warehouse.root), "t", *args)
            )
            return warehouse.read("t")

        return ingest

    return make_ingest


def test_keeps_first_record_of_latest_pull_regardless_of_batch_order(spark, feed):
    ingest = feed("time_entries", entry_table, make_lookups(spark, {}, {}))
    assert rows_of(
        ingest(make_entry("a", 90, extract_no=2, seq=21)), "duration_seconds"
    ) == [(90,)]
    assert rows_of(
        ingest(make_entry("a", 30, extract_no=2, seq=20)), "duration_seconds"
    ) == [(30,)]
    assert rows_of(
        ingest(make_entry("a", 60, seq=10), make_entry("a", 90, extract_no=2, seq=21)),
        "duration_seconds",
    ) == [(30,)]


def test_stream_rejects_existing_table_without_checkpoint(spark, feed, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="without a checkpoint"):
        feed("time_entries", daily_project_totals)(make_entry("a", 1))


def test_daily_totals_retract_moved_entry_exactly_once_after_crash(feed):
    ingest = feed("time_entries", daily_project_totals)
    ingest(make_entry("a", 60, "2024-06-03"), make_entry("b", 5, "2024-06-04"))
    with pytest.raises(Exception, match="crash"):
        ingest(
            make_entry("a", 70, "2024-06-04", extract_no=2, billable=True),
            warehouse_cls=CrashingWarehouse,
        )
    assert rows_of(ingest()) == [("", date(2024, 6, 4), 2, 75, 70)]


def test_batch_writes_only_changed_rows_even_with_scattered_keys(feed, warehouse):
    ingest = feed("time_entries", daily_project_totals)
    history = [make_entry(f"e{i}", 1, projectId=f"p{i}") for i in range(2000)]
    ingest(*history)
    updates = [make_entry(f"e{i}", 5, projectId=f"p{i}") for i in range(0, 2000, 250)]
    result_df = ingest(*[row | {"extract_no": 2} for row in updates + history])
    assert (
        count_logged_rows(warehouse, "t")
        == count_logged_rows(warehouse, "t__entries")
        == {0: 2000, 1: 8}
    )
    assert rows_of(result_df.groupBy("seconds").count()) == [(1, 1992), (5, 8)]


def test_skips_replayed_and_superseded_entry_versions_even_after_crash(feed, warehouse):
    ingest = feed("time_entries", entry_sightings)
    history = [make_entry(f"e{i}", 1, seq=i) for i in range(2000)]
    ingest(*history)
    with pytest.raises(Exception, match="crash"):
        ingest(
            *history,
            make_entry("e7", 9, seq=5000),
            make_entry("e900", 2, extract_no=2),
            warehouse_cls=CrashingWarehouse,
        )
    assert rows_of(revised_entries(ingest())) == [("e900", 2, 1, 1, 2, 1, 2)]
    assert count_logged_rows(warehouse, "t") == {0: 2000, 1: 1}


def test_read_pulls_resumes_from_offset_after_table_grows(spark, tmp_path):
    def collect_batches(*pulls):
        stream_df = read_pulls(
            make_landed_df(
                spark, "time_entries", [{"extract_no": pull} for pull in pulls]
            )
        )
        batches = []
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows_of(batch_df, "extract_no", "seq"))
        )
        run_until_drained(writer.option("checkpointLocation", str(tmp_path)))
        return batches

    assert collect_batches(7, 3, 7) == [[(3, 2)], [(7, 1), (7, 3)]]
    assert collect_batches(7, 3, 7, 9, 7) == [[(7, 1), (7, 3), (7, 5)], [(9, 4)]]


def test_quality_counters_detect_cross_batch_duplicates_and_recover_from_crash(
    spark, feed
):
    ingest = feed("time_entries", quality_counters, make_lookups(spark, {}, {}))
    counter_columns = ("extract_no", "entries", "missing_ids", "duplicates")
    assert rows_of(ingest(make_entry("a", 1), make_entry("", 1)), *counter_columns) == [
        (1, 2, 1, 0)
    ]
    with pytest.raises(Exception, match="crash"):
        ingest(
            make_entry("a", 1),
            make_entry("b", 1),
            make_entry("a", 1, extract_no=2),
            warehouse_cls=CrashingWarehouse,
        )
    assert rows_of(ingest(), *counter_columns) == [(1, 4, 1, 1), (2, 1, 0, 0)]


def test_late_record_can_add_or_remove_revision(feed):
    ingest = feed("time_entries", entry_sightings)
    ingest(make_entry("a", 10, seq=10), make_entry("a", 10, extract_no=3, seq=30))
    assert rows_of(
        revised_entries(ingest(make_entry("a", 99, extract_no=2, seq=21)))
    ) == [("a", 3, 2, 1, 3, 10, 10)]
    assert revised_entries(ingest(make_entry("a", 10, extract_no=2, seq=20))).isEmpty()


def test_late_interval_merges_sessions_and_duplicates_count_once(feed):
    def make_interval(start, end):
        return {
            "userId": "u",
            "timeInterval": {
                "start": f"2024-06-03T{start}:00Z",
                "end": f"2024-06-03T{end}:00Z",
            },
        }

    ingest = feed("time_entries", work_sessions, timedelta(minutes=15))
    assert rows_of(
        ingest(make_interval("09:00", "10:00"), make_interval("11:00", "12:00")),
        "intervals",
    ) == [(1,), (1,)]
    with pytest.raises(Exception, match="crash"):
        ingest(
            make_interval("10:15", "10:45"),
            make_interval("09:00", "10:00"),
            warehouse_cls=CrashingWarehouse,
        )
    assert rows_of(ingest(), "intervals") == [(3,)]


def test_pages_are_retracted_and_restored_as_higher_priority_pages_arrive(
    feed, warehouse
):
    def make_page(seq, page_no, *ids, extract_no=2):
        return make_report_page(
            [make_entry(entry_id, seq) for entry_id in ids],
            page_no,
            seq=seq,
            extract_no=extract_no,
            page_size=2,
        )

    def collect_durations(df):
        return dict(rows_of(df, "entry_id", "duration_seconds"))

    ingest = feed("report_pages", fact_table)
    throttled_page = make_report_page([], seq=99, status=429)
    assert collect_durations(
        ingest(
            make_page(1, 1, "c", extract_no=1),
            make_page(30, 2, "c", "d"),
            throttled_page,
        )
    ) == {"c": 30, "d": 30}
    assert collect_durations(ingest(make_page(20, 1, "x"))) == {"c": 1, "x": 20}
    assert collect_durations(
        ingest(make_page(10, 1, "a", "b"), make_page(20, 1, "x"))
    ) == {"a": 10, "b": 10, "c": 30, "d": 30}
    assert rows_of(read_quarantine(warehouse, "t"), "seq", "body") == [
        (99, throttled_page["body"])
    ]


def test_column_is_overwritten_only_by_pulls_that_include_it(feed):
    ingest = feed("collection_pages", collection_table, "people")
    assert (
        "desk"
        not in ingest(
            make_collection_page(
                "people", [{"id": 1, "floor": 3}], seq=20, extract_no=2
            )
        ).columns
    )
    result_df = ingest(
        make_collection_page(
            "people", [{"id": 1, "desk": "A"}, {"id": 3, "floor": "G"}], seq=10
        )
    )
    assert rows_of(result_df, "id", "desk", "floor") == [(1, "A", "3"), (3, None, "G")]
    result_df = ingest(
        make_collection_page(
            "people", [{"id": 2, "desk": "B"}], 2, seq=21, extract_no=2
        )
    )
    assert rows_of(result_df, "id", "desk") == [(1, None), (2, "B"), (3, None)]


def test_stream_supports_case_sensitive_json_keys_and_string_ids(feed):
    ingest = feed("collection_pages", collection_table, "people", "string")
    result_df = ingest(
        make_collection_page(
            "people",
            [{"id": "p1", "userID": "a", "userId": "b", "Desk": 1, "desk": "c"}],
        )
    )
    assert rows_of(result_df, "id", "userID", disambiguate_case("userId"), "desk") == [
        ("p1", "a", "b", "c")
    ]


def test_stream_upserts_into_synced_table_and_small_batch_rewrites_few_files(
    spark, feed, warehouse
):
    lookups = make_lookups(spark, {}, {})
    history = [make_entry(f"e{i}", 1, f"2023-{i % 12 + 1:02d}-05") for i in range(600)]
    sync_entries(
        warehouse, "t", make_landed_df(spark, "time_entries", history), lookups
    )
    ingest = feed("time_entries", entry_table, lookups)
    ingest(make_entry("new", 1))
    files_before = data_files(warehouse, "t")
    with pytest.raises(Exception, match="crash"):
        ingest(
            make_entry("e0", 9, "2023-07-01"),
            make_entry("e1", 5, extract_no=0),
            warehouse_cls=CrashingWarehouse,
        )
    result_df = ingest()
    assert len(files_before - data_files(warehouse, "t")) == 2 < len(files_before) - 10
    assert rows_of(result_df.groupBy("duration_seconds").count()) == [(1, 600), (9, 1)]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_job_with_persistent_output_dir_processes_only_new_rows(
    spark, tmp_path, layout
):
    landing_dir = write_landing(
        tmp_path / "landing", time_entries=[make_entry("a", 1), make_entry("b", 1)]
    )
    out_dir = tmp_path / "out"
    entries_path = tmp_path / "landing" / "time_entries.parquet"
    if layout == "folder":
        first_file = entries_path.rename(tmp_path / "0.parquet")
        entries_path.mkdir()
        first_file.rename(entries_path / "0.parquet")
    assert rows_of(stream_quality_monitor(spark, landing_dir, out_dir), "entries") == [
        (2,)
    ]
    if layout == "folder":
        pq.write_table(
            make_arrow_table("time_entries", [make_entry("c", 1)]),
            entries_path / "1.parquet",
        )
    else:
        pq.write_table(
            make_arrow_table(
                "time_entries", [make_entry(entry_id, 1) for entry_id in "abc"]
            ),
            entries_path,
        )
    for _ in range(2):
        assert rows_of(
            stream_quality_monitor(spark, landing_dir, out_dir), "entries"
        ) == [(3,)]


MANIFEST = [
    {"table_name": "plan_assignments", "run_order": 1, "endpoint": "assignments"},
    {"table_name": "tracked_time", "run_order": 2, "source_kind": "tracker"},
]


def test_streamed_dataset_matches_batch_sync_of_each_pull(spark, tmp_path, warehouse):
    def make_assignment(assignment_id, month):
        return {"id": assignment_id, "updatedAt": f"2024-0{month}-01T00:00:00Z"}

    landing_dir = write_landing(
        tmp_path / "landing",
        sync_manifest=MANIFEST,
        stored_assignments=[
            {"id": 1, "legacyCode": "x"},
            {"id": 1, "legacyCode": "y"},
            {},
        ],
        stored_entries=[{"entry_id": "a", "approval_state": "approved"}],
        collection_pages=[
            make_collection_page(
                "assignments", [make_assignment(1, 5), make_assignment(2, 5)]
            ),
            make_collection_page("assignments", [make_assignment(1, 2)], extract_no=2),
            make_collection_page(
                "assignments", [make_assignment(1, 3)], 2, extract_no=2
            ),
            make_collection_page(
                "people", [{"id": 7, "email": "a@x.test"}], extract_no=2
            ),
            make_collection_page(
                "people", [{"id": 8, "email": "a@x.test"}], extract_no=3
            ),
        ],
        report_pages=[
            make_report_page([{"_id": entry_id, "userEmail": "a@x.test"}], extract_no=n)
            for n, entry_id in enumerate("cab", 1)
        ],
    )
    assert rows_of(stream_sync_dataset(spark, landing_dir, warehouse.root)) == [
        ("plan_assignments", None, 1, None, None),
        ("plan_assignments", "1", 2, datetime(2024, 3, 1, tzinfo=UTC), "y"),
        ("plan_assignments", "2", 1, datetime(2024, 5, 1, tzinfo=UTC), None),
        ("tracked_time", "a", 1, PULLED_AT, "approved"),
        ("tracked_time", "b", 1, PULLED_AT, None),
        ("tracked_time", "c", 1, PULLED_AT, None),
    ]
    assert rows_of(warehouse.read("tracked_time"), "entry_id", "plan_person_id") == [
        ("a", 7),
        ("b", 8),
        ("c", None),
    ]


def test_late_pages_resync_flushed_pull_and_older_pulls_are_skipped(
    spark, tmp_path, warehouse
):
    for name in PAGE_TABLES:
        (tmp_path / name).mkdir()

    def ingest(*pages):
        pq.write_table(
            make_arrow_table("report_pages", pages),
            tmp_path / "report_pages" / f"{pages[0]['seq']}.parquet",
        )
        stream = DatasetStream(
            make_landed_df(spark, "sync_manifest", MANIFEST),
            Warehouse(spark, warehouse.root),
        )
        page_streams = [
            read_inbox(spark, str(tmp_path / name), LANDED_TABLE_SCHEMAS[name])
            for name in PAGE_TABLES
        ]
        run_until_drained(stream.writer(union_page_tables(*page_streams)))
        stream.flush()
        return rows_of(warehouse.read("tracked_time"), "entry_id")

    assert ingest(
        make_report_page([{"_id": "after the end"}], 2, seq=21, extract_no=2)
    ) == [("after the end",)]
    assert ingest(
        make_report_page([{"_id": "last"}], seq=20, extract_no=2),
        make_report_page([{"_id": "old"}]),
    ) == [("last",)]


def test_first_sync_of_pull_skips_scan_for_retracted_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "hourloom.streaming.dataset.prepare_replacement",
        lambda *_: pytest.fail("it was searched"),
    )
    for name, pages in zip(
        PAGE_TABLES,
        ([make_collection_page("assignments", [{"id": 1}])], []),
        strict=True,
    ):
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(name, pages), tmp_path / name / "0.parquet")
    warehouse = Warehouse(spark)
    stream = DatasetStream(
        make_landed_df(spark, "sync_manifest", MANIFEST[:1]), warehouse
    )
    page_streams = [
        read_inbox(spark, str(tmp_path / name), LANDED_TABLE_SCHEMAS[name])
        for name in PAGE_TABLES
    ]
    run_until_drained(stream.writer(union_page_tables(*page_streams)))
    stream.flush()
    assert rows_of(warehouse.read("plan_assignments")) == [(1,)]


def test_stream_rerun_is_noop_even_after_other_writes(spark, tmp_path, warehouse):
    landing_dir = write_landing(
        tmp_path / "landing",
        sync_manifest=MANIFEST,
        assignments=[{"id": 2}],
        collection_pages=[
            make_collection_page(
                "assignments", [{"id": 1, "note": str(n)}], extract_no=n
            )
            for n in (1, 2)
        ],
        report_pages=[
            make_report_page([make_entry("a", 100 * n)], extract_no=n) for n in (1, 2)
        ],
    )
    stream_sync_dataset(spark, landing_dir, warehouse.root)
    repair_jobs = (
        loads.upsert,
        loads.relink_stored_entries,
        loads.mark_deleted_entries,
        loads.dedupe_table,
    )
    for job in (loads.sync_time_entries, loads.sync_entity, *repair_jobs):
        job(spark, landing_dir, warehouse.root)
        files_before = data_files(warehouse, "tracked_time", "plan_assignments")
        stream_sync_dataset(spark, landing_dir, warehouse.root)
        assert data_files(warehouse, "tracked_time", "plan_assignments") == files_before
    assert rows_of(warehouse.read("tracked_time"), "duration_seconds") == [(200,)]
    assert rows_of(warehouse.read("plan_assignments"), "id", "note") == [
        (1, "2"),
        (2, None),
    ]


def test_failed_pull_raises_and_is_logged_without_blocking_other_tables(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing(
        tmp_path / "landing",
        sync_manifest=[
            {"table_name": name, "run_order": 1, "endpoint": name}
            for name in ("roles", "teams")
        ],
        collection_pages=[
            make_collection_page("roles", [{"id": 1}]),
            make_collection_page("teams", [{"id": 1, "rate": 100}]),
            make_collection_page("roles", [{"id": 2}], extract_no=2),
            make_collection_page(
                "roles", [], 2, extract_no=2, status=500, chain_outcome="failed"
            ),
            make_collection_page("teams", [{"id": 2, "rate": 100.5}], extract_no=2),
        ],
    )
    with pytest.raises(FailedPullError, match=r"roles \(pull 2, slice 0, page 2\)"):
        stream_sync_dataset(spark, landing_dir, warehouse.root)
    assert rows_of(
        warehouse.read(RUN_LOG_TABLE),
        "extract_no",
        "table_name",
        "outcome",
        "target_rows",
        "nulled_values",
    ) == [
        (1, "roles", "ok", 1, []),
        (1, "teams", "ok", 1, []),
        (2, "roles", "failed", 1, []),
        (2, "teams", "ok", 2, [("rate", 1)]),
    ]

"""Tests for audits, using small tables with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from hourloom.audits.stored_entries import (
    SyncUnit,
    build_tracker_summary,
    mark_soft_deletes,
)
from hourloom.entries.facts import flatten
from hourloom.plans import audits
from hourloom.plans.loads import mark_deleted_entries
from tests.support import (
    PULLED_AT,
    make_entry,
    make_landed_df,
    make_report_page,
    rows_of,
    write_landing,
)

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))
MONDAY = datetime(2024, 6, 3, 9, tzinfo=UTC)


def make_stored_entry(entry_id, seconds=60, **fields):
    defaults = {
        "project_id": "",
        "description": "",
        "is_billable": False,
        "date": MONDAY.date(),
        "start_time": MONDAY,
    }
    return {"entry_id": entry_id, "duration_seconds": seconds} | defaults | fields


@pytest.fixture(scope="module")
def two_pulls(spark, tmp_path_factory):
    first_extract = {"pulled_at": datetime(2024, 5, 31, 23, tzinfo=UTC)}
    return write_landing(
        tmp_path_factory.mktemp("pulls"),
        time_entries=[
            make_entry("aged out", 10, "2024-03-05", **first_extract),
            make_entry("edited", 100, "2024-04-10", **first_extract),
            make_entry("deleted", 20, "2024-05-02", **first_extract),
            make_entry("edited", 130, "2024-04-10", extract_no=2, billable=True),
            make_entry("late", 7, "2024-05-21", extract_no=2, userId="ann"),
        ],
    )


def test_detects_changes_between_extracts(spark, two_pulls):
    assert rows_of(audits.extract_changes(spark, two_pulls)) == [
        (2, "deleted", "deleted", "", -20),
        (2, "edited", "edited", "duration_seconds,is_billable", 30),
        (2, "late", "added", "", 7),
    ]
    assert rows_of(audits.late_arrivals(spark, two_pulls)) == [("ann", 1, 1, 7, 10)]


def test_initial_load_is_not_a_restatement(spark, two_pulls):
    assert rows_of(
        audits.restated_months(spark, two_pulls),
        "month_start",
        "extract_no",
        "seconds",
        "after_close",
    ) == [
        (MARCH, 1, 10, False),
        (APRIL, 1, 100, False),
        (APRIL, 2, 130, True),
        (MAY, 1, 20, False),
        (MAY, 2, 20 + 7, True),
    ]


def test_merge_preview_and_orphan_references(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        people=[{"id": 1}],
        stored_assignments=[
            {"id": 1, "personId": 1},
            {"id": 2, "updatedAt": PULLED_AT},
            {"id": 3},
            {"id": 3},
            {"id": 4},
        ],
        assignments=[
            {"id": 1, "personId": 1},
            {"id": 2, "updatedAt": MONDAY},
            *({"id": n, "personId": 9} for n in (3, 5)),
        ],
    )
    assert rows_of(audits.merge_preview(spark, landing_dir)) == [
        (1, "unchanged", 1, ""),
        (2, "stale", 1, "updatedAt"),
        (3, "update", 2, "personId"),
        (4, "target_only", 1, ""),
        (5, "insert", 0, ""),
    ]
    assert rows_of(audits.orphan_references(spark, landing_dir)) == [
        ("assignments.personId", 9, 2, 3)
    ]


def test_page_audit_counts_each_response_in_one_category(spark, tmp_path):
    first_page_attempts = [
        make_report_page([], status=status) for status in (429, None, 200, 200)
    ]
    # The HTML body is synthetic test data.
    landing_dir = write_landing(
        tmp_path,
        report_pages=[
            *first_page_attempts,
            make_report_page([], 2, status=500),
            make_report_page([], 2, body="<p>"),
        ],
    )
    assert rows_of(audits.page_audit(spark, landing_dir)) == [
        ("tracker", 1, "report", 6, 2, 1, 1, 1, 1, 2, 1, 1, 4)
    ]


@pytest.mark.parametrize(
    ("last_page", "deleted"),
    [(1, ["paged gone", "typed gone", "unknown"]), (2, ["typed gone"])],
    ids=["whole", "lost page"],
)
def test_soft_delete_requires_complete_extract_of_owning_sync_unit(
    spark, tmp_path, last_page, deleted
):
    landing_dir = write_landing(
        tmp_path,
        stored_entries=[
            make_stored_entry(entry_id)
            for entry_id in (
                "typed",
                "typed gone",
                "paged",
                "paged",
                "paged gone",
                "unknown",
                "",
            )
        ],
        time_entries=[
            make_entry("typed gone", 60),
            make_entry("typed", 60, extract_no=2),
        ],
        report_pages=[
            make_report_page([make_entry("paged gone", 60)]),
            make_report_page(
                [make_entry("paged", 90), make_entry("new", 60)],
                last_page,
                extract_no=2,
            ),
        ],
    )
    deleted_df = mark_deleted_entries(spark, landing_dir).dropna(subset="deleted_at")
    assert rows_of(deleted_df, "entry_id", "deleted_at") == [
        (entry_id, PULLED_AT) for entry_id in deleted
    ]
    assert rows_of(audits.verify_stored_entries(spark, landing_dir)) == [
        (MONDAY.date(), 1, 1, 1, len(deleted), 1)
    ]


def test_soft_delete_is_limited_to_window_and_cleared_when_entry_reappears(spark):
    facts_df = flatten(
        make_landed_df(
            spark,
            "time_entries",
            [
                make_entry("gone", 1),
                make_entry("here", 1),
                make_entry("old", 1, "2024-01-02"),
            ],
        )
    )
    marked_df = mark_soft_deletes(
        facts_df,
        [SyncUnit(make_landed_df(spark, "time_entries", [make_entry("here", 1)]))],
    )
    assert rows_of(marked_df, "entry_id", "deleted_at") == [
        ("gone", PULLED_AT),
        ("here", None),
        ("old", None),
    ]
    restored_df = mark_soft_deletes(
        marked_df,
        [
            SyncUnit(
                make_landed_df(
                    spark,
                    "time_entries",
                    [make_entry("here", 1), make_entry("gone", 1)],
                )
            )
        ],
    )
    assert restored_df.dropna(subset="deleted_at").isEmpty()


def test_summary_rows_are_reconciled_independently(spark, tmp_path):
    ann_fields = {"user_id": "ann", "project_id": "p"}
    landing_dir = write_landing(
        tmp_path,
        time_entries=[
            *(
                make_entry("a", seconds, userId="ann", projectId="p")
                for seconds in (1000, 5)
            ),
            make_entry("b", 9, "2024-06-04"),
        ],
        report_pages=[
            make_report_page(
                [
                    make_entry("a", 400, userId="ann", projectId=None, billable=True),
                    make_entry(None, 9, id=None),
                ]
            )
        ],
        stored_entries=[
            make_stored_entry("a", 320, **ann_fields),
            make_stored_entry(None, 320, **ann_fields),
            make_stored_entry("c", 400, user_id="ann", project_id=None),
        ],
    )
    assert rows_of(
        audits.reconcile_summary_report(
            spark, landing_dir, MONDAY.date(), MONDAY.date()
        )
    ) == [
        ("project", "ann", "", 400, 400, 400, 0, True),
        ("project", "ann", "p", 1000, 0, 640, 0, False),
        ("total", None, None, 1400, 400, 1040, 0, True),
        ("user", "ann", None, 1400, 400, 1040, 0, True),
    ]


def test_summary_defaults_to_trailing_window(spark):
    extract_df = make_landed_df(
        spark,
        "time_entries",
        [make_entry("before", 1, "2024-03-31"), make_entry("first", 2, "2024-04-01")],
    )
    assert rows_of(
        build_tracker_summary([extract_df]).filter("summary_level = 'total'")
    ) == [("total", None, None, 2, 0)]

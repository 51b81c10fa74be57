"""Tests for scheduled polling using stub fetch functions."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from hourloom.sources.connector import Pull, Services, interval_schedule
from hourloom.sources.paging import Response
from hourloom.streaming.polling import poll_services
from hourloom.streaming.run_log import RUN_LOG_TABLE, RunLog
from tests.support import NO_BACKOFF, PULLED_AT, make_landed_df, rows_of

MANIFEST = [
    {"table_name": "teams", "run_order": 1, "endpoint": "teams"},
    {"table_name": "roles", "run_order": 2, "endpoint": "roles"},
    {"table_name": "time", "run_order": 3, "source_kind": "tracker"},
]


def test_poller_runs_scheduled_pulls_logs_failures_and_resumes_after_crash(
    spark, tmp_path, warehouse, monkeypatch
):
    request_log_path = tmp_path / "requests"

    def planner(request):
        extract_no = request.chain["extract_no"]
        endpoint = request.chain["endpoint"]
        slice_no = request.chain["slice_no"]
        if (extract_no, endpoint) == (2, "roles") or request.parameters["cursor"]:
            return Response(500, "")
        cursor = "lost" if (extract_no, slice_no) == (2, 1) else None
        return Response(
            200,
            json.dumps(
                {"values": [{"id": 10 * extract_no + slice_no}], "nextCursor": cursor}
            ),
        )

    def tracker(request):
        with request_log_path.open("a") as log:
            print(
                request.chain["extract_no"],
                request.parameters["range_start"][:10],
                file=log,
            )
        entries = [{"_id": "a", "description": str(request.chain["extract_no"])}]
        return Response(200, json.dumps({"timeentries": entries}))

    def poll(max_extract_no):
        def schedule(last_pull):
            extract_no = last_pull.extract_no + 1 if last_pull else 1
            return Pull(extract_no, PULLED_AT) if extract_no <= max_extract_no else None

        day = date(2024, 3, 4)
        services = Services(
            planner,
            tracker,
            {"teams": [{}, {}], "roles": None},
            day,
            day,
            retry=NO_BACKOFF,
        )
        return poll_services(
            make_landed_df(spark, "sync_manifest", MANIFEST),
            services,
            schedule,
            warehouse,
        )

    assert poll(max_extract_no=1) == {"status": "ok"}
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(RunLog, "record", lambda *_: 1 / 0)
        poll(max_extract_no=3)
    assert poll(max_extract_no=3)["failures"] == [
        {"table": "teams", "request": "teams (pull 2, slice 1, page 2)"},
        {"table": "roles", "request": "roles (pull 2, slice 0, page 1)"},
    ]
    assert poll(max_extract_no=3) == {"status": "ok"}

    assert request_log_path.read_text().splitlines() == [
        f"{extract_no} 2024-03-04" for extract_no in (1, 2, 2, 3)
    ]
    assert rows_of(warehouse.read("teams")) == [(10,), (11,), (20,), (30,), (31,)]
    assert rows_of(warehouse.read("time"), "description") == [("3",)]
    log_columns = "table_name slices failed_slices outcome rows_processed target_rows last_ok_extract".split()
    assert rows_of(
        warehouse.read(RUN_LOG_TABLE).filter("extract_no = 2"), *log_columns
    ) == [
        ("roles", 1, 1, "failed", 0, 1, 1),
        ("teams", 2, 1, "partial", 1, 3, 1),
        ("time", 1, 0, "ok", 1, 1, 2),
    ]
    assert warehouse.count(RUN_LOG_TABLE) == 9


def test_interval_schedule_waits_until_due_and_increments_extract_no():
    hourly = interval_schedule(timedelta(hours=1), first_extract=5)
    now = datetime.now(UTC)
    assert (hourly(None).extract_no, hourly(Pull(5, now))) == (5, None)
    assert hourly(Pull(7, now - timedelta(hours=2))).extract_no == 8

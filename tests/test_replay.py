"""Tests comparing join-based replay with the real connector fetching the same landed responses sequentially."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from hourloom.sources import replay
from hourloom.sources.connector import Pull, Services, read_responses
from hourloom.sources.outcomes import summarize_chain_outcomes
from hourloom.sources.pages import COLLECTION_CHAIN_KEY
from hourloom.sources.paging import Response
from hourloom.sources.replay import replay_page_tables, replay_collections
from hourloom.storage import materialize_measured
from tests.support import (
    NO_BACKOFF,
    PULLED_AT,
    make_collection_page,
    make_landed_df,
    make_report_page,
    rows_of,
    settings,
)

SLICE_COUNT = 30
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_fake_service(responses, page_column, page_param, faultless):
    """Return a stub fetch function that serves each request's landed responses in order, one per attempt."""

    def fetch(request):
        request_key = request.chain["slice_no"], request.parameters[page_param]
        attempts = [
            row
            for row in responses
            if (row["slice_no"], row.get(page_column)) == request_key
        ]
        attempts = [row for row in attempts if row["status"] == 200 or not faultless]
        if request.attempt < len(attempts):
            return Response(*map(attempts[request.attempt].get, Response._fields))
        return Response(200, "{}") if faultless else None

    return fetch


def random_responses():
    """Generate page chains with retries, missing and orphaned pages, cursor cycles and pages after a partial page."""
    rng = random.Random(5)
    planner_pages = []
    tracker_pages = []
    for slice_no in range(SLICE_COUNT):
        page_count = rng.randint(1, 25)
        for page in range(page_count):
            for _ in range(
                rng.choice([1] * 20 + [3, 7]) if rng.random() < 0.98 or not page else 0
            ):
                fields = {
                    "slice_no": slice_no,
                    "status": 200 if rng.random() < 0.95 else 500,
                }
                next_page = (
                    page + 1 if rng.random() < 0.9 else rng.randint(1, page_count)
                )
                body = {
                    "values": [{}] * rng.randint(0, 2),
                    "nextCursor": f"c{next_page}" if next_page < page_count else "",
                }
                cursor = f"c{page}" if page else rng.choice([None] * 9 + [""])
                planner_pages.append(
                    make_collection_page(
                        "things",
                        [],
                        body=json.dumps(body),
                        request_cursor=cursor,
                        **fields,
                    )
                )
                entries = [{}] * (2 if rng.random() < 0.85 else 1)
                tracker_pages.append(
                    make_report_page(entries, page + 1, page_size=2, **fields)
                )
    return rng.sample(planner_pages, len(planner_pages)), rng.sample(
        tracker_pages, len(tracker_pages)
    )


@pytest.mark.parametrize("faultless", [False, True])
def test_replay_matches_connector_output(spark, faultless):
    planner_pages, tracker_pages = random_responses()
    fetchers = make_fake_service(
        planner_pages, "request_cursor", "cursor", faultless
    ), make_fake_service(tracker_pages, "page_no", "page", faultless)
    services = Services(
        *fetchers,
        {"things": [{}] * SLICE_COUNT},
        date(2024, 6, 1),
        date(2024, 6, SLICE_COUNT),
        retry=NO_BACKOFF,
    )
    columns = (
        "page_table slice_no page_no status body chain_outcome attempts records".split()
    )
    expected = rows_of(read_responses(spark, services, Pull(1, PULLED_AT)), *columns)

    tables = make_landed_df(spark, "collection_pages", planner_pages), make_landed_df(
        spark, "report_pages", tracker_pages
    )
    assert rows_of(replay_page_tables(*tables, faultless), *columns) == expected
    assert {row[5] for row in expected} == {None, "complete", "loop"} | (
        set() if faultless else {"failed"}
    )


def test_long_out_of_order_chain_replays_in_few_steps_without_skew(spark, monkeypatch):
    def make_page(index):
        body = {
            "values": [{"filler": f"{index}." * 1500}],
            "nextCursor": str(index + 1) if index < 599 else None,
        }
        return make_collection_page(
            "long",
            [],
            body=json.dumps(body),
            request_cursor=str(index) if index else None,
        )

    def materialize_spy(df, **metrics):
        steps.append(materialize_measured(df, **metrics))
        return steps[-1]

    steps = []
    responses = make_landed_df(
        spark, "collection_pages", [make_page(i * 7 % 600) for i in range(600)]
    )
    monkeypatch.setattr(replay, "materialize_measured", materialize_spy)
    with settings(spark, LARGE_DATA_CONF):
        replayed = rows_of(
            replay_collections(responses), "page_no", "request_cursor", "chain_outcome"
        )
    assert replayed == [
        (n + 1, str(n) if n else None, "complete" if n == 599 else None)
        for n in range(600)
    ]
    assert len(steps) == 5
    for step_df, _ in steps:
        rows_per_file = [
            row_count
            for _, row_count in rows_of(step_df.groupBy("_metadata.file_path").count())
        ]
        assert max(rows_per_file) < sum(rows_per_file) / 4


@pytest.mark.parametrize(("attempts", "outcome"), [(2, "failed"), (7, "complete")])
def test_replay_respects_max_attempts(spark, attempts, outcome):
    responses = [
        make_collection_page("people", [], status=status)
        for status in [500] * 6 + [200]
    ]
    replayed = replay_collections(
        make_landed_df(spark, "collection_pages", responses), attempts
    )
    assert rows_of(
        summarize_chain_outcomes(replayed, COLLECTION_CHAIN_KEY), "outcome", "attempts"
    ) == [(outcome, attempts)]

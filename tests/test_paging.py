"""Tests for paginated API ingestion using stub fetch functions. No network connections are opened."""

from __future__ import annotations

import io
import json
from datetime import date
from urllib.error import HTTPError

import pytest

from hourloom.plans.audits import page_audit, pages_to_refetch
from hourloom.plans.runs import pull_and_sync_dataset
from hourloom.sources.connector import Pull, Services, read_responses
from hourloom.sources.http import PlannerApi, TrackerApi
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import collection_record_texts
from hourloom.sources.paging import Request, Response, RetryPolicy
from hourloom.sync.manifest import sync_landing
from hourloom.sync.pull import land_pull, required_collections, next_pull, pull_and_sync
from tests.support import (
    NO_BACKOFF,
    PULLED_AT,
    make_collection_page,
    data_files,
    make_report_page,
    rows_of,
    write_landing,
)

PULL = Pull(1, PULLED_AT)


def planner_responses(spark, fetch, endpoints, **options):
    services = Services(fetch, None, dict.fromkeys(endpoints), **options)
    return read_responses(spark, services, PULL).filter(
        "page_table = 'collection_pages'"
    )


def read_two_days(landing, planner, tracker):
    collections = required_collections(landing.table("sync_manifest"))
    services = Services(
        planner,
        tracker,
        collections,
        date(2024, 3, 4),
        date(2024, 3, 5),
        retry=NO_BACKOFF,
    )
    return read_responses(landing.spark, services, next_pull(landing))


def test_pagination_continues_past_empty_page_and_preserves_page_order(spark, tmp_path):
    def fetch(request):
        cursor = request.parameters["cursor"]
        values = [] if cursor == "a" else [dict(request.parameters)]
        return Response(
            200,
            json.dumps(
                {"values": values, "nextCursor": {None: "a", "a": "b", "b": ""}[cursor]}
            ),
        )

    (tmp_path / "collection_pages.json").mkdir()
    landing = LandingZone(spark, tmp_path)
    outcomes = land_pull(
        planner_responses(spark, fetch, ["people"], parameters={"archived": True}),
        landing,
    )
    assert rows_of(outcomes, "outcome", "pages", "attempts", "records") == [
        ("complete", 3, 3, 2)
    ]
    pages = landing.table("collection_pages")
    assert [row[1:] for row in rows_of(pages, "seq", "page_no", "pulled_at")] == [
        (n, PULLED_AT) for n in (1, 2, 3)
    ]
    sent_params = [
        json.loads(text)
        for _, text in rows_of(collection_record_texts(pages), "page_no", "record")
    ]
    assert sent_params == [
        {"limit": 200, "archived": True, "cursor": cursor} for cursor in (None, "b")
    ]


def test_chain_outcomes_and_attempt_counts_with_retries(spark, tmp_path):
    def fetch(request):
        statuses = {
            "flaky": [429, None, 200],
            "down": [500] * 5 + [200],
            "denied": [401, 200],
            "looping": [200],
        }
        endpoint = request.chain["endpoint"]
        return Response(
            statuses[endpoint][request.attempt],
            '{"nextCursor": "x"}' if endpoint == "looping" else "{}",
        )

    retry = RetryPolicy(first_wait=0, throttle_wait=0, final_statuses=frozenset({401}))
    responses = planner_responses(
        spark, fetch, ["denied", "down", "flaky", "looping"], retry=retry
    )
    assert rows_of(
        land_pull(responses, LandingZone(spark, tmp_path)),
        "endpoint",
        "outcome",
        "attempts",
    ) == [
        ("denied", "failed", 1),
        ("down", "failed", 5),
        ("flaky", "complete", 3),
        ("looping", "loop", 2),
    ]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (
            "day > DATE '2024-05-30' AND day <= '2024-06-01'",
            ["2024-05-31", "2024-06-01"],
        ),
        (
            "day IN (DATE '2024-04-01', DATE '2024-01-01') AND status = 200",
            ["2024-04-01"],
        ),
        ("endpoint = 'teams'", ["teams"]),
        ("endpoint = 'unknown'", []),
    ],
)
def test_filter_pushdown_prunes_requests(spark, tmp_path, condition, expected):
    def fetch(request):
        (
            tmp_path
            / (request.chain.get("endpoint") or request.parameters["range_start"][:10])
        ).touch()
        return Response(200, "{}")

    responses = read_responses(
        spark, Services(fetch, fetch, {"people": None, "teams": None}), PULL
    )
    assert responses.filter(condition).count() == len(expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == expected


def test_exponential_backoff_is_capped_and_adds_delay_when_throttled():
    assert [RetryPolicy().wait_after(attempt, 500) for attempt in (0, 1, 2, 9)] == [
        1,
        2,
        4,
        30,
    ]
    assert RetryPolicy().wait_after(0, 429) == 3


def test_trailing_window_is_split_into_91_daily_slices_across_partitions(spark):
    responses = read_responses(
        spark, Services(None, lambda request: Response(200, "{}"), {}, tasks=7), PULL
    )
    slices = rows_of(
        responses.selectExpr(
            "slice_no", "range_start", "range_end", "spark_partition_id()"
        )
    )
    assert slices[0] == (0, "2024-04-01T00:00:00.000Z", "2024-04-01T23:59:59.999Z", 0)
    assert slices[-1] == (90, "2024-06-30T00:00:00.000Z", "2024-06-30T23:59:59.999Z", 6)


def test_pulls_land_as_successive_extracts_that_can_be_synced(
    spark, tmp_path, warehouse
):
    def planner(request):
        return Response(
            200,
            json.dumps({"values": [{"id": 7, "email": "a@x.test", "name": "Atlas"}]}),
        )

    def tracker(request):
        day = request.parameters["range_start"][:10]
        extract_no = request.chain["extract_no"]
        entries = [
            {"_id": day, "userEmail": "a@x.test", "description": f"pull {extract_no}"}
        ]
        return Response(200, json.dumps({"timeentries": entries}))

    manifest = {
        "table_name": "time",
        "run_order": 1,
        "endpoint": "report",
        "source_kind": "tracker",
    }
    (tmp_path / "sync_manifest.json").write_text(json.dumps(manifest))
    landing = LandingZone(spark, tmp_path)
    for _ in range(2):
        outcomes = land_pull(read_two_days(landing, planner, tracker), landing)
    assert rows_of(outcomes, "endpoint") == [
        ("people",),
        ("projects",),
        ("report",),
        ("report",),
    ]
    sync_landing(landing, warehouse).raise_for_error()
    stored = rows_of(
        warehouse.read("time"), "entry_id", "description", "plan_person_id"
    )
    assert stored == [("2024-03-04", "pull 2", 7), ("2024-03-05", "pull 2", 7)]


def test_failed_pull_leaves_warehouse_unchanged_and_appears_in_audits(
    spark, tmp_path, warehouse
):
    def run_sync(failing):
        def planner(request):
            team = request.parameters.get("team", "1")
            people = json.dumps(
                {"values": [{"id": int(team), "email": f"{team}@x.test"}]}
            )
            return Response(500, "") if team in failing else Response(200, people)

        def tracker(request):
            day = request.parameters["range_start"][:10]
            entries = json.dumps(
                {"timeentries": [{"_id": day, "userEmail": "2@x.test"}]}
            )
            return Response(503, "") if day in failing else Response(200, entries)

        responses = read_two_days(landing, planner, tracker)
        return pull_and_sync(
            landing.table("sync_manifest"), responses, landing, warehouse, True
        ).as_dict()

    manifest = [
        {"table_name": "time", "run_order": 1, "source_kind": "tracker"},
        {
            "table_name": "people",
            "run_order": 2,
            "endpoint": "people",
            "slices": [{"team": "1"}, {"team": "2"}],
        },
    ]
    (tmp_path / "sync_manifest.json").write_text("\n".join(map(json.dumps, manifest)))
    landing = LandingZone(spark, tmp_path)
    assert run_sync(failing=[]) == {
        "status": "ok",
        "total_rows": 4,
        "per_table": {"time": 2, "people": 2},
    }
    files_before = data_files(warehouse, *warehouse.tables())

    message = run_sync(failing=["2"])["message"]
    assert (
        message
        == "time was not synced: the request for people (pull 2, slice 1, page 1) failed"
    )
    assert (
        "the report (pull 3, slice 1, page 1)"
        in run_sync(failing=["2024-03-05"])["message"]
    )
    assert (
        sync_landing(landing, warehouse, full_refresh=True).as_dict()["status"]
        == "error"
    )
    assert data_files(warehouse, *warehouse.tables()) == files_before
    assert rows_of(warehouse.read("time"), "plan_person_id") == [(2,), (2,)]

    lost_pages_df = page_audit(spark, str(tmp_path)).filter("lost_pages > 0")
    assert rows_of(lost_pages_df, "extract_no", "endpoint", "errors") == [
        (2, "people", 5),
        (3, "report", 5),
    ]
    assert rows_of(pages_to_refetch(spark, str(tmp_path))) == [(3, 1, 1, None)]


def test_replayed_run_stops_at_first_table_with_failed_chain(spark, tmp_path):
    def make_teams_page(extract_no):
        return make_collection_page(
            "teams",
            [],
            body='{"values": [{"id": 1}], "nextCursor": "lost"}',
            extract_no=extract_no,
        )

    source_kinds = {
        "people": None,
        "plan_actuals": None,
        "clients": None,
        "teams": None,
        "time": "tracker",
    }
    landing_dir = write_landing(
        tmp_path,
        sync_manifest=[
            {
                "table_name": name,
                "run_order": order,
                "endpoint": name,
                "source_kind": source_kinds[name],
            }
            for order, name in enumerate(source_kinds)
        ],
        collection_pages=[
            *[make_collection_page("people", [], status=500)] * 6,
            make_collection_page("people", [{"id": 1}, {"id": 2}, {}]),
            make_collection_page("people", [{"id": 3}], extract_no=2),
            make_teams_page(1),
            make_teams_page(2),
        ],
        report_pages=[
            make_report_page([{"_id": "a"}], page_size=1),
            make_report_page([], extract_no=2),
        ],
    )
    assert rows_of(pull_and_sync_dataset(spark, landing_dir)) == [
        (1, "clients", "synced", 0, None),
        (1, "people", "synced", 3, 2),
        (1, "teams", "synced", 1, 1),
        (1, "time", "synced", 1, 1),
        (2, "clients", "synced", 0, None),
        (2, "people", "synced", 1, 1),
        (2, "teams", "failed", None, 1),
        (2, "time", "skipped", None, 1),
    ]


class FakeHttpResponse(io.BytesIO):
    status = 200


def test_http_requests_include_parameters_and_headers(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        "urllib.request.urlopen",
        lambda request, timeout: sent_requests.append(request)
        or FakeHttpResponse(b"{}"),
    )
    # Dummy token, not a real credential.
    planner = PlannerApi(
        "https://planner.test/",
        {"Authorization": "Bearer made-up"},
        {"leave": "time-offs/leave"},
    )
    assert planner(
        Request({"endpoint": "leave"}, {"limit": 200, "cursor": None}, 0)
    ) == Response(200, "{}")
    assert (
        sent_requests[0].full_url == "https://planner.test/time-offs/leave/?limit=200"
    )
    assert sent_requests[0].get_header(
        "Authorization"
    ) == "Bearer made-up" and "made-up" not in repr(planner)

    params = {"range_start": "from", "range_end": "to", "page": 2, "page_size": 50}
    TrackerApi("https://tracker.test/report")(Request({}, params, 0))
    payload = json.loads(sent_requests[1].data)
    assert (
        sent_requests[1].get_method(),
        payload["dateRangeEnd"],
        payload["detailedFilter"]["page"],
    ) == ("POST", "to", 2)


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("", 429, "", {}, None), 429), (TimeoutError(), None)],
)
def test_http_errors_are_converted_to_responses(monkeypatch, error, status):
    def raise_error(request, timeout):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", raise_error)
    assert (
        PlannerApi("https://planner.test")(
            Request({"endpoint": "people"}, {}, 0)
        ).status
        == status
    )

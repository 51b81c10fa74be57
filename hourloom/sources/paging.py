"""Pagination logic of the two services, for a single page chain.

Each request depends on the previous response, so a chain's pages are fetched sequentially and yielded as
they arrive. The caller supplies the fetch function. Every attempt produces a row, including failed ones,
and the last row of a chain records its outcome.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from itertools import count
from typing import Any, NamedTuple

from hourloom.sources.outcomes import COMPLETE, FAILED, LOOP
from hourloom.sources.pages import (
    COLLECTION_RECORDS_FIELD,
    NEXT_CURSOR_FIELD,
    REPORT_RECORDS_FIELD,
)

# Default page size requested from each service.
COLLECTION_PAGE_LIMIT = 200
REPORT_PAGE_SIZE = 1000


class Request(NamedTuple):
    """A single attempt to fetch a page. `chain` describes its extract and slice, and `attempt` is zero-based."""

    chain: Mapping[str, Any]
    parameters: Mapping[str, Any]
    attempt: int


class Response(NamedTuple):
    """An HTTP response. `status` is None on timeout. `page_size` is set if the service overrides the requested size."""

    status: int | None
    body: str | None
    page_size: int | None = None


# Sends a request. Returns None if there is no response and retrying cannot produce one.
Fetch = Callable[[Request], Response | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per request and exponential backoff settings, in seconds."""

    attempts: int = 5
    first_wait: float = 1
    longest_wait: float = 30
    throttle_wait: float = 2
    final_statuses: frozenset[int] = frozenset()

    def wait_after(self, attempt: int, status: int | None) -> float:
        throttle_delay = (
            self.throttle_wait if status == HTTPStatus.TOO_MANY_REQUESTS else 0
        )
        return min(self.first_wait * 2**attempt, self.longest_wait) + throttle_delay


class _RequestResult(NamedTuple):
    """All responses to one request, and the parsed body of the last one if it was valid."""

    responses: list[Response]
    document: dict[str, Any] | None = None

    def records(self, records_field: str) -> int | None:
        if self.document is None:
            return None
        items = self.document.get(records_field)
        return (
            sum(isinstance(item, dict) for item in items)
            if isinstance(items, list)
            else 0
        )

    def rows(
        self, request: dict[str, Any], record_count: int | None, outcome: str | None
    ) -> list[dict[str, Any]]:
        """Return one row per attempt. A request with no response still gets a row to record its outcome."""
        rows = [
            response._asdict() | request | {"attempts": 1}
            for response in self.responses
        ]
        *failed_rows, last_row = rows or [request | {"attempts": 0}]
        return [
            *failed_rows,
            last_row
            | {
                "records": record_count,
                "chain_outcome": FAILED if self.document is None else outcome,
            },
        ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_valid_response(response: Response) -> dict[str, Any] | None:
    if response.status != HTTPStatus.OK or response.body is None:
        return None
    try:
        document = json.loads(response.body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def _fetch_with_retries(
    fetch: Fetch,
    retry_policy: RetryPolicy,
    chain: Mapping[str, Any],
    parameters: Mapping[str, Any],
) -> _RequestResult:
    responses = []
    for attempt in range(retry_policy.attempts):
        if responses:
            time.sleep(retry_policy.wait_after(attempt - 1, responses[-1].status))
        if (response := fetch(Request(chain, parameters, attempt))) is None:
            break
        responses.append(response)
        if (document := _parse_valid_response(response)) is not None:
            return _RequestResult(responses, document)
        if response.status in retry_policy.final_statuses:
            break
    return _RequestResult(responses)


def paginate_by_cursor(
    fetch: Fetch,
    retry_policy: RetryPolicy,
    chain: Mapping[str, Any],
    parameters: Mapping[str, Any],
) -> Iterator[dict]:
    """Follow each response's next cursor, even past an empty page, until the cursor is missing or repeats."""
    cursor, seen_cursors, outcome = None, set(), None
    for page_no in count(1):
        seen_cursors.add(cursor)
        result = _fetch_with_retries(
            fetch, retry_policy, chain, {**parameters, "cursor": cursor}
        )
        request = {"page_no": page_no, "request_cursor": cursor}
        cursor = (result.document or {}).get(NEXT_CURSOR_FIELD)
        if not cursor or not isinstance(cursor, str):
            outcome = COMPLETE
        elif cursor in seen_cursors:
            outcome = LOOP
        yield from result.rows(
            request, result.records(COLLECTION_RECORDS_FIELD), outcome
        )
        if outcome:
            return


def paginate_by_page_number(
    fetch: Fetch, retry_policy: RetryPolicy, chain: Mapping[str, Any], page_size: int
) -> Iterator[dict]:
    """Request consecutive pages of the chain's date range, from page 1 through the first short page."""
    date_range = {name: chain[name] for name in ("range_start", "range_end")}
    for page_no in count(1):
        result = _fetch_with_retries(
            fetch,
            retry_policy,
            chain,
            {**date_range, "page": page_no, "page_size": page_size},
        )
        record_count = result.records(REPORT_RECORDS_FIELD)
        if record_count is not None and result.responses[-1].page_size is not None:
            page_size = result.responses[-1].page_size
        outcome = COMPLETE if not record_count or record_count < page_size else None
        yield from result.rows(
            {"page_no": page_no, "page_size": page_size}, record_count, outcome
        )
        if outcome:
            return

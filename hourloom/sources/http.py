"""HTTP clients for the planner and tracker APIs. Credentials are passed in `headers`."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode

from hourloom.sources.paging import Request, Response


def _send_request(
    url: str, payload: bytes | None, headers: Mapping[str, str], timeout: float
) -> Response:
    http_request = urllib.request.Request(url, payload)
    for name, value in headers.items():
        # Do not forward headers on redirects, which could leak credentials to another host.
        http_request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(http_request, timeout=timeout) as http_response:
            return Response(
                http_response.status, http_response.read().decode(errors="replace")
            )
    except HTTPError as error:
        return Response(error.code, None)
    except (OSError, HTTPException):
        return Response(None, None)


@dataclass(frozen=True)
class PlannerApi:
    """Fetches a collection page via GET. `paths` overrides the default `/<endpoint>/` path per endpoint."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    paths: Mapping[str, str] = field(default_factory=dict)
    timeout: float = 60

    def __call__(self, request: Request) -> Response:
        endpoint = request.chain["endpoint"]
        path = self.paths.get(endpoint, endpoint).strip("/")
        query = urlencode(
            {
                name: value
                for name, value in request.parameters.items()
                if value is not None
            }
        )
        return _send_request(
            f"{self.base_url.rstrip('/')}/{path}/?{query}",
            None,
            self.headers,
            self.timeout,
        )


@dataclass(frozen=True)
class TrackerApi:
    """Fetches a page of the detailed report via POST, sorted by date."""

    report_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 120

    def __call__(self, request: Request) -> Response:
        params = request.parameters
        # Request body expected by the tracker's detailed report endpoint.
        payload = {
            "dateRangeStart": params["range_start"],
            "dateRangeEnd": params["range_end"],
            "detailedFilter": {
                "page": params["page"],
                "pageSize": params["page_size"],
                "sortColumn": "DATE",
            },
            "exportType": "JSON",
            "includeTimeEntryIds": True,
        }
        headers = {"Content-Type": "application/json", **self.headers}
        return _send_request(
            self.report_url, json.dumps(payload).encode(), headers, self.timeout
        )

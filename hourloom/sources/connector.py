"""Batch and streaming Spark data source for the planner and tracker APIs.

Each row is one HTTP response, including failures. A chain is the sequence of pages for one collection slice
or one report day. Chains are distributed across input partitions and fetched in parallel on the executors.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourloom.functions.times import LOOKBACK_DAYS, RANGE_END_SUFFIX, RANGE_START_SUFFIX
from hourloom.sources import paging
from hourloom.sources.data_source import Offset, PullStreamReader, load
from hourloom.sources.pages import PLANNER_PAGES, TRACKER_PAGES

RESPONSE_COLUMNS = """
    page_table string, seq bigint, extract_no bigint, pulled_at timestamp, endpoint string, slice_no bigint,
    day date, range_start string, range_end string, page_no bigint, request_cursor string, page_size bigint,
    status bigint, body string, chain_outcome string, attempts bigint, records bigint
"""

_RESPONSES_PER_CHAIN = 1 << 32
_CHARACTERS_PER_BATCH = 16 << 20
_CHARACTERS_PER_ROW = 1 << 10

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
}
_CHAIN_COLUMNS = {("page_table",), ("endpoint",), ("slice_no",), ("day",)}

Chain = dict[str, Any]


class Pull(NamedTuple):
    extract_no: int
    pulled_at: datetime


# Takes the previous pull (None on the first run) and returns the next pull, or None if none is due.
Schedule = Callable[[Pull | None], Pull | None]


def interval_schedule(interval: timedelta, first_extract: int = 1) -> Schedule:
    """Return a schedule that pulls immediately, then whenever `interval` has elapsed since the last pull."""

    def get_next_pull(last_pull: Pull | None) -> Pull | None:
        now = datetime.now(UTC)
        if last_pull is None:
            return Pull(first_extract, now)
        return (
            Pull(max(first_extract, last_pull.extract_no + 1), now)
            if now - last_pull.pulled_at >= interval
            else None
        )

    return get_next_pull


@dataclass(frozen=True)
class Services:
    """Fetch functions and request options for the planner and tracker APIs.

    `collections` maps each endpoint to its slices: sets of request parameters that together cover the
    collection. An endpoint without slices is fetched as a single chain. `parameters` are sent with every
    planner request. The report covers the 91 days ending on the pull date, unless overridden by `first_day`
    or `last_day`. `tasks` limits the number of concurrent requests.
    """

    planner: paging.Fetch
    tracker: paging.Fetch
    collections: Mapping[str, Sequence[Mapping[str, str]] | None]
    first_day: date | None = None
    last_day: date | None = None
    limit: int = paging.COLLECTION_PAGE_LIMIT
    page_size: int = paging.REPORT_PAGE_SIZE
    parameters: Mapping[str, Any] = field(default_factory=dict)
    retry: paging.RetryPolicy = paging.RetryPolicy()
    tasks: int = 4

    def chains(self, pull: Pull) -> list[Chain]:
        last_day = self.last_day or pull.pulled_at.astimezone(UTC).date()
        first_day = self.first_day or last_day - timedelta(LOOKBACK_DAYS)
        days = [
            first_day + timedelta(day_offset)
            for day_offset in range((last_day - first_day).days + 1)
        ]
        chains = [
            {
                "page_table": PLANNER_PAGES,
                "endpoint": endpoint,
                "slice_no": slice_no,
                "filters": filters,
            }
            for endpoint, slices in self.collections.items()
            for slice_no, filters in enumerate(slices or [{}])
        ]
        for slice_no, day in enumerate(days):
            dates = {
                "day": day,
                "range_start": f"{day}{RANGE_START_SUFFIX}",
                "range_end": f"{day}{RANGE_END_SUFFIX}",
            }
            chains.append({"page_table": TRACKER_PAGES, "slice_no": slice_no} | dates)
        return [
            pull._asdict() | chain | {"seq": index * _RESPONSES_PER_CHAIN}
            for index, chain in enumerate(chains)
        ]

    def responses(self, chain: Chain) -> Iterator[dict[str, Any]]:
        if chain["page_table"] == TRACKER_PAGES:
            rows = paging.paginate_by_page_number(
                self.tracker, self.retry, chain, self.page_size
            )
        else:
            parameters = {"limit": self.limit, **self.parameters, **chain["filters"]}
            rows = paging.paginate_by_cursor(
                self.planner, self.retry, chain, parameters
            )
        return (
            chain | row | {"seq": seq} for seq, row in enumerate(rows, chain["seq"])
        )


class _ChainReader:
    def __init__(self, services: Services, schema: StructType):
        self._services = services
        self._schema = to_arrow_schema(schema)

    def _dealt(self, chains: list[Chain]) -> list[list[Chain]]:
        num_partitions = max(1, min(self._services.tasks, len(chains)))
        return [chains[index::num_partitions] for index in range(num_partitions)]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_chars = [], 0
        for chain in partition.value:
            for row in self._services.responses(chain):
                rows.append(row)
                batch_chars += len(row.get("body") or "") + _CHARACTERS_PER_ROW
                if batch_chars >= _CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


def _matches_filter(chain: Chain, predicate: datasource.Filter) -> bool:
    value = chain.get(predicate.attribute[0])
    return value is not None and _COMPARISONS[type(predicate)](value, predicate.value)


class _PullReader(_ChainReader, datasource.DataSourceReader):
    def __init__(self, services: Services, schema: StructType, pull: Pull):
        super().__init__(services, schema)
        self._chains = services.chains(pull)

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _COMPARISONS
                and predicate.attribute in _CHAIN_COLUMNS
            ):
                self._chains = [
                    chain for chain in self._chains if _matches_filter(chain, predicate)
                ]
            else:
                yield predicate

    def partitions(self) -> Sequence[datasource.InputPartition]:
        return [
            datasource.InputPartition(chains) for chains in self._dealt(self._chains)
        ]


class _ScheduleReader(_ChainReader, PullStreamReader):
    def __init__(self, services: Services, schema: StructType, schedule: Schedule):
        super().__init__(services, schema)
        self._schedule = schedule

    @staticmethod
    def _pull(offset: Offset) -> Pull | None:
        return (
            Pull(offset["extract_no"], datetime.fromisoformat(offset["pulled_at"]))
            if offset
            else None
        )

    def following(self, offset: Offset) -> Offset | None:
        next_pull = self._schedule(self._pull(offset))
        return next_pull and {
            "extract_no": next_pull.extract_no,
            "pulled_at": next_pull.pulled_at.isoformat(),
        }

    def work(self, end: Offset) -> Sequence[list[Chain]]:
        return self._dealt(self._services.chains(self._pull(end)))


def read_responses(spark: SparkSession, services: Services, pull: Pull) -> DataFrame:
    """Read the API responses for one pull.

    Every action repeats the requests, so use the DataFrame only once, to land the responses.

    Comparisons on `day`, `endpoint`, `slice_no` and `page_table` are pushed down, so excluded chains are never
    requested. `chain_outcome` is set on the last response of each chain, and `records` holds the record count
    of each successful response.
    """
    schema = StructType.fromDDL(RESPONSE_COLUMNS)
    return load(spark, _PullReader(services, schema, pull), schema)


def stream_responses(
    spark: SparkSession, services: Services, schedule: Schedule
) -> DataFrame:
    """Stream the API responses for each scheduled pull, with one full pull per micro-batch."""
    schema = StructType.fromDDL(RESPONSE_COLUMNS)
    return load(spark, _ScheduleReader(services, schema, schedule), schema)

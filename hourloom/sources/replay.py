"""Replay pagination with joins to find the landed responses that an extract would have used.

Another loader may have landed unreachable pages, redundant retries and cursor cycles. These functions keep
only the responses that pagination reaches and add the columns the connector would produce. Chains are not
traversed page by page: each request is evaluated independently, so a chain of any length is distributed
across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType

from hourloom.functions.json import get_member, cast_variant
from hourloom.functions.text import blank_to_null
from hourloom.functions.times import (
    DayRange,
    format_range_end,
    format_range_start,
    to_utc_date,
)
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.session import run_concurrently
from hourloom.sources import pages
from hourloom.sources.outcomes import COMPLETE, FAILED, LOOP
from hourloom.sources.paging import REPORT_PAGE_SIZE, RetryPolicy
from hourloom.storage import materialize, materialize_measured

# Sentinel for a chain's first request, which has no cursor. It cannot collide: an empty cursor ends the chain.
_START_CURSOR = ""
_JUMP_GROWTH_FACTOR = 4


def _summarize_requests(
    responses: DataFrame,
    chain_key: Sequence[str],
    records_field: str,
    next_request: Column,
    attempts: int,
    faultless: bool,
) -> DataFrame:
    """Return one row per `request`: the `first_seq` and `last_seq` used, its `records` and the next request (`sequel`)."""
    parsed = pages.parse_responses(responses)
    page_summary = struct(
        "seq",
        pages.record_count(records_field).alias("records"),
        next_request.alias("sequel"),
    )
    summaries = parsed.select(
        *chain_key, "request", "seq", when(col("good"), page_summary).alias("answer")
    )
    attempt_no = row_number().over(
        Window.partitionBy(*chain_key, "request").orderBy("seq")
    )
    ranked = (summaries.dropna(subset="answer") if faultless else summaries).withColumn(
        "attempt", attempt_no
    )
    first_valid = F.min("answer")
    return materialize(
        ranked.filter(col("attempt") <= attempts)
        .groupBy(*chain_key, "request")
        .agg(
            F.min("seq").alias("first_seq"),
            coalesce(first_valid["seq"], F.max("seq")).alias("last_seq"),
            *[first_valid[name].alias(name) for name in ("records", "sequel")],
        )
    )


def _chains(responses: DataFrame, chain_key: Sequence[str]) -> DataFrame:
    aggregates = (
        F.min("pulled_at").alias("began_at"),
        F.max("seq").alias("chain_seq"),
        count("*").alias("size"),
    )
    return responses.groupBy(*chain_key).agg(*aggregates)


def _reachable_requests(chains: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each `request` reachable by cursor from a chain's start, with the `page_no` where it is first reached.

    Uses pointer jumping: given the first n pages and each cursor's target n pages ahead, a few joins extend
    both to a multiple of n. A path longer than its chain's response count indicates a cycle.
    """
    chain_key = pages.COLLECTION_CHAIN_KEY
    page_no = col("page_no")
    target = col("target")
    start_pages = chains.select(
        *chain_key,
        lit(_START_CURSOR).alias("target"),
        lit(1).cast("bigint").alias("page_no"),
        "size",
    )
    jumps = requests.select(
        *chain_key, "request", col("sequel").alias("target")
    ).dropna(subset="target")
    pointers = union_by_name([start_pages, jumps])
    stride = 1
    max_page_no = 1
    while max_page_no == stride:
        jumps = pointers.filter(page_no.isNull()).select(
            *chain_key, col("request").alias("probe"), target.alias("next")
        )
        with_hops = pointers.withColumn("hops", array(target))
        for _ in range(_JUMP_GROWTH_FACTOR - 1):
            # Rows past the end of the chain keep their own cursor as the join key, to avoid skew on null keys.
            with_hops = with_hops.withColumn("probe", coalesce(target, col("hops")[0]))
            with_hops = lookup_join(with_hops, jumps, [*chain_key, "probe"])
            with_hops = with_hops.withColumn(
                "target", when(target.isNotNull(), col("next"))
            ).drop("next")
            with_hops = with_hops.withColumn("hops", array_append("hops", target))
        exploded = with_hops.select(
            *chain_key,
            "request",
            page_no,
            "size",
            posexplode("hops").alias("hop", "target"),
        )
        exploded = exploded.withColumn(
            "page_no", page_no + col("hop").cast("bigint") * stride
        )
        should_keep = coalesce(
            page_no <= col("size") + 1, col("hop") == _JUMP_GROWTH_FACTOR - 1
        )
        pointers, metrics = materialize_measured(
            exploded.filter(should_keep & target.isNotNull()).drop("hop"),
            last=F.max(page_no),
        )
        stride = stride * _JUMP_GROWTH_FACTOR
        max_page_no = metrics["last"]
    return (
        pointers.dropna(subset="page_no")
        .groupBy(*chain_key, target.alias("request"))
        .agg(F.min(page_no).alias("page_no"))
    )


def _select_replayed_responses(
    responses: DataFrame,
    replayed_requests: DataFrame,
    chain_key: Sequence[str],
    faultless: bool,
) -> DataFrame:
    """Return the responses used by the replayed requests. A request with none still gets a row to record its outcome."""
    replayed_requests = materialize(replayed_requests)
    is_last_attempt = col("seq") == col("last_seq")
    matched = lookup_join(
        responses.drop("page_no", "chain_outcome"),
        replayed_requests,
        [*chain_key, "request"],
        "inner",
    )
    matched = matched.filter(
        col("seq").between(col("first_seq"), col("last_seq"))
    ).withColumns(
        {
            name: when(is_last_attempt, col(name))
            for name in ("chain_outcome", "records")
        }
        | {"attempts": lit(1)}
    )
    defaults = (
        {"status": pages.HTTP_OK, "body": "{}", "records": 0, "attempts": 1}
        if faultless
        else {"attempts": 0}
    )
    placeholders = replayed_requests.filter(col("last_seq").isNull()).withColumns(
        {name: lit(value) for name, value in defaults.items()}
        | {"seq": col("chain_seq"), "pulled_at": col("began_at")}
    )
    combined = union_by_name([matched, placeholders]).withColumn(
        "attempts", col("attempts").cast("bigint")
    )
    return combined.drop(
        "request",
        "first_seq",
        "last_seq",
        "sequel",
        "began_at",
        "chain_seq",
        "size",
        "last_page",
    )


def _chain_outcome(faultless: bool) -> Column:
    outcome = when(col("records").isNull(), COMPLETE if faultless else FAILED)
    outcome = outcome.when(col("sequel").isNull(), COMPLETE).otherwise(LOOP)
    return when(col("page_no") == col("last_page"), outcome)


def replay_collections(
    responses: DataFrame, attempts: int = RetryPolicy.attempts, faultless: bool = False
) -> DataFrame:
    """Return the planner responses reached by following each chain's cursors, with pages renumbered.

    A request consumes its landed responses in arrival order until one is valid or `attempts` is exhausted.
    If `faultless`, it gets its first valid response immediately, or an empty final page if there is none.
    """
    chain_key = pages.COLLECTION_CHAIN_KEY
    cursor = col("request_cursor")
    keyed_responses = responses.filter(~cursor.eqNullSafe(_START_CURSOR)).withColumn(
        "request", coalesce(cursor, lit(_START_CURSOR))
    )
    next_cursor = blank_to_null(
        cast_variant(
            get_member("document", pages.NEXT_CURSOR_FIELD, "variant"), StringType()
        )
    )
    requests = _summarize_requests(
        keyed_responses,
        chain_key,
        pages.COLLECTION_RECORDS_FIELD,
        next_cursor,
        attempts,
        faultless,
    )
    chains = _chains(responses, chain_key)
    reachable = _reachable_requests(chains, requests)
    last_pages = (
        reachable.groupBy(*chain_key)
        .agg(F.max("page_no").alias("last_page"))
        .join(chains, list(chain_key))
    )
    replayed_requests = lookup_join(
        reachable.join(requests, [*chain_key, "request"], "left"), last_pages, chain_key
    )
    return _select_replayed_responses(
        keyed_responses,
        replayed_requests.withColumn("chain_outcome", _chain_outcome(faultless)),
        chain_key,
        faultless,
    )


def replay_report(
    responses: DataFrame, attempts: int = RetryPolicy.attempts, faultless: bool = False
) -> DataFrame:
    """Like `replay_collections`, for the tracker. A slice ends at the first page that is short or has no valid response.

    Each slice is assumed to have requested the full trailing window ending on the day the slice started.
    """
    chain_key = pages.REPORT_SLICE_KEY
    request = col("request")
    keyed_responses = responses.withColumn("request", col("page_no")).filter(
        request >= 1
    )
    next_page = when(~pages.is_short_page(), request + 1)
    chains = _chains(responses, chain_key)
    requests = _summarize_requests(
        keyed_responses,
        chain_key,
        pages.REPORT_RECORDS_FIELD,
        next_page,
        attempts,
        faultless,
    )
    full_pages = requests.dropna(subset="sequel")
    expected_requests = chains.select(*chain_key, lit(1).alias("request")).union(
        full_pages.select(*chain_key, "sequel")
    )
    request_results = expected_requests.join(requests, [*chain_key, "request"], "left")
    last_pages = (
        request_results.filter(col("sequel").isNull())
        .groupBy(*chain_key)
        .agg(F.min(request).alias("last_page"))
    )

    start_date, end_date = DayRange.trailing(to_utc_date("began_at"))
    replayed_requests = lookup_join(
        request_results, last_pages.join(chains, list(chain_key)), chain_key
    ).filter(request <= col("last_page"))
    replayed_requests = replayed_requests.withColumns(
        {
            "range_start": format_range_start(start_date),
            "range_end": format_range_end(end_date),
        }
    )
    replayed_requests = replayed_requests.withColumn("page_no", request).withColumn(
        "chain_outcome", _chain_outcome(faultless)
    )
    return _select_replayed_responses(
        keyed_responses, replayed_requests, chain_key, faultless
    ).fillna({"page_size": REPORT_PAGE_SIZE})


def replay_page_tables(
    collection_pages: DataFrame, report_pages: DataFrame, faultless: bool = False
) -> DataFrame:
    """Replay both page tables and union the results, which can replace the output of `read_responses`."""
    replays = [
        lambda: replay_collections(collection_pages, faultless=faultless),
        lambda: replay_report(report_pages, faultless=faultless),
    ]
    return pages.union_page_tables(
        *run_concurrently(collection_pages.sparkSession, replays)
    )

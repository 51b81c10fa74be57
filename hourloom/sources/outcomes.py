"""Pagination chain outcomes and failed request checks, used to prevent syncing from an incomplete pull."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, when

from hourloom.functions.numbers import total
from hourloom.operators.joins import union_by_name

COMPLETE = "complete"
FAILED = "failed"
LOOP = "loop"


class FailedPullError(RuntimeError):
    """Raised when a pull is missing required pages. `requests` maps each affected table to a failed request."""

    def __init__(self, requests: Mapping[str, str]):
        reasons = [
            f"{table} was not synced: the request for {request} failed"
            for table, request in requests.items()
        ]
        super().__init__("; ".join(reasons))
        self.requests = requests


def summarize_chain_outcomes(
    responses: DataFrame, chain_key: Sequence[str]
) -> DataFrame:
    """Return one row per chain with its `outcome`, successful `pages`, and total `attempts` and `records`."""
    return responses.groupBy(*chain_key).agg(
        F.max("chain_outcome").alias("outcome"),
        count("records").alias("pages"),
        F.sum("attempts").alias("attempts"),
        total("records").alias("records"),
    )


def has_outcomes(responses: DataFrame) -> bool:
    """Return whether the loader recorded chain outcomes for these responses."""
    return "chain_outcome" in responses.columns


def first_failure(responses: DataFrame) -> Column:
    """Return an aggregate describing the first request that failed a chain; null if none is recorded."""
    if not has_outcomes(responses):
        return F.max(lit(None).cast("string"))
    resource = coalesce(*{"endpoint"} & set(responses.columns), lit("the report"))
    description = format_string(
        "%s (pull %s, slice %s, page %s)", resource, "extract_no", "slice_no", "page_no"
    )
    return F.min(when(col("chain_outcome") == FAILED, description))


def require_no_failed_chains(table: str, *response_dfs: DataFrame) -> None:
    """Raise `FailedPullError` if the source responses for `table` contain a failed chain."""
    failures = [
        df.agg(first_failure(df).alias("request"))
        for df in response_dfs
        if has_outcomes(df)
    ]
    for (request,) in union_by_name(failures).dropna().collect() if failures else ():
        raise FailedPullError({table: request})

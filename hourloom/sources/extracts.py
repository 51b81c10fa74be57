"""Helpers for selecting rows by extract. Each extract is one pull from a service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    posexplode,
    sort_array,
    struct,
)

from hourloom.functions.times import to_utc_date
from hourloom.operators.dedupe import keep_first, newest_first


def _latest_extract_no(rows: DataFrame) -> Column:
    return rows.select(F.max("extract_no")).scalar()


def newest_extract(rows: DataFrame) -> DataFrame:
    """Return the rows from the latest pull. The subquery result is pushed down to skip older files."""
    return rows.filter(col("extract_no") == _latest_extract_no(rows))


def earlier_extracts(rows: DataFrame) -> DataFrame:
    """Return the rows from all pulls except the latest."""
    return rows.filter(col("extract_no") < _latest_extract_no(rows))


def oldest_extract(rows: DataFrame) -> DataFrame:
    return rows.filter(col("extract_no") == rows.select(F.min("extract_no")).scalar())


def last_pull_date(rows: DataFrame) -> Column:
    """Return the UTC date of the latest `pulled_at` as a scalar subquery."""
    return rows.select(to_utc_date(F.max("pulled_at"))).scalar()


def pull_dates(rows: DataFrame) -> DataFrame:
    """Return one row per `extract_no`, with its UTC pull date as `pulled_on`."""
    return rows.groupBy("extract_no").agg(
        to_utc_date(F.max("pulled_at")).alias("pulled_on")
    )


def get_adjacent_pulls(rows: DataFrame) -> DataFrame:
    """Return each `extract_no` with its `previous` and `next` pulls as (`extract_no`, `pulled_on`) structs."""
    sorted_pulls = pull_dates(rows).agg(
        sort_array(collect_list(struct("extract_no", "pulled_on"))).alias("pulls")
    )
    return sorted_pulls.select("pulls", posexplode("pulls")).select(
        "col.extract_no",
        get("pulls", col("pos") - 1).alias("previous"),
        get("pulls", col("pos") + 1).alias("next"),
    )


def get_current_records(rows: DataFrame) -> DataFrame:
    """Return the latest record per id in a planner table, as if each pull were upserted in order with no deletes."""
    order_by = [desc("extract_no"), *newest_first(rows), "seq"]
    return keep_first(rows.filter(col("id").isNotNull()), ["id"], order_by)

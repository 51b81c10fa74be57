"""Operators for date ranges with an inclusive `startDate` and `endDate`.

Reversed ranges and ranges with a null date are treated as empty. Ranges are clipped to the report period before
they are exploded, so one that runs until 2099 costs no more than one that spans the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from hourloom.functions.times import Period, is_workday, week_start
from hourloom.operators.joins import lookup_join

_DATE_BITS = 31


def _clip_to_period(ranges: DataFrame, period: Period) -> DataFrame:
    start, end = col("startDate"), col("endDate")
    period_start = lit(period.first)
    period_end = lit(period.last)
    return ranges.filter(
        (start <= end) & (start <= period_end) & (end >= period_start)
    ).withColumns(
        {"startDate": greatest(start, period_start), "endDate": least(end, period_end)}
    )


def explode_workdays(ranges: DataFrame, period: Period) -> DataFrame:
    """Explode each range into one row per workday `date` that it covers within the period."""
    days = _clip_to_period(ranges, period).withColumn(
        "date", explode(sequence("startDate", "endDate"))
    )
    return days.filter(is_workday("date")).drop("startDate", "endDate")


def explode_weeks(ranges: DataFrame, period: Period) -> DataFrame:
    """Explode each range into one row per `week_start` with a non-zero count of `workdays` within the period."""
    week_starts = sequence(week_start("startDate"), "endDate", expr("INTERVAL 7 DAYS"))
    first_day = greatest("startDate", "week_start")
    last_day = least("endDate", date_add("week_start", 4))
    return (
        _clip_to_period(ranges, period)
        .withColumn("week_start", explode(week_starts))
        .withColumn("workdays", datediff(last_day, first_day) + 1)
        .filter(col("workdays") > 0)
        .drop("startDate", "endDate")
    )


def join_covered_days(
    ranges: DataFrame, days: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each range to the days that share its join key and fall within the range.

    `days` must have one row per key and `date`. This limits each range to one match per calendar day,
    regardless of how many entries were aggregated into that day.
    """
    return lookup_join(ranges, days, on, "inner").filter(
        col("date").between(col("startDate"), col("endDate"))
    )


def max_over_covering_ranges(
    ranges: DataFrame, days: DataFrame, on: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct key and `date` in `days`, return the maximum `value_col` over the key's ranges that cover it.

    Each range is split into aligned blocks of 1, 2, 4, ... days, at most two per size, and the maximum is
    aggregated per block. Each date then looks up one block per size, regardless of how many ranges its key has.
    """
    levels = explode(sequence(lit(0), lit(_DATE_BITS))).alias("bits")

    def to_block_index(day: Column) -> Column:
        return call_function("shiftright", day, col("bits"))

    start, end = (unix_date(name).cast("bigint") for name in ("startDate", "endDate"))
    first_block = to_block_index(start - 1) + 1
    last_block = to_block_index(end + 1) - 1
    blocks = (
        ranges.select("*", levels)
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(*on, "bits", "block")
        .agg(F.max(value_col).alias(value_col))
    )
    probes = days.select("*", levels).withColumn(
        "block", to_block_index(unix_date("date").cast("bigint"))
    )
    # Force a sort-merge join: Spark's size estimates ignore `explode`, so it could wrongly choose a broadcast.
    joined = lookup_join(probes, blocks.hint("merge"), [*on, "bits", "block"])
    return joined.groupBy(*on, "date").agg(F.max(value_col).alias(value_col))


def coverage_steps(
    ranges: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per key with an array of dated changes to its active range count, for use with `is_covered`.

    Changes are summed per date first, so the array has at most one entry per calendar day. Keys with only
    empty ranges still get a row.
    """
    delta = when(col("startDate") <= col("endDate"), 1)
    start_event = struct(col("startDate").alias("date"), delta.alias("change"))
    end_event = struct(date_add("endDate", 1).alias("date"), (-delta).alias("change"))
    return (
        ranges.select(*keys, inline(array(start_event, end_event)))
        .groupBy(*keys, "date")
        .agg(F.sum("change").alias("change"))
        .groupBy(*keys)
        .agg(
            collect_list(when(col("change") != 0, struct("date", "change"))).alias(
                output_col
            )
        )
    )


def is_covered(day: Column, steps_col: str) -> Column:
    """Return whether `day` falls within any range encoded in `steps_col`. The result is never null."""
    steps_to_date = F.filter(steps_col, lambda step: step["date"] <= day)
    active_count = aggregate(
        steps_to_date, lit(0).cast("bigint"), lambda acc, step: acc + step["change"]
    )
    return coalesce(active_count > 0, lit(False))

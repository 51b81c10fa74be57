"""Overlap detection and sessionization for rows with a `start_time` and a later `end_time`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
)

from hourloom.storage import materialize

# Time grids for `find_overlapping_pairs`: cells start at 2^8 seconds and are 16 times wider at each level.
_FINEST_GRID_BITS = 8
_GRID_STEP_BITS = 4
_CELLS_PER_INTERVAL = 4


def _grid_cell(timestamp_col: str) -> Column:
    return call_function("shiftright", unix_seconds(timestamp_col), col("grid"))


def find_overlapping_pairs(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return overlapping intervals per key as structs `first` and `second`, each pair ordered by start and ID.

    Two intervals overlap if and only if the later start falls inside the earlier interval. Each interval
    is binned into the few cells it spans in a grid sized for its length, and each start is joined to its
    cell in every grid in use. This finds each pair once, compares only nearby intervals, and avoids
    skew from hot keys or multi-year intervals.
    """
    row_struct = struct(*df.columns)
    duration = unix_seconds("end_time") - unix_seconds("start_time") + 1
    grid_level = ceil(log2(duration / _CELLS_PER_INTERVAL) / _GRID_STEP_BITS)
    grid_bits = greatest(grid_level * _GRID_STEP_BITS, lit(_FINEST_GRID_BITS)).cast(
        "int"
    )
    df = materialize(df.withColumn("grid", grid_bits))

    cells = explode(sequence(_grid_cell("start_time"), _grid_cell("end_time")))
    spans_df = df.select(key, "grid", cells.alias("cell"), row_struct.alias("first"))
    grids_in_use = df.select(collect_set("grid")).scalar()
    starts_df = (
        df.withColumn("grid", grids_in_use)
        .withColumn("grid", explode("grid"))
        .select(
            key,
            "grid",
            _grid_cell("start_time").alias("cell"),
            row_struct.alias("second"),
        )
    )

    first, second = (
        struct(f"{side}.start_time", f"{side}.{id_col}") for side in ("first", "second")
    )
    # Force a sort-merge join: Spark's size estimates ignore `explode` and could wrongly trigger a broadcast.
    return (
        spans_df.join(starts_df.hint("merge"), [key, "grid", "cell"])
        .filter((first < second) & (col("second.start_time") < col("first.end_time")))
        .select("first", "second")
    )


def merge_into_sessions(df: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals at most `max_gap` apart into sessions, summing their `intervals` count.

    The result has the same columns as the input, so sessions can be merged again with later batches.
    Intervals that start in the same `max_gap`-wide bucket always share a session and are pre-aggregated
    before the shuffle. This leaves at most one row per key and bucket to sort, regardless of input size.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    aggregations = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("intervals").alias("intervals"),
    ]
    start_micros = unix_micros("start_time")
    buckets_df = df.groupBy(
        key, start_micros - pmod(start_micros, lit(gap_micros + 1))
    ).agg(*aggregations)

    window = Window.partitionBy(key).orderBy("start_time")
    latest_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = start_micros - unix_micros(latest_end) > gap_micros
    return (
        buckets_df.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(key, "session")
        .agg(*aggregations)
        .drop("session")
    )

"""Incremental sessionization of a stream of raw time entries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from hourloom.entries.facts import flatten
from hourloom.operators.intervals import merge_into_sessions
from hourloom.streaming.batches import (
    REMOVED,
    ChangeLog,
    MicroBatch,
    filter_by_keys,
    for_each_batch,
)
from hourloom.warehouse import Warehouse


def work_sessions(
    raw: DataFrame, warehouse: Warehouse, table: str, gap: timedelta
) -> DataStreamWriter:
    """Merge new intervals into each user's stored sessions. A late-arriving interval can combine two sessions.

    Intervals are deduplicated in the state store, and only changed sessions are written.
    """
    session_log = ChangeLog(table, ["user_id", "start_time"])

    def update_sessions(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_intervals = batch.materialize(
            batch_df.withColumn("intervals", lit(1).cast("bigint"))
        )
        stored = session_log.before(
            batch, new_intervals, filter_by_keys(new_intervals.select("user_id"))
        )
        merged = merge_into_sessions(new_intervals.union(stored), "user_id", gap)
        previous_counts = stored.select(
            *session_log.key, col("intervals").alias("before")
        )
        changed = merged.join(previous_counts, list(session_log.key), "full").filter(
            ~col("before").eqNullSafe(col("intervals"))
        )
        session_log.record(
            batch,
            changed.select(
                *new_intervals.columns, col("intervals").isNull().alias(REMOVED)
            ),
        )

    valid_entries = flatten(raw).filter(
        (col("user_id") != "") & (col("end_time") > col("start_time"))
    )
    return for_each_batch(
        valid_entries.select("user_id", "start_time", "end_time").dropDuplicates(),
        warehouse,
        table,
        update_sessions,
    )

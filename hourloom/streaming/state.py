"""Stateful deduplication: keep one row per key in Spark's state store and emit it only when it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

# Timestamps of the micro-batch in which a row arrived, and of the first micro-batch containing its key.
ARRIVED_AT = "arrived_at"
FIRST_SEEN_AT = "first_seen_at"


def keep_first_stateful(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Emit the first row per key, by `order_by`, among all rows seen so far. Requires update output mode.

    State is one row per key, and partial aggregation before the shuffle prevents hot keys. Update mode emits
    every key in a batch. The selected row carries its batch timestamp, which Spark stores in the checkpoint,
    so keys that received only duplicates or lower-priority rows can be filtered out.
    """
    sort_columns = [column.alias(f"rank_{i}") for i, column in enumerate(order_by)]
    value_columns = [ARRIVED_AT, *stream.drop(*keys).columns]
    return (
        stream.withColumn(ARRIVED_AT, current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct(*sort_columns, *value_columns)).alias("winner"),
            F.min(ARRIVED_AT).alias(FIRST_SEEN_AT),
        )
        .select(
            *keys,
            *[col("winner")[name].alias(name) for name in value_columns],
            FIRST_SEEN_AT,
        )
        .filter(col(ARRIVED_AT) == current_timestamp())
    )

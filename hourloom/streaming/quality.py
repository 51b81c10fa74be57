"""Streaming data quality counters for time entry pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from hourloom.entries.facts import ENTRY_KEY, flatten
from hourloom.entries.lookups import Lookups
from hourloom.functions.numbers import total
from hourloom.operators.joins import union_by_name
from hourloom.streaming.batches import (
    ChangeLog,
    MicroBatch,
    filter_by_keys,
    for_each_batch,
)
from hourloom.warehouse import Warehouse

_UNMATCHED_METRIC_FLAGS = {
    "unmatched_people": "person_matched_by_email",
    "unmatched_projects": "project_matched_by_name",
}


def quality_counters(
    raw: DataFrame, warehouse: Warehouse, table: str, lookups: Lookups
) -> DataStreamWriter:
    """Maintain one row of counters per pull, published after every batch. The state store tracks the ids seen."""
    counter_log = ChangeLog(table, ["extract_no"])
    has_id = col(ENTRY_KEY) != ""
    metrics = {
        "entries": lit(1),
        "seconds": col("duration_seconds"),
        "missing_ids": ~has_id,
        # Count every row with an id here; the first occurrence of each id is subtracted below.
        "duplicates": has_id,
        "missing_flags": col("billable").isNull(),
    }
    group_keys = ["extract_no", "user_email", "project_name"]

    def sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(keys).agg(
            *[total(name).alias(name) for name in df.drop(*keys).columns]
        )

    def update_counters(batch_df: DataFrame, batch: MicroBatch) -> None:
        linked = lookups.link(batch.materialize(sum_by_keys(batch_df, group_keys)))
        unmatched_counts = [
            when(~col(flag), col("entries")).alias(name)
            for name, flag in _UNMATCHED_METRIC_FLAGS.items()
        ]
        deltas = linked.select("extract_no", *metrics, *unmatched_counts)
        stored = counter_log.before(
            batch, deltas, filter_by_keys(deltas.select("extract_no"))
        )
        counter_log.record(batch, sum_by_keys(deltas.union(stored), ["extract_no"]))

    facts = flatten(raw, ["extract_no", "billable"])
    ids = facts.filter(has_id).select("extract_no", ENTRY_KEY)
    duplicate_adjustments = ids.dropDuplicates().select(
        "extract_no", lit(-1).alias("duplicates")
    )
    row_metrics = facts.select(
        *group_keys,
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()],
    )
    return for_each_batch(
        union_by_name([row_metrics, duplicate_adjustments]),
        warehouse,
        table,
        update_counters,
    )

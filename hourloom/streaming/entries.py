"""Streaming jobs that incrementally update tables from raw time entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hourloom.entries.facts import (
    EDITABLE_FIELDS,
    ENTRY_KEY,
    get_current_facts,
    flatten,
)
from hourloom.entries.lookups import Lookups
from hourloom.functions.numbers import total
from hourloom.operators.merge import Precedence
from hourloom.streaming.batches import (
    REMOVED,
    ChangeLog,
    MicroBatch,
    filter_by_keys,
    for_each_batch,
)
from hourloom.streaming.state import ARRIVED_AT, FIRST_SEEN_AT, keep_first_stateful
from hourloom.sync.merging import prepare_merge
from hourloom.sync.tables import LAST_WHOLE_EXTRACT
from hourloom.sync.time_entries import ENTRY_LAYOUT
from hourloom.warehouse import Warehouse

# Stored with each entry to determine whether an incoming row takes precedence over it.
ORIGIN_COLUMNS = ("extract_no", "seq")

_PROJECT_DAY_KEY = ("project_id", "date")
_AGGREGATE_INPUT_COLUMNS = (*_PROJECT_DAY_KEY, "duration_seconds", "is_billable")
_SUM_COLUMNS = ("entries", "seconds", "billable_seconds")


def takes_precedence(incoming: Column, stored: Column) -> Column:
    """Compare `ORIGIN_COLUMNS` structs: true if `incoming` is from a later pull, or earlier in the same pull."""
    incoming_pull = incoming["extract_no"]
    stored_pull = stored["extract_no"]
    return (incoming_pull > stored_pull) | (
        (incoming_pull == stored_pull) & (incoming["seq"] < stored["seq"])
    )


def entry_table(
    raw: DataFrame, warehouse: Warehouse, table: str, lookups: Lookups
) -> DataStreamWriter:
    """Upsert one linked fact per entry, from the latest pull containing it. An existing table keeps its columns.

    A batch sync does not store origin columns. Rows older than the last batch-synced pull never overwrite
    a stored entry. Any other row overwrites an entry that has no origin.
    """

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        last_synced_pull = lit(warehouse.notes(table).get(LAST_WHOLE_EXTRACT))

        def should_overwrite(incoming: Column, stored: Column) -> Column:
            is_stale = (incoming["extract_no"] < last_synced_pull).eqNullSafe(True)
            return ~is_stale & (
                stored["extract_no"].isNull() | takes_precedence(incoming, stored)
            )

        staged, row_count, metadata = batch.stage(
            table, lookups.link(get_current_facts(batch_df, ORIGIN_COLUMNS))
        )
        options = {
            "distinct": True,
            "precedence": Precedence(ORIGIN_COLUMNS, should_overwrite),
            "batch_rows": row_count,
        }
        prepare_merge(warehouse, table, staged, ENTRY_LAYOUT, **options).commit(
            **metadata
        )

    return for_each_batch(raw, warehouse, table, upsert_batch, takes_over=True)


def _signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    seconds = col("duration_seconds") * sign
    deltas = lit(sign), seconds, when(col("is_billable"), seconds)
    return entries.select(
        *_PROJECT_DAY_KEY,
        *[delta.alias(name) for delta, name in zip(deltas, _SUM_COLUMNS, strict=True)],
    )


def _sum_by_project_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_PROJECT_DAY_KEY).agg(
        *[total(name).alias(name) for name in _SUM_COLUMNS]
    )


def daily_project_totals(
    raw: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Maintain totals per project and date, retracting the previous contribution of a corrected entry.

    The state store identifies the entries with a new version and when they were first seen. The entry log
    is read only from that time onward, and only changed entries and totals are written.
    """
    entry_log = ChangeLog(f"{table}__entries", [ENTRY_KEY])
    totals_log = ChangeLog(table, _PROJECT_DAY_KEY)

    def update_totals(batch_df: DataFrame, batch: MicroBatch) -> None:
        latest_entries = batch.materialize(batch_df)
        current = latest_entries.select(ENTRY_KEY, *_AGGREGATE_INPUT_COLUMNS)
        min_first_seen = latest_entries.select(F.min(FIRST_SEEN_AT)).scalar()
        key_filter = filter_by_keys(latest_entries.select(ENTRY_KEY))
        previous = entry_log.before(
            batch,
            current,
            lambda log: key_filter(log.filter(col(ARRIVED_AT) >= min_first_seen)),
        )
        previous = previous.select(
            ENTRY_KEY, struct(*_AGGREGATE_INPUT_COLUMNS).alias("before")
        )
        is_changed = ~col("before").eqNullSafe(struct(*_AGGREGATE_INPUT_COLUMNS))
        changed = batch.materialize(
            latest_entries.join(previous, ENTRY_KEY, "left").filter(is_changed)
        )
        entry_log.record(
            batch, changed.select(ENTRY_KEY, *_AGGREGATE_INPUT_COLUMNS, ARRIVED_AT)
        )

        retractions = changed.dropna(subset="before").select("before.*")
        deltas = _sum_by_project_day(
            _signed_deltas(changed, +1).union(_signed_deltas(retractions, -1))
        )
        deltas = deltas.filter(exists(array(*_SUM_COLUMNS), lambda delta: delta != 0))
        stored = totals_log.before(
            batch, deltas, filter_by_keys(deltas.select("project_id"))
        )
        stored = stored.join(
            deltas.select(struct(*_PROJECT_DAY_KEY).alias("day")),
            struct(*_PROJECT_DAY_KEY) == col("day"),
            "left_semi",
        )
        totals_log.record(
            batch,
            _sum_by_project_day(deltas.union(stored)).withColumn(
                REMOVED, col("entries") == 0
            ),
        )

    facts = flatten(raw, ORIGIN_COLUMNS).select(
        ENTRY_KEY, *ORIGIN_COLUMNS, *_AGGREGATE_INPUT_COLUMNS
    )
    latest_entries = keep_first_stateful(
        facts, [ENTRY_KEY], [-col("extract_no"), col("seq")]
    )
    return for_each_batch(latest_entries, warehouse, table, update_totals)


def entry_sightings(
    raw: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Snapshot each entry's editable fields as first seen in each pull. A batch reads only the state for its keys."""
    snapshot_log = ChangeLog(table, [ENTRY_KEY, "extract_no"])
    facts = (
        flatten(raw, ORIGIN_COLUMNS)
        .filter(col(ENTRY_KEY) != "")
        .select(ENTRY_KEY, *ORIGIN_COLUMNS, *EDITABLE_FIELDS)
    )
    first_records = keep_first_stateful(facts, snapshot_log.key, [col("seq")]).select(
        *facts.columns
    )
    return for_each_batch(
        first_records,
        warehouse,
        table,
        lambda batch_df, batch: snapshot_log.record(batch, batch_df),
    )


def revised_entries(snapshots: DataFrame) -> DataFrame:
    """Return the entries that changed after their first pull, given the table written by `entry_sightings`."""
    editable_values = struct(*EDITABLE_FIELDS)
    is_revised = editable_values != lag(editable_values).over(
        Window.partitionBy(ENTRY_KEY).orderBy("extract_no")
    )
    return (
        snapshots.withColumn("revised_in", when(is_revised, col("extract_no")))
        .groupBy(ENTRY_KEY)
        .agg(
            count("*").alias("sightings"),
            count("revised_in").alias("revisions"),
            F.min("extract_no").alias("first_extract"),
            F.max("revised_in").alias("last_revised_in"),
            min_by("duration_seconds", "extract_no").alias("first_seconds"),
            max_by("duration_seconds", "extract_no").alias("last_seconds"),
        )
        .filter(col("revisions") > 0)
    )

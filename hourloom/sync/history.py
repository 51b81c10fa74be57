"""Merge typed pulls into a table sequentially and report change statistics for each pull."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from hourloom.entries.facts import FACT_SCHEMA
from hourloom.entries.lookups import Lookups, is_linked
from hourloom.functions.numbers import total
from hourloom.layouts import KeyRanges
from hourloom.session import create_summary_df
from hourloom.sources.schemas import RECORD_KEY
from hourloom.sync.merging import PartitionChanges
from hourloom.sync.tables import has_later_pull, pull_metadata, upsert_table
from hourloom.sync.time_entries import ENTRY_LAYOUT, sync_entries
from hourloom.warehouse import Warehouse

_LANDING_COLUMNS = ("seq", "extract_no")
_MONTH_STATS_SCHEMA = """
    extract_no bigint, entry_month string, inserted bigint, edited bigint, moved_in bigint, moved_out bigint,
    rewritten boolean, entries bigint, seconds bigint, linked_entries bigint
"""
_RECORD_STATS_SCHEMA = "extract_no bigint, inserted bigint, edited bigint, unchanged bigint, stored_rows bigint"


def _pending_pulls(
    warehouse: Warehouse, table: str, landed: DataFrame
) -> list[tuple[int, DataFrame]]:
    pull_numbers = sorted(
        extract_no for (extract_no,) in landed.select("extract_no").distinct().collect()
    )
    return [
        (n, landed.filter(col("extract_no") == n))
        for n in pull_numbers
        if not has_later_pull(warehouse, table, n)
    ]


def sync_entry_history(
    warehouse: Warehouse, table: str, raw: DataFrame, lookups: Lookups
) -> DataFrame:
    """Sync each pull of raw entries into a table partitioned by month, starting from the table's last pull.

    Return one row per pull and month that had entries before or after that pull. Each row counts the entries
    `inserted`, `edited` in place, `moved_in` and `moved_out`, and reports whether the month was `rewritten`
    and its totals after the merge. Totals are recomputed only for rewritten months.
    """
    if not warehouse.exists(table):
        warehouse.create(
            table, StructType.fromDDL(FACT_SCHEMA), ENTRY_LAYOUT.sized_for(raw.count())
        )
    month_col, totals, stats_rows = col(ENTRY_LAYOUT.partition_column), {}, []
    for extract_no, pull in _pending_pulls(warehouse, table, raw):
        changes = sync_entries(warehouse, table, pull, lookups).merge.changes
        totals = {
            month: sums
            for month, sums in totals.items()
            if not changes.get(month, PartitionChanges()).rewritten
        }
        entries_to_aggregate = warehouse.spark.table(warehouse.name(table)).filter(
            ~month_col.isin(*totals)
        )
        new_totals = entries_to_aggregate.groupBy(month_col).agg(
            count("*"), total("duration_seconds"), count_if(is_linked())
        )
        totals |= {month: sums for month, *sums in new_totals.collect()}
        for month in sorted({*totals, *changes}):
            month_changes = changes.get(month, PartitionChanges())
            change_stats = (
                month_changes.inserted,
                month_changes.edited,
                month_changes.moved_in,
                month_changes.moved_out,
                month_changes.rewritten,
            )
            stats_rows.append(
                (extract_no, month, *change_stats, *totals.get(month, (0, 0, 0)))
            )
    return create_summary_df(warehouse.spark, stats_rows, _MONTH_STATS_SCHEMA)


def sync_record_history(
    warehouse: Warehouse, table: str, records: DataFrame
) -> DataFrame:
    """Upsert each pull of typed planner records into a table partitioned by id range, starting from its last pull.

    Return one row per pull with counts of `inserted`, `edited` and `unchanged` ids, and the resulting `stored_rows`.
    """
    if not warehouse.exists(table):
        schema = records.drop(*_LANDING_COLUMNS).schema
        warehouse.create(
            table, schema, KeyRanges(RECORD_KEY).sized_for(records.count())
        )
    stats_rows = []
    for extract_no, pull in _pending_pulls(warehouse, table, records):
        partition_changes = upsert_table(
            warehouse, table, pull, RECORD_KEY, "seq", unstored=_LANDING_COLUMNS
        ).changes.values()
        warehouse.note(table, **pull_metadata(warehouse, table, extract_no))
        total_changes = PartitionChanges(
            *map(sum, zip(*partition_changes, strict=True))
        )
        stats_rows.append(
            (
                extract_no,
                total_changes.inserted,
                total_changes.edited,
                total_changes.unchanged,
                warehouse.count(table),
            )
        )
    return create_summary_df(warehouse.spark, stats_rows, _RECORD_STATS_SCHEMA)

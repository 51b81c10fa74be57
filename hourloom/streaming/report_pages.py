"""Incrementally update the entry table from a stream of tracker responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from hourloom.entries.facts import ENTRY_KEY, flatten, get_latest_entries
from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.sources import pages
from hourloom.streaming.batches import MicroBatch, for_each_batch
from hourloom.streaming.entries import ORIGIN_COLUMNS, takes_precedence
from hourloom.streaming.page_ledger import (
    is_reclassified,
    filter_records_by_responses,
    ingest_responses,
)
from hourloom.sync.merging import prepare_replacement
from hourloom.sync.time_entries import ENTRY_LAYOUT
from hourloom.warehouse import Warehouse


def _extract_facts(good: DataFrame) -> DataFrame:
    return flatten(pages.raw_entries(good), ["response", *ORIGIN_COLUMNS])


def _ledger_rows(good: DataFrame) -> DataFrame:
    return good.select(
        "response", *pages.REPORT_PAGE_KEY, pages.is_short_page().alias("short")
    )


def _select_effective_pages(responses: DataFrame) -> DataFrame:
    first_responses = keep_first(responses, pages.REPORT_PAGE_KEY, ["response"])
    return first_responses.join(
        pages.pages_after_last(first_responses, first_responses.filter("short")),
        list(pages.REPORT_PAGE_KEY),
        "left_anti",
    )


def _filter_new_or_superseding(
    incoming: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Return the incoming rows that are new or supersede a stored row. Expects one incoming row per entry."""
    if stored is None:
        return incoming
    # A crash during a partition move can duplicate an entry. Comparing with the older copy lets the merge repair it.
    oldest_origins = stored.groupBy(ENTRY_KEY).agg(
        F.min(struct(*ORIGIN_COLUMNS)).alias("stored")
    )
    should_upsert = col("stored").isNull() | takes_precedence(
        struct(*ORIGIN_COLUMNS), col("stored")
    )
    return (
        incoming.join(oldest_origins, ENTRY_KEY, "left")
        .filter(should_upsert)
        .select(*incoming.columns)
    )


def fact_table(
    responses: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Maintain one fact per entry, using its first record in the latest pull containing it."""

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        candidates, previous_records, ledger = ingest_responses(
            batch_df,
            batch,
            table,
            _extract_facts,
            _ledger_rows,
            _select_effective_pages,
        )
        stored = warehouse.get(table)
        reclassified = ledger.filter(is_reclassified())
        invalidated_key_dfs = []
        if stored is not None and not reclassified.isEmpty():
            affected_keys = batch.materialize(
                filter_records_by_responses(previous_records, reclassified)
                .select(ENTRY_KEY)
                .dropna()
                .distinct()
            )
            stored = stored.join(affected_keys, ENTRY_KEY, "left_anti")
            invalidated_key_dfs = [affected_keys]
            candidates = candidates.unionByName(
                lookup_join(previous_records, affected_keys, ENTRY_KEY, "left_semi")
            )

        effective_records = filter_records_by_responses(
            candidates.dropna(subset=ENTRY_KEY), ledger.filter("counts")
        ).drop("response")
        upserts, _, metadata = batch.stage(
            table,
            _filter_new_or_superseding(get_latest_entries(effective_records), stored),
        )
        keys = union_by_name(
            [upserts.select(ENTRY_KEY), *invalidated_key_dfs]
        ).distinct()
        prepare_replacement(warehouse, table, keys, upserts, ENTRY_LAYOUT).commit(
            **metadata
        )

    return for_each_batch(responses, warehouse, table, merge_batch)

"""Track which streamed responses are effective, meaning they contribute to the target table.

This can change after a response is merged: an earlier copy of its page, or a preceding short page, may
arrive late. Records from all valid responses therefore go to an append-only log, and a ledger with one
small row per response marks the effective ones. Only the keys of reclassified responses are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join
from hourloom.session import run_concurrently
from hourloom.sources.pages import parse_responses
from hourloom.streaming.batches import (
    BATCH,
    ChangeLog,
    MicroBatch,
    filter_by_keys,
    log_table_name,
)
from hourloom.warehouse import Warehouse

RESPONSE_KEY = ["extract_no", "response"]

Transform = Callable[[DataFrame], DataFrame]


class IngestResult(NamedTuple):
    """Records from the current batch, records from earlier batches, and the ledger.

    The ledger lists every valid `response` so far. `counts` is whether it is effective now, and `counted`
    is whether it was effective before this batch (null for a new response).
    """

    new: DataFrame
    earlier: DataFrame
    ledger: DataFrame


def read_quarantine(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the invalid responses quarantined for a table."""
    return warehouse.read(log_table_name(f"{table}__quarantine")).drop(BATCH)


def _update_ledger(
    batch: MicroBatch,
    ledger: ChangeLog,
    incoming: DataFrame,
    select_effective: Transform,
) -> DataFrame:
    """Classify the responses of the pulls affected by this batch, and store new or changed classifications."""
    unclassified = batch.materialize(incoming).withColumn(
        "counts", lit(None).cast("boolean")
    )
    affected_pulls = unclassified.select("extract_no").distinct()
    candidates = unclassified.union(
        ledger.before(batch, unclassified, filter_by_keys(affected_pulls))
    ).withColumnRenamed("counts", "counted")
    candidates = keep_first(candidates, RESPONSE_KEY, [desc_nulls_last("counted")])
    effective = select_effective(candidates).select(
        *RESPONSE_KEY, lit(True).alias("counts")
    )
    classified = batch.materialize(
        candidates.join(effective, RESPONSE_KEY, "left").fillna({"counts": False})
    )

    ledger.record(
        batch,
        classified.filter(~col("counts").eqNullSafe(col("counted"))).drop("counted"),
    )
    unaffected = ledger.before(
        batch,
        unclassified,
        lambda log: lookup_join(log, affected_pulls, "extract_no", "left_anti"),
    )
    return classified.unionByName(unaffected.withColumn("counted", col("counts")))


def ingest_responses(
    batch_df: DataFrame,
    batch: MicroBatch,
    table: str,
    extract_records: Transform,
    build_ledger_rows: Transform,
    select_effective: Transform,
) -> IngestResult:
    """Parse a batch of responses once, quarantine invalid ones, and add valid ones to the record log and ledger.

    `extract_records` and `build_ledger_rows` take the valid responses, and both must retain `RESPONSE_KEY`.
    `select_effective` filters ledger rows to the effective responses.
    """
    parsed = (
        parse_responses(batch_df)
        .withColumn("body", when(~col("good"), col("body")))
        .persist()
    )
    valid = parsed.filter("good").withColumn("response", col("seq"))
    invalid = parsed.filter(~col("good"))
    writes = [
        lambda: batch.append(f"{table}__records", extract_records(valid)),
        lambda: _update_ledger(
            batch,
            ChangeLog(f"{table}__pages", RESPONSE_KEY),
            build_ledger_rows(valid),
            select_effective,
        ),
        lambda: batch.append(f"{table}__quarantine", invalid.select(*batch_df.columns)),
    ]
    try:
        new_records, ledger, _ = run_concurrently(batch_df.sparkSession, writes)
    finally:
        parsed.unpersist()
    return IngestResult(
        new_records, batch.logged(f"{table}__records").drop(BATCH), ledger
    )


def is_reclassified() -> Column:
    """Return whether this batch changed the classification of a response from an earlier batch."""
    return col("counts") != col("counted")


def filter_records_by_responses(records: DataFrame, responses: DataFrame) -> DataFrame:
    return records.join(
        responses.select(RESPONSE_KEY), RESPONSE_KEY, "left_semi"
    ).select(records.columns)

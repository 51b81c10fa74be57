"""Idempotent micro-batch writes to the warehouse.

A batch writes in one of two ways. It either merges into a synced table, which is idempotent, or writes its
own partition of a log table, which a retry overwrites and never reads. A result table is a view of the
latest row per key in such a log, so a batch writes only the rows that it changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from hourloom.layouts import ByColumn
from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join
from hourloom.session import create_empty_df
from hourloom.storage import FileSystem, brief_scratch_folder
from hourloom.sync.tables import pull_metadata
from hourloom.warehouse import Warehouse

BATCH, REMOVED = "batch_no", "removed"


def log_table_name(name: str) -> str:
    return f"_log__{name}"


@dataclass(frozen=True)
class MicroBatch:
    """Access to the warehouse and its log tables for a single micro-batch attempt."""

    warehouse: Warehouse
    number: int
    scratch: str

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for this batch and read it back in the warehouse's session, which has AQE enabled."""
        path = f"{self.scratch}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def stage(self, table: str, df: DataFrame) -> tuple[DataFrame, int, dict[str, int]]:
        """Materialize `df` for a synced table and return it with its row count and commit metadata."""
        observation = Observation()
        df = self.materialize(
            df.observe(
                observation, count("*").alias("rows"), F.max("extract_no").alias("pull")
            )
        )
        return (
            df,
            observation.get["rows"],
            pull_metadata(self.warehouse, table, observation.get["pull"]),
        )

    def logged(self, log_name: str) -> DataFrame | None:
        """Return the rows logged by earlier batches, with their `batch_no`, or None if the log does not exist yet."""
        log_df = self.warehouse.get(log_table_name(log_name))
        return None if log_df is None else log_df.filter(col(BATCH) < self.number)

    def append(self, log_name: str, df: DataFrame) -> DataFrame:
        """Write `df` as this batch's partition of a log and return the stored rows."""
        table = log_table_name(log_name)
        batch_df = df.withColumn(BATCH, lit(self.number).cast("bigint"))
        if self.warehouse.exists(table):
            self.warehouse.overwrite_partitions(table, batch_df)
        else:
            self.warehouse.replace(table, batch_df, ByColumn(BATCH))
        return self.warehouse.read(table).filter(col(BATCH) == self.number).drop(BATCH)


@dataclass(frozen=True)
class ChangeLog:
    """A table with one row per `key`, stored as a change log and exposed as a view named `table`."""

    table: str
    key: Sequence[str]

    def before(
        self,
        batch: MicroBatch,
        template_df: DataFrame,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the table state before `batch`, with the columns of `template_df`. `key_filter` selects the keys to read."""
        log_df = batch.logged(self.table)
        if log_df is None:
            return create_empty_df(batch.warehouse.spark, template_df.schema)
        return (
            keep_first(key_filter(log_df), self.key, [desc(BATCH)])
            .filter(~col(REMOVED))
            .select(*template_df.columns)
        )

    def record(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Log one row per changed key. A row with `removed` set to true is a tombstone that deletes the key."""
        batch.append(
            self.table,
            (
                changes
                if REMOVED in changes.columns
                else changes.withColumn(REMOVED, lit(False))
            ),
        )
        if not batch.warehouse.exists(self.table):
            row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {BATCH} DESC)"
            latest_sql = f"(SELECT *, {row_number_sql} AS age FROM {{source}}) WHERE age = 1 AND NOT {REMOVED}"
            query = f"SELECT * EXCEPT (age, {BATCH}, {REMOVED}) FROM {latest_sql}"
            batch.warehouse.create_view(self.table, log_table_name(self.table), query)


def filter_by_keys(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a log to the rows matching any of the non-null `keys`."""
    return lambda log_df: lookup_join(
        log_df, keys.distinct(), keys.columns, "left_semi"
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    batch_fn: Callable[[DataFrame, MicroBatch], None],
    takes_over: bool = False,
) -> DataStreamWriter:
    """Return a writer that maintains `table`. Its checkpoint is stored in the warehouse, as the two must stay in sync.

    Unless `takes_over` is set, raise if the table exists without a checkpoint, since the job would lack its state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with brief_scratch_folder(warehouse.spark, "batch") as scratch_path:
            batch_fn(batch_df, MicroBatch(warehouse, batch_id, scratch_path))

    checkpoint = f"{warehouse.root}/_checkpoints/stream-{quote(table, safe='')}"
    if (
        not takes_over
        and warehouse.exists(table)
        and not FileSystem(warehouse.spark, checkpoint).exists(checkpoint)
    ):
        raise ValueError(
            f"{table!r} exists without a checkpoint, so a stream would start it afresh"
        )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )


def run_until_drained(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available input, and stop the query."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

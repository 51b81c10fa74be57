"""Incrementally sync every table in a manifest from streams of both services' landed responses.

Responses are logged as they arrive. An extract is passed to the batch sync once both services have
moved on to a later one, so each extract is merged once and in full, and batch and streaming runs can
alternate on the same tables.
"""

from __future__ import annotations

import math
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from hourloom.functions.columns import column
from hourloom.operators.joins import lookup_join
from hourloom.operators.schema import conform_to_schema
from hourloom.sources.pages import PAGE_TABLES, select_page_table
from hourloom.streaming.batches import MicroBatch, for_each_batch, log_table_name
from hourloom.streaming.run_log import RunLog, slice_failures
from hourloom.sync.manifest import RunReport, sync_manifest
from hourloom.sync.merging import prepare_replacement
from hourloom.sync.tables import LAST_EXTRACT, LAST_WHOLE_EXTRACT, Load, staging_table
from hourloom.warehouse import Warehouse

_RESPONSES_TABLE = "dataset__responses"
_EXISTED_COLUMN = "__existed__"


class _UndoLog:
    """Pre-merge state of an extract's keys, for rollback if late responses remove some keys from the extract."""

    def __init__(self, warehouse: Warehouse, load: Load):
        self._warehouse = warehouse
        self._load = load
        self._log = log_table_name(f"{load.table}__before")
        self._key = load.merge.key

    def _staged_keys(self) -> DataFrame:
        staged = conform_to_schema(
            self._warehouse.read(staging_table(self._load.table)),
            self._load.merge.schema,
        )
        return staged.select(column(self._key)).dropna().distinct()

    def _saved(self) -> DataFrame | None:
        is_current_extract = (
            self._warehouse.notes(self._log).get("extract_no") == self._load.extract_no
        )
        return self._warehouse.read(self._log) if is_current_extract else None

    def save(self) -> None:
        """Before the commit, save the existing rows of any staged keys that are not yet in the undo log."""
        keys, saved = self._staged_keys(), self._saved()
        if saved is not None:
            keys = keys.join(
                saved.select(column(self._key)).distinct(), [self._key], "left_anti"
            )
        existing_rows = self._load.merge.stored_rows_of(keys).withColumn(
            _EXISTED_COLUMN, lit(True)
        )
        undo_rows = existing_rows.union(conform_to_schema(keys, existing_rows.schema))
        undo_rows = (
            undo_rows
            if saved is None
            else undo_rows.union(conform_to_schema(saved, undo_rows.schema))
        )
        self._warehouse.publish(
            self._warehouse.draft(self._log, undo_rows),
            extract_no=self._load.extract_no,
        )

    def restore(self) -> None:
        """After the commit, roll back the keys that are no longer in the extract to their saved state."""
        if (saved := self._saved()) is None:
            return
        retracted = lookup_join(saved, self._staged_keys(), self._key, "left_anti")
        table = self._load.table
        keys = (
            conform_to_schema(retracted, self._load.merge.schema)
            .select(column(self._key))
            .distinct()
        )
        original_rows = conform_to_schema(
            retracted.filter(col(_EXISTED_COLUMN)), self._load.merge.schema
        )
        prepare_replacement(
            self._warehouse, table, keys, original_rows, self._warehouse.layout(table)
        ).commit()


class DatasetStream:
    """Syncs the manifest as responses arrive in extract order. `options` are passed to `sync_manifest`.

    A table that depends on a failed request skips that extract, while the other tables still load it. Each
    extract's outcome, including nulled values, is recorded in `run_log`.
    """

    def __init__(self, manifest: DataFrame, warehouse: Warehouse, **options: Any):
        self._manifest = manifest
        self._warehouse = warehouse
        self._options = options
        self._specs = manifest.collect()
        self.run_log = RunLog(warehouse)

    def last_extract(self) -> int | None:
        """Return the last extract that the stream has started syncing. Responses from earlier extracts are ignored."""
        return self._progress().get("extract_no")

    def load_first(self, responses: DataFrame, extract_no: int) -> None:
        """Before the stream starts, run an initial batch load of one complete extract into any unsynced tables."""
        tables = [spec.table_name for spec in self._specs]
        if unsynced := [
            table
            for table in tables
            if LAST_EXTRACT not in self._warehouse.notes(table)
        ]:
            self._run(responses, extract_no, unsynced)

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream built by `union_page_tables`."""
        return for_each_batch(
            responses, self._warehouse, "_dataset", self._take_in, takes_over=True
        )

    def flush(self, whole: bool = False) -> None:
        """While the stream is stopped, sync the remaining extracts, then raise if any table missed one in this run.

        The last extract is synced again if more of its responses arrive. Unless `whole` marks it as complete, the
        rows that it overwrites are saved to an undo log until then.
        """
        if self._warehouse.exists(log_table_name(_RESPONSES_TABLE)):
            pending = self._pending(finished_only=False)
            for extract_no, response_count in pending:
                self._sync(
                    extract_no,
                    response_count,
                    may_grow=not whole and extract_no == pending[-1][0],
                )
        self.run_log.raise_for_failures()

    def _take_in(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.append(_RESPONSES_TABLE, batch_df)
        for extract_no, response_count in self._pending(finished_only=True):
            self._sync(extract_no, response_count, may_grow=False)

    def _progress(self) -> dict[str, Any]:
        """Return the last extract started, its target `tables`, and its response count (`size`) if the sync finished."""
        return self._warehouse.notes(log_table_name(_RESPONSES_TABLE))

    def _pending(self, finished_only: bool) -> list[tuple[int, int]]:
        """Return the extracts with unsynced responses, oldest first, each with its distinct response count."""
        responses = self._warehouse.read(log_table_name(_RESPONSES_TABLE))
        progress = self._progress()
        if progress:
            responses = responses.filter(col("extract_no") >= progress["extract_no"])
        aggregates = count_distinct("page_table", "seq"), collect_set("page_table")
        extracts = sorted(responses.groupBy("extract_no").agg(*aggregates).collect())

        def is_finished(extract_no: int) -> bool:
            return {
                name
                for other_no, _, page_tables in extracts
                if other_no > extract_no
                for name in page_tables
            } == set(PAGE_TABLES)

        last_synced = progress.get("extract_no"), progress.get("size")
        return [
            (n, count)
            for n, count, _ in extracts
            if (n, count) != last_synced and (is_finished(n) or not finished_only)
        ]

    def _due_tables(self, extract_no: int) -> list[str]:
        """Return the tables that have no later extract and did not load this one in a batch run."""
        if self.last_extract() == extract_no:
            return self._progress()["tables"]
        metadata_by_table = {
            spec.table_name: self._warehouse.notes(spec.table_name)
            for spec in self._specs
        }
        return [
            table
            for table, metadata in metadata_by_table.items()
            if metadata.get(LAST_WHOLE_EXTRACT, -math.inf) < extract_no
        ]

    def _sync(self, extract_no: int, response_count: int, may_grow: bool) -> None:
        warehouse = self._warehouse
        due_tables = self._due_tables(extract_no)
        is_resync = self.last_extract() == extract_no
        save_progress = partial(warehouse.note, log_table_name(_RESPONSES_TABLE))
        save_progress(extract_no=extract_no, tables=due_tables, size=None)

        def save_undo_log(load: Load) -> None:
            if may_grow and load.merge:
                _UndoLog(warehouse, load).save()

        responses = warehouse.read(log_table_name(_RESPONSES_TABLE)).filter(
            col("extract_no") == extract_no
        )
        for load in self._run(
            responses, extract_no, due_tables, before_commit=save_undo_log
        ).loads.values():
            # Only a previous sync of this extract can have merged keys that it no longer contains.
            if is_resync and load.merge:
                _UndoLog(warehouse, load).restore()
        save_progress(size=response_count)

    def _run(
        self, responses: DataFrame, extract_no: int, tables: list[str], **options: Any
    ) -> RunReport:
        manifest = self._manifest.filter(col("table_name").isin(tables))
        page_tables = [select_page_table(responses, name) for name in PAGE_TABLES]
        report = sync_manifest(
            manifest,
            *page_tables,
            self._warehouse,
            independently=True,
            **self._options,
            **options,
        )
        # Retrying the sync cannot fix a failed extract; the next extract recovers from it.
        report.raise_for_error(except_failed_pull=True)
        specs = [spec for spec in self._specs if spec.table_name in tables]
        self.run_log.record(extract_no, specs, slice_failures(responses), report)
        return report

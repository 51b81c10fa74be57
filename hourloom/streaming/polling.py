"""Scheduled polling: a stream that fetches each new pull and merges its successful slices."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from hourloom.operators.joins import lookup_join
from hourloom.sources.connector import Schedule, Services, stream_responses
from hourloom.sources.pages import PAGE_TABLES, select_page_table
from hourloom.streaming.batches import MicroBatch, run_until_drained, for_each_batch
from hourloom.streaming.run_log import SLICE_KEY, RunLog, slice_failures
from hourloom.sync.manifest import sync_manifest
from hourloom.warehouse import Warehouse

log = logging.getLogger(__name__)


class Poller:
    """Syncs the manifest from a stream of complete pulls and updates `run_log`. Passes `options` to `sync_manifest`.

    A failed slice is skipped entirely, including any pages received, and does not block other slices. Merges never
    delete, so the next pull backfills the missing data. For this reason a poller never runs a full refresh.
    """

    def __init__(self, manifest: DataFrame, warehouse: Warehouse, **options: Any):
        self._manifest = manifest
        self._warehouse = warehouse
        self._options = options
        self.run_log = RunLog(warehouse)

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Return a writer for `stream_responses`, or an equivalent stream with complete pulls in each micro-batch."""
        return for_each_batch(
            responses, self._warehouse, "_polling", self._take_in, takes_over=True
        )

    def catch_up(self, responses: DataFrame) -> dict[str, Any]:
        """Process all pulls that are due, then stop and return the run status."""
        run_until_drained(self.writer(responses))
        status = self.run_log.status()
        log.log(
            logging.ERROR if self.run_log.failures else logging.INFO,
            "polling ended: %s",
            status,
        )
        return status

    def _take_in(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        responses = batch.materialize(batch_df)
        last_logged_extract = self.run_log.last_extract()
        for (extract_no,) in sorted(
            responses.select("extract_no").distinct().collect()
        ):
            if last_logged_extract is None or extract_no > last_logged_extract:
                self._sync(
                    responses.filter(col("extract_no") == extract_no), extract_no, batch
                )

    def _sync(self, responses: DataFrame, extract_no: int, batch: MicroBatch) -> None:
        slices = batch.materialize(slice_failures(responses))
        slice_key = struct(*SLICE_KEY).alias("slice")
        failed_slices = slices.dropna(subset="failed_request").select(slice_key)
        complete_responses = lookup_join(
            responses.select("*", slice_key), failed_slices, "slice", "left_anti"
        )
        pages = [select_page_table(complete_responses, name) for name in PAGE_TABLES]
        report = sync_manifest(
            self._manifest,
            *pages,
            self._warehouse,
            False,
            independently=True,
            **self._options,
        )
        self.run_log.record(
            extract_no, self._manifest.collect(), slices, report.raise_for_error()
        )


def poll_services(
    manifest: DataFrame,
    services: Services,
    schedule: Schedule,
    warehouse: Warehouse,
    **options: Any,
) -> dict[str, Any]:
    """Fetch and sync the pulls that are due, resuming after the warehouse's last pull. Return the run status."""
    return Poller(manifest, warehouse, **options).catch_up(
        stream_responses(warehouse.spark, services, schedule)
    )

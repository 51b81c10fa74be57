"""Persistent log of polling runs: one row per pull and table, including all failed requests."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array
from pyspark.sql.types import StructType

from hourloom.layouts import ByColumn
from hourloom.session import create_summary_df
from hourloom.sources.outcomes import FAILED, FailedPullError, first_failure
from hourloom.sources.pages import PLANNER_PAGES, TRACKER_PAGES
from hourloom.sync.manifest import RETIRED_TABLES, TRACKER, RunReport
from hourloom.sync.tables import Load
from hourloom.warehouse import Warehouse

RUN_LOG_TABLE = "sync_log"
OK, PARTIAL = "ok", "partial"
SLICE_KEY = ("page_table", "endpoint", "slice_no")

_RUN_LOG_SCHEMA = """
    table_name string, slices bigint, failed_slices bigint, outcome string, rows_processed bigint, target_rows bigint,
    last_ok_extract bigint, failed_requests array<string>, nulled_values map<string, bigint>, extract_no bigint
"""


class Failure(NamedTuple):
    table: str
    request: str


def slice_failures(responses: DataFrame) -> DataFrame:
    """Return one row per slice with its `failed_request`, if any, for a single pull of both services."""
    return responses.groupBy(*SLICE_KEY).agg(
        first_failure(responses).alias("failed_request")
    )


class RunLog:
    """Manages the warehouse's `sync_log` table and tracks the `failures` logged during this run."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.failures: list[Failure] = []
        if not warehouse.exists(RUN_LOG_TABLE):
            warehouse.create(
                RUN_LOG_TABLE,
                StructType.fromDDL(_RUN_LOG_SCHEMA),
                ByColumn("extract_no"),
            )

    def rows(self) -> DataFrame:
        return self._warehouse.read(RUN_LOG_TABLE)

    def last_extract(self) -> int | None:
        return self.rows().agg(F.max("extract_no")).first()[0]

    def record(
        self,
        extract_no: int,
        specs: Sequence[Row],
        slices: DataFrame,
        report: RunReport,
    ) -> None:
        """Log the pull's outcome for the manifest's tables, overwriting any existing rows for that pull."""
        agg_exprs = count("*"), sort_array(collect_list("failed_request"))
        source_stats = {
            row[:2]: row[2:]
            for row in slices.groupBy("page_table", "endpoint")
            .agg(*agg_exprs)
            .collect()
        }
        previous_successes = self.rows().filter(
            (col("extract_no") < extract_no) & (col("outcome") == OK)
        )
        last_ok_extracts = dict(
            previous_successes.groupBy("table_name").agg(F.max("extract_no")).collect()
        )
        active_specs = [spec for spec in specs if spec.table_name not in RETIRED_TABLES]
        row_counts = report.stored_rows(
            self._warehouse, [spec.table_name for spec in active_specs]
        )
        log_rows = []
        for spec in active_specs:
            table, load = spec.table_name, report.loads.get(
                spec.table_name, Load(spec.table_name)
            )
            source = (
                (TRACKER_PAGES, None)
                if spec.source_kind == TRACKER
                else (PLANNER_PAGES, spec.endpoint)
            )
            slice_count, slice_errors = source_stats.get(source, (0, []))
            failed_requests = slice_errors or (
                [report.refused[table]] if table in report.refused else []
            )
            outcome = (
                OK
                if not failed_requests
                else (
                    FAILED
                    if table in report.refused or len(slice_errors) == slice_count
                    else PARTIAL
                )
            )
            load_stats = (
                load.rows_processed,
                row_counts[table],
                extract_no if outcome == OK else last_ok_extracts.get(table),
            )
            nulled_counts = load.findings.get("nulled_values", {})
            log_rows.append(
                (
                    table,
                    slice_count,
                    len(slice_errors),
                    outcome,
                    *load_stats,
                    failed_requests,
                    nulled_counts,
                    extract_no,
                )
            )
            self.failures += [Failure(table, request) for request in failed_requests]
        self._warehouse.overwrite_partitions(
            RUN_LOG_TABLE,
            create_summary_df(
                self._warehouse.spark, log_rows, _RUN_LOG_SCHEMA
            ).coalesce(1),
        )

    def status(self) -> dict[str, Any]:
        """Return the run status: 'ok', or 'error' with the table and request of each failure."""
        failures = [failure._asdict() for failure in self.failures]
        return {"status": "error", "failures": failures} if failures else {"status": OK}

    def raise_for_failures(self) -> None:
        if self.failures:
            raise FailedPullError(dict(self.failures))

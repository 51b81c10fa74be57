"""Sync every table in a manifest from the latest pull of both services."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hourloom.operators.schema import TypePolicy, keep_type
from hourloom.session import run_concurrently
from hourloom.sources.landing import LandingZone
from hourloom.sources.outcomes import FailedPullError, first_failure, has_outcomes
from hourloom.sources.pages import report_entries
from hourloom.sync.collections import (
    CollectionBatches,
    lookups_from_records,
    prepare_collection,
)
from hourloom.sync.tables import Load, drop_retired_tables
from hourloom.sync.time_entries import prepare_entries
from hourloom.warehouse import Warehouse

log = logging.getLogger(__name__)

# The planner's own record of logged time, superseded by the tracker.
RETIRED_TABLES = ("plan_actuals",)

# The `source_kind` of a manifest row for time entries. Any other value means the planner.
TRACKER = "tracker"

# Entries are joined to these lookup collections, whether or not the manifest syncs them to tables.
LOOKUP_ENDPOINTS = ("people", "projects")


@dataclass
class RunReport:
    """The result of a sync run: committed loads, keyed by table and in order, and the first error, if any.

    `refused` maps each table skipped because of missing pages to the request that failed.
    """

    loads: dict[str, Load] = field(default_factory=dict)
    refused: dict[str, str] = field(default_factory=dict)
    error: Exception | None = None

    def as_dict(self) -> dict[str, Any]:
        summary = (
            {"status": "error", "message": str(self.error)}
            if self.error
            else {"status": "ok"}
        )
        per_table = {table: load.rows_processed for table, load in self.loads.items()}
        summary |= {"total_rows": sum(per_table.values()), "per_table": per_table}
        nulled = {
            table: counts
            for table, load in self.loads.items()
            if (counts := load.findings.get("nulled_values"))
        }
        return summary | ({"nulled_values": nulled} if nulled else {})

    def stored_rows(
        self, warehouse: Warehouse, tables: Iterable[str]
    ) -> dict[str, int | None]:
        """Return each table's row count right after the run, reusing the counts recorded by full-table writes."""
        drafts = {
            table: load.merge and load.merge.draft for table, load in self.loads.items()
        }
        known_counts = {table: draft.rows for table, draft in drafts.items() if draft}
        return known_counts | warehouse.counts(
            table for table in tables if table not in known_counts
        )

    def raise_for_error(self, *, except_failed_pull: bool = False) -> RunReport:
        if self.error and not (
            except_failed_pull and isinstance(self.error, FailedPullError)
        ):
            raise self.error
        return self


def collect_in_run_order(manifest: DataFrame) -> list[Row]:
    return sorted(
        manifest.collect(), key=lambda spec: (spec.run_order, spec.table_name)
    )


class _LatestPull:
    """The latest pull in a page table: its `responses`, extract `number` and `failures` by endpoint."""

    def __init__(self, pages: DataFrame):
        self.number = pages.agg(F.max("extract_no")).first()[0]
        self.responses = pages.filter(col("extract_no") == self.number)
        endpoint = col("endpoint") if "endpoint" in pages.columns else lit(TRACKER)
        failed = (
            self.responses.groupBy(endpoint)
            .agg(first_failure(pages).alias("request"))
            .dropna(subset="request")
        )
        self.failures = dict(failed.collect()) if has_outcomes(pages) else {}


class _PlannerPull(_LatestPull):
    def __init__(self, pages: DataFrame):
        super().__init__(pages)
        self.batches = CollectionBatches(self.responses)


class _TrackerPull(_LatestPull):
    def __init__(self, pages: DataFrame):
        super().__init__(pages)
        self.entries = report_entries(self.responses)


def _failed_request(
    spec: Row, planner: _PlannerPull, tracker: _TrackerPull
) -> str | None:
    """Return a failed request that the table depends on, if any. A non-empty entry batch also depends on lookups."""
    if spec.source_kind != TRACKER:
        return planner.failures.get(spec.endpoint)
    if tracker.failures:
        return tracker.failures[TRACKER]
    failed_lookup = next(
        filter(None, map(planner.failures.get, LOOKUP_ENDPOINTS)), None
    )
    return failed_lookup if failed_lookup and not tracker.entries.isEmpty() else None


def _commit_in_order(
    spark: SparkSession,
    steps: list[Callable[[], Load]],
    commit: Callable[[Load], Load],
    committed: dict[str, Load],
) -> None:
    """Prepare loads concurrently and commit them sequentially. On failure, discard the uncommitted loads."""
    prepared = []

    def run_step(step: Callable[[], Load]) -> Load:
        prepared.append(load := step())
        return load

    try:
        with closing(
            run_concurrently(spark, [partial(run_step, step) for step in steps])
        ) as loads:
            for load in loads:
                committed[load.table] = commit(load)
    finally:
        for load in prepared:
            if load.merge and load.table not in committed:
                load.merge.discard()


def sync_manifest(
    manifest: DataFrame,
    collection_pages: DataFrame,
    report_pages: DataFrame,
    warehouse: Warehouse,
    full_refresh: bool = False,
    *,
    retired: Collection[str] = RETIRED_TABLES,
    policy: TypePolicy = keep_type,
    before_commit: Callable[[Load], None] | None = None,
    independently: bool = False,
) -> RunReport:
    """Drop the retired tables, then sync the manifest's tables from the latest landed pull.

    Tables are staged and compared concurrently, but committed strictly in `run_order`. The first
    failure stops the run: earlier tables keep the new pull, while that table and later ones are left
    unchanged. A table fails without being modified if it depends on a request that failed during the pull. With
    `independently`, each table commits as soon as it is ready, and a failed request does not block other tables.

    Rerunning is always safe, and a table never loads a pull older than its last one. Merges left incomplete by an
    earlier run are finished regardless of the pull's contents. `before_commit` is called with each load before it
    is committed, and can abort the commit by raising.
    """

    def prepare_load(planner: _PlannerPull, tracker: _TrackerPull, spec: Row) -> Load:
        table, batches = spec.table_name, planner.batches
        if table not in retired and spec.source_kind == TRACKER:
            lookups = lookups_from_records(batches.all_records)
            return prepare_entries(
                warehouse, table, tracker.entries, lookups, full_refresh=full_refresh
            )
        if table in retired or not batches.extracts(spec.endpoint):
            return Load(table)
        return prepare_collection(
            warehouse,
            table,
            batches,
            spec.endpoint,
            planner.number,
            full_refresh=full_refresh,
            policy=policy,
        )

    def commit_load(load: Load) -> Load:
        if before_commit:
            before_commit(load)
        return load.commit()

    report, spark = RunReport(), warehouse.spark
    try:
        drop_retired_tables(warehouse, retired)
        specs, steps = collect_in_run_order(manifest), []
        for spec in specs:
            warehouse.finish_merge(spec.table_name)
        report_pages = report_pages.filter(
            lit(any(spec.source_kind == TRACKER for spec in specs))
        )
        read_tasks = partial(_PlannerPull, collection_pages), partial(
            _TrackerPull, report_pages
        )
        planner, tracker = run_concurrently(spark, read_tasks)
        for spec in specs:
            if spec.table_name in retired or not (
                failed_request := _failed_request(spec, planner, tracker)
            ):
                steps.append(partial(prepare_load, planner, tracker, spec))
                continue
            report.refused[spec.table_name] = failed_request
            if not independently:
                break
        if independently:
            for load in run_concurrently(
                spark, [lambda step=step: commit_load(step()) for step in steps]
            ):
                report.loads[load.table] = load
        else:
            _commit_in_order(spark, steps, commit_load, report.loads)
        if report.refused:
            raise FailedPullError(report.refused)
    except Exception as error:
        log.error("the run failed, with %d tables synced: %s", len(report.loads), error)
        report.error = error
    else:
        log.info("run finished: %s", report.as_dict())
    return report


def sync_landing(
    landing: LandingZone,
    warehouse: Warehouse,
    page_filter: Callable[[DataFrame], DataFrame] | None = None,
    **options: Any,
) -> RunReport:
    """Run `sync_manifest` on a landing zone. Use `page_filter` to run as of an earlier pull."""
    pages = [landing.table(name) for name in ("collection_pages", "report_pages")]
    if page_filter:
        pages = map(page_filter, pages)
    return sync_manifest(landing.table("sync_manifest"), *pages, warehouse, **options)

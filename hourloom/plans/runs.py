"""Jobs that sync multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hourloom.audits.deployment import inspect_tables
from hourloom.entries.facts import ENTRY_KEY
from hourloom.functions.numbers import total
from hourloom.operators.joins import union_by_name
from hourloom.operators.totals import with_totals
from hourloom.plans.tables import (
    ASSIGNMENT_TABLE,
    name_stored_tables,
    warehouse_with_stored_tables,
)
from hourloom.session import create_summary_df
from hourloom.sources.extracts import earlier_extracts, newest_extract, oldest_extract
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import PAGE_TABLES
from hourloom.sources.replay import replay_page_tables
from hourloom.sources.schemas import RECORD_KEY
from hourloom.storage import materialize, scratch_folder
from hourloom.sync.manifest import (
    RETIRED_TABLES,
    RunReport,
    collect_in_run_order,
    sync_landing,
)
from hourloom.sync.migration import migrate_collections
from hourloom.sync.pull import pull_and_sync
from hourloom.sync.tables import Load, staging_table
from hourloom.warehouse import Warehouse


class RunStopped(RuntimeError):
    """Raised to interrupt a run intentionally."""


def _live_tables(report: RunReport) -> list[str]:
    return [table for table in report.loads if table not in RETIRED_TABLES]


def _keys(
    warehouse: Warehouse,
    tables: Iterable[str],
    resolve_name: Callable[[str], str] = str,
) -> DataFrame:
    """Return each table's distinct non-null keys as strings, skipping tables that do not exist."""
    key_dfs = [create_summary_df(warehouse.spark, [], "table_name string, key string")]
    for table in tables:
        if (df := warehouse.get(resolve_name(table))) is not None:
            key_col = next(
                (col(name) for name in (RECORD_KEY, ENTRY_KEY) if name in df.columns),
                lit(None),
            )
            key_dfs.append(
                df.select(lit(table), key_col.cast("string")).toDF(*key_dfs[0].columns)
            )
    return union_by_name(key_dfs).dropna().distinct()


def _with_key_count(counts_df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    return counts_df.join(
        keys_df.groupBy("table_name").agg(F.count("*").alias(name)),
        "table_name",
        "left",
    ).fillna(0)


def sync_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Sync every manifest table from the latest extract and return row counts.

    The warehouse is initialized with the two existing stored tables.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    report = sync_landing(
        landing, warehouse, full_refresh=full_refresh
    ).raise_for_error()

    target_counts = report.stored_rows(warehouse, report.loads)
    counts = [
        (table, load.rows_processed, target_counts[table])
        for table, load in report.loads.items()
    ]
    agg_exprs = [
        total("rows_processed").alias("rows_processed"),
        F.sum("target_rows").alias("target_rows"),
    ]
    counts_df = create_summary_df(
        spark, counts, "table_name string, rows_processed bigint, target_rows bigint"
    )
    return with_totals(counts_df, ["table_name"], agg_exprs).drop("depth")


def deploy_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the stored tables, then sync the oldest extract, the latest, and the oldest again.

    Tables are inspected by name after registration and after each sync.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    manifest_tables = [
        spec.table_name for spec in collect_in_run_order(landing.table("sync_manifest"))
    ]

    def inspect_run(run_no: int) -> DataFrame:
        inspection_df = inspect_tables(
            warehouse, [*manifest_tables, *map(staging_table, RETIRED_TABLES)]
        )
        return inspection_df.select(lit(run_no).cast("bigint").alias("run_no"), "*")

    name_stored_tables(warehouse)
    inspection_dfs = [inspect_run(0)]
    for run_no, extract_filter in enumerate((oldest_extract, None, oldest_extract), 1):
        sync_landing(landing, warehouse, extract_filter).raise_for_error()
        inspection_dfs.append(inspect_run(run_no))
    return union_by_name(inspection_dfs)


def sync_dataset_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the oldest extract into scratch tables, fully refresh them from the latest, and count the removed keys."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse(spark)
    tables = _live_tables(
        sync_landing(landing, warehouse, oldest_extract).raise_for_error()
    )
    keys_before_df = materialize(_keys(warehouse, tables))
    rows_before = warehouse.counts(tables)

    sync_landing(landing, warehouse, full_refresh=True).raise_for_error()
    rows_after = warehouse.counts(filter(warehouse.exists, tables))
    counts_df = create_summary_df(
        spark,
        [
            (table, rows_before[table], count, len(warehouse.read(table).columns))
            for table, count in rows_after.items()
        ],
        "table_name string, rows_before bigint, rows_after bigint, column_count bigint",
    )
    summary_df = _with_key_count(
        counts_df, keys_before_df.subtract(_keys(warehouse, tables)), "removed_keys"
    )
    return summary_df.select(
        "table_name", "rows_before", "rows_after", "removed_keys", "column_count"
    )


def sync_dataset_restart(
    spark: SparkSession, data_dir: str, stop_at: str = ASSIGNMENT_TABLE
) -> DataFrame:
    """Test recovery by interrupting the latest extract's sync just before `stop_at` commits, then rerunning it."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse(spark)
    tables = _live_tables(
        sync_landing(landing, warehouse, earlier_extracts).raise_for_error()
    )
    keys_before_df = materialize(_keys(warehouse, tables))

    def inject_failure(load: Load) -> None:
        if load.table == stop_at:
            raise RunStopped(f"stopped after staging {stop_at}")

    interrupted_report = sync_landing(landing, warehouse, before_commit=inject_failure)
    if not isinstance(interrupted_report.error, RunStopped):
        interrupted_report.raise_for_error()
    rows_at_stop = warehouse.counts(tables)

    loads = sync_landing(landing, warehouse).raise_for_error().loads
    staged_keys_df = _keys(
        warehouse, [table for table in tables if loads[table].merge], staging_table
    )
    counts_df = create_summary_df(
        spark,
        [
            (table, rows_at_stop[table], count)
            for table, count in warehouse.counts(tables).items()
        ],
        "table_name string, rows_at_stop bigint, rows_final bigint",
    )
    return _with_key_count(
        counts_df, keys_before_df.intersect(staged_keys_df), "updated_keys"
    )


def pull_and_sync_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pull and sync by replaying responses recorded in the landing zone.

    The oldest extract is replayed without its recorded failures, then the latest as a full refresh.
    """
    replay_source = LandingZone(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    manifest_df = replay_source.table("sync_manifest")
    tables = [
        spec.table_name
        for spec in collect_in_run_order(manifest_df)
        if spec.table_name not in RETIRED_TABLES
    ]
    outcomes = []
    for run_no, extract_filter, is_first_run in (
        (1, oldest_extract, True),
        (2, newest_extract, False),
    ):
        responses = replay_page_tables(
            *[extract_filter(replay_source.table(name)) for name in PAGE_TABLES],
            faultless=is_first_run,
        )
        landing = LandingZone(spark, scratch_folder(spark, "landing"))
        report = pull_and_sync(
            manifest_df, responses, landing, warehouse, full_refresh=not is_first_run
        )
        report.raise_for_error(except_failed_pull=True)
        for table, count in warehouse.counts(tables).items():
            load = report.loads.get(table)
            outcome = (
                "synced" if load else "failed" if table in report.refused else "skipped"
            )
            outcomes.append(
                (run_no, table, outcome, load and load.rows_processed, count)
            )
    schema = "run_no bigint, table_name string, outcome string, rows_processed bigint, target_rows bigint"
    return create_summary_df(spark, outcomes, schema)


def _run_migration(landing: LandingZone, pages: str, out_dir: str | None) -> DataFrame:
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    return migrate_collections(
        landing.table("sync_manifest"), landing.table(pages), warehouse
    )


def migrate_changed_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync every extract of the manifest's collections, widening target column types to avoid data loss."""
    return _run_migration(LandingZone(spark, data_dir), "collection_pages", out_dir)


def migrate_retyped_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the stored assignments across newer planner releases that change field types, including the ID's."""
    return _run_migration(LandingZone(spark, data_dir), "upgraded_pages", out_dir)

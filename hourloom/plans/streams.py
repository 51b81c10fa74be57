"""Jobs that stream a landing table into a warehouse and return the final table.

When `out_dir` is set, tables and checkpoints persist, so the next run processes only newly landed data.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourloom.entries.facts import ENTRY_KEY, FACT_SCHEMA
from hourloom.operators.dedupe import UPDATE_TIME_COLUMNS
from hourloom.operators.joins import union_by_name
from hourloom.operators.schema import conform_to_schema
from hourloom.plans.tables import warehouse_with_stored_tables
from hourloom.session import create_summary_df
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import PAGE_TABLES, union_page_tables
from hourloom.sources.replay import replay_page_tables
from hourloom.sources.schemas import RECORD_KEY
from hourloom.storage import FileSystem
from hourloom.streaming.batches import run_until_drained
from hourloom.streaming.collections import collection_table
from hourloom.streaming.dataset import DatasetStream
from hourloom.streaming.entries import (
    ORIGIN_COLUMNS,
    daily_project_totals,
    entry_sightings,
    entry_table,
    revised_entries,
)
from hourloom.streaming.inbox import read_landed, read_pulls
from hourloom.streaming.polling import Poller
from hourloom.streaming.quality import quality_counters
from hourloom.streaming.report_pages import fact_table
from hourloom.streaming.sessions import work_sessions
from hourloom.sync.manifest import TRACKER
from hourloom.warehouse import Warehouse

PERSON_SUMMARY_SCHEMA = """
    id bigint, extract_no bigint, firstName string, lastName string, email string, teamId bigint,
    managerId bigint, isArchived boolean, desk string, updatedAt timestamp
"""

ENTRY_SUMMARY_COLUMNS = """
    entry_id extract_no user_id user_email project_id project_name date start_time duration_seconds
    duration_hours is_billable billable_amount description updatedAt
""".split()

RUN_SUMMARY_COLUMNS = "extract_no table_name slices failed_slices outcome rows_processed target_rows last_ok_extract".split()

# Columns populated only by the legacy loader. Merges must preserve them.
_LEGACY_COLUMNS = ("approval_state", "legacyCode")


def _run_stream(
    landing: LandingZone,
    source: str,
    out_dir: str | None,
    job: Callable[..., DataStreamWriter],
    table: str,
    *options: Any,
) -> DataFrame:
    warehouse = Warehouse(landing.spark, out_dir)
    run_until_drained(
        job(
            read_landed(landing, source, f"{warehouse.root}/_notices/{table}"),
            warehouse,
            table,
            *options,
        )
    )
    return warehouse.read(table)


def _summarize_stored_keys(warehouse: Warehouse, key_cols: dict[str, str]) -> DataFrame:
    def find_column(df: DataFrame, candidates: tuple[str, ...]) -> Column:
        return next((col(name) for name in candidates if name in df.columns), lit(None))

    dfs = [
        create_summary_df(
            warehouse.spark,
            [],
            "table_name string, record_key string, updated timestamp, legacy string",
        )
    ]
    for table in filter(warehouse.exists, key_cols):
        df = warehouse.read(table)
        cols = (
            col(key_cols[table]).cast("string"),
            find_column(df, UPDATE_TIME_COLUMNS),
            find_column(df, _LEGACY_COLUMNS),
        )
        dfs.append(df.select(lit(table), *cols).toDF(*dfs[0].columns))
    return (
        union_by_name(dfs)
        .groupBy("table_name", "record_key")
        .agg(
            count("*").alias("stored_rows"),
            F.max("updated").alias("update_time"),
            F.max("legacy").alias("legacy_value"),
        )
    )


def stream_sync_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch-load the oldest extract, stream later extracts into the same tables, and summarize the stored keys."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    manifest = landing.table("sync_manifest")
    key_cols = {
        spec.table_name: ENTRY_KEY if spec.source_kind == TRACKER else RECORD_KEY
        for spec in manifest.collect()
    }
    responses = union_page_tables(*map(landing.table, PAGE_TABLES))
    extract_no = col("extract_no")
    first_no = responses.agg(coalesce(F.min(extract_no), lit(0))).first()[0]

    stream = DatasetStream(manifest, warehouse)
    if (resume_no := stream.last_extract()) is None:
        stream.load_first(responses.filter(extract_no == first_no), first_no)

    run_until_drained(
        stream.writer(
            read_pulls(
                responses.filter(
                    extract_no > first_no
                    if resume_no is None
                    else extract_no >= resume_no
                )
            )
        )
    )
    # A single file is written all at once, but the latest extract in a directory may still be incomplete.
    stream.flush(
        whole=not any(
            FileSystem(spark, path).is_folder(path)
            for path in map(landing.path, PAGE_TABLES)
        )
    )
    return _summarize_stored_keys(warehouse, key_cols)


def stream_poll_services(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate API polling with recorded responses, syncing each new extract's complete tables and logging failures."""
    landing = LandingZone(spark, data_dir)
    poller = Poller(landing.table("sync_manifest"), Warehouse(spark, out_dir))
    is_processed = (col("extract_no") <= lit(poller.run_log.last_extract())).eqNullSafe(
        True
    )
    poller.catch_up(
        read_pulls(
            replay_page_tables(
                *[landing.table(name).filter(~is_processed) for name in PAGE_TABLES]
            )
        )
    )
    return poller.run_log.rows().select(RUN_SUMMARY_COLUMNS)


def stream_sync_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming raw entries into the linked entry table, keeping the latest version of each."""
    landing = LandingZone(spark, data_dir)
    entries = _run_stream(
        landing,
        "time_entries",
        out_dir,
        entry_table,
        "tracked_time",
        landing.lookups().materialized(),
    )
    return entries.select(*StructType.fromDDL(FACT_SCHEMA).names, *ORIGIN_COLUMNS)


def stream_sync_report_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream tracker responses into the entry table, quarantining invalid responses."""
    entries = _run_stream(
        LandingZone(spark, data_dir),
        "report_pages",
        out_dir,
        fact_table,
        "tracked_time",
    )
    return entries.select(ENTRY_SUMMARY_COLUMNS)


def stream_sync_entity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream planner responses into the people table, handling schema drift."""
    people = _run_stream(
        LandingZone(spark, data_dir),
        "collection_pages",
        out_dir,
        collection_table,
        "plan_people",
        "people",
    )
    return conform_to_schema(people, StructType.fromDDL(PERSON_SUMMARY_SCHEMA))


def stream_daily_project_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily project totals incrementally, retracting time that later extracts edit or move."""
    return _run_stream(
        LandingZone(spark, data_dir),
        "time_entries",
        out_dir,
        daily_project_totals,
        "daily_project_hours",
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicates, missing ids and flags, and unmatched entries in each incoming extract."""
    landing = LandingZone(spark, data_dir)
    lookups = landing.lookups().materialized()
    return _run_stream(
        landing, "time_entries", out_dir, quality_counters, "pull_quality", lookups
    )


def stream_entry_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track which entries change after they are first extracted, and by how much."""
    return revised_entries(
        _run_stream(
            LandingZone(spark, data_dir),
            "time_entries",
            out_dir,
            entry_sightings,
            "sightings",
        )
    )


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 15,
) -> DataFrame:
    """Sessionize each user's incoming entries using an inactivity gap of `gap_minutes`."""
    gap = timedelta(minutes=gap_minutes)
    sessions = _run_stream(
        LandingZone(spark, data_dir),
        "time_entries",
        out_dir,
        work_sessions,
        "sessions",
        gap,
    )
    return sessions.withColumnsRenamed(
        {"start_time": "session_start", "end_time": "session_end"}
    )

"""Jobs that load or repair one warehouse table and return the resulting table or a summary of it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, length, lit
from pyspark.sql.types import StructType

from hourloom.audits.stored_entries import mark_soft_deletes
from hourloom.entries.facts import ENTRY_KEY, FACT_SCHEMA
from hourloom.entries.lookups import is_linked
from hourloom.functions.numbers import total
from hourloom.operators.joins import lookup_join
from hourloom.operators.schema import conform_to_schema, evolve_type
from hourloom.plans.tables import (
    ASSIGNMENT_TABLE,
    ENTRY_TABLE,
    tracker_units,
    warehouse_with_stored_tables,
)
from hourloom.session import run_concurrently
from hourloom.sources.extracts import earlier_extracts, newest_extract
from hourloom.sources.landing import LandingZone
from hourloom.sources.outcomes import require_no_failed_chains
from hourloom.sources.pages import collection_records, report_entries
from hourloom.sources.schemas import ASSIGNMENT_FIELDS
from hourloom.storage import materialize, scratch_folder
from hourloom.sync.collections import (
    CollectionBatches,
    lookups_from_records,
    sync_collection,
)
from hourloom.sync.export import export_by_month, read_export
from hourloom.sync.history import sync_entry_history, sync_record_history
from hourloom.sync.manifest import LOOKUP_ENDPOINTS
from hourloom.sync.tables import remove_duplicates, staging_table, upsert_table
from hourloom.sync.time_entries import backfill_entries, sync_entries
from hourloom.warehouse import Warehouse


def _add_missing_columns(table: DataFrame, columns: str) -> DataFrame:
    """Append any of the given columns that the table lacks. Columns are missing when every batch was empty."""
    return conform_to_schema(
        table, evolve_type(table.schema, StructType.fromDDL(columns))
    )


def sync_entity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest landed assignment pages into the stored assignment table."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    output_schema = evolve_type(
        landing.table("stored_assignments").schema,
        StructType.fromDDL(ASSIGNMENT_FIELDS),
    )
    responses_df = landing.newest("collection_pages").filter(
        col("endpoint") == "assignments"
    )
    require_no_failed_chains(ASSIGNMENT_TABLE, responses_df)
    sync_collection(
        warehouse, ASSIGNMENT_TABLE, CollectionBatches(responses_df), "assignments"
    )
    return conform_to_schema(warehouse.read(ASSIGNMENT_TABLE), output_schema)


def sync_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, link and merge the latest landed tracker pages into the stored entry table."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    planner_df = landing.newest("collection_pages").filter(
        col("endpoint").isin(*LOOKUP_ENDPOINTS)
    )
    tracker_df = landing.newest("report_pages")
    require_no_failed_chains(ENTRY_TABLE, tracker_df, planner_df)
    raw_df, lookups = run_concurrently(
        spark,
        [
            lambda: report_entries(tracker_df),
            lambda: lookups_from_records(collection_records(planner_df)).materialized(),
        ],
    )
    sync_entries(warehouse, ENTRY_TABLE, raw_df, lookups)
    return _add_missing_columns(warehouse.read(ENTRY_TABLE), FACT_SCHEMA)


def sync_time_entries_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored entry table with the latest typed extract, preserving the table's columns."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    sync_entries(
        warehouse,
        ENTRY_TABLE,
        landing.newest("time_entries"),
        landing.lookups(),
        full_refresh=True,
    )
    return _add_missing_columns(warehouse.read(ENTRY_TABLE), FACT_SCHEMA)


def sync_changed_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each typed extract into an entry history partitioned by month, and report the changes per partition."""
    landing = LandingZone(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return sync_entry_history(
        warehouse,
        ENTRY_TABLE,
        landing.table("time_entries"),
        landing.lookups().materialized(),
    )


def sync_changed_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each typed assignment extract into a table partitioned by id range, and count the changes."""
    assignments_df = LandingZone(spark, data_dir).table("assignments")
    return sync_record_history(
        Warehouse(spark, out_dir), ASSIGNMENT_TABLE, assignments_df
    )


def backfill_time_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill dates outside the trailing sync window and return a daily summary of the resulting table."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    existing_ids_df = materialize(
        warehouse.read(ENTRY_TABLE)
        .select(ENTRY_KEY, lit(True).alias("existed"))
        .distinct()
    )
    raw_df = landing.table("time_entries")
    load_result = backfill_entries(
        warehouse, ENTRY_TABLE, raw_df, landing.lookups(), start_date, end_date
    )

    target_df = conform_to_schema(
        warehouse.read(ENTRY_TABLE), StructType.fromDDL(FACT_SCHEMA)
    )
    batch_df = (
        warehouse.read(staging_table(ENTRY_TABLE))
        if load_result.merge
        else target_df.limit(0)
    )
    loaded_ids_df = (
        batch_df.select(ENTRY_KEY)
        .distinct()
        .join(existing_ids_df, ENTRY_KEY, "left")
        .fillna({"existed": False})
    )
    return (
        lookup_join(target_df, loaded_ids_df, ENTRY_KEY)
        .groupBy("date")
        .agg(
            count("*").alias("entries"),
            count_if(~col("existed")).alias("inserted"),
            count_if("existed").alias("updated"),
            count_if(is_linked()).alias("linked_entries"),
            total("duration_seconds").alias("seconds"),
        )
    )


def upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the latest version of each landed assignment across all extracts into the stored table."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    upsert_table(
        warehouse,
        ASSIGNMENT_TABLE,
        landing.table("assignments"),
        "id",
        "seq",
        unstored=["seq", "extract_no"],
    )
    return warehouse.read(ASSIGNMENT_TABLE)


def upsert_null_safe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest raw entries into the earlier ones on `_id`. Null keys are never matched or inserted."""
    raw_df = LandingZone(spark, data_dir).table("time_entries")
    warehouse = Warehouse(spark, out_dir, {"raw_entries": earlier_extracts(raw_df)})
    upsert_table(warehouse, "raw_entries", newest_extract(raw_df), "_id", "seq")
    return warehouse.read("raw_entries").select(
        "_id",
        "id",
        "seq",
        "extract_no",
        "userId",
        "projectId",
        "billable",
        "billableAmount",
        "description",
    )


def dedupe_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates left by earlier loaders from the stored entry table, keeping the latest row per id."""
    warehouse = warehouse_with_stored_tables(LandingZone(spark, data_dir), out_dir)
    remove_duplicates(warehouse, ENTRY_TABLE, ENTRY_KEY)
    return warehouse.read(ENTRY_TABLE)


def relink_stored_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relink all stored entries to the current planner records, including entries older than the sync window."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    warehouse.replace(ENTRY_TABLE, landing.lookups().link(warehouse.read(ENTRY_TABLE)))
    entry_cols = [ENTRY_KEY, "user_email", "project_name", "date", "duration_seconds"]
    link_cols = [
        "plan_person_id",
        "plan_project_id",
        "person_matched_by_email",
        "project_matched_by_name",
    ]
    return warehouse.read(ENTRY_TABLE).select(*entry_cols, *link_cols)


def mark_deleted_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete stored entries that were deleted in the tracker, so reports can exclude them."""
    landing = LandingZone(spark, data_dir)
    warehouse = warehouse_with_stored_tables(landing, out_dir)
    warehouse.replace(
        ENTRY_TABLE,
        mark_soft_deletes(warehouse.read(ENTRY_TABLE), tracker_units(landing)),
    )
    return warehouse.read(ENTRY_TABLE)


def export_monthly_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current entries as JSON Lines partitioned by month and billable flag, and summarize the output."""
    export_dir = out_dir or scratch_folder(spark, "export")
    export_by_month(LandingZone(spark, data_dir).linked_entries(), export_dir)
    return (
        read_export(spark, export_dir)
        .groupBy("entry_month", "is_billable")
        .agg(
            count("*").alias("entries"),
            total("duration_seconds").alias("seconds"),
            count_if(is_linked()).alias("linked_entries"),
            total(length("description")).alias("description_chars"),
            total(array_size("tags")).alias("tag_count"),
        )
    )

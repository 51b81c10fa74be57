"""Data quality jobs for landed extracts and stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourloom.audits.changes import (
    detect_entry_changes,
    summarize_late_entries_per_user,
    compute_monthly_restatements,
    build_record_history,
    find_deleted_records,
)
from hourloom.audits.pages import (
    detect_schema_drift,
    compute_fill_rates,
    find_missing_report_pages,
    summarize_response_health,
)
from hourloom.audits.stored_entries import (
    reconcile_entries_per_day,
    reconcile_summaries,
)
from hourloom.audits.tables import (
    find_orphaned_foreign_keys,
    preview_rows,
    preview_merge_actions,
    count_rows_per_extract,
)
from hourloom.entries.facts import ENTRY_KEY
from hourloom.operators.dedupe import keep_latest, duplicate_key_stats
from hourloom.operators.joins import union_with_source
from hourloom.plans.tables import tracker_units
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import collection_records, report_entries
from hourloom.warehouse import Warehouse

STORED_TABLE_KEYS = {"stored_entries": ENTRY_KEY, "stored_assignments": "id"}

# Maps each planner (table, foreign key column) to the table it references.
FOREIGN_KEYS = {
    ("assignments", "personId"): "people",
    ("assignments", "projectId"): "projects",
    ("assignments", "roleId"): "job_roles",
    ("work_contracts", "personId"): "people",
    ("work_contracts", "roleId"): "job_roles",
    ("time_offs", "personId"): "people",
    ("people", "managerId"): "people",
}

TRACKED_PERSON_FIELDS = ("email", "teamId", "managerId", "isArchived")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows per table and extract, with totals and the change from the previous extract."""
    landing = LandingZone(spark, data_dir)
    return count_rows_per_extract(
        {"time_entries": landing.table("time_entries"), **landing.planner_tables()}
    )


def preview_table(
    spark: SparkSession, data_dir: str, table: str = "stored_entries", rows: int = 10
) -> DataFrame:
    """Return a stored table's row count and first rows by key, as a post-deployment smoke test."""
    return preview_rows(
        LandingZone(spark, data_dir).table(table),
        STORED_TABLE_KEYS.get(table, "id"),
        rows,
    )


def duplication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate key statistics for each stored table."""
    landing = LandingZone(spark, data_dir)
    stats_by_table = {
        table: duplicate_key_stats(landing.table(table), key)
        for table, key in STORED_TABLE_KEYS.items()
    }
    return union_with_source(stats_by_table, "table_name")


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each extract's throttling, errors, malformed responses, and missing or duplicate pages."""
    landing = LandingZone(spark, data_dir)
    responses = {
        "planner": landing.table("collection_pages"),
        "tracker": landing.table("report_pages").withColumn("endpoint", lit("report")),
    }
    return union_with_source(
        {source: summarize_response_health(df) for source, df in responses.items()},
        "source_kind",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between consecutive extracts of a collection."""
    return detect_schema_drift(
        collection_records(LandingZone(spark, data_dir).table("collection_pages"))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in current planner rows that have no matching record in any extract."""
    landing = LandingZone(spark, data_dir)
    orphans = {
        f"{table}.{fk_col}": find_orphaned_foreign_keys(
            landing.current(table), fk_col, landing.table(parent_table)
        )
        for (table, fk_col), parent_table in FOREIGN_KEYS.items()
    }
    return union_with_source(orphans, "reference_name")


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next assignment merge to show where stale records would overwrite newer ones."""
    landing = LandingZone(spark, data_dir)
    batch_df = keep_latest(landing.newest("assignments"), "id", "seq")
    return preview_merge_actions(landing.table("stored_assignments"), batch_df, "id")


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of inserted, updated and deleted entries from overlapping extracts."""
    return detect_entry_changes(LandingZone(spark, data_dir).table("time_entries"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per user, the time logged after an extract had already covered its date."""
    return summarize_late_entries_per_user(
        LandingZone(spark, data_dir).table("time_entries")
    )


def deleted_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planner records deleted from the source. Merges never delete, so they are still stored."""
    tables = LandingZone(spark, data_dir).planner_tables()
    return union_with_source(
        {name: find_deleted_records(df) for name, df in tables.items()}, "table_name"
    )


def entity_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the history of each person's email, team, manager and archived status, which the sync overwrites."""
    people_df = LandingZone(spark, data_dir).table("people")
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace(
        "people_history", build_record_history(people_df, TRACKED_PERSON_FIELDS)
    )
    return warehouse.read("people_history")


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report pages to refetch, so that an extract can be completed without a full rerun."""
    return find_missing_report_pages(LandingZone(spark, data_dir).table("report_pages"))


def field_fill_rates(
    spark: SparkSession, data_dir: str, alarming_drop: float = 0.25
) -> DataFrame:
    """Compute the fill rate of each planner field and flag sharp drops."""
    return compute_fill_rates(
        collection_records(LandingZone(spark, data_dir).table("collection_pages")),
        alarming_drop,
    )


def verify_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored entry table against the tracker's latest extract, by day."""
    landing = LandingZone(spark, data_dir)
    return reconcile_entries_per_day(
        landing.table("stored_entries"), tracker_units(landing)
    )


def reconcile_summary_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = date(2024, 4, 2),
    end_date: date | None = date(2024, 4, 18),
) -> DataFrame:
    """Compare tracker and warehouse billable and non-billable time over a date range, by user and project."""
    landing = LandingZone(spark, data_dir)
    extract_dfs = [
        landing.newest("time_entries"),
        report_entries(landing.newest("report_pages")),
    ]
    return reconcile_summaries(
        landing.table("stored_entries"), extract_dfs, start_date, end_date
    )


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals as of each extract, to show how figures changed after they were reported."""
    return compute_monthly_restatements(
        LandingZone(spark, data_dir).table("time_entries")
    )

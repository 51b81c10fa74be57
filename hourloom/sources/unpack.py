"""Parse landed responses into typed landed tables, so that every report can run on the extracted data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from hourloom.sources import schemas
from hourloom.sources.extracts import get_current_records
from hourloom.sources.pages import collection_records, report_entries, typed_fields
from hourloom.storage import materialize, materialize_partitioned

# Maps each typed planner table to its fields and source collections.
PLANNER_SOURCES = {
    "people": (schemas.PERSON_FIELDS, ["people"]),
    "projects": (schemas.PROJECT_FIELDS, ["projects"]),
    "assignments": (schemas.ASSIGNMENT_FIELDS, ["assignments"]),
    "work_contracts": (schemas.WORK_CONTRACT_FIELDS, ["contracts"]),
    "time_offs": (schemas.TIME_OFF_FIELDS, ["leave", "rostered_off", "holidays"]),
}


def _to_landed_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns and convert `seq` from a position in the pages to a number with the same sort order."""
    # Materialize first: the sort scans its input twice and would otherwise parse it twice.
    df = materialize(
        df.select(*StructType.fromDDL(schemas.LANDED_TABLE_SCHEMAS[table]).names)
    )
    return df.sort("extract_no", "seq").withColumn("seq", monotonically_increasing_id())


def unpack_typed_tables(
    collection_pages: DataFrame, report_pages: DataFrame
) -> dict[str, DataFrame]:
    """Return the time entries and planner records of every extract, plus the current job roles, keyed by table name."""
    records = collection_records(collection_pages).select(
        "extract_no", "seq", "record", "endpoint"
    )
    records = materialize_partitioned(records, "endpoint")

    def parse_records(fields: str, endpoints: list[str]) -> DataFrame:
        return records.filter(col("endpoint").isin(endpoints)).select(
            "extract_no",
            struct("endpoint", "seq").alias("seq"),
            col("endpoint").alias("kind"),
            *typed_fields(col("record"), fields),
        )

    tables = {"time_entries": report_entries(report_pages)}
    tables |= {
        table: parse_records(*source) for table, source in PLANNER_SOURCES.items()
    }
    roles = get_current_records(
        parse_records(
            f"{schemas.LANDED_TABLE_SCHEMAS['job_roles']}, updatedAt timestamp",
            ["roles"],
        )
    )
    landed_tables = {
        table: _to_landed_schema(df, table) for table, df in tables.items()
    }
    return landed_tables | {"job_roles": roles.select("id", "name", "standardRate")}

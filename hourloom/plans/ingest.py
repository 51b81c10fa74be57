"""Jobs that fetch API pages and parse their JSON into tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    map_keys,
    sort_array,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StructType,
)

from hourloom.functions.columns import column, json_key
from hourloom.operators.joins import union_with_source
from hourloom.operators.schema import conform_to_schema, field_paths, hold_objects
from hourloom.session import run_concurrently, create_summary_df
from hourloom.sources import pages
from hourloom.sources.inference import to_storage_type, resolve_mixed_types
from hourloom.sources.landing import LandingZone, append_to
from hourloom.sources.outcomes import summarize_chain_outcomes
from hourloom.sources.replay import replay_collections, replay_report
from hourloom.sources.schemas import COLLECTION_FIELDS, ENTRY_FIELDS, PLANNER_TABLES
from hourloom.sources.unpack import unpack_typed_tables
from hourloom.storage import scratch_folder
from hourloom.sync.collections import CollectionBatches, staging_rows
from hourloom.sync.tables import evolve_table, staging_table
from hourloom.warehouse import Warehouse

# Planner project schema for consumers that do not support nested types.
FLAT_PROJECT_SCHEMA = """
    seq bigint, id string, budget bigint, isArchived string, costCentre bigint, externalRefs bigint,
    tags string, customFields string, updatedAt date
"""

_STAGED_KINDS = {
    LongType: "bigint",
    DecimalType: "bigint",
    DoubleType: "double",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "struct",
}


def _reland_responses(
    responses_df: DataFrame, chain_keys: Sequence[str], table: str, out_dir: str | None
) -> DataFrame:
    landing_dir = out_dir or scratch_folder(responses_df.sparkSession, "landing")
    append_to(
        f"{landing_dir}/{table}.json",
        responses_df.sortWithinPartitions(*chain_keys, "page_no", "seq"),
    )
    return summarize_chain_outcomes(responses_df, chain_keys)


def fetch_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay each planner collection from its landed responses and report the outcome of each pagination chain."""
    responses_df = replay_collections(
        LandingZone(spark, data_dir).table(pages.PLANNER_PAGES)
    )
    return _reland_responses(
        responses_df, pages.COLLECTION_CHAIN_KEY, pages.PLANNER_PAGES, out_dir
    )


def fetch_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tracker report from its landed responses and return the outcome of each slice."""
    responses_df = replay_report(
        LandingZone(spark, data_dir).table(pages.TRACKER_PAGES)
    )
    chain_keys = (*pages.REPORT_SLICE_KEY, "range_start", "range_end")
    return _reland_responses(
        responses_df, chain_keys, pages.TRACKER_PAGES, out_dir
    ).withColumnRenamed("records", "entries")


def scan_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the landed planner pages as a JSON string, with its position in the extract."""
    return pages.collection_record_texts(
        LandingZone(spark, data_dir).table("collection_pages")
    )


def scan_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed tracker pages into typed entries without applying defaults, and list each entry's JSON keys."""
    parsed_df = pages.report_pages(LandingZone(spark, data_dir).table("report_pages"))
    records_df = pages.explode_records(parsed_df, pages.REPORT_RECORDS_FIELD)
    return records_df.select(
        "*", *pages.typed_fields(col("record"), ENTRY_FIELDS)
    ).select(
        *pages.REPORT_PAGE_KEY,
        col("pos").cast("bigint"),
        "_id",
        "id",
        "description",
        "userEmail",
        "projectName",
        "billable",
        "billableAmount",
        col("timeInterval.start").alias("start_text"),
        col("timeInterval.end").alias("end_text"),
        "timeInterval.duration",
        array_join(sort_array(map_keys("record")), ",").alias("present_keys"),
    )


def load_inferred_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each collection in the latest extract with an inferred schema, and describe the staged columns."""
    batches = CollectionBatches(LandingZone(spark, data_dir).newest("collection_pages"))
    warehouse = Warehouse(spark, out_dir)

    def stage_collection(endpoint: str, schema: StructType) -> list[tuple]:
        non_null_counts = array(*[F.count(column(name)) for name in schema.names])
        staging_df = staging_rows(batches.records(endpoint), schema)
        result = warehouse.replace(
            staging_table(endpoint), staging_df, filled=non_null_counts
        )
        return [
            (
                endpoint,
                json_key(field.name),
                _STAGED_KINDS.get(type(field.dataType), "string"),
                result.rows,
                count,
            )
            for field, count in zip(result.schema, result.measures["filled"])
        ]

    load_tasks = [
        partial(stage_collection, endpoint, schema)
        for (endpoint, _), schema in batches.schemas.items()
    ]
    return create_summary_df(
        spark,
        [
            row
            for column_stats in run_concurrently(spark, load_tasks)
            for row in column_stats
        ],
        "endpoint string, column_name string, data_kind string, staged_rows bigint, filled_rows bigint",
    )


def evolve_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evolve each collection's table to include every field seen, and report which extract introduced each field."""
    batches = CollectionBatches(LandingZone(spark, data_dir).table("collection_pages"))
    warehouse = Warehouse(spark, out_dir)

    def evolve_collection(endpoint: str) -> list[tuple]:
        first_seen = {}
        for extract_no in batches.extracts(endpoint):
            if inferred_schema := batches.schemas[endpoint, extract_no]:
                schema = resolve_mixed_types(
                    batches.records(endpoint, extract_no), inferred_schema, hold_objects
                )
                evolve_table(warehouse, endpoint, to_storage_type(schema), hold_objects)
                first_seen = (
                    dict.fromkeys(
                        field_paths(warehouse.read(endpoint).schema), extract_no
                    )
                    | first_seen
                )
        return [
            (endpoint, ".".join(path), extract_no, len(path))
            for path, extract_no in first_seen.items()
        ]

    results = run_concurrently(
        spark,
        [partial(evolve_collection, endpoint) for endpoint in batches.endpoints()],
    )
    return create_summary_df(
        spark,
        [row for fields in results for row in fields],
        "endpoint string, field_path string, added_in bigint, depth bigint",
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the landed projects to a flat schema. Values that cannot be cast become null."""
    return conform_to_schema(
        LandingZone(spark, data_dir).table("projects"),
        StructType.fromDDL(FLAT_PROJECT_SCHEMA),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the people records from all extracts by field name, filling missing fields with null."""
    responses_df = (
        LandingZone(spark, data_dir)
        .table("collection_pages")
        .filter(col("endpoint") == "people")
    )
    fields = pages.typed_fields(col("record"), COLLECTION_FIELDS["people"])
    skill_count = array_size("skills").cast("bigint").alias("skill_count")
    people_df = pages.collection_records(responses_df).select("extract_no", *fields)
    return people_df.select(
        "extract_no",
        "id",
        "email",
        "teamId",
        "managerId",
        "desk",
        skill_count,
        "updatedAt",
    )


def unpack_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the landed pages as typed tables in a new landing directory that all reports and models can read."""
    landing = LandingZone(spark, data_dir)
    target_dir = out_dir or scratch_folder(spark, "landing")
    tables = unpack_typed_tables(
        landing.table("collection_pages"), landing.table("report_pages")
    )
    write_tasks = [
        partial(df.write.parquet, f"{target_dir}/{name}.parquet")
        for name, df in tables.items()
    ]
    list(run_concurrently(spark, write_tasks))

    target_landing = LandingZone(spark, target_dir)
    extract_dfs = {
        name: target_landing.table(name).select("extract_no")
        for name in ("time_entries", *PLANNER_TABLES)
    }
    return (
        union_with_source(extract_dfs, "table_name")
        .groupBy("table_name", "extract_no")
        .agg(F.count("*").alias("row_count"))
    )

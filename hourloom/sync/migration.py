"""Migrate a collection's table schema when a field changes type.

The stored column is widened in the same write as the merge, and existing values are cast: integers to
fractional types, any type to string, a scalar to a single-element array. Columns are never narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hourloom.functions.columns import column
from hourloom.operators.joins import union_by_name
from hourloom.operators.schema import widen_type
from hourloom.session import create_summary_df
from hourloom.sources.schemas import LANDED_TABLE_SCHEMAS
from hourloom.storage import materialize
from hourloom.sync.manifest import TRACKER, sync_manifest
from hourloom.sync.tables import Load
from hourloom.warehouse import Warehouse

_REPORT_SCHEMA = """
    table_name string, extract_no bigint, column_name string, stored_type string, arriving_type string,
    new_type string, migrated boolean, target_rows bigint, filled_rows bigint
"""


def _with_unlisted_collections(manifest: DataFrame, responses: DataFrame) -> DataFrame:
    unlisted = (
        responses.select("endpoint")
        .dropna()
        .distinct()
        .join(manifest, "endpoint", "left_anti")
    )
    unlisted_specs = unlisted.withColumns(
        {"table_name": col("endpoint"), "run_order": lit(2**63 - 1)}
    )
    return union_by_name(
        [manifest.filter(~col("source_kind").eqNullSafe(TRACKER)), unlisted_specs]
    )


def _describe_type_changes(load: Load, extract_no: int) -> list[tuple]:
    changes = load.findings.get("type_changes")
    if not changes:
        return []
    target = load.merge.warehouse.read(load.table)
    row_count, *non_null_counts = target.agg(
        count("*"), *[count(column(change.column)) for change in changes]
    ).first()
    return [
        (
            load.table,
            extract_no,
            *change,
            change.new_type != change.stored_type,
            row_count,
            non_null_count,
        )
        for change, non_null_count in zip(changes, non_null_counts, strict=True)
    ]


def migrate_collections(
    manifest: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Sync the landed planner pulls in order, widening any column that cannot hold the incoming type.

    Each table skips pulls older than the last one it loaded. A collection missing from the manifest is written to
    a table named after its endpoint. Returns one row per pull and column whose incoming type differs from the stored
    type: the stored, incoming and new types, a `migrated` flag, and the row and non-null counts after that pull.
    """
    spark = warehouse.spark
    manifest = materialize(_with_unlisted_collections(manifest, responses))
    empty_report_pages = create_summary_df(
        spark, [], LANDED_TABLE_SCHEMAS["report_pages"]
    )
    type_changes = []
    for (extract_no,) in sorted(responses.select("extract_no").distinct().collect()):
        pages = responses.filter(col("extract_no") == extract_no)
        run = sync_manifest(
            manifest, pages, empty_report_pages, warehouse, policy=widen_type
        )
        type_changes += [
            row
            for load in run.raise_for_error().loads.values()
            for row in _describe_type_changes(load, extract_no)
        ]
    return create_summary_df(spark, type_changes, _REPORT_SCHEMA)

"""Inspect a deployed warehouse through the catalog, using only table names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hourloom.functions.columns import json_key
from hourloom.functions.numbers import total
from hourloom.layouts import KeyedLayout
from hourloom.operators.joins import union_with_source
from hourloom.session import create_summary_df
from hourloom.sync.tables import LAST_EXTRACT
from hourloom.warehouse import Warehouse

_DURATION_COLUMN = "duration_seconds"
_INSPECTION_SCHEMA = """
    table_name string, table_exists boolean, stored_rows bigint, column_names array<string>, seconds bigint,
    last_extract bigint
"""


def _get_partition_columns(warehouse: Warehouse, table: str) -> set[str]:
    layout = warehouse.layout(table)
    return {layout.partition_column} if isinstance(layout, KeyedLayout) else set()


def inspect_tables(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Look up each table's current state in the catalog and compute statistics for existing tables in one job.

    Returns one row per table: whether it exists, its `stored_rows`, its sorted `column_names` excluding the
    partition column, its total `seconds` if it has a duration column, and the last pull merged into it.
    """
    spark = warehouse.spark
    qualified_names = {table: warehouse.name(table) for table in tables}
    columns_by_table = {
        table: sorted(
            set(map(json_key, spark.table(name).columns))
            - _get_partition_columns(warehouse, table)
        )
        for table, name in qualified_names.items()
        if spark.catalog.tableExists(name)
    }

    def select_durations(table: str) -> DataFrame:
        seconds = (
            col(_DURATION_COLUMN).cast("string")
            if _DURATION_COLUMN in columns_by_table[table]
            else lit(None)
        )
        return spark.table(qualified_names[table]).select(
            seconds.try_cast("bigint").alias(_DURATION_COLUMN)
        )

    stats = {}
    if columns_by_table:
        by_table = union_with_source(
            {table: select_durations(table) for table in columns_by_table}, "name"
        ).groupBy("name")
        stats = {
            table: values
            for table, *values in by_table.agg(
                count("*"), total(_DURATION_COLUMN)
            ).collect()
        }

    def build_summary_row(table: str) -> tuple:
        if table not in columns_by_table:
            return table, False, None, None, None, None
        row_count, seconds = stats.get(table, (0, 0))
        seconds = seconds if _DURATION_COLUMN in columns_by_table[table] else None
        return (
            table,
            True,
            row_count,
            columns_by_table[table],
            seconds,
            warehouse.notes(table).get(LAST_EXTRACT),
        )

    return create_summary_df(
        spark, map(build_summary_row, qualified_names), _INSPECTION_SCHEMA
    )

"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourloom.entries.lookups import Lookups, person_lookup, project_lookup
from hourloom.sources.paging import RetryPolicy
from hourloom.sources.schemas import LANDED_TABLE_SCHEMAS
from hourloom.warehouse import Warehouse

PULLED_AT = datetime(2024, 6, 30, 23, 30, tzinfo=UTC)
NO_BACKOFF = RetryPolicy(first_wait=0, throttle_wait=0)

STORED_TABLES = {
    "stored_entries": """
        entry_id string, user_id string, project_id string, client_id string, user_name string,
        user_email string, project_name string, client_name string, date date, start_time timestamp,
        end_time timestamp, duration_seconds bigint, is_billable boolean, billable_amount double,
        cost_amount double, description string, approval_state string, createdAt timestamp, updatedAt timestamp
    """,
    "stored_assignments": """
        id bigint, personId bigint, projectId bigint, startDate date, endDate date, minutesPerDay bigint,
        note string, legacyCode string, updatedAt timestamp
    """,
}
TABLE_SCHEMAS = LANDED_TABLE_SCHEMAS | STORED_TABLES


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a landing table from partial rows. By default, `seq` follows list order and `extract_no` is 1."""
    rows_with_defaults = [
        {"seq": seq, "extract_no": 1, "pulled_at": PULLED_AT} | row
        for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults,
        to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name])),
    )


def make_landed_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_landing(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows to a landing directory and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_entry(
    entry_id: str, seconds: int, day: str = "2024-06-03", **fields: Any
) -> dict:
    return {
        "_id": entry_id,
        "timeInterval": {"start": f"{day}T09:00:00Z", "duration": seconds},
    } | fields


def make_lookups(
    spark: SparkSession, emails: dict[int, str], project_names: dict[int, str]
) -> Lookups:
    people_df = make_landed_df(
        spark,
        "people",
        [{"id": person_id, "email": email} for person_id, email in emails.items()],
    )
    projects_df = make_landed_df(
        spark,
        "projects",
        [
            {"id": project_id, "name": name}
            for project_id, name in project_names.items()
        ],
    )
    return Lookups(person_lookup(people_df), project_lookup(projects_df))


def make_report_page(entries: list, page_no: int = 1, **columns: Any) -> dict:
    body = json.dumps({"timeentries": entries})
    return {
        "slice_no": 0,
        "page_no": page_no,
        "page_size": 1000,
        "status": 200,
        "body": body,
    } | columns


def make_collection_page(
    endpoint: str, records: list, page_no: int = 1, **columns: Any
) -> dict:
    body = json.dumps({"values": records})
    return {
        "endpoint": endpoint,
        "slice_no": 0,
        "page_no": page_no,
        "status": 200,
        "body": body,
    } | columns


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples of Python values, sorted with nulls first. Timestamps stay timezone-aware."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [(value is not None, _sortable(value)) for value in row]
    )


def _sortable(value: Any) -> Any:
    return repr(value) if isinstance(value, list | dict) else value


def data_files(warehouse: Warehouse, *tables: str) -> set[str]:
    """Return the data file paths of the given tables. File names are never reused."""
    return {
        file
        for table_name in tables
        for file in warehouse.read(table_name).inputFiles()
    }


def reopen_with_empty_catalog(warehouse: Warehouse) -> Warehouse:
    """Open a copy of the warehouse with an empty catalog, simulating a new application without a metastore."""
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.root, f"{warehouse.root} again")
    )


def run_duckdb_query(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def _comparable(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    return tuple(map(_comparable, value)) if isinstance(value, list) else value


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two tables differ, ignoring row order. Return '' if they match exactly."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_counts, expected_counts = (
        Counter(map(_comparable, table.to_pylist())) for table in (actual, expected)
    )
    if actual_counts == expected_counts:
        return ""
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    return f"{len(extra)} unexpected rows, such as {extra[:2]}; {len(missing)} missing rows, such as {missing[:2]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(frame: DataFrame, metric_name: str) -> list[int]:
    """Execute the DataFrame and return the named metric from each physical plan node that reports it."""

    def iter_metric_values(node: Any) -> Iterator[int]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_metric_values(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_metric_values(node.plan())
        elif node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        for i in range(children.size()):
            yield from iter_metric_values(children.apply(i))

    frame.collect()
    return list(iter_metric_values(frame._jdf.queryExecution().executedPlan()))

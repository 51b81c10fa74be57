"""A warehouse of Parquet tables, registered in Spark's catalog so that they can be queried by name.

All changes use native Spark table statements. Tables are replaced by writing a staging table first, and
partitions are replaced by dynamic overwrite, so a failed write changes nothing. A write interrupted while
Spark commits its files is completed later. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hourloom.database import OVERWRITE_MODE, Database, Definition
from hourloom.functions.columns import column
from hourloom.layouts import Layout, layout_as_json, layout_from_json
from hourloom.operators.joins import union_with_source
from hourloom.session import configure, create_empty_df
from hourloom.storage import FileSystem, scratch_folder

log = logging.getLogger(__name__)

_MERGE_RECOVERY_DIR = "_merges"


@dataclass(frozen=True)
class TableDraft:
    """A fully written staging table, stored under a temporary `name`. It replaces `table` when published."""

    table: str
    name: str
    schema: StructType
    layout: Layout | None
    rows: int
    measures: Mapping[str, Any]


class Warehouse:
    """The tables of one catalog database, stored under one directory on shared storage.

    `inherited` maps table names to data that a previous loader stored elsewhere. These tables are read in place
    until their first write here. The originals are never modified, nor are tables that this library did not create.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inherited: Mapping[str, DataFrame] | None = None,
        database: str | None = None,
    ):
        """Open the warehouse at `root`, or create a temporary one. An explicit `database` name is persisted."""
        self.spark = configure(spark)
        self.root = str(root) if root else scratch_folder(spark, "warehouse")
        self._lasting = bool(root)
        self._inherited = inherited or {}
        self._catalog = Database(spark, self.root, database)
        self._catalog.definitions()

    @property
    def database(self) -> str:
        return self._catalog.name

    def name(self, table: str) -> str:
        """Return the qualified name for SQL and `spark.table`. Reads by this name include the partition column."""
        return self._catalog.qualified(table)

    def holds(self, table: str) -> bool:
        """Return whether the table exists in the database, rather than only being inherited."""
        return self._held(table) is not None

    def exists(self, table: str) -> bool:
        return self.holds(table) or self._inherits(table)

    def tables(self) -> list[str]:
        defined_tables = (
            definition["table"] for definition in self._catalog.definitions()
        )
        return sorted(filter(self.exists, {*self._inherited, *defined_tables}))

    def get(self, table: str) -> DataFrame | None:
        """Return the table as a DataFrame, or None if it does not exist. Call again after a write."""
        if (definition := self._held(table)) is None:
            return self._inherited[table] if self._inherits(table) else None
        df = self.spark.table(self.name(table))
        layout = layout_from_json(definition.get("layout"))
        if pending_merge := definition.get("unfinished"):
            unchanged_df = df.filter(
                ~col(layout.partition_column).isin(pending_merge["partitions"])
            )
            df = unchanged_df.union(self._saved_rows(table, pending_merge))
        return layout.data_of(df) if layout else df

    def read(self, table: str) -> DataFrame:
        df = self.get(table)
        if df is None:
            raise LookupError(f"no table {table!r} in {self.root}")
        return df

    def count(self, table: str) -> int | None:
        return self.counts([table])[table]

    def counts(self, tables: Iterable[str]) -> dict[str, int | None]:
        """Count the rows of each table in a single job. Missing tables map to None."""
        table_dfs = {table: self.get(table) for table in tables}
        existing = {
            table: df.select() for table, df in table_dfs.items() if df is not None
        }
        row_counts = (
            dict(union_with_source(existing, "name").groupBy("name").count().collect())
            if existing
            else {}
        )
        return {
            table: row_counts.get(table, 0) if table in existing else None
            for table in table_dfs
        }

    def layout(self, table: str) -> Layout | None:
        return layout_from_json((self._held(table) or {}).get("layout"))

    def notes(self, table: str) -> dict[str, Any]:
        """Return the custom metadata set by writers. Notes persist across writes until the table is dropped."""
        return (self._held(table) or {}).get("notes", {})

    def note(self, table: str, **notes: Any) -> None:
        definition = self._own(table)
        if (merged_notes := definition.get("notes", {}) | notes) != definition.get(
            "notes"
        ):
            self._catalog.define(table, definition | {"notes": merged_notes})

    def create(
        self, table: str, schema: StructType, layout: Layout | None = None
    ) -> None:
        """Create an empty table, replacing any existing one. No data files are written."""
        draft = TableDraft(table, f"draft_{uuid.uuid4().hex}", schema, layout, 0, {})
        self._catalog.create_table(draft.name, schema, layout)
        self.publish(draft)

    def draft(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        in_buckets: bool = False,
        **metrics: Column,
    ) -> TableDraft:
        """Write `rows` to a staging table. `metrics` are aggregates to observe during the write.

        Set `in_buckets` to skip the shuffle when each task already holds one bucket of the layout.
        """
        staging_name = f"draft_{uuid.uuid4().hex}"
        observation = Observation()
        aggregates = [
            metric.alias(alias)
            for alias, metric in (metrics | {"rows_written": F.count("*")}).items()
        ]
        output_df = (
            layout.labelled(rows)
            if in_buckets
            else layout.arranged(rows) if layout else rows
        )
        writer = output_df.observe(observation, *aggregates).write
        if layout:
            writer = writer.partitionBy(layout.partition_column).option(
                OVERWRITE_MODE, "dynamic"
            )
        if layout and layout.buckets:
            writer = writer.bucketBy(layout.buckets, layout.key)
        writer.saveAsTable(self.name(staging_name), "parquet")
        metric_values = observation.get
        return TableDraft(
            table,
            staging_name,
            rows.schema,
            layout,
            metric_values["rows_written"],
            metric_values,
        )

    def publish(self, draft: TableDraft, **notes: Any) -> None:
        """Replace the target table with the staging table and update its notes."""
        definition = self._own(draft.table)
        new_definition = {
            "home": self._catalog.home,
            "draft": draft.name,
            "schema": draft.schema.jsonValue(),
            "layout": layout_as_json(draft.layout),
            "notes": (definition and self.notes(draft.table)) | notes,
        }
        self._catalog.swap(draft.table, definition, new_definition)
        self._mention_kept_files(definition)

    def discard(self, draft: TableDraft) -> None:
        """Drop the staging table unless it has been published."""
        if self._catalog.definition(draft.table).get("draft") != draft.name:
            self._catalog.drop(draft.name)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        **metrics: Column,
    ) -> TableDraft:
        """Create the table, or replace its rows and schema. Defaults to the existing layout if it is compatible."""
        layout = layout or self.layout(table)
        draft = self.draft(
            table, rows, layout if layout and layout.suits(rows) else None, **metrics
        )
        self.publish(draft)
        return draft

    def add_columns(self, table: str, schema: StructType) -> None:
        """Append any missing columns from `schema`. Existing rows are not rewritten and read as null in them."""
        definition = self._own(table)
        if added_fields := self._catalog.add_columns(table, schema):
            evolved_schema = StructType(
                [*StructType.fromJson(definition["schema"]), *added_fields]
            )
            self._catalog.define(
                table, definition | {"schema": evolved_schema.jsonValue()}
            )

    def overwrite_partitions(
        self, table: str, rows: DataFrame, emptied: Iterable[Any] = (), **notes: Any
    ) -> None:
        """Overwrite the partitions present in `rows`, drop the `emptied` partitions, and update the notes.

        `rows` may be derived from the target table, since Spark commits the output only after all of it is written.
        """
        definition = self._own(table)
        name = self.name(table)
        target_df = self.spark.table(name)
        partition_col = layout_from_json(definition["layout"]).partition_column
        # A micro-batch runs in its own session, and each session caches table metadata separately.
        rows.sparkSession.catalog.refreshTable(name)
        rows.select(*map(column, target_df.columns)).write.insertInto(
            name, overwrite=True
        )
        for value in emptied:
            empty_df = create_empty_df(self.spark, target_df.drop(partition_col).schema)
            spec = f"PARTITION ({partition_col} = :value)"
            self.spark.sql(
                f"INSERT OVERWRITE {name} {spec} TABLE {{nothing}}",
                {"value": value},
                nothing=empty_df,
            )
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {spec}", {"value": value}
            )
        self.spark.catalog.refreshTable(name)
        self._catalog.define(table, definition | {"notes": definition["notes"] | notes})

    def merge_partitions(
        self, table: str, rows: DataFrame, sizes: Mapping[Any, int], **notes: Any
    ) -> None:
        """Overwrite partitions with merged `rows`, adding any new columns. `sizes` gives each partition's new size.

        Spark deletes a partition before moving in its replacement, and later batches cannot restore the lost rows.
        A persistent warehouse therefore stages the rows first. The merge is then committed, and `finish_merge` can
        always replay it. A temporary warehouse does not outlive its application, so it skips the extra write.
        """
        schema = self.layout(table).data_of(rows).schema
        emptied = [name for name, size in sizes.items() if not size]
        if not self._lasting:
            self.add_columns(table, schema)
            self.overwrite_partitions(table, rows, emptied, **notes)
            return
        recovery_dir = FileSystem(self.spark, self.root).new_folder(
            f"{self.root}/{_MERGE_RECOVERY_DIR}", "rows"
        )
        try:
            rows.write.parquet(recovery_dir.path, "append")
            self.add_columns(table, schema)
        except Exception:
            recovery_dir.remove()
            raise
        definition = self._own(table)
        pending_merge = {
            "folder": recovery_dir.path.rpartition("/")[2],
            "partitions": list(sizes),
            "emptied": emptied,
        }
        self._catalog.define(
            table,
            definition
            | {"unfinished": pending_merge, "notes": definition["notes"] | notes},
        )
        self.finish_merge(table)
        recovery_dir.remove()

    def finish_merge(self, table: str) -> None:
        """Apply the staged rows of the table's pending merge, if any. Only the table's writer may call this."""
        if pending_merge := self._catalog.definition(table).get("unfinished"):
            self.overwrite_partitions(
                table, self._saved_rows(table, pending_merge), pending_merge["emptied"]
            )
            self._catalog.define(table, self._own(table) | {"unfinished": None})

    def create_view(self, table: str, source: str, query: str) -> None:
        """Create a non-materialized view named `table`. In `query`, `{source}` refers to the source table."""
        self._own(table)
        self._catalog.create_view(table, source, query)
        self._catalog.define(table, {"source": source, "query": query})

    def truncate(self, table: str) -> None:
        """Remove all rows and preserve the schema. Does nothing if the table does not exist."""
        self.finish_merge(table)
        if (
            self.holds(table)
            and (definition := self._own(table)).get("home") == self._catalog.home
        ):
            self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")
            self._catalog.define(table, definition)
        elif self.exists(table):
            self.create(table, self.read(table).schema, self.layout(table))

    def drop(self, table: str) -> bool:
        """Drop the table and return whether it existed. Data files are deleted only for managed tables."""
        existed = self.exists(table)
        definition = self._own(table)
        if existed:
            self._catalog.drop(table, view="query" in definition)
            self._catalog.define(table, {})
            self._mention_kept_files(definition)
        return existed

    def _held(self, table: str) -> Definition | None:
        definition = self._catalog.definition(table)
        return definition if self._catalog.lists(table) else None

    def _saved_rows(self, table: str, pending_merge: Mapping[str, Any]) -> DataFrame:
        reader = self.spark.read.schema(self.spark.table(self.name(table)).schema)
        return reader.parquet(
            f"{self.root}/{_MERGE_RECOVERY_DIR}/{pending_merge['folder']}"
        )

    def _inherits(self, table: str) -> bool:
        return table in self._inherited and not self._catalog.definition(table)

    def _own(self, table: str) -> Definition:
        definition = self._catalog.definition(table)
        if not {"home", "query"} & set(definition) and self._catalog.lists(table):
            raise PermissionError(
                f"{self.name(table)} was not made by this library, which therefore leaves it alone"
            )
        return definition

    def _mention_kept_files(self, old_definition: Definition) -> None:
        """Log retained files. Tables from another application's catalog are external, so Spark keeps their data."""
        if (
            home := old_definition.get("home", self._catalog.home)
        ) != self._catalog.home:
            log.info(
                "%s: its old files under %s/%s are left in place",
                old_definition["table"],
                self.root,
                home,
            )

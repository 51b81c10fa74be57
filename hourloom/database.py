"""A Spark catalog database that persists across applications, with or without a metastore.

Spark's in-memory catalog is scoped to a single application, so each table's definition (schema, layout
and notes) is stored under `<root>/_tables`. An application syncs its catalog whenever it finds a new or
changed definition. Each definition has a primary and a backup copy, written sequentially so that at
least one is always complete.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections import defaultdict
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourloom.layouts import Layout, layout_from_json
from hourloom.session import create_empty_df, setting
from hourloom.storage import FileSystem

# A table definition holds the `home` folder and `draft` (staging) name it was written under, plus its
# `schema`, `layout` and `notes`. During a partition overwrite, `unfinished` identifies the in-progress merge.
# A view definition holds a `source` and a `query`. A dropped table has none of these keys.
Definition = dict[str, Any]

OVERWRITE_MODE = "partitionOverwriteMode"

_VALID_IDENTIFIER_PATTERN = re.compile("[a-z_][a-z0-9_]{0,99}")
_VERBATIM_SQL_LOCK = threading.Lock()
# Per-table state: a lock on the definition, and the definition last synced to this application's catalog.
_LOCKS: dict[tuple, threading.RLock] = defaultdict(threading.RLock)
_SYNCED_DEFINITIONS: dict[tuple, Definition] = {}


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _to_catalog_name(name: str) -> str:
    """Sanitize a data-derived name, since the catalog allows only lowercase letters, digits and underscores."""
    return (
        name
        if _VALID_IDENTIFIER_PATTERN.fullmatch(name)
        else f"t_{re.sub('[^a-z0-9]', '_', name.lower())[:80]}_{_short_hash(name)}"
    )


class Database:
    """A database stored under `root`, with its managed tables in the `home` subfolder."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self._spark = spark
        self._files = FileSystem(spark, root)
        self._root = self._files.uri(root)
        name_path = f"{self._root}/_database"
        stored_name = (
            self._files.read_text(name_path) if self._files.exists(name_path) else None
        )
        if name and stored_name and name != stored_name:
            raise ValueError(f"{root} is the database {stored_name!r}, not {name!r}")
        self.name = _to_catalog_name(
            name or stored_name or f"hourloom_{_short_hash(self._root)}"
        )
        self.home = self._open()
        if name and not stored_name:
            self._files.write_text(name_path, name)

    def qualified(self, table: str) -> str:
        return f"{self.name}.{_to_catalog_name(table)}"

    def lists(self, table: str) -> bool:
        return self._spark.catalog.tableExists(self.qualified(table))

    def definitions(self) -> list[Definition]:
        files = [
            name
            for name in self._files.children(f"{self._root}/_tables")
            if name.endswith(".json")
        ]
        return [self.definition(name.removesuffix(".json")) for name in files]

    def definition(self, table: str) -> Definition:
        """Sync the catalog with the table's definition and return it, or an empty dict if it was never defined."""
        with _LOCKS[self._key(table)]:
            definition = self._read(table)
            if definition and _SYNCED_DEFINITIONS.get(self._key(table)) != definition:
                self._follow(
                    definition["table"],
                    (
                        self._settle(definition)
                        if "successor" in definition
                        else definition
                    ),
                )
                definition = _SYNCED_DEFINITIONS[self._key(table)] = self._read(table)
            return definition

    def define(self, table: str, definition: Definition) -> None:
        """Persist the table's definition, recording this application as its writer."""
        payload = json.dumps(
            definition
            | {"table": table, "change": uuid.uuid4().hex, "writer": self.home}
        )
        primary, backup = self._copies(table)
        with _LOCKS[self._key(table)]:
            for path in (
                (primary, backup)
                if self._if_whole(primary) is None
                else (backup, primary)
            ):
                self._files.overwrite_text(path, payload)
            if "successor" not in definition:
                _SYNCED_DEFINITIONS[self._key(table)] = json.loads(payload)

    def create_table(
        self,
        table: str,
        schema: StructType,
        layout: Layout | None,
        location: str | None = None,
    ) -> None:
        clauses = []
        if layout:
            schema = layout.arranged(create_empty_df(self._spark, schema)).schema
            clauses.append(
                f"OPTIONS ({OVERWRITE_MODE} 'dynamic') PARTITIONED BY ({layout.partition_column})"
            )
        if layout and layout.buckets:
            clauses.append(
                f"CLUSTERED BY (`{layout.key.replace('`', '``')}`) INTO {layout.buckets} BUCKETS"
            )
        if location:
            clauses.append("LOCATION :folder")
        create_clause = f"CREATE TABLE {self.qualified(table)} ({schema.toNullable().toDDL()}) USING parquet"
        self._verbatim(
            " ".join([create_clause, *clauses]),
            {"folder": location} if location else None,
        )

    def create_view(self, table: str, source: str, query: str) -> None:
        query = query.format(source=self.qualified(source))
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS {query}")

    def add_columns(self, table: str, schema: StructType) -> StructType:
        """Add the columns of `schema` that are missing from the table, and return them."""
        existing_columns = self._spark.table(self.qualified(table)).columns
        if new_columns := StructType(
            [
                field
                for field in schema.toNullable()
                if field.name not in existing_columns
            ]
        ):
            self._verbatim(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({new_columns.toDDL()})"
            )
        return new_columns

    def drop(self, table: str, view: bool = False) -> None:
        if self.lists(table):
            self._spark.sql(
                f"DROP {'VIEW' if view else 'TABLE'} {self.qualified(table)}"
            )

    def swap(
        self, table: str, definition: Definition, new_definition: Definition
    ) -> None:
        """Replace the table with its staging table, recording the intent first so an interruption loses neither."""
        with _LOCKS[self._key(table)]:
            self.define(table, definition | {"successor": new_definition})
            self.drop(table, view="query" in definition)
            self._succeed(table, new_definition)

    def _open(self) -> str:
        if not self._spark.catalog.databaseExists(self.name):
            params = {
                "root": self._root,
                "folder": self._files.new_folder(self._root, "tables").path,
            }
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} COMMENT :root LOCATION :folder",
                params,
            )
        database = self._spark.catalog.getDatabase(self.name)
        if database.description != self._root:
            raise ValueError(
                f"the database {self.name!r} does not belong to {self._root}"
            )
        return database.locationUri.rpartition("/")[2]

    def _succeed(self, table: str, new_definition: Definition) -> None:
        if self.lists(new_definition["draft"]):
            self._spark.sql(
                f"ALTER TABLE {self.qualified(new_definition['draft'])} RENAME TO {self.qualified(table)}"
            )
        self._find_partitions(table, new_definition)
        self.define(table, new_definition)

    def _settle(self, definition: Definition) -> Definition:
        """Recover an interrupted swap: roll back if the old table is still in the catalog, otherwise complete it."""
        table = definition["table"]
        new_definition = definition.pop("successor")
        if new_definition["home"] != self.home:
            self.define(table, new_definition)
            return new_definition | {"writer": new_definition["home"]}
        if self.lists(table) and self.lists(new_definition["draft"]):
            self.define(table, definition)
        else:
            self._succeed(table, new_definition)
        return self._read(table)

    def _follow(self, table: str, definition: Definition) -> None:
        """Sync the catalog with a definition written by another application."""
        if "query" in definition:
            if self.definition(definition["source"]).get("home"):
                self.create_view(table, definition["source"], definition["query"])
            return
        # Applications with the same home share a metastore, so only their cached file listings need a refresh.
        if definition["writer"] != self.home:
            self._declare(table, definition)
        if self.lists(table):
            self._spark.catalog.refreshTable(self.qualified(table))

    def _declare(self, table: str, definition: Definition) -> None:
        names = (
            (definition["draft"], _to_catalog_name(table))
            if "home" in definition
            else ()
        )
        candidate_paths = (f"/{definition['home']}/{name}" for name in names)
        path = next(
            (path for path in candidate_paths if self._files.exists(self._root + path)),
            None,
        )
        # Drop the stale catalog entry if another application has since replaced or dropped the table.
        if {"home", "query"} & set(
            _SYNCED_DEFINITIONS.get(self._key(table), ())
        ) and self.lists(table):
            metadata = json.loads(
                self._spark.sql(
                    f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
                ).first()[0]
            )
            if not (path and metadata.get("location", "").endswith(path)):
                self.drop(table, view=metadata["type"] == "VIEW")
        if not path:
            return
        schema = StructType.fromJson(definition["schema"])
        if self.lists(table):
            self.add_columns(table, schema)
        else:
            self.create_table(
                table, schema, layout_from_json(definition["layout"]), self._root + path
            )
        self._find_partitions(table, definition)

    def _find_partitions(self, table: str, definition: Definition) -> None:
        if definition["layout"]:
            self._spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def _verbatim(self, statement: str, params: dict[str, str] | None = None) -> None:
        """Run SQL with variable substitution disabled, since data-derived column names may contain `${...}`."""
        with _VERBATIM_SQL_LOCK, setting(
            self._spark, "spark.sql.variable.substitute", "false"
        ):
            self._spark.sql(statement, params)

    def _key(self, table: str) -> tuple[str, str]:
        return self.home, _to_catalog_name(table)

    def _copies(self, table: str) -> tuple[str, str]:
        base_path = f"{self._root}/_tables/{_to_catalog_name(table)}"
        return f"{base_path}.json", f"{base_path}.spare"

    def _if_whole(self, path: str) -> Definition | None:
        try:
            return (
                json.loads(self._files.read_text(path))
                if self._files.exists(path)
                else {}
            )
        except (ValueError, Py4JJavaError):
            return None

    def _read(self, table: str) -> Definition:
        primary, backup = self._copies(table)
        definition = self._if_whole(primary)
        return (
            json.loads(self._files.read_text(backup))
            if definition is None
            else definition
        )

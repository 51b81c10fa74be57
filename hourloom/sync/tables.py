"""Schema-agnostic write operations on a single warehouse table. A failed write leaves the table unchanged."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from hourloom.layouts import KeyedLayout, KeyRanges
from hourloom.operators.dedupe import keep_latest
from hourloom.operators.schema import (
    TypePolicy,
    conform_to_schema,
    evolve_type,
    keep_type,
    is_append_only_change,
    refuse_change,
)
from hourloom.sync.merging import Merge, audit_key, fit_layout, prepare_merge
from hourloom.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_PREFIX = "_stg__"

# Table metadata keys for two high-water marks: the latest pull loaded at least in part, and the latest merged in full.
LAST_EXTRACT = "last_extract"
LAST_WHOLE_EXTRACT = "last_whole_extract"


def staging_table(table: str) -> str:
    return STAGING_PREFIX + table


def has_later_pull(warehouse: Warehouse, table: str, extract_no: int) -> bool:
    """Return whether merging this pull would overwrite newer data."""
    last_extract_no = warehouse.notes(table).get(LAST_EXTRACT, extract_no)
    if last_extract_no > extract_no:
        log.warning(
            "%s: pull %d is passed over, since the table has pull %d",
            table,
            extract_no,
            last_extract_no,
        )
    return last_extract_no > extract_no


def pull_metadata(
    warehouse: Warehouse, table: str, extract_no: int | None
) -> dict[str, int]:
    """Return the table metadata to record when loading part of a pull."""
    if extract_no is None:
        return {}
    return {
        LAST_EXTRACT: max(
            extract_no, warehouse.notes(table).get(LAST_EXTRACT, extract_no)
        )
    }


@dataclass(frozen=True)
class Load:
    """A staged batch, applied on `commit`. An empty or stale batch has no `merge`.

    `extract_no` is set only if the batch contains a complete pull.
    """

    table: str
    rows_processed: int = 0
    merge: Merge | None = None
    extract_no: int | None = None
    findings: Mapping[str, Any] = field(default_factory=dict)

    def commit(self) -> Load:
        if self.merge is None:
            log.info("%s: nothing to load", self.table)
            return self
        metadata_keys = (
            () if self.extract_no is None else (LAST_EXTRACT, LAST_WHOLE_EXTRACT)
        )
        merge = self.merge.commit(**dict.fromkeys(metadata_keys, self.extract_no))
        log.info(
            "%s: processed %d rows and wrote %d",
            self.table,
            self.rows_processed,
            merge.rows_written,
        )
        return replace(self, merge=merge)


def copy_table(
    warehouse: Warehouse, table: str, df: DataFrame, layout: KeyedLayout
) -> None:
    """Overwrite the table with `df`, keeping duplicate and null keys, and size the given layout to fit."""
    warehouse.replace(table, df, fit_layout(layout, audit_key(table, df, layout.key)))


def upsert_table(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    key: str = "id",
    arrival: str | None = None,
    *,
    unstored: Iterable[str] = (),
    policy: TypePolicy = refuse_change,
) -> Merge:
    """Upsert the batch's latest row per key into the table, creating the table if needed.

    The `arrival` column breaks ties between versions, and the columns in `unstored` are dropped before writing.
    """
    deduplicated = keep_latest(batch, key, arrival).drop(*unstored)
    return prepare_merge(
        warehouse, table, deduplicated, KeyRanges(key), policy
    ).commit()


def remove_duplicates(warehouse: Warehouse, table: str, key: str) -> Row | None:
    """Deduplicate the table to the latest row per non-null key. A table without duplicate keys is left unchanged.

    Returns the key audit from before deduplication, or None if the table does not exist.
    """
    target = warehouse.get(table)
    if target is None:
        return None
    audit = audit_key(table, target, key)
    if audit.duplicates:
        warehouse.replace(table, keep_latest(target, key))
    return audit


def evolve_table(
    warehouse: Warehouse, table: str, schema: StructType, policy: TypePolicy = keep_type
) -> None:
    """Evolve the table to accept rows of `schema`, creating it empty or appending any missing fields.

    Adding top-level columns only updates the catalog. Parquet tables have no equivalent DDL for nested fields or
    type changes, so those rewrite the table.
    """
    target = warehouse.get(table)
    stored_schema = StructType() if target is None else target.schema
    evolved_schema = evolve_type(stored_schema, schema, policy)
    if target is None:
        warehouse.create(table, evolved_schema)
    elif warehouse.holds(table) and is_append_only_change(
        stored_schema, evolved_schema
    ):
        warehouse.add_columns(table, evolved_schema)
    elif evolved_schema.simpleString() != stored_schema.simpleString():
        warehouse.replace(table, conform_to_schema(target, evolved_schema))


def drop_retired_tables(warehouse: Warehouse, tables: Iterable[str]) -> list[str]:
    """Drop the tables and their staging tables, and return the names of those that existed."""
    dropped = [
        name
        for table in tables
        for name in (table, staging_table(table))
        if warehouse.drop(name)
    ]
    for name in dropped:
        log.info("%s: dropped, as it is retired", name)
    return dropped

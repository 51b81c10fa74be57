"""Sync a planner collection with an arbitrary schema from its JSON records."""

from __future__ import annotations

import threading
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hourloom.entries.lookups import Lookups, person_lookup, project_lookup
from hourloom.functions.casts import find_field
from hourloom.functions.columns import json_key
from hourloom.functions.json import count_type_mismatches
from hourloom.layouts import KeyRanges
from hourloom.operators.dedupe import keep_latest
from hourloom.operators.schema import (
    TypePolicy,
    keep_type,
    types_compatible,
    widen_type,
)
from hourloom.sources.inference import (
    infer_schemas,
    build_read_schema,
    resolve_mixed_types,
)
from hourloom.sources.pages import collection_records, typed_fields
from hourloom.sources.schemas import RECORD_KEY
from hourloom.storage import materialize_partitioned
from hourloom.sync.merging import prepare_merge, prepare_refresh
from hourloom.sync.tables import Load, has_later_pull, staging_table
from hourloom.warehouse import Warehouse

# Staging column holding a record's arrival order. It is not copied to the target.
ARRIVAL_COLUMN = "__arrival__"


class TypeChange(NamedTuple):
    """A column whose incoming type differs from its stored type, and the resulting type."""

    column: str
    stored_type: str
    arriving_type: str
    new_type: str


class CollectionBatches:
    """Records from landed planner pages, grouped into one batch per endpoint and pull.

    The pages are parsed once and partitioned by endpoint, and a single aggregation infers all schemas. Syncing
    many collections therefore takes one pass over the pages rather than one per collection.
    """

    def __init__(self, responses: DataFrame):
        records = collection_records(responses).select(
            "extract_no", "seq", "record", "endpoint"
        )
        # An empty string cannot name a partition directory, so it is read back as null.
        self.all_records = materialize_partitioned(records, "endpoint").fillna(
            {"endpoint": ""}
        )
        self._schemas = None
        self._inferring = threading.Lock()

    @property
    def schemas(self) -> dict[tuple, StructType]:
        """Schemas keyed by endpoint and pull. Inferred lazily, so callers that need only records are not blocked."""
        with self._inferring:
            if self._schemas is None:
                self._schemas = infer_schemas(
                    self.all_records, ["endpoint", "extract_no"]
                )
        return self._schemas

    def endpoints(self) -> list[str]:
        return sorted({endpoint for endpoint, _ in self.schemas})

    def extracts(self, endpoint: str) -> list[int]:
        """Return the pulls that contain records for the endpoint, oldest first."""
        return [extract_no for name, extract_no in self.schemas if name == endpoint]

    def records(self, endpoint: str, extract_no: int | None = None) -> DataFrame:
        records = self.all_records.filter(col("endpoint") == endpoint)
        return (
            records
            if extract_no is None
            else records.filter(col("extract_no") == extract_no)
        )


def lookups_from_records(records: DataFrame) -> Lookups:
    """Build lookups from the people and project records of a single pull."""

    def parse_endpoint_records(endpoint: str, schema: str) -> DataFrame:
        return records.filter(col("endpoint") == endpoint).select(
            "seq", *typed_fields(col("record"), schema)
        )

    return Lookups(
        person_lookup(parse_endpoint_records("people", "id bigint, email string")),
        project_lookup(parse_endpoint_records("projects", "id bigint, name string")),
    )


def staging_rows(
    records: DataFrame, schema: StructType, wrap: bool = False
) -> DataFrame:
    """Parse each record with the given schema and add its arrival order."""
    return records.select(
        *typed_fields(col("record"), schema, wrap), col("seq").alias(ARRIVAL_COLUMN)
    )


def _count_nulled_values(
    records: DataFrame, inferred_schema: StructType, read_schema: StructType, wrap: bool
) -> dict[str, int]:
    """Count the values in each column that do not fit its type in `read_schema`."""
    incompatible_fields = [
        field
        for field in read_schema
        if not types_compatible(
            field.dataType, find_field(inferred_schema, field.name).dataType
        )
    ]
    if not incompatible_fields:
        return {}
    record = col("record")
    counts = [
        F.sum(count_type_mismatches(record[json_key(field.name)], field.dataType, wrap))
        for field in incompatible_fields
    ]
    return {
        field.name: count
        for field, count in zip(
            incompatible_fields, records.agg(*counts).first(), strict=True
        )
        if count
    }


def _type_changes(
    stored_schema: StructType, incoming_schema: StructType, merged_schema: StructType
) -> list[TypeChange]:
    field_versions = [
        (field, find_field(incoming_schema, field.name), merged_schema[field.name])
        for field in stored_schema
    ]
    return [
        TypeChange(
            stored.name,
            *(field.dataType.simpleString() for field in (stored, incoming, merged)),
        )
        for stored, incoming, merged in field_versions
        if incoming and not types_compatible(stored.dataType, incoming.dataType)
    ]


def prepare_collection(
    warehouse: Warehouse,
    table: str,
    batches: CollectionBatches,
    endpoint: str,
    extract_no: int,
    *,
    full_refresh: bool = False,
    policy: TypePolicy = keep_type,
) -> Load:
    """Stage one non-empty batch and prepare its merge, unless the table already has a later pull.

    The batch's latest record for each id overwrites the stored row, even if that row is newer. `policy` handles
    fields whose incoming type differs from the stored or documented type. The findings report these
    `type_changes` and the `nulled_values` per column. This also applies to the id: under `keep_type`, a record
    whose id has the wrong type is counted in `nulled_values` and dropped.
    """
    if has_later_pull(warehouse, table, extract_no):
        return Load(table)
    records = batches.records(endpoint, extract_no)
    inferred_schema = batches.schemas[endpoint, extract_no]
    target = warehouse.get(table)
    should_widen = policy is widen_type
    stored_schema = StructType() if target is None else target.schema
    read_schema = build_read_schema(
        (
            resolve_mixed_types(records, inferred_schema, policy)
            if should_widen
            else inferred_schema
        ),
        endpoint,
        stored_schema,
        policy,
    )
    nulled_counts = _count_nulled_values(
        records, inferred_schema, read_schema, should_widen
    )
    staging = warehouse.replace(
        staging_table(table), staging_rows(records, read_schema, should_widen)
    )

    staged = warehouse.read(staging.table)
    if RECORD_KEY not in staged.columns:
        staged = staged.withColumn(RECORD_KEY, lit(None))
    latest_records = keep_latest(staged, RECORD_KEY, ARRIVAL_COLUMN).drop(
        ARRIVAL_COLUMN
    )
    prepare = prepare_refresh if full_refresh else prepare_merge
    merge = prepare(
        warehouse,
        table,
        latest_records,
        KeyRanges(RECORD_KEY),
        policy,
        batch_rows=staging.rows,
    )
    findings = {
        "nulled_values": nulled_counts,
        "type_changes": _type_changes(stored_schema, inferred_schema, merge.schema),
    }
    return Load(table, staging.rows, merge, extract_no, findings)


def sync_collection(
    warehouse: Warehouse,
    table: str,
    batches: CollectionBatches,
    endpoint: str,
    *,
    full_refresh: bool = False,
    policy: TypePolicy = keep_type,
) -> int:
    """Sync each of the endpoint's batches into the table, oldest first. Return the number of records read."""
    records_read = 0
    for extract_no in batches.extracts(endpoint):
        load = prepare_collection(
            warehouse,
            table,
            batches,
            endpoint,
            extract_no,
            full_refresh=full_refresh,
            policy=policy,
        )
        records_read += load.commit().rows_processed
    return records_read

"""Incrementally maintain a planner table of any schema from a stream of planner responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    explode,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hourloom.functions.columns import json_key
from hourloom.layouts import KeyRanges
from hourloom.operators.dedupe import UPDATE_TIME_COLUMNS, keep_first
from hourloom.operators.joins import lookup_join
from hourloom.operators.schema import conform_to_schema, evolve_type, widen_type
from hourloom.sources import pages
from hourloom.sources.inference import (
    to_read_type,
    to_storage_type,
    infer_schemas,
    with_documented_types,
)
from hourloom.streaming.batches import MicroBatch, for_each_batch
from hourloom.streaming.page_ledger import (
    is_reclassified,
    filter_records_by_responses,
    ingest_responses,
)
from hourloom.sync.merging import prepare_replacement
from hourloom.warehouse import Warehouse


def _extract_records(key: str, good: DataFrame) -> DataFrame:
    records = pages.explode_records(good, pages.COLLECTION_RECORDS_FIELD)
    return records.select(
        *pages.typed_fields(col("record"), key),
        "response",
        "extract_no",
        "seq",
        "record",
    )


def _ledger_rows(good: DataFrame) -> DataFrame:
    return good.select(
        "response",
        *pages.COLLECTION_PAGE_KEY,
        pages.record_keys(pages.COLLECTION_RECORDS_FIELD).alias("fields"),
    )


def _deduplicate_pages(responses: DataFrame) -> DataFrame:
    return keep_first(responses, pages.COLLECTION_PAGE_KEY, ["response"])


def _pull_columns(ledger: DataFrame) -> DataFrame:
    """Return the `columns` present in each extract's pages, and whether this batch changed them (`reshaped`)."""
    fields = ledger.withColumn("field", explode("fields"))
    current_columns, previous_columns = (
        sort_array(collect_set(when(col(flag), col("field"))))
        for flag in ("counts", "counted")
    )
    return fields.groupBy("extract_no").agg(
        current_columns.alias("columns"),
        (current_columns != previous_columns).alias("reshaped"),
    )


def _widen_schema(schema: StructType, records: DataFrame, endpoint: str) -> StructType:
    for inferred in infer_schemas(records, ["extract_no"]).values():
        fields = [
            field
            for field in to_storage_type(with_documented_types(inferred, endpoint))
            if field.name != "id"
        ]
        schema = evolve_type(schema, StructType(fields), widen_type)
    return schema


def _merge_pulls(
    records: DataFrame, extract_columns: DataFrame, schema: StructType
) -> DataFrame:
    """Return one row per id, taking each column from the id's latest record in the last extract with that column."""
    parsed = records.withColumn(
        "row", struct(*pages.typed_fields(col("record"), schema, wrap=True))
    )
    latest_first = [
        col("row")[name].desc_nulls_last()
        for name in UPDATE_TIME_COLUMNS
        if name in schema.names
    ]
    deduplicated = keep_first(
        parsed.drop("record"), ["id", "extract_no"], [*latest_first[:1], "seq"]
    ).join(extract_columns, "extract_no")
    extract_no = col("extract_no")
    latest_values = [
        max_by(
            col("row")[name],
            when(array_contains("columns", json_key(name)), extract_no),
        ).alias(name)
        for name in schema.names
        if name not in ("id", "extract_no")
    ]
    return deduplicated.groupBy("id").agg(
        F.max("extract_no").alias("extract_no"), *latest_values
    )


def collection_table(
    responses: DataFrame,
    warehouse: Warehouse,
    table: str,
    endpoint: str,
    id_type: str = "bigint",
) -> DataStreamWriter:
    """Maintain one row per id of a collection, equivalent to merging its extracts in order. Ids are of type `id_type`.

    New columns are added as they appear, and changed types are widened. A batch recomputes only the ids
    that it contains, plus those in pages that it reclassifies or extracts whose columns it changes.
    """
    key = f"id {id_type}"

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_records, previous_records, ledger = ingest_responses(
            batch_df,
            batch,
            table,
            partial(_extract_records, key),
            _ledger_rows,
            _deduplicate_pages,
        )
        # Safe to broadcast: one row per extract, regardless of extract size.
        extract_columns = broadcast(batch.materialize(_pull_columns(ledger)))
        affected_responses = ledger.join(extract_columns, "extract_no").filter(
            is_reclassified() | col("reshaped")
        )
        affected_ids = batch.materialize(
            new_records.unionByName(
                filter_records_by_responses(previous_records, affected_responses)
            )
            .select("id")
            .dropna()
            .distinct()
        )
        history = filter_records_by_responses(
            lookup_join(
                previous_records.union(new_records), affected_ids, "id", "left_semi"
            ),
            ledger.filter("counts"),
        )

        target_df = warehouse.get(table)
        current_schema = (
            StructType.fromDDL(f"{key}, extract_no bigint")
            if target_df is None
            else target_df.schema
        )
        schema = _widen_schema(current_schema, new_records, endpoint)
        merged_df = _merge_pulls(
            history,
            extract_columns,
            with_documented_types(to_read_type(schema), endpoint),
        )
        merged_df, _, metadata = batch.stage(
            table, conform_to_schema(merged_df, schema)
        )
        prepare_replacement(
            warehouse, table, affected_ids, merged_df, KeyRanges("id")
        ).commit(**metadata)

    return for_each_batch(
        responses.filter(col("endpoint") == endpoint), warehouse, table, merge_batch
    )

"""Parse landed HTTP responses into one row per record.

A response is valid (`good`) if its status is 200 and its body is one complete JSON object. A page is the
first valid response to a request, and its records are the objects in its records array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    flatten,
    from_json,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from hourloom.functions.columns import json_key, with_columns_evaluated_once
from hourloom.functions.json import (
    is_complete_object,
    get_member,
    parse_document,
    cast_variant,
)
from hourloom.functions.numbers import null_to_zero
from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join, union_with_source
from hourloom.operators.schema import conform_to_schema
from hourloom.sources.schemas import ENTRY_FIELDS, LANDED_TABLE_SCHEMAS
from hourloom.storage import materialize

HTTP_OK = 200

PAGE_TABLES = PLANNER_PAGES, TRACKER_PAGES = "collection_pages", "report_pages"

# Response fields that hold each service's records and the planner's next cursor.
REPORT_RECORDS_FIELD = "timeentries"
COLLECTION_RECORDS_FIELD = "values"
NEXT_CURSOR_FIELD = "nextCursor"

REPORT_SLICE_KEY = ("extract_no", "slice_no")
REPORT_PAGE_KEY = (*REPORT_SLICE_KEY, "page_no")
COLLECTION_CHAIN_KEY = ("extract_no", "endpoint", "slice_no")
COLLECTION_PAGE_KEY = (*COLLECTION_CHAIN_KEY, "page_no")

# A record with arbitrary keys. Non-object elements become null when read as this type or as a struct.
VARIANT_RECORD_TYPE = "map<string, variant>"


def union_page_tables(
    collection_pages: DataFrame, report_pages: DataFrame
) -> DataFrame:
    """Union the two page tables (batch or streaming), tagging each row with its source `page_table`."""
    return union_with_source(
        {PLANNER_PAGES: collection_pages, TRACKER_PAGES: report_pages}, "page_table"
    )


def select_page_table(responses: DataFrame, page_table: str) -> DataFrame:
    """Select one page table's rows and restore its schema. The inverse of `union_page_tables`."""
    return conform_to_schema(
        responses.filter(col("page_table") == page_table),
        StructType.fromDDL(LANDED_TABLE_SCHEMAS[page_table]),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `document` and a `good` flag that marks valid responses."""
    document = when(col("status") == HTTP_OK, parse_document("body"))
    return with_columns_evaluated_once(responses, document=document).withColumn(
        "good", is_complete_object("document")
    )


def _first_valid_pages(responses: DataFrame, page_key: Sequence[str]) -> DataFrame:
    return keep_first(parse_responses(responses).filter("good"), page_key, ["seq"])


def _record_array(records_field: str, record_type: str = VARIANT_RECORD_TYPE) -> Column:
    return get_member("document", records_field, f"array<{record_type}>")


def record_count(records_field: str) -> Column:
    """Return the number of records in a parsed response."""
    return null_to_zero(
        array_size(array_compact(_record_array(records_field, "struct<>")))
    )


def record_keys(records_field: str) -> Column:
    """Return the distinct top-level keys of the records in a parsed response."""
    records = array_compact(_record_array(records_field))
    return array_distinct(flatten(transform(records, map_keys)))


def explode_records(
    parsed_pages: DataFrame, records_field: str, record_type: str = VARIANT_RECORD_TYPE
) -> DataFrame:
    """Explode parsed pages into one row per `record`, which holds the JSON values by key.

    `seq` becomes the record's arrival order within its pull; the response's original `seq` is kept as `response`.
    """
    elements = _record_array(records_field, record_type)
    return (
        parsed_pages.select("*", posexplode(elements).alias("pos", "record"))
        .filter(col("record").isNotNull())
        .withColumns(
            {"response": col("seq"), "seq": struct("slice_no", "page_no", "pos")}
        )
        .drop("status", "body", "chain_outcome", "document", "good")
    )


def collection_records(responses: DataFrame) -> DataFrame:
    """Extract the records from planner pages, including duplicates and records without an id."""
    return explode_records(
        _first_valid_pages(responses, COLLECTION_PAGE_KEY), COLLECTION_RECORDS_FIELD
    ).drop("request_cursor")


def collection_record_texts(responses: DataFrame) -> DataFrame:
    """Like `collection_records`, but return each `record` as a JSON string with its `id` and `field_count`."""
    # Extract the JSON from the raw body, since a variant would serialize 9600.0 as the integer 9600.
    json_strings = from_json("body", f"{COLLECTION_RECORDS_FIELD} array<string>")[
        COLLECTION_RECORDS_FIELD
    ]
    fields = _record_array(COLLECTION_RECORDS_FIELD)
    return (
        _first_valid_pages(responses, COLLECTION_PAGE_KEY)
        .select(
            *COLLECTION_PAGE_KEY,
            posexplode(arrays_zip(json_strings.alias("text"), fields.alias("fields"))),
        )
        .filter(col("col.fields").isNotNull())
        .select(
            *COLLECTION_PAGE_KEY,
            col("pos").cast("bigint"),
            *typed_fields(col("col.fields"), "id bigint"),
            size("col.fields").cast("bigint").alias("field_count"),
            col("col.text").alias("record"),
        )
    )


def typed_fields(
    record: Column, schema: StructType | str, wrap: bool = False
) -> list[Column]:
    """Cast the record's fields to typed columns. Missing values, JSON nulls and type mismatches become null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [
        cast_variant(record[json_key(field.name)], field.dataType, wrap).alias(
            field.name
        )
        for field in fields
    ]


def is_short_page() -> Column:
    """Return whether a parsed report page has fewer than `page_size` entries, marking it as the last page."""
    return record_count(REPORT_RECORDS_FIELD) < col("page_size")


def first_report_pages(responses: DataFrame) -> DataFrame:
    """Return the first valid response for each report page, parsed and with a `short` flag."""
    valid_responses = (
        parse_responses(responses).filter("good").withColumn("short", is_short_page())
    )
    return keep_first(valid_responses, REPORT_PAGE_KEY, ["seq"])


def _last_page_numbers(short_pages: DataFrame) -> DataFrame:
    return short_pages.groupBy(*REPORT_SLICE_KEY).agg(
        F.min("page_no").alias("last_page")
    )


def pages_after_last(requests: DataFrame, short_pages: DataFrame) -> DataFrame:
    """Return the keys of requested report pages that follow the first short page of their slice."""
    joined_df = lookup_join(
        requests.select(*REPORT_PAGE_KEY),
        _last_page_numbers(short_pages),
        REPORT_SLICE_KEY,
        "inner",
    )
    return (
        joined_df.filter(col("page_no") > col("last_page"))
        .select(*REPORT_PAGE_KEY)
        .distinct()
    )


def report_pages(responses: DataFrame) -> DataFrame:
    """Return the parsed tracker pages, up to and including the first short page of each slice.

    The deduplicated pages are materialized so that bodies are parsed and shuffled only once. Each slice's last
    page is then found from the `short` column alone, so even large slices stay distributed across the cluster.
    """
    # Wrap the variant in an array so that it is not shredded into typed columns that must be reassembled on read.
    deduplicated_pages = (
        first_report_pages(responses)
        .drop("body")
        .withColumn("document", array("document"))
    )
    pages = materialize(deduplicated_pages).withColumn("document", col("document")[0])
    joined_df = lookup_join(
        pages, _last_page_numbers(pages.filter("short")), REPORT_SLICE_KEY
    )
    return joined_df.filter(~(col("page_no") > col("last_page")).eqNullSafe(True)).drop(
        "short", "last_page"
    )


def raw_entries(parsed_pages: DataFrame) -> DataFrame:
    """Extract typed entries from parsed report pages. `has` flags which keys were present, even if null."""
    schema = StructType.fromDDL(ENTRY_FIELDS)
    record = col("record")
    # Field access is faster on a struct of the known keys than on a map of all keys.
    fields_ddl = ", ".join(f"{name}: variant" for name in schema.names)
    presence_flags = struct(
        *[record[name].isNotNull().alias(name) for name in schema.names]
    )
    records = explode_records(
        parsed_pages, REPORT_RECORDS_FIELD, f"struct<{fields_ddl}>"
    )
    return records.select(
        "*", *typed_fields(record, schema), presence_flags.alias("has")
    ).drop("record")


def report_entries(responses: DataFrame) -> DataFrame:
    """Extract the raw time entries from the tracker's landed responses."""
    return raw_entries(report_pages(responses))

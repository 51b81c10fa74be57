"""Check landed pulls for failed responses, missing pages and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    is_variant_null,
    lag,
    lead,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    when,
)

from hourloom.functions.numbers import safe_divide
from hourloom.sources.inference import profile_fields
from hourloom.sources.pages import (
    HTTP_OK,
    REPORT_SLICE_KEY,
    first_report_pages,
    parse_responses,
)
from hourloom.storage import materialize

HTTP_TOO_MANY_REQUESTS = 429


def summarize_response_health(responses_df: DataFrame) -> DataFrame:
    """Count response outcomes and lost or duplicated pages per pull and endpoint."""
    status, good = col("status"), col("good")
    outcomes = {
        "good": good,
        "unreadable": (status == HTTP_OK) & ~good,
        "throttled": status == HTTP_TOO_MANY_REQUESTS,
        "timed_out": status.isNull(),
        "errors": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
    }
    per_page_df = (
        parse_responses(responses_df)
        .groupBy("extract_no", "endpoint", "slice_no", "page_no")
        .agg(
            count("*").alias("responses"),
            *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        )
    )
    return per_page_df.groupBy("extract_no", "endpoint").agg(
        *[F.sum(name).alias(name) for name in ("responses", *outcomes)],
        count("*").alias("pages"),
        count_if(good == 0).alias("lost_pages"),
        count_if(good > 1).alias("doubled_pages"),
        F.max("responses").alias("max_responses"),
    )


def detect_schema_drift(records_df: DataFrame) -> DataFrame:
    """Return the top-level fields that were added, removed or changed type since the endpoint's previous pull."""
    field_entry = when(col("field").isNotNull(), struct("field", "kind"))
    schemas_df = (
        profile_fields(records_df, ["endpoint", "extract_no"])
        .groupBy("endpoint", "extract_no")
        .agg(map_from_entries(collect_list(field_entry)).alias("new"))
        .withColumn(
            "old", lag("new").over(Window.partitionBy("endpoint").orderBy("extract_no"))
        )
    )
    old_type = col("old")[col("field_name")]
    new_type = col("new")[col("field_name")]
    drift = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        schemas_df.withColumn(
            "field_name", explode(array_union(map_keys("old"), map_keys("new")))
        )
        .filter(~old_type.eqNullSafe(new_type))
        .withColumns({"drift": drift, "old_kind": old_type, "new_kind": new_type})
        .drop("old", "new")
    )


def find_missing_report_pages(responses_df: DataFrame) -> DataFrame:
    """Return the page ranges that must be refetched to complete each slice of the report.

    `to_page` is null if the slice never reached a short (final) page, so its end is unknown. Only gap
    boundaries are sorted within a slice, regardless of its length.
    """
    slice_key = list(REPORT_SLICE_KEY)
    pages_df = materialize(
        first_report_pages(responses_df)
        .filter(col("page_no") >= 1)
        .select(*slice_key, "page_no", "short")
    )
    last_pages_df = (
        pages_df.filter("short")
        .groupBy(*slice_key)
        .agg(F.min("page_no").alias("last_page"))
    )
    # Add a sentinel page 0 to each slice so that a missing first page is detected like any other gap.
    present_df = pages_df.select(*slice_key, "page_no").union(
        responses_df.select(*slice_key, lit(0)).distinct()
    )
    # Each page emits its own number and the next. A number emitted only once is a gap boundary.
    boundaries_df = (
        present_df.select(
            *slice_key,
            posexplode(array("page_no", col("page_no") + 1)).alias(
                "opens_gap", "from_page"
            ),
        )
        .groupBy(*slice_key, "from_page")
        .agg(count("*").alias("marks"), F.max("opens_gap").alias("opens_gap"))
        .filter(col("marks") == 1)
    )
    return (
        boundaries_df.withColumn(
            "to_page",
            lead("from_page").over(Window.partitionBy(*slice_key).orderBy("from_page"))
            - 1,
        )
        .join(last_pages_df, slice_key, "left")
        .filter(
            (col("opens_gap") == 1)
            & (col("last_page").isNull() | (col("from_page") < col("last_page")))
        )
        .select(*slice_key, "from_page", "to_page")
    )


def is_report_complete(responses_df: DataFrame) -> bool:
    """Return whether every slice of the report has all its pages, up to a short (final) page."""
    return find_missing_report_pages(responses_df).isEmpty()


def compute_fill_rates(records_df: DataFrame, drop_threshold: float) -> DataFrame:
    """Compute the non-null rate, and its change, per pull and field of a collection.

    A field can keep its type yet become null for most records, which `detect_schema_drift` cannot detect.
    The change is relative to the last pull that contained the field.
    """
    batch_cols = ["endpoint", "extract_no"]
    # Append a null field to every record to compute the batch size in the same pass.
    field_entries = explode(array_append(map_entries("record"), None))
    counts_df = (
        records_df.select(*batch_cols, field_entries.alias("field"))
        .groupBy(*batch_cols, col("field.key").alias("field_name"))
        .agg(
            count("*").alias("present"),
            count_if(~is_variant_null("field.value")).alias("filled"),
        )
        .withColumn("records", F.max("present").over(Window.partitionBy(*batch_cols)))
        .filter(col("field_name").isNotNull())
    )
    rate = safe_divide("filled", "records")
    change = rate - lag(rate).over(
        Window.partitionBy("endpoint", "field_name").orderBy("extract_no")
    )
    rates_df = counts_df.select(
        *batch_cols,
        "field_name",
        "records",
        "filled",
        rate.alias("fill_rate"),
        change.alias("change"),
    )
    return rates_df.withColumn(
        "alarming", (col("change") <= -drop_threshold).eqNullSafe(True)
    )

"""Check that the billable flag is present in tracker data and preserved by flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    min_by,
    struct,
    when,
)

from hourloom.entries.facts import flatten
from hourloom.functions.numbers import to_hour_hundredths, to_rounded_hours, total
from hourloom.operators.dedupe import keep_first

# Fields included in example entries, before and after flattening.
_RAW_FIELDS = (
    "billable",
    "seq",
    "userName",
    "projectName",
    "billableAmount",
    "duration",
)
_FACT_FIELDS = ("user_name", "project_name", "billable_amount", "duration_hours")


def _select_raw_and_fact_fields(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    return flatten(
        raw_df.withColumn("duration", col("timeInterval.duration")),
        ["extract_no", *_RAW_FIELDS, *extra_cols],
    )


def summarize_billable_flags(raw_df: DataFrame) -> DataFrame:
    """Compare entry counts and hours by raw and flattened billable flag for each pull of JSON entries.

    `examples` holds the first billable and the first non-billable entry, computed in the same pass.
    """
    has_billable_key = col("has.billable")
    fact_total = total("hundredths")
    fact_billable = total("hundredths", "is_billable")
    raw_total = total("duration_seconds")
    raw_billable = total("duration_seconds", "billable")
    example = struct(
        struct(*_RAW_FIELDS).alias("raw"),
        struct("is_billable", *_FACT_FIELDS).alias("fact"),
    )
    first_examples = [
        min_by(example, when(col("billable") == flag, col("seq")))
        for flag in (True, False)
    ]
    return (
        _select_raw_and_fact_fields(raw_df, "has")
        .withColumn("hundredths", to_hour_hundredths("duration_seconds"))
        .groupBy("extract_no")
        .agg(
            count("*").alias("entries"),
            count_if("billable").alias("flag_true"),
            (count_if(has_billable_key) - count_if("billable")).alias("flag_other"),
            count_if(~has_billable_key).alias("flag_absent"),
            count_if("is_billable").alias("fact_true"),
            count_if(~col("is_billable")).alias("fact_false"),
            (fact_total / 100).alias("fact_hours"),
            (fact_billable / 100).alias("fact_billable_hours"),
            ((fact_total - fact_billable) / 100).alias("fact_non_billable_hours"),
            to_rounded_hours(raw_billable).alias("raw_billable_hours"),
            to_rounded_hours(raw_total - raw_billable).alias("raw_non_billable_hours"),
            array_compact(array(*first_examples)).alias("examples"),
        )
    )


def get_billable_flag_examples(raw_df: DataFrame) -> DataFrame:
    """Return selected raw and fact fields for each pull's first billable and first non-billable entry."""
    first_entries_df = keep_first(
        raw_df.filter(col("billable").isNotNull()), ["extract_no", "billable"], ["seq"]
    )
    return _select_raw_and_fact_fields(first_entries_df).select(
        "extract_no", *_RAW_FIELDS, *_FACT_FIELDS
    )

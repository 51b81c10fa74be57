"""Deduplication by key.

Spark applies a `row_number() = 1` filter both before and after the shuffle, so each task emits one
row per key regardless of how many duplicates it read. A hot key therefore does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, row_number, when
from pyspark.sql.types import DataType

from hourloom.functions.columns import column, make_unique_name
from hourloom.functions.numbers import format_factor, null_to_zero, total

# Columns that identify the latest version of a record, in order of preference.
UPDATE_TIME_COLUMNS = ("updatedAt", "updated_at")
VERSION_COLUMNS = (*UPDATE_TIME_COLUMNS, "id")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    row_num_col = make_unique_name("place", df.columns)
    window = Window.partitionBy(*map(column, keys)).orderBy(*order_by)
    return (
        df.withColumn(row_num_col, row_number().over(window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )


def version_column(df: DataFrame) -> str | None:
    """Return the name of the column that orders record versions, or None if there is none."""
    return next((name for name in VERSION_COLUMNS if name in df.columns), None)


def newest_first(df: DataFrame) -> list[Column]:
    """Return sort expressions that order records by version descending, nulls last."""
    version_col = version_column(df)
    return [desc_nulls_last(version_col)] if version_col else []


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Cast the value to string if Spark cannot sort or compare its type."""
    return (
        value.cast("string")
        if any(token in data_type.simpleString() for token in ("map<", "variant"))
        else value
    )


def sortable_columns(df: DataFrame) -> list[Column]:
    """Return a sortable expression for each column, in schema order."""
    return [to_comparable(column(field.name), field.dataType) for field in df.schema]


def keep_latest(df: DataFrame, key: str, arrival_col: str | None = None) -> DataFrame:
    """Return the latest record for each non-null key.

    Ties are broken by the lowest `arrival_col`, or by sorting on all columns if it is not given, so
    the result never depends on partitioning.
    """
    tie_breakers = [column(arrival_col)] if arrival_col else sortable_columns(df)
    return keep_first(
        df.filter(column(key).isNotNull()), [key], newest_first(df) + tie_breakers
    )


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(column, keys)).agg(count("*").alias("copies"))


def first_arrival_of_duplicates(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the `first_arrival` of each duplicated key. The result is usually small."""
    counts_df = df.groupBy(*map(column, keys)).agg(
        F.min(arrival_col).alias("first_arrival"), count("*").alias("n")
    )
    return counts_df.filter(col("n") > 1).drop("n")


def duplicate_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of duplicate statistics for the key. Null keys are counted separately."""
    has_key = col("key").isNotNull()
    stats_df = count_rows_per_key(df.select(column(key).alias("key")), ["key"]).agg(
        total("copies", ~has_key).alias("null_key_rows"),
        total("copies", has_key).alias("total_rows"),
        count("key").alias("unique_rows"),
        total(col("copies") - 1, has_key).alias("duplicates"),
        null_to_zero(F.max(when(has_key, col("copies")))).alias("max_copies"),
    )
    return stats_df.withColumn("factor", format_factor("total_rows", "unique_rows"))

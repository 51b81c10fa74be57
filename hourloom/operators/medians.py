"""Exact medians from histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hourloom.operators.dedupe import count_rows_per_key


def _with_median(
    histogram_df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    key_window = Window.partitionBy(key)
    cumulative_window = key_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint_offset = 2 * F.sum("copies").over(cumulative_window) - F.sum(
        "copies"
    ).over(key_window)
    lower_median = F.min(when(col("beyond_half") >= 0, value)).over(key_window)
    upper_median = F.min(when(col("beyond_half") > 0, value)).over(key_window)
    return (
        histogram_df.withColumn("beyond_half", midpoint_offset)
        .withColumn(output_col, lower_median / 2 + upper_median / 2)
        .drop("beyond_half")
    )


def median_and_mad(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with the key's `median` and median absolute deviation (`spread`).

    Equal values are counted before the shuffle, so only each key's distinct values are sorted.
    Durations in seconds have low cardinality regardless of the row count.
    """
    median_df = _with_median(
        count_rows_per_key(df, [key, value_col]), key, col(value_col), "median"
    )
    return _with_median(
        median_df, key, F.abs(col(value_col) - col("median")), "spread"
    ).drop("copies")

"""Subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, grouping_id, lit


def with_totals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by every prefix of `keys`. `depth` is the prefix length; the remaining keys are null.

    Pre-aggregate the input by the full key, since each row is processed once per level. Unlike a
    plain `rollup`, this returns a grand total even for empty input, so `measures` must ignore nulls.
    """
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("real")
    )
    return (
        df.withColumn("real", lit(True))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            *measures,
            (len(keys) - bit_count(grouping_id())).alias("depth"),
            F.max("real").alias("real"),
        )
        .filter(col("real") | (col("depth") == 0))
        .drop("real")
    )

"""Gapless row numbers without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hourloom.functions.columns import column, make_unique_name
from hourloom.functions.numbers import integer_divide
from hourloom.storage import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number, ordered by `order_by` and restarting for each `within` group.

    Rows are range-partitioned and sorted, which splits a large group across tasks, then materialized
    with an ID that is consecutive within each partition. A running sum of partition sizes gives each
    partition's offset. Materializing first keeps the two steps consistent if a task is retried.
    """
    block_col, local_id_col, offset_col = (
        make_unique_name(base_name, df.columns)
        for base_name in ("block", "local", "shift")
    )
    group_key = struct(lit(0), *map(column, within))
    indexed_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn(
            block_col,
            struct(group_key.alias("group"), spark_partition_id().alias("range")),
        )
        .withColumn(local_id_col, monotonically_increasing_id())
    )
    blocks_df = indexed_df.groupBy(block_col).agg(
        count("*").alias("size"), F.min(local_id_col).alias("first")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(f"{block_col}.group").orderBy(f"{block_col}.range")
    )
    offsets_df = materialize(
        blocks_df.select(
            block_col, (running_count - col("size") - col("first")).alias(offset_col)
        )
    )
    row_num = col(local_id_col) + col(offset_col)
    return indexed_df.join(offsets_df, block_col).select(
        *map(column, df.columns), row_num.alias(output_col)
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page_size: int
) -> DataFrame:
    """Paginate the sorted rows, adding a one-based `page_no` and a zero-based `pos` within the page."""
    row_num_col = make_unique_name("place", df.columns)
    page_cols = {
        "page_no": integer_divide(row_num_col, page_size) + 1,
        "pos": col(row_num_col) % page_size,
    }
    return (
        add_row_numbers(df, order_by, row_num_col)
        .withColumns(page_cols)
        .drop(row_num_col)
    )

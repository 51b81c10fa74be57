"""Generic table checks: row counts, duplicates, orphaned foreign keys and merge previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lag, lit, struct, when

from hourloom.functions.columns import column, concat_matching_names
from hourloom.functions.numbers import null_to_zero
from hourloom.operators.dedupe import (
    UPDATE_TIME_COLUMNS,
    first_arrival_of_duplicates,
    sortable_columns,
)
from hourloom.operators.joins import lookup_join, union_with_source
from hourloom.operators.numbering import add_row_numbers
from hourloom.operators.totals import with_totals


def count_rows_per_extract(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and pull, with totals and the change since the table's previous pull."""
    extracts_df = union_with_source(
        {name: df.select("extract_no") for name, df in tables.items()}, "table_name"
    )
    counts_df = extracts_df.groupBy("table_name", "extract_no").count()
    rollup_df = with_totals(
        counts_df,
        ["table_name", "extract_no"],
        [null_to_zero(F.sum("count")).alias("row_count")],
    )
    pull_window = Window.partitionBy(
        "table_name", F.col("extract_no").isNull()
    ).orderBy("extract_no")
    return rollup_df.withColumn(
        "row_change", F.col("row_count") - lag("row_count").over(pull_window)
    ).drop("depth")


def preview_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first `limit` rows, ordered by key and then by the other columns, with the total row count."""
    sort_cols = [col.asc_nulls_last() for col in (column(key), *sortable_columns(df))]
    top_df = (
        df.orderBy(*sort_cols)
        .limit(limit)
        .withColumn("total_rows", df.select(count("*")).scalar())
    )
    row_number = F.row_number().over(
        Window.partitionBy("total_rows").orderBy(*sort_cols)
    )
    return top_df.select(
        row_number.cast("bigint").alias("row_no"),
        "total_rows",
        *map(column, df.columns),
    )


def find_duplicate_positions(
    df: DataFrame, key: str, batch_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row per duplicate of a key within a batch, with its index and the index of the first occurrence."""
    numbered_df = add_row_numbers(
        df.select(*batch_cols, key, order_col),
        [order_col],
        "duplicate_index",
        within=batch_cols,
    )
    first_occurrences_df = first_arrival_of_duplicates(
        numbered_df, [*batch_cols, key], "duplicate_index"
    )
    return (
        lookup_join(numbered_df, first_occurrences_df, [*batch_cols, key], "inner")
        .filter(F.col("duplicate_index") > F.col("first_arrival"))
        .select(
            *batch_cols,
            key,
            F.col("first_arrival").alias("first_index"),
            "duplicate_index",
        )
    )


def find_orphaned_foreign_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return `foreign_key` values with no matching `id` in `parent_df`, with their row count and lowest child id."""
    references_df = (
        child_df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("referring_rows"), F.min("id").alias("first_referrer"))
    )
    return references_df.join(
        parent_df.select(F.col("id").alias("missing_id")).distinct(),
        "missing_id",
        "left_anti",
    )


def preview_merge_actions(
    target_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the action a merge would take for each non-null key on either side. The batch must have one row per key.

    `merge_action` is 'insert', 'target_only', 'unchanged', 'update', or 'stale' if the batch
    would overwrite a row that has a later update time.
    """
    common_cols = [
        name for name in target_df.columns if name in batch_df.columns and name != key
    ]
    version_col = next(
        (name for name in UPDATE_TIME_COLUMNS if name in common_cols), None
    )
    new_values = F.col("new")
    overwrites_newer = (
        column(version_col) > new_values[version_col] if version_col else lit(False)
    )

    keyed_target_df = target_df.filter(column(key).isNotNull())
    incoming_df = batch_df.select(
        column(key), struct(*map(column, common_cols)).alias("new")
    )
    change_flags = {
        name: bool_or(
            new_values.isNotNull() & ~column(name).eqNullSafe(new_values[name])
        )
        for name in common_cols
    }
    comparison_df = (
        lookup_join(keyed_target_df, incoming_df, key)
        .groupBy(column(key))
        .agg(
            count("*").alias("target_rows"),
            concat_matching_names(change_flags).alias("changed_columns"),
            bool_or(overwrites_newer).alias("stale"),
        )
    )
    action = (
        when(F.col("target_rows").isNull(), "insert")
        .when(F.col("staged").isNull(), "target_only")
        .when(F.col("changed_columns") == "", "unchanged")
        .when(F.col("stale"), "stale")
        .otherwise("update")
    )
    return (
        comparison_df.join(
            batch_df.select(column(key), lit(True).alias("staged")), [key], "full"
        )
        .select(
            column(key), action.alias("merge_action"), "target_rows", "changed_columns"
        )
        .fillna({"target_rows": 0, "changed_columns": ""})
    )

"""Key-based merges, expressed as transformations that return a table's new contents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, struct, when
from pyspark.sql.types import StructType

from hourloom.functions.columns import column, make_unique_name
from hourloom.operators.dedupe import to_comparable
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.operators.schema import (
    TypePolicy,
    conform_to_schema,
    evolve_type,
    refuse_change,
)


class Precedence(NamedTuple):
    """Update condition for an upsert. `beats(incoming, stored)` receives a struct with these `columns` for each row."""

    columns: Sequence[str]
    beats: Callable[[Column, Column], Column]


def upsert_rows(
    target_df: DataFrame | None,
    batch_df: DataFrame,
    key: str,
    policy: TypePolicy = refuse_change,
    *,
    unique: bool = False,
    buckets: int = 0,
    changed: str | None = None,
    precedence: Precedence | None = None,
) -> DataFrame:
    """Upsert a batch with one row per non-null key into the target, which may be None.

    Matched target rows are overwritten with all batch columns, including nulls, and keep their
    target-only columns. Unmatched target rows are preserved, including duplicate and null keys.
    New keys are inserted, and new columns are appended. `changed` names an extra column that flags
    whether the batch modified the row, and is null for keys not in the batch. If `precedence` is
    given, a stored row is updated only when the batch row takes precedence over it.

    If the target is bucketed by the key into `buckets`, the batch is repartitioned to match and the
    target is not shuffled. If its keys are known to be `unique`, the join reuses the shuffles that
    deduplicated both sides. Both cases use a single full outer join, which cannot split a hot key, so
    any other target uses a left join for existing rows and an anti join for inserts.
    """
    if target_df is None:
        return batch_df
    schema = evolve_type(target_df.schema, batch_df.schema, policy)
    target_df = conform_to_schema(target_df, schema)
    update_col, stored_col, in_batch_col = (
        make_unique_name(base_name, schema.names)
        for base_name in ("update", "stored", "arrived")
    )
    if precedence:
        target_df = target_df.withColumn(
            stored_col, struct(*map(column, precedence.columns))
        )
    updates_df = conform_to_schema(
        batch_df, StructType([schema[name] for name in batch_df.columns])
    ).select(column(key), struct(*map(column, batch_df.columns)).alias(update_col))

    if buckets:
        parts = [
            target_df.join(updates_df.repartition(buckets, column(key)), [key], "full")
        ]
    elif unique:
        has_key = column(key).isNotNull()
        parts = [
            target_df.filter(has_key).join(updates_df, [key], "full"),
            target_df.filter(~has_key),
        ]
    else:
        target_keys_df = target_df.select(column(key)).distinct()
        parts = [
            lookup_join(target_df, updates_df, key),
            updates_df.join(target_keys_df, [key], "left_anti"),
        ]

    joined_df = union_by_name(parts).withColumn(
        in_batch_col, col(update_col).isNotNull()
    )
    if precedence:
        should_apply = col(stored_col).isNull() | precedence.beats(
            col(update_col), col(stored_col)
        )
        joined_df = joined_df.withColumn(
            update_col, when(should_apply, col(update_col))
        )

    def merge_column(name: str) -> Column:
        if name == key or name not in batch_df.columns:
            return column(name)
        return (
            when(col(update_col).isNotNull(), col(update_col)[name])
            .otherwise(column(name))
            .alias(name)
        )

    def is_unchanged(name: str) -> Column:
        old, new = (
            to_comparable(value, schema[name].dataType)
            for value in (column(name), col(update_col)[name])
        )
        return old.eqNullSafe(new)

    columns = [merge_column(name) for name in schema.names]
    if changed:
        has_changes = array_contains(array(*map(is_unchanged, batch_df.columns)), False)
        columns.append(
            when(col(in_batch_col), col(update_col).isNotNull() & has_changes).alias(
                changed
            )
        )
    return joined_df.select(*columns)


def refresh_rows(
    target_df: DataFrame | None, batch_df: DataFrame, policy: TypePolicy = refuse_change
) -> DataFrame:
    """Return the batch conformed to the target's evolved schema, for a full refresh. No target rows are read."""
    return (
        batch_df
        if target_df is None
        else conform_to_schema(
            batch_df, evolve_type(target_df.schema, batch_df.schema, policy)
        )
    )


def replace_groups(
    target_df: DataFrame | None, keys_df: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Delete the target rows matching `keys_df` and append `replacement_df`. Keys must be distinct and non-null."""
    if target_df is None:
        return replacement_df
    return lookup_join(target_df, keys_df, keys_df.columns, "left_anti").unionByName(
        replacement_df
    )

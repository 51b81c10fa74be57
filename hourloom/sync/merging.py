"""Merge a batch into a stored table, rewriting only the partitions that change.

1. Find the current and destination partitions of the batch's keys. For key ranges, the batch alone determines
   them. An entry can be in any month, so monthly layouts also scan the stored key and date columns, and no others.
2. Compare the batch with those partitions, and count inserted, updated and moved rows. A month that gains or
   loses an entry is rewritten anyway, so its comparison is deferred to the write.
3. On commit, overwrite the changed partitions.

The driver collects one row of counts per partition. The table is fully rewritten only when it is first given a
layout, when a stored type changes, when it needs deduplicating, or when it has outgrown its layout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    nvl,
    when,
)
from pyspark.sql.types import StructType

from hourloom.functions.columns import column
from hourloom.layouts import ROWS_PER_BUCKET, KeyedLayout, KeyRanges
from hourloom.operators.dedupe import keep_first, keep_latest, duplicate_key_stats
from hourloom.operators.joins import lookup_join
from hourloom.operators.merge import (
    Precedence,
    refresh_rows,
    replace_groups,
    upsert_rows,
)
from hourloom.operators.schema import (
    TypePolicy,
    conform_to_schema,
    evolve_type,
    is_append_only_change,
    refuse_change,
)
from hourloom.session import run_concurrently
from hourloom.warehouse import TableDraft, Warehouse

log = logging.getLogger(__name__)

_CHANGED, _EDITED = "__changed__", "__edited__"

# Maximum rows per key sent to one task. Data with more skew is deduplicated first, at the cost of an extra shuffle.
_MOST_COPIES = 50_000
# Counting a partition's updates during the write adds an observed metric that is evaluated for every row.
_MAX_COUNTERS = 16


class PartitionChanges(NamedTuple):
    """Change counts for one partition. `rows` is its row count after the merge."""

    inserted: int = 0
    edited: int = 0
    moved_in: int = 0
    moved_out: int = 0
    unchanged: int = 0
    rows: int = 0

    @property
    def rewritten(self) -> bool:
        return bool(self.inserted or self.edited or self.moved_in or self.moved_out)


@dataclass(frozen=True)
class Merge:
    """A pending write, applied on `commit`: either a full-table `draft` or the `rows` of the changed partitions.

    `changes` covers the partitions that the batch affects. It is empty if the table had no matching layout before.
    In `uncompared` partitions, updated rows may be counted as unchanged; `commit` returns a merge with exact counts.
    """

    warehouse: Warehouse
    table: str
    key: str
    schema: StructType
    changes: Mapping[Any, PartitionChanges]
    draft: TableDraft | None = None
    rows: DataFrame | None = None
    uncompared: Sequence[str] = ()

    @property
    def rows_written(self) -> int:
        return (
            self.draft.rows
            if self.draft
            else sum(stats.rows for stats in self.changes.values() if stats.rewritten)
        )

    def stored_rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching distinct `keys` from the batch, in the new schema. Call before `commit`."""
        warehouse = self.warehouse
        layout = self.warehouse.layout(self.table)
        if self.draft or not layout.buckets:
            stored = warehouse.get(self.table)
            stored = conform_to_schema(
                keys.limit(0) if stored is None else stored, self.schema
            )
            return lookup_join(stored, keys, self.key, "left_semi")
        stored = conform_to_schema(
            _filter_partitions(
                warehouse.spark.table(warehouse.name(self.table)), layout, self.changes
            ),
            self.schema,
        )
        # A bucket's keys fit in memory, so use a hash join to avoid shuffling or sorting the stored rows.
        keys = keys.repartition(layout.buckets, column(self.key)).hint("shuffle_hash")
        return stored.join(keys, [self.key], "left_semi").select(
            *map(column, stored.columns)
        )

    def commit(self, **notes: Any) -> Merge:
        if self.draft:
            self.warehouse.publish(self.draft, **notes)
        elif self.rows is None:
            self.warehouse.add_columns(self.table, self.schema)
            self.warehouse.note(self.table, **notes)
        elif self.uncompared:
            observation = Observation()
            partition_col = col(self.warehouse.layout(self.table).partition_column)
            counters = [
                count_if(col(_EDITED) & (partition_col == name)).alias(name)
                for name in self.uncompared
            ]
            self._rewrite(
                self.rows.observe(observation, *counters).drop(_EDITED), notes
            )
            return replace(
                self,
                changes=_with_edit_counts(self.changes, observation.get),
                uncompared=(),
            )
        else:
            self._rewrite(self.rows, notes)
        return self

    def discard(self) -> None:
        if self.draft:
            self.warehouse.discard(self.draft)

    def _rewrite(self, rows: DataFrame, notes: Mapping[str, Any]) -> None:
        row_counts = {
            partition: stats.rows
            for partition, stats in self.changes.items()
            if stats.rewritten
        }
        self.warehouse.merge_partitions(self.table, rows, row_counts, **notes)


def _with_edit_counts(
    changes: Mapping[Any, PartitionChanges], edit_counts: Mapping[Any, int]
) -> dict[Any, PartitionChanges]:
    """Return `changes` with `edited` and `unchanged` recalculated for the partitions in `edit_counts`."""
    updated = dict(changes)
    for partition, edited in edit_counts.items():
        stats = changes[partition]
        updated[partition] = stats._replace(
            edited=edited, unchanged=stats.edited + stats.unchanged - edited
        )
    return updated


def audit_key(table: str, rows: DataFrame, key: str) -> Row:
    """Compute and log duplicate-key statistics for the table."""
    audit = duplicate_key_stats(rows, key).first()
    level = logging.WARNING if audit.duplicates else logging.INFO
    log.log(
        level,
        "%s: %d keyed rows, %d distinct keys (%s)",
        table,
        audit.total_rows,
        audit.unique_rows,
        audit.factor,
    )
    return audit


def fit_layout(
    layout: KeyedLayout, audit: Row | None, extra_rows: int = 0
) -> KeyedLayout:
    """Size the layout for the audited rows plus `extra_rows`. Disable bucketing if one key would overfill a bucket."""
    if audit is None:
        return layout.sized_for(extra_rows)
    sized = layout.sized_for(audit.total_rows + audit.null_key_rows + extra_rows)
    return (
        replace(sized, buckets=0)
        if max(audit.max_copies, audit.null_key_rows) > ROWS_PER_BUCKET
        else sized
    )


def _stored_layout(
    warehouse: Warehouse, table: str, batch: DataFrame, key: str
) -> KeyedLayout | None:
    layout = warehouse.layout(table)
    return (
        layout
        if isinstance(layout, KeyedLayout) and layout.key == key and layout.suits(batch)
        else None
    )


def _draft_merge(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    layout: KeyedLayout,
    **options: Any,
) -> Merge:
    return Merge(
        warehouse,
        table,
        layout.key,
        rows.schema,
        {},
        warehouse.draft(table, rows, layout, **options),
    )


def _deduplicate_batch(batch: DataFrame, key: str, arrival: str | None) -> DataFrame:
    return (
        keep_first(batch, [key], [column(arrival)]).drop(arrival) if arrival else batch
    )


def _filter_partitions(
    stored: DataFrame, layout: KeyedLayout, partitions: Iterable[Any]
) -> DataFrame:
    return stored.filter(col(layout.partition_column).isin(*partitions))


def _collect_key_ranges(keys: DataFrame, layout: KeyRanges) -> list[int]:
    return (
        [0]
        if layout.ranges == 1
        else [
            row[0] for row in keys.select(layout.partition(keys)).distinct().collect()
        ]
    )


def _count_changes(
    merged: DataFrame, layout: KeyedLayout
) -> dict[Any, PartitionChanges]:
    """Count changes per partition. The partition column of `merged` must still hold each row's original value."""
    old_partition = col("was")
    new_partition = col("now")
    changed = col(_CHANGED)
    grouped = merged.groupBy(
        col(layout.partition_column).alias("was"),
        layout.partition(merged).alias("now"),
        changed,
    )
    is_destination = col("partition") == new_partition
    conditions = {
        "inserted": old_partition.isNull(),
        "edited": (old_partition == new_partition) & changed,
        "moved_in": is_destination & (old_partition != new_partition),
        "moved_out": ~is_destination,
        "unchanged": (old_partition == new_partition) & ~changed,
        "rows": is_destination,
    }
    counts_df = (
        grouped.count()
        .withColumn(
            "partition",
            explode(array_compact(array_distinct(array(old_partition, new_partition)))),
        )
        .groupBy("partition")
        .agg(
            *[
                F.sum(when(conditions[metric], col("count")).otherwise(0))
                for metric in PartitionChanges._fields
            ]
        )
    )
    return {
        partition: PartitionChanges(*counts)
        for partition, *counts in counts_df.collect()
    }


@dataclass(frozen=True)
class _Upsert:
    warehouse: Warehouse
    table: str
    batch: DataFrame
    layout: KeyedLayout
    policy: TypePolicy
    distinct: bool
    precedence: Precedence | None
    arrival: str | None
    known_rows: int | None

    @cached_property
    def _batch_rows(self) -> int:
        return self.batch.count() if self.known_rows is None else self.known_rows

    @cached_property
    def _has_hot_key(self) -> bool:
        if self._batch_rows <= _MOST_COPIES:
            return False
        return (
            duplicate_key_stats(self.batch, self.layout.key).first().max_copies
            > _MOST_COPIES
        )

    def _winners(self, buckets: int = 0) -> DataFrame:
        """Deduplicate the batch by key. With `buckets`, the same shuffle also partitions it for the bucketed join."""
        batch, key = self.batch, self.layout.key
        if self.arrival and buckets and not self._has_hot_key:
            batch = batch.repartition(buckets, column(key))
        return _deduplicate_batch(batch, key, self.arrival)

    def whole(self, target: DataFrame | None) -> Merge:
        key = self.layout.key
        audit, row_count = run_concurrently(
            self.warehouse.spark,
            [
                lambda: (
                    audit_key(self.table, target, key)
                    if target is not None and key in target.columns
                    else None
                ),
                lambda: self._batch_rows,
            ],
        )
        if audit and audit.duplicates and self.distinct:
            if audit.max_copies <= _MOST_COPIES:
                return self._in_new_buckets(target, audit)
            target, row_count, audit = (
                keep_latest(target, key),
                row_count + audit.unique_rows,
                None,
            )
        layout = fit_layout(self.layout, audit, row_count)
        options = {
            "unique": not (audit and audit.duplicates),
            "precedence": self.precedence,
        }
        # Without a repartition, Spark would join using the table's current bucket count, however large the batch.
        if (
            0 < self.layout.buckets < layout.buckets
            and self.warehouse.layout(self.table) == self.layout
        ):
            target, options["buckets"] = (
                target.repartition(layout.buckets, column(key)),
                layout.buckets,
            )
        merged = upsert_rows(target, self._winners(), key, self.policy, **options)
        return _draft_merge(self.warehouse, self.table, merged, layout)

    def _in_new_buckets(self, target: DataFrame, audit: Row) -> Merge:
        """Rebucket the stored rows in a single shuffle. Each task deduplicates, merges and writes one bucket."""
        key = self.layout.key
        layout = self.layout.sized_for(audit.unique_rows + self._batch_rows)
        target = keep_latest(
            target.filter(column(key).isNotNull()).repartition(
                layout.buckets, column(key)
            ),
            key,
        )
        options = {"buckets": layout.buckets, "precedence": self.precedence}
        merged = upsert_rows(
            target, self._winners(layout.buckets), key, self.policy, **options
        )
        return _draft_merge(self.warehouse, self.table, merged, layout, in_buckets=True)

    def by_partition(self, target: DataFrame, schema: StructType) -> Merge:
        layout = self.layout
        stored = self.warehouse.spark.table(self.warehouse.name(self.table))
        buckets = 0 if layout.is_outgrown_by(self._batch_rows) else layout.buckets
        initial_changes, has_duplicates = run_concurrently(
            self.warehouse.spark,
            [
                lambda: self._locate(stored, schema, buckets),
                lambda: self.distinct
                and audit_key(self.table, target, layout.key).duplicates,
            ],
        )
        if has_duplicates:
            return self.whole(target)

        changes = {
            name: stats
            for name, stats in initial_changes.items()
            if stats.rewritten or stats.unchanged
        }
        batch, uncompared = self._winners(buckets), []
        if isinstance(layout, KeyRanges):
            changes = _count_changes(
                self._merged(
                    _filter_partitions(stored, layout, changes), batch, buckets
                ),
                layout,
            )
        needs_resize = layout.is_outgrown_by(
            sum(stats.rows for stats in (initial_changes | changes).values())
        )
        # A row with higher precedence differs in the precedence columns, so `_locate` has already detected the update.
        if not isinstance(layout, KeyRanges) and not self.precedence:
            candidates = [name for name, stats in changes.items() if stats.unchanged]
            candidates.sort(key=lambda name: changes[name].rows, reverse=True)
            uncompared = [
                name
                for name in candidates
                if changes[name].rewritten and not needs_resize
            ][:_MAX_COUNTERS]
            if to_compare := [name for name in candidates if name not in uncompared]:
                changes = _with_edit_counts(
                    changes, self._count_edits(stored, schema, to_compare, buckets)
                )
        if needs_resize:
            return replace(self.whole(target), changes=changes)

        to_rewrite = [
            partition for partition, stats in changes.items() if stats.rewritten
        ]
        merge = Merge(self.warehouse, self.table, layout.key, schema, changes)
        if not to_rewrite:
            return merge
        # With precedence, read every affected partition: a stale row looks like an insert without its stored match.
        affected = _filter_partitions(
            stored, layout, changes if self.precedence else to_rewrite
        )
        merged = self._merged(affected, batch, buckets)
        if uncompared:
            same_partition = col(layout.partition_column) == layout.partition(merged)
            merged = merged.withColumn(_EDITED, same_partition & col(_CHANGED))
        merged = _filter_partitions(
            layout.labelled(merged.drop(_CHANGED)), layout, to_rewrite
        )
        return replace(
            merge,
            rows=merged if buckets else layout.arranged(merged),
            uncompared=uncompared,
        )

    def _count_edits(
        self, stored: DataFrame, schema: StructType, months: list[str], buckets: int
    ) -> dict[str, int]:
        """Count the rows in each month that the batch updates without moving them to another partition."""
        layout, batch = self.layout, self._winners(buckets)
        batch = conform_to_schema(
            batch, StructType([schema[name] for name in batch.columns])
        )
        batch = batch.filter(layout.partition(batch).isin(months))
        changes = _count_changes(
            self._merged(_filter_partitions(stored, layout, months), batch, buckets),
            layout,
        )
        return {month: changes[month].edited for month in months}

    def _merged(self, stored: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
        options = {
            "buckets": buckets,
            "changed": _CHANGED,
            "precedence": self.precedence,
        }
        return upsert_rows(stored, batch, self.layout.key, self.policy, **options)

    def _locate(
        self, stored: DataFrame, schema: StructType, buckets: int
    ) -> dict[Any, PartitionChanges]:
        """Return the changes detectable from the key, partition source and precedence columns alone."""
        layout = self.layout
        required_cols = {
            layout.key,
            layout.source,
            *(self.precedence.columns if self.precedence else ()),
        }
        pruned_batch = conform_to_schema(
            self._winners(buckets),
            StructType([field for field in schema if field.name in required_cols]),
        )
        if isinstance(layout, KeyRanges):
            return dict.fromkeys(
                _collect_key_ranges(pruned_batch, layout), PartitionChanges(unchanged=1)
            )
        pruned_stored = stored.select(
            *[column(name) for name in stored.columns if name in required_cols],
            layout.partition_column,
        )
        return _count_changes(
            self._merged(pruned_stored, pruned_batch, buckets), layout
        )


def prepare_merge(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    layout: KeyedLayout,
    policy: TypePolicy = refuse_change,
    *,
    distinct: bool = False,
    precedence: Precedence | None = None,
    arrival: str | None = None,
    batch_rows: int | None = None,
) -> Merge:
    """Prepare an upsert (see `upsert_rows`) of a batch with one row per non-null key. Nothing changes until commit.

    `layout` specifies the merge key, and the layout type to use if the table has none for that key. With
    `distinct`, a table with duplicate keys is first deduplicated to the latest row per non-null key. Pass an
    approximate `batch_rows` to avoid counting the batch. With an `arrival` column, the batch may contain duplicate
    keys: the first row to arrive is kept, and the column is not stored.
    """
    warehouse.finish_merge(table)
    target = warehouse.get(table)
    stored_layout = _stored_layout(warehouse, table, batch, layout.key)
    layout = stored_layout or layout
    upsert = _Upsert(
        warehouse,
        table,
        batch,
        layout,
        policy,
        distinct,
        precedence,
        arrival,
        batch_rows,
    )
    batch_schema = StructType(
        [field for field in batch.schema if field.name != arrival]
    )
    if stored_layout and is_append_only_change(
        target.schema, schema := evolve_type(target.schema, batch_schema, policy)
    ):
        return upsert.by_partition(target, schema)
    return upsert.whole(target)


def prepare_refresh(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    layout: KeyedLayout,
    policy: TypePolicy = refuse_change,
    *,
    batch_rows: int,
) -> Merge:
    """Stage a full refresh containing only the batch's rows, with the columns of both the table and the batch."""
    return _draft_merge(
        warehouse,
        table,
        refresh_rows(warehouse.get(table), batch, policy),
        layout.sized_for(batch_rows),
    )


def prepare_replacement(
    warehouse: Warehouse,
    table: str,
    keys: DataFrame,
    rows: DataFrame,
    layout: KeyedLayout,
) -> Merge:
    """Prepare to replace all stored rows for the distinct, non-null `keys` with `rows`, deleting keys that have none.

    The table takes on the columns and types of `rows`. Its other columns are kept, and are null in the new rows.
    """
    warehouse.finish_merge(table)
    target = warehouse.get(table)
    stored_layout = _stored_layout(warehouse, table, rows, layout.key)
    if target is not None:
        rows = conform_to_schema(
            rows,
            evolve_type(
                target.schema, rows.schema, lambda _path, _stored, incoming: incoming
            ),
        )

    def prepare_full_rewrite() -> Merge:
        audit = None if target is None else audit_key(table, target, layout.key)
        replaced = replace_groups(
            None if target is None else conform_to_schema(target, rows.schema),
            keys,
            rows,
        )
        return _draft_merge(
            warehouse,
            table,
            replaced,
            fit_layout(stored_layout or layout, audit, rows.count()),
        )

    if not stored_layout or not is_append_only_change(target.schema, rows.schema):
        return prepare_full_rewrite()
    stored = warehouse.spark.table(warehouse.name(table))
    partition_col = stored_layout.partition_column
    if isinstance(stored_layout, KeyRanges):
        stored = _filter_partitions(
            stored, stored_layout, _collect_key_ranges(keys, stored_layout)
        )
    existing = lookup_join(stored, keys.withColumn(_CHANGED, lit(1)), layout.key)
    existing = existing.select(
        partition_col, nvl(_CHANGED, lit(0)).alias("edited")
    ).withColumn("rows", 1 - col("edited"))
    incoming = stored_layout.labelled(rows).select(partition_col, lit(1), lit(1))
    counts = (
        existing.union(incoming).groupBy(partition_col).sum("edited", "rows").collect()
    )
    if stored_layout.is_outgrown_by(sum(total for _, _, total in counts)):
        return prepare_full_rewrite()
    changes = {
        name: PartitionChanges(edited=edited, rows=total)
        for name, edited, total in counts
        if edited
    }
    replaced = replace_groups(
        conform_to_schema(
            _filter_partitions(stored, stored_layout, changes), rows.schema
        ),
        keys,
        rows,
    )
    rewritten = stored_layout.arranged(replaced) if changes else None
    return Merge(warehouse, table, layout.key, rows.schema, changes, rows=rewritten)

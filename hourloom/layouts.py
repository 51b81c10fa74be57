"""Partitioning and bucketing layouts for tables.

A merge rewrites only the partitions that it changes. Within them the rows are bucketed by key, so
the target side of the merge join is read without a shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when, xxhash64
from pyspark.sql.types import IntegralType

from hourloom.functions.columns import column, make_unique_name
from hourloom.functions.numbers import integer_divide
from hourloom.functions.times import format_year_month

# One task sorts and joins one bucket across all partitions, so this bounds task memory regardless of table size.
ROWS_PER_BUCKET = 500_000

# An entry is several times as wide as a planner record, and one batch can touch every monthly partition.
_ENTRIES_PER_BUCKET = 125_000
# Spark rejects tables with more than 100,000 buckets.
_MAX_BUCKETS = 1 << 16
_MIN_BUCKETS = 4
_MIN_ROWS_PER_BUCKET = 8192
_MAX_RANGES = 64
_MAX_GROWTH_FACTOR = 4


def _compute_partition_count(row_count: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for `row_count` rows, rounded up to a power of two."""
    return 1 << (max(row_count - 1, 0) // rows_per_partition).bit_length()


def _compute_bucket_count(row_count: int, rows_per_bucket: int) -> int:
    min_buckets = min(
        _MIN_BUCKETS, _compute_partition_count(row_count, _MIN_ROWS_PER_BUCKET)
    )
    return max(
        min_buckets,
        min(_MAX_BUCKETS, _compute_partition_count(row_count, rows_per_bucket)),
    )


@dataclass(frozen=True)
class ByColumn:
    """Partitions a table by one of its existing columns."""

    partition_column: str
    buckets = 0

    def suits(self, df: DataFrame) -> bool:
        return self.partition_column in df.columns

    def arranged(self, df: DataFrame) -> DataFrame:
        return df

    def data_of(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


@dataclass(frozen=True)
class KeyedLayout(ABC):
    """Partitions by a derived column, last in the schema, and buckets by `key`. `buckets=0` disables bucketing."""

    key: str
    buckets: int = 1

    @property
    @abstractmethod
    def partition_column(self) -> str: ...

    @property
    @abstractmethod
    def source(self) -> str:
        """The column from which the partition value is derived."""

    @abstractmethod
    def partition(self, df: DataFrame) -> Column:
        """Return each row's partition value, which is never null."""

    @abstractmethod
    def sized_for(self, row_count: int) -> Self:
        """Return a copy of this layout sized for a table of `row_count` rows."""

    @property
    def _fineness(self) -> int:
        return self.buckets

    def is_outgrown_by(self, row_count: int) -> bool:
        return (
            bool(self.buckets)
            and self.sized_for(row_count)._fineness
            >= _MAX_GROWTH_FACTOR * self._fineness
        )

    def suits(self, df: DataFrame) -> bool:
        return {self.key, self.source} <= set(df.columns)

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_column, self.partition(df))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance so that each task writes few files. Very large files are split across tasks."""
        bucket_col = make_unique_name("bucket", df.columns)
        bucketed_df = self.labelled(df).withColumn(
            bucket_col, pmod(F.hash(column(self.key)), lit(self.buckets or 1))
        )
        return bucketed_df.hint("rebalance", self.partition_column, bucket_col).drop(
            bucket_col
        )

    def data_of(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop(self.partition_column)


@dataclass(frozen=True)
class Months(KeyedLayout):
    """Partitions by the month of `date`, formatted as 'YYYY-MM', with 'unknown' as the fallback partition."""

    partition_column = "entry_month"
    source = "date"

    def partition(self, df: DataFrame) -> Column:
        return format_year_month(self.source)

    def sized_for(self, row_count: int) -> Self:
        return replace(
            self, buckets=_compute_bucket_count(row_count, _ENTRIES_PER_BUCKET)
        )


@dataclass(frozen=True)
class KeyRanges(KeyedLayout):
    """Assigns blocks of `width` consecutive integer keys round-robin to `ranges` partitions.

    This co-locates IDs that were issued together. Non-integer keys are hash partitioned. Rows with a null key
    go to a separate partition, which merges never read.
    """

    ranges: int = 1
    width: int = 16_384

    partition_column = "key_range__"

    @property
    def source(self) -> str:
        return self.key

    @property
    def _fineness(self) -> int:
        return self.buckets * self.ranges

    def partition(self, df: DataFrame) -> Column:
        key = column(self.key)
        block_id = (
            integer_divide(key, self.width)
            if isinstance(df.schema[self.key].dataType, IntegralType)
            else xxhash64(key)
        )
        return (
            when(key.isNull(), -1)
            .otherwise(pmod(block_id, lit(self.ranges)))
            .cast("int")
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        return self.labelled(df) if self._fineness == 1 else super().arranged(df)

    def sized_for(self, row_count: int) -> Self:
        ranges = min(_MAX_RANGES, _compute_partition_count(row_count, self.width))
        return replace(
            self,
            buckets=_compute_bucket_count(row_count, ROWS_PER_BUCKET),
            ranges=ranges,
        )


Layout = ByColumn | KeyedLayout

_LAYOUT_CLASSES = {
    layout_cls.__name__: layout_cls for layout_cls in (ByColumn, Months, KeyRanges)
}


def layout_as_json(layout: Layout | None) -> dict[str, Any] | None:
    return layout and {"kind": type(layout).__name__, "settings": asdict(layout)}


def layout_from_json(layout_json: dict[str, Any] | None) -> Layout | None:
    return layout_json and _LAYOUT_CLASSES[layout_json["kind"]](
        **layout_json["settings"]
    )

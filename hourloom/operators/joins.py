"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hourloom.functions.columns import column, make_unique_name

# Maximum number of 64-bit words in the Bloom filter. Each is a row of two integers, so this is 8 MB of data.
BITMAP_WORDS = 1 << 19


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is under the session's broadcast threshold. Otherwise, adaptive
    query execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle, which is not the case for a lookup just grouped by its key. Adding the key's hash to the
    join keys forces a dedicated shuffle on both sides without changing the matches.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_col = make_unique_name("key_hash", df.columns + lookup_df.columns)
    schema = df.schema.toNullable()
    left_df, right_df = (
        side_df.withColumn(
            hash_col, xxhash64(*[column(k).cast(schema[k].dataType) for k in keys])
        )
        for side_df in (df, lookup_df)
    )
    joined_df = left_df.join(right_df, [*keys, hash_col], how)
    lookup_cols = [
        name for name in joined_df.columns if name not in (*df.columns, hash_col)
    ]
    return joined_df.select(*map(column, df.columns + lookup_cols))


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Run a left `lookup_join` optimized for wide rows, few matches and a lookup that may be too large to broadcast.

    Only a Bloom filter of the lookup keys is broadcast, with three bits per key and at most `num_words` words.
    Rows it rejects cannot match and are never shuffled. The rest go through an exact join, so false
    positives cost time but do not affect the result. Both inputs are read twice and should be materialized.
    """
    word_col, bits_col = (
        make_unique_name(base_name, df.columns) for base_name in ("word", "bits")
    )
    schema = df.schema.toNullable()
    key_hash = xxhash64(*[column(key).cast(schema[key].dataType) for key in keys])
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(num_words))
    key_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter_df = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    probed_df = df.withColumn(word_col, word_index).join(
        broadcast(bloom_filter_df), word_col, "left"
    )
    may_match = coalesce(bits_col, lit(0)).bitwiseAND(key_mask) == key_mask
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop(word_col, bits_col)
        for cond in (may_match, ~may_match)
    )
    return union_by_name([lookup_join(candidates_df, lookup_df, keys), unmatched_df])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames with `union_by_name`, prepending a column with each row's source name."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*")
        for name, df in dfs_by_source.items()
    )

"""Bloom filter joins, which reduce shuffling when most rows have no match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from hourloom.functions.columns import column, make_unique_name
from hourloom.operators.joins import lookup_join

# Maximum number of rows in a Bloom filter. Each row holds two integers, so this is 4 MB of data.
BLOOM_FILTER_WORDS = 1 << 18


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep the rows whose integer `key` is in `lookup`, plus some false positives, without shuffling `df`.

    The lookup keys are hashed into a bitmap of at most `num_words` 64-bit words, and only the bitmap is broadcast.
    Rows whose bit is unset are dropped map-side. The false positive rate rises as the bitmap fills up.
    """
    word_col, bits_col = (
        make_unique_name(base_name, df.columns) for base_name in ("word", "bits")
    )
    key_hash = xxhash64(column(key).cast("bigint"))
    word_idx = pmod(key_hash, lit(num_words))
    bit_idx = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bitmap = lookup.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    candidates = (
        df.withColumn(word_col, word_idx)
        .join(broadcast(bitmap), word_col)
        .filter(getbit(bits_col, bit_idx) == 1)
    )
    return candidates.drop(word_col, bits_col)


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Inner join on an integer `key`, for a `lookup` that grows with the corpus. Null keys never match.

    Only rows that pass `bloom_prefilter` are shuffled. The join is exact, and its plan is independent of input size.
    """
    return lookup_join(
        bloom_prefilter(df, lookup, key, num_words), lookup.hint("merge"), key, "inner"
    )

"""Exact nearest-neighbor string search by edit distance, using equi-joins.

Two strings within k edits become equal after deleting at most k characters from each (Bocek et al.,
"Fast Similarity Search in Large Dictionaries", 2007). This filter is highly selective, but a string has
about length^k deletion variants. Long strings are instead split into k + 1 segments, one of which must occur
unchanged at nearly the same position in the other (Li et al., "Pass-Join", 2011). Neither filter misses a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    element_at,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from hourloom.operators.dedupe import keep_first

_MAX_DELETION_TEXT_LENGTH = 80


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _deletion_signatures(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Add a `signature` for each way to delete up to `max_edits` characters, with the positions in `gaps`."""
    variants_df = df.withColumns({"variant": col(text_col), "gaps": array(lit(1))})
    for _ in range(max_edits):
        # A position past the end deletes nothing.
        variants_df = variants_df.withColumn(
            "at", _explode_range(element_at("gaps", -1), F.length("variant") + 1)
        )
        variants_df = variants_df.withColumns(
            {
                "variant": overlay("variant", lit(""), "at", 1),
                "gaps": array_append("gaps", col("at")),
            }
        )
    return variants_df.select(
        *df.columns, "gaps", xxhash64("variant").alias("signature")
    )


def _segment_signatures(
    df: DataFrame, text_col: str, max_edits: int, slack: int
) -> DataFrame:
    """Add a `signature` per segment, allowing string length and segment position to vary by up to `slack`."""
    segment_index = col("piece")
    length = col("size")
    start, end = (
        floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    segment = substring(text_col, start + col("shift") + 1, end - start)
    return (
        df.withColumn(
            "size",
            _explode_range(F.length(text_col) - slack, F.length(text_col) + slack),
        )
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-slack, slack))
        .select(
            *df.columns, xxhash64(length, segment_index, segment).alias("signature")
        )
    )


def find_closest_matches(
    probes_df: DataFrame, choices_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest choice within `max_distance` edits of each `probe`, with its `distance`.

    `choices_df` has the `text` to compare and a sortable `choice` to return; ties go to the smallest.
    Probes without a match are omitted.
    """
    # The inputs are small but explode into many variants, so repartition first to use all cores.
    parallelism = probes_df.sparkSession.sparkContext.defaultParallelism
    probes_df = probes_df.repartition(parallelism, "probe")
    choices_df = choices_df.repartition(parallelism, "choice")

    is_short = F.length("text") <= _MAX_DELETION_TEXT_LENGTH
    # Choices that differ only in the deleted characters are equidistant from a probe under this
    # alignment, so keep only the smallest. This bounds the join fan-out per signature.
    deletion_index_df = keep_first(
        _deletion_signatures(
            choices_df.filter(is_short), "text", max_distance
        ).withColumn("size", F.length("text")),
        ["signature", "gaps", "size"],
        ["choice"],
    )
    index_df = deletion_index_df.drop("gaps", "size").unionByName(
        _segment_signatures(choices_df.filter(~is_short), "text", max_distance, slack=0)
    )

    excess_length = F.length("probe") - _MAX_DELETION_TEXT_LENGTH
    short_probes_df = _deletion_signatures(
        probes_df.filter(excess_length <= max_distance), "probe", max_distance
    ).drop("gaps")
    long_probes_df = _segment_signatures(
        probes_df.filter(excess_length > -max_distance),
        "probe",
        max_distance,
        slack=max_distance,
    )

    # Force a sort-merge join: Spark's size estimates ignore `explode` and could wrongly trigger a broadcast.
    matches_df = (
        short_probes_df.unionByName(long_probes_df)
        .join(index_df.hint("merge"), "signature")
        .select("probe", "text", "choice")
        .distinct()
        .select(
            "probe",
            "choice",
            levenshtein("probe", "text", max_distance).cast("bigint").alias("distance"),
        )
        .filter(col("distance") >= 0)
    )
    return keep_first(matches_df, ["probe"], ["distance", "choice"])

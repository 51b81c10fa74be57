"""Near-duplicate clustering from LSH buckets, without enumerating all pairs in a bucket.

Identical texts map to one node. The first pass compares each node only with its bucket's most central node,
which resolves a group of duplicates in a linear number of comparisons. A bucket that still spans several
components contains texts that only share a passage, and possibly edges that the first pass missed.
Its nodes go through an exact prefix-filter join (Xiao et al., 2008), which ignores common passages.
Every colliding pair that meets the threshold therefore ends up in the same cluster, with no caps applied.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from hourloom.llm.hashing import odd_constants
from hourloom.llm.sieve import bloom_prefilter, bloom_filter_join
from hourloom.llm.steps import checkpoint_with_metrics, checkpoint_step
from hourloom.operators.components import connected_components
from hourloom.operators.joins import lookup_join

EDGES_PER_TASK = 500_000

# Floating-point tolerance, so rounding does not reject a similarity exactly at the threshold.
_EPSILON = 1e-6
_SKETCH_WORDS = 16


@dataclass(frozen=True)
class LshBanding:
    """LSH scheme that splits signatures into `bands` of `rows` values. Texts collide if an entire band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, max_bands: int, max_rows: int = 16
    ) -> LshBanding:
        """Choose the longest bands that still achieve `recall` at the threshold, to minimise false positives."""
        for rows in range(max_rows, 0, -1):
            for bands in range(1, max_bands + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_bands} bands cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two texts with the given similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one signed bucket hash per signature and band."""
        weighted = signatures * odd_constants(self.size)
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract a block of edges into star graphs, each rooted at the smallest node of its component."""
    nodes, endpoints = np.unique(
        [links["one"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots]})


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list (`one`, `other`) to `root`, the smallest node in its component.

    Edges are hash-partitioned into bounded blocks that are contracted in memory. Passes over the whole
    graph then merge components that span multiple blocks.
    """
    links, metrics = checkpoint_with_metrics(links)
    num_blocks = max(1, math.ceil(metrics["n_rows"] / links_per_task))
    partitioned = links.withColumn(
        "block", pmod(xxhash64("one", "other"), lit(num_blocks))
    )
    contracted = checkpoint_step(
        partitioned.groupBy("block").applyInArrow(
            _contract_edges, "node bigint, root bigint"
        )
    )
    if num_blocks == 1:
        return contracted
    roots = connected_components(contracted, "node", "root")
    return roots.unionByName(roots.select(col("root").alias("node"), "root").distinct())


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the (`bucket`, `node`) memberships of buckets with more than one distinct node.

    A node's `centrality` is the total size of its buckets. It is highest for an original with many variants.
    """
    entries = signatures.select(explode("buckets").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), (F.min("node") != F.max("node")).alias("mixed")
    )
    members = bloom_filter_join(
        entries, checkpoint_step(buckets.filter("mixed").drop("mixed")), "bucket"
    ).distinct()
    return members.select(
        "bucket",
        "node",
        F.sum("size").over(Window.partitionBy("node")).alias("centrality"),
    )


def _build_star_pairs(members: DataFrame) -> DataFrame:
    """Pair each member (`one`) with the most central member (`other`) of each of its buckets."""
    central_nodes = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("other")
    )
    pairs = lookup_join(members, central_nodes, "bucket", "inner").select(
        col("node").alias("one"), "other"
    )
    return pairs.filter(col("one") != col("other")).distinct()


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs (`one`, `other`) whose exact Jaccard similarity meets the threshold.

    `other` can be heavily skewed, so it is joined last to avoid shuffling its shingle set once per pair.
    """
    for side in ("one", "other"):
        shingles = shingle_sets.select(
            col("node").alias(side), col("shingles").alias(f"{side}_set")
        )
        pairs = lookup_join(pairs, shingles, side, "inner")
    overlap = F.size(array_intersect("one_set", "other_set"))
    min_overlap = (F.size("one_set") + F.size("other_set")) * threshold / (
        1 + threshold
    ) - _EPSILON
    return pairs.filter(overlap >= min_overlap).select("one", "other")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of buckets that span multiple components, with their component as `part`.

    Buckets with only two nodes are skipped because that pair has already been compared.
    """
    labelled = members.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("part")
    )
    is_unresolved = (F.min("part") != F.max("part")) & (count("*") > 2)
    unresolved_buckets = (
        labelled.groupBy("bucket").agg(is_unresolved.alias("divided")).filter("divided")
    )
    return (
        lookup_join(labelled, unresolved_buckets, "bucket", "left_semi")
        .select("node", "part")
        .distinct()
    )


def _build_bitmap_sketch(shingles_col: str) -> Column:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def build_word(word_index: Column) -> Column:
        assigned_shingles = F.filter(
            shingles_col,
            lambda shingle: shingle.bitwiseAND(_SKETCH_WORDS - 1) == word_index,
        )
        return aggregate(
            assigned_shingles,
            lit(0).cast("bigint"),
            lambda acc, shingle: acc.bitwiseXOR(bit_mask(shingle)),
        )

    def bit_mask(shingle: Column) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftrightunsigned(shingle, 58).cast("int"),
        )

    return transform(sequence(lit(0), lit(_SKETCH_WORDS - 1)), build_word)


def _extract_prefixes(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any similar set must contain one of them.

    `left` counts the set's remaining shingles, including this one. Shingles that occur in only one
    component are excluded.
    """
    occurrences = shingle_sets.select(
        "node", "part", F.size("shingles").alias("size"), "shingles"
    )
    occurrences = occurrences.select(
        "node", "part", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        count("*").alias("uses"), (F.min("part") != F.max("part")).alias("spans")
    )
    cross_component = lookup_join(
        occurrences, shingle_stats.filter("spans"), "shingle", "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), "shingle")
    ranked = cross_component.withColumn("left", row_number().over(frequency_window))
    prefixes = ranked.filter(col("left") >= threshold * col("size") - _EPSILON).drop(
        "uses", "spans"
    )
    return prefixes.join(
        shingle_sets.select("node", _build_bitmap_sketch("shingles").alias("sketch")),
        "node",
    )


def _find_prefix_candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return cross-component candidate pairs that may meet the threshold; `other` is the smaller set.

    Each shingle's largest component (`main`) is joined only to the others, so a large component is never
    self-joined. Length, positional and bitmap filters prune pairs inside the join, before rows are emitted.
    """
    overlap_ratio = threshold / (1 + threshold)
    main = col("main")
    component_counts = prefixes.groupBy("shingle", "part").count()
    largest = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "part"))["part"].alias("main")
    )
    prefixes = lookup_join(prefixes, largest, "shingle", "inner").withColumn(
        "main", main == col("part")
    )

    payload = struct("node", "part", "size", "left", "sketch")
    indexed = prefixes.filter(col("left") >= 2 * overlap_ratio * col("size") - _EPSILON)
    sides = explode(array_distinct(array(lit(False), ~main))).alias("side")
    probes = prefixes.select("shingle", sides, payload.alias("one"))
    pairs = probes.join(
        indexed.select("shingle", main.alias("side"), payload.alias("other")),
        ["shingle", "side"],
    )

    probe, candidate = col("one"), col("other")
    total_size = probe["size"] + candidate["size"]
    hamming_distance = sum(
        bit_count(probe["sketch"][n].bitwiseXOR(candidate["sketch"][n]))
        for n in range(_SKETCH_WORDS)
    )
    passes_filters = (
        (probe["part"] != candidate["part"])
        & (
            (probe["size"] > candidate["size"])
            | (
                (probe["size"] == candidate["size"])
                & (probe["node"] > candidate["node"])
            )
        )
        & (
            least(probe["left"], candidate["left"])
            >= overlap_ratio * total_size - _EPSILON
        )
        & (hamming_distance <= (1 - 2 * overlap_ratio) * total_size + _EPSILON)
    )
    return (
        pairs.filter(passes_filters)
        .select(probe["node"].alias("one"), candidate["node"].alias("other"))
        .distinct()
    )


def _cluster_nodes(
    signatures: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Return the `node`, `check` and component `root` of each text that has a near duplicate."""
    members = checkpoint_step(_find_bucket_collisions(signatures))
    representatives = (
        bloom_prefilter(signatures, members, "node")
        .groupBy("node")
        .agg(F.min(struct("check", "place")).alias("example"))
    )
    representatives = representatives.join(
        members.select("node").distinct(), "node", "left_semi"
    )
    shingle_sets = checkpoint_step(
        add_shingles(representatives.select("node", "example.*")).select(
            "node", "check", "shingles"
        )
    )

    roots = find_connected_components(
        _filter_by_jaccard(_build_star_pairs(members), shingle_sets, threshold)
    )
    unresolved = checkpoint_step(
        shingle_sets.join(_find_unresolved_nodes(members, roots), "node")
    )
    pairs = _find_prefix_candidates(
        checkpoint_step(_extract_prefixes(unresolved, threshold)), threshold
    )
    roots = find_connected_components(
        _filter_by_jaccard(pairs, shingle_sets, threshold).union(
            roots.select("node", "root")
        )
    )
    return shingle_sets.select("node", "check").join(roots, "node")


def find_duplicate_clusters(
    signatures: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
) -> DataFrame:
    """Return each distinct `place` key with its cluster's smallest key (`first`) and size (`class_size`).

    `signatures` is a materialised DataFrame with, for each text, a sortable key `place`, the two halves
    `node` and `check` of its fingerprint, and its LSH `buckets`. `add_shingles` adds `shingles`, an array of
    distinct hashes, to rows with a `place`; only colliding texts are re-read for it. A cluster is a connected
    component of the edges whose exact Jaccard similarity is at least `threshold`.
    """
    clustered_nodes = _cluster_nodes(signatures, add_shingles, threshold)
    assignments = lookup_join(
        signatures.select("place", "node", "check").distinct(),
        clustered_nodes,
        ["node", "check"],
    )
    is_isolated = col("root").isNull()
    label = struct(
        coalesce("root", "node").alias("node"),
        when(is_isolated, col("check")).alias("check"),
    )
    labelled = checkpoint_step(assignments.select("place", label.alias("label")))
    clusters = labelled.groupBy("label").agg(
        F.min("place").alias("first"), count("*").alias("class_size")
    )
    return lookup_join(
        labelled, clusters.filter(col("class_size") > 1), "label"
    ).select(
        "place",
        coalesce("first", "place").alias("first"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )

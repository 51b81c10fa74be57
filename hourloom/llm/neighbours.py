"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation (its nearest pivots, in order) and added to the posting lists of
the first few. A query probes the posting lists of its own nearest pivots, ranks the candidates by the footrule
distance between permutations, and reranks the closest by exact inner product. A single distance threshold
applies to all lists, and a candidate is only considered in the first probed list that contains it.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from hourloom.llm.steps import bounded_sample, checkpoint_with_metrics, checkpoint_step

log = logging.getLogger(__name__)

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
        "footrule": pa.int32(),
    }
)
_NO_FOOTRULE_LIMIT = 1 << 16
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class IndexConfig:
    """Permutation index settings. An index of n vectors has about sqrt(n) pivots, capped at `max_pivots`.

    Pivots are the centroids from `refinements` iterations of spherical k-means on a sample of
    `sample_per_pivot` vectors per pivot. Each vector stores its `prefix` nearest pivots in order (at most 255)
    and is added to the posting lists of the first `postings`. Each task compares about `tile_vectors` vectors
    with `tile_queries` queries, regardless of posting list size.
    """

    max_pivots: int = 4096
    sample_per_pivot: int = 32
    refinements: int = 8
    prefix: int = 64
    postings: int = 2
    tile_vectors: int = 4096
    tile_queries: int = 1024


@dataclass(frozen=True)
class SearchParams:
    """The number of posting lists to probe (`probes`) and the maximum `footrule` distance for exact scoring."""

    probes: int
    footrule: int


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null `vec_id` and a finite, non-zero `embedding`, deduplicated by `vec_id`."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int, n_iterations: int) -> np.ndarray:
    points = np.unique(_l2_normalize(sample), axis=0)
    pivots = points[np.random.default_rng(0).permutation(len(points))[:n_pivots]]
    for _ in range(n_iterations):
        sums = np.zeros_like(pivots)
        for batch in np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH)):
            np.add.at(sums, (batch @ pivots.T).argmax(axis=1), batch)
        pivots = _l2_normalize(np.where(sums.any(axis=1, keepdims=True), sums, pivots))
    return pivots


def footrule_distances(query_perms: np.ndarray, vector_perms: np.ndarray) -> np.ndarray:
    """Compute pairwise Spearman's footrule distances between pivot permutations of equal length.

    A pivot missing from a permutation is ranked just past its end. Only shared pivots reduce the distance,
    so only the inverted lists of the query's pivots need to be read.
    """
    length = vector_perms.shape[1]
    rank_weights = np.arange(length, 0, -1, dtype=np.uint8)
    inverted_lists = np.zeros(
        (max(query_perms.max(), vector_perms.max()) + 1, len(vector_perms)), np.uint8
    )
    inverted_lists[vector_perms, np.arange(len(vector_perms))[:, None]] = rank_weights
    overlap = np.zeros((len(query_perms), len(vector_perms)), np.uint16)
    for position in range(length):
        overlap += np.minimum(
            inverted_lists[query_perms[:, position]], rank_weights[position]
        )
    return length * (length + 1) - 2 * overlap


def _search_tile(
    probes: pa.Table,
    postings: pa.Table,
    k: int,
    config: IndexConfig,
    max_footrule: int,
    score_counter: Accumulator,
) -> pa.Table:
    """Return each query's top `k` hits in one tile, each with the smallest `footrule` threshold that would find it."""
    if not len(probes) or not len(postings):
        return _HITS_SCHEMA.empty_table()
    postings = postings.sort_by("vec_id")
    vec_ids = postings["vec_id"].to_numpy()
    vectors = _to_matrix(postings["embedding"]).astype(np.float64)
    query_ids = probes["query_id"].to_numpy()
    queries = _to_matrix(probes["query"]).astype(np.float64)
    vector_perms = _to_matrix(postings["order"])
    prior_pivots = probes["read_before"].combine_chunks()

    already_probed = np.zeros((len(probes), config.max_pivots), bool)
    already_probed[
        prior_pivots.value_parent_indices().to_numpy(),
        prior_pivots.flatten().to_numpy(),
    ] = True
    unseen = ~already_probed[:, vector_perms[:, : config.postings]].any(axis=2) & (
        vec_ids != query_ids[:, None]
    )
    distances = footrule_distances(
        _to_matrix(probes["query_order"]), vector_perms
    ).astype(np.int32)
    for query_idx in np.flatnonzero(probes["must_fill"].to_numpy()):
        rows = np.flatnonzero(unseen[query_idx])
        distances[
            query_idx, rows[np.argsort(distances[query_idx, rows], kind="stable")[:k]]
        ] = 0
    is_candidate = unseen & (distances <= max_footrule)
    hits = []
    if not is_candidate.any():
        return _HITS_SCHEMA.empty_table()
    score_counter.add(int(is_candidate.sum()))
    for query_idx in np.flatnonzero(is_candidate.any(axis=1)).tolist():
        (rows,) = is_candidate[query_idx].nonzero()
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j", vectors[rows], queries[query_idx])
        top_k = (-scores).argsort(kind="stable")[:k]
        hits.append(([query_idx] * len(top_k), rows[top_k], scores[top_k]))
    query_idx, row, score = map(np.concatenate, zip(*hits, strict=True))
    columns = (
        query_ids[query_idx],
        vec_ids[row],
        score,
        probes["probe"].to_numpy()[query_idx],
        distances[query_idx, row],
    )
    return pa.table(list(columns), schema=_HITS_SCHEMA)


class PermutationIndex:
    """An index over the valid rows of `vectors` (`vec_id`, `embedding`), checkpointed to shared storage.

    Vectors and queries are dropped if their id is null, or if their embedding is null, is all zeros,
    contains a null or non-finite value, or does not have the most common dimension. Duplicate ids keep
    the embedding that sorts first. Other columns are ignored. An empty index returns no results.

    `scored.value` is the number of exact scores computed by searches so far, excluding parameter tuning.
    """

    def __init__(self, vectors: DataFrame, config: IndexConfig = IndexConfig()):
        self.shape = config
        self._spark = vectors.sparkSession
        self.scored = self._spark.sparkContext.accumulator(0)
        valid = checkpoint_step(_filter_valid_vectors(vectors))
        dimension_counts = valid.groupBy(F.size("embedding").alias("length")).count()
        self.dimension, self.size = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        valid = valid.filter(F.size("embedding") == self.dimension)
        n_pivots = min(math.isqrt(self.size), config.max_pivots)
        sample = bounded_sample(
            valid, self.size, n_pivots * config.sample_per_pivot, "vec_id"
        ).toArrow()
        self.pivots = _fit_pivots(
            _to_matrix(sample["embedding"]), n_pivots, config.refinements
        )
        self._prefix = min(config.prefix, 255, len(self.pivots))

        encoded = checkpoint_step(self._with_order(valid, self._prefix))
        self.postings = encoded.withColumn(
            "pivot", explode(F.slice("order", 1, config.postings))
        )
        self._file_sizes = np.zeros(len(self.pivots), np.int64)
        for pivot, size in self.postings.groupBy("pivot").count().collect():
            self._file_sizes[pivot] = size

    def _with_order(self, vectors: DataFrame, length: int) -> DataFrame:
        """Add an `order` column with the `length` nearest pivots by cosine similarity, nearest first."""
        pivots = self._spark.sparkContext.broadcast(self.pivots)

        def rank_pivots(embeddings):
            perms = [np.zeros(0, np.int32)]
            for start in range(0, len(embeddings), _ROWS_PER_BATCH):
                similarities = (
                    _l2_normalize(
                        _to_matrix(embeddings[start : start + _ROWS_PER_BATCH])
                    )
                    @ pivots.value.T
                )
                perms.append(
                    np.argsort(-similarities, axis=1)[:, :length]
                    .astype(np.int32)
                    .ravel()
                )
            return pa.ListArray.from_arrays(
                np.arange(len(embeddings) + 1) * length, np.concatenate(perms)
            )

        return vectors.withColumn(
            "order", arrow_udf(rank_pivots, "array<int>")("embedding")
        )

    def _visits(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return one row per query and posting list to probe.

        `n_probes` is raised if needed so that even the smallest lists would contain `k` other vectors.
        """
        min_probes = (
            np.searchsorted(
                np.cumsum(np.sort(self._file_sizes)), (k + 1) * self.shape.postings
            )
            + 1
        )
        n_probes = min(max(n_probes, int(min_probes)), len(self.pivots))
        encoded = checkpoint_step(
            self._with_order(queries, max(n_probes, self._prefix))
        )
        return encoded.select(
            "*", posexplode(F.slice("order", 1, n_probes)).alias("probe", "pivot")
        ).select(
            col("vec_id").alias("query_id"),
            col("embedding").alias("query"),
            F.slice("order", 1, self._prefix).alias("query_order"),
            "probe",
            "pivot",
            F.slice("order", 1, col("probe")).alias("read_before"),
            (col("probe") < int(min_probes)).alias("must_fill"),
        )

    def _hits(
        self,
        queries: DataFrame,
        k: int,
        params: SearchParams,
        score_counter: Accumulator,
    ) -> DataFrame:
        """Return each query's top `k` hits with their `rank`."""
        probes = self._visits(queries, k, params.probes)
        n_splits = np.maximum(
            1, np.ceil(self._file_sizes / self.shape.tile_vectors)
        ).astype(np.int64)
        list_splits = self._spark.createDataFrame(
            pa.table(
                {"pivot": np.arange(len(n_splits), dtype=np.int32), "columns": n_splits}
            )
        )
        query_splits = probes.groupBy("pivot").agg(
            ceil(count("*") / self.shape.tile_queries).alias("rows")
        )
        grid = checkpoint_step(query_splits.join(list_splits, "pivot"))

        def group_by_tile(df: DataFrame, key: str, salt_col: str, replica_col: str):
            # The grid is safe to broadcast: it has at most one row per pivot.
            salted = df.join(broadcast(grid), "pivot").withColumn(
                salt_col, pmod(xxhash64(key), col(salt_col))
            )
            replicated = salted.withColumn(
                replica_col,
                explode(sequence(lit(0).cast("bigint"), col(replica_col) - 1)),
            )
            return replicated.toDF(*replicated.columns).groupBy(
                "pivot", "rows", "columns"
            )

        tiles = group_by_tile(probes, "query_id", "rows", "columns").cogroup(
            group_by_tile(self.postings, "vec_id", "columns", "rows")
        )
        config, max_footrule = self.shape, params.footrule
        hits = tiles.applyInArrow(
            lambda tile_probes, postings: _search_tile(
                tile_probes, postings, k, config, max_footrule, score_counter
            ),
            "query_id bigint, vec_id bigint, score double, probe int, footrule int",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    def _least_effort(
        self, sample_queries: DataFrame, k: int, recall: float
    ) -> SearchParams:
        """Tune the search parameters to reach `recall` against brute-force ground truth for the sample queries.

        Half of the allowed misses are budgeted to unprobed lists, and the rest to the footrule threshold.
        """
        exhaustive = SearchParams(len(self.pivots), _NO_FOOTRULE_LIMIT)
        tuning_counter = self._spark.sparkContext.accumulator(0)
        ground_truth = self._hits(
            sample_queries, k, exhaustive, tuning_counter
        ).toArrow()
        probes = ground_truth["probe"].to_numpy()
        distances = ground_truth["footrule"].to_numpy()
        last_probe = np.sort(probes)[
            : math.ceil((1 + recall) / 2 * len(ground_truth))
        ].max(initial=0)
        max_footrule = np.sort(distances[probes <= last_probe])[
            : math.ceil(recall * len(ground_truth))
        ].max(initial=0)
        log.info(
            "a query reads %d of %d files, and scores up to a footrule of %d",
            last_probe + 1,
            len(self.pivots),
            max_footrule,
        )
        return SearchParams(int(last_probe) + 1, int(max_footrule))

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, trial_queries: int = 128
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours, or all of them if there are fewer.

        The output columns are `query_id`, `rank`, `vec_id` and `score`. `queries` has the same columns as the
        indexed table, and a query never matches its own id. The score is the double-precision inner product,
        with ties broken by the smaller id.

        The probe count and reranking threshold are tuned on a sample of up to `trial_queries` queries,
        and set just high enough to reach the target `recall` against brute-force search on that sample.
        """
        if not self.size:
            return self._spark.range(0).selectExpr(
                "id AS query_id", "int(id) AS rank", "id AS vec_id", "0D AS score"
            )
        queries, metrics = checkpoint_with_metrics(
            _filter_valid_vectors(queries).filter(F.size("embedding") == self.dimension)
        )
        params = self._least_effort(
            bounded_sample(queries, metrics["n_rows"], trial_queries, "vec_id"),
            k,
            recall,
        )
        return self._hits(queries, k, params, self.scored).select(
            "query_id", "rank", "vec_id", "score"
        )

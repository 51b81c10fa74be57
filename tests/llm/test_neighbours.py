from __future__ import annotations

import math

import numpy as np
import pytest

from hourloom.llm.neighbours import IndexConfig, PermutationIndex, footrule_distances
from hourloom.session import create_summary_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of


def make_vectors(spark, rows):
    df = create_summary_df(spark, rows, "vec_id bigint, embedding array<float>")
    return with_conflicting_columns(df, "order", "pivot", "query", "query_id")


def test_footrule_ranks_missing_pivot_one_past_last_position():
    permutations = np.array([[0, 1, 2], [1, 0, 2], [0, 1, 3], [3, 4, 5]])
    assert footrule_distances(permutations[:1], permutations).tolist() == [
        [0, 2, 2, 12]
    ]


def test_recall_against_brute_force_with_varying_norms_and_heavily_duplicated_vector(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.7, 1.4, (3000, 1))).astype(
        np.float32
    )
    vectors[2000:] = vectors[0]
    df = make_vectors(spark, enumerate(vectors.tolist()))
    index = PermutationIndex(df, IndexConfig(tile_vectors=300, tile_queries=100))
    neighbours = rows_of(
        index.search(df.filter("vec_id % 10 = 0"), 10, trial_queries=100)
    )

    scores = (vectors[::10, None].astype(float) * vectors).sum(axis=2)
    scores[np.arange(300), np.arange(300) * 10] = -np.inf
    ground_truth = {
        (10 * query, vec_id)
        for query in range(300)
        for vec_id in np.argsort(-scores[query], kind="stable")[:10]
    }
    assert len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert [row[:2] for row in neighbours] == [
        (10 * query, rank) for query in range(300) for rank in range(1, 11)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in neighbours] == pytest.approx(
        [scores[row[0] // 10, row[2]] for row in neighbours], rel=1e-12
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (1, [-1, 0]),
        (1, [5, 5]),
    ]
    invalid_rows = [
        (4, None),
        (5, [0, 0]),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [math.inf, 1]),
        (9, []),
        (10, [1, 1, 1]),
    ]
    df = make_vectors(spark, [*valid_rows, *invalid_rows, (None, [1, 1])])
    index = PermutationIndex(df)
    neighbours = index.search(df.filter("vec_id = 0 OR vec_id > 3"), 20)
    assert rows_of(neighbours) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert index.postings.count() == 8 and index.scored.value == 3


def test_empty_inputs_return_no_rows(spark):
    empty_df = make_vectors(spark, [])
    single_row_df = make_vectors(spark, [(0, [1, 0])])
    index = PermutationIndex(single_row_df)
    for neighbours in (
        PermutationIndex(empty_df).search(single_row_df, 3),
        index.search(empty_df, 3),
        index.search(single_row_df, 3),
    ):
        assert neighbours.collect() == []
        assert neighbours.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]

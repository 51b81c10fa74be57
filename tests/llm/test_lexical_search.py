from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourloom.llm.best_position import ImpactLists
from hourloom.llm.lexical_search import BEST_MATCHES_SQL, build_index, search
from hourloom.llm.queries import benchmark_matches
from hourloom.session import create_summary_df
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import diff_results, rows_of, sample_data_path

TEXT_GENERATOR = TextGenerator(12)
DUPLICATE_TEXT = TEXT_GENERATOR.text(30)
ROWS = [
    (doc_id, "every " + TEXT_GENERATOR.text(TEXT_GENERATOR.random.randint(1, 120)))
    for doc_id in range(300)
]
ROWS += [(doc_id, DUPLICATE_TEXT) for doc_id in (*range(420, 400, -1), None, 401)]
ROWS += [
    (500, None),
    (501, ""),
    (502, " ?! \x00"),
    (503, "ÉTÉ Été été,X2_x2 y"),
    (504, TEXT_GENERATOR.text(70_000)),
]
QUERIES = [(item_id, TEXT_GENERATOR.text(12)) for item_id in range(12)]
QUERIES += [
    (20, DUPLICATE_TEXT),
    (21, "ÉtÉ X2 x2"),
    (22, None),
    (23, "unheard-of-1"),
    (24, "EVERY"),
    (24, "th"),
    (None, "ing"),
]


def extract_terms(text):
    normalized = "".join(
        char if not char.isascii() else char.lower() if char.isalnum() else " "
        for char in text or ""
    )
    return re.findall("[^ ]+", normalized)


def brute_force_search(rows, queries, k):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    results = []
    for item_id, text in queries:
        query_terms[item_id] |= set(extract_terms(text))

    def score(terms, counts):
        length_norm = 50 + 50 * counts.total() * n_docs // total_terms
        weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term, idf in weights.items()
        )

    for item_id, terms in query_terms.items():
        scored = [(doc_id, score(terms, counts)) for doc_id, counts in doc_term_counts]
        top_k = sorted(
            (row for row in scored if row[1]),
            key=lambda row: (-row[1], row[0] is None, row[0]),
        )[:k]
        results += [(item_id, rank, *row) for rank, row in enumerate(top_k, 1)]
    return results


def make_queries(spark, rows):
    return with_conflicting_columns(
        create_summary_df(spark, rows, "item_id int, text string"),
        "term",
        "block",
        "items",
    )


def make_shard(posting_lists, doc_ids):
    postings = [
        posting for impacts in posting_lists for posting in sorted(impacts.items())
    ]
    doc_indices, impacts = np.array(postings, np.int64).reshape(-1, 2).T
    return ImpactLists(
        np.array([len(impacts) for impacts in posting_lists], np.int64),
        doc_indices,
        impacts,
        np.array(doc_ids),
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 19), st.integers(0, 4), min_size=1),
        min_size=1,
        max_size=5,
    ),
    st.permutations(range(20)),
    st.integers(1, 6),
    st.sampled_from([1.0, 2.0]),
)
def test_top_k_matches_exhaustive_scoring(posting_lists, doc_ids, k, growth):
    query_terms = np.arange(len(posting_lists))[len(posting_lists) // 4 :]
    scores = {
        doc_ids[doc_index]: sum(
            posting_lists[term].get(doc_index, 0) for term in query_terms
        )
        for doc_index in range(20)
    }
    expected = sorted(
        (pair for pair in scores.items() if pair[1]),
        key=lambda pair: (-pair[1], pair[0]),
    )[:k]
    top_k = make_shard(posting_lists, doc_ids).top(query_terms, k, growth)
    assert list(zip(top_k.ids.tolist(), top_k.scores.tolist(), strict=True)) == expected


def test_best_position_threshold_terminates_earlier_than_sorted_access_threshold():
    tail = dict.fromkeys(range(2, 100), 1)
    shard = make_shard([{0: 50, 1: 20} | tail, {1: 49, 0: 20} | tail], range(100))
    # The first sorted access gives 50 + 49, above the top score of 70, but random access also covers both second positions.
    top_k = shard.top(np.arange(2), 1, growth=1.0)
    assert (top_k.ids.tolist(), top_k.scored) == ([0], 2)


def test_search_continues_when_threshold_equals_kth_score():
    assert make_shard([dict.fromkeys(range(9), 5)], range(9, 0, -1)).top(
        np.arange(1), 2
    ).ids.tolist() == [1, 2]


@pytest.mark.parametrize(
    ("shard_bytes", "block_size", "k"), [(1 << 20, 1000, 50), (4000, 4, 7)]
)
def test_ranking_matches_brute_force_regardless_of_sharding(
    spark, shard_bytes, block_size, k
):
    index = build_index(make_documents(spark, ROWS, 3), shard_bytes)
    matches = search(index, make_queries(spark, QUERIES), k, block_size=block_size)
    assert Counter(rows_of(matches)) == Counter(brute_force_search(ROWS, QUERIES, k))


def test_incrementally_built_index_matches_brute_force(spark, tmp_path):
    for batch in range(3):
        build_index(make_documents(spark, ROWS[batch::3])).write.parquet(
            str(tmp_path), "append"
        )
    matches = search(
        spark.read.parquet(str(tmp_path)), make_queries(spark, QUERIES), 20
    )
    assert Counter(rows_of(matches)) == Counter(brute_force_search(ROWS, QUERIES, 20))


def test_term_in_every_document_has_zero_weight_and_bounded_posting_lists(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "concat('a w', id) AS text"
    )
    index = build_index(docs)
    assert max(rows_of(index.filter("term = 'a'"), "holders"))[0] <= 1 << 16
    matches = search(index, make_queries(spark, [(1, "a"), (2, "a w69999")]), 3)
    assert rows_of(matches, "item_id", "doc_id") == [(2, 69_999)]


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], QUERIES), (ROWS[:5], []), ([(1, None), (2, "!")], QUERIES)],
)
def test_empty_index_or_queries_return_no_rows(spark, rows, queries):
    matches = search(
        build_index(make_documents(spark, rows)), make_queries(spark, queries), 5
    )
    assert (matches.columns, matches.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_benchmark_search_matches_reference_sql(spark):
    data_dir = sample_data_path("sf0.01")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    assert (
        diff_results(
            benchmark_matches(spark, data_dir).toArrow(),
            run_duckdb_query(BEST_MATCHES_SQL, **tables),
        )
        == ""
    )

"""Test the queries against the sample corpus using their production parameters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hourloom.llm import queries
from tests.llm.corpus import tokenizer_file
from tests.support import sample_data_path


def table(name):
    return pd.read_parquet(f"{sample_data_path('sf0.001')}/{name}.parquet")


@pytest.fixture
def run(spark):
    tokenizer_file()
    return lambda query: query(spark, sample_data_path("sf0.001")).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.quality_verdicts, "n_words"),
        (queries.target_likeness, "score"),
        (queries.domain_rates, "domain"),
        (queries.document_classes, "class_id"),
        (queries.packed_pieces, "doc_tokens"),
    ],
)
def test_results_cover_all_documents_and_match_for_duplicates(run, query, column):
    result = table("documents")[["doc_id", "text"]].merge(run(query), "outer", "doc_id")
    assert (
        result[column].notna().all()
        and result.groupby("text")[column].nunique().max() == 1
    )


@pytest.mark.parametrize(
    "query",
    [queries.texts_without_repeated_lines, queries.texts_without_repeated_passages],
)
def test_dedup_removes_most_text_from_duplicate_documents(run, query):
    docs = table("documents").sort_values("doc_id").set_index("doc_id").text
    retained_fraction = run(query).set_index("doc_id").text.str.len() / docs.str.len()
    assert (
        retained_fraction.notna().all()
        and retained_fraction[docs.duplicated() & (docs.str.len() > 500)].max()
        < 0.2
        < retained_fraction.median()
    )


def test_nearest_embedding_scores_match_dot_products(run):
    vectors = table("embeddings").set_index("vec_id").embedding
    neighbours = run(queries.nearest_embeddings)
    assert dict(neighbours.groupby("query_id").size()) == {
        vec_id: 20 for vec_id in vectors.index if vec_id % 20 == 0
    }
    dot_products = [
        vectors[row.query_id].astype(float) @ vectors[row.vec_id]
        for row in neighbours.itertuples()
    ]
    assert np.allclose(neighbours.score, dot_products)


def test_renders_all_turns_of_retained_conversations(run):
    chats = run(queries.training_chats).set_index("conv_id")
    assert (
        len(chats)
        and (
            table("conversations").groupby("conv_id").size()[chats.index]
            == chats.n_turns
        ).all()
    )

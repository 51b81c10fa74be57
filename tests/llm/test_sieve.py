from __future__ import annotations

from collections import Counter

import pytest

from hourloom.llm.documents import document_key, with_texts
from hourloom.llm.sieve import BLOOM_FILTER_WORDS, bloom_filter_join
from tests.llm.corpus import make_documents, create_summary_df

ROWS = [(key, f"row {key}", 0) for key in [*range(-200, 200), 6, 6, None]]
LOOKUP = [(key, f"label {key}") for key in [*range(-300, 300, 3), 6, None]]


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS])
@pytest.mark.parametrize("lookup", [LOOKUP, []], ids=["filled", "empty"])
def test_bloom_filter_join_matches_inner_join_regardless_of_filter_size(
    spark, lookup, words
):
    df = create_summary_df(spark, ROWS, "id bigint, word string, bits int")
    joined = bloom_filter_join(
        df, create_summary_df(spark, lookup, "id int, label string"), "id", words
    )
    expected = [
        (*row, label)
        for row in ROWS
        for key, label in lookup
        if key is not None and key == row[0]
    ]
    assert joined.columns == ["id", "word", "bits", "label"]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


def test_with_texts_joins_on_document_key_without_duplicating_rows(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (1, "other"), (2, None), (None, "b"), (3, "other")]
    )
    doc_keys = (
        docs.filter("text IS DISTINCT FROM 'other'")
        .select(document_key().alias("key"), "doc_id")
        .distinct()
    )
    assert Counter(map(tuple, with_texts(doc_keys, docs).collect())) == Counter(
        [(1, "a"), (2, ""), (None, "b")]
    )

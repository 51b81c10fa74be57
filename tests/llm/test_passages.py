from __future__ import annotations

from collections import defaultdict

import pytest

from hourloom.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    preserves_conflicting_columns,
    shingle_counts,
    brute_force_components,
)
from tests.support import rows_of

TEXT_GENERATOR = TextGenerator(5)
PARAGRAPH = TEXT_GENERATOR.text(45)
SHORT = TEXT_GENERATOR.text(10)
PASSAGE = TEXT_GENERATOR.text(51)
OWN = TEXT_GENERATOR.text(30)
INTRO = TEXT_GENERATOR.text(40)
OUTRO = TEXT_GENERATOR.text(40)
LONG = TEXT_GENERATOR.text(40_000)
CHAIN = [TEXT_GENERATOR.text(100)]
CHAIN += [TEXT_GENERATOR.edited(CHAIN[0], 20, 60)]
CHAIN += [TEXT_GENERATOR.edited(CHAIN[1], 40, 80)]
SURROUNDING_TEXTS = {
    20 + i: (f"{TEXT_GENERATOR.text(60)} in{i}", f"out{i} {TEXT_GENERATOR.text(70)}")
    for i in range(20)
}
TEXTS = {
    0: f"{PARAGRAPH}\n{SHORT}",
    1: f"{INTRO}\n\n{PARAGRAPH.upper()}\n{OUTRO}",
    2: f"{TEXT_GENERATOR.edited(PARAGRAPH, 0)}\né {TEXT_GENERATOR.text(5)}",
    3: f"{TEXT_GENERATOR.text(30)}\n{SHORT}",
    4: f"{OWN}\nbetween\n{OWN}\n",
    **dict(enumerate(CHAIN, 5)),
    8: None,
    9: "",
    10: LONG,
    11: TEXT_GENERATOR.edited(LONG, 39_000),
    None: PARAGRAPH,
    **{
        doc_id: f"{before} {PASSAGE} {after}"
        for doc_id, (before, after) in SURROUNDING_TEXTS.items()
    },
}


@pytest.fixture(scope="module")
def result(spark):
    rows = remove_repeated_passages(
        make_documents(spark, [*TEXTS.items(), (0, TEXTS[0])])
    ).collect()
    assert len(rows) == len(TEXTS) and preserves_conflicting_columns(rows)
    return {row.doc_id: row for row in rows}


def test_preserves_first_occurrences_and_clean_documents(result):
    unchanged = {
        doc_id: row.passages.has_repeat
        for doc_id, row in result.items()
        if row.text == TEXTS[doc_id]
    }
    assert unchanged == {
        0: True,
        3: False,
        5: True,
        8: False,
        9: False,
        10: True,
        20: True,
    }


def test_removes_exact_and_near_duplicate_paragraphs(result):
    assert (result[1].text, result[1].passages.removed) == (
        f"{INTRO}\n\n{OUTRO}",
        [(40, 85)],
    )
    assert result[2].text == TEXTS[2].split("\n")[1]
    assert result[4].text == f"{OWN}\nbetween"
    assert [result[doc_id].text for doc_id in (6, 7, 11, None)] == [""] * 4
    assert result[11].passages.n_removed_words == 40_000


def test_removes_repeated_passage_and_preserves_surrounding_text(result):
    for doc_id, (before, after) in list(SURROUNDING_TEXTS.items())[1:]:
        row = result[doc_id]
        assert (row.text, row.passages.n_removed_words, row.passages.removed) == (
            f"{before} {after}",
            51,
            [(61, 112)],
        )


def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark):
    generator = TextGenerator(6)
    source = [*generator.words(500), *["ha"] * 40, *generator.words(500)]
    texts = []
    for doc_id in range(60):
        words = [f"own{doc_id}x{position}" for position in range(40)]
        for position in (40, 20, 0):
            start = generator.random.randrange(len(source))
            words[position:position] = source[
                start : start + generator.random.choice([0, 13, 24, 25, 26, 37, 48, 70])
            ]
        texts.append(words)
    ngrams_by_doc = [
        [tuple(words[start : start + 25]) for start in range(len(words) - 24)]
        for words in texts
    ]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, ngrams in enumerate(ngrams_by_doc):
        for ngram in ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)

    rows = sorted(
        remove_repeated_passages(
            make_documents(spark, enumerate(map(" ".join, texts)))
        ).collect()
    )
    for row, words, ngrams in zip(rows, texts, ngrams_by_doc, strict=True):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if min(doc_ids_by_ngram[ngram]) < row.doc_id
            for offset in range(25)
        }
        assert row.text.split() == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert row.passages.n_removed_words == len(removed_positions)
        assert row.passages.has_repeat == any(
            len(doc_ids_by_ngram[ngram]) > 1 for ngram in ngrams
        )


def test_paragraph_clusters_match_brute_force(spark):
    generator = TextGenerator(9)
    originals = [generator.text(120) for _ in range(8)]
    texts = [
        generator.edited(text, *generator.random.sample(range(120), edits))
        for edits in range(5)
        for text in originals
    ]
    shingles = [set(shingle_counts(text)) for text in texts]

    def is_similar(left, right):
        return len(shingles[left] & shingles[right]) >= 0.8 * len(
            shingles[left] | shingles[right]
        )

    cluster_ids = brute_force_components(list(range(len(texts))), is_similar)
    reports = dict(
        remove_repeated_passages(make_documents(spark, enumerate(texts)))
        .select("doc_id", "passages")
        .collect()
    )
    assert {doc_id: report.n_paragraph_words for doc_id, report in reports.items()} == {
        doc_id: 0 if cluster_ids[doc_id] == doc_id else 120 for doc_id in cluster_ids
    }
    assert 8 < len(set(cluster_ids.values())) < 32 and any(
        report.n_run_words for report in reports.values()
    )


def test_compares_texts_with_duplicate_or_null_ids_and_overwrites_report_column(spark):
    shared_passages = {1: PASSAGE, None: OWN}
    docs = make_documents(
        spark,
        [
            (
                doc_id,
                f"{TEXT_GENERATOR.text(60)} {marker} {shared_passages[doc_id]} {marker}",
            )
            for doc_id in shared_passages
            for marker in "ab"
        ],
    )
    result = remove_repeated_passages(docs.withColumn("passages", docs.lang))
    assert rows_of(result, "doc_id", "passages.n_run_words") == [
        (None, 0),
        (None, 30),
        (1, 0),
        (1, 51),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []

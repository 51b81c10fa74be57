from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from hourloom.llm.language import (
    TrainingConfig,
    fit_temperature,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import rows_of

TEXT_GENERATOR = TextGenerator(7)
LANGS = ["en", "en", "en", "de", "fr", "es"]


def labelled(repeats):
    return [
        (doc_id, TEXT_GENERATOR.text(5 + doc_id % 60, lang), lang)
        for doc_id, lang in enumerate(LANGS * repeats)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled(60)
    rows += [rows[0], (900, None, "xx"), (901, "123", "yy"), (902, "no label", None)]
    return fit_language_model(
        make_documents(spark, rows),
        TrainingConfig(max_examples=300, shard_examples=100),
    )


def test_sparse_model_identifies_held_out_texts(spark, model):
    rows = labelled(20)
    predicted = rows_of(
        identify_languages(
            make_documents(spark, [(doc_id, text, "zz") for doc_id, text, _ in rows]),
            model,
        )
    )
    assert [lang for _, lang, _ in predicted] == [lang for _, _, lang in rows]
    assert 0.9 < np.mean([score for _, _, score in predicted]) < 1
    assert model.languages == ["de", "en", "es", "fr"]
    assert (model.weights == 0).any() and len(model.weights) < 2 * np.count_nonzero(
        model.features.idf
    )


def test_handles_edge_case_rows(spark, model):
    mostly_german_text = (
        f"{TEXT_GENERATOR.text(500)} {TEXT_GENERATOR.text(50_000, 'de')}"
    )
    rows = [
        (None, "schung"),
        (1, None),
        (2, ""),
        (3, "12 + 3 !"),
        (4, mostly_german_text),
        (4, mostly_german_text),
        (5, "中文"),
    ]
    predicted = rows_of(identify_languages(make_documents(spark, rows), model))
    assert [row[:2] for row in predicted[:6]] == [
        (None, "de"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "de"),
        (4, "de"),
    ]
    assert (
        predicted[1][2] == 0
        and predicted[6][1] in model.languages
        and predicted[6][2] < 0.9
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_empty_and_single_row_inputs(spark, model):
    empty_df = make_documents(spark, [])
    single_row_df = make_documents(spark, [(1, "thing")])
    assert identify_languages(empty_df, model).collect() == []
    assert rows_of(identify_languages(single_row_df, fit_language_model(empty_df))) == [
        (1, "und", 0)
    ]
    assert rows_of(
        identify_languages(single_row_df, fit_language_model(single_row_df))
    ) == [(1, "en", 1)]


def test_supports_300_languages(spark):
    def make_text(lang_index):
        alphabet = [chr(0x4E00 + 4 * lang_index + offset) for offset in range(4)]
        return "".join(TEXT_GENERATOR.random.choices([" ", *alphabet], k=60))

    train, test = (
        [
            (doc_id, make_text(doc_id % 300), f"l{doc_id % 300}")
            for doc_id in range(size)
        ]
        for size in (900, 300)
    )
    predicted = identify_languages(
        make_documents(spark, test), fit_language_model(make_documents(spark, train))
    )
    assert rows_of(predicted, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in test
    ]


def test_scores_match_dense_softmax_and_ties_break_alphabetically(spark, model):
    dense_weights = np.zeros((len(model.features.idf), len(model.languages)))
    dense_weights[
        np.repeat(np.arange(len(dense_weights)), np.diff(model.cells.bounds)),
        model.cells.labels,
    ] = model.weights
    rows = [
        (doc_id, TEXT_GENERATOR.text(2, lang) + " " + TEXT_GENERATOR.text(2))
        for doc_id, lang in enumerate(LANGS * 3)
    ]
    for doc_id, lang, score in rows_of(
        identify_languages(make_documents(spark, rows), model)
    ):
        feature_indices, values = model.features.vector(rows[doc_id][1])
        exp_logits = np.exp(values @ dense_weights[feature_indices] / model.temperature)
        assert (lang, score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4),
        )
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert rows_of(
        identify_languages(make_documents(spark, rows[:1]), zero_weight_model)
    ) == [(0, "de", 0.25)]

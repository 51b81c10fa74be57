from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from hourloom.llm.cross_entropy import cross_entropy_difference
from hourloom.llm.kneser_ney import text_fold
from hourloom.storage import materialize
from tests.llm.corpus import TextGenerator, make_documents, tokenizer_file
from tests.llm.test_kneser_ney import ReferenceModel

TEXT_GENERATOR = TextGenerator(2)
TEXTS = [TEXT_GENERATOR.text(80, lang) for lang in ["en", "de"] * 20] + [
    None,
    "",
    TEXT_GENERATOR.text(8000, "de"),
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[2])]
TARGET_ROWS = ROWS[:20:2]


@pytest.fixture(scope="module")
def scores(spark):
    return cross_entropy_difference(
        make_documents(spark, ROWS),
        make_documents(spark, TARGET_ROWS),
        tokenizer_file(),
    ).collect()


def test_entropies_match_out_of_fold_reference_models(spark, scores):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {
        text: tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in TEXTS
    }
    folds = dict(make_documents(spark, ROWS).select("text", text_fold()).collect())
    target, background = (
        [
            ReferenceModel(
                [ids[text] for _, text in rows if folds[text] != fold], 2, 49408
            )
            for fold in (0, 1)
        ]
        for rows in (TARGET_ROWS, ROWS)
    )
    assert len(scores) == len(ROWS)
    for row in scores:
        text = dict(ROWS)[row.doc_id]
        target_entropy, background_entropy = (
            models[folds[text]].bits(ids[text]) / (len(ids[text]) + 1)
            for models in (target, background)
        )
        assert row[1:] == pytest.approx(
            (
                len(ids[text]) + 1,
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            ),
            abs=1e-4,
        )


def test_unseen_in_domain_documents_score_lowest(scores):
    score_by_id = {row.doc_id: row.score for row in scores}
    assert max(score_by_id[i] for i in range(20, 40, 2)) < min(
        score_by_id[i] for i in range(1, 40, 2)
    )


def test_steps_use_at_most_one_python_worker_per_task(spark, monkeypatch):
    worker_counts = []

    def materialize_spy(df, folder):
        worker_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("InArrow")
        )
        return materialize(df, folder)

    monkeypatch.setattr("hourloom.llm.steps.materialize", materialize_spy)
    cross_entropy_difference(
        make_documents(spark, ROWS[:4]),
        make_documents(spark, ROWS[:2]),
        tokenizer_file(),
    )
    assert max(worker_counts) == 1


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    assert (
        cross_entropy_difference(empty_df, empty_df, tokenizer_file()).collect() == []
    )
    (row,) = cross_entropy_difference(
        make_documents(spark, ROWS[:1]), empty_df, tokenizer_file()
    ).collect()
    assert 2**row.target_entropy == pytest.approx(49409)

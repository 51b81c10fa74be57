from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from hourloom.llm import queries
from hourloom.llm.steps import checkpoint_step
from hourloom.session import create_summary_df
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    preserves_conflicting_columns,
    tokenizer_file,
)
from tests.support import rows_of

TEXT_GENERATOR = TextGenerator(8)
LANGS = ["en", "en", "en", "en", "de", "fr", "es"] * 8
CLEAN_ROWS = [
    (doc_id, f"{TEXT_GENERATOR.text(90, lang)}\n{TEXT_GENERATOR.text(90, lang)}", lang)
    for doc_id, lang in enumerate(LANGS)
]
UNIQUE_LINE = TEXT_GENERATOR.text(60)
MANY_LINES = "\n".join(TEXT_GENERATOR.text(30) for _ in range(12))
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[3],
    (100, None),
    (101, ""),
    (102, CLEAN_ROWS[0][1]),
    (103, f"{UNIQUE_LINE}\n{CLEAN_ROWS[1][1]}."),
    (104, TEXT_GENERATOR.edited(CLEAN_ROWS[2][1], 30, 130)),
    (105, TEXT_GENERATOR.text(4000), None),
    (None, TEXT_GENERATOR.text(80)),
    (106, MANY_LINES),
    (107, TEXT_GENERATOR.edited(MANY_LINES, 100)),
    (
        108,
        f"{TEXT_GENERATOR.text(19)}\n{CLEAN_ROWS[7][1].splitlines()[0]}\n{CLEAN_ROWS[8][1].splitlines()[0]}",
    ),
]


def write_corpus(spark, folder, rows):
    tokenizer_file()
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, 1, 0) for doc_id, *_ in rows[:28]] + [
        (0, None, None),
        (None, 0, 0),
    ]
    create_summary_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def stages(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = checkpoint_step(stage(spark, docs, folder))
        results[name] = docs.collect()
        assert name == "packing" or (
            docs.dtypes == input_docs.dtypes
            and preserves_conflicting_columns(results[name])
        )
    return results


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_stage_drops_only_expected_rows(stages):
    assert ids(ROWS) - ids(stages["quality_rules"]) == {100: 1, 101: 1}
    assert ids(stages["quality_rules"]) - ids(stages["line_dedup"]) == {
        3: 1,
        102: 1,
        108: 1,
    }
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == {104: 1, 107: 1}
    assert [
        (row.text, row.n_chars) for row in stages["near_dedup"] if row.doc_id == 103
    ] == [(UNIQUE_LINE, len(UNIQUE_LINE))]


def test_mixing_upsamples_minority_languages_and_every_copy_is_packed(stages):
    before, after = (
        Counter(row.lang for row in stages[name]) for name in ("near_dedup", "mixing")
    )
    assert after["en"] < before["en"] and after["es"] > before["es"]
    assert ids(piece for piece in stages["packing"] if piece.start == 0) == ids(
        stages["mixing"]
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in stages["packing"])


@pytest.mark.parametrize(
    ("name", "expected"),
    [("line_dedup", 4), ("near_dedup", 3), ("mixing", 4), ("packing", 4)],
)
def test_downstream_stage_handles_null_and_empty_texts_and_reused_ids(
    spark, folder, name, expected
):
    docs = make_documents(
        spark,
        [
            (100, None),
            (101, ""),
            (106, TEXT_GENERATOR.text(40)),
            (107, TEXT_GENERATOR.text(40)),
        ],
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_language_training_excludes_held_out_documents(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, *_ in CLEAN_ROWS
    }
    rows = [
        (doc_id, text, "hidden" if held_out[doc_id] else lang)
        for doc_id, text, lang in CLEAN_ROWS
    ]
    predicted = queries.document_languages(spark, write_corpus(spark, tmp_path, rows))
    assert rows_of(predicted, "doc_id", "held_out", "lang_pred") == [
        (i, held_out[i], lang) for i, _, lang in CLEAN_ROWS
    ]

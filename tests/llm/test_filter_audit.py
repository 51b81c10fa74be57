from __future__ import annotations

import hashlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from hourloom.llm.filter_audit import FILTER_ORDERS_SQL, FilterAudit, text_filters
from hourloom.llm.queries import filter_orders
from hourloom.session import create_summary_df
from tests.llm.corpus import TextGenerator, run_duckdb_query
from tests.support import diff_results, rows_of, sample_data_path

TEXT_GENERATOR = TextGenerator(11)
CONFLICTING_FIELDS = dict.fromkeys(
    ("id", "mask", "part", "digest", "group", "n", "good", "toxic"), pa.bool_()
)
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    | CONFLICTING_FIELDS
)
HUNDRED_WORDS = " ".join(f"w{i}" for i in range(100))
TEXTS = [
    *(TEXT_GENERATOR.text(size) for size in (5, 199, 200, 300, 40_000)),
    f"{HUNDRED_WORDS}\v{HUNDRED_WORDS}",
    f"{HUNDRED_WORDS}\n{HUNDRED_WORDS} w1",
    f"{HUNDRED_WORDS} {HUNDRED_WORDS.upper()} &",
    "ABC" + "é" * 97,
    "ABC" + "😀" * 96,
    "a b | c",
    None,
    "",
]
ROWS = [
    (
        doc_id,
        TEXT_GENERATOR.random.choice(TEXTS),
        TEXT_GENERATOR.random.choice(["en", "fr", None]),
    )
    for doc_id in range(60)
]
ROWS += [
    ROWS[0],
    ROWS[30],
    (0, ROWS[0][1], "tie"),
    (None, ROWS[5][1], ""),
    (None, "no id", "en"),
]
LABELS = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(0, 70, 5)] + [
    (1, None, 1),
    (None, 1, 1),
]


def write_corpus(folder, rows):
    folder.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


def make_labels(spark, rows=()):
    return create_summary_df(spark, rows, "doc_id bigint, quality int, toxic int")


def failed_filters(doc_id, text, rows):
    words = text.encode().split()
    matching_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = [
        len(words) < 200,
        2 * len(set(words)) < len(words),
        100 * sum("A" <= char <= "Z" for char in text) > 3 * len(text),
        set(text) & set("#$%&*|"),
        any(doc_id is None or other_id < doc_id for other_id in matching_ids),
    ]
    return {
        filter_id
        for filter_id, failed in zip("ABCDE", failure_flags, strict=True)
        if failed
    }


def brute_force_audit(rows, labels):
    labels_by_id = {doc_id: flags for doc_id, *flags in labels if doc_id is not None}
    report = []
    evaluated = [
        (
            lang or "",
            failed_filters(doc_id, text or "", rows),
            *labels_by_id.get(doc_id, (0, 0)),
        )
        for doc_id, text, lang in rows
    ]
    for group in {doc[0] for doc in evaluated}:
        docs, steps, shapley = (
            [doc[1:] for doc in evaluated if doc[0] == group],
            [],
            Counter(),
        )
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed, remaining = [
                    doc for doc in remaining if filter_id in doc[0]
                ], [doc for doc in remaining if filter_id not in doc[0]]
                failure_sets = [
                    failures for failures, *_ in docs if filter_id in failures
                ]
                removed_by_label = [
                    sum(doc[label_index] == 1 for doc in removed)
                    for label_index in (1, 2)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({filter_id}),
                    *removed_by_label,
                )
                steps.append((group, "".join(order), step, *counts))
                shapley[filter_id] += len(removed)
        report += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return sorted(report)


def test_audit_of_shuffled_files_matches_brute_force(spark, tmp_path):
    shuffled = TEXT_GENERATOR.random.sample(ROWS, len(ROWS))
    for file_index in range(4):
        corpus = write_corpus(tmp_path / "corpus", shuffled[file_index::4])
    audit = FilterAudit(spark, text_filters(), "E")
    audit.update(corpus, make_labels(spark, LABELS))
    assert rows_of(audit.report()) == brute_force_audit(ROWS, LABELS)
    assert not audit.changes().filter("n < 0").isEmpty()


def test_late_smaller_id_retracts_canonical_document_exactly_once_after_crash(
    spark, tmp_path
):
    def update(*rows):
        audit = FilterAudit(
            spark, {"S": length("text") < 2}, "C", str(tmp_path / "audit")
        )
        corpus = (
            write_corpus(tmp_path / "corpus", rows)
            if rows
            else str(tmp_path / "corpus")
        )
        audit.update(corpus, make_labels(spark, [(7, 1, 0), (3, 1, 0), (3, 0, 1)]))
        return rows_of(audit.counters())

    assert update((7, "x", "en")) == [("en", 1, True, False, 1)]
    expected = [
        ("en", 3, False, False, 1),
        ("en", 3, True, False, 1),
        ("fr", 1, False, True, 1),
    ]
    assert update((3, "x", "fr"), (9, "x", "en")) == expected
    # Simulate a crash after the batch's changes are written but before the checkpoint commit.
    for commit_file in (tmp_path / "audit" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    assert update() == expected


@pytest.mark.parametrize(
    ("letters", "copies"), [("BA", "C"), ("A", "C"), ("AB", "B"), (["A", "B,"], "C")]
)
def test_rejects_filter_ids_incompatible_with_stored_masks(
    spark, tmp_path, letters, copies
):
    FilterAudit(spark, dict.fromkeys("AB", lit(True)), "C", str(tmp_path))
    with pytest.raises(ValueError, match="filter"):
        FilterAudit(spark, dict.fromkeys(letters, lit(True)), copies, str(tmp_path))


def test_state_is_partitioned_for_final_corpus_size(spark, tmp_path):
    corpus = write_corpus(
        tmp_path / "corpus",
        [(doc_id, str(doc_id % 100), "en") for doc_id in range(150)],
    )
    audit = FilterAudit(spark, {}, "C", str(tmp_path / "audit"), final_bytes=100 << 40)
    audit.update(corpus, make_labels(spark))
    assert rows_of(audit.report(), "kept", "removed") == [(100, 50)]
    assert audit.changes().filter("mask = 0").count() == 100


def test_deduplicates_heavily_skewed_text(spark, tmp_path):
    docs_df = spark.range(90_000, numPartitions=3)
    docs_df = docs_df.selectExpr(
        "90000 - id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id)) AS text",
        "'en' AS lang",
    )
    docs_df.write.parquet(str(tmp_path / "corpus"))
    audit = FilterAudit(spark, {}, "C")
    audit.update(str(tmp_path / "corpus"), make_labels(spark))
    assert rows_of(audit.report(), "kept", "removed") == [(60_001, 29_999)]


def test_md5_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    # A published MD5 collision in which the texts differ by one letter.
    texts = [
        f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
        for letter in "AEE"
    ]
    assert len({hashlib.md5(text.encode()).digest() for text in texts}) == 1
    audit = FilterAudit(spark, {}, "C")
    audit.update(
        write_corpus(tmp_path / "corpus", list(enumerate(texts))), make_labels(spark)
    )
    assert rows_of(audit.report(), "kept", "removed") == [(2, 1)]


def test_empty_corpus_produces_empty_report(spark, tmp_path):
    audit = FilterAudit(spark, text_filters(), "E")
    audit.update(write_corpus(tmp_path / "corpus", []), make_labels(spark))
    assert audit.report().isEmpty()


def test_single_file_audit_matches_reference_sql(spark):
    folder = sample_data_path("sf0.01")
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    }
    assert (
        diff_results(
            filter_orders(spark, folder).toArrow(),
            run_duckdb_query(FILTER_ORDERS_SQL, **tables),
        )
        == ""
    )

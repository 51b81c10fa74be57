from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from hourloom.llm.quality import QualityRules, assess_quality
from tests.llm.corpus import TextGenerator, make_documents

TEXT_GENERATOR = TextGenerator(1)
CLEAN_ROWS = [
    (doc_id, TEXT_GENERATOR.text(25 + 3 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 60)
]
REPEATED_PHRASE = TEXT_GENERATOR.text(9)
# Synthetic test data with deliberately malformed texts.
EDGE_CASE_ROWS = {
    "gibberish": (
        200,
        " ".join(f"{TEXT_GENERATOR.random.getrandbits(24):x}" for _ in range(80)),
        "en",
    ),
    "wrong language": (201, TEXT_GENERATOR.text(120, "de"), "en"),
    "null": (203, None, "en"),
    "empty": (204, "", "en"),
    "blank": (205, " \n\t\n \n", "en"),
    "repetitive": (
        206,
        f"{REPEATED_PHRASE}\n{REPEATED_PHRASE}\n \n \n{TEXT_GENERATOR.text(30)}",
        "en",
    ),
    "one word over and over": (207, "spam " * 5000, "en"),
    "odd spaces and symbols": (208, "a b\x0bc\x1cd <e> #f\r\n😀 \x00|\n😀 \x00|", "en"),
    "very long": (209, TEXT_GENERATOR.text(60_000), "en"),
    "no language": (210, TEXT_GENERATOR.text(50, "fr"), None),
    "no id": (None, TEXT_GENERATOR.text(50), "en"),
    "just within the rules": (
        211,
        "a " * 9 + " ".join(f"w{i}" for i in range(21)),
        None,
    ),
}
ROWS = [*CLEAN_ROWS, CLEAN_ROWS[0], *EDGE_CASE_ROWS.values()]


@pytest.fixture(scope="module")
def verdicts(spark):
    return assess_quality(make_documents(spark, ROWS)).collect()


def brute_force_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_brute_force(verdicts):
    assert Counter(tuple(row[:7]) for row in verdicts) == Counter(
        (i, *brute_force_quality_metrics(text or "")) for i, text, _ in ROWS
    )


def test_clean_documents_pass_and_duplicate_rows_get_same_result(verdicts):
    assert all(row.kept for row in verdicts if row.doc_id in range(len(CLEAN_ROWS)))
    assert len({row for row in verdicts if row.doc_id == 0}) == 1


@pytest.mark.parametrize(
    ("case", "reason"),
    [
        ("gibberish", "high_perplexity"),
        ("wrong language", "high_perplexity"),
        ("null", "too_short"),
        ("empty", "too_short"),
        ("repetitive", "repetitive"),
        ("very long", None),
        ("no language", None),
        ("no id", None),
        ("just within the rules", None),
    ],
)
def test_reports_rejection_reason(verdicts, case, reason):
    (row,) = [row for row in verdicts if row.doc_id == EDGE_CASE_ROWS[case][0]]
    assert (row.reason, row.kept) == (reason, reason is None)


def test_perplexity_bounds_are_computed_per_language(verdicts):
    bounds = {row.doc_id: (row.min_perplexity, row.max_perplexity) for row in verdicts}
    assert (
        bounds[0] == bounds[2] != bounds[1]
        and None not in bounds[EDGE_CASE_ROWS["no language"][0]]
    )


def test_perplexity_bounds_match_formula_and_reject_gibberish_across_sample_sizes(
    spark,
):
    sizes = {"a": 1, "b": 2, "c": 5, "d": 8, "e": 29, "f": 30}
    rules = QualityRules(prior_bytes=0)
    rows = [
        (TEXT_GENERATOR.text(120, "fr"), lang)
        for lang, size in sizes.items()
        for _ in range(size - (size >= 8))
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            rows + [(EDGE_CASE_ROWS["gibberish"][1], lang) for lang in "def"]
        )
    ]
    results = sorted(assess_quality(make_documents(spark, rows), rules).collect())
    assert [row.reason for row in results] == [None] * (len(rows) - 3) + [
        "high_perplexity"
    ] * 3

    log_perplexities = {
        lang: [
            math.log2(row.perplexity) for row in results if rows[row.doc_id][2] == lang
        ]
        for lang in sizes
    }
    quartiles = {
        lang: np.quantile(values, [0.25, 0.75], method="inverted_cdf").round(3)
        for lang, values in log_perplexities.items()
    }
    pooled_iqr = np.average(
        [upper - lower for lower, upper in quartiles.values()],
        weights=list(sizes.values()),
    )
    for row in results:
        size, (lower, upper) = (
            sizes[rows[row.doc_id][2]],
            quartiles[rows[row.doc_id][2]],
        )
        margin = max(
            3 * np.average([upper - lower, pooled_iqr], weights=[size, 10]), 0.1
        ) * (1 + 10 / size)
        assert (row.min_perplexity, row.max_perplexity) == pytest.approx(
            (2 ** (lower - margin), 2 ** (upper + margin))
        )
        assert row.kept == (row.min_perplexity <= row.perplexity <= row.max_perplexity)


def test_rejects_templated_documents_for_low_perplexity(spark):
    template = "Quick brown foxes jump past 12 lazy dogs, "
    template += "while 345 big zebras (mostly calm) graze by Mount Kivu at dusk today"
    rows = [*CLEAN_ROWS[::2], *((300 + i, f"{template} {i}") for i in range(16))]
    reasons = {
        row.doc_id: row.reason
        for row in assess_quality(make_documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, reason in reasons.items() if reason} == set(
        range(300, 316)
    )
    assert reasons[300] == "low_perplexity"


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents(spark, [])).collect() == []

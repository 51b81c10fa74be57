from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from hourloom.llm.lines import deduplicate_lines
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    preserves_conflicting_columns,
)


def within_edit_distance(left, right, max_edits):
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not left or not right or not max_edits:
        return max(len(left), len(right)) <= max_edits
    return any(
        within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(texts, max_edits):
    seen_lines, results = [], []
    for text in texts:
        retained_lines = []
        n_exact_duplicates = 0
        n_near_duplicates = 0
        for line in (text or "").split("\n"):
            if line.strip() and line in seen_lines:
                n_exact_duplicates += 1
            elif line.strip() and any(
                within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen_lines
            ):
                n_near_duplicates += 1
            else:
                retained_lines.append(line)
            seen_lines += [line] * bool(line.strip())
        results.append(
            (text and "\n".join(retained_lines), n_exact_duplicates, n_near_duplicates)
        )
    return results


def misspelt_texts(lengths, seed):
    """Generate synthetic texts from random lines over a small alphabet and deliberately corrupted copies of them."""
    rng, lines = random.Random(seed), []
    for length in lengths:
        variants = ["".join(rng.choices("aab é😀", k=length))]
        for _ in range(8):
            line = rng.choice(variants)
            position = rng.choice(
                [0, len(line), len(line) // 2, 31, 32, rng.randint(0, len(line))]
            )
            variants.append(
                line[:position]
                + rng.choice(["", "a", "é", "z"])
                + line[position + rng.randint(0, 1) :]
            )
        lines += variants
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def run_line_dedup(spark, rows, **options):
    result = deduplicate_lines(make_documents(spark, rows), **options).collect()
    assert preserves_conflicting_columns(result)
    return [
        (row.text, *row.lines)
        for row in sorted(
            result, key=lambda row: (row.doc_id is None, row.doc_id, row.text)
        )
    ]


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [
        (0, [3, 40]),
        (1, [*range(1, 20), 31, 32, 33, 47, 48, 63, 64, 65, 96, 1024, 1025, 1090]),
        (2, [1, 2, 5, 16, 33, 34]),
    ],
)
def test_line_dedup_matches_brute_force(spark, edits, lengths):
    texts = [*misspelt_texts(lengths, edits), "abcdefgh\nbacdefgh\nbcdefghi"]
    assert run_line_dedup(
        spark, enumerate(texts), max_edits=edits
    ) == brute_force_line_dedup(texts, edits)


def test_handles_edge_case_rows(spark):
    long_text = TextGenerator().text(20_000)
    separator = "=" * 3000
    texts = [
        None,
        "",
        "first\n\n \nfirst\n",
        "\n \nfirst!\nlast",
        long_text,
        f"{long_text[:70_000]}#{long_text[70_000:]}",
        f"{separator}\n{separator}=",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "last\nnew")]
    assert run_line_dedup(spark, rows) == brute_force_line_dedup(
        [*texts, "last\nnew"], 1
    )


def test_deduplicates_lines_across_documents_with_same_id(spark):
    texts = [
        text
        for text, *_ in run_line_dedup(
            spark, [(1, "shared\none"), (1, "shared\nother")], max_edits=0
        )
    ]
    assert sorted("\n".join(texts).split()) == ["one", "other", "shared"]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from hourloom.llm import kneser_ney
from hourloom.llm.hashing import spark_hash
from hourloom.llm.kneser_ney import NgramEncoder, KneserNey
from hourloom.session import create_summary_df
from tests.llm.corpus import TextGenerator
from tests.support import executed_plan

BOUNDARY_TOKEN = -1


class ReferenceModel:
    """Reference implementation of interpolated modified Kneser-Ney, following the textbook definition."""

    def __init__(self, sequences, order, vocab_size):
        self.order, self.symbols = order, vocab_size
        counts = Counter(
            ngram for sequence in sequences for ngram in self.grams(sequence)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for level in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[level] = [
                0,
                *(self.discount(count_freqs, k) for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_freqs, k):
        if not count_freqs[k] or not count_freqs[1] + count_freqs[2]:
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def grams(self, sequence):
        padded = [BOUNDARY_TOKEN] * (self.order - 1) + list(sequence) + [BOUNDARY_TOKEN]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(sequence) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.symbols + 1)
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / sum(next_counts.values())

    def bits(self, sequence):
        return -sum(
            math.log2(self.probability(ngram)) for ngram in self.grams(sequence)
        )


def test_numpy_hash_matches_spark_xxhash64(spark):
    values = [0, -1, 2**63 - 1, -(2**63), 123456789]
    df = create_summary_df(
        spark, [(7, -3, value) for value in values], "a bigint, b bigint, c bigint"
    )
    assert [row[0] for row in df.select(xxhash64("a", "b", "c")).collect()] == list(
        spark_hash(7, -3, values)
    )


@pytest.mark.parametrize(
    "part_size", [1_000_000, 40], ids=["one shard", "many shards, copies and blocks"]
)
def test_scores_match_reference_models(spark, monkeypatch, part_size):
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 10 * part_size)
    monkeypatch.setattr(kneser_ney, "_QUESTIONS_PER_TASK", part_size // 2)
    generator = TextGenerator()
    corpora = {
        1: [generator.text(60).encode() for _ in range(9)],
        2: [generator.text(40, "de").encode(), b""],
        3: [],
    }
    train_rows = [(model, ids) for model, corpus in corpora.items() for ids in corpus]
    models = KneserNey(
        create_summary_df(spark, train_rows, "model bigint, ids binary"),
        NgramEncoder(4, 256, "u1"),
        part_size,
    )
    texts = [
        corpora[1][0],
        corpora[1][0],
        generator.text(30).encode(),
        b"\x00\xff unseen",
        b"",
    ]
    df = create_summary_df(
        spark,
        [(model, ids) for model in corpora for ids in texts],
        "model bigint, ids binary",
    )
    scored = models.score(df.withColumn("text", col("ids")), {"bits": col("model")})
    assert not re.search(
        r"Exchange[^\n]*\n(?:[^\n]*\n){1,3}[^\n]*FileScan[^\n]*content#",
        executed_plan(scored),
    )
    scored = scored.collect()

    reference = {
        model: ReferenceModel(corpus, 4, 256) for model, corpus in corpora.items()
    }
    assert sum(
        reference[1].probability((*b" th", token))
        for token in range(BOUNDARY_TOKEN, 256)
    ) == pytest.approx(1)
    assert len(scored) == 15
    assert np.allclose(
        [row.bits for row in scored],
        [reference[row.model].bits(row.text) for row in scored],
    )


def test_rejects_ngram_order_that_overflows_integer_encoding():
    with pytest.raises(ValueError, match="from 1 to 3"):
        NgramEncoder(4, 50_000, "<u2")

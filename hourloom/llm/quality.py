"""Quality filtering based on simple text statistics and per-language perplexity bounds.

Byte-level Kneser-Ney models are trained on each language's own documents. Unusually high perplexity
indicates gibberish or text in another language; unusually low perplexity indicates templated text
or filler.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, xxhash64

from hourloom.functions.columns import make_unique_name
from hourloom.llm.documents import document_key, doc_id_from_key, valid_text
from hourloom.llm.hashing import Shingler, hash_words
from hourloom.llm.kneser_ney import NgramEncoder, KneserNey, SequenceSummary, text_fold
from hourloom.llm.steps import checkpoint_step
from hourloom.operators.joins import lookup_join

# Markup and decorative characters that are rare in prose.
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_REPETITION_SHINGLER = Shingler(8)
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STEPS_PER_BIT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of them
    in repeated n-grams.

    The models use n-grams of `order` bytes. Each language's bounds extend `fence` interquartile ranges (IQR),
    and at least `min_margin` bits, beyond its bits-per-byte quartiles. This rejects outliers rather than a
    fixed fraction, so nothing is dropped from a clean corpus.

    Every language gets bounds. Its IQR is shrunk towards the pooled IQR of all languages with a prior weight
    of `prior_documents`, and its margin widens with the ratio of that weight to its document count. Short
    texts give noisy estimates, so each score is smoothed towards the language median with a prior weight
    of `prior_bytes`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    order: int = 4
    fence: float = 3.0
    min_margin: float = 0.1
    prior_documents: int = 10
    prior_bytes: int = 300


def _compute_text_statistics(raw: bytes) -> tuple[int, ...]:
    words = hash_words(raw.split())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ngrams = _REPETITION_SHINGLER.runs(words)
    sorted_ngrams = np.sort(ngrams)
    repeated = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    n_repeat_words = 0
    if len(repeated):
        gaps = np.diff(np.flatnonzero(np.isin(ngrams, repeated)), append=len(words))
        n_repeat_words = int(np.minimum(gaps, _REPETITION_SHINGLER.width).sum())
    n_spaces, n_symbols = (
        len(raw) - len(raw.translate(None, characters))
        for characters in (_SPACES, _SYMBOLS)
    )
    return (
        len(words),
        len(raw.decode()) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def _language_hash() -> Column:
    return xxhash64("lang")


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's `key`, `language`, text statistics, `base_failed`, and total `bits` over `n_bytes` symbols."""
    texts = docs.select(
        document_key().alias("key"),
        _language_hash().alias("language"),
        text_fold().alias("fold"),
        valid_text().cast("binary").alias("ids"),
    )
    encoder = NgramEncoder(rules.order, 256, "u1")
    models = KneserNey(
        texts.select(xxhash64("language", "fold").alias("model"), "ids"), encoder
    )
    metrics = models.score(
        texts.withColumn("n_bytes", encoder.count(col("ids"))),
        {"bits": xxhash64("language", 1 - col("fold"))},
        SequenceSummary(
            _compute_text_statistics,
            f"struct<{', '.join(f'{name} bigint' for name in _STATISTICS)}>",
        ),
    ).select("key", "language", "bits", "n_bytes", "summary.*")
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return checkpoint_step(metrics).withColumn("base_failed", base_failed)


def _compute_entropy_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's `median` and its `lowest` and `highest` accepted values, in bits per byte.

    Quartiles are computed from a histogram, so they do not depend on partitioning.
    """
    entropy_bin = F.round(col("bits") / col("n_bytes") * _STEPS_PER_BIT).alias("step")
    lang_window = Window.partitionBy("language")
    histogram = (
        metrics.filter(~col("base_failed"))
        .groupBy("language", entropy_bin)
        .count()
        .withColumn(
            "share",
            F.sum("count").over(lang_window.orderBy("step"))
            / F.sum("count").over(lang_window),
        )
    )
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("step"))) / _STEPS_PER_BIT
        for quantile in (0.25, 0.5, 0.75)
    )
    quartiles = q1.alias("lower"), median.alias("median"), q3.alias("upper")
    lang_stats = checkpoint_step(
        histogram.groupBy("language").agg(*quartiles, F.sum("count").alias("documents"))
    )

    q1 = col("lower")
    q3 = col("upper")
    n_docs = col("documents")
    prior_weight = rules.prior_documents
    weighted_iqr = F.round((q3 - q1) * _STEPS_PER_BIT).cast("bigint") * n_docs
    pooled_iqr = lang_stats.select(F.sum(weighted_iqr) / F.sum(n_docs)).scalar()
    smoothed_iqr = (
        (weighted_iqr + prior_weight * pooled_iqr)
        / (n_docs + prior_weight)
        / _STEPS_PER_BIT
    )
    margin = greatest(rules.fence * smoothed_iqr, lit(rules.min_margin)) * (
        1 + prior_weight / n_docs
    )
    return lang_stats.select(
        "language",
        "median",
        (q1 - margin).alias("lowest"),
        (q3 + margin).alias("highest"),
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = _compute_quality_metrics(docs, rules)
    bits, n_bytes = col("bits"), col("n_bytes")
    entropy = coalesce(
        (bits + rules.prior_bytes * col("median")) / (n_bytes + rules.prior_bytes),
        bits / n_bytes,
    )
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(entropy < col("lowest"), "low_perplexity")
        .when(entropy > col("highest"), "high_perplexity")
    )
    metrics_with_bounds = lookup_join(
        metrics, checkpoint_step(_compute_entropy_bounds(metrics, rules)), "language"
    )
    return metrics_with_bounds.withColumns({"rate": entropy, "reason": reason})


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a filter decision for each row of `docs` (`doc_id`, `text`, `lang`).

    - `n_words`, `word_chars`: the number of words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line in the text.
    - `n_repeat_words`: the number of words covered by 8-grams that occur more than once in the text.
    - `base_failed`, `kept`, and the rejection `reason`.
    - `perplexity` per byte, and the language's inclusive bounds, `min_perplexity` and `max_perplexity`.

    Null or empty text has no words and is rejected. A null `lang` is treated as a separate language, and null
    ids are preserved. Texts are never truncated. Duplicate rows are counted separately and get the same
    result. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules).select(
        doc_id_from_key("key").alias("doc_id"),
        *_STATISTICS,
        "base_failed",
        col("reason").isNull().alias("kept"),
        "reason",
        F.pow(2.0, "rate").alias("perplexity"),
        F.pow(2.0, "lowest").alias("min_perplexity"),
        F.pow(2.0, "highest").alias("max_perplexity"),
    )


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Filter `docs` to the rows that pass `assess_quality`, preserving all columns."""
    join_key = make_unique_name("row", docs.columns)
    rejected = (
        _apply_quality_rules(docs, rules)
        .filter(col("reason").isNotNull())
        .select(struct("key", "language").alias(join_key))
    )
    keyed_docs = docs.withColumn(
        join_key,
        struct(document_key().alias("key"), _language_hash().alias("language")),
    )
    return lookup_join(keyed_docs, rejected.distinct(), join_key, "left_anti").drop(
        join_key
    )

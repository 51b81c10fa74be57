"""Corpus resampling to target domain weights, using soft domain assignments.

A classifier gives each document a posterior over the domains. Each document then gets a sampling rate
such that every domain's expected token count, summed as rate x tokens x posterior, meets its target.
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hourloom.llm.documents import (
    WHITESPACE_CHAR_CLASS,
    document_key,
    doc_id_from_key,
    with_annotations,
)
from hourloom.llm.steps import (
    deterministic_uniform,
    checkpoint_with_metrics,
    checkpoint_step,
)

# Words are hashed into this many features, which bounds the size of the broadcast weights table.
_NUM_FEATURES = 1 << 16
# Interpolation weight for smoothing each domain's word distribution towards the mean of all domains.
_SMOOTHING = 0.1
# Words in a text are highly correlated, so their evidence is capped at this many independent words.
_EVIDENCE_WORDS = 8
# Regularises the Gram matrix to limit updates for domains with very few tokens.
_DAMPING = 1e-3
_COPIES_PER_CHUNK = 64
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Mixture:
    """Target `weights` per domain, for a total of `tokens` words (defaults to the corpus size).

    Documents are sampled as often as the targets require, unless `max_rate` caps their expected copies.
    Fitting stops when every domain's total changes by less than `tolerance`, as a fraction of the corpus,
    in one step. `seed` controls the sampling.
    """

    weights: Mapping[str, float]
    tokens: int | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or sum(self.weights.values()) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")


def _split_words() -> Column:
    """Split `text` into words. Leading or trailing whitespace yields an empty string; the array is never empty."""
    return split(coalesce("text", lit("")), f"[{WHITESPACE_CHAR_CLASS}]+")


def _hash_feature(word_col: str) -> Column:
    return when(col(word_col) != "", xxhash64(word_col).bitwiseAND(_NUM_FEATURES - 1))


def _fit_classifier(
    examples: DataFrame, domains: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Fit multinomial naive Bayes. Return the domains with training words and their log-probabilities per `feature`."""
    domain_index = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    labelled = examples.select(domain_index.alias("domain"), "text").filter(
        col("domain") >= 0
    )
    words = labelled.select("domain", explode(_split_words()).alias("word")).filter(
        col("word") != ""
    )
    count_cols = [f"n{index}" for index in range(len(domains))]
    counts = words.groupBy(_hash_feature("word").alias("feature")).agg(
        *[
            count_if(col("domain") == index).alias(name)
            for index, name in enumerate(count_cols)
        ]
    )
    counts, totals = checkpoint_with_metrics(
        counts, **{name: F.sum(name) for name in count_cols}
    )
    probs = {
        domain: col(name) / totals[name]
        for domain, name in zip(domains, count_cols, strict=True)
        if totals[name]
    }
    mean = sum(prob / len(probs) for prob in probs.values())
    weights = [
        log((1 - _SMOOTHING) * prob + _SMOOTHING * mean) for prob in probs.values()
    ]
    return list(probs), counts.select(
        "feature", *[weight.alias(f"w{d}") for d, weight in enumerate(weights)]
    )


def _classify(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each document's `key`, `n_tokens` and `posterior`, an array ordered like the weight columns."""
    weight_cols = weights.columns[1:]
    words = (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", "text")
        .select("id", "text_hash", posexplode(_split_words()).alias("position", "word"))
        .withColumn("feature", _hash_feature("word"))
        .join(broadcast(weights), "feature", "left")
    )
    scores = words.groupBy("id", "text_hash").agg(
        count_if(col("position") == 0).alias("rows"),
        F.count("feature").alias("words"),
        array(*[coalesce(F.sum(name), lit(0.0)) for name in weight_cols])
        .cast("array<double>")
        .alias("sums"),
    )
    tokens = (col("words") / col("rows")).cast("bigint")
    scale = least(tokens, lit(_EVIDENCE_WORDS)) / greatest("words", lit(1))
    odds = transform("sums", lambda value: exp((value - array_max("sums")) * scale))
    total = aggregate("odds", lit(0.0), lambda acc, value: acc + value)
    return scores.withColumn("odds", odds).select(
        struct("id", "text_hash").alias("key"),
        tokens.alias("n_tokens"),
        transform("odds", lambda value: value / total).alias("posterior"),
    )


def fit_rates(
    classified: DataFrame, weights: Sequence[float], mixture: Mixture
) -> DataFrame:
    """Add a sampling `rate` in [0, `max_rate`] to rows of `n_tokens` and `posterior`, by projected gradient descent.

    Minimises the squared error between each domain's expected and target token counts, preconditioned by
    the inverse Gram matrix of the posteriors. A step size of 1 then always reduces the loss, and a few
    steps suffice regardless of domain imbalance. Each step is one aggregation over the documents and collects
    only one value per domain to the driver. Infeasible targets are met as closely as the bounds allow.
    """
    tokens = col("n_tokens")
    domains = range(len(weights))
    posterior = [col("posterior")[d] for d in domains]
    gram_exprs = [
        F.sum(tokens * p_i * p_j) for p_i, p_j in product(posterior, repeat=2)
    ]
    corpus_tokens, *gram = classified.agg(F.sum(tokens), *gram_exprs).first()
    if not corpus_tokens or not sum(weights):
        return classified.withColumn("rate", lit(1.0))

    size_ratio = 1.0 if mixture.tokens is None else mixture.tokens / corpus_tokens
    targets = np.array(weights) / sum(weights) * size_ratio
    gram = np.reshape(gram, (len(weights), -1)) / corpus_tokens
    preconditioner = np.linalg.inv(gram + _DAMPING * np.eye(len(weights)))

    initial_rate = min(size_ratio, mixture.max_rate)
    rate = lit(float(initial_rate))
    totals = initial_rate * gram.sum(axis=1)
    for step in count(1):
        gradient = preconditioner @ (totals - targets)
        unclipped_rate = rate - sum(float(gradient[d]) * posterior[d] for d in domains)
        rate = least(greatest(unclipped_rate, lit(0.0)), lit(float(mixture.max_rate)))
        if step % _CHECKPOINT_INTERVAL == 0:
            classified = checkpoint_step(classified.withColumn("rate", rate))
            rate = col("rate")
        with_rates = classified.withColumn("rate", rate)
        expected = with_rates.agg(
            *[F.sum(col("rate") * tokens * prob) / corpus_tokens for prob in posterior]
        ).first()
        max_change = np.abs(np.array(expected) - totals).max()
        totals = np.array(expected)
        if max_change < mixture.tolerance:
            return with_rates


def _build_sampling_plan(
    docs: DataFrame, examples: DataFrame, mixture: Mixture
) -> DataFrame:
    domains, weights = _fit_classifier(examples, sorted(mixture.weights))
    with_rates = fit_rates(
        checkpoint_step(_classify(docs, weights)),
        [mixture.weights[name] for name in domains],
        mixture,
    )
    domain_names = array(*map(lit, domains)).cast("array<string>")
    return with_rates.select(
        "key",
        "n_tokens",
        get(
            domain_names,
            array_position("posterior", array_max("posterior")).cast("int") - 1,
        ).alias("domain"),
        map_from_arrays(domain_names, "posterior").alias("posterior"),
        "rate",
        floor(col("rate") + deterministic_uniform(lit(mixture.seed), "key")).alias(
            "copies"
        ),
    )


def compute_mixing_rates(
    docs: DataFrame, examples: DataFrame, mixture: Mixture
) -> DataFrame:
    """Compute each document's sampling rate, using a classifier fitted on all `examples` (`text`, `domain`).

    Returns `doc_id`, `n_tokens` (word count), the most likely `domain` (ties go to the first by name), the
    `posterior` by domain, the `rate`, and `copies`: the rate after reproducible stochastic rounding.

    Examples with a null or unlisted domain are ignored. The weight of a domain with no training words is
    redistributed to the others; if no weight remains, every rate is 1. Null or empty texts have no tokens and
    a uniform posterior, and null ids stay null. Texts are never truncated. Duplicate rows count as one document
    and produce one row. Other columns are ignored, regardless of name. An empty corpus returns no rows.
    """
    plan = _build_sampling_plan(docs, examples, mixture)
    return plan.select(doc_id_from_key("key").alias("doc_id"), *plan.columns[1:])


def mix_corpus(docs: DataFrame, examples: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the corpus, emitting each document with all its columns `copies` times (see `compute_mixing_rates`).

    The first chunk of copies is generated in the document's own partition. Additional chunks are
    repartitioned across all tasks.
    """
    annotated, annotation_col = with_annotations(
        docs,
        checkpoint_step(
            _build_sampling_plan(docs, examples, mixture).select("key", "copies")
        ),
    )
    annotated = annotated.withColumn(annotation_col, col(annotation_col)["copies"])
    copies = col(annotation_col)
    remaining = explode(
        sequence(copies - _COPIES_PER_CHUNK, lit(1), lit(-_COPIES_PER_CHUNK))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra_chunks = (
        annotated.filter(copies > _COPIES_PER_CHUNK)
        .withColumn(annotation_col, remaining)
        .repartition(num_partitions, "doc_id", annotation_col)
    )
    chunk = array_repeat(lit(True), least(copies, lit(_COPIES_PER_CHUNK)).cast("int"))
    return (
        annotated.union(extra_chunks)
        .withColumn(annotation_col, explode(chunk))
        .drop(annotation_col)
    )

"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013) and an elastic-net penalty. Training runs on
shards of the examples in parallel, and the updates are averaged after each epoch (McDonald et al., 2010). Each
language has weights only for the features in its own examples, so the sample size bounds the model size
regardless of the number of languages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from hourloom.llm.documents import valid_text
from hourloom.llm.hashing import fan_out
from hourloom.llm.steps import deterministic_uniform, checkpoint_with_metrics
from hourloom.llm.workers import make_batched_udf, slices

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_SHARE = 0.125
_TEMPERATURES = np.geomspace(1 / 64, 16, 201)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    N-grams of 1 to `longest_gram` characters are hashed into 2 ** `feature_bits` features. Document
    frequencies are computed over all examples. The weights are fitted on a sample of about `max_examples`
    distinct examples, balanced across languages where the data allows, in shards of `shard_examples`.
    `learning_rate` and `smoothing` are FTRL's alpha and beta; `l1` and `l2` are the regularisation strengths.
    Training stops when an epoch improves the mean loss by less than `tolerance`.
    """

    longest_gram: int = 3
    feature_bits: int = 17
    max_examples: int = 20_000
    shard_examples: int = 1_000
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    tolerance: float = 0.01


@dataclass(frozen=True)
class NgramVectorizer:
    """Extracts hashed character n-gram features from lowercased text, weighted by `idf`."""

    longest_gram: int
    bits: int
    idf: np.ndarray | None = None

    def _hashed(self, text: str) -> np.ndarray:
        code_points = np.maximum(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest_gram):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        return np.concatenate(hashes) >> (32 - self.bits)

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their counts."""
        return np.unique(self._hashed(text), return_counts=True)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalised TF-IDF values."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, values / (math.sqrt(values @ values) or 1.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class SparseWeightIndex(NamedTuple):
    """CSR index of the (feature, language) pairs that have a weight. Feature f spans `bounds[f]:bounds[f + 1]`."""

    bounds: np.ndarray
    labels: np.ndarray
    n_languages: int

    def of(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices for a text's features, and the feature value for each index."""
        starts = self.bounds[features]
        parent_indices, offsets = fan_out(self.bounds[features + 1] - starts)
        return starts[parent_indices] + offsets, values[parent_indices]

    def logits(self, indices: np.ndarray, contributions: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.labels[indices], contributions, self.n_languages
        ).astype(np.float64, copy=False)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per entry of `cells`. The L1 penalty drives many weights to zero."""

    languages: list[str]
    features: NgramVectorizer
    cells: SparseWeightIndex
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, df: DataFrame) -> Column:
        """Return the uncalibrated per-language logits for the `text` column of `df`; null if a text has no letters."""
        broadcast = df.sparkSession.sparkContext.broadcast(
            (self.features.idf, tuple(self.cells), self.weights)
        )
        base_vectorizer = replace(self.features, idf=None)

        def compute_logits(texts):
            idf, index_fields, weights = broadcast.value
            vectorizer = replace(base_vectorizer, idf=idf)
            weight_index = SparseWeightIndex(*index_fields)
            for text in texts:
                if weight_index.n_languages and any(map(str.isalpha, text)):
                    indices, values = weight_index.of(*vectorizer.vector(text))
                    yield weight_index.logits(indices, values * weights[indices])
                else:
                    yield None

        return make_batched_udf(compute_logits, "array<double>")(valid_text())


def _build_weight_index(
    examples: DataFrame, vectorizer: NgramVectorizer, n_languages: int
) -> SparseWeightIndex:
    features_udf = make_batched_udf(
        lambda texts: (vectorizer.counts(text)[0].astype(np.int32) for text in texts),
        "array<int>",
    )
    pairs = (
        examples.select(explode(features_udf("text")).alias("feature"), "label")
        .distinct()
        .toArrow()
    )
    pairs = pairs.sort_by([("feature", "ascending"), ("label", "ascending")])
    bounds = np.searchsorted(
        pairs["feature"].to_numpy(), np.arange((1 << vectorizer.bits) + 1)
    )
    return SparseWeightIndex(bounds, pairs["label"].to_numpy(), n_languages)


def _count_document_frequencies(
    examples: DataFrame, vectorizer: NgramVectorizer
) -> np.ndarray:
    """Count the examples that contain each feature. Each task accumulates into one fixed-size array."""

    def count_partition(batches):
        doc_counts = np.zeros(1 << vectorizer.bits, np.int64)
        for batch in batches:
            for chunk in slices(batch["text"], 4 << 20):
                for text in batch["text"][chunk].to_pylist():
                    doc_counts[vectorizer.counts(text)[0]] += 1
        features = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": features, "documents": doc_counts[features]})

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(1 << vectorizer.bits)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return frequencies


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the regularised cumulative loss.

    As in the FTRL paper, `z` is the linear accumulator and `n` is the sum of squared gradients. A weight is
    zero wherever `abs(z)` does not exceed the L1 penalty.
    """
    thresholded_z = z - np.clip(z, -config.l1, config.l1)
    return -thresholded_z / (
        (config.smoothing + np.sqrt(n)) / config.learning_rate + config.l2
    )


def _train_shard(
    shard: pa.Table,
    vectorizer: NgramVectorizer,
    weight_index: SparseWeightIndex,
    state: np.ndarray,
    config: TrainingConfig,
) -> pa.Table:
    """Run one online epoch from `state` and return the deltas per `cell`, with the total loss in the first row."""
    z, n = state.copy()
    shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
    loss = 0.0
    for text, label in zip(shard["text"], shard["label"].to_pylist(), strict=True):
        indices, values = weight_index.of(*vectorizer.vector(text.as_py()))
        old_z, old_n = z[indices], n[indices]
        weights = _compute_ftrl_weights(old_z, old_n, config)
        errors = _softmax(weight_index.logits(indices, values * weights))
        loss -= math.log(max(errors[label], 1e-30))
        errors[label] -= 1
        gradient = values * errors[weight_index.labels[indices]]
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / config.learning_rate * weights
        )
    z, n = z - state[0], n - state[1]
    updated = np.union1d(np.flatnonzero(z), [0])
    return pa.table(
        {
            "cell": updated,
            "pull": z[updated],
            "square": n[updated],
            "loss": (updated == 0) * loss,
        }
    )


def _train_epochs(
    examples: DataFrame, n_examples: int, model: LanguageModel, config: TrainingConfig
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the mean loss and the weights after each epoch."""
    n_shards = math.ceil(n_examples / config.shard_examples)
    sharded = examples.withColumn("shard", pmod("turn", lit(n_shards))).groupBy("shard")
    state = np.zeros((2, *model.weights.shape), np.float32)
    base_vectorizer = replace(model.features, idf=None)
    while True:
        broadcast = examples.sparkSession.sparkContext.broadcast(
            (model.features.idf, tuple(model.cells), state)
        )

        def train(shard):
            idf, index_fields, initial_state = broadcast.value
            return _train_shard(
                shard,
                replace(base_vectorizer, idf=idf),
                SparseWeightIndex(*index_fields),
                initial_state,
                config,
            )

        deltas = sharded.applyInArrow(
            train, "cell bigint, pull float, square float, loss double"
        )
        sums = (
            deltas.groupBy("cell")
            .agg(*[F.sum(name).alias(name) for name in ("pull", "square", "loss")])
            .toArrow()
        )
        broadcast.unpersist()
        for totals, name in zip(state, ("pull", "square"), strict=True):
            totals[sums["cell"].to_numpy()] += sums[name].to_numpy() / n_shards
        yield sums["loss"].to_numpy().sum() / n_examples, _compute_ftrl_weights(
            *state, config
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    As in Platt scaling, the targets are smoothed by assuming one extra error, so a perfectly classified
    sample does not produce overconfident predictions.
    """
    n_examples, n_languages = logits.shape
    targets = (
        (labels[:, None] == np.arange(n_languages)) * (n_examples + 1) + 1 / n_languages
    ) / (n_examples + 2)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    scored = (
        holdout_df.select("label", model.logits(holdout_df).alias("logits"))
        .toArrow()
        .drop_null()
    )
    if not len(scored):
        return model
    logits = np.array(scored["logits"].to_pylist())
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def fit_language_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the `text` and `lang` columns, skipping examples with a null `lang` or no letters.

    An eighth of the sample is held out to calibrate the temperature. Duplicate rows count towards the
    document frequencies but are deduplicated for training. Empty input yields a model with no languages.
    """
    valid_df = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(col("lang").cast("string"), valid_text().alias("text"))
    counts_by_lang = dict(valid_df.groupBy("lang").count().orderBy("lang").collect())

    vectorizer = NgramVectorizer(config.longest_gram, config.feature_bits)
    frequencies = _count_document_frequencies(valid_df, vectorizer)
    idf = np.where(
        frequencies > 0,
        1 + np.log((1 + sum(counts_by_lang.values())) / (1 + frequencies)),
        0,
    ).astype(np.float32)
    if not counts_by_lang:
        return LanguageModel(
            [],
            replace(vectorizer, idf=idf),
            SparseWeightIndex(np.zeros(0), np.zeros(0), 0),
            np.zeros(0),
        )

    label = (array_position(lit(list(counts_by_lang)), col("lang")) - 1).cast("int")
    class_size = lit([float(count) for count in counts_by_lang.values()])[label]
    sample = valid_df.filter(
        deterministic_uniform("text") * class_size
        < config.max_examples / len(counts_by_lang)
    )
    # Skip the holdout for languages with few examples, which need all of them for training.
    is_holdout = (
        deterministic_uniform(lit("calibration"), "text") < _CALIBRATION_SHARE
    ) & (class_size * _CALIBRATION_SHARE >= 2)
    sample = sample.select(
        label.alias("label"), "text", is_holdout.alias("spared")
    ).distinct()
    sample = sample.withColumn("turn", xxhash64(lit("turn"), "text"))
    sample, metrics = checkpoint_with_metrics(sample, fitted=count_if(~col("spared")))
    train_df = sample.filter(~col("spared")) if metrics["fitted"] else sample
    weight_index = _build_weight_index(train_df, vectorizer, len(counts_by_lang))
    model = LanguageModel(
        list(counts_by_lang),
        replace(vectorizer, idf=idf),
        weight_index,
        np.zeros(len(weight_index.labels), np.float32),
    )

    previous_loss = math.inf
    for loss, weights in _train_epochs(
        train_df, metrics["fitted"] or metrics["n_rows"] or 1, model, config
    ):
        if previous_loss - loss < config.tolerance:
            return _calibrate(replace(model, weights=weights), sample.filter("spared"))
        previous_loss = loss


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning `doc_id`, `lang_pred` and a calibrated probability `score`.

    A text that is null or has no letters is labelled `und` with score 0, as is every text if the model has no
    languages. Ties are broken by language name, ascending. Texts are never truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    max_logit = array_max("logits")
    languages = array(*map(lit, model.languages)).cast("array<string>")
    predicted_lang = get(languages, array_position("logits", max_logit).cast("int") - 1)
    sum_exp = aggregate(
        "logits",
        lit(0.0),
        lambda acc, logit: acc + exp((logit - max_logit) / model.temperature),
    )
    return docs.select("doc_id", model.logits(docs).alias("logits")).select(
        "doc_id",
        coalesce(predicted_lang, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(1 / sum_exp, lit(0.0)).alias("score"),
    )

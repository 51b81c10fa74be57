"""Deduplicate passages: near-duplicate paragraphs, and exact n-gram matches that may cross paragraph boundaries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from hourloom.functions.numbers import null_to_zero
from hourloom.llm.documents import (
    document_key,
    valid_text,
    with_annotations,
    with_texts,
)
from hourloom.llm.hashing import (
    HashedWords,
    Shingler,
    fingerprint,
    odd_constants,
    find_word_bounds,
)
from hourloom.llm.linking import LshBanding, find_duplicate_clusters
from hourloom.llm.sieve import bloom_filter_join
from hourloom.llm.steps import checkpoint_result, checkpoint_step
from hourloom.llm.workers import make_batched_udf
from hourloom.operators.joins import lookup_join, union_with_source

_FEATURES_SCHEMA = """
    starts array<int>, ends array<int>, fingerprints array<bigint>, buckets array<bigint>,
    stretch_starts array<int>, stretch_ends array<int>, seeds array<bigint>, stretches array<bigint>
"""
# Small enough for each batch's arrays to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 17
_HASHES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings.

    Paragraphs (lines) match if their shingles of `shingle_words` words have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, using at most `max_bands`
    join keys per paragraph. Spans shorter than `min_words` are treated as common phrases and kept.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_bands: int = 16
    min_words: int = 25

    def __post_init__(self):
        if self.min_words < self.shingle_words:
            raise ValueError("a passage must have at least the words of one shingle")


class _FeatureExtractor:
    """Computes paragraph MinHash buckets and n-gram segment hashes in a single pass over the texts."""

    def __init__(self, config: PassageDedupConfig):
        self.banding = LshBanding.tuned(
            config.threshold, config.recall, config.max_bands
        )
        self.shingler = Shingler(config.shingle_words)
        self.long_shingler = Shingler(config.min_words)
        self._seeds = Shingler((config.min_words + 1) // 2)
        self._permutations = odd_constants(self.banding.size, stream=1).astype(
            np.uint32
        )

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        hashed = HashedWords(texts)
        width = self.long_shingler.width
        words = hashed.hashes
        line_bounds = hashed.line_bounds.astype(np.int32)
        has_min_words = np.diff(line_bounds) >= width
        starts = line_bounds[:-1][has_min_words]
        ends = line_bounds[1:][has_min_words]
        fingerprints = np.array(
            [fingerprint(words[lo:hi]) for lo, hi in zip(starts, ends, strict=True)],
            np.int64,
        )
        buckets = self.banding.buckets(self._signatures(words, starts, ends))
        ngrams = self.long_shingler.runs(words)
        minimizers = self._seed_of_runs(words)

        paragraph_ranges = pairwise(
            np.searchsorted(starts, hashed.text_bounds).tolist()
        )
        for (doc_start, doc_end), (lo, hi) in zip(
            pairwise(hashed.text_bounds.tolist()), paragraph_ranges, strict=True
        ):
            doc_slice = slice(doc_start, max(doc_start, doc_end - width + 1))
            segments = self._stretches(ngrams[doc_slice], minimizers[doc_slice])
            yield starts[lo:hi] - doc_start, ends[lo:hi] - doc_start, fingerprints[
                lo:hi
            ].ravel(), buckets[lo:hi].ravel(), *segments

    def _signatures(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        shingles = np.append(self.shingler.runs(words).astype(np.uint32), np.uint32(0))
        bounds = np.column_stack([starts, ends - self.shingler.width + 1]).ravel()
        signatures = np.empty((len(starts), self.banding.size), np.uint64)
        batch_size = max(1, _HASHES_PER_BATCH // len(shingles))
        for offset in range(0, self.banding.size, batch_size):
            permuted = np.multiply.outer(
                self._permutations[offset : offset + batch_size], shingles
            )
            signatures[:, offset : offset + batch_size] = np.minimum.reduceat(
                permuted, bounds, axis=1
            )[:, ::2].T
        return signatures

    def _seed_of_runs(self, words: np.ndarray) -> np.ndarray:
        """Compute each n-gram's minimizer (`seed`) by winnowing (Schleimer et al., 2003).

        The minimizer is the smallest hash among the shorter shingles contained in the n-gram. It depends only
        on the n-gram's own words, so identical n-grams have the same minimizer regardless of position.
        """
        min_hashes = self._seeds.runs(words)
        covered = 1
        window_size = self.long_shingler.width - self._seeds.width + 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def _stretches(
        self, runs: np.ndarray, minimizers: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group consecutive n-grams (`runs`) that share a minimizer into segments.

        Return each segment's start and end word offsets, minimizer and hash.
        """
        starts = np.flatnonzero(np.diff(minimizers, prepend=~minimizers[:1])).astype(
            np.int32
        )
        ends = (
            np.flatnonzero(np.diff(minimizers, append=~minimizers[-1:])).astype(
                np.int32
            )
            + self.long_shingler.width
        )
        return (
            starts,
            ends,
            minimizers[starts].view(np.int64),
            np.add.reduceat(runs, starts).view(np.int64),
        )


def _find_repeated_paragraphs(
    docs: DataFrame, features: DataFrame, extractor: _FeatureExtractor, threshold: float
) -> DataFrame:
    """Return paragraphs that have a near duplicate: `key`, `start`, `end`, and whether it occurs `earlier`."""
    shingler = extractor.shingler
    bands = extractor.banding.bands
    paragraph_idx = col("number")
    paragraph_features = features.select(
        "*", posexplode("starts").alias("number", "start")
    ).select(
        struct("key", "start", col("ends")[paragraph_idx].alias("end")).alias("place"),
        col("fingerprints")[2 * paragraph_idx].alias("node"),
        col("fingerprints")[2 * paragraph_idx + 1].alias("check"),
        F.slice("buckets", paragraph_idx * bands + 1, bands).alias("buckets"),
    )

    def shingle_paragraphs(texts, paragraphs_by_doc):
        for words, paragraphs in zip(
            HashedWords(texts).by_text(), paragraphs_by_doc, strict=True
        ):
            yield [
                (
                    para["node"],
                    para["check"],
                    np.unique(shingler.runs(words[para["start"] : para["end"]])).view(
                        np.int64
                    ),
                )
                for para in paragraphs
            ]

    shingle_udf = make_batched_udf(
        shingle_paragraphs,
        "array<struct<node bigint, check bigint, shingles array<bigint>>>",
        _BYTES_PER_BATCH,
    )

    def load_shingle_sets(candidates: DataFrame) -> DataFrame:
        paragraphs = collect_list(
            struct("node", "check", "place.start", "place.end")
        ).alias("paragraphs")
        texts = with_texts(candidates.groupBy("place.key").agg(paragraphs), docs)
        return texts.select(inline(shingle_udf("text", "paragraphs")))

    clusters = find_duplicate_clusters(
        paragraph_features, load_shingle_sets, threshold
    ).filter(col("class_size") > 1)
    return clusters.select("place.*", (col("first") < col("place")).alias("earlier"))


def _find_repeated_ngrams(
    docs: DataFrame, features: DataFrame, shingler: Shingler
) -> DataFrame:
    """Return the spans of n-grams shared between documents, with the same schema as `_find_repeated_paragraphs`.

    Only segments whose minimizer occurs in multiple documents can contain a shared n-gram. Later duplicates
    of a whole segment are flagged directly. Where segments with the same minimizer differ, such as at passage
    boundaries, they are compared n-gram by n-gram in the first document that contains each.
    """
    in_multiple_docs = (F.min(xxhash64("key")) < F.max(xxhash64("key"))).alias("shared")
    doc_aggs = [F.min("key").alias("first"), in_multiple_docs]
    is_shared = col("shared")
    seen_earlier = col("first") < col("key")

    zipped = arrays_zip("stretch_starts", "stretch_ends", "seeds", "stretches")
    occurrences = features.select(
        "key", inline(zipped).alias("start", "end", "seed", "stretch")
    )
    minimizers = occurrences.groupBy("seed").agg(
        in_multiple_docs, (F.min("stretch") < F.max("stretch")).alias("varies")
    )
    candidates = checkpoint_step(
        bloom_filter_join(
            occurrences,
            checkpoint_step(minimizers.filter(is_shared).select("seed", "varies")),
            "seed",
        ).drop("seed")
    )
    segments = checkpoint_step(
        lookup_join(
            candidates, candidates.groupBy("stretch").agg(*doc_aggs), "stretch"
        ).drop("stretch")
    )

    def hash_ngrams(texts, spans_by_doc):
        for words, spans in zip(
            HashedWords(texts).by_text(), map(_merged, spans_by_doc), strict=True
        ):
            starts = [
                np.arange(start, end - shingler.width + 1, dtype=np.int32)
                for start, end in spans
            ]
            hashes = [shingler.runs(words[start:end]) for start, end in spans]
            yield np.concatenate(starts), np.concatenate(hashes).view(np.int64)

    ngram_udf = make_batched_udf(
        hash_ngrams, "starts array<int>, runs array<bigint>", _BYTES_PER_BATCH
    )
    spans = collect_list(struct("start", "end")).alias("spans")
    unresolved = (
        segments.filter(col("varies") & ~seen_earlier).groupBy("key").agg(spans)
    )
    texts = with_texts(unresolved.withColumn("holder", col("key")), docs)
    hashed = checkpoint_step(
        texts.select(
            col("holder").alias("key"), ngram_udf("text", "spans").alias("read")
        )
    )
    ngrams = hashed.select(
        "key", inline(arrays_zip("read.starts", "read.runs")).alias("start", "run")
    )
    ngrams = bloom_filter_join(
        ngrams,
        checkpoint_step(ngrams.groupBy("run").agg(*doc_aggs).filter(is_shared)),
        "run",
    )

    output_cols = ("key", "start", "end", seen_earlier.alias("earlier"))
    ngram_spans = ngrams.withColumn("end", col("start") + shingler.width)
    return (
        segments.filter(is_shared)
        .select(*output_cols)
        .unionByName(ngram_spans.select(*output_cols))
    )


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _find_duplicate_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """For each document with a repeated passage, list the `paragraphs` and n-gram spans (`runs`) seen earlier."""
    spark = docs.sparkSession
    extractor = _FeatureExtractor(config)
    features_udf = make_batched_udf(extractor, _FEATURES_SCHEMA, _BYTES_PER_BATCH)
    features = docs.select(
        document_key().alias("key"), features_udf(valid_text()).alias("survey")
    )
    features = checkpoint_step(features.select("key", "survey.*"))
    matches_by_step = {
        "paragraphs": checkpoint_result(
            spark,
            lambda: _find_repeated_paragraphs(
                docs, features, extractor, config.threshold
            ),
        ),
        "runs": _find_repeated_ngrams(docs, features, extractor.long_shingler),
    }
    duplicate_span = when(col("earlier"), struct("start", "end"))
    span_aggs = [
        collect_list(when(col("step") == step, duplicate_span)).alias(step)
        for step in matches_by_step
    ]
    return union_with_source(matches_by_step, "step").groupBy("key").agg(*span_aggs)


def _remove_spans(
    text: str | None, paragraphs: list[dict] | None, runs: list[dict] | None
) -> tuple | None:
    """Return the text with the word spans removed, the merged spans, and the number of words in `paragraphs`.

    Of the whitespace on either side of a removed span, the side with more newlines is kept.
    """
    if text is None:
        return None
    raw = text.encode()
    spans = _merged(paragraphs + runs)
    word_starts, word_ends = find_word_bounds(raw)
    parts, position = [], 0
    for start, end in spans:
        if start > 0:
            parts.append(raw[position : word_ends[start - 1]])
        if start > 0 and end < len(word_starts):
            separators = (
                raw[word_ends[word_idx - 1] : word_starts[word_idx]]
                for word_idx in (start, end)
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        position = word_starts[end] if end < len(word_starts) else len(raw)
    return (
        b"".join([*parts, raw[position:]]).decode(),
        spans,
        sum(hi - lo for lo, hi in _merged(paragraphs)),
    )


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    report_col: str = "passages",
) -> DataFrame:
    """Remove previously seen passages from `text`, returning one row per document with all its columns.

    Paragraphs that share a MinHash band are verified by exact Jaccard similarity and clustered. Only the
    first in each cluster is kept, even within a single document. A passage pasted into the middle of a
    paragraph barely affects that similarity, so an exact-match pass also removes every n-gram of `min_words`
    words that occurs in an earlier document. This removes verbatim passages in full.
    Matching ignores case and whitespace type.

    The struct column `report_col` replaces any existing column of that name. It contains `has_repeat` (also
    true for a passage's first occurrence), `n_removed_words`, and `removed` (the [start, end) word ranges in
    the original text). Removed words are broken down into `n_paragraph_words`, found by MinHash, and
    `n_run_words`, found only by exact matching.

    Null, empty and short texts are unchanged, and a text with every word removed becomes empty. Texts of any
    length are processed in full. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows are treated as one document. Empty input returns no rows.
    """
    annotated, annotation_col = with_annotations(
        docs,
        checkpoint_result(
            docs.sparkSession, lambda: _find_duplicate_spans(docs, config)
        ),
    )
    spans_type = "array<struct<start int, end int>>"
    remove_udf = make_batched_udf(
        partial(map, _remove_spans),
        f"text string, removed {spans_type}, paragraph_words bigint",
    )
    spans = col(annotation_col)["paragraphs"], col(annotation_col)["runs"]
    result = remove_udf(when(size(concat(*spans)) > 0, valid_text()), *spans).alias(
        "cut"
    )
    annotated = annotated.withColumn(
        annotation_col,
        struct(col(annotation_col).isNotNull().alias("has_repeat"), result),
    )

    removed = coalesce(f"{annotation_col}.cut.removed", array().cast(spans_type))
    n_removed = aggregate(
        removed,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    n_paragraph_words = null_to_zero(f"{annotation_col}.cut.paragraph_words")
    counts = {
        "n_removed_words": n_removed,
        "n_paragraph_words": n_paragraph_words,
        "n_run_words": n_removed - n_paragraph_words,
    }
    report = struct(
        f"{annotation_col}.has_repeat",
        *[n.alias(name) for name, n in counts.items()],
        removed.alias("removed"),
    )
    return annotated.withColumns(
        {"text": coalesce(f"{annotation_col}.cut.text", "text"), report_col: report}
    ).drop(annotation_col)

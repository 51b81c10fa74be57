"""Near-duplicate document detection using DartMinHash signatures of count-weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, substring_index, xxhash64

from hourloom.llm.darts import compute_dart_signatures
from hourloom.llm.documents import (
    document_key,
    doc_id_from_key,
    valid_text,
    with_annotations,
    with_texts,
)
from hourloom.llm.hashing import (
    GOLDEN_RATIO_64,
    HashedWords,
    Shingler,
    fan_out,
    fingerprint,
)
from hourloom.llm.linking import LshBanding, find_duplicate_clusters
from hourloom.llm.sieve import bloom_prefilter
from hourloom.llm.steps import checkpoint_result, checkpoint_step
from hourloom.llm.workers import make_batched_udf
from hourloom.operators.joins import lookup_join

# Fixed per-row cost, in equivalent bytes of text: DartMinHash needs as many darts for a short text as a long one.
_BYTES_PER_SIGNATURE = 8 << 10


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their shingles of `shingle_words` words have a weighted Jaccard similarity
    of at least `threshold`. A pair exactly at the threshold is detected with probability `recall`, and more
    similar pairs with higher probability, using at most `max_bands` join keys per text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_bands: int = 40

    @property
    def banding(self) -> LshBanding:
        return LshBanding.tuned(self.threshold, self.recall, self.max_bands)


def _compute_signatures(
    texts: list[str], shingler: Shingler, banding: LshBanding
) -> Iterator[tuple]:
    words_by_text = HashedWords(texts).by_text()
    elements, counts = zip(
        *(
            np.unique(shingler.shingles(words), return_counts=True)
            for words in words_by_text
        ),
        strict=True,
    )
    set_ids = np.repeat(np.arange(len(texts)), [len(shingles) for shingles in elements])
    signatures = compute_dart_signatures(
        set_ids,
        np.concatenate(elements),
        np.concatenate(counts).astype(float),
        banding.size,
    )
    for words, buckets in zip(words_by_text, banding.buckets(signatures), strict=True):
        yield *fingerprint(words).tolist(), buckets


def _hash_shingle_occurrences(
    texts: list[str], shingler: Shingler
) -> Iterator[np.ndarray]:
    """Hash each shingle occurrence separately, so Jaccard similarity on the hashes equals count-weighted Jaccard."""
    for words in HashedWords(texts).by_text():
        shingles, counts = np.unique(shingler.shingles(words), return_counts=True)
        shingle_indices, occurrence_indices = fan_out(counts)
        yield (
            shingles[shingle_indices]
            + occurrence_indices.view(np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)


def _cluster_documents(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    shingler = Shingler(config.shingle_words)
    banding = config.banding
    signature_udf = make_batched_udf(
        lambda texts: _compute_signatures(texts, shingler, banding),
        "node bigint, check bigint, buckets array<bigint>",
        size=1 << 20,
        row_cost=_BYTES_PER_SIGNATURE,
    )
    shingles_udf = make_batched_udf(
        lambda texts: _hash_shingle_occurrences(texts, shingler),
        "array<bigint>",
        size=1 << 20,
    )

    def add_shingles(candidates: DataFrame) -> DataFrame:
        texts = with_texts(candidates.withColumnRenamed("place", "key"), docs)
        return texts.withColumn("shingles", shingles_udf("text"))

    signatures = docs.select(
        document_key().alias("place"), signature_udf(valid_text()).alias("signature")
    )
    return find_duplicate_clusters(
        checkpoint_step(signatures.select("place", "signature.*")),
        add_shingles,
        config.threshold,
    )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: `doc_id`, `class_id` (the smallest id in its cluster), `class_size` and `kept`.

    A cluster is a connected component of near-duplicate pairs, each verified on the full texts regardless
    of length. Matching ignores case and whitespace type. The first document in each cluster is marked
    `kept`; null ids sort last, and ties on id are broken by text hash.

    A text shorter than one shingle matches only texts with the same words, so all null, empty and blank
    texts form one cluster. Duplicate rows count as one document, other columns are ignored, and empty
    input returns no rows.
    """
    return _cluster_documents(docs, config).select(
        doc_id_from_key("place").alias("doc_id"),
        doc_id_from_key("first").alias("class_id"),
        "class_size",
        (col("place") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, for each cluster found by `cluster_near_duplicates`."""
    duplicates = _cluster_documents(docs, config).filter(col("place") != col("first"))
    annotated, annotation_col = with_annotations(
        docs, duplicates.select(col("place").alias("key"), "first")
    )
    return annotated.filter(col(annotation_col).isNull()).drop(annotation_col)


def drop_near_duplicates_after_trimming(
    docs: DataFrame,
    original_docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Like `drop_near_duplicates`, for documents derived from `original_docs` by removing lines.

    Line deduplication reduces a near duplicate to its edited lines, which no longer resemble the document
    it duplicates. Documents are therefore also clustered by their original texts, keeping only the first
    in each cluster. A document is matched to an original that has the same id and contains its first line.
    Documents with a null id are compared on their current text only.
    """

    def cluster_originals() -> DataFrame:
        clustered = cluster_near_duplicates(original_docs, config).filter(
            col("class_size") > 1
        )
        return clustered.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))

    def hash_lines(texts: DataFrame, line: Column) -> DataFrame:
        candidates = bloom_prefilter(
            texts.select("doc_id", "text"), clusters, "doc_id"
        ).select("doc_id", line.alias("line"))
        return candidates.select(col("doc_id").cast("bigint"), xxhash64("line"))

    clusters = checkpoint_result(docs.sparkSession, cluster_originals)
    first_line = substring_index("text", "\n", 1)
    all_lines = explode(split("text", "\n"))
    matched_docs = hash_lines(docs, first_line).intersect(
        hash_lines(original_docs, all_lines)
    )
    members = checkpoint_step(clusters.join(matched_docs, "doc_id", "left_semi"))
    duplicate_ids = checkpoint_step(
        members.select("doc_id").subtract(
            members.groupBy("class_id").min("doc_id").drop("class_id")
        )
    )
    return lookup_join(
        drop_near_duplicates(docs, config), duplicate_ids, "doc_id", "left_anti"
    )

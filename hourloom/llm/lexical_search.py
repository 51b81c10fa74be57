"""Exact BM25 search in integer arithmetic, over an inverted index that is sharded by document.

Each shard holds a few thousand documents and is indexed within its input partition. Posting lists stay short even
for a term that occurs in every document, so there are no hot keys. Each shard computes its local top k for a block
of queries using the Best Position Algorithm, and those results are merged into the global top k.
"""

from __future__ import annotations

import re
import secrets
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from hourloom.llm.best_position import ImpactLists
from hourloom.llm.documents import to_nullable_id, to_sortable_id, valid_text
from hourloom.llm.steps import checkpoint_step
from hourloom.llm.workers import slices
from hourloom.operators.joins import lookup_join

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Sentinel term that never occurs in a text. Its posting list holds the ids and lengths of all documents in the shard.
_ALL_DOCUMENTS_TERM = ""
_POSTING_LIST_SCHEMA = "shard bigint, term string, holders bigint, occurrences bigint, documents binary, counts binary"
_NUMBER = np.dtype("<u2")
_COUNT = np.dtype("<u4")
_ID = np.dtype("<i8")
_MAX_DOCUMENTS_PER_SHARD = 1 << 16

BEST_MATCHES_SQL = rf"""
WITH rows AS (SELECT row_number() OVER () AS row, * FROM documents),
counts AS (
    SELECT row, doc_id, translate(term, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS term, count(*) AS tf
    FROM (SELECT row, doc_id, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS term FROM rows) GROUP BY ALL
),
asked AS (
    SELECT DISTINCT item_id, translate(term, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS term
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '{TERM_PATTERN}')) AS term FROM benchmark)
),
lengths AS (
    SELECT row, 50 + (50 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS m FROM counts GROUP BY row
),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
),
scores AS (
    SELECT item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (row) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalisation b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def lengths_in_percent(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation factor in percent (100 for an average-length document)."""
        scaled_lengths = [
            self.b_percent * length * n_documents // n_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturated(self, counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term's weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_norms)


def _split_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `values` into a binary array with one element per pair of consecutive `bounds`."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _concat_from_binary(parts: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype).astype(np.int64)


def _build_posting_lists(
    shard_id: int,
    terms: pa.Array,
    bounds: np.ndarray,
    documents: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard_id),
            "term": terms,
            "holders": np.diff(bounds),
            "occurrences": np.add.reduceat(counts, bounds[:-1]),
            "documents": _split_to_binary(documents, bounds),
            "counts": _split_to_binary(counts.astype(_COUNT), bounds),
        }
    )


def _index_shard(
    shard_id: int, ids: np.ndarray, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    normalized = pa.array(
        [
            text.translate(_NORMALIZATION_TABLE).strip() or None
            for text in texts.to_pylist()
        ],
        pa.binary(),
    )
    ids = ids[normalized.is_valid().to_numpy(zero_copy_only=False)]
    if not len(ids):
        return
    tokens = pc.ascii_split_whitespace(normalized.drop_null().view(pa.string()))
    lengths = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
    terms = pc.dictionary_encode(tokens.flatten())
    del normalized, tokens
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(ids) + np.repeat(
        np.arange(len(ids)), lengths
    )
    postings, counts = np.unique(term_doc_keys, return_counts=True)
    bounds = np.searchsorted(postings, np.arange(len(terms.dictionary) + 1) * len(ids))
    yield _build_posting_lists(
        shard_id,
        pa.array([_ALL_DOCUMENTS_TERM]),
        np.array([0, len(ids)]),
        ids.astype(_ID),
        lengths,
    )
    yield _build_posting_lists(
        shard_id,
        terms.dictionary,
        bounds,
        (postings % len(ids)).astype(_NUMBER),
        counts,
    )


def _index_partition(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in slices(
            batch["text"],
            shard_bytes,
            row_cost=1 + shard_bytes // _MAX_DOCUMENTS_PER_SHARD,
        ):
            yield from _index_shard(
                shard_id, batch["id"][chunk].to_numpy(), batch["text"][chunk]
            )
            shard_id += 1
            pa.default_memory_pool().release_unused()


def build_index(docs: DataFrame, shard_bytes: int = 12 << 20) -> DataFrame:
    """Build an inverted index of `docs` (`doc_id`, `text`), in shards of about `shard_bytes` of text.

    The result is checkpointed, and can be saved and searched repeatedly. It forms one `segment` and holds no
    corpus-level statistics, so indexes of later documents can be appended and rank the same as a full rebuild.

    Each row of `docs` is a separate document, including duplicates. Rows whose text is null or has no terms are
    skipped, and texts are never truncated. Other columns are ignored, regardless of their names.
    """
    texts = docs.select(
        to_sortable_id("doc_id").alias("id"), valid_text().cast("binary").alias("text")
    )
    posting_lists = texts.mapInArrow(
        partial(_index_partition, shard_bytes), _POSTING_LIST_SCHEMA
    )
    return checkpoint_step(
        posting_lists.withColumn("segment", lit(secrets.randbits(63)).cast("bigint"))
    )


def _extract_terms() -> Column:
    lowercased = translate(valid_text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def _group_query_terms(queries: DataFrame, block_size: int) -> DataFrame:
    """Collect the ids (`items`) of the queries containing each `term`, per `block` of about `block_size` queries."""
    query_id = to_sortable_id("item_id")
    block_id = pmod(xxhash64(query_id), lit(1 + queries.count() // block_size))
    terms = explode(array_append(array_distinct(_extract_terms()), _ALL_DOCUMENTS_TERM))
    query_terms = queries.select(
        block_id.alias("block"), query_id.alias("item"), terms.alias("term")
    )
    return checkpoint_step(
        query_terms.groupBy("block", "term").agg(collect_set("item").alias("items"))
    )


def _search_shard(
    scoring: Bm25, n_documents: int, n_terms: int, k: int, rows: pa.Table
) -> pa.Table:
    all_docs = rows.filter(pc.field("term") == _ALL_DOCUMENTS_TERM)
    posting_lists = rows.filter(pc.field("term") != _ALL_DOCUMENTS_TERM)
    length_norms = scoring.lengths_in_percent(
        _concat_from_binary(all_docs["counts"], _COUNT), n_documents, n_terms
    )
    sizes = posting_lists["holders"].to_numpy()
    doc_indices = _concat_from_binary(posting_lists["documents"], _NUMBER)
    impacts = scoring.saturated(
        _concat_from_binary(posting_lists["counts"], _COUNT), length_norms[doc_indices]
    )
    impacts *= np.repeat(posting_lists["weight"].to_numpy(), sizes)
    impact_lists = ImpactLists(
        sizes, doc_indices, impacts, _concat_from_binary(all_docs["documents"], _ID)
    )

    queries_by_term = posting_lists["items"].combine_chunks()
    query_ids = queries_by_term.flatten().to_numpy()
    term_indices = pc.list_parent_indices(queries_by_term).to_numpy().astype(np.int64)
    results = [np.zeros((3, 0), np.int64)]
    for query_id in np.unique(query_ids):
        top_k = impact_lists.top(term_indices[query_ids == query_id], k)
        results.append(
            np.stack([np.full(len(top_k.ids), query_id), top_k.ids, top_k.scores])
        )
    return pa.table(
        dict(zip(("item", "id", "score"), np.concatenate(results, axis=1), strict=True))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    block_size: int = 1000,
) -> DataFrame:
    """Find the top `k` indexed documents with a positive score for each query (`item_id`, `text`).

    Returns `item_id`, a 1-based `rank`, `doc_id` and `score`. Each term counts once per query, with a weight of
    floor(1000 * IDF). Ties are broken by ascending id, nulls last.

    Rows of `queries` with the same integer `item_id`, including null, are merged into one query. A query with no
    terms or no matches returns no rows, as does an empty index or query table. Other columns are ignored.
    """
    query_terms = _group_query_terms(queries, block_size)
    term_stats = lookup_join(
        index, query_terms.select("term").distinct(), "term", "left_semi"
    ).groupBy("term")
    term_stats = checkpoint_step(
        term_stats.agg(
            F.sum("holders").alias("df"), F.sum("occurrences").alias("total")
        )
    )
    n_documents, n_terms = term_stats.filter(col("term") == _ALL_DOCUMENTS_TERM).select(
        "df", "total"
    ).first() or (0, 0)

    idf_weight = floor(1000 * ln(lit(2 * n_documents + 2) / (2 * col("df") + 1)))
    weighted_terms = checkpoint_step(
        query_terms.join(term_stats.select("term", idf_weight.alias("weight")), "term")
    )
    candidates = (
        lookup_join(index.drop("occurrences"), weighted_terms, "term", "inner")
        .groupBy("segment", "shard", "block")
        .applyInArrow(
            lambda rows: _search_shard(scoring, n_documents, n_terms, k, rows),
            "item bigint, id bigint, score bigint",
        )
    )
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("score"), "id"))
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.select(
        to_nullable_id("item").alias("item_id"),
        "rank",
        to_nullable_id("id").alias("doc_id"),
        "score",
    )

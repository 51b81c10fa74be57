"""The document schema and key shared by the operators.

A corpus is a table with an integer `doc_id` and a `text` column. Operators read only the columns they
specify, so other columns may have any name. A null text is treated as empty. Documents are keyed
by id and text together: rows that match on both are the same document, while rows that share only
the id are distinct. Documents are ordered by id, nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from hourloom.functions.columns import column, make_unique_name
from hourloom.llm.sieve import bloom_prefilter
from hourloom.llm.steps import checkpoint_step

# Word separators, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"

_NULL_ID_SENTINEL = 2**63 - 1
_KEY_FIELDS = ("id", "text_hash")


def valid_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def to_sortable_id(id_col: str) -> Column:
    """Cast an id column to bigint, replacing nulls with a sentinel that sorts last."""
    return coalesce(col(id_col).cast("bigint"), lit(_NULL_ID_SENTINEL))


def to_nullable_id(id_col: str) -> Column:
    """Convert the sentinel from `to_sortable_id` back to null."""
    return nullif(col(id_col), lit(_NULL_ID_SENTINEL))


def document_key() -> Column:
    """Return a row's document key, a struct of `id` and `text_hash` that sorts in document order."""
    return struct(
        to_sortable_id("doc_id").alias("id"), xxhash64("text").alias("text_hash")
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the `doc_id` from a `document_key` column."""
    return to_nullable_id(f"{key_col}.id")


def with_annotations(
    docs: DataFrame, doc_annotations: DataFrame
) -> tuple[DataFrame, str]:
    """Return one row per document with all its columns plus an annotation struct, and that struct's column name.

    `doc_annotations` has at most one row per `key`; unmatched documents get a null struct. Deduplication
    keeps the row whose other columns sort first. Duplicates are dropped map-side before the shuffle,
    which the join then reuses, so the texts are shuffled only once and there are no hot keys.
    """
    *key_cols, rank_col, annotation_col = (
        make_unique_name(base, docs.columns) for base in (*_KEY_FIELDS, "rank", "found")
    )

    def flatten_key(key: Column) -> list[Column]:
        # Spark would cast struct keys to a common type for the join, and then shuffle the texts again.
        return [
            key[field].alias(name)
            for field, name in zip(_KEY_FIELDS, key_cols, strict=True)
        ]

    tiebreakers = [
        column(name).cast("string") for name in docs.columns if name != "text"
    ]
    row_number = F.row_number().over(Window.partitionBy(key_cols).orderBy(*tiebreakers))
    deduped = (
        docs.select("*", *flatten_key(document_key()))
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
    )
    annotation_struct = struct(
        *[name for name in doc_annotations.columns if name != "key"]
    )
    keyed_annotations = doc_annotations.select(
        *flatten_key(col("key")), annotation_struct.alias(annotation_col)
    )
    return (
        deduped.join(keyed_annotations, key_cols, "left").select(
            *map(column, docs.columns), annotation_col
        ),
        annotation_col,
    )


def with_texts(doc_annotations: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace each annotation's `key` with its document's valid `text`. Expects at most one row per `key`.

    A Bloom filter drops most unannotated texts at scan time, so they are never shuffled.
    """
    doc_annotations = checkpoint_step(doc_annotations)
    texts = docs.select("doc_id", "text", document_key()["id"].alias("id"))
    annotated, annotation_col = with_annotations(
        bloom_prefilter(texts, doc_annotations.select("key.id"), "id").drop("id"),
        doc_annotations,
    )
    return annotated.filter(col(annotation_col).isNotNull()).select(
        f"{annotation_col}.*", valid_text().alias("text")
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except
the last preserve their input columns, including extra columns with any name. Every stage accepts an empty
DataFrame, processes texts of any length without truncation, and passes through a null `lang`, `source` or
`doc_id`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hourloom.functions.columns import make_unique_name
from hourloom.llm.documents import WHITESPACE_CHAR_CLASS
from hourloom.llm.lines import deduplicate_lines
from hourloom.llm.mixing import mix_corpus
from hourloom.llm.near_duplicates import drop_near_duplicates_after_trimming
from hourloom.llm.packing import pack_documents
from hourloom.llm.quality import QualityRules, keep_quality
from hourloom.llm.queries import (
    MIXTURE,
    PACKING,
    TOKENIZER,
    domain_examples,
    piece_digests,
    read_table,
)
from hourloom.llm.steps import checkpoint_result
from hourloom.llm.tokens import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outside their language's perplexity range.

    Duplicate rows are kept or dropped together and are not deduplicated.
    """
    return keep_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and update `n_chars`.

    A document is dropped if this leaves it below the quality rules' minimum word count. Unchanged documents
    are kept, even if null or empty. Duplicate rows are collapsed into one.
    """
    report_col = make_unique_name("lines", docs.columns)
    is_changed = (
        col(report_col)["n_exact_removed"] + col(report_col)["n_near_removed"] > 0
    )
    has_min_words = col("text").rlike(
        rf"\A(?:[{WHITESPACE_CHAR_CLASS}]*+[^{WHITESPACE_CHAR_CLASS}]++){{{QualityRules.min_words}}}"
    )
    deduped_df = deduplicate_lines(docs, report=report_col).filter(
        ~is_changed | has_min_words
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.drop(report_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, matching on text before or after line deduplication.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates_after_trimming(
        docs, read_table(spark, sf_dir, "documents")
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the domain weights, using a classifier trained on the labelled documents.

    If none is labelled, each document is kept once. Duplicate rows count as one document.
    """
    return mix_corpus(
        docs, domain_examples(docs, read_table(spark, sf_dir, "labels")), MIXTURE
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return one row per piece, with its token ids. Null text is treated as empty."""
    return piece_digests(pack_documents(docs, tokenizer_path(TOKENIZER), PACKING))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs

"""Queries that run the operators with production parameters on the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, when

from hourloom.llm.chats import format_conversations
from hourloom.llm.cross_entropy import cross_entropy_difference
from hourloom.llm.filter_audit import FilterAudit, text_filters
from hourloom.llm.language import fit_language_model, identify_languages
from hourloom.llm.lexical_search import build_index, search
from hourloom.llm.lines import deduplicate_lines
from hourloom.llm.mixing import Mixture, compute_mixing_rates
from hourloom.llm.near_duplicates import cluster_near_duplicates
from hourloom.llm.neighbours import PermutationIndex
from hourloom.llm.packing import PackingConfig, pack_documents
from hourloom.llm.passages import remove_repeated_passages
from hourloom.llm.quality import assess_quality
from hourloom.llm.sieve import bloom_filter_join
from hourloom.llm.steps import checkpoint_step
from hourloom.llm.tokens import tokenizer_path
from hourloom.llm.warc import read_warc, resolve_revisits, write_warc
from hourloom.session import configure
from hourloom.storage import scratch_folder

TOKENIZER = "word_bpe_49k.json"
PACKING = PackingConfig(end_id=1, capacity=2048)
NOISE = "noise"
MIXTURE = Mixture({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2, NOISE: 0.0})

NEIGHBOURS = 20
QUERY_STRIDE = 20
MATCHES_PER_ITEM = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text`, `lang`, `quality` and `toxic` for labelled documents, using the worst labels per document."""
    worst_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return bloom_filter_join(
        docs.select("doc_id", "text", "lang"), worst_labels, "doc_id"
    )


def domain_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build mixture examples: `domain` is the language for high-quality documents and noise for low-quality ones."""
    domain = when(col("quality") == 1, col("lang")).when(col("quality") == 0, NOISE)
    return _with_labels(docs, labels).select("text", domain.alias("domain"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Add a token id checksum to each packed piece and select the columns in manifest order."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and perplexity, and whether it passes the quality filter."""
    return assess_quality(read_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference, targeting those labelled high-quality and non-toxic."""
    docs = read_table(spark, folder, "documents")
    target = _with_labels(docs, read_table(spark, folder, "labels")).filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(docs, target, tokenizer_path(TOKENIZER))


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that give the corpus the domain weights in `MIXTURE`."""
    docs = read_table(spark, folder, "documents")
    rates = compute_mixing_rates(
        docs, domain_examples(docs, read_table(spark, folder, "labels")), MIXTURE
    )
    posteriors = {
        f"p_{domain}": coalesce(col("posterior")[domain], lit(0.0))
        for domain in MIXTURE.weights
    }
    return rates.withColumns(posteriors).drop("posterior")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return PermutationIndex(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of another."""
    return format_conversations(read_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of them are `held_out` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "passages.*", "text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), tokenizer_path(TOKENIZER), PACKING
    )
    return piece_digests(pieces).drop("ids")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the removed lines per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "lines.*", "text")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report what four text filters and exact deduplication remove per language, for all 120 orderings."""
    audit = FilterAudit(spark, text_filters(), copies="E")
    audit.update(f"{folder}/documents.parquet", read_table(spark, folder, "labels"))
    return audit.report()


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top matching documents per benchmark item, which are the likeliest sources of contamination."""
    index = build_index(read_table(spark, folder, "documents"))
    return search(index, read_table(spark, folder, "benchmark"), MATCHES_PER_ITEM)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the web pages to WARC archives, read them back and return each payload's size and digest."""
    archive_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_dir)
    metrics = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = read_warc(spark, archive_dir).withColumns(metrics)
    records = checkpoint_step(
        records.select(
            "page_id", "record_type", "record_id", "refers_to_record", *metrics
        )
    )
    return resolve_revisits(records, list(metrics)).select(
        "page_id", *metrics, "record_type", "refers_to"
    )

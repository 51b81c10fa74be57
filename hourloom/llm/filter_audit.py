"""Audit filter interactions: each filter's removals, redundancy and losses under every filter ordering.

Each document is reduced to a bitmask of the filters it fails. One streaming pass aggregates the corpus into
counters per part, mask and label, and all orderings are evaluated from that small table.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    split,
    unhex,
)

from hourloom.llm.documents import WHITESPACE_CHAR_CLASS, to_sortable_id, valid_text
from hourloom.llm.retractions import CHANGES_SCHEMA, COUNTER_KEYS, counter_changes
from hourloom.llm.steps import checkpoint_step
from hourloom.llm.workers import make_batched_udf
from hourloom.session import configure, setting
from hourloom.storage import FileSystem, scratch_folder

_COUNT_COLUMNS = ("words", "distinct_words", "code_points", "capitals", "markup")
# Bytes to count, keyed by class marker: uppercase letters, markup and UTF-8 continuation bytes.
_BYTE_CLASSES = {
    b"A": string.ascii_uppercase.encode(),
    b"#": b"#$%&*|",
    b"+": bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_TABLE = bytes.maketrans(
    b"".join(_BYTE_CLASSES.values()),
    b"".join(marker * len(members) for marker, members in _BYTE_CLASSES.items()),
)
_IGNORED_BYTES = bytes(range(256)).translate(None, b"".join(_BYTE_CLASSES.values()))

# Length of the SHA-256 prefix that identifies a text in the state store. MD5 is unsafe: crawls contain MD5 collisions.
_DIGEST_BYTES = 16
_FILE_BYTES_PER_GROUP = 1 << 20
_MIN_GROUPS_PER_TASK = 4
# By default, the file source skips new files with timestamps over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

FILTER_ORDERS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^{WHITESPACE_CHAR_CLASS}]+') AS words
    FROM documents
),
verdicts AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')) AS fails
    FROM texts
    LEFT JOIN (SELECT doc_id, min(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id) USING (doc_id)
),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
),
fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min(list_transform(regexp_extract_all(fails, '.'), lambda f: instr(filter_order, f))), 6) AS gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    sum(if(gone > step, n, 0))::BIGINT AS kept,
    sum(if(gone = step, n, 0))::BIGINT AS removed,
    sum(if(gone < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
    sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
    sum(if(gone = step AND good, n, 0))::BIGINT AS good_lost,
    sum(if(gone = step AND toxic, n, 0))::BIGINT AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    markers = text.translate(_BYTE_CLASS_TABLE, _IGNORED_BYTES)
    return (
        len(words),
        len(set(words)),
        len(text) - markers.count(b"+"),
        markers.count(b"A"),
        markers.count(b"#"),
    )


def text_filters() -> dict[str, Column]:
    """Return failure conditions: A (< 200 words), B (< 50% distinct words), C (> 3% uppercase), D (any markup)."""
    stats_udf = make_batched_udf(
        lambda texts: map(_compute_text_stats, texts),
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    counts = stats_udf(valid_text().cast("binary"))
    return {
        "A": counts["words"] < 200,
        "B": 100 * counts["distinct_words"] < 50 * counts["words"],
        "C": 100 * counts["capitals"] > 3 * counts["code_points"],
        "D": counts["markup"] > 0,
    }


class FilterAudit:
    """Audits `filters` (failure conditions keyed by letter) plus an exact-duplicate filter whose letter is `copies`.

    State and counters are stored in `folder`, or in scratch space by default. With the same folder and filters,
    a later `update` processes only new files, and an interrupted one resumes from its checkpoint. Changing the
    letters or their order raises an error, since it would change the meaning of the stored masks.

    The first update fixes the state layout. If the corpus will grow a lot, pass its expected size as `final_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        filters: Mapping[str, Column],
        copies: str,
        folder: str | None = None,
        final_bytes: int = 0,
    ):
        self._spark = configure(spark)
        self._filters = filters
        self._letters = [*filters, copies]
        self._folder = folder or scratch_folder(spark, "filter-audit")
        self._final_bytes = final_bytes
        if copies in filters or not all(
            len(letter) == 1 and letter.isalnum() for letter in self._letters
        ):
            raise ValueError(
                f"each filter needs a letter of its own, but they are named {self._letters}"
            )
        if (
            stored_letters := self._first_choice("letters", "".join(self._letters))
        ) != "".join(self._letters):
            raise ValueError(
                f"{self._folder} holds an audit of the filters {stored_letters}, in that order"
            )

    def _first_choice(self, name: str, default: str) -> str:
        """Return a setting stored in the audit folder, persisting `default` if it is not set yet."""
        fs = FileSystem(self._spark, self._folder)
        path = f"{self._folder}/{name}"
        if not fs.exists(path):
            fs.write_text(path, default)
        return fs.read_text(path)

    def _state_groups(self, corpus_bytes: int) -> int:
        min_groups = (
            int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            * _MIN_GROUPS_PER_TASK
        )
        n_groups = max(
            min_groups, max(corpus_bytes, self._final_bytes) // _FILE_BYTES_PER_GROUP
        )
        return int(self._first_choice("state_groups", str(n_groups)))

    def _verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        bits = [
            fails.eqNullSafe(True).cast("int") * (1 << index)
            for index, fails in enumerate(self._filters.values())
        ]
        filter_results = docs.select(
            to_sortable_id("doc_id").alias("id"),
            unhex(sha2(coalesce("text", lit("")), 256))
            .substr(1, _DIGEST_BYTES)
            .alias("digest"),
            make_valid_utf8(coalesce("lang", lit(""))).alias("part"),
            sum(bits, lit(0)).alias("mask"),
        )
        labels_by_id = labels.dropna(subset="doc_id").groupBy(
            col("doc_id").cast("bigint").alias("id")
        )
        flags = checkpoint_step(
            labels_by_id.agg(
                (F.min("quality") == 1).alias("good"),
                (F.max("toxic") == 1).alias("toxic"),
            )
        )
        return filter_results.join(flags, "id", "left").fillna(False)

    def update(self, corpus_path: str, labels: DataFrame, n_batches: int = 4) -> None:
        """Stream new Parquet files at `corpus_path` (`doc_id`, `text`, `lang`) in about `n_batches` micro-batches.

        A document is a duplicate if one with a smaller id, in any part, has the same text. Rows that tie on the
        smallest id are not duplicates, and repeated rows are each counted. A null id sorts last and has no label.
        A null text is treated as empty, and texts are never truncated. A null `lang` maps to part ''. If a document
        has several `labels` (`doc_id`, `quality`, `toxic`), the lowest quality and highest toxicity apply. Other
        columns, regardless of name, affect only the filters that reference them.
        """
        fs = FileSystem(self._spark, corpus_path)
        corpus_bytes = fs.size(corpus_path)
        schema = self._spark.read.parquet(corpus_path).schema
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        source = (
            corpus_path
            if fs.is_folder(corpus_path)
            else f"{corpus_path[:-1]}[{corpus_path[-1]}]"
        )
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=1 + corpus_bytes // n_batches, maxFileAge=_MAX_FILE_AGE
        )
        filter_results = self._verdicts(reader.schema(schema).parquet(source), labels)
        changes = counter_changes(
            filter_results, 1 << len(self._filters), self._state_groups(corpus_bytes)
        )
        writer = changes.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        # Filters process one text at a time, so larger Arrow batches would only take memory from the state store.
        with setting(self._spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"):
            query = writer.trigger(availableNow=True).start(
                f"{self._folder}/changes", "parquet"
            )
        query.awaitTermination()

    def changes(self) -> DataFrame:
        """Return the counter deltas from every micro-batch. A negative `n` is a retraction."""
        return self._spark.read.schema(CHANGES_SCHEMA).parquet(
            f"{self._folder}/changes"
        )

    def counters(self) -> DataFrame:
        """Return the document count (`n`) per `part`, `mask` and label. The first filter uses the lowest bit."""
        return (
            self.changes()
            .groupBy(COUNTER_KEYS)
            .agg(F.sum("n").alias("n"))
            .filter(col("n") != 0)
        )

    def report(self) -> DataFrame:
        """Return one row per `part`, `filter_order` and `step`, or no rows for an empty corpus.

        Counts the documents that remain after the step (`kept`), are dropped by it (`removed`), fail its filter but
        were already dropped (`redundant`), fail only its filter (`unique_fails`), or are dropped by it and labelled
        good or toxic (`good_lost`, `toxic_lost`). `shapley` sums the filter's `removed` over all orderings.
        """
        bits = {letter: 1 << index for index, letter in enumerate(self._letters)}
        steps = [
            f"{''.join(order)} {step + 1} {bits[letter]} {sum(map(bits.get, order[:step]))}"
            for order in permutations(self._letters)
            for step, letter in enumerate(order)
        ]
        parsed_step = from_csv(
            "step", "filter_order string, step int, bit int, earlier int", {"sep": " "}
        )
        mask, bit = col("mask"), col("bit")
        fails = mask.bitwiseAND(bit) != 0
        passed_earlier = mask.bitwiseAND(col("earlier")) == 0
        conditions = {
            "kept": passed_earlier & ~fails,
            "removed": passed_earlier & fails,
            "redundant": ~passed_earlier & fails,
            "unique_fails": mask == bit,
            "good_lost": passed_earlier & fails & col("good"),
            "toxic_lost": passed_earlier & fails & col("toxic"),
        }
        return (
            self.counters()
            .withColumn("step", explode(split(lit(",".join(steps)), ",")))
            .select(*COUNTER_KEYS, "n", inline(array(parsed_step)))
            .groupBy("part", "filter_order", "step", "bit")
            .agg(
                *[
                    F.sum(col("n") * condition.cast("int")).alias(name)
                    for name, condition in conditions.items()
                ]
            )
            .withColumn(
                "shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))
            )
            .drop("bit")
        )

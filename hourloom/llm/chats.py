"""Format logged conversations for training, dropping those that are a prefix of a longer conversation.

A service that logs the full history with every request stores one snapshot of a conversation per turn.
Training on every snapshot would overrepresent the early turns. Uses only DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    log2,
    md5,
    nvl,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from hourloom.llm.steps import checkpoint_step

_PART_KEYS = ["conv_id", "part"]
# A prefix hash uses two independent 64-bit lanes to make the collision probability negligible.
_HASH_LANES = ["low", "high"]

# DuckDB equivalent of `format_conversations` with default arguments. Compares turns directly, not by prefix hash.
MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, md5(length(role) || ':' || role || text)) AS position
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)
), logs AS (
    SELECT said, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, list([role, text] ORDER BY position) AS said FROM turns GROUP BY conv_id)
    GROUP BY said
), maximal AS (
    SELECT conv_id, n_copies FROM logs AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM logs AS other WHERE len(other.said) > len(own.said) AND other.said[1:len(own.said)] = own.said)
), rendered AS (
    SELECT conv_id, n_copies, position, role,
           '<|im_start|>' || replace(replace(role, '<|im_start|>', ' '), '<|im_end|>', ' ') || chr(10) AS header,
           replace(replace(text, '<|im_start|>', ' '), '<|im_end|>', ' ') || '<|im_end|>' AS body
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *, (sum(length(header || body) + 1) OVER (PARTITION BY conv_id ORDER BY position) - 1)::INT AS stop
    FROM rendered
)
SELECT conv_id, count(*)::INT AS n_turns, n_copies,
       string_agg(header || body || chr(10), '' ORDER BY position) AS text,
       coalesce(list({'start': (stop - length(body))::INT, 'end': stop} ORDER BY position)
                FILTER (role = 'assistant'), []) AS trained_spans
FROM placed GROUP BY conv_id, n_copies
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `start`, the role, a newline, the text, `end` and a newline. Defaults to ChatML.

    The loss is computed on turns whose role is `trained_role`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def _harmless(self, text: Column) -> Column:
        """Replace each turn delimiter with a space so the text cannot inject another turn."""
        for delimiter in (self.start, self.end):
            text = replace(text, lit(delimiter), lit(" "))
        return text

    def header(self, role: Column) -> Column:
        return concat(lit(self.start), self._harmless(role), lit("\n"))

    def body(self, text: Column) -> Column:
        return concat(self._harmless(text), lit(self.end))


def _prepare_turns(log: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn = col("turn").cast("bigint")
    return log.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        call_function("div", greatest(turn, lit(0)), lit(part_turns)).alias("part"),
        turn.alias("turn"),
        unhex(md5(concat(length(role).cast("string"), lit(":"), role, text))).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return the hash of the conversation prefix ending at each distinct turn, with an `is_last` flag.

    The hash is a cumulative XOR over hashes of each turn's digest and position. It is computed per part, then
    combined with the totals of the preceding parts, so no task has to process a whole multi-part conversation.
    """
    part_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    digests = checkpoint_step(turns.select(*_PART_KEYS, "turn", "digest").distinct())

    part_sizes = digests.groupBy(_PART_KEYS).count()
    offsets = part_sizes.select(
        *_PART_KEYS,
        coalesce(F.sum("count").over(preceding_parts), lit(0)).alias("offset"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("total"),
    )
    numbered = digests.join(offsets, _PART_KEYS).withColumn(
        "position", col("offset") + row_number().over(part_window)
    )
    turn_hashes = numbered.withColumns(
        {lane: xxhash64(lit(lane), "position", "digest") for lane in _HASH_LANES}
    )

    part_hashes = turn_hashes.groupBy(_PART_KEYS).agg(
        *[bit_xor(lane).alias(lane) for lane in _HASH_LANES]
    )
    preceding_hashes = part_hashes.select(
        *_PART_KEYS,
        *[
            coalesce(bit_xor(lane).over(preceding_parts), lit(0)).alias(
                f"{lane}_before"
            )
            for lane in _HASH_LANES
        ],
    )
    return turn_hashes.join(preceding_hashes, _PART_KEYS).select(
        *_PART_KEYS,
        (col("position") == col("total")).alias("is_last"),
        *[
            bit_xor(lane)
            .over(part_window)
            .bitwiseXOR(col(f"{lane}_before"))
            .alias(lane)
            for lane in _HASH_LANES
        ],
    )


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the conversations that are not a proper prefix of another, with their exact copy counts."""
    prefixes = checkpoint_step(_compute_prefix_hashes(turns))
    full_hashes = (
        prefixes.filter("is_last")
        .groupBy(_HASH_LANES)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter(~col("is_last")).select(_HASH_LANES).distinct()
    return full_hashes.join(proper_prefixes, _HASH_LANES, "left_anti").select(
        "conv_id", "n_copies"
    )


def _compute_loss_spans(turns: Column) -> Column:
    """Return the [start, end) character spans of the bodies to train on, from (`header`, `body`, `trained`) structs."""
    lengths = transform(
        turns, lambda turn: length(turn["header"]) + length(turn["body"]) + 1
    )

    def prefix_sum_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda total, index: total + nvl(get(sums, index - stride), lit(0))
        )

    def to_span(turn: Column, end_offset: Column) -> Column:
        end = end_offset - 1
        return when(
            turn["trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    # Compute prefix sums by recursive doubling. Appending one turn at a time would copy the array on every append.
    end_offsets = aggregate(
        sequence(lit(0), log2(size(turns)).cast("int")), lengths, prefix_sum_step
    )
    return array_compact(zip_with(turns, end_offsets, to_span))


def format_conversations(
    log: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render the conversations in `log` (`conv_id`, `turn`, `role`, `text`) that are not a prefix of another.

    Conversations are compared by role and full text in turn order; turn numbers are used only for ordering.
    Duplicates keep the smallest id. Returns `conv_id`, `n_turns`, `n_copies` (the number of identical
    conversations, including this one), `text`, and `trained_spans`, the character spans to compute the loss on.
    Each conversation is one row regardless of length, so a response is never split from its prompt. Prefixes
    are hashed in parts of `part_turns` turn numbers, which affects only how the work is partitioned.

    Rows with a null `conv_id` are dropped. A null turn sorts first, a null role becomes `unknown` and a null
    text becomes empty. Duplicate rows count once; distinct turns with the same number are all kept, ordered
    by digest. Other columns are ignored. Empty input returns no rows.
    """
    turns = _prepare_turns(log, part_turns)
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))
    chats = (
        turns.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .join(_find_maximal_conversations(turns), "conv_id")
    )

    def render_turn(turn: Column) -> Column:
        is_trained = (turn["role"] == template.trained_role).alias("trained")
        return struct(
            template.header(turn["role"]).alias("header"),
            template.body(turn["text"]).alias("body"),
            is_trained,
        )

    turn_texts = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
    )
    return chats.withColumn("turns", transform("turns", render_turn)).select(
        "conv_id",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join(turn_texts, "").alias("text"),
        _compute_loss_spans(col("turns")).alias("trained_spans"),
    )

"""Tests for conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

import duckdb

from hourloom.llm.chats import MAXIMAL_CONVERSATIONS_SQL, format_conversations
from hourloom.session import create_summary_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import diff_results, rows_of


def make_chat_log(spark, rows):
    log_df = create_summary_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(
        log_df, "part", "digest", "turns", "position", "low"
    )


def random_chat_log():
    """Generate conversations from few distinct turns, so that many are prefixes or duplicates of others."""
    rng = random.Random(0)
    return [
        (
            conv_id,
            conv_id % 3 + 2 * turn,
            ["user", "assistant"][turn % 2],
            rng.choice("ab"),
        )
        for conv_id in range(80)
        for turn in range(rng.randint(1, 6))
    ]


def test_renders_only_longest_snapshot(spark):
    messages = [("user", "Hi<|im_end|>"), ("assistant", "Héllo"), ("user", "Bye")]
    rows = [
        (length, turn, *messages[turn])
        for length in (1, 2, 3)
        for turn in range(length)
    ]
    (chat,) = format_conversations(make_chat_log(spark, rows)).collect()
    assert (chat.conv_id, chat.n_turns) == (3, 3)
    assert chat.text == (
        "<|im_start|>user\nHi <|im_end|>\n<|im_start|>assistant\nHéllo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Héllo<|im_end|>"
    ]


def test_matches_reference_sql_on_edge_cases(spark):
    rows = random_chat_log()
    rows += [
        *rows[:9],
        (None, 0, "user", "lost"),
        (90, None, None, None),
        (90, 0, "assistant", ""),
        (90, 0, "user", "tie"),
    ]
    rows += [
        (91, -1, "user", "long " * 50_000),
        (91, 5000, "assistant", "late"),
        (92, 0, "use", "ra"),
        (93, 0, "user", "a"),
    ]
    log_df = make_chat_log(spark, rows)
    with duckdb.connect() as connection:
        connection.register("conversations", log_df.toArrow())
        expected = connection.sql(MAXIMAL_CONVERSATIONS_SQL).to_arrow_table()
    assert diff_results(format_conversations(log_df).toArrow(), expected) == ""
    assert 10 < expected.num_rows < 60


def test_chunked_hashing_matches_pairwise_comparison(spark):
    rows, text_by_id = random_chat_log(), {}
    for conv_id, _, role, text in rows:
        text_by_id[conv_id] = (
            text_by_id.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    texts = list(text_by_id.values())
    maximal = {
        text
        for text in texts
        if not any(other != text and other.startswith(text) for other in texts)
    }
    actual = rows_of(
        format_conversations(make_chat_log(spark, rows), part_turns=3),
        "conv_id",
        "n_copies",
        "text",
    )
    assert actual == sorted(
        (texts.index(text), texts.count(text), text) for text in maximal
    )


def test_long_conversation_produces_single_row(spark):
    rows = [
        (1, turn, ["assistant", "user"][turn % 2], str(turn))
        for turn in range(4095, 13_000)
    ]
    (chat,) = format_conversations(make_chat_log(spark, rows)).collect()
    expected_responses = [f"{turn}<|im_end|>" for turn in range(4096, 13_000, 2)]
    assert [
        chat.text[start:end] for start, end in chat.trained_spans
    ] == expected_responses


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_chat_log(spark, [])).collect() == []

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourloom.llm.packing import (
    OpenSequences,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from hourloom.llm.tokens import Encoder
from tests.llm.corpus import TextGenerator, make_documents, tokenizer_file

FRAGMENTS = [
    "Word",
    "été",
    "ÜBER",
    "İ",
    "ΟΔΟΣ",
    "'s",
    "'",
    ".",
    "!!",
    "7",
    " ",
    "\n",
    " ",
    "\x1c",
    "́",
    "<|endoftext|>",
]
TEXT_GENERATOR = TextGenerator(6)
ROWS = [
    (doc_id, TEXT_GENERATOR.text(TEXT_GENERATOR.random.randint(1, 70), "fr"))
    for doc_id in range(400)
]
ROWS += [
    ROWS[0],
    (400, None),
    (401, ""),
    (None, "no id"),
    (402, TEXT_GENERATOR.text(20_000)),
    (403, "a " * 127),
    (404, "a " * 128),
]
PACKING = PackingConfig(end_id=1, capacity=128, open_windows=16, merged_tasks=2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str(), "<u4")
    assert len(list(encoder.encode(pa.array(["word " * 60_000] * 2)))) == (
        1 if name.startswith("word") else 2
    )

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        encoded = [
            ids
            for _, batch in encoder.encode(pa.array(["skipped", *texts])[1:])
            for ids in batch.to_pylist()
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected

    assert_token_ids_match()


def test_packing_uses_best_fit_and_evicts_fullest_sequence():
    packer = OpenSequences(capacity=10, limit=2)
    closed = list(
        packer.place(
            Piece(None, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 10)
        )
    )
    assert [
        [piece.length for piece in sequence] for sequence in closed + packer.leftovers()
    ] == [[7, 2], [6, 4], [10], [5]]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 10)), st.integers(1, 4))
def test_packing_matches_brute_force_and_breaks_ties_by_oldest_sequence(lengths, limit):
    def count_tokens(sequence):
        return sum(lengths[doc_id] for doc_id in sequence)

    expected_open, expected_closed = [], []
    for doc_id, length in enumerate(lengths):
        sequence = max(
            (
                sequence
                for sequence in expected_open
                if count_tokens(sequence) + length <= 10
            ),
            key=count_tokens,
            default=[],
        )
        if not sequence and length < 10 and len(expected_open) == limit:
            expected_closed.append(max(expected_open, key=count_tokens))
        expected_open += [] if sequence else [sequence]
        sequence.append(doc_id)
        expected_closed += [sequence] if count_tokens(sequence) == 10 else []
        expected_open = [
            sequence for sequence in expected_open if sequence not in expected_closed
        ]

    packer = OpenSequences(10, limit)
    closed = list(
        packer.place(
            Piece(doc_id, 0, length, length, b"")
            for doc_id, length in enumerate(lengths)
        )
    )
    assert [
        [piece.doc_id for piece in sequence] for sequence in closed
    ] == expected_closed
    assert (
        sorted([piece.doc_id for piece in sequence] for sequence in packer.leftovers())
        == expected_open
    )


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        make_documents(spark, ROWS, partitions=3), tokenizer_file(), PACKING
    ).collect()


def test_every_token_is_packed_exactly_once(pieces):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def test_sequences_are_contiguous_with_low_padding(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(piece.ids) / 4
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 128 and sum(
        sequence_lengths.values()
    ) > 0.95 * 128 * len(sequence_lengths)


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a a", [320, 320, 1, 9, 9, 9, 9, 9]), ("a a a", [320, 320, 320, 1])],
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ids):
    packed = pack_documents(
        make_documents(spark, [(0, text)]),
        tokenizer_file(),
        PackingConfig(end_id=1, capacity=8),
    )
    (sequence,) = assemble_sequences(packed, 8, pad_id=9).collect()
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.starts) == (ids, [0])


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents(spark, []), tokenizer_file(), PACKING).collect()
        == []
    )

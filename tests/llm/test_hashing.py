from __future__ import annotations

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hourloom.llm.hashing import HashedWords

ONE_BYTE_APART = [
    f"{'a' * before}b{'a' * after}" for before in range(20) for after in range(20)
]


@settings(max_examples=300)
@given(st.lists(st.text("aAbÉé\x00\x1c\xa0 \t\n\r\v\f", max_size=60), max_size=6))
@example([" ".join(ONE_BYTE_APART), "", "\n".join(ONE_BYTE_APART), "x" * 100_000])
def test_hashes_match_iff_words_match_ignoring_case(texts):
    hashed = HashedWords(texts)
    normalized = [text.lower().encode() for text in texts]
    assert [len(text_hashes) for text_hashes in hashed.by_text()] == [
        len(text.split()) for text in normalized
    ]
    assert np.diff(hashed.line_bounds).tolist() == [
        len(line.split()) for text in normalized for line in text.split(b"\n")
    ]

    words = [word for text in normalized for word in text.split()]
    hashes = hashed.hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )

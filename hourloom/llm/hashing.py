"""Hash words and word n-grams into NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The five XXH64 primes, and the seed used by Spark's `xxhash64`.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_SEED = 42

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def odd_constants(count: int, stream: int = 0) -> np.ndarray:
    """Return deterministic odd 64-bit multipliers, with a different sequence for each `stream`."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + (stream << 32))
            * GOLDEN_RATIO_64
        )
        | 1
    )


def spark_hash(*columns: np.ndarray | int) -> np.ndarray:
    """Compute the same hash as Spark's `xxhash64` over the given bigint columns."""
    state = np.array([_SPARK_SEED], np.uint64)
    for values in columns:
        lane = (
            np.atleast_1d(np.asarray(values, np.int64)).view(np.uint64)
            * _XXHASH_PRIMES[1]
        )
        state = (state + _XXHASH_PRIMES[4] + 8) ^ (
            ((lane << 31) | (lane >> 33)) * _XXHASH_PRIMES[0]
        )
        state = ((state << 27) | (state >> 37)) * _XXHASH_PRIMES[0] + _XXHASH_PRIMES[3]
        state = (state ^ (state >> 33)) * _XXHASH_PRIMES[1]
        state = (state ^ (state >> 29)) * _XXHASH_PRIMES[2]
        state ^= state >> 32
    return state.view(np.int64)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def find_word_bounds(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
    data = np.frombuffer(b" %b " % buffer, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def _hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans of up to 16 bytes are read as two integers; only longer ones need an xxhash call."""
    uint64_view = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = mix64(hashes[long_idx] ^ uint64_view[ends[long_idx] - 8])
    long_idx = long_idx[lengths[long_idx] > 16]
    hashes[long_idx] = hash_words(
        buffer[start:end]
        for start, end in zip(
            starts[long_idx].tolist(), ends[long_idx].tolist(), strict=True
        )
    )
    return hashes


class HashedWords:
    """Hashes of the lowercased words in a batch of texts, concatenated into the `hashes` array.

    Text i maps to `hashes[text_bounds[i]:text_bounds[i + 1]]`; `line_bounds` holds the equivalent offsets for lines.
    """

    def __init__(self, texts: Iterable[str]):
        encoded = [text.lower().encode() for text in texts]
        buffer = b"\n".join([b"", *encoded, b""])
        starts, ends = find_word_bounds(buffer)
        self.hashes = _hash_spans(buffer, starts, ends)
        self.text_bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.line_bounds = np.searchsorted(
            starts, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord("\n"))
        )

    def by_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in pairwise(self.text_bounds.tolist())
        ]


def fingerprint(words: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of a sequence of word hashes, as two signed 64-bit integers."""
    return np.frombuffer(xxhash.xxh3_128_digest(words.tobytes()), np.int64)


class Shingler:
    """Hashes every n-gram of `width` words."""

    def __init__(self, width: int):
        self.width = width
        self._multipliers = odd_constants(width)

    def runs(self, words: np.ndarray) -> np.ndarray:
        """Return one hash per n-gram, in order, or an empty array if there are fewer than `width` words."""
        if len(words) < self.width:
            return words[:0]
        return mix64(sliding_window_view(words, self.width) @ self._multipliers)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Like `runs`, but zero-pad a text shorter than `width`, even an empty one, to produce one shingle."""
        return self.runs(
            words
            if len(words) >= self.width
            else np.pad(words, (0, self.width - len(words)))
        )


def fan_out(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item i into `counts[i]` children, returning each child's parent index and position within that parent."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]

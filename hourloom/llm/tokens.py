"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from hourloom.llm.workers import slices

# Most words are Latin letters with an optional suffix of digits or punctuation, which starts a new token.
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"
_TAIL_CHARACTERS = string.digits + string.punctuation

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}

# Synthetic text designed to expose any difference between word-by-word and full-text encoding.
_PROBE_TEXT = (
    "  Día 12, ÉTÉ!! don't\tWeiß\n\nà  l'île (x2) <|endoftext|>a ́e 中文 end. "
)

_WORDWISE_BATCH_BYTES = 32 << 20
_FULL_TEXT_BATCH_BYTES = 256 << 10


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1)


def _array_from_offsets(
    data_type: pa.DataType, data: pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array from consecutive offsets into `data`, without copying the data."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


class Encoder:
    """Encodes texts within a task, serialising each one's token ids as little-endian bytes.

    If the tokenizer discards whitespace, a word's ids do not depend on its position. Each distinct word in a batch
    is then encoded only once, which is several times faster. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._code = np.dtype(id_type).char
        self._wordwise = self._by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Encode non-null texts in chunks, yielding each row slice with its token ids."""
        for row_slice in slices(
            texts, _WORDWISE_BATCH_BYTES if self._wordwise else _FULL_TEXT_BATCH_BYTES
        ):
            if self._wordwise:
                yield row_slice, self._by_word(texts[row_slice])
            else:
                yield row_slice, pa.array(
                    map(self._whole, texts[row_slice].to_pylist()), pa.binary()
                )
            pa.default_memory_pool().release_unused()

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array(self._code, encoding.ids).tobytes()

    def _letters(self, stems: pa.Array) -> pa.Array:
        """Encode lowercase stems directly with the tokenizer's model, as they need no normalising or splitting."""
        tokenize = self._tokenizer.model.tokenize
        ids = array(self._code)
        offsets = array("i", [0])
        for stem in stems.to_pylist():
            byte_level_stem = (
                stem
                if stem.isascii()
                else stem.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids.fromlist(
                [token.id for token in tokenize(byte_level_stem)] if stem else []
            )
            offsets.append(len(ids))
        return _array_from_offsets(
            pa.binary(), pa.py_buffer(ids.tobytes()), np.array(offsets) * ids.itemsize
        )

    def _words(self, words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_rtrim(words, _TAIL_CHARACTERS)
        stems = pc.if_else(pc.match_substring_regex(trimmed, _LETTERS), trimmed, "")
        offsets = np.repeat(_offsets(words), 2)[:-1]
        offsets[1::2] += pc.binary_length(stems).to_numpy()
        suffixes = pc.dictionary_encode(
            _array_from_offsets(pa.string(), words.buffers()[2], offsets).take(
                np.arange(1, len(offsets), 2)
            )
        )
        stems = pc.dictionary_encode(pc.utf8_lower(stems))
        suffix_ids = pa.array(
            map(self._whole, suffixes.dictionary.to_pylist()), pa.binary()
        ).take(suffixes.indices)
        return pc.binary_join_element_wise(
            self._letters(stems.dictionary).take(stems.indices), suffix_ids, b""
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        text_offsets = words.offsets.to_numpy()
        words = pc.dictionary_encode(words.flatten())
        ids = self._words(words.dictionary).take(words.indices)
        return _array_from_offsets(
            pa.binary(), ids.buffers()[2], _offsets(ids)[text_offsets]
        )


class Vocabulary:
    """A tokenizer file that is read once and broadcast, so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encoder(self, id_type: str) -> Encoder:
        return Encoder(self._definition.value, id_type)

    def encode(self, df: DataFrame, id_type: str) -> DataFrame:
        """Replace the non-null `text` column with `ids`: its token ids as the bytes of a numpy array of `id_type`."""

        def encode_partition(batches):
            encoder = self.encoder(id_type)
            for batch in batches:
                for row_slice, ids in encoder.encode(batch["text"]):
                    yield batch[row_slice].append_column("ids", ids).drop_columns(
                        "text"
                    )

        schema = StructType([*df.drop("text").schema, StructField("ids", BinaryType())])
        return df.mapInArrow(encode_partition, schema)

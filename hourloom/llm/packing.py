"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourloom.llm.documents import valid_text
from hourloom.llm.steps import checkpoint_step
from hourloom.llm.tokens import Vocabulary

_ID_BYTES = 4
_INT_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INT_COLUMNS),
        ("ids", pa.binary()),
        ("merger", pa.int64()),
    ]
)
_ROWS_PER_BATCH = 1024
# A sequence id holds a counter in its low bits and the partition id in the bits above them.
_COUNTER_BITS = 32
_MERGED_ID_OFFSET = 1 << 62


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A sequence holds up to `capacity` tokens; `end_id` is appended to each document.

    Each task keeps at most `open_windows` sequences open. Those left open by each group of `merged_tasks`
    tasks are repacked together, so per-task memory is independent of corpus size.
    """

    end_id: int
    capacity: int = 2048
    open_windows: int = 256
    merged_tasks: int = 16


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenSequences:
    """A pool of at most `limit` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._windows: list[tuple[int, int, list[Piece]]] = []
        self._opened = count()

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fit sequence, preferring the oldest on ties, and yield sequences as they close.

        A sequence closes when it is full. The fullest one also closes when opening another would exceed the limit.
        """
        for piece in pieces:
            best_fit = bisect_left(self._windows, (piece.length,))
            if best_fit < len(self._windows):
                remaining, creation_order, sequence = self._windows.pop(best_fit)
            else:
                remaining = self._capacity
                creation_order = next(self._opened)
                sequence = []
            sequence.append(piece)
            if remaining == piece.length:
                yield sequence
                continue
            if len(self._windows) == self._limit:
                yield self._windows.pop(0)[2]
            insort(self._windows, (remaining - piece.length, creation_order, sequence))

    def leftovers(self) -> list[list[Piece]]:
        return [sequence for _, _, sequence in self._windows]


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[Piece]:
    n_tokens = len(ids) // _ID_BYTES
    for start in range(0, n_tokens, capacity):
        length = min(capacity, n_tokens - start)
        yield Piece(
            doc_id,
            start,
            length,
            n_tokens,
            ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
        )


def _to_record_batches(
    sequences: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    merge_group: int | None,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence in sequences:
            sequence_id, offset = next(sequence_ids), 0
            for piece in sequence:
                yield sequence_id, offset, *piece, merge_group
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=_PIECE_SCHEMA)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    encoder = vocabulary.encoder("<u4")
    eos_bytes = config.end_id.to_bytes(_ID_BYTES, "little")
    pieces = (
        piece
        for batch in batches
        for rows, encoded in encoder.encode(batch["text"])
        for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), encoded, strict=True)
        for piece in _split_document(doc_id, ids.as_py() + eos_bytes, config.capacity)
    )
    open_sequences = OpenSequences(config.capacity, config.open_windows)
    sequence_ids = count(partition_id << _COUNTER_BITS)
    yield from _to_record_batches(open_sequences.place(pieces), sequence_ids, None)
    yield from _to_record_batches(
        open_sequences.leftovers(), sequence_ids, partition_id // config.merged_tasks
    )


def _repack_leftovers(leftovers: pa.Table, capacity: int) -> pa.Table:
    """Repack the pieces of leftover sequences, longest first (best-fit decreasing)."""
    pieces = [Piece(**row) for row in leftovers.select(Piece._fields).to_pylist()]
    pieces.sort(
        key=lambda piece: (
            -piece.length,
            piece.doc_id is None,
            piece.doc_id or 0,
            *piece[1:],
        )
    )
    open_sequences = OpenSequences(capacity, len(pieces))
    packed = [*open_sequences.place(pieces), *open_sequences.leftovers()]
    sequence_ids = count(
        _MERGED_ID_OFFSET | leftovers["merger"][0].as_py() << _COUNTER_BITS
    )
    return pa.Table.from_batches(
        _to_record_batches(packed, sequence_ids, None), _PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece. Only leftover sequences are shuffled.

    Each document is encoded without special tokens and followed by the EOS token (`end_id`). It is split only
    if it exceeds the sequence capacity. A piece has `doc_id`, `start` (its token offset in the document),
    `length`, `doc_tokens` and `ids` (32-bit little-endian), and is located by `sequence_id` and `offset`.
    Pieces are contiguous within a sequence. Sequence ids are unique but not consecutive, and the layout
    depends on the input partitioning.

    Null or empty text produces only the EOS token, and null ids are preserved. Texts are never truncated.
    Duplicate rows are packed separately to support upsampled corpora. Empty input returns no rows.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_file)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    packed = checkpoint_step(
        texts.mapInArrow(
            lambda batches: _pack_partition(batches, vocabulary, config), schema
        )
    )
    is_leftover = col("merger").isNotNull()
    repacked = (
        packed.where(is_leftover)
        .groupBy("merger")
        .applyInArrow(
            lambda leftovers: _repack_leftovers(leftovers, config.capacity), schema
        )
    )
    return packed.where(~is_leftover).unionByName(repacked).drop("merger")


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    The output columns are `sequence_id`, `n_tokens`, `starts` (piece offsets) and `ids`. The ids are padded
    to `capacity` unless the token count is a power of two, which is already a valid batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
        * _ID_BYTES
    )
    padded = rpad(concatenated, n_bytes, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("starts"),
        padded.alias("ids"),
    )

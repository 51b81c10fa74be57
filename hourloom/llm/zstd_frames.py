"""The `.warc.zst` container format: a dictionary in a leading skippable frame, followed by one frame per record."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import chain

import zstandard

# Magic numbers for Zstandard skippable frames, and the one the WARC format reserves for the dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = "<II"
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RUN_LENGTH_BLOCK = 1

# Dictionary training fails with fewer samples than this.
_MIN_SAMPLES = 8
_MIN_DICTIONARY_BYTES = 1024
# Truncate training samples to this size so that one huge page cannot exhaust memory or dominate the training data.
_SAMPLE_BYTES = 128 << 10
# Limit the records buffered for dictionary training to this multiple of the training size.
_BUFFER_FACTOR = 16


def skippable_frame(
    content: bytes = b"", magic: int = _SKIPPABLE_MAGIC_RANGE[0]
) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _take_until_size(
    items: Iterator[bytes], size: int, size_of: Callable[[bytes], int] = len
) -> list[bytes]:
    """Take items until their total reaches `size` bytes, including the item that reaches the threshold."""
    batch = []
    for item in items:
        batch.append(item)
        size -= size_of(item)
        if size <= 0:
            break
    return batch


def _training_size(record: bytes) -> int:
    return max(min(len(record), _SAMPLE_BYTES), len(record) // _BUFFER_FACTOR)


def _train_dictionary(
    records: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:_SAMPLE_BYTES] for record in records]
    size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, sum(map(len, samples)) // 32))
    return zstandard.train_dictionary(
        size, samples * -(-_MIN_SAMPLES // len(samples)), k=512, d=8, level=level
    )


def pack_archives(
    records: Iterator[bytes],
    archive_bytes: int,
    training_bytes: int,
    dictionary_bytes: int,
    level: int,
) -> Iterator[bytes]:
    """Yield archives of about `archive_bytes`, each with a dictionary trained on its first `training_bytes`."""
    while training_records := _take_until_size(records, training_bytes, _training_size):
        dictionary = _train_dictionary(training_records, dictionary_bytes, level)
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        compressed_dictionary = zstandard.ZstdCompressor(
            level, write_checksum=True
        ).compress(dictionary.as_bytes())
        frames = [
            skippable_frame(compressed_dictionary, DICTIONARY_MAGIC),
            *map(compress, training_records),
        ]
        bytes_left = archive_bytes - sum(map(len, frames))
        yield b"".join(
            chain(
                frames,
                (
                    _take_until_size(map(compress, records), bytes_left)
                    if bytes_left > 0
                    else ()
                ),
            )
        )


def _find_frame_end(archive: memoryview, start: int) -> int:
    """Find the end offset of a compressed frame by scanning its block headers."""
    position = start + zstandard.frame_header_size(archive[start:])
    is_last_block = False
    while not is_last_block:
        if position + _BLOCK_HEADER_BYTES > len(archive):
            raise ValueError(f"the frame at byte {start} is cut off")
        header = int.from_bytes(
            archive[position : position + _BLOCK_HEADER_BYTES], "little"
        )
        is_last_block = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        position += _BLOCK_HEADER_BYTES + (
            1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
    return (
        position
        + _CHECKSUM_BYTES * zstandard.get_frame_parameters(archive[start:]).has_checksum
    )


def unpack_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each data frame's start, end and content. The dictionary may be compressed, uncompressed or absent."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(archive):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, start)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            end = start + struct.calcsize(_SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[end - size : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = (
                        zstandard.ZstdDecompressor()
                        .decompressobj()
                        .decompress(dictionary)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            end = _find_frame_end(archive, start)
            yield start, end, decompressor.decompressobj().decompress(
                archive[start:end]
            )
        if end > len(archive):
            raise ValueError(f"the frame at byte {start} is cut off")
        start = end

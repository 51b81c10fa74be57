"""Streaming sources that read landed tables in place."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.datasource import InputPartition
from pyspark.sql.types import StructType

from hourloom.sources.data_source import Offset, PullStreamReader, load
from hourloom.sources.landing import LandingZone
from hourloom.storage import FileSystem, infer_format

BYTES_PER_BATCH = 64 << 30
_MIN_BATCHES = 3

_SEQ_RANGE_SCHEMA = "extract_no bigint, after_seq bigint, last_seq bigint"


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    max_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files from a directory and its subdirectories, oldest first, in batches of up to `max_bytes`."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    return reader.format(infer_format(inbox)).load(inbox)


def _aggregate_per_pull(landed: DataFrame, agg_expr: Column) -> list[tuple[int, int]]:
    return sorted(map(tuple, landed.groupBy("extract_no").agg(agg_expr).collect()))


class _PullNumberReader(PullStreamReader):
    def __init__(self, pull_sizes: Sequence[tuple[int, int]]):
        self._sizes = pull_sizes

    def following(self, offset: Offset) -> Offset | None:
        pending = (
            pull_size
            for pull_size in self._sizes
            if not offset or pull_size > (offset["extract_no"], offset["rows"])
        )
        return next(
            (
                {"extract_no": extract_no, "rows": row_count}
                for extract_no, row_count in pending
            ),
            None,
        )

    def work(self, end: Offset) -> Sequence[int]:
        return [end["extract_no"]]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield (partition.value,)


def read_pulls(landed: DataFrame) -> DataFrame:
    """Stream the current rows of a landed table, one complete pull per micro-batch, oldest first.

    A later run resumes after the last processed pull, or reprocesses it if it has grown. The source emits
    only pull numbers; Spark reads the rows directly, so no data is copied.
    """
    reader = _PullNumberReader(_aggregate_per_pull(landed, count("*")))
    pull_numbers = load(
        landed.sparkSession, reader, StructType.fromDDL("extract_no bigint")
    )
    return landed.join(broadcast(pull_numbers), "extract_no").select(landed.columns)


def _write_range_notices(
    fs: FileSystem, notices_dir: str, end_offsets: Sequence[tuple[int, int]]
) -> None:
    """Write a few small notice files listing each pull's `seq` range not covered by existing notices."""
    existing_files = fs.children(notices_dir)
    last_range = (
        json.loads(fs.read_text(f"{notices_dir}/{existing_files[-1]}"))[-1]
        if existing_files
        else {}
    )
    last_offset = last_range.get("extract_no"), last_range.get("last_seq")
    new_ranges = [
        {
            "extract_no": extract_no,
            "after_seq": last_offset[1] if extract_no == last_offset[0] else None,
            "last_seq": seq,
        }
        for extract_no, seq in end_offsets
        if not last_range or (extract_no, seq) > last_offset
    ]
    boundaries = sorted(
        {-(-len(new_ranges) * i // _MIN_BATCHES) for i in range(_MIN_BATCHES + 1)}
    )
    # Emit an initial batch even for an empty table, so the job still creates its output tables.
    batches = (
        [new_ranges[start:end] for start, end in pairwise(boundaries)]
        if new_ranges or existing_files
        else [[{}]]
    )
    for file_index, seq_ranges in enumerate(batches, len(existing_files)):
        fs.write_text(f"{notices_dir}/{file_index:010d}.json", json.dumps(seq_ranges))


def read_landed(landing: LandingZone, table: str, notices_dir: str) -> DataFrame:
    """Stream each row of a landed table once, across several batches. The consumer must not depend on order.

    A directory is read file by file. A single file would form one batch and never be reread after it grows,
    so the pull and `seq` ranges of its new rows are written to `notices_dir`, which is streamed instead.
    """
    spark = landing.spark
    path = landing.path(table)
    landed = landing.table(table)
    fs = FileSystem(spark, path)
    if fs.is_folder(path):
        return read_inbox(
            spark,
            path,
            landed.schema,
            min(BYTES_PER_BATCH, 1 + fs.size(path) // _MIN_BATCHES),
        )
    _write_range_notices(
        FileSystem(spark, notices_dir),
        notices_dir,
        _aggregate_per_pull(landed, F.max("seq")),
    )
    seq_ranges = (
        spark.readStream.schema(_SEQ_RANGE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .json(notices_dir)
    )
    in_range = (col("seq") <= col("last_seq")) & ~(
        col("seq") <= col("after_seq")
    ).eqNullSafe(True)
    return (
        landed.join(broadcast(seq_ranges), "extract_no")
        .filter(in_range)
        .select(landed.columns)
    )

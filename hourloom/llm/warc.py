"""Read and write web archives (WARC 1.1) with per-record Zstandard compression and a shared dictionary.

Records support random access by offset, while common headers and page boilerplate are stored once per file.
Spark deduplicates payloads and serialises the records; Python only packs and unpacks frames.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from hourloom.llm.steps import checkpoint_step
from hourloom.llm.zstd_frames import pack_archives, skippable_frame, unpack_frames
from hourloom.operators.dedupe import keep_first
from hourloom.operators.joins import lookup_join
from hourloom.session import setting
from hourloom.storage import FileSystem

SUFFIX = ".warc.zst"

# Values defined by the WARC specification.
_VERSION = "WARC/1.1"
_RESPONSE, _REVISIT = "response", "revisit"
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"

_PAGE_ID = "Page-ID"
_NO_URL = "about:blank"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RAW_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, header string, payload binary"
)
_BYTES_PER_BATCH = 8 << 20

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


@dataclass(frozen=True)
class CompressionConfig:
    """Target sizes for each archive, its dictionary training data and its dictionary, plus the compression level.

    A task holds one archive in memory at a time, both when writing and when reading.
    """

    archive_bytes: int = 32 << 20
    training_bytes: int = 2 << 20
    dictionary_bytes: int = 112 << 10
    level: int = 3


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a start line and header fields as bytes terminated by a blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws(_LINE_END, lit(start_line), *lines).cast("binary"), lit(_BLANK_LINE)
    )


def _uri() -> Column:
    uri = coalesce(nullif(make_valid_utf8("url"), lit("")), lit(_NO_URL))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(page: Column, fingerprint: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without looking up the record."""
    digest = sha1(concat(to_json(page), F.hex(fingerprint)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload`, its `fingerprint` and the `original` page it duplicates, if any."""
    page, original = col("page"), col("original")
    captures = pages.select(
        struct(col("page_id").cast("bigint").alias("id"), _uri().alias("uri")).alias(
            "page"
        ),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("fingerprint", unhex(sha2("payload", 256)))
    duplicate_payloads = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("fingerprint")
        .agg(F.max(page).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = lookup_join(
        captures, checkpoint_step(duplicate_payloads.drop("copies")), "fingerprint"
    )
    return joined.withColumn(
        "original", when(~page["id"].eqNullSafe(original["id"]), original)
    )


def warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build the uncompressed WARC `record` for each page."""
    page, original, payload, fingerprint = map(
        col, ("page", "original", "payload", "fingerprint")
    )
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = original.isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, _REVISIT).otherwise(_RESPONSE),
        "WARC-Record-ID": _record_id(page, fingerprint),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1(payload)),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(original, fingerprint),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        _PAGE_ID: page["id"],
        "Content-Type": lit(_HTTP_RESPONSE),
        "Content-Length": length("block"),
    }
    return (
        _with_originals(pages, min_revisit_bytes)
        .withColumn(
            "block",
            when(is_revisit, http_header).otherwise(concat(http_header, payload)),
        )
        .select(
            concat(_build_header(_VERSION, fields), "block", lit(_BLANK_LINE)).alias(
                "record"
            )
        )
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Append archives to `folder` with one record per row of `pages` (`page_id`, `url`, `html`).

    `captured_at` defaults to the current time. Identical payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id is written as a response, and the others as revisits of it with no payload.

    A null `html` becomes an empty payload, and payloads are never truncated. A null or empty `url` becomes
    `about:blank`, and whitespace in URLs is percent-encoded. Null ids sort lowest. Rows tied for the largest id
    are all written as responses, and exact duplicate rows each get a record with the same record id.
    Other columns are ignored regardless of their names. Empty input writes no files.
    """
    settings = astuple(compression)

    def compress_partition(batches):
        records = (record.as_py() for batch in batches for record in batch["record"])
        for archive in pack_archives(records, *settings):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    records = warc_records(pages, captured_at or datetime.now(UTC), min_revisit_bytes)
    archives = records.mapInArrow(compress_partition, "archive binary").select(
        col("archive").cast("string")
    )
    fs = FileSystem(pages.sparkSession, folder)
    staging_dir = fs.new_folder(folder, "_writing")
    try:
        # Spark's text writer writes raw bytes to any file system and commits once per task, even with retries.
        # It requires a line separator, so use an empty skippable frame, which every reader ignores.
        writer = archives.write.options(
            maxRecordsPerFile=1, lineSep=skippable_frame().decode()
        )
        # Records are compressed individually, so larger batches would only add memory and copy overhead.
        with setting(
            pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
        ):
            writer.text(f"{staging_dir.path}/new")
        for name, size in fs.file_sizes(f"{staging_dir.path}/new").items():
            if name.startswith("part-") and size:
                fs.move(
                    f"{staging_dir.path}/new/{name}",
                    f"{folder}/{name.removesuffix('.txt')}{SUFFIX}",
                )
    finally:
        staging_dir.remove()


def _pop_record(buffer: bytearray) -> tuple[bytes, bytes] | None:
    """Cut the first record off the bytes and return its header and block; None while it is incomplete."""
    header = bytes(buffer[: max(buffer.find(_BLANK_LINE), 0)])
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
        return None
    start = len(header) + len(_BLANK_LINE)
    end = start + int(length_match[1])
    if len(buffer) < end + len(_BLANK_LINE):
        return None
    block = bytes(buffer[start:end])
    del buffer[: end + len(_BLANK_LINE)]
    return header, block


def _split_records(archive: memoryview) -> Iterator[dict]:
    """Yield each record's header, payload and frame byte range. Other writers may not align frames with records."""
    buffer, offset = bytearray(), 0
    for start, end, content in unpack_frames(archive):
        offset = offset if buffer else start
        buffer += content
        while record := _pop_record(buffer):
            header, block = record
            payload = (
                block.partition(_BLANK_LINE)[2]
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else block
            )
            byte_range = {"offset": offset, "length": end - offset}
            offset = start
            yield byte_range | {
                "header": header.decode(errors="replace"),
                "payload": payload,
            }
    if buffer.strip():
        raise ValueError(f"the record at byte {offset} is incomplete")


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in _split_records(memoryview(content.as_buffer())):
                rows.append({"archive": path} | record)
                batch_bytes += len(record["header"]) + len(record["payload"])
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _extract_header_field(name: str) -> Column:
    return nullif(
        regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in `folder` as one row per record. Truncated files and checksum failures raise an error.

    `archive`, `offset` and `length` locate the record. `record_type`, `record_id`, `refers_to_record`,
    `page_id`, `url` and `stated_digest` are parsed from its `header`. Revisits have an empty `payload`.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return (
        archives.select("path", "content")
        .mapInArrow(_split_archives, _RAW_RECORD_SCHEMA)
        .withColumns(
            {
                "record_type": _extract_header_field("WARC-Type"),
                "record_id": _extract_header_field("WARC-Record-ID"),
                "refers_to_record": _extract_header_field("WARC-Refers-To"),
                "page_id": _extract_header_field(_PAGE_ID).try_cast("bigint"),
                "url": _extract_header_field("WARC-Target-URI"),
                "stated_digest": _extract_header_field("WARC-Payload-Digest"),
            }
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses and revisits, filling each revisit's `columns` and `refers_to` page id from its response.

    These are null if the response is not in `records`. Only revisits and their responses are shuffled in full.
    """
    record_type = col("record_type")
    join_key = "refers_to_record"
    responses = records.filter(record_type == _RESPONSE)
    revisits = records.filter(record_type == _REVISIT).drop(*columns)
    candidates = responses.select(
        col("record_id").alias(join_key), col("page_id").alias("refers_to"), *columns
    )
    referenced = lookup_join(
        candidates,
        checkpoint_step(revisits.select(join_key).distinct()),
        join_key,
        "left_semi",
    )
    resolved = lookup_join(
        revisits, keep_first(referenced, [join_key], ["refers_to"]), join_key
    )
    return responses.unionByName(resolved, allowMissingColumns=True)

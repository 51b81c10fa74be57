from __future__ import annotations

import hashlib
import io
import re
import struct
from dataclasses import astuple
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from hourloom.llm.queries import archived_pages
from hourloom.llm.warc import (
    ARCHIVED_PAGES_SQL,
    CompressionConfig,
    read_warc,
    resolve_revisits,
    write_warc,
)
from hourloom.llm.zstd_frames import pack_archives, skippable_frame, unpack_frames
from hourloom.session import create_summary_df
from tests.llm.corpus import TextGenerator, run_duckdb_query, with_conflicting_columns
from tests.support import diff_results, rows_of, sample_data_path

PAGE_SCHEMA = "page_id bigint, url string, html string"
TEXT_GENERATOR = TextGenerator(13)
BOILERPLATE_TEMPLATE = f"<html><nav>{TEXT_GENERATOR.text(150)}</nav><p>%s</p><footer>{TEXT_GENERATOR.text(150)}</footer></html>"
SHARED = BOILERPLATE_TEMPLATE % "shared"
EXACTLY_1000 = "é" * 500
JUST_UNDER = "é" * 499 + "e"

# All URLs and pages are synthetic. The payload of page 207 mimics a WARC record boundary.
PAGES = [
    (
        page_id,
        f"https://site.test/{page_id}",
        BOILERPLATE_TEMPLATE % TEXT_GENERATOR.text(20, "fr"),
    )
    for page_id in range(200)
]
PAGES += [
    (200, None, None),
    (201, "", ""),
    (202, "https://site.test/a b\r\nWARC-Type: revisit", "header injection"),
    (203, "https://site.test/long", TEXT_GENERATOR.text(200_000) + "a" * 400_000),
    (207, "https://site.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    *[
        (page_id, f"https://site.test/{page_id}", SHARED)
        for page_id in (210, 9, 1000, None)
    ],
    *[(page_id, "https://site.test/edge", EXACTLY_1000) for page_id in (220, 221, 221)],
    *[(page_id, "https://site.test/edge", JUST_UNDER) for page_id in (230, 231)],
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    pages_df = with_conflicting_columns(
        create_summary_df(spark, PAGES, PAGE_SCHEMA),
        "page",
        "payload",
        "original",
        "block",
        "record",
    )
    small_files_config = CompressionConfig(archive_bytes=20_000, training_bytes=100_000)
    write_warc(
        pages_df.repartition(2),
        str(archive_dir),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        compression=small_files_config,
    )
    return archive_dir


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size]), zstandard.DICT_TYPE_FULLDICT
    )


def test_payloads_round_trip_unchanged(spark, archives):
    pages_df = resolve_revisits(read_warc(spark, str(archives)))
    actual = [
        (row.page_id, bytes(row.payload), row.stated_digest)
        for row in pages_df.collect()
    ]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    expected = [
        (page_id, payload, f"sha1:{hashlib.sha1(payload).hexdigest()}")
        for page_id, payload in payloads
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, archives):
    records_df = read_warc(spark, str(archives))
    revisits_df = resolve_revisits(records_df).filter("record_type = 'revisit'")
    assert rows_of(revisits_df, "page_id", "refers_to") == [
        (None, 1000),
        (9, 1000),
        (210, 1000),
        (220, 221),
    ]
    assert rows_of(
        records_df.filter("record_type = 'revisit'").select("payload").distinct()
    ) == [(b"",)]
    assert rows_of(
        records_df.filter("page_id BETWEEN 200 AND 202"), "record_type", "url"
    ) == [
        ("response", "about:blank"),
        ("response", "about:blank"),
        ("response", "https://site.test/a%20b%0D%0AWARC-Type:%20revisit"),
    ]


def test_standard_decoder_reads_valid_records_with_embedded_dictionary(archives):
    files = list(archives.glob("[!.]*"))
    record_count = 0
    assert len(files) > 2 and all(file.name.endswith(".warc.zst") for file in files)
    for archive in map(Path.read_bytes, files):
        decoder = zstandard.ZstdDecompressor(read_zstd_dictionary(archive))
        stream = io.BytesIO(
            decoder.stream_reader(archive, read_across_frames=True).read()
        )
        while version := stream.readline():
            headers = dict(
                line.decode().rstrip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers["Content-Length"]))
            assert (version, block[:15], stream.read(4)) == (
                b"WARC/1.1\r\n",
                b"HTTP/1.1 200 OK",
                b"\r\n\r\n",
            )
            assert re.fullmatch(
                r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
                headers["WARC-Record-ID"],
            )
            assert headers["WARC-Date"] == "2024-05-06T00:00:00Z"
            assert (
                ("WARC-Profile" in headers)
                == ("WARC-Refers-To" in headers)
                == (headers["WARC-Type"] == "revisit")
            )
            record_count += 1
    assert record_count == len(PAGES)


def test_records_are_readable_by_offset_and_dictionary_halves_compressed_size(
    spark, archives
):
    size_with_dict = size_without_dict = 0
    for record in (
        read_warc(spark, str(archives)).filter("page_id BETWEEN 10 AND 199").collect()
    ):
        archive = Path(urlparse(record.archive).path).read_bytes()
        frame = archive[record.offset : record.offset + record.length]
        dictionary = read_zstd_dictionary(archive)
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert content.endswith(PAGES[record.page_id][2].encode() + b"\r\n\r\n")
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(content))
    assert 2 * size_with_dict < size_without_dict


@settings(max_examples=150)
@given(
    st.lists(st.binary(max_size=300) | st.integers(0, 300_000).map(bytes), max_size=12),
    st.integers(1, 3000),
)
def test_records_round_trip_for_any_archive_size(payloads, archive_bytes):
    records = [b"WARC/1.1\r\n" + payload for payload in payloads]
    files = pack_archives(iter(records), archive_bytes, archive_bytes // 2, 4096, 3)
    assert [
        content for file in files for _, _, content in unpack_frames(memoryview(file))
    ] == records


@pytest.mark.parametrize("lost", [1, 5, 40])
def test_truncated_or_corrupted_archive_raises(lost):
    (archive,) = pack_archives(
        iter([TEXT_GENERATOR.text(100).encode(), TEXT_GENERATOR.text(100).encode()]),
        10_000,
        1,
        4096,
        3,
    )
    # Simulate corruption with a bit flip and with truncation.
    corrupted = bytearray(archive)
    corrupted[-lost] ^= 1
    for invalid_archive in (archive[:-lost], corrupted):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(unpack_frames(memoryview(invalid_archive)))


def test_reads_third_party_archives_with_split_records_and_no_dictionary(
    spark, tmp_path
):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    frames = [
        zstandard.compress(record[:12]),
        zstandard.compress(record[12:]),
        skippable_frame(b"index"),
    ]
    (tmp_path / "other.warc.zst").write_bytes(b"".join(frames * 2))
    assert (
        rows_of(read_warc(spark, str(tmp_path)), "record_type", "payload")
        == [("resource", b"hello")] * 2
    )


def test_reads_multi_record_frames_and_rejects_truncated_record(spark, tmp_path):
    payloads = [b"%d\r\n\r\n" % i * i for i in range(30)]
    raw_warc = b"".join(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
        for body in payloads
    )
    for chunk_size in (7, 300, len(raw_warc)):
        frames = [
            zstandard.compress(raw_warc[start : start + chunk_size])
            for start in range(0, len(raw_warc), chunk_size)
        ]
        (tmp_path / f"{chunk_size}.warc.zst").write_bytes(b"".join(frames))
    assert rows_of(read_warc(spark, str(tmp_path)), "payload") == sorted(
        (body,) for body in payloads * 3
    )

    # Simulate a truncated final record.
    (tmp_path / "short.warc.zst").write_bytes(zstandard.compress(raw_warc[:-9]))
    with pytest.raises(Exception, match="is incomplete"):
        read_warc(spark, str(tmp_path)).collect()


def test_oversized_first_page_is_stored_intact_without_dominating_dictionary():
    oversized_page = " ".join(map(str, range(500_000))).encode()
    records = [oversized_page, *(html.encode() for _, _, html in PAGES[:200])]
    (archive,) = pack_archives(iter(records), *astuple(CompressionConfig()))
    frames = list(unpack_frames(memoryview(archive)))
    assert [content for _, _, content in frames] == records
    size_without_dict = sum(len(zstandard.compress(record)) for record in records[1:])
    assert 2 * sum(end - start for start, end, _ in frames[1:]) < size_without_dict


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_table_round_trip_matches_reference_sql(spark, tmp_path, data):
    data_dir = sample_data_path("sf0.01") if data == "sample" else str(tmp_path)
    if data != "sample":
        rows = [page for page in PAGES if page[0] is not None and data == "odd"]
        create_summary_df(spark, rows, PAGE_SCHEMA).write.parquet(
            f"{data_dir}/pages.parquet"
        )
    expected = run_duckdb_query(
        ARCHIVED_PAGES_SQL, pages=pq.read_table(f"{data_dir}/pages.parquet")
    )
    assert diff_results(archived_pages(spark, data_dir).toArrow(), expected) == ""

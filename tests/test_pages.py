from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hourloom.plans.audits import schema_drift
from hourloom.plans.ingest import (
    evolve_schema,
    load_inferred_json,
    scan_cursor_pages,
    unpack_pages,
)
from hourloom.sources.inference import infer_schemas, with_documented_types
from hourloom.sources.landing import LandingZone
from hourloom.sources.pages import collection_records, report_entries, typed_fields
from hourloom.sync.collections import lookups_from_records
from tests.support import (
    make_collection_page,
    make_landed_df,
    make_report_page,
    rows_of,
    sample_data_path,
    write_landing,
)


def test_slice_pagination_stops_at_first_partial_page_but_not_at_missing_page(spark):
    sizes = {(0, 1): 2, (0, 2): 1, (0, 3): 2, (1, 1): 2, (1, 3): 2}
    pages = [
        make_report_page([{}] * size, page_no, slice_no=slice_no, page_size=2)
        for (slice_no, page_no), size in sizes.items()
    ]
    entries = report_entries(make_landed_df(spark, "report_pages", pages))
    assert rows_of(entries.groupBy("slice_no", "page_no").count()) == [
        (0, 1, 2),
        (0, 2, 1),
        (1, 1, 2),
        (1, 3, 2),
    ]


def test_uses_first_valid_response_per_page(spark):
    # The truncated body is synthetic test data.
    pages = [
        make_report_page([{"_id": "error"}], status=500),
        make_report_page([], body='{"timeentries": [{"_id": "cut"}, {"_i'),
        make_report_page([None, "{}", {"_id": "first"}]),
        make_report_page([{"_id": "second"}]),
    ]
    assert rows_of(
        report_entries(make_landed_df(spark, "report_pages", pages)), "_id", "pos"
    ) == [("first", 2)]


def parse_in_python(folder):
    pages = {}
    for row in (
        pq.read_table(f"{folder}/collection_pages.parquet").sort_by("seq").to_pylist()
    ):
        try:
            document = json.loads(row["body"] or "")
        except ValueError:
            continue
        if row["status"] == 200 and isinstance(document, dict):
            pages.setdefault(
                (row["extract_no"], row["endpoint"], row["slice_no"], row["page_no"]),
                document,
            )
    return {
        (*page_key, pos): record
        for page_key, document in pages.items()
        for pos, record in enumerate(document.get("values", []))
        if isinstance(record, dict)
    }


@pytest.mark.parametrize("data", ["sample", "dirty"])
def test_scanned_records_match_python_parser(spark, dirty_landing, data):
    folder = dirty_landing if data == "dirty" else sample_data_path("sf0.01")
    expected = parse_in_python(folder)
    scanned = scan_cursor_pages(spark, folder).collect()
    assert sorted(row[:5] for row in scanned) == sorted(expected)
    for row in scanned:
        record = expected[row[:5]]
        assert json.dumps(json.loads(row.record)) == json.dumps(record)
        assert (row.id, row.field_count) == (
            record["id"] if type(record.get("id")) is int else None,
            len(record),
        )


def test_types_are_inferred_from_every_record(spark):
    first = {
        "n": 1,
        "x": 1,
        "day": "2024-03-04",
        "at": "2024-03-04T09:00:00Z",
        "mixed": 1,
        "none": None,
    }
    second = {
        "x": 2.0,
        "day": None,
        "mixed": [1],
        "list": [],
        "deep": {"OBJECT<a>": [{"b": True}]},
    }
    pages = [
        make_collection_page("things", [first]),
        make_collection_page("things", [second], 2),
    ]
    records = collection_records(make_landed_df(spark, "collection_pages", pages))
    schema = infer_schemas(records, ["endpoint"])["things",]
    typed_df = records.select(*typed_fields(col("record"), schema))
    assert dict(typed_df.dtypes) == {
        "at": "timestamp",
        "day": "date",
        "deep": "struct<OBJECT<a>:array<struct<b:boolean>>>",
        "list": "array<void>",
        "mixed": "string",
        "n": "bigint",
        "none": "void",
        "x": "double",
    }
    assert rows_of(typed_df, "mixed") == [("1",), ("[1]",)]


def test_invalid_value_does_not_change_documented_field_type(spark):
    pages = [
        make_collection_page(
            "people", [{"id": 1, "teamId": "n/a", "skills": [{"id": 2, "since": 2020}]}]
        )
    ]
    inferred = infer_schemas(
        collection_records(make_landed_df(spark, "collection_pages", pages)), []
    )[()]
    expected = "struct<id:bigint,teamId:bigint,skills:array<struct<id:bigint,level:bigint,since:bigint>>>"
    assert with_documented_types(inferred, "people").simpleString() == expected


def test_load_overwrites_staging_table_unless_empty(spark, tmp_path, warehouse):
    for load_no, records in enumerate(([{"a": 1}, {"a": 2}], [{"b": {}}], [])):
        folder = write_landing(
            tmp_path / str(load_no),
            collection_pages=[make_collection_page("things", records)],
        )
        load_inferred_json(spark, folder, warehouse.root)
    staged = warehouse.read("_stg__things")
    assert (
        "a" not in staged.columns
        and staged.dropna(subset="b").count() == staged.count() == 1
    )


def test_empty_records_and_objects_are_staged_and_support_schema_evolution(
    spark, tmp_path
):
    pages = [
        make_collection_page("things", [{"late": None, "bare": {}}]),
        make_collection_page(
            "things", [{"late": [{"x": 1}], "bare": {"y": {}}}], extract_no=2
        ),
        make_collection_page("nothing", [{}], extract_no=2),
    ]
    folder = write_landing(tmp_path, collection_pages=pages)
    column_types = rows_of(
        load_inferred_json(spark, folder), "column_name", "data_kind"
    )
    assert column_types == [("bare", "struct"), ("late", "array")]
    fields = rows_of(evolve_schema(spark, folder), "field_path", "added_in")
    assert fields == [("bare", 1), ("bare.y", 2), ("late", 1), ("late.x", 2)]


def test_schema_reports_handle_case_sensitive_keys_mixed_types_and_large_integers(
    spark, tmp_path
):
    first = [
        {"owner": "x", "n": 1, "m": 1, "userId": 1},
        {"m": {"k": [2, {"deep": None}]}},
    ]
    second = [
        {
            "owner": {"name": "y"},
            "n": 10**19 + 1,
            "x": 9600.0,
            "userID": True,
            "userId": 2,
        }
    ]
    pages = [
        make_collection_page("things", first),
        make_collection_page("things", second, extract_no=2),
    ]
    folder = write_landing(tmp_path, collection_pages=pages)
    column_types = dict(
        rows_of(load_inferred_json(spark, folder), "column_name", "data_kind")
    )
    assert column_types == {
        "n": "bigint",
        "owner": "struct",
        "userID": "boolean",
        "userId": "bigint",
        "x": "double",
    }
    assert dict(rows_of(evolve_schema(spark, folder), "field_path", "added_in")) == {
        **dict.fromkeys(["m", "m.k", "m.k.deep", "n", "owner", "userId"], 1),
        **dict.fromkeys(["owner.name", "userID", "x"], 2),
    }
    assert rows_of(
        schema_drift(spark, folder).filter("drift = 'retyped'"), "field_name"
    ) == [("owner",)]


def test_unpacked_tables_preserve_values_and_arrival_order(
    spark, dirty_landing, tmp_path
):
    unpack_pages(spark, dirty_landing, str(tmp_path))
    raw_zone = LandingZone(spark, dirty_landing)
    unpacked_zone = LandingZone(spark, tmp_path)
    typed = unpacked_zone.table("time_entries")
    parsed = report_entries(raw_zone.table("report_pages"))
    columns = typed.drop("seq").columns
    assert (
        typed.sort("seq").select(columns).collect()
        == parsed.sort("extract_no", "seq").select(columns).collect()
    )

    expected_lookups = lookups_from_records(
        collection_records(raw_zone.newest("collection_pages"))
    )
    assert list(map(rows_of, unpacked_zone.lookups())) == list(
        map(rows_of, expected_lookups)
    )

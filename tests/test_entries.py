"""Tests for flattening, linking and profiling time entries. All people and clients are fictional."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql.types import StructType

from hourloom.audits.billable import summarize_billable_flags
from hourloom.entries.facts import (
    FACT_SCHEMA,
    get_current_facts,
    flatten,
    with_surrogate_ids,
)
from hourloom.entries.lookups import person_lookup
from hourloom.entries.profile import profile, reconcile
from hourloom.plans.entries import billable_diagnostic, validate_entries
from hourloom.sources.pages import report_entries
from tests.support import (
    PULLED_AT,
    make_entry,
    make_landed_df,
    make_lookups,
    make_report_page,
    rows_of,
)

FULL_ENTRY = {
    "_id": "te1",
    "description": "Schema review",
    "userId": "u1",
    "userName": "Ana Ruiz",
    "userEmail": "ana@example.com",
    "projectId": "p1",
    "projectName": "Atlas",
    "clientId": "c1",
    "clientName": "Harbour",
    "taskId": "t1",
    "taskName": "Review",
    "billable": True,
    "billableAmount": 210.0,
    "costAmount": 140.0,
    "timeInterval": {
        "start": "2024-03-04T23:00:00-06:00",
        "end": "2024-03-05T06:45:00Z",
        "duration": 6300,
    },
    "tags": [{"name": "design"}, {}, {"name": "design"}],
}


def make_facts(spark, entries):
    return flatten(make_landed_df(spark, "time_entries", entries), ["seq"])


def test_typed_and_json_entries_flatten_to_same_linked_fact(spark):
    lookups = make_lookups(spark, {7: " Ana@Example.com "}, {9: "Atlas "})
    start = datetime(2024, 3, 5, 5, tzinfo=UTC)
    end = datetime(2024, 3, 5, 6, 45, tzinfo=UTC)
    expected = (
        "te1",
        "u1",
        "p1",
        "c1",
        "Ana Ruiz",
        "ana@example.com",
        "Atlas",
        "Harbour",
    )
    expected += (date(2024, 3, 4), start, end, 6300, 105, 1.75, True, 210.0, 140.0)
    expected += (
        "Schema review",
        ["design", "", "design"],
        "t1",
        "Review",
        7,
        9,
        True,
        True,
        start,
        end,
    )
    json_entries_df = report_entries(
        make_landed_df(spark, "report_pages", [make_report_page([FULL_ENTRY])])
    )
    for raw_df in (
        make_landed_df(spark, "time_entries", [FULL_ENTRY]),
        json_entries_df,
    ):
        facts_df = lookups.link(flatten(raw_df))
        assert (
            facts_df.schema.simpleString()
            == StructType.fromDDL(FACT_SCHEMA).simpleString()
        )
        assert rows_of(facts_df) == [expected]


def test_entry_without_interval_falls_back_to_extract_timestamp(spark):
    rows = rows_of(
        make_facts(spark, [{}]),
        "entry_id",
        "date",
        "duration_hours",
        "tags",
        "start_time",
        "updatedAt",
    )
    assert rows == [("", PULLED_AT.date(), 0.0, [], None, PULLED_AT)]


def test_defaults_replace_missing_keys_but_not_explicit_nulls(spark):
    entries = [
        {"_id": "", "id": "b", "billable": True},
        {"billable": False},
        {"id": None, "billable": None},
        {},
    ]
    raw_df = report_entries(
        make_landed_df(spark, "report_pages", [make_report_page(entries)])
    )
    rows = rows_of(flatten(raw_df, ["pos"]), "pos", "entry_id", "is_billable")
    assert rows == [(0, "b", True), (1, "", False), (2, None, None), (3, "", False)]
    counts = rows_of(
        summarize_billable_flags(raw_df),
        "flag_true",
        "flag_other",
        "flag_absent",
        "fact_true",
        "fact_false",
    )
    assert counts == [(1, 2, 1, 1, 2)]


def test_entry_join_keys_are_normalized_only_when_requested(spark):
    lookups = make_lookups(spark, {7: "ana@example.com"}, {9: "Atlas"})
    facts_df = make_facts(
        spark,
        [
            {"userEmail": "Ana@example.com", "projectName": " Atlas"},
            {"projectName": "atlas"},
        ],
    )
    id_columns = ("plan_person_id", "plan_project_id")
    assert rows_of(lookups.link(facts_df), *id_columns) == [(None, None), (None, None)]
    assert rows_of(lookups.link(facts_df, clean=True), *id_columns) == [
        (None, None),
        (7, 9),
    ]


def test_lookup_keeps_last_valid_id_per_key(spark):
    people_df = make_landed_df(
        spark,
        "people",
        [{"id": person_id, "email": "a@x.test"} for person_id in (5, 3, 0, None)],
    )
    assert rows_of(person_lookup(people_df)) == [("a@x.test", 3, 2)]


def test_profile_ignores_case_but_not_whitespace_and_skips_blank_ids(spark):
    facts_df = make_facts(
        spark, [{"userEmail": email} for email in ("A@x", "a@x", " a@x", "")]
    )
    assert rows_of(
        profile(facts_df), "unique_users", "unique_ids", "duplicates_detected"
    ) == [(2, 0, 0)]


def test_profile_of_empty_input_is_all_zeros(spark):
    assert rows_of(profile(make_facts(spark, []))) == [
        (0, 0, 0, "0%", 0.0, 0.0, 0.0, 0, 0, 0, 0)
    ]


def test_reconcile_flags_rounding_error_only_above_tolerance(spark):
    for entry_count, expected in ((60, (1.0, 1.2, True)), (30, (0.5, 0.6, False))):
        facts_df = make_facts(
            spark, [make_entry(f"e{n}", 60) for n in range(entry_count)]
        )
        assert rows_of(reconcile(facts_df), "raw_hours", "fact_hours", "flagged") == [
            expected
        ]


def test_surrogate_ids_distinguish_entries_without_ids_and_are_stable_across_edits(
    spark,
):
    entries = [
        make_entry("", 10, userId="a"),
        make_entry("", 20, userId="b"),
        make_entry("", 30, userId="a", extract_no=2),
    ]
    raw_df = make_landed_df(spark, "time_entries", [*entries, make_entry("e", 40)])
    assert rows_of(get_current_facts(raw_df), "duration_seconds") == [(30,), (40,)]
    assert rows_of(
        get_current_facts(with_surrogate_ids(raw_df)), "duration_seconds"
    ) == [(20,), (30,), (40,)]


def test_validation_routes_each_row_to_exactly_one_table(
    spark, dirty_landing, warehouse
):
    invalid_seqs = {
        row.seq
        for row in validate_entries(spark, dirty_landing, warehouse.root).collect()
    }
    raw_df = spark.read.parquet(f"{dirty_landing}/time_entries.parquet")
    accepted_df = warehouse.read("accepted_entries")
    quarantined_df = warehouse.read("quarantined_entries")
    assert {seq for (seq,) in rows_of(quarantined_df, "seq")} == invalid_seqs
    assert rows_of(accepted_df.union(quarantined_df), *raw_df.columns) == rows_of(
        raw_df
    )


def test_billable_diagnostic_logs_example_of_each_flag(spark, dirty_landing, caplog):
    caplog.set_level("INFO", "hourloom")
    billable_diagnostic(spark, dirty_landing)
    assert all(
        f"{{'{name}': {flag}" in caplog.text
        for name in ("billable", "is_billable")
        for flag in (True, False)
    )

"""Flatten raw time entries into warehouse fact rows, with defaults applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    desc,
    lit,
    sha2,
    substring_index,
    transform,
    when,
)

from hourloom.functions.numbers import (
    SECONDS_PER_MINUTE,
    null_to_zero,
    integer_divide,
    to_rounded_hours,
)
from hourloom.functions.text import blank_to_null, is_blank
from hourloom.functions.times import (
    DayRange,
    parse_iso_timestamp,
    parse_iso_date,
    to_utc_date,
)
from hourloom.operators.dedupe import keep_first

ENTRY_KEY = "entry_id"
SURROGATE_PREFIX = "surrogate:"

FACT_SCHEMA = """
    entry_id string, user_id string, project_id string, client_id string,
    user_name string, user_email string, project_name string, client_name string,
    date date, start_time timestamp, end_time timestamp,
    duration_seconds bigint, duration_minutes bigint, duration_hours double,
    is_billable boolean, billable_amount double, cost_amount double,
    description string, tags array<string>, task_id string, task_name string,
    plan_person_id bigint, plan_project_id bigint,
    person_matched_by_email boolean, project_matched_by_name boolean,
    createdAt timestamp, updatedAt timestamp
"""

# A change to any of these fields between two versions of an entry counts as an edit.
EDITABLE_FIELDS = (
    "project_id",
    "date",
    "duration_seconds",
    "is_billable",
    "description",
)


def _get_field_or_default(raw_df: DataFrame, name: str, default: object = "") -> Column:
    """Return a top-level field, or `default` if its key was missing. In typed rows, null counts as missing."""
    if "has" in raw_df.columns:
        return when(col("has")[name], col(name)).otherwise(default)
    return coalesce(name, lit(default))


def entry_id(raw_df: DataFrame) -> Column:
    """Return the existing `entry_id`, else a non-blank `_id`, else `id`. Entries with no id all get ''."""
    if ENTRY_KEY in raw_df.columns:
        return col(ENTRY_KEY)
    return coalesce(blank_to_null("_id"), _get_field_or_default(raw_df, "id"))


def with_entry_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn(ENTRY_KEY, entry_id(raw_df))


def with_surrogate_ids(raw_df: DataFrame) -> DataFrame:
    """Like `with_entry_id`, but fill missing ids with a surrogate key hashed from user, project and start.

    Entries without an id would otherwise be deduplicated into one row. The key is stable across pulls
    when the duration or description is edited, so corrections still overwrite the original entry.
    """
    hashes = [
        sha2(coalesce(name, lit("")), 256)
        for name in ("userId", "projectId", "timeInterval.start")
    ]
    surrogate_key = concat(lit(SURROGATE_PREFIX), sha2(concat(*hashes), 256))
    return raw_df.withColumn(
        ENTRY_KEY, coalesce(blank_to_null(entry_id(raw_df)), surrogate_key)
    )


def flatten(raw_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten each raw entry into an unlinked fact row, preceded by the raw `passthrough_cols`.

    `date` is the user's local date, not the UTC date. The duration comes from the tracker and may
    differ from end minus start. `pulled_at` replaces the current time to keep reruns deterministic.
    """
    start_text = col("timeInterval.start")
    start = parse_iso_timestamp(start_text)
    end = parse_iso_timestamp("timeInterval.end")
    local_date = parse_iso_date(substring_index(start_text, "T", 1))
    seconds = null_to_zero("timeInterval.duration")
    tag_names = transform("tags.name", lambda name: coalesce(name, lit("")))
    columns = {
        ENTRY_KEY: entry_id(raw_df),
        "user_id": _get_field_or_default(raw_df, "userId"),
        "project_id": _get_field_or_default(raw_df, "projectId"),
        "client_id": _get_field_or_default(raw_df, "clientId"),
        "user_name": _get_field_or_default(raw_df, "userName"),
        "user_email": _get_field_or_default(raw_df, "userEmail"),
        "project_name": _get_field_or_default(raw_df, "projectName"),
        "client_name": _get_field_or_default(raw_df, "clientName"),
        "date": when(is_blank(start_text), to_utc_date("pulled_at")).otherwise(
            local_date
        ),
        "start_time": start,
        "end_time": end,
        "duration_seconds": seconds,
        "duration_minutes": integer_divide(seconds, SECONDS_PER_MINUTE),
        "duration_hours": to_rounded_hours(seconds),
        "is_billable": _get_field_or_default(raw_df, "billable", False),
        "billable_amount": _get_field_or_default(raw_df, "billableAmount", 0.0),
        "cost_amount": _get_field_or_default(raw_df, "costAmount", 0.0),
        "description": _get_field_or_default(raw_df, "description"),
        "tags": coalesce(tag_names, array().cast("array<string>")),
        "task_id": _get_field_or_default(raw_df, "taskId"),
        "task_name": _get_field_or_default(raw_df, "taskName"),
        "plan_person_id": lit(None).cast("bigint"),
        "plan_project_id": lit(None).cast("bigint"),
        "person_matched_by_email": lit(False),
        "project_matched_by_name": lit(False),
        "createdAt": coalesce(start, "pulled_at"),
        "updatedAt": coalesce(end, start, "pulled_at"),
    }
    return raw_df.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in columns.items()]
    )


def starts_within(date_range: DayRange) -> Column:
    """Return whether a fact's UTC start date is within `date_range`."""
    return to_utc_date("start_time").between(*date_range)


def get_facts_in_range(
    raw_df: DataFrame, date_range: DayRange, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return facts for the raw entries that start within `date_range`.

    A UTC offset shifts the start by less than a day, so a prefilter on the raw string excludes most
    entries. With literal dates, the predicate is pushed down to the scan, which skips older history.
    """
    start = col("timeInterval.start")
    lower_bound = date_sub(date_range.first, 1)
    upper_bound = date_add(date_range.last, 2)
    candidates_df = raw_df.filter(
        (start >= lower_bound.cast("string")) & (start < upper_bound.cast("string"))
    )
    return flatten(candidates_df, passthrough_cols).filter(starts_within(date_range))


def deduplicate_within_pulls(entries_df: DataFrame) -> DataFrame:
    """Deduplicate by pull and entry id, keeping the first occurrence even if later ones differ."""
    return keep_first(entries_df, ["extract_no", ENTRY_KEY], ["seq"])


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry id: its first occurrence in the latest pull that contains it."""
    return keep_first(entries_df, [ENTRY_KEY], [desc("extract_no"), "seq"])


def get_current_facts(
    raw_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the facts that syncing every pull in order would produce. Deduplicates before parsing timestamps."""
    return flatten(get_latest_entries(with_entry_id(raw_df)), passthrough_cols)

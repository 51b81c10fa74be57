"""Reconcile stored entries against the tracker's latest pulls, the source of truth for their trailing window.

The stored table combines entries from several business units, each pulled separately, and does not record
which unit an entry came from.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    struct,
    when,
)

from hourloom.entries.facts import (
    EDITABLE_FIELDS,
    ENTRY_KEY,
    get_current_facts,
    starts_within,
    with_entry_id,
)
from hourloom.functions.numbers import total
from hourloom.functions.times import DayRange, to_utc_date
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.operators.totals import with_totals
from hourloom.sources.extracts import last_pull_date, newest_extract

# Maximum difference at which two duration totals are still considered equal.
TOLERANCE_SECONDS = 360

_SUMMARY_KEYS = ["user_id", "project_id"]


class SyncUnit(NamedTuple):
    """A business unit's `raw` entries from all pulls. `whole` is False if the latest pull is missing pages."""

    raw: DataFrame
    whole: bool = True


def _get_latest_pull_times(units: Sequence[SyncUnit]) -> list[Column]:
    return [
        newest_extract(unit.raw).select(F.max("pulled_at")).scalar() for unit in units
    ]


def _with_source_presence(stored_df: DataFrame, units: Sequence[SyncUnit]) -> DataFrame:
    """Add `listed` (whether the entry is in a latest pull) and `missed_at` (when it was confirmed missing, if so).

    An entry may belong to any unit that has ever returned it, or to any unit if none has. It is confirmed
    missing only if the latest pull of every such unit is complete and covers the entry's start time.
    """
    occurrences_df = union_by_name(
        with_entry_id(unit.raw).select(
            ENTRY_KEY,
            lit(1 << unit_index).alias("units"),
            (col("extract_no") == unit.raw.select(F.max("extract_no")).scalar()).alias(
                "listed"
            ),
        )
        for unit_index, unit in enumerate(units)
    )
    presence_df = occurrences_df.groupBy(ENTRY_KEY).agg(
        bit_or("units").alias("units"), F.max("listed").alias("listed")
    )

    in_source = col("listed").eqNullSafe(True)
    is_confirmed_missing = (col(ENTRY_KEY) != "") & ~in_source
    pull_times = []
    for unit_index, (unit, pulled_at) in enumerate(
        zip(units, _get_latest_pull_times(units), strict=True)
    ):
        is_candidate_unit = coalesce(
            col("units").bitwiseAND(1 << unit_index) != 0, lit(True)
        )
        covers_start = pulled_at.isNull() | starts_within(
            DayRange.trailing(to_utc_date(pulled_at))
        )
        is_confirmed_missing &= ~is_candidate_unit | (covers_start & unit.whole)
        pull_times.append(when(is_candidate_unit, pulled_at))
    presence_cols = {
        "listed": in_source,
        "missed_at": when(is_confirmed_missing, array_max(array(*pull_times))),
    }
    return (
        lookup_join(stored_df, presence_df, ENTRY_KEY)
        .withColumns(presence_cols)
        .drop("units")
    )


def mark_soft_deletes(stored_df: DataFrame, units: Sequence[SyncUnit]) -> DataFrame:
    """Return all stored rows, setting `deleted_at` on those expected in but missing from their unit's latest pull.

    An incomplete pull soft-deletes nothing. An existing `deleted_at` is preserved, or cleared if the entry reappears.
    """
    existing_deleted_at = (
        col("deleted_at") if "deleted_at" in stored_df.columns else lit(None)
    )
    deleted_at = when(~col("listed"), coalesce(existing_deleted_at, "missed_at"))
    return (
        _with_source_presence(stored_df, units)
        .withColumn("deleted_at", deleted_at)
        .drop("listed", "missed_at")
    )


def reconcile_entries_per_day(
    stored_df: DataFrame, units: Sequence[SyncUnit]
) -> DataFrame:
    """Count correct, outdated, missing, deleted and duplicate stored entries per date, relative to the latest pulls.

    An entry counts as deleted upstream if `mark_soft_deletes` would mark it.
    """
    content_cols = [ENTRY_KEY, *EDITABLE_FIELDS]
    is_deleted = col("missed_at").isNotNull().alias("gone")
    target_df = _with_source_presence(stored_df, units).select(
        *content_cols, lit(1).alias("copies"), is_deleted
    )
    source_dfs = [
        get_current_facts(newest_extract(unit.raw)).select(
            *content_cols, lit(1).alias("listed")
        )
        for unit in units
    ]
    # Group both sides by content so that partial aggregation combines duplicates before the shuffle.
    content_counts_df = (
        union_by_name([target_df, *source_dfs])
        .filter(col(ENTRY_KEY) != "")
        .groupBy(*content_cols)
        .agg(
            total("listed").alias("listed"),
            total("copies").alias("copies"),
            F.max("gone").alias("gone"),
        )
    )
    in_source = col("listed") > 0
    entries_df = content_counts_df.groupBy(ENTRY_KEY).agg(
        F.max(struct(in_source, "date"))["date"].alias("date"),
        F.sum("listed").alias("listed"),
        F.sum("copies").alias("copies"),
        total("copies", in_source).alias("right_copies"),
        F.max("gone").alias("gone"),
    )
    is_stored = col("copies") > 0
    matches_source = col("right_copies") > 0
    return (
        entries_df.filter(in_source | col("gone"))
        .groupBy("date")
        .agg(
            count_if(matches_source).alias("correct"),
            count_if(in_source & is_stored & ~matches_source).alias("outdated"),
            count_if(~is_stored).alias("missing"),
            count_if(~in_source).alias("deleted_upstream"),
            total(col("copies") - 1, is_stored).alias("surplus_copies"),
        )
    )


def _resolve_day_range(
    pulls: Sequence[DataFrame], start_date: date | None, end_date: date | None
) -> DayRange:
    return DayRange.trailing(
        last_pull_date(union_by_name(df.select("pulled_at") for df in pulls)),
        start_date,
        end_date,
    )


def _summarize_durations(
    facts_by_source: dict[str, DataFrame], day_range: DayRange
) -> DataFrame:
    """Sum each source's seconds and billable seconds by user and project, by user, and overall."""
    group_keys = [coalesce(name, lit("")).alias(name) for name in _SUMMARY_KEYS]
    user_project_df = union_by_name(
        facts_df.filter(starts_within(day_range))
        .groupBy(*group_keys)
        .agg(
            total("duration_seconds").alias(f"{source}_seconds"),
            total("duration_seconds", "is_billable").alias(
                f"{source}_billable_seconds"
            ),
        )
        for source, facts_df in facts_by_source.items()
    )
    rollup_df = with_totals(
        user_project_df,
        _SUMMARY_KEYS,
        [
            total(name).alias(name)
            for name in user_project_df.columns[len(group_keys) :]
        ],
    )
    return rollup_df.select(
        get(lit(["total", "user", "project"]), "depth").alias("summary_level"),
        *user_project_df.columns,
    )


def _union_current_facts(pulls: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(get_current_facts(df).dropna(subset=ENTRY_KEY) for df in pulls)


def build_tracker_summary(
    pulls: Sequence[DataFrame],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Sum the durations of entries that start in the UTC date range, with subtotals, given one pull per unit.

    By default, the range is the trailing window ending on the date of the latest pull.
    """
    return _summarize_durations(
        {"tracker": _union_current_facts(pulls)},
        _resolve_day_range(pulls, start_date, end_date),
    )


def reconcile_summaries(
    stored_df: DataFrame,
    pulls: Sequence[DataFrame],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Compare `build_tracker_summary` with the same totals over all stored rows, flagging mismatches in `differs`."""
    totals_df = _summarize_durations(
        {"tracker": _union_current_facts(pulls), "stored": stored_df},
        _resolve_day_range(pulls, start_date, end_date),
    )
    diff, billable_diff = (
        col(f"tracker_{name}") - col(f"stored_{name}")
        for name in ("seconds", "billable_seconds")
    )
    max_abs_diff = greatest(
        F.abs(diff), F.abs(billable_diff), F.abs(diff - billable_diff)
    )
    return totals_df.withColumn("differs", max_abs_diff > TOLERANCE_SECONDS)

"""Profiling metrics for a batch of entries, computed before deduplication.

These functions take facts that still have a `seq` column and aggregate them by `group_cols`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    lower,
    min_by,
)

from hourloom.entries.facts import ENTRY_KEY
from hourloom.entries.lookups import Lookups
from hourloom.entries.totals import sum_entries
from hourloom.functions.numbers import (
    to_hour_hundredths,
    format_percentage,
    to_rounded_hours,
    total,
)
from hourloom.functions.text import blank_to_null
from hourloom.operators.numbering import add_row_numbers

# Maximum difference between raw and loaded hours before a warning, in hundredths of an hour.
HOUR_GAP_TOLERANCE = 10


def distinct_count_columns() -> dict[str, Column]:
    """Return the expressions that identify a user, project and entry, keyed by distinct-count metric name."""
    return {
        "unique_users": lower(blank_to_null("user_email")),
        "unique_projects": blank_to_null("project_name"),
        "unique_ids": blank_to_null(ENTRY_KEY),
    }


def hour_measures() -> list[Column]:
    """Return aggregates for total, billable and non-billable hours. Seconds are summed before rounding."""
    total_seconds = total("duration_seconds")
    billable_seconds = total("duration_seconds", "is_billable")
    return [
        to_rounded_hours(total_seconds).alias("total_hours"),
        to_rounded_hours(billable_seconds).alias("billable_hours"),
        to_rounded_hours(total_seconds - billable_seconds).alias("non_billable_hours"),
    ]


def profile_measures() -> list[Column]:
    entry_count = count("*")
    billable_count = count_if("is_billable")
    distinct_cols = distinct_count_columns()
    ids = distinct_cols["unique_ids"]
    return [
        entry_count.alias("total_entries"),
        billable_count.alias("billable_entries"),
        (entry_count - billable_count).alias("non_billable_entries"),
        format_percentage(billable_count, entry_count).alias("billable_percentage"),
        *hour_measures(),
        *[count_distinct(expr).alias(name) for name, expr in distinct_cols.items()],
        (count(ids) - count_distinct(ids)).alias("duplicates_detected"),
    ]


def coverage_measures(entries_per_row: Column) -> list[Column]:
    entry_count = total(entries_per_row)
    measures = [entry_count.alias("entries")]
    for entity, match_flag in (
        ("people", "person_matched_by_email"),
        ("projects", "project_matched_by_name"),
    ):
        matched_count = total(entries_per_row, match_flag)
        measures += [
            matched_count.alias(f"matched_{entity}"),
            (entry_count - matched_count).alias(f"unmatched_{entity}"),
            format_percentage(matched_count, entry_count).alias(f"{entity}_percentage"),
        ]
    return measures


def profile(facts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the billable share, hours, distinct user, project and id counts, and duplicate count."""
    return facts_df.groupBy(*group_cols).agg(*profile_measures())


def compute_link_coverage(
    facts_df: DataFrame, lookups: Lookups, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute match counts and rates against planner people and projects."""
    linked_df = lookups.link(
        sum_entries(facts_df, *group_cols, "user_email", "project_name")
    )
    return linked_df.groupBy(*group_cols).agg(*coverage_measures(col("entries")))


def reconcile(facts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compare raw tracker hours with the hours to be loaded, and flag differences above the tolerance.

    The totals can differ because duplicates are dropped and each loaded entry is rounded individually.
    """
    per_entry_df = facts_df.groupBy(*group_cols, ENTRY_KEY).agg(
        count("*").alias("copies"),
        F.sum("duration_seconds").alias("all_seconds"),
        min_by("duration_seconds", "seq").alias("seconds"),
        min_by("is_billable", "seq").alias("is_billable"),
    )
    raw_total = to_hour_hundredths(total("all_seconds"))
    loaded_total = total("hundredths")
    billable_total = total("hundredths", "is_billable")
    return (
        per_entry_df.withColumn("hundredths", to_hour_hundredths("seconds"))
        .groupBy(*group_cols)
        .agg(
            (raw_total / 100).alias("raw_hours"),
            (loaded_total / 100).alias("fact_hours"),
            (billable_total / 100).alias("billable_hours"),
            ((loaded_total - billable_total) / 100).alias("non_billable_hours"),
            total(col("copies") - 1).alias("dropped_rows"),
            total(col("all_seconds") - col("seconds")).alias("dropped_seconds"),
            ((loaded_total - raw_total) / 100).alias("gap_hours"),
            (F.abs(loaded_total - raw_total) > HOUR_GAP_TOLERANCE).alias("flagged"),
        )
    )


def list_users_and_projects(
    facts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """List the distinct users and projects counted by `profile` as numbered rows, avoiding one large array."""
    distinct_cols = distinct_count_columns()
    items_by_kind = create_map(
        lit("user"),
        distinct_cols["unique_users"],
        lit("project"),
        distinct_cols["unique_projects"],
    )
    items_df = (
        facts_df.select(*group_cols, explode(items_by_kind).alias("kind", "item"))
        .dropna(subset="item")
        .distinct()
    )
    return add_row_numbers(items_df, ["item"], "item_no", within=[*group_cols, "kind"])

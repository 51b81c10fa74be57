"""Reports on time-tracking activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_distinct,
    explode_outer,
    least,
    lit,
    unix_date,
    unix_micros,
)

from hourloom.functions.numbers import null_to_zero, integer_divide, safe_divide, total
from hourloom.functions.text import blank_to_null
from hourloom.functions.times import MICROS_PER_SECOND, month_start
from hourloom.operators.hierarchy import roll_up
from hourloom.operators.intervals import find_overlapping_pairs
from hourloom.operators.joins import lookup_join
from hourloom.operators.medians import median_and_mad


def trailing_days_window(partition_col: str, days: int) -> WindowSpec:
    """Return a window over the trailing `days` calendar days. Expects one row per partition key and `date`."""
    return (
        Window.partitionBy(partition_col)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )


def time_per_tag(facts: DataFrame) -> DataFrame:
    """Aggregate time by tag and month. An entry counts in full under each of its tags, or under null if untagged."""
    return (
        facts.withColumn(
            "tag_name", explode_outer(array_except("tags", array(lit(""))))
        )
        .groupBy("tag_name", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("entries"),
            count_distinct(blank_to_null("user_id")).alias("users"),
            total("duration_seconds").alias("seconds"),
            total("duration_seconds", "is_billable").alias("billable_seconds"),
        )
    )


def rolling_load(facts: DataFrame) -> DataFrame:
    """Return each user's daily seconds with rolling 7-day and 28-day sums and the 28-day billable share."""
    daily_totals = (
        facts.filter((col("user_id") != "") & col("date").isNotNull())
        .groupBy("user_id", "date")
        .agg(
            total("duration_seconds").alias("seconds"),
            total("duration_seconds", "is_billable").alias("billable"),
        )
    )
    window_7d = trailing_days_window("user_id", 7)
    window_28d = trailing_days_window("user_id", 28)
    return daily_totals.select(
        "user_id",
        "date",
        "seconds",
        F.sum("seconds").over(window_7d).alias("seconds_7d"),
        F.sum("seconds").over(window_28d).alias("seconds_28d"),
        safe_divide(
            F.sum("billable").over(window_28d), F.sum("seconds").over(window_28d)
        ).alias("billable_share_28d"),
    )


def double_booked_entries(facts: DataFrame) -> DataFrame:
    """Find pairs of overlapping entries for the same user. Back-to-back entries do not count as overlapping."""
    intervals = facts.filter(
        (col("user_id") != "") & (col("end_time") > col("start_time"))
    )
    pairs = find_overlapping_pairs(
        intervals.select(
            "user_id", "entry_id", "start_time", "end_time", "is_billable"
        ),
        "user_id",
        "entry_id",
    )
    overlap_micros = unix_micros(
        least("first.end_time", "second.end_time")
    ) - unix_micros("second.start_time")
    return pairs.select(
        col("first.entry_id").alias("first_entry_id"),
        col("second.entry_id").alias("second_entry_id"),
        "first.user_id",
        integer_divide(overlap_micros, MICROS_PER_SECOND).alias("overlap_seconds"),
        (col("first.is_billable") & col("second.is_billable")).alias("both_billable"),
    )


def find_duration_outliers(facts: DataFrame, threshold: float) -> DataFrame:
    """Find entries more than `threshold` median absolute deviations (MAD) from the user's median duration."""
    join_keys = ["user_id", "duration_seconds"]
    entries = facts.filter(
        (col("user_id") != "") & (col("duration_seconds") > 0)
    ).select("entry_id", *join_keys)
    outliers = (
        median_and_mad(entries, *join_keys)
        .withColumn(
            "score", safe_divide(col("duration_seconds") - col("median"), "spread")
        )
        .filter(F.abs("score") > threshold)
        .withColumnsRenamed({"median": "median_seconds", "spread": "spread_seconds"})
    )
    return lookup_join(entries, outliers, join_keys, "inner")


def time_per_reporting_line(linked_facts: DataFrame, people: DataFrame) -> DataFrame:
    """Return each person's position in the reporting hierarchy, with rolled-up headcount and logged time."""
    person_totals = linked_facts.groupBy(col("plan_person_id").alias("id")).agg(
        F.sum("duration_seconds").alias("seconds")
    )
    nodes = people.join(person_totals, "id", "left").select(
        col("id").alias("node"),
        col("managerId").alias("parent"),
        null_to_zero("seconds").alias("weight"),
    )
    return roll_up(nodes).select(
        col("node").alias("person_id"),
        col("top").alias("top_id"),
        "depth",
        (col("members") - 1).alias("reports"),
        col("weight").alias("own_seconds"),
        col("total").alias("org_seconds"),
    )

"""Reports comparing logged time with planned assignments, contracts and time off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from hourloom.entries.lookups import is_linked
from hourloom.functions.numbers import SECONDS_PER_MINUTE, safe_divide, total
from hourloom.functions.times import Period, month_start, week_start
from hourloom.operators.date_ranges import (
    coverage_steps,
    is_covered,
    join_covered_days,
    explode_workdays,
)
from hourloom.operators.joins import lookup_join, union_by_name
from hourloom.reports.capacity import assigned_weeks, contracted_workdays, person_ranges


def _linked_entries(linked_facts: DataFrame) -> DataFrame:
    """Keep entries with a date and a matched planner person, adding the planner ids as `person_id` and `project_id`."""
    id_cols = {"person_id": col("plan_person_id"), "project_id": col("plan_project_id")}
    return linked_facts.dropna(subset=["plan_person_id", "date"]).withColumns(id_cols)


def _time_measures() -> list[Column]:
    return [
        count("*").alias("entries"),
        total("duration_seconds").alias("seconds"),
        total("duration_seconds", "is_billable").alias("billable_seconds"),
    ]


def _days_off(time_offs: DataFrame, period: Period) -> DataFrame:
    """Explode time-off ranges into workdays. A null `minutesPerDay` means a full day off."""
    minutes = col("minutesPerDay")
    full_day_flag = minutes.isNull().cast("int").alias("whole_days_off")
    return explode_workdays(
        person_ranges(time_offs, minutes.alias("minutes_off"), full_day_flag), period
    )


def plan_variance(
    linked_facts: DataFrame, assignments: DataFrame, period: Period
) -> DataFrame:
    """Compare planned minutes with logged seconds by person, project and week."""
    planned = assigned_weeks(
        assignments.dropna(subset=["personId", "projectId"]), period
    ).select(
        col("personId").alias("person_id"),
        col("projectId").alias("project_id"),
        "week_start",
        "minutes",
    )
    actual = _linked_entries(
        linked_facts.filter(is_linked() & period.contains("date"))
    ).withColumn("week_start", week_start("date"))
    coverage = when(count("duration_seconds") == 0, "plan_only").when(
        count("minutes") == 0, "actual_only"
    )
    return (
        union_by_name([planned, actual])
        .groupBy("person_id", "project_id", "week_start")
        .agg(
            total("minutes").alias("planned_minutes"),
            total("duration_seconds").alias("actual_seconds"),
            (total("duration_seconds") - total("minutes") * SECONDS_PER_MINUTE).alias(
                "variance_seconds"
            ),
            coverage.otherwise("both").alias("coverage"),
        )
    )


def utilization(
    linked_facts: DataFrame, contracts: DataFrame, time_offs: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly utilization per person: billable time / (contracted time - time off)."""
    available_minutes = col("contract_minutes") - col("minutes_off")
    capacity = (
        contracted_workdays(contracts, period, _days_off(time_offs, period))
        .filter((col("whole_days_off") == 0) & (available_minutes > 0))
        .select("person_id", "date", available_minutes.alias("minutes"))
    )
    return (
        union_by_name(
            [capacity, _linked_entries(linked_facts).filter(period.contains("date"))]
        )
        .groupBy("person_id", month_start("date").alias("month_start"))
        .agg(
            total("minutes").alias("capacity_minutes"),
            total("duration_seconds").alias("logged_seconds"),
            total("duration_seconds", "is_billable").alias("billable_seconds"),
        )
        .withColumn(
            "utilization",
            safe_divide(
                "billable_seconds", col("capacity_minutes") * SECONDS_PER_MINUTE
            ),
        )
    )


def weeks_with_missing_days(
    linked_facts: DataFrame, contracts: DataFrame, time_offs: DataFrame, period: Period
) -> DataFrame:
    """Find weeks in which a person has at least one expected workday with no time entries."""
    entries = (
        _linked_entries(linked_facts)
        .filter(period.contains("date"))
        .select("person_id", "date", lit(1).alias("entries"))
    )
    is_missing = col("entries") == 0
    return (
        contracted_workdays(contracts, period, _days_off(time_offs, period), entries)
        .filter((col("contract_minutes") > 0) & (col("whole_days_off") == 0))
        .groupBy("person_id", week_start("date").alias("week_start"))
        .agg(
            count("*").alias("expected_days"),
            count_if(is_missing).alias("missing_days"),
            total("contract_minutes", is_missing).alias("missing_minutes"),
            F.min(when(is_missing, col("date"))).alias("first_missing"),
        )
        .filter(col("missing_days") > 0)
    )


def work_without_assignment(
    linked_facts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Aggregate time by person and project for dates on which the person was not assigned to that project."""
    join_keys = ["person_id", "project_id"]
    coverage = coverage_steps(
        person_ranges(assignments, col("projectId").alias("project_id")),
        join_keys,
        "assigned",
    )
    return (
        lookup_join(
            _linked_entries(linked_facts.filter(is_linked())), coverage, join_keys
        )
        .filter(~is_covered(col("date"), "assigned"))
        .groupBy(*join_keys)
        .agg(
            *_time_measures(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            bool_or(col("assigned").isNotNull()).alias("ever_assigned"),
        )
    )


def billable_flag_conflicts(
    linked_facts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Summarize entries whose billable flag conflicts with the plan, by person and project.

    An entry conflicts if its date is covered by an assignment with the opposite flag and by none with the same flag.
    """
    join_keys = ["person_id", "project_id"]
    entries = _linked_entries(linked_facts.filter(is_linked()))
    for name, flag in (("billable_plan", True), ("other_plan", False)):
        ranges = person_ranges(
            assignments.filter(col("isBillable") == flag),
            col("projectId").alias("project_id"),
        )
        entries = lookup_join(
            entries, coverage_steps(ranges, join_keys, name), join_keys
        )
    has_billable_plan, has_non_billable_plan = (
        is_covered(col("date"), name) for name in ("billable_plan", "other_plan")
    )
    return (
        entries.filter(
            (has_billable_plan != has_non_billable_plan)
            & (col("is_billable") != has_billable_plan)
        )
        .groupBy(*join_keys, col("is_billable").alias("logged_as_billable"))
        .agg(
            *_time_measures(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .drop("billable_seconds")
    )


def work_in_time_off(linked_facts: DataFrame, time_offs: DataFrame) -> DataFrame:
    """Summarize time logged during full-day time off, per time-off record."""
    daily_totals = (
        _linked_entries(linked_facts)
        .filter(col("duration_seconds") > 0)
        .groupBy("person_id", "date")
        .agg(*_time_measures())
    )
    ranges = person_ranges(
        time_offs.filter(col("minutesPerDay").isNull()),
        col("id").alias("time_off_id"),
        "kind",
    )
    return (
        join_covered_days(ranges, daily_totals, ["person_id"])
        .groupBy("time_off_id", "person_id", "kind")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("days_worked"),
            F.sum("seconds").alias("seconds"),
            F.sum("billable_seconds").alias("billable_seconds"),
        )
    )

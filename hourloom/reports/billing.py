"""Reports on hours, revenue, cost and budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, lit, row_number, struct, when

from hourloom.entries.lookups import Lookups, is_linked
from hourloom.entries.totals import sum_entries
from hourloom.functions.numbers import (
    SECONDS_PER_HOUR,
    to_money,
    safe_divide,
    to_rounded_hours,
    total,
)
from hourloom.functions.times import month_start
from hourloom.operators.joins import lookup_join
from hourloom.operators.totals import with_totals
from hourloom.reports.capacity import contract_on, contract_timelines


def _summary_level(level_names: Sequence[str]) -> Column:
    return get(lit(list(level_names)), "depth").alias("summary_level")


def hours_per_person_and_project(facts: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute exact sums of per-entry rounded hours by planner person and project. Unmatched entries are kept."""
    linked_totals = lookups.link(
        sum_entries(facts, "user_email", "project_name", "is_billable")
    )
    total_hundredths = total("hour_hundredths")
    billable_hundredths = total("hour_hundredths", "is_billable")
    return linked_totals.groupBy("plan_person_id", "plan_project_id").agg(
        total("entries").alias("entries"),
        (total_hundredths / 100).alias("total_hours"),
        (billable_hundredths / 100).alias("billable_hours"),
        ((total_hundredths - billable_hundredths) / 100).alias("non_billable_hours"),
    )


def hours_summary(facts: DataFrame) -> DataFrame:
    """Roll up hours by user and project, by user, and overall. Each level is rounded after summing its seconds."""
    group_cols = ["user_id", "project_id"]
    user_project_totals = facts.groupBy(*group_cols).agg(
        count("*").alias("entries"),
        total("duration_seconds").alias("seconds"),
        total("duration_seconds", "is_billable").alias("billable"),
    )
    rollup = with_totals(
        user_project_totals,
        group_cols,
        [total(name).alias(name) for name in ("entries", "seconds", "billable")],
    )
    return rollup.select(
        _summary_level(["total", "user", "project"]),
        *group_cols,
        "entries",
        to_rounded_hours("seconds").alias("total_hours"),
        to_rounded_hours("billable").alias("billable_hours"),
        to_rounded_hours(col("seconds") - col("billable")).alias("non_billable_hours"),
    )


def margins(facts: DataFrame) -> DataFrame:
    """Roll up revenue, cost and margin by client, project and month. Only billable entries count toward revenue."""
    group_cols = ["client_id", "project_id", "month_start"]
    measures = {
        "entries": count("*"),
        "billable_seconds": total("duration_seconds", "is_billable"),
        "revenue": total(to_money("billable_amount"), "is_billable"),
        "cost": total(to_money("cost_amount")),
    }
    monthly = facts.withColumn("month_start", month_start("date")).groupBy(*group_cols)
    monthly = monthly.agg(*[measure.alias(name) for name, measure in measures.items()])
    margin = col("revenue") - col("cost")
    return with_totals(
        monthly, group_cols, [total(name).alias(name) for name in measures]
    ).select(
        _summary_level(["total", "client", "project", "month"]),
        *group_cols,
        "entries",
        "billable_seconds",
        col("revenue").cast("double"),
        col("cost").cast("double"),
        margin.cast("double").alias("margin"),
        safe_divide(margin, "revenue").alias("margin_rate"),
    )


def budget_burn(linked_facts: DataFrame, projects: DataFrame) -> DataFrame:
    """Compare each planner project's daily and cumulative billed amounts with its budget.

    The running sum uses daily totals, so each project's window partition has at most one row per date.
    """
    daily_totals = (
        linked_facts.filter(
            col("is_billable")
            & col("plan_project_id").isNotNull()
            & col("date").isNotNull()
        )
        .groupBy(col("plan_project_id").alias("project_id"), "date")
        .agg(total(to_money("billable_amount")).alias("billed"))
        .join(
            projects.select(col("id").alias("project_id"), "budget"),
            "project_id",
            "left",
        )
    )
    running_window = Window.partitionBy("project_id").orderBy("date")
    budget = when(col("budget") > 0, col("budget"))
    first_overrun_date = F.min(when(col("billed_to_date") > budget, col("date"))).over(
        running_window
    )
    return daily_totals.withColumn(
        "billed_to_date", F.sum("billed").over(running_window).cast("double")
    ).select(
        "project_id",
        "date",
        col("billed").cast("double"),
        "billed_to_date",
        "budget",
        safe_divide("billed_to_date", budget).alias("budget_used"),
        col("date").eqNullSafe(first_overrun_date).alias("first_overrun"),
    )


def cost_at_contract_rate(linked_facts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute each entry's cost from the hourly rate of the person's contract in effect on the entry date."""
    timelines = contract_timelines(contracts).withColumnRenamed(
        "person_id", "plan_person_id"
    )
    entries = lookup_join(linked_facts, timelines, "plan_person_id")
    return entries.withColumn("contract", contract_on(col("date"))).select(
        "entry_id",
        "plan_person_id",
        "date",
        col("contract.id").alias("contract_id"),
        col("contract.costPerHour").alias("cost_per_hour"),
        (
            col("duration_seconds") / SECONDS_PER_HOUR * col("contract.costPerHour")
        ).alias("contract_cost"),
        "cost_amount",
    )


def top_projects(
    linked_facts: DataFrame, people: DataFrame, projects: DataFrame, top_n: int
) -> DataFrame:
    """Return the top N projects by logged time per team and month, with their share of the team's total.

    Each task applies the top-N limit before the shuffle, and team totals are aggregated separately,
    so no single task holds all of a large team's projects.
    """
    monthly_totals = (
        linked_facts.filter(is_linked() & col("date").isNotNull())
        .groupBy(
            "plan_person_id",
            month_start("date").alias("month_start"),
            "plan_project_id",
        )
        .agg(F.sum("duration_seconds").alias("seconds"))
    )
    teams = people.select(
        col("id").alias("plan_person_id"), col("teamId").alias("team_id")
    )
    # Use a struct as the join key so rows with a null team_id still match.
    team_month = struct("team_id", "month_start").alias("team_month")
    project_totals = (
        lookup_join(monthly_totals, teams, "plan_person_id")
        .groupBy(team_month, col("plan_project_id").alias("project_id"))
        .agg(F.sum("seconds").alias("seconds"))
    )
    team_totals = project_totals.groupBy("team_month").agg(
        F.sum("seconds").alias("team_seconds")
    )
    rank = row_number().over(
        Window.partitionBy("team_month").orderBy(desc("seconds"), "project_id")
    )
    top_ranked = project_totals.withColumn("project_rank", rank).filter(
        col("project_rank") <= top_n
    )
    project_names = projects.select(
        col("id").alias("project_id"), col("name").alias("project_name")
    )
    return lookup_join(
        top_ranked.join(team_totals, "team_month"), project_names, "project_id"
    ).select(
        "team_month.*",
        col("project_rank").cast("bigint"),
        "project_id",
        "project_name",
        "seconds",
        safe_divide("seconds", "team_seconds").alias("time_share"),
    )

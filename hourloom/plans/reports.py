"""Jobs that report on logged time, billing and resource planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourloom.entries.facts import flatten, starts_within
from hourloom.entries.lookups import link_people
from hourloom.entries.totals import sum_entries
from hourloom.functions.times import DayRange, Period, month_start
from hourloom.reports import (
    activity,
    adherence,
    billing,
    capacity,
    estimates,
    headcount,
)
from hourloom.sources.extracts import last_pull_date
from hourloom.sources.landing import LandingZone
from hourloom.warehouse import Warehouse

# The default report periods.
HALF_YEAR = Period(date(2024, 1, 1), date(2024, 6, 30))
YEAR = Period(date(2024, 1, 1), date(2024, 12, 31))
THIRTEEN_WEEKS_AHEAD = Period(date(2024, 7, 1), date(2024, 9, 29))


def person_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billable and non-billable hours by planner person and project."""
    landing = LandingZone(spark, data_dir)
    return billing.hours_per_person_and_project(
        landing.current_entries(), landing.lookups()
    )


def user_project_summary(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Aggregate hours by user and project, with subtotals. The date range defaults to the trailing window."""
    landing = LandingZone(spark, data_dir)
    date_range = DayRange.trailing(
        last_pull_date(landing.table("time_entries")), start_date, end_date
    )
    return billing.hours_summary(
        landing.current_entries().filter(starts_within(date_range))
    )


def client_billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, cost and margin by client, project and month, with subtotals."""
    return billing.margins(LandingZone(spark, data_dir).current_entries())


def project_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's cumulative billed amount with its budget, and report the first overrun date."""
    landing = LandingZone(spark, data_dir)
    return billing.budget_burn(
        landing.daily_project_time(), landing.current("projects")
    )


def contract_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's cost at the contract rate then in effect, alongside the tracker's reported cost."""
    landing = LandingZone(spark, data_dir)
    return billing.cost_at_contract_rate(
        landing.entries_with_people(), landing.current("work_contracts")
    )


def top_projects_per_team(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top projects by logged time for each team and month."""
    landing = LandingZone(spark, data_dir)
    people_df = landing.current("people")
    projects_df = landing.current("projects")
    monthly_totals_df = sum_entries(
        landing.current_entries(), "user_email", "project_name", per=month_start
    )
    return billing.top_projects(
        landing.lookups().link(monthly_totals_df), people_df, projects_df, places
    )


def planned_vs_actual(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Compare assigned time with logged time per person, project and week."""
    landing = LandingZone(spark, data_dir)
    entries_df = landing.current_entries().filter(period.contains("date"))
    weekly_totals_df = sum_entries(
        entries_df, "user_email", "project_name", per=period.week_start
    )
    return adherence.plan_variance(
        landing.lookups().link(weekly_totals_df), landing.current("assignments"), period
    )


def person_utilization(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Compute each person's monthly billable time as a share of contracted time, excluding time off."""
    landing = LandingZone(spark, data_dir)
    contracts_df = landing.current("work_contracts")
    time_offs_df = landing.current("time_offs")
    return adherence.utilization(
        landing.entries_with_people(), contracts_df, time_offs_df, period
    )


def missing_timesheets(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Find weeks in which a person under contract has working days with no entries."""
    landing = LandingZone(spark, data_dir)
    contracts_df = landing.current("work_contracts")
    time_offs_df = landing.current("time_offs")
    return adherence.weeks_with_missing_days(
        landing.entries_with_people(), contracts_df, time_offs_df, period
    )


def unplanned_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time logged to a project on days when the person was not assigned to it."""
    landing = LandingZone(spark, data_dir)
    return adherence.work_without_assignment(
        landing.linked_entries(), landing.current("assignments")
    )


def billable_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time logged as billable on non-billable assignments, or vice versa."""
    landing = LandingZone(spark, data_dir)
    return adherence.billable_flag_conflicts(
        landing.linked_entries(), landing.current("assignments")
    )


def work_during_time_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leave, rostered days off and holidays during which the person logged time."""
    landing = LandingZone(spark, data_dir)
    return adherence.work_in_time_off(
        landing.entries_with_people(), landing.current("time_offs")
    )


def role_demand_vs_capacity(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Compute planned demand, contracted capacity and planned revenue per role and week."""
    landing = LandingZone(spark, data_dir)
    assignments_df = landing.current("assignments")
    contracts_df = landing.current("work_contracts")
    return capacity.role_balance(
        assignments_df, contracts_df, landing.table("job_roles"), period
    )


def overbooked_periods(
    spark: SparkSession, data_dir: str, period: Period = YEAR
) -> DataFrame:
    """Find periods of consecutive workdays on which a person's assigned time exceeds their contracted time."""
    landing = LandingZone(spark, data_dir)
    return capacity.overbooked_runs(
        landing.current("assignments"), landing.current("work_contracts"), period
    )


def skill_availability(
    spark: SparkSession, data_dir: str, period: Period = THIRTEEN_WEEKS_AHEAD
) -> DataFrame:
    """Compute unassigned contracted time per skill and week."""
    landing = LandingZone(spark, data_dir)
    assignments_df = landing.current("assignments")
    contracts_df = landing.current("work_contracts")
    return capacity.free_time_per_skill(
        landing.current("people"), assignments_df, contracts_df, period
    )


def tag_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum logged time and count people per tag and month."""
    return activity.time_per_tag(LandingZone(spark, data_dir).current_entries())


def rolling_billable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily logged time, rolling 7-day workload and rolling 28-day billable share."""
    return activity.rolling_load(LandingZone(spark, data_dir).current_entries())


def overlapping_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of entries from the same user whose time intervals overlap."""
    return activity.double_booked_entries(
        LandingZone(spark, data_dir).current_entries()
    )


def duration_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Find entries whose duration is an outlier for the user, such as timers left running."""
    return activity.find_duration_outliers(
        LandingZone(spark, data_dir).current_entries(), threshold
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and logged time through all levels of the reporting hierarchy."""
    landing = LandingZone(spark, data_dir)
    user_totals_df = link_people(
        sum_entries(landing.current_entries(), "user_email"), landing.person_lookup()
    )
    return activity.time_per_reporting_line(user_totals_df, landing.current("people"))


def headcount_turnover(
    spark: SparkSession, data_dir: str, period: Period = HALF_YEAR
) -> DataFrame:
    """Compute each team's monthly headcount, joiners, leavers and turnover from work contracts."""
    landing = LandingZone(spark, data_dir)
    return headcount.monthly_headcount(
        landing.current("work_contracts"), landing.current("people"), period
    )


def approx_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store cardinality sketches for each extract and use them to estimate per-extract and overall distinct counts."""
    warehouse = Warehouse(spark, out_dir)
    facts_df = flatten(
        LandingZone(spark, data_dir).table("time_entries"), ["extract_no"]
    )
    warehouse.replace("pull_sketches", estimates.pull_sketches(facts_df))
    return estimates.distinct_estimates(warehouse.read("pull_sketches"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of entry durations, per project and overall."""
    return estimates.duration_quantiles(LandingZone(spark, data_dir).current_entries())


def approx_active_users(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Estimate the number of distinct active users per client over a trailing window of `days` days."""
    return estimates.active_users(LandingZone(spark, data_dir).current_entries(), days)

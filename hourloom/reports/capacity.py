"""Reports on contracted capacity and assigned workload.

Each report unions its inputs as rows per person and day, then aggregates once. This allows partial
aggregation before the shuffle and avoids range joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from hourloom.functions.numbers import null_to_zero, total
from hourloom.functions.times import Period, week_start, workday_number
from hourloom.operators.date_ranges import (
    max_over_covering_ranges,
    explode_weeks,
    explode_workdays,
)
from hourloom.operators.joins import lookup_join, union_by_name

MINUTES_PER_HOUR = 60


def person_ranges(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the person id, date range and `columns` from planner rows with a non-null `personId`."""
    valid_df = df.filter(col("personId").isNotNull())
    return valid_df.select(
        col("personId").alias("person_id"), "startDate", "endDate", *columns
    )


def _contract_ranges(contracts: DataFrame, *fields: str) -> DataFrame:
    """Return contract date ranges with a sortable `contract` struct.

    When contracts overlap, the maximum struct takes precedence: latest start date, then highest id.
    """
    ranges = person_ranges(
        contracts, struct("startDate", "id", *fields).alias("contract")
    )
    return ranges.withColumn("endDate", coalesce("endDate", lit(date.max)))


def contract_timelines(contracts: DataFrame) -> DataFrame:
    """Build each person's `timeline` of dates on which the effective `contract` may change, in ascending order.

    Dates are deduplicated, so the array size is bounded by the date span rather than the number of contracts.
    """
    ranges = _contract_ranges(contracts, "costPerHour")
    boundaries = array_compact(array("startDate", date_add("endDate", 1)))
    change_dates = ranges.select(
        "person_id", explode(boundaries).alias("date")
    ).distinct()
    return (
        max_over_covering_ranges(ranges, change_dates, ["person_id"], "contract")
        .groupBy("person_id")
        .agg(sort_array(collect_list(struct("date", "contract"))).alias("timeline"))
    )


def contract_on(as_of_date: Column) -> Column:
    """Look up the contract in effect on `as_of_date` in the row's `timeline`."""
    return try_element_at(
        F.filter("timeline", lambda change: change["date"] <= as_of_date), lit(-1)
    )["contract"]


def contracted_workdays(
    contracts: DataFrame, period: Period, *daily_dfs: DataFrame
) -> DataFrame:
    """Return one row per person and contracted workday, with `role_id` and `contract_minutes`.

    Each DataFrame in `daily_dfs` has `person_id`, `date` and numeric measures, which are summed into
    columns of the same name.
    """
    days = union_by_name(
        [
            explode_workdays(
                _contract_ranges(contracts, "roleId", "minutesPerDay"), period
            ),
            *daily_dfs,
        ]
    )
    measure_cols = [
        name for name in days.columns if name not in ("person_id", "date", "contract")
    ]
    return (
        days.groupBy("person_id", "date")
        .agg(
            F.max("contract").alias("contract"),
            *[total(name).alias(name) for name in measure_cols],
        )
        .filter(col("contract").isNotNull())
        .withColumns(
            {
                "role_id": col("contract.roleId"),
                "contract_minutes": null_to_zero("contract.minutesPerDay"),
            }
        )
        .drop("contract")
    )


def _assigned_days(assignments: DataFrame, period: Period) -> DataFrame:
    planned = assignments.filter(col("minutesPerDay") > 0)
    return explode_workdays(
        person_ranges(planned, col("minutesPerDay").alias("assigned_minutes")), period
    )


def assigned_weeks(assignments: DataFrame, period: Period) -> DataFrame:
    """Return one row per assignment and `week_start`, with the planned `minutes` for that week."""
    weeks = explode_weeks(assignments.filter(col("minutesPerDay") > 0), period)
    return weeks.withColumn("minutes", col("minutesPerDay") * col("workdays"))


def role_balance(
    assignments: DataFrame, contracts: DataFrame, roles: DataFrame, period: Period
) -> DataFrame:
    """Compute planned demand, contracted supply, shortfall and planned revenue by role and week."""
    demand = assigned_weeks(assignments, period).select(
        col("roleId").alias("role_id"), "week_start", "minutes", "isBillable"
    )
    supply = (
        contracted_workdays(contracts, period)
        .filter(col("contract_minutes") > 0)
        .select("role_id", week_start("date").alias("week_start"), "contract_minutes")
    )
    weekly_totals = (
        union_by_name([demand, supply])
        .groupBy("role_id", "week_start")
        .agg(
            total("minutes").alias("demand_minutes"),
            total("contract_minutes").alias("supply_minutes"),
            total("minutes", "isBillable").alias("billable_minutes"),
        )
    )
    return lookup_join(
        weekly_totals, roles.withColumnRenamed("id", "role_id"), "role_id"
    ).select(
        "role_id",
        "week_start",
        col("name").alias("role_name"),
        "demand_minutes",
        "supply_minutes",
        greatest(col("demand_minutes") - col("supply_minutes"), lit(0)).alias(
            "shortfall_minutes"
        ),
        (col("billable_minutes") / MINUTES_PER_HOUR * col("standardRate")).alias(
            "planned_revenue"
        ),
    )


def overbooked_runs(
    assignments: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Find runs of consecutive workdays on which a person's assigned time exceeds their contracted time."""
    workdays = contracted_workdays(
        contracts, period, _assigned_days(assignments, period)
    )
    excess_minutes = col("assigned_minutes") - col("contract_minutes")
    # Gaps and islands: the workday number minus the row number is constant across consecutive overbooked days.
    island_id = workday_number("date") - row_number().over(
        Window.partitionBy("person_id").orderBy("date")
    )
    return (
        workdays.filter((col("assigned_minutes") > 0) & (excess_minutes > 0))
        .withColumn("run", island_id)
        .groupBy("person_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("workdays"),
            F.sum(excess_minutes).alias("excess_minutes"),
            F.max("assigned_minutes").alias("peak_minutes"),
        )
        .drop("run")
    )


def free_time_per_skill(
    people: DataFrame, assignments: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Sum unassigned contracted time by skill and week. A person counts under each of their skills."""
    free_minutes = col("contract_minutes") - col("assigned_minutes")
    weekly_availability = (
        contracted_workdays(contracts, period, _assigned_days(assignments, period))
        .filter(free_minutes > 0)
        .groupBy("person_id", week_start("date").alias("week_start"))
        .agg(F.sum(free_minutes).alias("free_minutes"))
    )
    active_people = people.filter(~col("isArchived").eqNullSafe(True))
    skills = active_people.select(
        col("id").alias("person_id"),
        array_distinct(array_compact("skills.id")).alias("ids"),
    )
    return (
        weekly_availability.join(skills, "person_id")
        .withColumn("skill_id", explode("ids"))
        .groupBy("skill_id", "week_start")
        .agg(
            count("*").alias("free_people"), F.sum("free_minutes").alias("free_minutes")
        )
    )

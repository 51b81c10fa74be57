"""Forecast each project's weekly hours.

A forecast is a weighted blend of three signals: the project's long-run weekly mean, its recent mean, and its
plan. The plan signal is the planned time, scaled by the project's recent plan adherence, plus its median
unplanned time. The weights are chosen to minimize absolute error in a backtest over the last weeks of
the history.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from hourloom.functions.numbers import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    null_to_zero,
    safe_divide,
    total,
)
from hourloom.functions.times import Period, week_start
from hourloom.operators.joins import union_by_name
from hourloom.reports.capacity import assigned_weeks
from hourloom.storage import materialize

LONG_RUN_WEEKS = 22
RECENT_WEEKS = 3
PLAN_CHECK_WEEKS = 8

# A project's own plan adherence outweighs the firm-wide prior once it has this much planned time.
_PRIOR_SECONDS = 80 * SECONDS_PER_HOUR
# Logged time counts toward plan adherence up to this multiple of the planned time.
_MAX_ACTUAL_TO_PLAN_RATIO = 1.5
_BLEND_STEPS = 6
_BLEND_WEIGHT_GRID = [
    [step / _BLEND_STEPS for step in steps]
    for steps in product(range(_BLEND_STEPS + 1), repeat=3)
    if _BLEND_STEPS - 1 <= sum(steps) <= _BLEND_STEPS
]


def _aggregate_weekly(
    linked_entries: DataFrame,
    assignments: DataFrame,
    first_week: date,
    horizon_weeks: int,
) -> DataFrame:
    """Sum the `logged` and `planned` seconds per project and `week`, the offset in weeks from `first_week`."""
    lookback = timedelta(weeks=horizon_weeks + PLAN_CHECK_WEEKS)
    lookahead = timedelta(weeks=horizon_weeks, days=-1)
    period = Period(first_week - lookback, first_week + lookahead)
    planned_df = assigned_weeks(assignments, period).select(
        col("projectId").alias("project_id"),
        "week_start",
        (col("minutes") * SECONDS_PER_MINUTE).alias("planned"),
    )
    logged_df = linked_entries.select(
        col("plan_project_id").alias("project_id"),
        week_start("date").alias("week_start"),
        "duration_seconds",
    )
    return (
        union_by_name([planned_df, logged_df])
        .dropna(subset=["project_id", "week_start"])
        .groupBy(
            "project_id",
            (datediff("week_start", lit(first_week)) / 7).cast("int").alias("week"),
        )
        .agg(
            F.sum("duration_seconds").alias("logged"), F.sum("planned").alias("planned")
        )
    )


def _median(values: list[Column]) -> Column:
    sorted_values = sort_array(array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2


def _build_forecast_signals(
    weekly_df: DataFrame, origin: int, horizon_weeks: int
) -> DataFrame:
    """Return the weekly `signals` and `actual` seconds from week `origin` on, for projects with time logged before it."""
    week = col("week")

    def in_trailing_weeks(num_weeks: int) -> Column:
        return week.between(origin - num_weeks, origin - 1)

    horizon_totals = [
        struct(
            total("logged", week == week_index).alias("actual"),
            total("planned", week == week_index).alias("plan"),
        )
        for week_index in range(origin, origin + horizon_weeks)
    ]
    in_check_window = in_trailing_weeks(PLAN_CHECK_WEEKS)
    on_plan_seconds = least(
        null_to_zero("logged"),
        floor(null_to_zero("planned") * _MAX_ACTUAL_TO_PLAN_RATIO),
    )
    unplanned_totals = [
        total(col("logged") - on_plan_seconds, week == origin - 1 - lag)
        for lag in range(PLAN_CHECK_WEEKS)
    ]
    project_stats = weekly_df.groupBy("project_id").agg(
        count_if((week < origin) & col("logged").isNotNull()).alias("weeks_known"),
        (
            total("logged", in_trailing_weeks(LONG_RUN_WEEKS + origin))
            / (LONG_RUN_WEEKS + origin)
        ).alias("long_run"),
        (total("logged", in_trailing_weeks(RECENT_WEEKS)) / RECENT_WEEKS).alias(
            "recent"
        ),
        total(on_plan_seconds, in_check_window).alias("followed"),
        total("planned", in_check_window).alias("planned"),
        _median(unplanned_totals).alias("unplanned"),
        array(*horizon_totals).alias("ahead"),
    )
    overall_adherence = weekly_df.select(
        null_to_zero(
            safe_divide(
                total(on_plan_seconds, in_check_window),
                total("planned", in_check_window),
            )
        )
    ).scalar()
    adherence = (col("followed") + overall_adherence * _PRIOR_SECONDS) / (
        col("planned") + _PRIOR_SECONDS
    )
    signals = array(
        "long_run", "recent", col("then.plan") * adherence + col("unplanned")
    )
    return (
        project_stats.filter(col("weeks_known") > 0)
        .select("*", posexplode("ahead").alias("step", "then"))
        .select(
            "project_id", "step", "then.actual", "long_run", signals.alias("signals")
        )
    )


def _blend_signals(weights: Column) -> Column:
    return greatest(sum(col("signals")[i] * weights[i] for i in range(3)), lit(0.0))


def forecast_hours(
    linked_entries: DataFrame,
    assignments: DataFrame,
    first_week: date,
    horizon_weeks: int,
) -> DataFrame:
    """Forecast hours per project for `horizon_weeks` weeks from the Monday `first_week`, using only earlier entries.

    The result also includes the actual logged hours, and the long-run mean as a baseline.
    """
    if first_week.weekday() != 0 or not 0 < horizon_weeks < LONG_RUN_WEEKS:
        raise ValueError(
            f"a forecast starts on a Monday and spans 1 to {LONG_RUN_WEEKS - 1} weeks"
        )
    weekly_df = materialize(
        _aggregate_weekly(linked_entries, assignments, first_week, horizon_weeks)
    )

    # Sum errors as integer seconds so that weight selection is deterministic.
    absolute_error = F.abs(_blend_signals(col("blend")) - col("actual")).cast("bigint")
    backtest_df = _build_forecast_signals(
        weekly_df, -horizon_weeks, horizon_weeks
    ).withColumn("blend", explode(lit(_BLEND_WEIGHT_GRID)))
    backtest_errors = backtest_df.groupBy("blend").agg(
        F.sum(absolute_error).alias("error")
    )
    best_weights = backtest_errors.select(
        F.min(struct("error", "blend"))["blend"]
    ).scalar()

    forecast_df = _build_forecast_signals(weekly_df, 0, horizon_weeks).withColumn(
        "blend", best_weights
    )
    return forecast_df.select(
        "project_id",
        date_add(lit(first_week), col("step") * 7).alias("week_start"),
        (_blend_signals(col("blend")) / SECONDS_PER_HOUR).alias("forecast_hours"),
        (col("actual") / SECONDS_PER_HOUR).alias("actual_hours"),
        (col("long_run") / SECONDS_PER_HOUR).alias("baseline_hours"),
    )

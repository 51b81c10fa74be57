"""Monthly headcount, joiners, leavers and turnover.

Each person-month is encoded as a bitmask: bit 0 is the last day of the previous month, and bit N is day N.
Contracts are merged with a bitwise OR before the shuffle, which avoids exploding them into daily rows and
prevents skew from people with many contracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    datediff,
    dayofmonth,
    explode,
    expr,
    getbit,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    shiftright,
)

from hourloom.functions.numbers import safe_divide
from hourloom.functions.times import Period, month_start
from hourloom.operators.joins import lookup_join


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _month_length() -> Column:
    return dayofmonth(last_day("month_start"))


def _employed_days(contracts: DataFrame, period: Period) -> DataFrame:
    months = sequence(
        month_start(lit(period.first)), lit(period.last), expr("INTERVAL 1 MONTH")
    )
    first_bit = greatest(datediff("startDate", "month_start") + 1, lit(0))
    last_bit = least(datediff("endDate", "month_start") + 1, _month_length())
    return (
        contracts.dropna(subset=["personId", "startDate"])
        .withColumn("month_start", explode(months))
        .filter(first_bit <= last_bit)
        .groupBy("personId", "month_start")
        .agg(bit_or(_bit_mask(last_bit + 1) - _bit_mask(first_bit)).alias("days"))
    )


def monthly_headcount(
    contracts: DataFrame, people: DataFrame, period: Period
) -> DataFrame:
    """Return headcount metrics for each team and month in the period.

    A team has a row for a month if it employed anyone during that month or on the day before it.

    A person is employed on every date covered by one of their contracts; a null end date means open-ended.
    They join on the first day of continuous employment and leave on the day after it ends, so back-to-back
    contracts count as neither. `turnover` is `leavers` divided by `average_headcount`. People without a team
    are grouped under a null `team_id`.
    """
    teams = people.select(col("id").alias("personId"), col("teamId").alias("team_id"))
    days_mask = col("days")
    month_length = _month_length()
    current_day_mask = shiftright(days_mask, 1)
    previous_day_mask = days_mask.bitwiseAND(_bit_mask(month_length) - 1)
    return (
        lookup_join(_employed_days(contracts, period), teams, "personId")
        .groupBy("team_id", "month_start")
        .agg(
            F.sum(getbit(days_mask, lit(0))).alias("opening"),
            F.sum(
                bit_count(current_day_mask.bitwiseAND(bitwise_not(previous_day_mask)))
            ).alias("joiners"),
            F.sum(
                bit_count(previous_day_mask.bitwiseAND(bitwise_not(current_day_mask)))
            ).alias("leavers"),
            F.sum(getbit(days_mask, month_length)).alias("closing"),
            safe_divide(F.sum(bit_count(current_day_mask)), month_length).alias(
                "average_headcount"
            ),
        )
        .withColumn("turnover", safe_divide("leavers", "average_headcount"))
    )

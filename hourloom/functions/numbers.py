"""Numeric helpers for hours, money and ratios.

Hours are summed as integer hundredths and money as decimals, so totals are deterministic
regardless of the order in which partitions finish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    pmod,
    replace,
    rint,
    try_divide,
    when,
)

from hourloom.functions.columns import as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def format_fixed_point(value: Column, decimal_places: int) -> Column:
    """Format a double as a fixed-point string, using half-even rounding on its exact binary value.

    `round` and `bround` use the double's shortest decimal representation, so they round 0.015 up
    even though it is stored as 0.01499...; `format_number` does not.
    """
    return replace(format_number(value, decimal_places), lit(","), lit(""))


def to_hour_hundredths(seconds: Column | str) -> Column:
    """Convert seconds to integer hundredths of an hour, with the same rounding as `format_fixed_point`.

    Only ties use the slower string formatting; all other values are rounded arithmetically.
    """
    seconds = as_column(seconds)
    is_tie = pmod(seconds, lit(36)) == 18
    rounded_tie = replace(
        format_fixed_point(seconds / SECONDS_PER_HOUR, 2), lit("."), lit("")
    ).cast("bigint")
    return when(is_tie, rounded_tie).otherwise(rint(seconds / 36).cast("bigint"))


def to_rounded_hours(seconds: Column | str) -> Column:
    """Convert seconds to hours with two decimal places: 54 gives 0.01, 90 gives 0.03 and 450 gives 0.12."""
    return to_hour_hundredths(seconds) / 100


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def to_money(amount: Column | str) -> Column:
    """Cast an amount to a decimal with two places, rounding ties away from zero."""
    return as_column(amount).cast("decimal(28,2)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def format_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage such as '87.5%', or '0%' if the denominator is zero."""
    return concat(
        coalesce(
            format_fixed_point(safe_divide(numerator, denominator) * 100, 1), lit("0")
        ),
        lit("%"),
    )


def format_factor(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a multiplier such as '1.05x', or null if the denominator is zero."""
    return concat(format_fixed_point(safe_divide(numerator, denominator), 2), lit("x"))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, condition: Column | str | None = None) -> Column:
    """Sum `value`, optionally only where `condition` is true. Return 0 if there are no values."""
    value = as_column(value)
    return null_to_zero(
        F.sum(value if condition is None else when(as_column(condition), value))
    )

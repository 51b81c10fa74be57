"""Helpers for ISO-8601 strings, UTC dates and the business calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    get_json_object,
    greatest,
    lit,
    struct,
    substring,
    to_json,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from hourloom.functions.columns import as_column
from hourloom.functions.numbers import SECONDS_PER_DAY

# The tracker's report covers the pull date plus this many preceding days.
LOOKBACK_DAYS = 90

# Time suffixes that the tracker expects on the start and end dates of a range.
RANGE_START_SUFFIX = "T00:00:00.000Z"
RANGE_END_SUFFIX = "T23:59:59.999Z"

MICROS_PER_SECOND = 1_000_000
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_AND_OFFSET_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a `YYYY-MM-DD` string as a date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp with `Z` or a UTC offset, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_AND_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string in UTC, with microsecond precision."""
    options = {"timeZone": "UTC", "timestampFormat": ISO_TIMESTAMP_FORMAT}
    return get_json_object(to_json(struct(timestamp.alias("at")), options), "$.at")


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def window_start(end_date: Column | str) -> Column:
    """Return the start date of the lookback window ending on `end_date`."""
    return date_sub(end_date, LOOKBACK_DAYS)


class DayRange(NamedTuple):
    """An inclusive range of UTC dates from `first` to `last`."""

    first: Column
    last: Column

    @classmethod
    def trailing(
        cls, today: Column, start_date: date | None = None, end_date: date | None = None
    ) -> DayRange:
        """Return the lookback window ending on `today`, with optional overrides for either bound."""
        last = lit(end_date) if end_date else today
        return cls(lit(start_date) if start_date else window_start(last), last)


def format_range_start(start_date: Column) -> Column:
    return concat(start_date.cast("string"), lit(RANGE_START_SUFFIX))


def format_range_end(end_date: Column) -> Column:
    return concat(end_date.cast("string"), lit(RANGE_END_SUFFIX))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def format_year_month(day: Column | str) -> Column:
    """Format a date as 'YYYY-MM', or 'unknown' if it is null."""
    return coalesce(substring(as_column(day).cast("string"), 1, 7), lit("unknown"))


def is_workday(day: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return weekday(day) < 5


def workday_number(day: Column | str) -> Column:
    """Return a consecutive workday index, in which Monday directly follows the previous Friday."""
    return floor(unix_date(week_start(day)) / 7) * 5 + weekday(day)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def contains(self, day: Column | str) -> Column:
        return as_column(day).between(lit(self.first), lit(self.last))

    def week_start(self, day: Column | str) -> Column:
        """Return the week start for a date in the period, clamped to the period's first date."""
        return greatest(week_start(day), lit(self.first))

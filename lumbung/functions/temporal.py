"""Date and time expressions on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    element_at,
    lit,
    make_dt_interval,
    month,
    pmod,
    trunc,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400

# Indonesian weekday names, Monday first.
WEEKDAY_NAMES = ("SENIN", "SELASA", "RABU", "KAMIS", "JUMAT", "SABTU", "MINGGU")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates or timestamps."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def midnight(day: Column | date) -> Column:
    """Return the start of a day as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def add_interval(
    timestamp: Column | str, *, days: int = 0, hours: int = 0, minutes: int = 0
) -> Column:
    """Add a fixed interval to a timestamp."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp + make_dt_interval(lit(days), lit(hours), lit(minutes))


class Period(NamedTuple):
    """A date range from ``first`` (inclusive) to an optional ``end`` (exclusive)."""

    first: Column
    end: Column | None = None

    def holds(self, timestamp_col: str) -> Column:
        """Check whether a timestamp falls within the period."""
        meets_lower_bound = col(timestamp_col) >= midnight(self.first)
        return (
            meets_lower_bound
            if self.end is None
            else meets_lower_bound & (col(timestamp_col) < midnight(self.end))
        )

    def meets(self, month_col: str) -> Column:
        """Check whether a month, identified by its first day, overlaps the period."""
        meets_lower_bound = col(month_col) >= month_start(self.first)
        return (
            meets_lower_bound
            if self.end is None
            else meets_lower_bound & (col(month_col) < self.end)
        )


def trailing_period(as_of: Column | date, months: int) -> Period:
    """Return the open-ended period starting ``months`` months before ``as_of``."""
    return Period(add_months(lit(as_of), -months))


def calendar_period(as_of: Column | date, months: int) -> Period:
    """Return the period of ``months`` full calendar months ending with the ``as_of`` month."""
    end = add_months(month_start(lit(as_of)), 1)
    return Period(add_months(end, -months), end)


def since_months_before(
    timestamp_col: str, as_of: Column | date, months: int
) -> Column:
    """Check whether a timestamp is at or after midnight ``months`` months before ``as_of``.

    There is no upper bound.
    """
    return trailing_period(as_of, months).holds(timestamp_col)


def in_last_months(timestamp_col: str, as_of: Column | date, months: int) -> Column:
    """Check whether a timestamp is in the ``months`` full months through the ``as_of`` month."""
    return calendar_period(as_of, months).holds(timestamp_col)


def last_months(as_of: Column | date, months: int) -> Column:
    """Return the start dates of the ``months`` calendar months ending with the ``as_of`` month."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    as_of_month = month_start(lit(as_of))
    return array(*(add_months(as_of_month, offset) for offset in range(1 - months, 1)))


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def weekday_name(timestamp: Column | str) -> Column:
    """Return the Indonesian weekday name."""
    return element_at(lit(list(WEEKDAY_NAMES)), iso_weekday(timestamp))


def shift_time_of_day(seconds: Column, delta: int) -> Column:
    """Shift a time of day, given in seconds since midnight, wrapping around at midnight."""
    return pmod(seconds + delta, lit(SECONDS_PER_DAY))

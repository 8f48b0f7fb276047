"""Date and time helpers for UTC telemetry strings, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_sub,
    expr,
    lit,
    rlike,
    substring,
    unix_seconds,
    when,
)

Day = date | str

# The date of a weekly run: a constant, or a per-row column when several runs are replayed.
RunDay = date | Column

# Matches exactly yyyy-MM-dd HH:mm:ss; the casts below then reject invalid calendar dates.
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

SECONDS_PER_DAY = 86400


def _when_valid_time(time_text: Column | str, value: Column) -> Column:
    return when(rlike(time_text, lit(TIME_PATTERN)), value)


def day_of(time_text: Column | str) -> Column:
    """Extract the date from a timestamp string; return null if the string is invalid."""
    return _when_valid_time(time_text, substring(time_text, 1, 10).try_cast("date"))


def epoch_seconds(time_text: Column | str) -> Column:
    """Convert a timestamp string to epoch seconds; return null if the string is invalid."""
    timestamp = concat(time_text, lit("Z")).try_cast("timestamp")
    return _when_valid_time(time_text, unix_seconds(timestamp))


def partition_to_date(partition_col: str) -> Column:
    """Parse a ``yyyyMMdd`` partition column as a date."""
    parts = f"substr({partition_col}, 1, 4), substr({partition_col}, 5, 2), substr({partition_col}, 7, 2)"
    return expr(f"try_cast(concat_ws('-', {parts}) AS DATE)")


def date_to_partition(day: Column | str) -> Column:
    """Format a date column as a ``yyyyMMdd`` partition value."""
    return date_format(day, "yyyyMMdd")


def days_before(day: RunDay, days: int) -> Column:
    """Subtract ``days`` from a constant date or a date column."""
    return date_sub(lit(day), days)


def as_date(day: Day) -> date:
    """Convert a date, ``yyyy-MM-dd`` string or ``yyyyMMdd`` string to a date."""
    if isinstance(day, date):
        return day
    digits = day.replace("-", "")
    return date.fromisoformat(f"{digits[:4]}-{digits[4:6]}-{digits[6:]}")


def as_partition(day: Day) -> str:
    """Format a date or date string as a ``yyyyMMdd`` partition value."""
    return as_date(day).isoformat().replace("-", "")


def to_time_string(time_text: str) -> str:
    """Normalize a timestamp string to the telemetry format. Raises ``ValueError`` if invalid."""
    return str(datetime.strptime(time_text, "%Y-%m-%d %H:%M:%S"))


def to_epoch_seconds(time_text: str) -> int:
    """Convert a UTC timestamp string to epoch seconds."""
    return int(datetime.fromisoformat(f"{to_time_string(time_text)}Z").timestamp())

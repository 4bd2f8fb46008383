"""Time arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400

# Length of the yyyy-MM-dd prefix that identifies each period.
PERIODS = {"year": 4, "month": 7, "day": 10}


def format_period(day: Column, period: str) -> Column:
    """Format a date as a year, month or day string: 2024, 2024-03 or 2024-03-15."""
    return substring(day.cast("string"), 1, PERIODS[period])


def utc_day(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of `day` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def hours_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def add_hours(instant: Column, hours: int) -> Column:
    return timestamp_micros(unix_micros(instant) + hours * MICROS_PER_HOUR)

"""Date arithmetic on wall-clock timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, hour, make_dt_interval, trunc

SECONDS_PER_DAY = 86_400
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp to a date."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def utc_from_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + microseconds * expr(
        "INTERVAL '0.000001' SECOND"
    )

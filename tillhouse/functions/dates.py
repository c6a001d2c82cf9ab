"""Date arithmetic. Timestamps are truncated in UTC regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def days_before(date_col: Column | str, as_of: date | None) -> Column:
    """Return the number of days from `date_col` to `as_of`, or to the current UTC date if `as_of` is None."""
    return F.datediff(
        F.lit(as_of) if as_of else utc_date(F.current_timestamp()), date_col
    )


def period_start(date_col: Column | str, grain: str) -> Column:
    """Return the first day of the `month`, `quarter` or `year`, or null if the grain is `all`."""
    return F.lit(None).cast("date") if grain == "all" else F.trunc(date_col, grain)

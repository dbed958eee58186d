"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.values import TIMESTAMP_TYPE, as_column


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat(sep=" ")).cast(TIMESTAMP_TYPE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ value to microseconds since the Unix epoch."""
    return (
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        * 1_000_000
    ).cast("long")

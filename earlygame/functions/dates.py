"""Date helpers for Unix timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_UNIX_SECONDS = 253_402_300_799


def is_valid_unix_time(seconds: Column) -> Column:
    """Check whether a Unix timestamp in seconds falls within the years 1970 to 9999."""
    return seconds.between(0, MAX_UNIX_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Convert a Unix timestamp in seconds to a UTC date; null if it is out of range."""
    days = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    return F.when(is_valid_unix_time(seconds), F.date_from_unix_date(days))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))

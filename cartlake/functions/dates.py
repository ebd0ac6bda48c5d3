"""Timestamp parsing and date arithmetic for source data. All values are timezone-naive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    hour,
    isnotnull,
    minute,
    regexp_extract,
    second,
    trunc,
)

_TIMESTAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"
# Spark's cast accepts many formats, but only `yyyy-MM-dd HH:mm:ss` also passes this check.
_STANDARD_FORMAT_CHECK_SQL = (
    "octet_length({0}) = 19 "
    "AND substr({0}, 5, 1) = '-' AND substr({0}, 11, 1) = ' ' AND substr({0}, 17, 1) = ':'"
)


def parse_timestamp(column: str) -> Column:
    """Parse the leading `year-month-day hour:minute:second` of a string column, or return null.

    Fields after the year may have one digit, and anything after the seconds is ignored. Invalid
    dates, such as February 30, also return null. Never raises, regardless of session config.
    The regex is several times slower than the cast, so it only runs on non-standard values.
    """
    standard = expr(
        f"CASE WHEN {_STANDARD_FORMAT_CHECK_SQL.format(column)} THEN {column} END"
    )
    extracted = regexp_extract(column, _TIMESTAMP_PATTERN, 0)
    return coalesce(
        standard.try_cast("timestamp_ntz"), extracted.try_cast("timestamp_ntz")
    )


def is_unreadable(column: str) -> Column:
    """Return true for non-null values that `parse_timestamp` cannot parse."""
    return isnotnull(column) & parse_timestamp(column).isNull()


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from `start` to `end`, assuming 24-hour days."""
    days = days_between(start, end).cast("bigint")
    return days * 86_400 + _second_of_day(end) - _second_of_day(start)


def _second_of_day(timestamp: Column | str) -> Column:
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)

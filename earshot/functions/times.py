"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

HOUR = 3_600
DAY = 24 * HOUR


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Test whether a date column is in ``dates``, using literals so that partitions are pruned at planning time."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def expand_dates(dates: Iterable[date], before: int, after: int) -> set[date]:
    """Expand ``dates`` to include the given number of days before and after each date."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }

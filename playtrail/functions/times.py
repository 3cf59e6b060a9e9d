"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 60 * 60
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_MAX_DAY_GAPS = 64

# Matches yyyy-MM-dd'T'HH:mm:ss'Z', excluding the nonexistent year 0.
_EXPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_export_time(col_name: str) -> Column:
    """A real time written exactly as in ``2024-01-02T02:52:21Z``; null for any other text.

    Testing the shape and casting takes about half as long as parsing with a format pattern.
    """
    return when(
        col(col_name).rlike(_EXPORT_TIME_PATTERN), col(col_name).try_cast("timestamp")
    )


def format_export_time(col_name: str) -> Column:
    """Format a timestamp as the ISO 8601 string used in exports."""
    utc_ntz = timestamp_add("second", unix_seconds(col_name), _epoch_ntz())
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def ntz_to_utc(col_name: str) -> Column:
    """Convert a ``timestamp_ntz`` column to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((col(col_name) - _epoch_ntz()).cast("decimal(18, 6)"))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * SECONDS_PER_DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, after flooring each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(utc_date(timestamp), "month")


def build_day_filter(col_name: str, epoch_days: Iterable[int]) -> Column:
    """Build a pushdown predicate matching timestamps on the given days since the epoch.

    If there are more than ``_MAX_DAY_GAPS`` gaps between the days, ranges are merged across the
    shortest gaps, so the days in those gaps also match.
    """
    days = sorted(epoch_days)
    gaps = [
        (day + 1, next_day) for day, next_day in pairwise(days) if next_day > day + 1
    ]
    largest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_DAY_GAPS])
    day_bounds = [
        *days[:1],
        *chain.from_iterable(largest_gaps),
        *(day + 1 for day in days[-1:]),
    ]
    bounds = [f"timestamp_seconds({day * SECONDS_PER_DAY})" for day in day_bounds]
    ranges = (
        f"`{col_name}` >= {a} AND `{col_name}` < {b}"
        for a, b in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges) or "false")


def _epoch_ntz() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")

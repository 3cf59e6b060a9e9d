"""Sessions as time intervals: computing their bounds, merging them and joining them to events.

A *span* is a row of ``user_id``, ``session_start`` and ``session_end``. Sessions are spans with a
``session_no``, starting at 1 for each user, and a ``session_id``.

To find sessions without sorting events, time is split into buckets (the ``cell`` column) one second
wider than the inactivity gap. A user's events in one bucket always belong to the same session, so a
partial aggregation reduces them to a span. Only those spans go through a per-user window, and their
number is bounded by the time range: 72 per day for a 20-minute gap, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    sequence,
    when,
)

from playtrail.functions.columns import is_one_of
from playtrail.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from playtrail.operators.joins import (
    broadcast_if_small,
    join_dimension,
    get_max_broadcast_rows,
)
from playtrail.operators.partitions import repartition_if_large
from playtrail.settings import SESSION_GAP_SECONDS

SPAN_COLUMNS = ("user_id", "session_start", "session_end")
TIME_BUCKET_KEY = ("cell", "user_id")

# Maximum number of sessions or users collected to the driver to build a pushdown filter.
MAX_LISTED_SESSIONS = 1_000


def session_id() -> Column:
    """Build the session id as ``user_id:session_no``, or just ``session_no`` for a null user."""
    return concat_ws(
        ":", col("user_id").cast("string"), col("session_no").cast("string")
    )


def session_duration() -> Column:
    """Return the seconds between a span's first and last events."""
    return seconds_between("session_start", "session_end")


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions for a span's start, end and number of ``plays``."""
    return [
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("session_end"),
        count("*").alias("plays"),
    ]


def time_bucket_id(gap_seconds: int) -> Column:
    """Return the time bucket containing an event's ``start_time``, aliased as ``cell``."""
    return time_bucket("start_time", gap_seconds + 1).alias("cell")


def aggregate_bucket_spans(
    events: DataFrame, gap_seconds: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return one span per user and time bucket. Untimed events form a span with null bounds."""
    return events.groupBy(*per, time_bucket_id(gap_seconds), "user_id").agg(
        *span_aggregates()
    )


def sessionize_spans(
    spans: DataFrame, gap_seconds: int | Column, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``session_no`` and ``previous_end``, the latest end of any preceding span.

    A span with null bounds represents ``plays`` sessions and gets the last of their numbers.
    """
    user_window = Window.partitionBy("user_id", *per).orderBy("session_start")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_session_count = (
        when(col("session_start").isNull(), col("plays"))
        .when(seconds_between("previous_end", "session_start") <= gap_seconds, 0)
        .otherwise(1)
    )
    with_previous_end = spans.withColumn(
        "previous_end", F.max("session_end").over(preceding_window)
    )
    return with_previous_end.withColumn(
        "session_no", F.sum(new_session_count).over(running_window)
    )


def merge_spans(
    spans: DataFrame,
    gap_seconds: int | Column,
    per: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_seconds`` apart into sessions.

    ``plays`` is summed, and each of the ``measures`` adds another aggregate column.
    """
    return (
        sessionize_spans(spans, gap_seconds, per)
        .where(col("session_start").isNotNull())
        .groupBy(*per, "user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .withColumn("session_id", session_id())
    )


def find_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute session bounds and play counts for timed events without shuffling the raw events."""
    return merge_spans(
        repartition_if_large(aggregate_bucket_spans(events, gap_seconds), "user_id"),
        gap_seconds,
    )


def prefilter_by_users(
    events: DataFrame, rows: DataFrame, scanned: str = "user_id"
) -> DataFrame:
    """Filter ``events`` to the users in ``rows`` when possible without shuffling the events.

    A small user set becomes a predicate on the ``scanned`` column, which skips most of a table
    sorted by user. Larger sets use a broadcast semi join. Above the broadcast limit, ``events`` is
    returned unfiltered.
    """
    users = rows.select("user_id").distinct()
    user_rows = users.take(MAX_LISTED_SESSIONS + 1)
    if len(user_rows) <= MAX_LISTED_SESSIONS:
        return events.where(is_one_of(scanned, {user for (user,) in user_rows}))
    if users.count() <= get_max_broadcast_rows(users):
        return join_dimension(events, broadcast(users), ["user_id"], "left_semi")
    return events


def join_sessions(
    events: DataFrame, sessions: DataFrame, scanned: str = "user_id"
) -> DataFrame:
    """Range-join events to the ``sessions`` that contain them, adding the session columns.

    ``sessions`` is read several times and should be materialized. Events are first filtered as in
    :func:`prefilter_by_users`. The join key is user and hour, which spreads a hot user over
    thousands of keys and compares each event only with the sessions that overlap its hour.
    """
    first_hour = time_bucket("session_start", SECONDS_PER_HOUR)
    last_hour = time_bucket("session_end", SECONDS_PER_HOUR)
    session_rows = sessions.select("user_id", last_hour - first_hour + 1).take(
        MAX_LISTED_SESSIONS + 1
    )
    hour_count = None
    if len(session_rows) <= MAX_LISTED_SESSIONS:
        events = events.where(is_one_of(scanned, {user for user, _ in session_rows}))
        hour_count = sum(hours or 0 for _, hours in session_rows)
    else:
        events = prefilter_by_users(events, sessions, scanned)
    session_hours = sessions.withColumn(
        "hour", explode(sequence(first_hour, last_hour))
    )
    event_hours = events.withColumn("hour", time_bucket("start_time", SECONDS_PER_HOUR))
    return (
        join_dimension(
            event_hours,
            broadcast_if_small(session_hours, hour_count),
            ["hour", "user_id"],
        )
        .where(col("start_time").between(col("session_start"), col("session_end")))
        .drop("hour")
    )

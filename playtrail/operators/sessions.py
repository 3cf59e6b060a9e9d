"""Sessionization of user events by inactivity gap.

Events have a ``user_id`` and a ``start_time``. Events with a null user are treated as one user.
Each untimed event (null ``start_time``) is its own session, numbered before the user's timed ones.

An ordinary user's events are sorted in one window, and sessions are numbered by a running count of
gaps over the threshold. Hot users avoid the full sort: session numbers are assigned to their time
buckets (see :mod:`playtrail.operators.spans`) and joined back to the events.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lag,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from playtrail.functions.times import seconds_between, ntz_to_utc
from playtrail.operators.copies import count_copies, repeat_rows
from playtrail.operators.joins import broadcast_if_small, join_dimension
from playtrail.operators.partitions import repartition_if_large
from playtrail.operators.ranking import with_row_number
from playtrail.operators.spans import (
    TIME_BUCKET_KEY,
    time_bucket_id,
    aggregate_bucket_spans,
    sessionize_spans,
    session_id,
    span_aggregates,
)
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_COLUMNS, SONG_KEY
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.storage.scratch import materialize

SESSION_KEY = ("user_id", "session_no")


def sessionize(events: DataFrame, user: str, time: str, gap_seconds: int) -> DataFrame:
    """Add a ``session_id`` to any event log, dropping rows with a null ``user`` or ``time``.

    Timestamps are floored to whole seconds before comparison. ``TIMESTAMP_NTZ`` is treated as UTC.
    """
    is_ntz = isinstance(events.schema[time].dataType, TimestampNTZType)
    normalized = events.where(col(user).isNotNull() & col(time).isNotNull()).select(
        col(user).alias("user_id"),
        (ntz_to_utc(time) if is_ntz else col(time)).alias("start_time"),
        struct("*").alias("event"),
    )
    sessionized = with_session_no(Timelines.split(normalized), gap_seconds).union()
    return sessionized.select("event.*", session_id().alias("session_id"))


def with_session_no(
    events: Timelines, gap_seconds: int = SESSION_GAP_SECONDS, ties: Sequence[str] = ()
) -> Timelines:
    """Add ``session_no`` to each event, using ``ties`` as tiebreakers for untimed events."""

    def sessionize_hot_users(df: DataFrame) -> DataFrame:
        buckets = _SessionizedBuckets(df, gap_seconds)
        return buckets.add_untimed(
            buckets.timed_events().select(*df.columns, "session_no"), ties
        )

    return events.transform(
        lambda df: _sessionize_by_user(df, gap_seconds, ties).drop("prev_start"),
        sessionize_hot_users,
    )


def assign_listen_sessions(
    listens: Timelines, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return listens with ``prev_start``, ``gap_seconds``, ``is_new_session`` and ``session_id``.

    A user's listens are ordered by time, track id and name.
    """
    sessionized = listens.transform(
        lambda df: _sessionize_by_user(df, gap_seconds, SONG_KEY),
        lambda df: _sessionize_by_bucket(df, gap_seconds),
    )
    gap_before = seconds_between("prev_start", "start_time")
    return sessionized.union().select(
        *LISTEN_COLUMNS,
        "prev_start",
        gap_before.alias("gap_seconds"),
        coalesce(gap_before > gap_seconds, lit(True)).alias("is_new_session"),
        session_id().alias("session_id"),
    )


def build_session_table(
    events: Timelines, gap_seconds: int, distinct: Mapping[str, str], **measures: Column
) -> DataFrame:
    """Return each session's id, time bounds, ``plays`` and any extra ``measures``.

    ``distinct`` maps each output column name to the column whose distinct values it counts.
    """
    sessions = with_session_no(
        events, gap_seconds, ties=list(distinct.values())
    ).transform(
        lambda df: _aggregate_sessions(df, _collect_set_size, distinct, **measures),
        lambda df: _aggregate_sessions(df, F.count_distinct, distinct, **measures),
    )
    return sessions.union().withColumn("session_id", session_id())


def compute_session_lengths(
    listens: Timelines, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each session's id, time bounds, ``plays`` and distinct ``tracks_count``.

    Every listen must have a non-null ``track_id``.
    """
    distinct = {"tracks_count": "track_id"}

    def aggregate_ordinary_users(df: DataFrame) -> DataFrame:
        return _aggregate_sessions(
            _sessionize_by_user(df, gap_seconds), _collect_set_size, distinct
        )

    def aggregate_hot_users(df: DataFrame) -> DataFrame:
        buckets = _SessionizedBuckets(df, gap_seconds)
        timed = _aggregate_sessions(buckets.timed_events(), F.count_distinct, distinct)
        if not buckets.has_untimed:
            return timed
        return timed.unionByName(
            build_untimed_sessions(buckets.untimed_counts()), allowMissingColumns=True
        )

    sessions = listens.transform(aggregate_ordinary_users, aggregate_hot_users)
    return sessions.union().withColumn("session_id", session_id())


def build_untimed_sessions(counts: DataFrame) -> DataFrame:
    """Expand each user's count of untimed ``plays`` into single-play, single-track sessions."""
    one = lit(1).cast("long")
    sessions = repeat_rows(counts, "plays", "session_no")
    return sessions.withColumns({"plays": one, "tracks_count": one})


class _SessionizedBuckets:
    """Materialized per-user time buckets with their ``session_no`` and ``previous_end``."""

    def __init__(self, events: DataFrame, gap_seconds: int) -> None:
        self.events = events
        self.gap_seconds = gap_seconds
        spans = sessionize_spans(
            aggregate_bucket_spans(events, gap_seconds), gap_seconds
        )
        self.cells = materialize(
            spans.select(*TIME_BUCKET_KEY, "session_no", "previous_end", "plays")
        )
        self.count, timed_count = self.cells.agg(count("*"), count("cell")).first()
        self.has_untimed = timed_count < self.count

    def timed_events(self) -> DataFrame:
        """Return timed events with their bucket's ``cell``, ``session_no`` and ``previous_end``."""
        timed = self.events.where(col("start_time").isNotNull())
        buckets = broadcast_if_small(self.cells.drop("plays"), self.count)
        return join_dimension(
            timed.select("*", time_bucket_id(self.gap_seconds)),
            buckets,
            TIME_BUCKET_KEY,
        )

    def untimed_counts(self) -> DataFrame:
        return self.cells.where(col("cell").isNull()).select("user_id", "plays")

    def add_untimed(self, timed: DataFrame, ties: Sequence[str]) -> DataFrame:
        """Union ``timed`` with the untimed events, numbering their sessions in ``ties`` order."""
        if not self.has_untimed:
            return timed
        untimed = self.events.where(col("start_time").isNull())
        numbered = with_row_number(untimed, ties, "session_no", per=["user_id"])
        return timed.unionByName(numbered, allowMissingColumns=True)


def _sessionize_by_user(
    events: DataFrame, gap_seconds: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_start`` and ``session_no`` using a per-user window."""
    user_window = Window.partitionBy("user_id").orderBy("start_time", *ties)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_session_flag = when(
        seconds_between("prev_start", "start_time") <= gap_seconds, 0
    ).otherwise(1)
    partitioned = repartition_if_large(events, "user_id")
    with_prev_start = partitioned.withColumn(
        "prev_start", lag("start_time").over(user_window)
    )
    return with_prev_start.withColumn(
        "session_no", F.sum(new_session_flag).over(running_window)
    )


def _sessionize_by_bucket(listens: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``prev_start`` and ``session_no``, sorting listens only within time buckets.

    Duplicate listens are collapsed before the sort and expanded afterwards. Every copy after the
    first uses its own ``start_time`` as ``prev_start``.
    """
    buckets = _SessionizedBuckets(listens, gap_seconds)
    bucket_window = Window.partitionBy(*TIME_BUCKET_KEY).orderBy(
        "start_time", *SONG_KEY
    )
    deduplicated = count_copies(buckets.timed_events()).select(
        *listens.columns,
        "session_no",
        "copies",
        coalesce(lag("start_time").over(bucket_window), "previous_end").alias(
            "prev_start"
        ),
    )
    prev_start = when(col("copy") == 1, col("prev_start")).otherwise(col("start_time"))
    timed = repeat_rows(deduplicated, "copies", "copy").withColumn(
        "prev_start", prev_start
    )
    return buckets.add_untimed(timed.drop("copies", "copy"), SONG_KEY)


def _aggregate_sessions(
    events: DataFrame,
    count_distinct: Callable[[str], Column],
    distinct: Mapping[str, str],
    **measures: Column,
) -> DataFrame:
    return events.groupBy(*SESSION_KEY).agg(
        *span_aggregates(),
        *(count_distinct(column).alias(name) for name, column in distinct.items()),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def _collect_set_size(column: str) -> Column:
    """Count distinct values using ``collect_set``.

    Faster than ``count_distinct``, but only safe for ordinary users, whose sets are small.
    """
    return size(collect_set(column)).cast("long")

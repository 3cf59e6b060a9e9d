"""Lag/lead, forward fill and track transitions over per-user event sequences.

An ordinary user's events are sorted in one window. To avoid skew, a hot user's events are sorted in
hourly buckets, and only one or two rows per bucket go through a per-user window to link them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from playtrail.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_KEY
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.storage.scratch import materialize


def with_neighbours(events: Timelines, order_by: Sequence[str]) -> Timelines:
    """Add ``previous`` and ``next`` structs of the ``order_by`` columns of a user's adjacent rows.

    ``order_by`` must start with a timestamp column (nulls sort first) and must uniquely order each
    hot user's rows.
    """
    return events.transform(
        lambda df: _add_lag_lead(df, Window.partitionBy("user_id"), order_by),
        lambda df: _add_lag_lead_by_hour(df, order_by),
    )


def forward_fill(events: Timelines, column: str) -> Timelines:
    """Return rows with a null ``column``, filled with the user's latest value at or before them.

    This is an as-of join between event rows and value rows in one timeline, which avoids comparing
    every event with every value. A user must have at most one value per ``start_time``.
    """
    return events.transform(
        lambda df: _forward_fill_by_group(df, Window.partitionBy("user_id"), column),
        lambda df: _forward_fill_by_hour(df, column),
    )


def build_listen_sequence(
    listens: Timelines,
    gap_seconds: int = SESSION_GAP_SECONDS,
    extra_cols: Sequence[str] = (),
) -> Timelines:
    """Sequence complete listens by time, track and ``extra_cols``, and mark session boundaries.

    Each row represents ``copies`` consecutive identical listens. ``opens_session`` flags the first
    row of a session. ``next`` holds the time, track and ``extra_cols`` of the following row, or is
    null at the end of the session.
    """
    gap_before = seconds_between("previous.start_time", "start_time")
    gap_after = seconds_between("start_time", "next.start_time")
    boundary_cols = {
        "opens_session": coalesce(gap_before > gap_seconds, lit(True)),
        "next": when(gap_after <= gap_seconds, col("next")),
    }
    sequenced = with_neighbours(
        listens.with_copies(), ["start_time", "track_id", *extra_cols]
    )
    return sequenced.transform(
        lambda df: df.withColumns(boundary_cols).drop("previous")
    )


def extract_track_transitions(
    listens: Timelines, gap_seconds: int = SESSION_GAP_SECONDS
) -> Timelines:
    """Return each user's track-to-track transitions within sessions, weighted by ``moves``.

    Duplicate listens are consecutive, so they count as self-transitions. A session's last listen
    transitions to a null ``to_track_id``, so a track's outgoing weights sum to its play count.
    """
    next_transition = struct(
        col("next.track_id").alias("to_track_id"), lit(1).alias("moves")
    )
    self_transition = struct(
        col("track_id").alias("to_track_id"), (col("copies") - 1).alias("moves")
    )
    from_track = col("track_id").alias("from_track_id")
    return (
        build_listen_sequence(listens.select(*LISTEN_KEY), gap_seconds)
        .select("user_id", from_track, inline(array(next_transition, self_transition)))
        .where(col("moves") > 0)
    )


def build_transition_graph(
    listens: Timelines, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate :func:`extract_track_transitions` across users into a materialized edge list.

    The result has ``source``, ``target`` and ``weight`` columns.
    """
    edge_cols = [
        col("from_track_id").alias("source"),
        col("to_track_id").alias("target"),
    ]
    transitions = extract_track_transitions(listens, gap_seconds).union()
    return materialize(
        transitions.groupBy(*edge_cols).agg(F.sum("moves").alias("weight"))
    )


def _add_lag_lead(
    df: DataFrame, window: WindowSpec, order_by: Sequence[str]
) -> DataFrame:
    row_struct = struct(*order_by)
    ordered_window = window.orderBy(*order_by)
    return df.withColumns(
        {
            "previous": lag(row_struct).over(ordered_window),
            "next": lead(row_struct).over(ordered_window),
        }
    )


def _add_lag_lead_by_hour(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    hourly = df.withColumn("hour", time_bucket(order_by[0], SECONDS_PER_HOUR))
    sequenced = _add_lag_lead(
        hourly, Window.partitionBy("hour", "user_id"), order_by
    ).drop("hour")
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    row_struct = struct(*order_by)
    user_window = Window.partitionBy("user_id").orderBy(*order_by)
    boundary_cols = {
        "previous": coalesce("previous", lag(row_struct).over(user_window)),
        "next": coalesce("next", lead(row_struct).over(user_window)),
    }
    return sequenced.where(is_interior).unionByName(
        sequenced.where(~is_interior).withColumns(boundary_cols)
    )


def _forward_fill_by_group(df: DataFrame, window: WindowSpec, column: str) -> DataFrame:
    """Forward-fill within ``window``. Value rows sort before events with the same timestamp."""
    running_window = window.orderBy("start_time", "is_event").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        df.withColumn("is_event", col(column).isNull())
        .withColumn(column, last(column, ignorenulls=True).over(running_window))
        .where("is_event")
        .drop("is_event")
    )


def _forward_fill_by_hour(df: DataFrame, column: str) -> DataFrame:
    """Forward-fill per hour, seeding each with the last earlier value in a null-timestamp row."""
    bucket_keys = ["hour", "user_id"]
    hourly = df.withColumn("hour", time_bucket("start_time", SECONDS_PER_HOUR))
    has_value = col(column).isNotNull()
    last_value = max_by(column, "start_time").alias(column)
    last_per_hour = hourly.where(has_value).groupBy(*bucket_keys).agg(last_value)
    user_window = Window.partitionBy("user_id").orderBy("hour")
    preceding_window = user_window.rangeBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        hourly.select(*bucket_keys)
        .distinct()
        .unionByName(last_per_hour, allowMissingColumns=True)
        .withColumn(column, last(column, ignorenulls=True).over(preceding_window))
        .where(has_value)
    )
    seeded = hourly.unionByName(seed_rows, allowMissingColumns=True)
    return _forward_fill_by_group(
        seeded, Window.partitionBy(*bucket_keys), column
    ).drop("hour")

"""Longest-session selection for the chart job, using all listens with a track id.

This includes listens with a null user id or timestamp. Each listen without a timestamp forms a
single-track session, so these only matter when too few sessions have more than one track.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playtrail.operators.longest import top_sessions_by, top_sessions_by_tracks
from playtrail.operators.sessions import build_untimed_sessions, with_session_no
from playtrail.operators.spans import find_sessions, join_sessions, session_id
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_COLUMNS, SONG_KEY
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.listens import RAW_COLUMN_NAMES, typed_listens

TOP_SESSION_COLUMNS = ("session_id", *LISTEN_COLUMNS, "tracks_count")

# Predicate pushdown works on the raw user column, but not on the typed column derived from it.
_RAW_USER_COLUMN = RAW_COLUMN_NAMES["user_id"]


def top_sessions(
    raw_listens: DataFrame, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the longest sessions' id, time span (null if untimed) and ``tracks_count``."""
    listens = _parse_listens_with_track_id(raw_listens)
    session_limit = rules.top_sessions
    get_session_listens = partial(join_sessions, listens, scanned=_RAW_USER_COLUMN)
    timed_sessions = top_sessions_by_tracks(
        find_sessions(listens, rules.gap_seconds), get_session_listens, session_limit
    )
    if (
        len(timed_sessions.where(col("tracks_count") > 1).take(session_limit))
        == session_limit
    ):
        return timed_sessions

    untimed_counts = (
        _filter_untimed_listens(listens)
        .groupBy("user_id")
        .agg(count("*").alias("plays"))
    )
    untimed_sessions = build_untimed_sessions(untimed_counts).withColumn(
        "session_id", session_id()
    )
    return top_sessions_by(
        "tracks_count",
        timed_sessions.unionByName(untimed_sessions, allowMissingColumns=True),
        session_limit,
    )


def top_session_listens(
    raw_listens: DataFrame, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the longest sessions' parsed listens, with ``session_id`` and ``tracks_count``."""
    listens = _parse_listens_with_track_id(raw_listens)
    longest_sessions = top_sessions(raw_listens, rules)
    timed_listens = join_sessions(
        listens, longest_sessions, scanned=_RAW_USER_COLUMN
    ).select(*TOP_SESSION_COLUMNS)
    untimed_sessions = longest_sessions.where(col("session_start").isNull())
    if untimed_sessions.isEmpty():
        return timed_listens

    untimed_listens = (
        with_session_no(
            Timelines.split(_filter_untimed_listens(listens)), ties=SONG_KEY
        )
        .union()
        .withColumn("session_id", session_id())
        .join(untimed_sessions.select("session_id", "tracks_count"), "session_id")
    )
    return timed_listens.unionByName(untimed_listens.select(*TOP_SESSION_COLUMNS))


def _parse_listens_with_track_id(raw_listens: DataFrame) -> DataFrame:
    return typed_listens(
        raw_listens, (*LISTEN_COLUMNS, _RAW_USER_COLUMN), having=["track_id"]
    )


def _filter_untimed_listens(listens: DataFrame) -> DataFrame:
    return listens.where(col("start_time").isNull())

"""Top-N sessions by distinct track count, pruned to avoid counting the tracks of every session.

A session's play count is computed with its boundaries, without shuffling listens, and is an upper
bound on its distinct tracks. Tracks are first counted for a candidate set, the sessions with the
most plays, and the lowest count in its top N becomes the threshold. Usually no other session has
enough plays to reach it. Any that do are counted too, so the result is always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, desc

from playtrail.operators.joins import join_dimension
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.spans import SPAN_COLUMNS, join_sessions
from playtrail.storage.scratch import materialize

# Size of the initial candidate set per group. Affects performance only, not the result.
TRIAL_SESSIONS = 1_000


def length_order(length_col: str = "tracks_count") -> list[Column]:
    """Return a descending sort order on ``length_col``, with ties broken by session id as text."""
    return [desc(length_col), asc("session_id")]


def top_sessions_by(
    length_col: str, sessions: DataFrame, count: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the id, span and ``length_col`` of the top ``count`` sessions by that column."""
    candidates = sessions.select(*per, "session_id", *SPAN_COLUMNS, length_col)
    return materialize(top_n_rows(candidates, length_order(length_col), count, per))


def top_sessions_by_tracks(
    sessions: DataFrame,
    join_listens: Callable[[DataFrame], DataFrame],
    count: int,
    per: Sequence[str] = (),
    song: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Return id, span and ``tracks_count`` of the top ``count`` sessions, overall or ``per`` group.

    ``sessions`` must have an id, a span and ``plays``. ``join_listens`` joins the listens to a
    subset of those sessions, and ``song`` names the listen columns that identify a track.
    """

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        listens_by_session = join_listens(candidates).groupBy(
            *per, "session_id", *SPAN_COLUMNS
        )
        track_counts = listens_by_session.agg(
            count_distinct(*song).alias("tracks_count")
        )
        return top_sessions_by("tracks_count", track_counts, count, per)

    candidate_limit = max(count, TRIAL_SESSIONS)
    initial_candidates = top_sessions_by("plays", sessions, candidate_limit, per)
    top_sessions = rank_candidates(initial_candidates)

    threshold = F.min("tracks_count")
    needs_second_pass = (F.count("plays") == candidate_limit) & (
        F.min("plays") >= threshold
    )
    combined = initial_candidates.unionByName(top_sessions, allowMissingColumns=True)
    thresholds = combined.groupBy(*per).agg(
        threshold.alias("bar"), needs_second_pass.alias("is_open")
    )
    if thresholds.where("is_open").isEmpty():
        return top_sessions
    eligible = join_dimension(sessions, materialize(thresholds), per).where(
        col("plays") >= col("bar")
    )
    return rank_candidates(materialize(eligible.select(*initial_candidates.columns)))


def select_top_session_listens(
    listens: DataFrame,
    sessions: DataFrame,
    count: int,
    per: Sequence[str] = (),
    song: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Return the listens joined to the sessions selected by :func:`top_sessions_by_tracks`."""
    join_listens = partial(join_sessions, listens)
    return join_listens(
        top_sessions_by_tracks(sessions, join_listens, count, per, song)
    )

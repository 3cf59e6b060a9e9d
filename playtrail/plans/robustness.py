"""Sensitivity analyses: how much the chart depends on its configuration and on a few accounts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from playtrail.operators.copies import count_copies
from playtrail.operators.joins import join_dimension, with_country
from playtrail.operators.longest import (
    length_order,
    select_top_session_listens,
    top_sessions_by_tracks,
)
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.songs import (
    chart_order,
    collect_ranked_track_ids,
    build_song_chart,
)
from playtrail.operators.spans import (
    find_sessions,
    merge_spans,
    join_sessions,
    prefilter_by_users,
)
from playtrail.plans.audience import MAX_PLAYS_PER_HOUR, compute_listening_rates
from playtrail.plans.longest import top_session_listens
from playtrail.schemas import LISTENS, SONG_KEY
from playtrail.settings import (
    DEFAULT_CHART_CONFIG,
    SESSION_GAP_SECONDS,
    TOP_SESSIONS,
    TOP_SONGS,
    ChartRules,
)
from playtrail.sources.listens import read_complete_listens, read_timelines
from playtrail.sources.profiles import read_profiles
from playtrail.sources.tables import read_table
from playtrail.storage.scratch import materialize


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    gaps_minutes: Sequence[int] = (5, 10, 20, 30, 60),
    top_sessions: int = TOP_SESSIONS,
    top_songs: int = TOP_SONGS,
) -> DataFrame:
    """Compare session statistics and the final chart across session inactivity gaps.

    Listens are sessionized once, using the smallest gap. Larger gaps only merge those sessions.
    """
    group_columns = ["gap_minutes"]
    gaps = sorted(set(gaps_minutes))
    listens = read_complete_listens(spark, data_dir, "track_name")
    base_sessions = find_sessions(listens, 60 * gaps[0]).withColumn(
        "gap_minutes", explode(lit(gaps))
    )
    sessions = materialize(
        merge_spans(base_sessions, 60 * col("gap_minutes"), group_columns)
    )
    session_stats = sessions.groupBy(*group_columns).agg(
        count("*").alias("sessions"),
        count_if(col("plays") == 1).alias("single_play_sessions"),
        avg("plays").alias("avg_plays"),
    )

    get_session_listens = partial(join_sessions, listens)
    longest_sessions = top_sessions_by_tracks(
        sessions, get_session_listens, top_sessions, group_columns
    )
    max_track_counts = longest_sessions.groupBy(*group_columns).agg(
        F.max("tracks_count").alias("max_tracks_count")
    )
    top_track_ids = collect_ranked_track_ids().alias("top_track_ids")
    charts = (
        build_song_chart(
            get_session_listens(longest_sessions), top_songs, group_columns
        )
        .groupBy(*group_columns)
        .agg(top_track_ids)
    )
    return session_stats.join(max_track_counts, group_columns).join(
        charts, group_columns
    )


def top_songs_by_session_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[int] = (10, 25, 50, 100, 250),
    gap_seconds: int = SESSION_GAP_SECONDS,
    top_songs: int = TOP_SONGS,
) -> DataFrame:
    """Build one chart per top-N session cutoff, identified by the ``top_sessions`` column.

    As in the gap sweep, each listen with a user id, timestamp and track id counts once. The top-50
    chart can therefore differ from the published one, which counts a listen once per profile row.
    """
    listens = read_complete_listens(spark, data_dir, "track_name")
    get_session_listens = partial(join_sessions, listens)
    longest_sessions = top_sessions_by_tracks(
        find_sessions(listens, gap_seconds), get_session_listens, max(cutoffs)
    )
    session_listens = get_session_listens(
        top_n_rows(longest_sessions, length_order(), max(cutoffs), rank="session_rank")
    )
    plays_by_cutoff = (
        count_copies(session_listens.select("session_rank", "user_id", *SONG_KEY))
        .withColumn("top_sessions", explode(lit(sorted(set(cutoffs)))))
        .where(col("session_rank") <= col("top_sessions"))
    )
    return build_song_chart(plays_by_cutoff, top_songs, ["top_sessions"])


def top_songs_without_flagged_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_plays_per_hour: int = MAX_PLAYS_PER_HOUR,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Return the top songs after excluding accounts that ever exceed ``max_plays_per_hour``.

    Each listen with a user id, timestamp and track id counts once, regardless of profile rows. The
    result can therefore differ from the published chart even if no account is flagged.
    """
    rates = compute_listening_rates(read_timelines(spark, data_dir), max_plays_per_hour)
    flagged_users = materialize(rates.where("is_flagged").select("user_id"))
    listens = read_complete_listens(spark, data_dir, "track_name")
    sessions = join_dimension(
        find_sessions(listens, rules.gap_seconds),
        flagged_users,
        ["user_id"],
        "left_anti",
    )
    return build_song_chart(
        select_top_session_listens(listens, sessions, rules.top_sessions),
        rules.top_songs,
    )


def top_song_concentration(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the session count and top user's play share for each song in the published chart.

    A share near 1 means the song charts because one account played it repeatedly. As in the chart,
    plays count once per profile row. Listens with a null user id are grouped as a single user.
    """
    listens = top_session_listens(read_table(spark, data_dir, LISTENS), rules)
    session_plays = materialize(
        count_copies(listens.select(*SONG_KEY, "user_id", "session_id"))
    )
    top_user_id = F.min(struct(-col("user_plays"), "user_id"))["user_id"]
    song_stats = (
        with_country(
            session_plays,
            prefilter_by_users(read_profiles(spark, data_dir), session_plays),
        )
        .groupBy(*SONG_KEY, "user_id")
        .agg(
            F.sum("copies").alias("user_plays"),
            count_distinct("session_id").alias("sessions"),
        )
        .groupBy(*SONG_KEY)
        .agg(
            F.sum("user_plays").alias("plays"),
            F.sum("sessions").alias("sessions"),
            count("user_id").alias("distinct_users"),
            top_user_id.alias("top_user_id"),
            (F.max("user_plays") / F.sum("user_plays")).alias("top_user_share"),
        )
    )
    return top_n_rows(song_stats, chart_order(), rules.top_songs, rank="song_rank")

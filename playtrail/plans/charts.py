"""Song and artist charts: the main top-songs analysis and its variants."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    lag,
    lit,
    when,
)

from playtrail.functions.aggregates import max_by_weight
from playtrail.functions.times import month_start, week_start
from playtrail.operators.joins import broadcast_or_salted_join, with_country
from playtrail.operators.longest import (
    select_top_session_listens,
    top_sessions_by,
    top_sessions_by_tracks,
)
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.songs import aggregate_song_audience, build_song_chart
from playtrail.operators.spans import (
    SPAN_COLUMNS,
    find_sessions,
    join_sessions,
    session_duration,
)
from playtrail.schemas import SONG_KEY
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.listens import read_complete_listens, read_listens
from playtrail.sources.profiles import read_profiles, read_user_countries
from playtrail.storage.scratch import materialize


def listens_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listens that have a track id to profiles. Duplicate profile rows fan out."""
    profiles = read_profiles(spark, data_dir).where(col("user_id").isNotNull())
    listens = read_listens(spark, data_dir)
    return broadcast_or_salted_join(
        listens, profiles, ["user_id"], ["start_time", "track_id"], "left"
    )


def song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and countries per song over all listens with a track id."""
    listens = read_listens(spark, data_dir, ("user_id", *SONG_KEY))
    return aggregate_song_audience(listens, read_profiles(spark, data_dir))


def top_songs_by_name(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Build the main chart keyed by artist and title, so that no track id is required."""
    song_key = ("artist_name", "track_name")
    columns = ("user_id", "start_time", *song_key)
    listens = read_listens(spark, data_dir, columns, having=columns)
    sessions = find_sessions(listens, rules.gap_seconds)
    session_listens = select_top_session_listens(
        listens, sessions, rules.top_sessions, song=song_key
    )
    return build_song_chart(session_listens, rules.top_songs, identifier="artist_name")


def top_songs_per_country(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the top songs in each country's longest sessions. Unknown countries form one group."""
    listens = read_complete_listens(spark, data_dir, "track_name")
    group_columns = ["country"]
    sessions = find_sessions(listens, rules.gap_seconds)
    sessions_with_country = with_country(sessions, read_user_countries(spark, data_dir))
    session_listens = select_top_session_listens(
        listens, sessions_with_country, rules.top_sessions, group_columns
    )
    return build_song_chart(session_listens, rules.top_songs, group_columns)


def top_songs_per_month(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the top songs in the longest sessions that started in each month."""
    listens = read_complete_listens(spark, data_dir, "track_name")
    group_columns = ["month_start"]
    sessions = find_sessions(listens, rules.gap_seconds)
    sessions_with_month = sessions.withColumn(
        "month_start", month_start("session_start")
    )
    session_listens = select_top_session_listens(
        listens, sessions_with_month, rules.top_sessions, group_columns
    )
    return build_song_chart(session_listens, rules.top_songs, group_columns)


def top_songs_by_length_measure(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Build one chart per session length measure: distinct tracks, plays and duration."""
    listens = read_complete_listens(spark, data_dir, "track_name")
    session_limit = rules.top_sessions
    get_session_listens = partial(join_sessions, listens)
    sessions = materialize(find_sessions(listens, rules.gap_seconds))
    sessions = sessions.withColumn("duration", session_duration())
    longest_by_measure = {
        "tracks": top_sessions_by_tracks(sessions, get_session_listens, session_limit),
        "plays": top_sessions_by("plays", sessions, session_limit),
        "duration": top_sessions_by("duration", sessions, session_limit),
    }
    labelled_sessions = (
        longest_sessions.select(lit(measure).alias("length_measure"), *SPAN_COLUMNS)
        for measure, longest_sessions in longest_by_measure.items()
    )
    session_listens = get_session_listens(
        reduce(DataFrame.unionByName, labelled_sessions)
    )
    return build_song_chart(session_listens, rules.top_songs, ["length_measure"])


def top_artists_in_longest_sessions(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the most played artists in the longest sessions.

    ``lift`` is an artist's share of listens in those sessions divided by their overall share.
    """
    artist_columns = ["artist_id", "artist_name"]
    listens = read_complete_listens(spark, data_dir, *artist_columns)
    session_plays = materialize(
        select_top_session_listens(
            listens, find_sessions(listens, rules.gap_seconds), rules.top_sessions
        )
        .groupBy(*artist_columns, "session_id")
        .agg(count("*").alias("plays"))
    )

    artist_totals = session_plays.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), count_distinct("session_id").alias("sessions")
    )
    artists_with_id = artist_totals.where(col("artist_id").isNotNull())
    chart = top_n_rows(
        artists_with_id,
        [desc("plays"), "artist_id"],
        rules.top_songs,
        rank="artist_rank",
    )
    artist_names = (
        session_plays.groupBy(*artist_columns)
        .agg(F.sum("plays").alias("plays"))
        .groupBy("artist_id")
        .agg(max_by_weight("artist_name", "plays").alias("artist_name"))
    )
    overall_plays = materialize(
        listens.groupBy("artist_id").agg(count("*").alias("all_plays"))
    )
    top_session_share = col("plays") / session_plays.agg(F.sum("plays")).scalar()
    overall_share = col("all_plays") / overall_plays.agg(F.sum("all_plays")).scalar()
    lift = (top_session_share / overall_share).alias("lift")
    ranked_artists = chart.join(artist_names, "artist_id").join(
        overall_plays, "artist_id"
    )
    return ranked_artists.select(
        *artist_columns, "plays", "sessions", "artist_rank", lift
    )


def weekly_track_chart(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Return each week's top tracks by listeners, with previous-week rank and weeks on chart."""
    weekly_totals = (
        read_complete_listens(spark, data_dir)
        .groupBy(week_start("start_time").alias("week_start"), "track_id")
        .agg(
            count_distinct("user_id").alias("distinct_users"), count("*").alias("plays")
        )
    )
    sort_order = [desc("distinct_users"), desc("plays"), "track_id"]
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(track_window) == date_sub(
        "week_start", 7
    )
    return top_n_rows(
        weekly_totals, sort_order, size, ["week_start"], "chart_rank"
    ).select(
        "week_start",
        "chart_rank",
        "track_id",
        "distinct_users",
        "plays",
        when(charted_last_week, lag("chart_rank").over(track_window)).alias(
            "previous_rank"
        ),
        count("*").over(track_window).alias("weeks_on_chart"),
    )

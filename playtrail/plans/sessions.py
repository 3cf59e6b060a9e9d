"""Session queries: sessionization, summaries, rankings and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from playtrail.functions.aggregates import max_by_weight
from playtrail.functions.times import SECONDS_PER_DAY, month_start, time_bucket
from playtrail.operators.joins import with_country
from playtrail.operators.longest import length_order
from playtrail.operators.ranking import top_n_rows, with_row_number
from playtrail.operators.sessions import (
    SESSION_KEY,
    assign_listen_sessions,
    compute_session_lengths,
    build_session_table,
    sessionize,
    with_session_no,
)
from playtrail.operators.spans import (
    SPAN_COLUMNS,
    find_sessions,
    session_duration,
    session_id,
    span_aggregates,
)
from playtrail.plans.longest import top_sessions
from playtrail.schemas import APP_EVENTS, LISTEN_COLUMNS, LISTENS
from playtrail.settings import DEFAULT_CHART_CONFIG, SESSION_GAP_SECONDS, ChartRules
from playtrail.sources.listens import read_complete_listens, read_timelines
from playtrail.sources.profiles import read_user_countries
from playtrail.sources.tables import read_table
from playtrail.storage.scratch import materialize

APP_SESSION_GAP_SECONDS = 6 * 60 * 60


def sessionize_listens(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Label each listen that has a track id with its session and the gap since the previous one."""
    listens = read_timelines(spark, data_dir, "track_name", having=["track_id"])
    return assign_listen_sessions(listens, gap_seconds)


def sessionize_app_events(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = APP_SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize the app event log, which has numeric user ids and sub-second timestamps."""
    return sessionize(
        read_table(spark, data_dir, APP_EVENTS), "user_id", "ts", gap_seconds
    )


def longest_sessions(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the top sessions ranked by distinct track count, using all listens with a track id."""
    sessions = top_sessions(read_table(spark, data_dir, LISTENS), rules)
    lengths = sessions.select("session_id", "tracks_count")
    return top_n_rows(lengths, length_order(), rules.top_sessions, rank="session_rank")


def rank_all_sessions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Rank every session by distinct track count, using all listens with a track id."""
    listens = read_timelines(spark, data_dir, having=["track_id"])
    lengths = compute_session_lengths(listens, gap_seconds).select(
        "session_id", "tracks_count"
    )
    return with_row_number(lengths, length_order(), "session_rank")


def session_summaries(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarize sessions: time range, plays, distinct tracks and artists, first and last track."""
    sort_key = struct("start_time", "track_id")
    sessions = build_session_table(
        read_timelines(spark, data_dir, "artist_id"),
        gap_seconds,
        distinct={"tracks_count": "track_id", "artists_count": "artist_id"},
        first_track_id=F.min(sort_key)["track_id"],
        last_track_id=F.max(sort_key)["track_id"],
    )
    return sessions.select(
        "session_id",
        *SPAN_COLUMNS,
        session_duration().alias("duration_seconds"),
        "plays",
        "tracks_count",
        "artists_count",
        "first_track_id",
        "last_track_id",
    )


def longest_sessions_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return each user's top sessions by distinct track count, each with its most played track."""

    def rank_sessions(listens: DataFrame) -> DataFrame:
        sessions = (
            listens.groupBy(*SESSION_KEY, "track_id")
            .agg(*span_aggregates())
            .groupBy(*SESSION_KEY)
            .agg(
                F.min("session_start").alias("session_start"),
                F.count("*").alias("tracks_count"),
                max_by_weight("track_id", "plays").alias("top_track_id"),
            )
            .withColumn("session_id", session_id())
        )
        return top_n_rows(sessions, length_order(), count, ["user_id"], "session_rank")

    ranked = with_session_no(read_timelines(spark, data_dir), gap_seconds).transform(
        rank_sessions
    )
    return ranked.union().select(
        "user_id",
        "session_rank",
        "session_id",
        "session_start",
        "tracks_count",
        "top_track_id",
    )


def session_length_distribution(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute session, play and user counts and exact median duration by distinct track count."""
    sessions = materialize(
        compute_session_lengths(read_timelines(spark, data_dir), gap_seconds).select(
            "tracks_count", "user_id", "plays", session_duration().alias("duration")
        )
    )
    totals = sessions.groupBy("tracks_count").agg(
        F.count("*").alias("sessions"),
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("distinct_users"),
    )
    # The unpartitioned window stays small: n listens yield fewer than sqrt(2n) distinct lengths.
    by_length = Window.orderBy("tracks_count")
    full_window = by_length.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("sessions").over(by_length) / F.sum("sessions").over(full_window)
    distribution = totals.join(_compute_median_durations(sessions), "tracks_count")
    return distribution.withColumn("cumulative_share", share)


def country_month_session_totals(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate session metrics by country and start month, with subtotals and a grand total."""
    user_months = (
        compute_session_lengths(read_timelines(spark, data_dir), gap_seconds)
        .groupBy("user_id", month_start("session_start").alias("month_start"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum("plays").alias("plays"),
            F.sum("tracks_count").alias("tracks"),
        )
    )
    by_country = grouping("country") == 0
    by_month = grouping("month_start") == 0
    grain = (
        when(by_country & by_month, "country_month")
        .when(by_country, "country")
        .when(by_month, "month")
        .otherwise("all")
    )
    measures = {
        "sessions": F.sum("sessions"),
        "plays": F.sum("plays"),
        "distinct_users": count_distinct("user_id"),
        "avg_tracks_count": F.sum("tracks") / F.sum("sessions"),
    }
    return (
        with_country(user_months, read_user_countries(spark, data_dir))
        .cube("country", "month_start")
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "country", "month_start", *measures)
    )


def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the daily peak of concurrent sessions, measured at session start times.

    Uses a sweep line: sessions are split at midnight and converted to +1 and -1 events. After
    aggregating by second, a date has at most 86,401 rows, and each date is processed independently.
    """
    sessions = find_sessions(read_complete_listens(spark, data_dir), gap_seconds)
    days = sequence(
        time_bucket("session_start", SECONDS_PER_DAY),
        time_bucket("session_end", SECONDS_PER_DAY),
    )
    start = unix_seconds("session_start")
    end = unix_seconds("session_end")
    day_start = col("day") * SECONDS_PER_DAY

    def build_event(second: Column, delta: int, is_start: Column) -> Column:
        return struct(
            second.alias("second"),
            lit(delta).alias("change"),
            is_start.alias("is_start"),
        )

    open_event = build_event(greatest(start, day_start), 1, start >= day_start)
    close_event = build_event(
        least(end + 1, day_start + SECONDS_PER_DAY), -1, lit(False)
    )
    return (
        sessions.withColumn("day", explode(days))
        .select("day", inline(array(open_event, close_event)))
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("started"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
        .where(col("started") > 0)
        .groupBy(date_from_unix_date(col("day").cast("int")).alias("session_date"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max("open").alias("peak_open"),
            timestamp_seconds(max_by_weight("second", "open")).alias("peak_time"),
        )
    )


def sample_whole_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 0,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sample sessions deterministically by hashing the session id and return all their listens."""
    listens = with_session_no(
        read_timelines(spark, data_dir, "track_name"), gap_seconds
    ).union()
    score = xxhash64(lit(seed), "session_id") / 2.0**64 + 0.5
    return listens.select(session_id().alias("session_id"), *LISTEN_COLUMNS).where(
        score < fraction
    )


def _compute_median_durations(sessions: DataFrame) -> DataFrame:
    """Compute exact median durations from a histogram to avoid sorting the many short sessions."""
    by_length = Window.partitionBy("tracks_count")
    histogram = (
        sessions.groupBy("tracks_count", "duration")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(by_length.orderBy("duration")),
                "total": F.sum("count").over(by_length),
            }
        )
    )
    lower = col("through") - col("count")
    upper = col("through")
    total = col("total")
    median_bins = histogram.where((2 * lower <= total) & (total <= 2 * upper))
    return median_bins.groupBy("tracks_count").agg(
        avg("duration").alias("median_seconds")
    )

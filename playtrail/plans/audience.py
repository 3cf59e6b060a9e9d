"""Audience analyses: listening habits, activity, retention and suspicious accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dense_rank,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from playtrail.functions.aggregates import max_by_weight, sum_if
from playtrail.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
    week_start,
)
from playtrail.operators.partitions import repartition_if_large
from playtrail.operators.spans import (
    aggregate_bucket_spans,
    find_sessions,
    sessionize_spans,
)
from playtrail.operators.timelines import Timelines
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_complete_listens, read_timelines

# Exceeding this many plays within an hour suggests a shared or automated account.
MAX_PLAYS_PER_HOUR = 30


def compute_listening_habits(
    listens: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return per-user plays, sessions, distinct tracks, active days, longest streak and top track."""
    track_stats = (
        listens.groupBy("user_id", "track_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            count("*").alias("distinct_tracks"),
            max_by_weight("track_id", "count").alias("top_track_id"),
        )
    )
    return track_stats.join(
        _aggregate_user_activity(listens, gap_seconds), "user_id"
    ).select(
        "user_id",
        "plays",
        "sessions",
        "distinct_tracks",
        "first_listen",
        "last_listen",
        "active_days",
        "longest_streak_days",
        "top_track_id",
    )


def user_listening_summary(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Summarize each user's plays, distinct tracks, active days and longest daily streak."""
    return compute_listening_habits(read_complete_listens(spark, data_dir), gap_seconds)


def rolling_active_users(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling active user counts and new users for each date with listens.

    ``periods`` gives the window lengths in days. On any date, only a user's latest active day is
    counted, which turns the distinct counts into sums. Users are pre-aggregated before those days
    are exploded into the dates they cover.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = datediff(lead("day").over(user_window), "day")
    age = col("age")
    return (
        read_complete_listens(spark, data_dir)
        .select("user_id", utc_date("start_time").alias("day"))
        .distinct()
        .select(
            "day",
            least(days_until_next, lit(max(periods))).alias("days_covered"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days_covered")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
        .withColumn("age", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy(date_add("day", age).alias("listen_date"))
        .agg(
            *(sum_if(age < days, "users").alias(f"users_{days}d") for days in periods),
            sum_if(age == 0, "newcomers").alias("new_users"),
            bool_or(age == 0).alias("has_listens"),
        )
        .where("has_listens")
        .drop("has_listens")
    )


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the share of each weekly new-user cohort that starts a session in each later week."""
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        find_sessions(read_complete_listens(spark, data_dir), gap_seconds)
        .select("user_id", week_start("session_start").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_listening_rates(
    listens: Timelines, max_plays_per_hour: int = MAX_PLAYS_PER_HOUR
) -> DataFrame:
    """Return each user's peak rolling-hour play count and the plays at which it exceeded the limit.

    The window is partitioned by user and day, with the previous day's last hour replicated into
    each partition. Hot users' plays are pre-aggregated by second. The trailing one-hour count is
    the difference between two running totals.
    """
    second = col("second")
    event_day = floor(second / SECONDS_PER_DAY)
    user_day_window = Window.partitionBy("day", "user_id").orderBy("second")
    running_total, running_total_hour_ago = (
        F.sum("copies").over(
            user_day_window.rangeBetween(Window.unboundedPreceding, -lag_seconds)
        )
        for lag_seconds in (0, SECONDS_PER_HOUR)
    )
    over_limit_plays = sum_if(col("hour_plays") > max_plays_per_hour, "copies")
    return (
        listens.select("user_id", unix_seconds("start_time").alias("second"))
        .with_copies()
        .union()
        .withColumn(
            "day",
            explode(
                sequence(
                    event_day, floor((second + SECONDS_PER_HOUR - 1) / SECONDS_PER_DAY)
                )
            ),
        )
        .withColumn(
            "hour_plays", running_total - coalesce(running_total_hour_ago, lit(0))
        )
        .where(col("day") == event_day)
        .groupBy("user_id")
        .agg(
            F.max("hour_plays").alias("peak_plays"),
            timestamp_seconds(max_by_weight("second", "hour_plays")).alias("peak_time"),
            over_limit_plays.alias("dense_plays"),
            (over_limit_plays > 0).alias("is_flagged"),
        )
    )


def implausible_listening_rates(
    spark: SparkSession, data_dir: str, *, max_plays_per_hour: int = MAX_PLAYS_PER_HOUR
) -> DataFrame:
    """Return each user's peak hourly play count and flag likely shared or automated accounts."""
    return compute_listening_rates(read_timelines(spark, data_dir), max_plays_per_hour)


def _aggregate_user_activity(listens: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate sessions and active days per user from bucketed spans also split at midnight."""
    listens_with_day = listens.withColumn(
        "day", time_bucket("start_time", SECONDS_PER_DAY)
    )
    bucket_spans = repartition_if_large(
        aggregate_bucket_spans(listens_with_day, gap_seconds, ["day"]), "user_id"
    )
    # Gaps and islands: day minus its dense rank is constant across consecutive days.
    day_rank = dense_rank().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        sessionize_spans(bucket_spans, gap_seconds)
        .withColumn("streak", col("day") - day_rank)
        .groupBy("user_id", "streak")
        .agg(
            F.max("session_no").alias("session_no"),
            F.min("session_start").alias("first_listen"),
            F.max("session_end").alias("last_listen"),
            (F.max("day") - F.min("day") + 1).alias("days"),
        )
        .groupBy("user_id")
        .agg(
            F.max("session_no").alias("sessions"),
            F.min("first_listen").alias("first_listen"),
            F.max("last_listen").alias("last_listen"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak_days"),
        )
    )

"""Forecast of daily sessions per country, using a level and multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from playtrail.functions.aggregates import sum_if
from playtrail.functions.times import start_of_day, utc_date
from playtrail.operators.joins import join_dimension, with_country
from playtrail.operators.spans import find_sessions
from playtrail.settings import TRAINING_CUTOFF
from playtrail.sources.listens import read_complete_listens
from playtrail.sources.profiles import read_user_countries
from playtrail.storage.scratch import materialize

DAYS_PER_WEEK = 7

# Number of recent sessions at which a country's seasonality and the global one have equal weight.
POOLING_SESSIONS = 2_000


def compute_daily_session_forecast(
    sessions: DataFrame, cutoff: date, days: int = 14, history_weeks: int = 8
) -> DataFrame:
    """Return ``predicted_sessions`` per ``country`` in ``sessions`` for each date from ``cutoff``.

    The level is the country's weekly mean over the last ``history_weeks``, excluding weeks with no
    sessions in any country. Daily counts for small countries are noisy, so each country's weekly
    seasonality is shrunk towards the global seasonality.
    """
    day_offset = datediff(utc_date("session_start"), lit(cutoff))
    daily_counts = materialize(
        sessions.groupBy("country", day_offset.alias("offset")).count()
    )

    is_recent = col("offset").between(-DAYS_PER_WEEK * history_weeks, -1)
    weekday_counts = array(
        *(
            sum_if(is_recent & (pmod("offset", DAYS_PER_WEEK) == day), "count")
            for day in range(DAYS_PER_WEEK)
        )
    )
    recent_stats = struct(
        weekday_counts.alias("by_weekday"), sum_if(is_recent, "count").alias("total")
    )
    active_weeks = count_distinct(when(is_recent, floor(col("offset") / DAYS_PER_WEEK)))
    global_stats = daily_counts.agg(
        recent_stats.alias("world"), greatest(active_weeks, lit(1)).alias("weeks")
    )
    country_stats = join_dimension(
        daily_counts.groupBy("country").agg(recent_stats.alias("own")), global_stats, []
    )

    weekday = col("ahead") % DAYS_PER_WEEK
    global_share = (col("world.by_weekday")[weekday] + 1) / (
        col("world.total") + DAYS_PER_WEEK
    )
    smoothed_count = col("own.by_weekday")[weekday] + POOLING_SESSIONS * global_share
    weekday_share = smoothed_count / (col("own.total") + POOLING_SESSIONS)
    return country_stats.withColumn(
        "ahead", explode(sequence(lit(0), lit(days - 1)))
    ).select(
        "country",
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        (col("own.total") / col("weeks") * weekday_share).alias("predicted_sessions"),
    )


def forecast_daily_sessions(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast daily sessions per country for the 14 days starting at the cutoff."""
    listens = read_complete_listens(spark, data_dir).where(
        col("start_time") < start_of_day(cutoff)
    )
    sessions = with_country(
        find_sessions(listens), read_user_countries(spark, data_dir)
    )
    return compute_daily_session_forecast(sessions, cutoff)

"""Song play counts and chart rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from playtrail.functions.aggregates import sum_if
from playtrail.operators.joins import join_dimension
from playtrail.operators.ranking import top_n_rows
from playtrail.schemas import SONG_KEY

HEADLINE_SONGS = 5


def chart_order(identifier: str = "track_id") -> list[Column]:
    """Return the chart sort order: plays descending, title, then ``identifier`` as a tiebreaker."""
    return [desc("plays"), asc("track_name"), asc(identifier)]


def aggregate_song_audience(listens: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each song's ``plays``, ``distinct_users`` and sorted, comma-separated ``countries``.

    A listen counts once per matching profile row, or once if there is none, as in a left join.
    Both sides are pre-aggregated to avoid the join fan-out.
    """
    user_profiles = (
        profiles.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("profile_rows"), collect_set("country").alias("countries")
        )
    )
    user_plays = listens.groupBy(*SONG_KEY, "user_id").agg(count_plays(listens))
    by_country = join_dimension(user_plays, user_profiles, ["user_id"], "left").select(
        *SONG_KEY,
        "user_id",
        (col("plays") * coalesce("profile_rows", lit(1))).alias("plays"),
        posexplode_outer("countries").alias("country_no", "country"),
    )
    is_first_country = coalesce("country_no", lit(0)) == 0
    return by_country.groupBy(*SONG_KEY).agg(
        sum_if(is_first_country, "plays").alias("plays"),
        count_if(is_first_country & col("user_id").isNotNull()).alias("distinct_users"),
        array_join(sort_array(collect_set("country")), ",").alias("countries"),
    )


def top_songs(listens: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most played songs with their audience metrics, in chart order."""
    return top_n_rows(aggregate_song_audience(listens, profiles), chart_order(), n)


def count_plays(listens: DataFrame) -> Column:
    """Count listens as ``plays``, weighting each row by ``copies`` if that column exists."""
    return (F.sum("copies") if "copies" in listens.columns else count("*")).alias(
        "plays"
    )


def build_song_chart(
    listens: DataFrame, n: int, per: Sequence[str] = (), identifier: str = "track_id"
) -> DataFrame:
    """Return the top ``n`` songs, overall or ``per`` group, with user counts and ``song_rank``."""
    totals = listens.groupBy(*per, identifier, "track_name").agg(
        count_plays(listens), count_distinct("user_id").alias("distinct_users")
    )
    return top_n_rows(totals, chart_order(identifier), n, per, rank="song_rank")


def select_headline_songs(chart: DataFrame) -> DataFrame:
    """Return the top five songs of a chart, with their ``song_rank``."""
    return top_n_rows(chart, chart_order(), HEADLINE_SONGS, rank="song_rank")


def summarize_chart(chart: DataFrame) -> DataFrame:
    """Return one row of chart statistics, including the track ids of the top five songs."""
    statistics = chart.agg(
        count("*").alias("song_count"),
        F.sum("plays").alias("total_plays"),
        avg("plays").alias("avg_plays_per_song"),
        F.max("plays").alias("max_plays"),
        F.min("plays").alias("min_plays"),
        avg("distinct_users").alias("avg_users_per_song"),
    )
    return statistics.withColumn(
        "top_five",
        select_headline_songs(chart).agg(collect_ranked_track_ids()).scalar(),
    )


def collect_ranked_track_ids() -> Column:
    """Collect track ids into an array ordered by ``song_rank``."""
    return sort_array(collect_list(struct("song_rank", "track_id")))["track_id"]

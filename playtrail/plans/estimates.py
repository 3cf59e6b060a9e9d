"""Approximate analyses that use mergeable sketches where exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
)

from playtrail.functions.times import utc_date
from playtrail.operators.joins import with_country
from playtrail.operators.similarity import find_similar_sets
from playtrail.operators.spans import find_sessions, session_duration
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_complete_listens, read_listens
from playtrail.sources.profiles import read_user_countries
from playtrail.sources.tables import write_table
from playtrail.storage import folders
from playtrail.storage.scratch import create_scratch_folder

# Log2 of the HyperLogLog bucket counts. The standard errors are 1.6% and 0.8% respectively.
TRACK_SKETCH_BITS = 12
DAILY_SKETCH_BITS = 14

# A percentile's rank error is at most the session count divided by this value.
PERCENTILE_ACCURACY = 2_000

# Per-task frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256

_USER_TRACK_COLUMNS = ("user_id", "track_id")


def approx_track_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact plays and approximate distinct listeners per track, ignoring timestamps."""
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", TRACK_SKETCH_BITS))
    return (
        read_listens(spark, data_dir, _USER_TRACK_COLUMNS, having=_USER_TRACK_COLUMNS)
        .groupBy("track_id")
        .agg(count("*").alias("plays"), approx_users.alias("approx_users"))
    )


def build_daily_reach_sketches(listens: DataFrame) -> DataFrame:
    """Build daily play counts and HyperLogLog sketches of users and tracks (at most 16 KB each)."""
    return listens.groupBy(utc_date("start_time").alias("listen_date")).agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", DAILY_SKETCH_BITS).alias("users"),
        hll_sketch_agg("track_id", DAILY_SKETCH_BITS).alias("tracks"),
    )


def roll_up_period_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily plays and approximate users and tracks by day, week, month and all time."""
    day = col("listen_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("approx_tracks"),
        )
    )


def approx_period_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to ``daily_reach`` and roll up all periods from that table alone."""
    output_path = folders.join_path(
        output_dir or create_scratch_folder(spark, "reach"), "daily_reach"
    )
    daily_sketches = build_daily_reach_sketches(read_complete_listens(spark, data_dir))
    return roll_up_period_reach(write_table(daily_sketches, output_path))


def approx_session_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return approximate session duration percentiles per country."""
    sessions = find_sessions(read_complete_listens(spark, data_dir), gap_seconds)
    fractions = [percent / 100 for percent in percents]
    durations = percentile_approx(session_duration(), fractions, PERCENTILE_ACCURACY)
    duration_by_percentile = map_from_arrays(lit(list(percents)), "durations")
    return (
        with_country(sessions, read_user_countries(spark, data_dir))
        .groupBy("country")
        .agg(count("*").alias("sessions"), durations.alias("durations"))
        .select(
            "country",
            "sessions",
            explode(duration_by_percentile).alias("pct", "duration_seconds"),
        )
        .select("country", "pct", "sessions", "duration_seconds")
    )


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters in one pass: tracks above ``share`` of all listens with a track id.

    The frequent-items sketch has an error below ``share / 4``. Filtering at ``0.75 * share``
    therefore misses no heavy hitter and returns no track below ``share / 2``.
    """
    max_items_tracked = lit(math.ceil(12 / share))
    top_k = lit(math.ceil(2 / share))
    sketch = call_function(
        "approx_top_k_accumulate", col("track_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_tracks = call_function("approx_top_k_estimate", col("sketch"), top_k)
    listens = read_listens(spark, data_dir, ("track_id",))
    if listens.isEmpty():
        # Spark cannot merge an empty set of sketches.
        return spark.createDataFrame(
            [], "track_id string, approx_plays bigint, total_plays bigint"
        )
    return (
        listens.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("plays"))
        .agg(merged_sketch.alias("sketch"), F.sum("plays").alias("total_plays"))
        .select(inline(top_tracks).alias("track_id", "approx_plays"), "total_plays")
        .where(col("approx_plays") >= 0.75 * share * col("total_plays"))
    )


def approx_similar_listeners(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = 0.5,
    min_tracks: int = 20,
) -> DataFrame:
    """Find user pairs with similar track sets, such as mirrored accounts, ignoring timestamps.

    The Jaccard similarity join is exact, so no pair is missed regardless of the other users.
    """
    user_tracks = read_listens(
        spark, data_dir, _USER_TRACK_COLUMNS, having=_USER_TRACK_COLUMNS
    )
    pairs = find_similar_sets(
        user_tracks.toDF("set_id", "item"), min_jaccard, min_tracks
    )
    return pairs.toDF("user_a", "user_b", "shared_tracks", "jaccard")

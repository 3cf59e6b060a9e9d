"""Track catalog quality analyses based on listens: name conflicts, missing ids and reissues.

User ids and timestamps are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from playtrail.functions.aggregates import max_by_weight, sum_if
from playtrail.functions.text import normalize_join_key
from playtrail.operators.graphs import connected_components
from playtrail.operators.joins import join_dimension
from playtrail.schemas import SONG_KEY
from playtrail.sources.listens import read_listens
from playtrail.storage.scratch import materialize

_TRACK_IDENTITY_COLUMNS = ("artist_name", "track_name", "track_id")
_MATCH_KEY_COLUMNS = ["artist_key", "name_key"]


def track_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track ids whose plays are split across multiple names, with the most played name."""
    return (
        read_listens(spark, data_dir, SONG_KEY, having=SONG_KEY)
        .groupBy(*SONG_KEY)
        .count()
        .groupBy("track_id")
        .agg(
            count("*").alias("name_count"),
            F.sum("count").alias("plays"),
            max_by_weight("track_name", "count").alias("main_name"),
            (F.sum("count") - F.max("count")).alias("stray_plays"),
        )
        .where(col("name_count") > 1)
    )


def recover_missing_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent known track id for each artist and title with missing ids."""
    return (
        _count_plays_by_match_key(
            read_listens(spark, data_dir, _TRACK_IDENTITY_COLUMNS, having=())
        )
        .dropna(subset=_MATCH_KEY_COLUMNS)
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(
            sum_if(col("track_id").isNull(), "plays").alias("missing_plays"),
            count("track_id").alias("candidate_ids"),
            max_by_weight("track_id", "plays").alias("track_id"),
        )
        .where(col("missing_plays") > 0)
    )


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track ids for the same song, linked transitively by a shared artist and title.

    Each id is linked only to the minimum id for its match key, which yields the same connected
    components as linking all pairs.
    """
    play_counts = materialize(
        _count_plays_by_match_key(
            read_listens(spark, data_dir, _TRACK_IDENTITY_COLUMNS)
        )
    )
    keyed_tracks = play_counts.dropna(subset=_MATCH_KEY_COLUMNS)
    min_track_ids = keyed_tracks.groupBy(*_MATCH_KEY_COLUMNS).agg(
        F.min("track_id").alias("target")
    )
    edges = join_dimension(keyed_tracks, min_track_ids, _MATCH_KEY_COLUMNS).select(
        col("track_id").alias("source"), "target"
    )
    components = connected_components(edges).toDF("track_id", "group_id")

    tracks = materialize(
        play_counts.groupBy("track_id")
        .agg(F.sum("plays").alias("plays"))
        .join(components, "track_id", "left")
        .withColumn("group_id", coalesce("group_id", "track_id"))
    )
    group_stats = tracks.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("plays").alias("group_plays")
    )
    return join_dimension(tracks.drop("plays"), group_stats, ["group_id"])


def _count_plays_by_match_key(listens: DataFrame) -> DataFrame:
    return listens.groupBy(
        normalize_join_key("artist_name").alias("artist_key"),
        normalize_join_key("track_name").alias("name_key"),
        "track_id",
    ).agg(count("*").alias("plays"))

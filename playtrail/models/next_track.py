"""Next-track prediction using a Markov chain that backs off to artist and global popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, struct

from playtrail.functions.times import start_of_day
from playtrail.operators.joins import join_dimension
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.sequences import extract_track_transitions
from playtrail.operators.timelines import Timelines
from playtrail.settings import SESSION_GAP_SECONDS, TRAINING_CUTOFF
from playtrail.sources.listens import read_timelines
from playtrail.storage.scratch import materialize

# Transition pseudo-counts for the artist's most played track and the most played track overall.
ARTIST_POPULARITY_WEIGHT = 0.5
GLOBAL_POPULARITY_WEIGHT = 0.01


def rank_next_tracks(
    listens: Timelines, count: int = 5, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the ``count`` most likely next tracks for every track in ``listens``.

    Candidates are ranked by transition count, plus a fractional pseudo-count for the top tracks of
    the same artist or overall. The pseudo-counts break ties and provide fallback predictions for
    rarely played tracks. ``score`` is the smoothed count divided by the track's plays plus one.
    """
    tracks = materialize(
        listens.union()
        .groupBy("track_id", "artist_id")
        .count()
        .groupBy("track_id")
        .agg(F.sum("count").alias("plays"), F.min("artist_id").alias("artist_id"))
    )
    transitions = (
        extract_track_transitions(listens, gap_seconds)
        .union()
        .dropna(subset="to_track_id")
    )
    observed_counts = transitions.select(
        col("from_track_id").alias("track_id"),
        col("to_track_id").alias("next_track_id"),
        col("moves").alias("evidence"),
    )
    tracks_with_artist = tracks.where(col("artist_id").isNotNull())
    smoothed_counts = (
        observed_counts.union(
            _get_popular_candidates(
                tracks_with_artist, count, ["artist_id"], ARTIST_POPULARITY_WEIGHT
            )
        )
        .union(_get_popular_candidates(tracks, count, [], GLOBAL_POPULARITY_WEIGHT))
        .groupBy("track_id", "next_track_id")
        .agg(F.sum("evidence").alias("evidence"))
    )
    order = [desc("evidence"), "next_track_id"]
    score = (col("evidence") / (col("plays") + 1)).alias("score")
    return (
        top_n_rows(smoothed_counts, order, count, ["track_id"], "guess_rank")
        .join(tracks, "track_id")
        .select("track_id", "guess_rank", "next_track_id", score)
    )


def predict_next_track(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the five most likely next tracks for each track played before the cutoff."""
    listens = read_timelines(spark, data_dir, "artist_id")
    return rank_next_tracks(listens.where(col("start_time") < start_of_day(cutoff)))


def _get_popular_candidates(
    tracks: DataFrame, count: int, group_keys: list[str], weight: float
) -> DataFrame:
    """Pair each track with its group's ``count`` most played tracks, weighted by inverse rank."""
    candidate = struct(
        col("track_id").alias("next_track_id"),
        (weight / col("place")).alias("evidence"),
    )
    top_tracks = (
        top_n_rows(tracks, [desc("plays"), "track_id"], count, group_keys, "place")
        .groupBy(*group_keys)
        .agg(collect_list(candidate).alias("hits"))
    )
    return join_dimension(tracks, top_tracks, group_keys).select(
        "track_id", inline("hits")
    )

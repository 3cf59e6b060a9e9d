"""Track embeddings learned from listening sequences by propagating random projections.

Each track is initialised with a pseudo-random vector, which is iteratively combined with those of
the tracks played next to it, as in Chen et al., "Fast and Accurate Network Embeddings via Very
Sparse Random Projection" (2019). Unlike Word2Vec, this never holds the vocabulary on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    monotonically_increasing_id,
    sqrt,
    transform,
    xxhash64,
)

from playtrail.functions.columns import evaluate_once
from playtrail.operators.graphs import symmetrize_edges
from playtrail.operators.joins import salted_lookup
from playtrail.operators.sequences import build_transition_graph
from playtrail.operators.timelines import Timelines
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_timelines
from playtrail.storage.scratch import materialize, materialize_and_release


def compute_track_embeddings(
    listens: Timelines,
    dimensions: int = 32,
    min_plays: int = 20,
    iterations: int = 3,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return ``plays`` and an L2-normalised ``embedding`` per track with at least ``min_plays``."""
    transitions = build_transition_graph(listens, gap_seconds)
    tracks = materialize(
        transitions.groupBy(col("source").alias("track_id"))
        .agg(F.sum("weight").alias("plays"))
        .where(col("plays") >= min_plays)
        .withColumn("id", monotonically_increasing_id())
    )
    edges = materialize(_compute_propagation_weights(transitions, tracks))

    dims = range(dimensions)
    initial_vector = array(*(xxhash64("track_id", lit(dim)) / 2.0**63 for dim in dims))
    weighted_sum = array(*(F.sum(col("pull") * col("embedding")[dim]) for dim in dims))
    l2_norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform("embedding", lambda x: x / col("length"))

    vectors = tracks.select("id", initial_vector.alias("embedding"))
    for _ in range(iterations):
        updated_vectors = (
            salted_lookup(
                edges, vectors.withColumnRenamed("id", "source"), ["source"], ["target"]
            )
            .groupBy(col("target").alias("id"))
            .agg(weighted_sum.alias("embedding"))
            .withColumn("length", evaluate_once(l2_norm))
            .select("id", unit_vector.alias("embedding"))
        )
        vectors = materialize_and_release(updated_vectors, vectors)
    return tracks.join(vectors, "id").drop("id")


def learn_track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 32-dimensional embeddings of tracks with at least 20 listens, for similarity search."""
    return compute_track_embeddings(read_timelines(spark, data_dir))


def _compute_propagation_weights(
    transitions: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Weight each ``source``-``target`` edge by its transition count, normalised by play counts.

    Every track also gets a self-loop, so an isolated track still has an embedding.
    """
    normalised_weight = col("weight") / sqrt("source_plays") / sqrt("target_plays")
    directed_edges = (
        transitions.where(col("source") != col("target"))
        .join(tracks.toDF("source", "source_plays", "source_id"), "source")
        .join(tracks.toDF("target", "target_plays", "target_id"), "target")
        .select("source_id", "target_id", normalised_weight)
        .toDF("source", "target", "pull")
    )
    return symmetrize_edges(directed_edges).union(tracks.select("id", "id", lit(1.0)))

"""Community detection on the graph of artist-to-artist transitions within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    when,
    xxhash64,
)

from playtrail.functions.aggregates import max_by_weight
from playtrail.operators.communities import (
    TOLERANCE,
    compute_node_degrees,
    find_communities,
)
from playtrail.operators.joins import join_dimension
from playtrail.operators.sequences import build_listen_sequence
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_KEY
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_timelines
from playtrail.storage.scratch import materialize


def artist_node_id() -> Column:
    """Hash the artist id to a numeric ``node`` to reduce the size of the many graph shuffles."""
    return when(col("artist_id").isNotNull(), xxhash64("artist_id")).alias("node")


def build_artist_edges(
    listens: Timelines, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build undirected artist edges, weighted by the distinct users who made that transition.

    Counting users instead of transitions stops one looping playlist from creating a community.
    """
    node = col("node")
    next_node = col("next.node")
    return (
        build_listen_sequence(
            listens.select(*LISTEN_KEY, artist_node_id()), gap_seconds, ["node"]
        )
        .union()
        .where(node != next_node)
        .groupBy(
            least(node, next_node).alias("source"),
            greatest(node, next_node).alias("target"),
        )
        .agg(count_distinct("user_id").alias("weight"))
    )


def artist_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: float = 1.0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each artist's most frequent name, play count and community.

    ``community_id`` is the id of the community's most played artist and ``community_size`` is its
    number of artists. ``inside_share`` is the fraction of an artist's edge weight that is within
    the community. An artist with no edges forms a singleton community with a null share.
    """
    listens = read_timelines(spark, data_dir, "artist_id", "artist_name")
    edges = materialize(build_artist_edges(listens))
    memberships = compute_node_degrees(
        edges, materialize(find_communities(edges, resolution, tolerance))
    )
    artists = materialize(
        listens.union()
        .where(col("artist_id").isNotNull())
        .groupBy("artist_id", "artist_name")
        .count()
        .groupBy("artist_id")
        .agg(
            max_by_weight("artist_name", "count").alias("artist_name"),
            F.sum("count").alias("plays"),
        )
        .select("*", artist_node_id())
        .join(memberships, "node", "left")
        .withColumn("community", coalesce("community", "node"))
    )
    communities = artists.groupBy("community").agg(
        max_by_weight("artist_id", "plays").alias("community_id"),
        count("*").alias("community_size"),
    )
    return join_dimension(artists, communities, ["community"]).select(
        "artist_id",
        "artist_name",
        "plays",
        "community_id",
        "community_size",
        (col("inside") / col("weight")).alias("inside_share"),
    )

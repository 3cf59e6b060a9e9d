"""Iterative graph algorithms as joins and aggregations over ``source``/``target`` edge lists.

A node's neighbours are never collected into one row, so high-degree nodes are safe. Progress is
checkpointed to shared storage, so losing an executor recomputes at most a few iterations' tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from playtrail.operators.joins import join_dimension, salted_lookup
from playtrail.operators.partitions import get_shuffle_partitions
from playtrail.storage.scratch import materialize, materialize_and_release

_DANGLING_POOL_ID = -1
# Iterations between checkpoints form one query plan and reuse one shuffle of the edges.
_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(forward, backward)), *edges.drop("source", "target").columns
    )


def connected_components(graph: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node, ``root``. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in a chain's length.
    Edges of a high-degree node, such as the root of a huge component, are split across tasks.
    """
    edges = materialize(
        graph.where(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_and_release(_small_star(_large_star(edges)), edges)
    return edges.toDF("node", "root")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute each node's PageRank ``score`` in a fixed number of iterations from uniform scores.

    A node distributes its score over its outgoing edges by ``weight``, or uniformly over all nodes
    if it is dangling. Uniformly distributed mass accumulates in a virtual pool node and is only
    redistributed at the end, so an iteration is one join and one aggregation, with no global sum.
    """
    indexed_nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    node_count = indexed_nodes.count()
    if node_count == 0:
        return indexed_nodes.select("node", lit(0.0).alias("score"))

    transition_matrix = _build_transition_matrix(
        indexed_nodes, node_count, edges, damping
    )
    scores = nodes.sparkSession.range(
        _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1
    ).withColumn("score", lit(1.0))
    num_partitions = get_shuffle_partitions(nodes)
    checkpoint = scores
    is_pool = col("id") == _DANGLING_POOL_ID
    from_ids = when(
        is_pool, sequence(lit(_DANGLING_POOL_ID), lit(-num_partitions))
    ).otherwise(array("id"))
    for iteration in range(1, iterations + 1):
        source_scores = scores.select(explode(from_ids).alias("from_id"), "score")
        scores = (
            join_dimension(transition_matrix, source_scores, ["from_id"])
            .groupBy("id")
            .agg(F.sum(col("score") * col("share")).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = checkpoint = materialize_and_release(scores, checkpoint)

    pool_score = scores.where(col("id") == _DANGLING_POOL_ID).select("score").scalar()
    score = coalesce("score", lit(0.0)) + pool_score / node_count
    return indexed_nodes.join(scores, "id", "left").select("node", score.alias("score"))


def _build_transition_matrix(
    indexed_nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from node ``from_id`` to node ``id``."""
    out_degrees = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    sources = materialize(
        indexed_nodes.toDF("source", "from_id").join(out_degrees, "source", "left")
    )
    edge_transitions = (
        edges.join(sources, "source")
        .join(indexed_nodes.toDF("target", "id"), "target")
        .select(
            "from_id", "id", (damping * col("weight") / col("outflow")).alias("share")
        )
    )
    teleport_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    node_transitions = materialize(
        edge_transitions.union(
            sources.select("from_id", lit(_DANGLING_POOL_ID), teleport_prob)
        )
    )
    # The pool's score belongs equally to all nodes, so its transitions are the mean of theirs.
    pool_transitions = materialize(
        node_transitions.groupBy("id").agg((F.sum("share") / node_count).alias("share"))
    )
    # The pool has a row for every node, so salt it with one negative id per partition to avoid skew.
    salted_pool_id = _DANGLING_POOL_ID - pmod(
        xxhash64("id"), get_shuffle_partitions(pool_transitions)
    )
    return node_transitions.union(
        pool_transitions.select(salted_pool_id, "id", "share")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_lookup(edges, min_neighbours, ["low"], ["high"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_lookup(edges, min_neighbours, ["high"], ["low"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the higher endpoint of every edge has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return nodes.where((col("is_high") == 1) & (col("edges") > 1)).isEmpty()

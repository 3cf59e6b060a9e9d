"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Communities are then
aggregated into the nodes of a smaller graph and the process repeats.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, when, xxhash64

from playtrail.functions.aggregates import sum_if
from playtrail.operators.graphs import symmetrize_edges
from playtrail.operators.joins import broadcast_or_salted_join, join_dimension
from playtrail.storage.scratch import materialize, release, materialize_and_release

TOLERANCE = 1e-3


class _ModularityState(NamedTuple):
    """Each node's ``best`` community, the current modularity, and the estimated gain of all moves.

    Both values are in units of edge weight, and the modularity is offset by a constant.
    """

    choices: DataFrame
    modularity: float
    promised: float


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Assign a ``community`` to each numeric ``node``, given undirected edges with a ``weight``.

    A higher ``resolution`` gives more and smaller communities. There is no iteration limit; the
    search stops when the estimated modularity gain of all moves is at most ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    graph = materialize(symmetrize_edges(edges))
    total_weight = graph.agg(F.sum("weight")).first()[0]
    memberships = graph.select(
        col("source").alias("node"), col("source").alias("community")
    )
    memberships = memberships.distinct()
    if not total_weight:
        return memberships

    for level in count():
        placement = _move_nodes(
            graph, resolution / total_weight, tolerance * total_weight, level
        )
        if placement.where(col("node") != col("community")).isEmpty():
            break
        memberships = materialize_and_release(
            _relabel(memberships, "community", placement), memberships
        )
        community_edges = _relabel(
            _relabel(graph, "source", placement), "target", placement
        )
        coarse_graph = community_edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        graph = materialize_and_release(coarse_graph, graph, placement)
    return memberships.select("node", "community")


def compute_node_degrees(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each node's community, degree (``weight``) and intra-community degree (``inside``)."""
    labelled_edges = _relabel(symmetrize_edges(edges), "target", memberships)
    return (
        labelled_edges.withColumnRenamed("source", "node")
        .join(memberships, "node")
        .groupBy("node", "community")
        .agg(
            F.sum("weight").alias("weight"),
            sum_if(col("target") == col("community"), "weight").alias("inside"),
        )
    )


def _move_nodes(
    graph: DataFrame, penalty: float, least_gain: float, seed: int
) -> DataFrame:
    """Start from singleton communities and move nodes in parallel until modularity converges.

    A sweep is accepted only if it increases modularity. If its moves conflict, the fraction of
    nodes sampled for the next sweep is halved.
    """
    singletons = materialize(
        graph.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", col("node"))
    )
    state, sample_modulus, sweep = _assess(graph, singletons, penalty), 1, 0
    release(singletons)
    while state.promised > least_gain:
        # Neighbours moving simultaneously could swap communities. To prevent this, order the
        # communities by hash and allow moves in only one direction, alternating between sweeps.
        current_hash, best_hash = (
            xxhash64(lit([seed, sweep // 2]), c) for c in ("community", "best")
        )
        is_sampled = pmod(xxhash64(lit([seed, sweep]), "node"), sample_modulus) == 0
        can_move = is_sampled & (
            current_hash < best_hash if sweep % 2 else current_hash > best_hash
        )
        new_community = when(can_move, col("best")).otherwise(col("community"))
        sweep += 1
        if state.choices.where(can_move).isEmpty():
            sample_modulus = max(sample_modulus // 2, 1)
            continue
        candidate = _assess(
            graph, state.choices.withColumn("community", new_community), penalty
        )
        is_better = candidate.modularity > state.modularity
        state, discarded = (candidate, state) if is_better else (state, candidate)
        sample_modulus = (
            max(sample_modulus // 2, 1) if is_better else 2 * sample_modulus
        )
        release(discarded.choices)
    return state.choices


def _assess(graph: DataFrame, placement: DataFrame, penalty: float) -> _ModularityState:
    """Find the ``best`` community for each node, preferring its current community on ties.

    Simultaneous moves can group nodes that do not belong together, so a node may also move to a
    new singleton community.
    """
    placement = placement.select("node", "degree", "community")
    labelled_edges = _relabel(
        graph.where(col("source") != col("target")), "target", placement
    )
    candidates = (
        labelled_edges.select(
            col("source").alias("node"), col("target").alias("option"), "weight"
        )
        .union(placement.select("node", "community", lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = placement.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = col("option") == col("community")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - penalty * col("degree") * volume_without_node
    best_move = F.max(struct(gain.alias("gain"), is_current, "option"))
    best_community = when(
        best_move["gain"] < 0, xxhash64("node", "community")
    ).otherwise(best_move["option"])
    choices = materialize(
        broadcast_or_salted_join(
            join_dimension(candidates, volumes, ["option"]),
            placement,
            ["node"],
            ["option"],
        )
        .groupBy("node", "degree", "community")
        .agg(
            best_community.alias("best"),
            F.sum(when(is_current, gain)).alias("own_gain"),
            greatest(best_move["gain"], lit(0)).alias("best_gain"),
        )
    )
    # Double the gain because a move affects both endpoints of each edge.
    estimated_gain = 2 * F.sum(col("best_gain") - col("own_gain"))
    return _ModularityState(
        choices, *choices.agg(F.sum("own_gain"), estimated_gain).first()
    )


def _relabel(rows: DataFrame, column: str, placement: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    labels = placement.select(
        col("node").alias(column), col("community").alias("label")
    )
    labelled = broadcast_or_salted_join(rows, labels, [column], rows.columns)
    return labelled.withColumn(column, col("label")).drop("label")

"""Within-session analyses: track roles, transitions, centrality and co-occurrence.

Listens within a session are ordered by timestamp, then by track id.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
)

from playtrail.functions.times import seconds_between
from playtrail.operators.graphs import pagerank
from playtrail.operators.joins import join_dimension
from playtrail.operators.pairs import find_frequent_pairs
from playtrail.operators.partitions import get_shuffle_partitions
from playtrail.operators.sequences import (
    build_listen_sequence,
    build_transition_graph,
    extract_track_transitions,
)
from playtrail.operators.sessions import SESSION_KEY, with_session_no
from playtrail.operators.spans import session_id
from playtrail.operators.timelines import Timelines
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_timelines
from playtrail.storage.scratch import materialize


def track_session_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    skip_seconds: int = 30,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count how often each track opens or closes a session, is skipped or is replayed immediately.

    A listen is skipped when a different track follows it in less than ``skip_seconds``.
    """
    is_replayed = col("next.track_id") == col("track_id")
    is_short_play = seconds_between("start_time", "next.start_time") < skip_seconds
    session_metrics = {
        "plays": F.sum("copies"),
        "sessions": lit(1),
        "opens": count_if("opens_session"),
        "closes": count_if(col("next").isNull()),
        "skips": count_if(~is_replayed & is_short_play),
        "replays": F.sum(col("copies") - 1) + count_if(is_replayed),
    }
    agg_exprs = [expr.alias(name) for name, expr in session_metrics.items()]
    listens = with_session_no(
        read_timelines(spark, data_dir), gap_seconds, ties=["track_id"]
    )
    return (
        build_listen_sequence(listens, gap_seconds)
        .transform(lambda df: df.groupBy(*SESSION_KEY, "track_id").agg(*agg_exprs))
        .union()
        .groupBy("track_id")
        .agg(*(F.sum(name).alias(name) for name in session_metrics))
    )


def track_transitions(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the count, distinct users and probability of each within-session track transition."""
    pair_columns = ["from_track_id", "to_track_id"]
    transition_counts = materialize(
        extract_track_transitions(read_timelines(spark, data_dir), gap_seconds)
        .where(col("to_track_id").isNotNull())
        .transform(
            lambda df: df.groupBy("user_id", *pair_columns).agg(
                F.sum("moves").alias("moves")
            )
        )
        .union()
        .groupBy(*pair_columns)
        .agg(F.sum("moves").alias("transitions"), count("*").alias("distinct_users"))
    )
    outgoing_totals = transition_counts.groupBy("from_track_id").agg(
        F.sum("transitions").alias("departures")
    )
    probability = (col("transitions") / col("departures")).alias("probability")
    return join_dimension(transition_counts, outgoing_totals, ["from_track_id"]).select(
        *transition_counts.columns, probability
    )


def track_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    iterations: int = 20,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute PageRank on the track transition graph, excluding self-loops. Scores sum to 1."""
    edges = build_transition_graph(read_timelines(spark, data_dir), gap_seconds)
    nodes = edges.select(col("source").alias("node")).distinct()
    scores = pagerank(
        nodes, edges.where(col("source") != col("target")), damping, iterations
    )
    return scores.withColumnRenamed("node", "track_id")


def tracks_heard_together(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 5,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Find track pairs that co-occur in at least ``min_sessions`` sessions of any length.

    ``lift`` is the observed co-occurrence count divided by the count expected under independence.
    """
    basket_items, session_count = _build_session_baskets(
        read_timelines(spark, data_dir), "track_id", gap_seconds
    )
    pairs = find_frequent_pairs(basket_items, min_sessions).toDF(
        "track_a", "track_b", "sessions_together", "sessions_a", "sessions_b"
    )
    expected_sessions = col("sessions_a") / session_count * col("sessions_b")
    return pairs.withColumn("lift", col("sessions_together") / expected_sessions)


def frequent_artist_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sessions: int = 15,
    one_session_in: int = 500,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Mine frequent artist itemsets of any size from sessions using FP-growth.

    An itemset must occur in at least ``min_sessions`` sessions and at least ``1 / one_session_in``
    of all sessions. This minimum support also limits which artists can appear in any itemset, so
    infrequent artists are pruned before the baskets are built.
    """
    listens = read_timelines(spark, data_dir, "artist_id")
    basket_items, session_count = _build_session_baskets(
        listens, "artist_id", gap_seconds
    )
    min_count = max(min_sessions, math.ceil(session_count / one_session_in))

    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    baskets = materialize(
        join_dimension(
            basket_items, frequent_items.select("item"), ["item"], "left_semi"
        )
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count == 0:
        itemsets = baskets.withColumn("freq", lit(0).cast("long"))
    else:
        # FP-growth uses ceil(minSupport * basket_count); subtracting 0.5 keeps that at `min_count`.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count,
            numPartitions=get_shuffle_partitions(baskets),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        array_join(sort_array("items"), ",").alias("artist_ids"),
        size("items").alias("set_size"),
        col("freq").alias("sessions"),
        try_divide("freq", lit(session_count)).alias("support"),
    )


def _build_session_baskets(
    listens: Timelines, item_column: str, gap_seconds: int
) -> tuple[DataFrame, int]:
    """Return each session's (``basket``) distinct non-null ``item`` rows and the session count."""
    session_items = materialize(
        with_session_no(listens, gap_seconds)
        .transform(lambda df: df.select(*SESSION_KEY, item_column).distinct())
        .union()
    )
    sessions_per_user = session_items.groupBy("user_id").agg(
        F.max("session_no").alias("sessions")
    )
    session_count = sessions_per_user.agg(F.sum("sessions")).first()[0] or 0
    basket_items = session_items.select(
        session_id().alias("basket"), col(item_column).alias("item")
    )
    return basket_items.where(col("item").isNotNull()), session_count

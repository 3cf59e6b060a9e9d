"""Listener segmentation using k-means on session count, plays per session and track diversity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct

from playtrail.plans.audience import compute_listening_habits
from playtrail.sources.listens import read_complete_listens
from playtrail.storage.scratch import materialize

_USER_ACTIVITY_COLUMNS = ("user_id", "sessions", "plays", "distinct_tracks")


def segment_listeners(
    user_activity: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each user a ``segment`` based on ``sessions``, ``plays`` and ``distinct_tracks``.

    The lowest-cost run is kept, since a single initialisation can waste a cluster on one outlier.
    """
    user_activity = materialize(user_activity.select(*_USER_ACTIVITY_COLUMNS))
    if user_activity.isEmpty():
        return user_activity.withColumn("segment", lit(0))

    features = [
        log("sessions"),
        log(col("plays") / col("sessions")),
        col("distinct_tracks") / col("plays"),
    ]
    stat_exprs = [
        struct(avg(c).alias("mean"), stddev_pop(c).alias("deviation")) for c in features
    ]
    feature_stats = user_activity.agg(*stat_exprs).first()
    standardised = [
        (feature - stats.mean) / stats.deviation if stats.deviation else lit(0.0)
        for feature, stats in zip(features, feature_stats, strict=True)
    ]
    training_data = user_activity.withColumn(
        "features", array_to_vector(array(*standardised))
    )

    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments, maxIter=100, tol=0.01, solver="row", predictionCol="segment"
    )
    models = [kmeans.setSeed(seed).fit(training_data) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session, play and distinct track counts, and one of five segments."""
    return segment_listeners(
        compute_listening_habits(read_complete_listens(spark, data_dir))
    )

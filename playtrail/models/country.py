"""Listener country prediction from listening hours and artists, using multinomial naive Bayes.

The model is a table with one row per observed (feature, country) pair. It is applied with a join,
so it can scale with the catalog. Per-country counts are smoothed toward global feature frequencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    pmod,
    right,
    when,
)

from playtrail.functions.aggregates import max_by_weight, sum_if
from playtrail.functions.times import SECONDS_PER_HOUR, time_bucket
from playtrail.operators.joins import (
    broadcast_or_salted_join,
    join_dimension,
    with_country,
)
from playtrail.operators.spans import find_sessions
from playtrail.sources.listens import read_complete_listens
from playtrail.sources.profiles import read_user_countries
from playtrail.storage.scratch import materialize

# Features of the same kind are strongly correlated, so each counts as less than one observation.
FEATURE_WEIGHTS = {"hour": 0.7, "artist": 0.2}
# Pseudocounts added to each country per feature kind, distributed by global feature frequency.
SMOOTHING = {"hour": 100.0, "artist": 2000.0}

# Users whose id ends in one of these suffixes are held out of training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "5")

_FEATURE_KEY = ["kind", "clue"]


def build_listening_features(listens: DataFrame) -> DataFrame:
    """Build per-user features: session counts by UTC start hour, and distinct artists played."""
    hour_of_day = pmod(time_bucket("session_start", SECONDS_PER_HOUR), 24).cast(
        "string"
    )
    hour_features = (
        find_sessions(listens).groupBy("user_id", lit("hour"), hour_of_day).count()
    )
    artist_features = (
        listens.where(col("artist_id").isNotNull())
        .select("user_id", lit("artist"), "artist_id", lit(1))
        .distinct()
    )
    return hour_features.union(artist_features).toDF("user_id", *_FEATURE_KEY, "times")


def predict_countries(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``predicted_country`` for each user in ``features`` who is not in ``labels``.

    Users who share no features with any labelled user fall back to the most common country.
    """
    model, country_totals = _fit(features.join(labels, "user_id"), labels)
    unlabelled_features = features.join(labels, "user_id", "left_anti").withColumn(
        "amount", col("times") * _lookup_by_kind(FEATURE_WEIGHTS)
    )
    user_totals = unlabelled_features.groupBy("user_id").agg(*_sum_by_kind("amount"))
    # Normalize the likelihood: a larger country total gives each feature a smaller probability.
    log_normalizer = sum(
        col(f"{kind}_amount") * log1p(col(f"{kind}_seen") / smoothing)
        for kind, smoothing in SMOOTHING.items()
    )
    predictions = (
        broadcast_or_salted_join(unlabelled_features, model, _FEATURE_KEY, ["user_id"])
        .groupBy("user_id", "country")
        .agg(F.sum(col("amount") * col("evidence")).alias("evidence"))
        .join(country_totals, "country")
        .join(user_totals, "user_id")
        .withColumn("score", log("users") + col("evidence") - log_normalizer)
        .groupBy("user_id")
        .agg(max_by_weight("country", "score").alias("country"))
    )
    most_common_country = country_totals.agg(max_by_weight("country", "users")).scalar()
    return user_totals.join(predictions, "user_id", "left").select(
        "user_id", coalesce("country", most_common_country).alias("predicted_country")
    )


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for listeners who are missing one or are in the holdout set."""
    features = materialize(
        build_listening_features(read_complete_listens(spark, data_dir, "artist_id"))
    )
    has_country = col("country").isNotNull()
    is_holdout = has_country & right("user_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    listeners = features.select("user_id").distinct()
    users = materialize(
        with_country(listeners, read_user_countries(spark, data_dir)).withColumn(
            "is_holdout", is_holdout
        )
    )
    labels = users.where(has_country & ~col("is_holdout")).select("user_id", "country")
    return users.join(predict_countries(features, labels), "user_id").select(
        "user_id", "is_holdout", "predicted_country"
    )


def _fit(examples: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``evidence`` per (feature, country), and user and feature totals per country."""
    # Log-scale the counts so that one very active account cannot dominate its country.
    counts = materialize(
        examples.groupBy(*_FEATURE_KEY, "country").agg(
            F.sum(1 + log("times")).alias("seen")
        )
    )
    feature_totals = counts.groupBy(*_FEATURE_KEY).agg(F.sum("seen").alias("clue_seen"))
    # Safe to broadcast: one row for each of the two feature kinds.
    kind_totals = broadcast(
        counts.groupBy("kind").agg(F.sum("seen").alias("kind_seen"))
    )
    pseudocount = _lookup_by_kind(SMOOTHING) * col("clue_seen") / col("kind_seen")
    model = join_dimension(
        join_dimension(counts, feature_totals, _FEATURE_KEY), kind_totals, ["kind"]
    ).select(
        *_FEATURE_KEY, "country", log1p(col("seen") / pseudocount).alias("evidence")
    )
    user_counts = labels.groupBy("country").agg(count("*").alias("users"))
    country_totals = user_counts.join(
        counts.groupBy("country").agg(*_sum_by_kind("seen")), "country"
    )
    return materialize(model), materialize(country_totals)


def _lookup_by_kind(values: dict[str, float]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _sum_by_kind(column: str) -> list[Column]:
    return [
        sum_if(col("kind") == kind, column).alias(f"{kind}_{column}")
        for kind in SMOOTHING
    ]

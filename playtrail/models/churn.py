"""Listener churn prediction using logistic regression trained on the preceding horizon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, datediff, lit, log1p

from playtrail.functions.times import utc_date
from playtrail.settings import TRAINING_CUTOFF
from playtrail.sources.listens import read_complete_listens
from playtrail.storage.scratch import materialize


def compute_churn_probabilities(
    listens: DataFrame, cutoff: date, lookback_days: int = 56, horizon_days: int = 28
) -> DataFrame:
    """Estimate each user's probability of having no listens during the prediction horizon.

    Only users active in the lookback window before ``cutoff`` are scored.
    """
    label_start = cutoff - timedelta(days=horizon_days)
    user_days = materialize(
        listens.select("user_id", utc_date("start_time").alias("day"))
        .where(datediff(lit(cutoff), "day").between(1, horizon_days + lookback_days))
        .distinct()
    )
    current_features = _build_user_features(user_days, cutoff, lookback_days)

    retained_users = (
        user_days.where(col("day") >= label_start).select("user_id").distinct()
    )
    examples = materialize(
        _build_user_features(user_days, label_start, lookback_days)
        .join(retained_users.withColumn("label", lit(0.0)), "user_id", "left")
        .fillna({"label": 1.0})
    )
    num_users, num_churned = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_churned < num_users:
        scored = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(examples)
            .transform(current_features)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = current_features
        probability = lit((num_churned + 1) / (num_users + 2))
    return scored.select(
        "user_id", "active_days", probability.alias("churn_probability")
    )


def predict_listener_churn(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict four-week churn probability for users active in the eight weeks before ``cutoff``."""
    return compute_churn_probabilities(read_complete_listens(spark, data_dir), cutoff)


def _build_user_features(
    user_days: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Compute each user's recency, tenure and frequency in the lookback window before ``as_of``."""
    days_ago = datediff(lit(as_of), "day")
    aggregates = [
        F.min(days_ago),
        F.max(days_ago),
        *(count_if(days_ago <= lookback_days // divisor) for divisor in (1, 2, 4)),
    ]
    features = array_to_vector(array(*(log1p(aggregate) for aggregate in aggregates)))
    return (
        user_days.where(days_ago.between(1, lookback_days))
        .groupBy("user_id")
        .agg(count("*").alias("active_days"), features.alias("features"))
    )

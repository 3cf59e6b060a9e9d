"""Toxicity detection using a convolutional classifier with per-language thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from playtrail.llm import convnet
from playtrail.llm.frames import wrap_rows, row_key, text_or_empty, unwrap_rows
from playtrail.llm.repeats import origin
from playtrail.llm.sampling import SampleLimits, sample_training_data
from playtrail.llm.workers import prepare_workers
from playtrail.operators.joins import broadcast_or_salted_join
from playtrail.storage.scratch import materialize, materialize_and_release

DEFAULT_THRESHOLD = 0.5
TRAINING_STEPS = 600

_THRESHOLD_STEPS = 100
# Penalty, in errors, per unit of threshold shift. Stops a few examples from moving it far.
_THRESHOLD_SHIFT_PENALTY = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size network and the ``threshold`` for each labelled ``lang``."""

    network: Broadcast[convnet.ConvNet]
    thresholds: DataFrame


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    false_positive_cost: float = 2.0,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as ``toxic`` (1) or not (0) by ``doc_id``.

    The network is trained on text only, using a sample bounded by ``sample_limits``. Thresholds are
    then calibrated on all labelled documents, weighting a false positive as ``false_positive_cost``
    false negatives. Null labels and ids are ignored, and a document is toxic if any of its labels
    is. With no toxic examples, including on empty input, the model rejects nothing.
    """
    prepare_workers(docs.sparkSession)
    is_toxic = F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    doc_labels = labels.groupBy("doc_id").agg(is_toxic).dropna()
    texts = docs.select("doc_id", _language_column(), text_or_empty().alias("text"))
    examples = materialize(
        broadcast_or_salted_join(texts, doc_labels, ["doc_id"], [origin()])
    )

    sample = sample_training_data(examples, sample_limits, seed)
    trained = convnet.train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )
    network = docs.sparkSession.sparkContext.broadcast(trained)
    scored = examples.select(
        "lang", "label", _predict_toxicity(network, col("text")).alias("score")
    )
    return ToxicityModel(
        network,
        materialize_and_release(
            calibrate_thresholds(scored, false_positive_cost), examples
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, the language's ``threshold`` and a ``rejected`` flag.

    The score depends only on the full text; null text is scored as an empty string. Rows scoring
    at or above the threshold are rejected. A null ``lang`` is treated as its own language, and
    languages with no training labels use the default threshold.
    """
    prepare_workers(docs.sparkSession)
    wrapped = wrap_rows(
        docs, row_key(), _language_column(), text_or_empty().alias("text")
    )
    scored = (
        broadcast_or_salted_join(
            wrapped, model.thresholds, ["lang"], ["row_key"], "left"
        )
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("score", _predict_toxicity(model.network, col("text")))
        .withColumn("rejected", col("score") >= col("threshold"))
    )
    return unwrap_rows(scored, "score", "threshold", "rejected")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` rejects, preserving the input schema."""
    scored = score_toxicity(
        wrap_rows(docs, col("doc_id"), col("lang"), col("text")), model
    )
    return unwrap_rows(scored.where(~col("rejected")))


def calibrate_thresholds(scored: DataFrame, false_positive_cost: float) -> DataFrame:
    """Find the lowest-cost ``threshold`` per ``lang`` from rows with a ``label`` and ``score``."""
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", "label", score_bin).count()
    candidates = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_rejected = col("step") >= col("cut")
    is_toxic = col("label") == 1
    error = (
        when(is_rejected == is_toxic, 0.0)
        .when(is_rejected, false_positive_cost)
        .otherwise(1.0)
    )
    threshold = col("cut") / _THRESHOLD_STEPS
    cost = F.sum(error * col("count")) + _THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        histogram.withColumn("cut", candidates)
        .groupBy("lang", "cut")
        .agg(cost.alias("cost"))
        .groupBy("lang")
        .agg(min_by(threshold, struct("cost", "cut")).alias("threshold"))
    )


def _language_column() -> Column:
    return col("lang").cast("string").alias("lang")


def _predict_toxicity(network: Broadcast[convnet.ConvNet], text: Column) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.scores(texts))

    return arrow_udf(score, "double")(text)

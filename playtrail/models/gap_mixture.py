"""Two-component log-normal mixture of gaps between listens, for validating the session timeout."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, inline, lit, log, struct

from playtrail.functions.columns import evaluate_once
from playtrail.functions.times import SECONDS_PER_DAY, seconds_between
from playtrail.operators.sequences import with_neighbours
from playtrail.operators.timelines import Timelines
from playtrail.sources.listens import read_timelines
from playtrail.storage.scratch import materialize

MIN_VARIANCE = 0.0001


class GaussianComponent(NamedTuple):
    """A normal distribution over log gaps, with its mixture weight."""

    name: str
    weight: float
    mean: float
    variance: float

    def coefficients(self) -> list[float]:
        """Return the mean, variance and peak weighted log density (up to a shared constant)."""
        log_weight = math.log(self.weight) if self.weight > 0 else -math.inf
        return [self.mean, self.variance, log_weight - math.log(self.variance) / 2]

    def refitted(
        self,
        gap_count: int,
        weight_sum: float,
        deviation_sum: float,
        squared_sum: float,
    ) -> GaussianComponent:
        """Return the component re-estimated from responsibility-weighted moments (the M-step)."""
        if weight_sum == 0:
            return self._replace(weight=0.0)
        mean_shift = deviation_sum / weight_sum
        variance = max(squared_sum / weight_sum - mean_shift**2, MIN_VARIANCE)
        return GaussianComponent(
            self.name, weight_sum / gap_count, self.mean + mean_shift, variance
        )


# Initial estimates: a gap is about one track long within a session, and a day between sessions.
INITIAL_COMPONENTS = (
    GaussianComponent("within", 0.5, math.log(240), 1.0),
    GaussianComponent("between", 0.5, math.log(SECONDS_PER_DAY), 1.0),
)


def compute_gap_histogram(listens: Timelines) -> DataFrame:
    """Count the positive gaps between each user's consecutive listens, grouped by duration."""
    listen_times = listens.select("user_id", "start_time").with_copies()
    return (
        with_neighbours(listen_times, ["start_time"])
        .union()
        .groupBy(seconds_between("previous.start_time", "start_time").alias("seconds"))
        .agg(count("*").alias("pauses"))
        .where(col("seconds") > 0)
    )


def fit_gap_mixture(listens: Timelines, iterations: int = 20) -> DataFrame:
    """Fit the two components by expectation maximisation. Return no rows if there are no gaps.

    The listens are read once; each iteration is one aggregation over the gap histogram.
    """
    histogram = materialize(compute_gap_histogram(listens))
    totals = histogram.agg(F.sum("pauses").alias("gap_count"))
    gap_count = totals.first().gap_count
    components, moment_exprs = INITIAL_COMPONENTS, [
        _weighted_moments(0, 1),
        _weighted_moments(1, 0),
    ]
    for _ in range(iterations if gap_count else 0):
        # Pass the coefficients as data so that all iterations reuse the same generated code.
        model = evaluate_once(
            lit([component.coefficients() for component in components])
        )
        moments = histogram.withColumn("model", model).agg(*moment_exprs).first()
        components = [
            component.refitted(gap_count, *component_moments)
            for component, component_moments in zip(components, moments, strict=True)
        ]

    component_structs = [
        struct(
            lit(component.name).alias("component"),
            lit(component.weight).alias("weight"),
            lit(component.mean).alias("log_mean"),
            lit(math.sqrt(component.variance)).alias("log_stddev"),
        )
        for component in components
    ]
    return totals.dropna().select(inline(array(*component_structs)), "gap_count")


def fit_session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weight, log mean and log stddev of gaps ``within`` and ``between`` sessions."""
    return fit_gap_mixture(read_timelines(spark, data_dir))


def _weighted_moments(component_index: int, other_index: int) -> Column:
    """Sum the deviations of log gaps from a component's mean, raised to the powers 0, 1 and 2.

    Each gap is weighted by the component's responsibility under the ``model`` column (the E-step).
    """

    def deviation_and_log_density(index: int) -> tuple[Column, Column]:
        mean, variance, peak = (col("model")[index][position] for position in range(3))
        deviation = log("seconds") - mean
        return deviation, peak - deviation * deviation / (2 * variance)

    deviation, log_density = deviation_and_log_density(component_index)
    _, other_log_density = deviation_and_log_density(other_index)
    weight = col("pauses") / (1 + exp(other_log_density - log_density))
    return array(
        F.sum(weight), F.sum(weight * deviation), F.sum(weight * deviation * deviation)
    )

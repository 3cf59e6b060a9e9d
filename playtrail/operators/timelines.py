"""Skew handling for per-user operations when a few accounts hold much of the data.

The cheapest way to process a user's events is to sort them in one window: a single shuffle, which
every later per-user or per-session step reuses. However, a window sends all of a user's rows to one
task. Rows are therefore counted by user first, and *hot* users, who have too many rows for one
task, are split off. Operators can then apply a different but equivalent plan to each subset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from playtrail.functions.columns import is_one_of
from playtrail.operators.copies import count_copies
from playtrail.operators.partitions import get_task_parallelism

# A user is hot if their row count exceeds total rows / task parallelism, clamped to these bounds.
# The Spark setting overrides this rule with a fixed row threshold.
MIN_HOT_ROWS = 50_000
MAX_REGULAR_USER_ROWS = 1_000_000
HOT_ROWS_SETTING = "spark.playtrail.hotUserRows"

# Minimum assumed parallelism, since an autoscaling cluster may not have scaled up yet.
_MIN_TASKS = 8

# Maximum number of hot users to list in a filter. Above this, all users are treated as hot.
MAX_HOT_USERS = 10_000

Plan = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timelines:
    """User events split into ``ordinary`` users and, if there are any, ``hot`` (skewed) users."""

    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def split(
        cls, rows: DataFrame, user: str = "user_id", counted: DataFrame | None = None
    ) -> Timelines:
        """Split off the hot users' rows, at the cost of one scan of the ``user`` column.

        If ``rows`` is expensive to compute, pass its upstream DataFrame as ``counted`` to detect
        hot users from that instead.
        """
        hot_users = _find_hot_users(rows if counted is None else counted, user)
        if not hot_users:
            return cls(rows)
        is_hot = (
            is_one_of(user, hot_users) if len(hot_users) <= MAX_HOT_USERS else lit(True)
        )
        return cls(rows.where(~is_hot), rows.where(is_hot))

    def transform(self, plan: Plan, hot_plan: Plan | None = None) -> Timelines:
        """Apply a per-user ``plan`` to both subsets, using ``hot_plan`` for hot users if given.

        Aggregating here rather than after :meth:`union` lets Spark reuse the shuffle by user.
        """
        hot_df = None if self.hot is None else (hot_plan or plan)(self.hot)
        return Timelines(plan(self.ordinary), hot_df)

    def select(self, *columns: Column | str) -> Timelines:
        return self.transform(lambda df: df.select(*columns))

    def where(self, condition: Column) -> Timelines:
        return self.transform(lambda df: df.where(condition))

    def with_copies(self) -> Timelines:
        """Add a ``copies`` weight column. Duplicate rows are collapsed only for hot users."""
        unit_weight = lit(1).cast("long")
        return self.transform(
            lambda df: df.withColumn("copies", unit_weight), count_copies
        )

    def union(self) -> DataFrame:
        """Return the ordinary and hot rows as a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def _find_hot_users(rows: DataFrame, user: str) -> list[object]:
    """Return the hot user ids, capped at ``MAX_HOT_USERS + 1`` so callers can detect overflow."""

    def collect_users_above(threshold: int) -> list[tuple[object, int]]:
        user_counts = (
            rows.groupBy(user)
            .agg(count("*").alias("rows"))
            .where(col("rows") > threshold)
        )
        return user_counts.orderBy(desc("rows")).take(MAX_HOT_USERS + 1)

    configured_threshold = rows.sparkSession.conf.get(HOT_ROWS_SETTING, None)
    if configured_threshold is not None:
        return [
            user_id for user_id, _ in collect_users_above(int(configured_threshold))
        ]
    candidates = collect_users_above(MIN_HOT_ROWS)
    if not candidates:
        return []
    threshold = min(
        rows.count() / max(get_task_parallelism(rows), _MIN_TASKS),
        MAX_REGULAR_USER_ROWS,
    )
    return [user_id for user_id, row_count in candidates if row_count > threshold]

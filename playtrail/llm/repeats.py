"""Skew handling for hot keys: rows duplicated often enough to overload a single task.

Hashing on row content cannot spread duplicates across partitions. Sorts use the source partition
id as a tiebreaker instead, and in-memory operators work on one representative row and a count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from playtrail.operators.joins import broadcast_or_salted_join
from playtrail.operators.partitions import repartition_by_keys
from playtrail.storage.scratch import materialize

# Maximum number of copies of a row generated per stripe.
STRIPE_COPIES = 100_000


class CollapsedRows(NamedTuple):
    """The result of :func:`collapse_hot_keys`: the remaining rows and their total size."""

    rows: DataFrame
    size: int


def origin() -> Column:
    """Return a row's source partition id. Unlike a row number, it is stable across retries."""
    return spark_partition_id().alias("origin")


def collapse_hot_keys(
    rows: DataFrame, size: Column, max_size_per_key: int
) -> CollapsedRows:
    """Deduplicate each ``row_key`` whose total ``size`` exceeds ``max_size_per_key``.

    Rows with the same key must be identical. Adds ``copies``, the number of input rows that each
    output row represents (usually 1). Only keys are shuffled to detect hot keys, and their
    duplicates are combined map-side.
    """
    copies = col("copies")
    key_stats = rows.groupBy("row_key").agg(
        count("*").alias("copies"), F.max(size).alias("size")
    )
    size_per_key = copies * col("size")
    is_hot_key = (copies > 1) & (size_per_key > max_size_per_key)
    collapsed_size = F.sum(when(is_hot_key, col("size")).otherwise(size_per_key))
    total_size, num_hot_keys = key_stats.agg(
        collapsed_size, count_if(is_hot_key)
    ).first()
    if not num_hot_keys:
        return CollapsedRows(
            rows.withColumn("copies", lit(1).cast("long")), total_size or 0
        )

    hot_keys = materialize(key_stats.where(is_hot_key).select("row_key", "copies"))
    with_counts = broadcast_or_salted_join(
        rows, hot_keys, ["row_key"], [origin()], "left"
    ).fillna({"copies": 1})
    return CollapsedRows(
        with_counts.where(copies == 1).union(with_counts.where(copies > 1).distinct()),
        total_size,
    )


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column, spreading hot keys across tasks."""
    copies = col("copies")
    starts = explode(sequence(lit(0), copies - 1, lit(STRIPE_COPIES)))
    stripes = repartition_by_keys(
        rows.where(copies > 1).withColumn("start", starts), "row_key", "start"
    )
    stripe_size = least(copies - col("start"), lit(STRIPE_COPIES))
    expanded = stripes.withColumn("copy", explode(sequence(lit(1), stripe_size)))
    return rows.where(copies == 1).union(expanded.select(*rows.columns)).drop("copies")

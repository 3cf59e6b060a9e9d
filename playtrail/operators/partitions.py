"""Helpers for reading Spark parallelism settings and repartitioning DataFrames."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from playtrail.storage import folders

# Average input file bytes per sort task. In memory, including the aggregations after the sort,
# the same rows can take up to 20 times as much space.
SORT_TASK_BYTES = 16_000_000
SORT_TASK_BYTES_SETTING = "spark.playtrail.sortTaskBytes"

_MAX_SAMPLED_FILES = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_task_parallelism(df: DataFrame) -> int:
    """Return the number of shuffle partitions the cluster can process concurrently."""
    return min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all shuffle partitions ahead of a fan-out.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition large inputs by ``keys`` to bound task size ahead of a per-key sort.

    By default a shuffle has a fixed number of partitions, which adaptive query execution coalesces
    by compressed size, so task memory grows with the input. This scales the partition count with
    the input file size instead. DataFrames with small or no input files are returned unchanged.
    After repartitioning, the sort needs no additional shuffle.
    """
    task_bytes = int(
        df.sparkSession.conf.get(SORT_TASK_BYTES_SETTING, str(SORT_TASK_BYTES))
    )
    num_tasks = math.ceil(_estimate_input_bytes(df) / task_bytes)
    if num_tasks <= get_task_parallelism(df):
        return df
    return df.repartition(max(num_tasks, get_shuffle_partitions(df)), *keys)


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate total input file size, using an evenly spaced sample if there are many files."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    sizes = [
        folders.file_size(df.sparkSession, unquote(file)) for file in sampled_files
    ]
    return sum(sizes) * len(files) / len(sampled_files)

"""Deduplication and row counts that avoid shuffling duplicates, and expansion back into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from playtrail.operators.partitions import repartition_by_keys
from playtrail.schemas import LISTEN_KEY

COPIES_PER_CHUNK = 100_000


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def collapse_duplicates(
    listens: DataFrame, *agg_exprs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by user, time and track, keeping the minimum track name and any ``agg_exprs``."""
    return listens.groupBy(*per, *LISTEN_KEY).agg(
        F.min("track_name").alias("track_name"), *agg_exprs
    )


def deduplicate_by_max(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the maximum row by the other columns, compared in order."""
    values = struct(*rows.drop(*keys).columns)
    return (
        rows.groupBy(*keys)
        .agg(F.max(values).alias("version"))
        .select(*keys, "version.*")
    )


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Counts must be positive. Large counts are split into chunks and exploded across multiple tasks.
    """
    chunks = rows.withColumn(
        index_col, explode(sequence(lit(1), count_col, lit(chunk_size)))
    )
    chunk_end = least(col(index_col) + (chunk_size - 1), col(count_col))
    return repartition_by_keys(chunks, *chunks.columns).withColumn(
        index_col, explode(sequence(index_col, chunk_end))
    )

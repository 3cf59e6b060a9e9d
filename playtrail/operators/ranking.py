"""Top-N selection and row numbering without sorting the full dataset in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from playtrail.operators.joins import join_dimension
from playtrail.storage.scratch import materialize, release

Order = Sequence[Column | str]


def top_n_rows(
    df: DataFrame,
    order_by: Order,
    n: int,
    per: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows, overall or ``per`` group, with an optional ``rank`` column.

    In both cases Spark applies the limit in each task before the shuffle, so large groups are safe.
    For groups, this only applies to limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
        if rank is None:
            return df
    rank_col = rank or "top_position"
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n).drop("top_position")


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, overall or ``per`` group, for groups of any size.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the
    preceding partitions. Ties are broken arbitrarily and may span several partitions. The data is
    materialized before and after the sort because Spark samples it to choose the range boundaries.
    """
    materialized = materialize(df.withColumn("place", monotonically_increasing_id()))
    sort_keys = [*per, *order_by, "place"]
    sorted_df = materialize(
        materialized.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range_no": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    release(materialized)
    range_keys = [*per, "range_no"]
    range_stats = sorted_df.groupBy(*range_keys).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(*per).orderBy("range_no"))
    offsets = range_stats.select(
        *range_keys, (running_count - col("last")).alias("shift")
    )
    # Without groups there is only one offset per shuffle partition, so broadcast them. With groups,
    # materialize the offsets to give Spark accurate size statistics.
    offsets = materialize(offsets) if per else broadcast(offsets)
    row_number = (col("place") + col("shift")).alias(output_col)
    return join_dimension(sorted_df, offsets, range_keys).select(
        *df.columns, row_number
    )

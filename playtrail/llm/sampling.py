"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from playtrail.operators.joins import join_dimension
from playtrail.storage.scratch import materialize, release

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the row count and total text bytes of a training sample."""

    rows: int = 12_000
    text_bytes: int = 48 << 20


def sample_training_data(
    examples: DataFrame, limits: SampleLimits, seed: int
) -> pa.Table:
    """Sample distinct ``text`` and ``label`` pairs within ``limits``, independent of row order.

    Each label gets an equal quota, and a label below its quota contributes all its texts. Texts
    are never truncated: if the sample exceeds the byte limit, its longest texts are dropped.
    """
    keyed = examples.select(
        "text", "label", xxhash64("text", "label", lit(seed)).alias("key")
    )
    sizes = materialize(
        keyed.select("key", "label", octet_length("text").alias("size"))
    )
    limit_ratio = greatest(count("*") / limits.rows, F.sum("size") / limits.text_bytes)
    label_ratios = sizes.groupBy("label").agg(limit_ratio.alias("load"))
    num_labels = label_ratios.count()
    if num_labels > MAX_LABELS:
        raise ValueError(f"the examples have more than {MAX_LABELS} different labels")

    uniform_hash = shiftrightunsigned("key", 11) / 2.0**53
    sampled_keys = (
        join_dimension(sizes, broadcast(label_ratios), ["label"])
        .select("key", "size", (uniform_hash * col("load") * num_labels).alias("turn"))
        .where(col("turn") < 1)
        .distinct()
        .orderBy("turn", "key")
        .limit(limits.rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("size", "key")))
        .where(col("bytes_so_far") <= limits.text_bytes)
    )
    sample = (
        keyed.join(broadcast(sampled_keys), "key", "left_semi").distinct().toArrow()
    )
    release(sizes)
    return sample.sort_by("key").drop_columns("key").combine_chunks()

"""Length-bucketed training batches that minimize padding for a given number of buckets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from playtrail.llm.frames import row_key, text_or_empty
from playtrail.llm.text import lengths_to_offsets
from playtrail.llm.tokens import Vocabulary
from playtrail.llm.workers import prepare_workers
from playtrail.operators.joins import salted_lookup
from playtrail.operators.ranking import with_row_number
from playtrail.storage.scratch import materialize, release


@dataclass(frozen=True)
class BatchLimits:
    """Upper limits on sequence length, tokens per padded batch and number of length buckets."""

    max_length: int = 2_048
    batch_tokens: int = 65_536
    buckets: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "a batch must hold the longest sequence, in at least one bucket"
            )


DEFAULT_BATCH_LIMITS = BatchLimits()


def plan_batches(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: BatchLimits = DEFAULT_BATCH_LIMITS,
    seed: int = 0,
) -> DataFrame:
    """Assign every token in ``docs`` to a batch, returning one row per sequence.

    A sequence is the ``n_tokens`` ids starting at ``token_start`` in the document identified by
    ``doc_id`` and ``text_hash``. Long documents are split into multiple sequences, and null or
    empty text yields only the end-of-text token. Each sequence is padded to the ``padded_length``
    of its ``bucket`` and assigned a ``slot`` in batch ``batch_id``. Buckets, slots and batch ids
    are zero-based. Only the last batch of a bucket may be partial.

    Sequences are shuffled using ``seed``. Duplicate rows and null ids are packed like any others,
    and empty input returns no batches.
    """
    prepare_workers(docs.sparkSession)
    lengths = materialize(
        docs.select(row_key(), vocabulary.token_count(text_or_empty()).alias("length"))
    )
    starts = F.sequence(lit(0), col("length") - 1, lit(limits.max_length))
    sequences = lengths.withColumn("token_start", explode(starts)).select(
        "row_key.*",
        "token_start",
        least(col("length") - col("token_start"), lit(limits.max_length)).alias(
            "n_tokens"
        ),
    )
    # Safe to collect: at most one row per length, up to max_length.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, limits.buckets) or [
        limits.max_length
    ]

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    shuffle_key = xxhash64("doc_id", "text_hash", "token_start", lit(seed))
    numbered = with_row_number(
        sequences.withColumns({"bucket": bucket, "draw": shuffle_key}),
        ["bucket", "draw"],
        "number",
    )
    release(lengths)

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<long>")[col("bucket")]

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = limits.batch_tokens // np.array(boundaries)
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    index_in_bucket = (
        col("number") - 1 - lookup_by_bucket(lengths_to_offsets(bucket_sizes))
    )
    return numbered.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(np.array(boundaries)).alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + floor(index_in_bucket / lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (index_in_bucket % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def fill_batches(
    plan: DataFrame, docs: DataFrame, vocabulary: Vocabulary, pad_id: int = 0
) -> DataFrame:
    """Build the planned batches from ``docs``: ``batch_id``, ``lengths``, padded ``token_ids``."""
    prepare_workers(docs.sparkSession)
    texts = docs.select(row_key(), text_or_empty().alias("text")).dropDuplicates(
        ["row_key"]
    )
    encoded = texts.select("row_key.*", vocabulary.token_ids(col("text")).alias("ids"))
    token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    sequence = struct("slot", "n_tokens", concat(token_ids, padding).alias("ids"))
    return (
        salted_lookup(plan, encoded, ["doc_id", "text_hash"], ["batch_id", "slot"])
        .groupBy("batch_id")
        .agg(sort_array(collect_list(sequence)).alias("sequences"))
        .select(
            "batch_id",
            col("sequences.n_tokens").alias("lengths"),
            col("sequences.ids").alias("token_ids"),
        )
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to ``max_buckets`` ascending padded lengths that minimize total padding.

    ``histogram`` maps each length to its sequence count. Each step of the dynamic program adds one
    bucket to the optimal solution for every prefix of the sorted lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    prefix_counts = lengths_to_offsets(
        [histogram[length] for length in lengths.tolist()]
    )
    costs = prefix_counts * np.concatenate([[0], lengths])
    backpointers = []
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, splits = _add_bucket(costs, lengths, prefix_counts)
        backpointers.append(splits)

    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end > 0]


def _add_bucket(
    costs: np.ndarray, lengths: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's padded token count with one more bucket, and that bucket's start index.

    The optimal split never decreases as the prefix grows, so divide and conquer finds all splits.
    """
    new_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    pending = [(1, len(lengths), 0, len(lengths) - 1)]
    while pending:
        first_end, last_end, first_split, last_split = pending.pop()
        if first_end > last_end:
            continue
        end = (first_end + last_end) // 2
        candidates = slice(first_split, min(last_split, end - 1) + 1)
        totals = (
            costs[candidates]
            + (prefix_counts[end] - prefix_counts[candidates]) * lengths[end - 1]
        )
        split = first_split + int(totals.argmin())
        new_costs[end], splits[end] = totals[split - first_split], split
        pending.append((first_end, end - 1, first_split, split))
        pending.append((end + 1, last_end, split, last_split))
    return new_costs, splits

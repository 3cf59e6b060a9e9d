"""Word shingle sets, each ordered by ascending document frequency.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents
are partitioned into shards of a few megabytes. Each shard emits one packed list of its distinct
shingles per hash bucket, and each bucket returns global counts for the shingles that occur in more
than one document. Even a shingle in a third of all documents thus costs only one entry per shard.

Counts are keyed by bucket and the low 32 bits of the shingle hash. A collision only overestimates
a shingle's frequency, consistently for all documents, so it does not affect correctness.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import octet_length, pmod, xxhash64

from playtrail.llm.frames import ROW_KEY_TYPE, row_key, text_or_empty
from playtrail.llm.repeats import collapse_hot_keys
from playtrail.llm.text import (
    RaggedArray,
    iter_text_chunks,
    hash_words,
    splitmix64,
    visible_alphabet,
)
from playtrail.llm.workers import prepare_workers
from playtrail.operators.partitions import get_task_parallelism, get_shuffle_partitions

# A worker needs about 20x the shard size in memory. Above a terabyte of input, use larger shards
# to keep the packed lists long.
SHARD_BYTES = 4 << 20
SHARD_BYTES_SETTING = "spark.playtrail.shingleShardBytes"

_BYTES_PER_ROW = 64
_SHARDS_PER_BUCKET = 2

_COUNTS_SCHEMA = "shard int, bucket int, tails array<int>, counts array<long>"
_SETS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, copies long, size long, "
    "set_key binary, commonness double, shared array<long>"
)


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, min_overlap: Callable[[int], int]
) -> DataFrame:
    """Return each row's ``row_key`` and the ``size`` of its set of ``width``-word shingles.

    If at least ``min_overlap(size)`` of a set's shingles also occur in other rows, three more
    columns are populated: ``set_key``, a fingerprint of the set; ``commonness``, the mean log
    document frequency of its shingles; and ``shared``, the shared shingles' hashes, rarest first.
    Among identical sets in a shard, only the first gets ``commonness`` and ``shared``. Duplicate
    rows that together exceed the shard size are collapsed into one, with their count in ``copies``.
    """
    prepare_workers(docs.sparkSession)
    shard_bytes = int(docs.sparkSession.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
    keyed = docs.select(row_key(), text_or_empty().alias("text"))
    row_bytes = octet_length("text") + _BYTES_PER_ROW
    texts, total_bytes = collapse_hot_keys(keyed, row_bytes, shard_bytes)
    min_shards = max(math.ceil(total_bytes / shard_bytes), get_task_parallelism(docs))
    # Round up so that shards and buckets both divide evenly across tasks.
    num_partitions = min(min_shards, get_shuffle_partitions(docs))
    num_shards = num_partitions * math.ceil(min_shards / num_partitions)
    buckets = num_partitions * math.ceil(
        min_shards / num_partitions / _SHARDS_PER_BUCKET
    )

    def count_shingles(shard: pa.Table) -> pa.Table:
        return _count_shard(shard, width, buckets)

    def order_shingles(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _order_shard_shingles(shard, global_counts, width, buckets, min_overlap)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    shard = pmod(xxhash64("row_key"), num_shards).cast("int")
    shards = repartition_and_group(texts.withColumn("shard", shard), "shard")
    counts = shards.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = repartition_and_group(counts, "bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    return shards.cogroup(repartition_and_group(totals, "shard")).applyInArrow(
        order_shingles, _SETS_SCHEMA
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for chunk in iter_text_chunks(texts):
        words = hash_words(chunk, visible_alphabet())
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that short texts still form a full shingle.
        padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
        starts = words.offsets[:-1] + width * np.arange(len(lengths))
        ends = starts + np.maximum(lengths - width + 1, np.sign(lengths))
        sets += [
            _sorted_unique(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    return RaggedArray.of_lengths(
        np.concatenate(sets), [len(shingle_set) for shingle_set in sets]
    )


def _count_shard(shard: pa.Table, width: int, buckets: int) -> pa.Table:
    count_keys = _build_count_keys(
        compute_shingle_sets(shard["text"].combine_chunks(), width).values, buckets
    )
    count_keys, counts = np.unique(count_keys, return_counts=True)
    bucket_ids, lengths = np.unique(count_keys >> 32, return_counts=True)
    shard_ids = np.full(len(bucket_ids), shard["shard"][0].as_py())
    return _build_counts_table(
        shard_ids, bucket_ids, lengths, count_keys.astype(np.int32), counts
    )


def _aggregate_bucket_counts(lists: pa.Table) -> pa.Table:
    tails = _flatten_to_numpy(lists["tails"])
    parent_indices = pc.list_parent_indices(lists["tails"]).to_numpy()
    _, key_indices = np.unique(tails, return_inverse=True)
    totals = np.bincount(key_indices, _flatten_to_numpy(lists["counts"])).astype(
        np.int64
    )[key_indices]
    is_shared = totals > 1
    row_indices, lengths = np.unique(parent_indices[is_shared], return_counts=True)
    shard_ids, bucket_ids = (
        lists[name].to_numpy()[row_indices] for name in ("shard", "bucket")
    )
    return _build_counts_table(
        shard_ids, bucket_ids, lengths, tails[is_shared], totals[is_shared]
    )


def _order_shard_shingles(
    shard: pa.Table,
    global_counts: pa.Table,
    width: int,
    buckets: int,
    min_overlap: Callable[[int], int],
) -> pa.Table:
    sets = compute_shingle_sets(shard["text"].combine_chunks(), width)
    frequencies = RaggedArray(
        _lookup_document_frequencies(
            _build_count_keys(sets.values, buckets), global_counts
        ),
        sets.offsets,
    )
    set_keys, mean_log_freqs, shared = ([None] * len(shard) for _ in range(3))
    seen = set()
    for row, (hashes, counts) in enumerate(zip(sets.rows(), frequencies.rows())):
        shared_count = np.count_nonzero(counts > 1)
        if shared_count == 0 or shared_count < min_overlap(len(hashes)):
            continue
        set_keys[row] = hashlib.blake2b(hashes, digest_size=16).digest()
        if set_keys[row] not in seen:
            seen.add(set_keys[row])
            mean_log_freqs[row] = np.log(counts).mean()
            shared[row] = hashes[
                np.argsort(counts, kind="stable")[-shared_count:]
            ].view(np.int64)
    return pa.table(
        {
            "row_key": shard["row_key"],
            "copies": shard["copies"],
            "size": np.diff(sets.offsets),
            "set_key": pa.array(set_keys, pa.binary()),
            "commonness": pa.array(mean_log_freqs, pa.float64()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _lookup_document_frequencies(
    count_keys: np.ndarray, global_counts: pa.Table
) -> np.ndarray:
    """Look up each key's document frequency in ``global_counts``, defaulting to 1."""
    bucket_ids = np.repeat(
        global_counts["bucket"].to_numpy(), pc.list_value_length(global_counts["tails"])
    )
    shared_keys = bucket_ids.astype(np.int64) << 32 | _flatten_to_numpy(
        global_counts["tails"]
    ).view(np.uint32)
    indices = pc.index_in(count_keys, pa.array(shared_keys))
    return (
        pa.array(_flatten_to_numpy(global_counts["counts"]))
        .take(indices)
        .fill_null(1)
        .to_numpy()
    )


def _build_count_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build 64-bit count keys: the bucket id in the upper half, the low hash bits in the lower."""
    bucket_ids = (hashes >> 32) * buckets >> 32
    return (bucket_ids << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _build_counts_table(
    shards: np.ndarray,
    buckets: np.ndarray,
    lengths: np.ndarray,
    tails: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    tails, counts = (
        RaggedArray.of_lengths(values, lengths).to_arrow() for values in (tails, counts)
    )
    shards = shards.astype(np.int32)
    buckets = buckets.astype(np.int32)
    return pa.table(
        {"shard": shards, "bucket": buckets, "tails": tails, "counts": counts}
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]

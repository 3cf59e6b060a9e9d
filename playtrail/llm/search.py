"""Exact top-k inner product search using term-at-a-time scoring of every candidate.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and each task
processes one block-shard pair. It builds an inverted index of the shard, accumulates the postings
for each query's terms into a dense score array, and keeps the top k. The per-shard results are then
merged. Duplicate rows are scored once, but each copy takes its own rank in the results.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from playtrail.llm.workers import prepare_workers
from playtrail.operators.partitions import repartition_by_keys
from playtrail.operators.ranking import top_n_rows
from playtrail.storage.scratch import materialize

# Target number of sparse vector entries per candidate shard and per query block.
SHARD_ENTRIES = 1 << 19
BLOCK_ENTRIES = 1 << 18

_INT64_INFO = np.iinfo(np.int64)
_VECTOR_COLUMNS = ("vec_id", "terms", "weights")
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_MATCH_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(
    embeddings: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Convert dense vectors to sparse integer ones: ``vec_id``, ``terms``, non-zero ``weights``.

    A term is a dimension index, and its weight is ``floor(scale * x)`` clamped to the int64 range.
    Rows whose vector is null or contains a null, an infinity or NaN are dropped.
    """
    dense = col(column).cast("array<double>")
    is_finite = forall(dense, lambda x: x.isNotNull() & (F.abs(x) < math.inf))

    def quantize_entry(x: Column, index: Column) -> Column:
        return struct(index.alias("term"), floor(x * scale).alias("weight"))

    entries = F.filter(
        transform(dense, quantize_entry), lambda entry: entry["weight"] != 0
    )
    sparse = embeddings.where(is_finite).select("vec_id", entries.alias("entries"))
    return sparse.select(
        "vec_id",
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_same_id: bool = True,
    shard_entries: int = SHARD_ENTRIES,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, ``terms`` and integer ``weights``, as returned by :func:`quantize`.
    Ranks start at 1, ties go to the smaller id, and candidates that share no term score 0. Rows
    with any null or with mismatched array lengths are ignored. A duplicate candidate can appear
    once per input row, while queries are deduplicated by id, keeping the smallest vector. Scores
    are clamped to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(candidates.sparkSession)
    min_vector = F.min(struct("terms", "weights")).alias("vector")
    unique_queries = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(min_vector)
        .select("vec_id", "vector.*")
    )
    unique_candidates = (
        _select_valid_vectors(candidates)
        .groupBy(*_VECTOR_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    unique_queries = materialize(unique_queries)
    unique_candidates = materialize(unique_candidates)
    num_blocks = _parts(unique_queries, block_entries)
    num_shards = _parts(unique_candidates, shard_entries)

    def assign_tiles(
        vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
    ) -> DataFrame:
        assigned = vectors.withColumn(
            hash_axis[0], pmod(xxhash64(*_VECTOR_COLUMNS), hash_axis[1]).cast("int")
        )
        replicated = assigned.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )
        return repartition_by_keys(replicated, "block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_same_id)

    query_tiles = assign_tiles(
        unique_queries, ("block", num_blocks), ("shard", num_shards)
    ).groupBy("block", "shard")
    candidate_tiles = assign_tiles(
        unique_candidates, ("shard", num_shards), ("block", num_blocks)
    ).groupBy("block", "shard")
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(search, _MATCH_SCHEMA)
    merged = top_n_rows(
        matches, [desc("score"), "vec_id"], k, per=["query_id"], rank="rank"
    )
    return merged.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"),
        *(col(c).cast("array<long>") for c in ("terms", "weights")),
    )
    return typed.where(
        col("vec_id").isNotNull()
        & (array_size("terms") == array_size("weights"))
        & forall(concat("terms", "weights"), lambda value: value.isNotNull())
    )


def _parts(vectors: DataFrame, entries_per_part: int) -> int:
    total_entries = vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1
    return math.ceil(total_entries / entries_per_part)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    if not block or not shard:
        return _MATCH_ARROW_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    copies = shard["copies"].to_numpy()
    postings = _build_inverted_index(shard)
    weight_bounds = pc.min_max(pc.list_flatten(shard["weights"])).as_py().values()
    max_abs_weight = max(abs(weight or 0) for weight in weight_bounds)

    matches = []
    for query in block.select(["vec_id", "terms", "weights"]).to_pylist():
        # Use Python's arbitrary-precision integers when a sum might overflow int64.
        may_overflow = (
            sum(map(abs, query["weights"])) * max_abs_weight > _INT64_INFO.max
        )
        scores = np.zeros(len(ids), object if may_overflow else np.int64)
        for term, weight in zip(query["terms"], query["weights"]):
            if term in postings:
                rows, weights = postings[term]
                np.add.at(
                    scores, rows, weights.astype(scores.dtype, copy=False) * weight
                )
        if may_overflow:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

        eligible = (
            np.flatnonzero(ids != query["vec_id"])
            if skip_same_id
            else np.arange(len(ids))
        )
        top_indices = eligible[_top_k_indices(scores[eligible], k)]
        top_indices = np.repeat(top_indices, np.minimum(copies[top_indices], k))
        matches.append(
            np.stack(
                [
                    np.full(len(top_indices), query["vec_id"]),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.concatenate(matches, axis=1)), schema=_MATCH_ARROW_SCHEMA)


def _build_inverted_index(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    terms = pc.list_flatten(shard["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    rows = pc.list_parent_indices(shard["terms"]).to_numpy()[order]
    weights = pc.list_flatten(shard["weights"]).to_numpy()[order]
    unique_terms, starts = np.unique(terms[order], return_index=True)
    spans = (slice(*span) for span in pairwise([*starts.tolist(), len(order)]))
    return {
        term: (rows[span], weights[span])
        for term, span in zip(unique_terms.tolist(), spans)
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]

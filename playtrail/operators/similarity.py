"""Exact set similarity join using prefix filtering.

With items sorted by ascending frequency, two similar sets must share an item in their prefixes
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Many dissimilar sets
also do by chance. With slightly longer prefixes, similar sets must share several items, which
prunes nearly all false positives (Wang et al., "Can We Beat the Prefix Filtering?", 2012).

Candidates are generated from 64-bit item hashes and then verified against the original items.
Identical sets are deduplicated before the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from playtrail.functions.aggregates import content_digest
from playtrail.operators.joins import broadcast_if_small, salted_lookup, tiled_join
from playtrail.storage.scratch import materialize, release, materialize_and_release

# Prevents floating-point error from pruning a pair exactly at the threshold before verification.
_EPSILON = 1e-6

# Fraction of a pair's required overlap that may fall outside its prefixes. Only affects speed.
_PREFIX_EXTENSION_FACTOR = 0.85

# Fan-out steps run in passes so that their shuffles grow no faster than the input. Per membership
# row, a pass processes this many pairs of prefix entries, or one item of a candidate pair.
_COMPARISONS_PER_MEMBERSHIP = 8
MIN_PASS_ROWS = 1_000_000


def find_similar_sets(
    memberships: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` reaching ``min_jaccard``, with ``shared`` and ``jaccard``.

    ``memberships`` has ``set_id`` and ``item`` columns, may contain duplicates, and is read twice.
    Sets with fewer than ``min_size`` items are excluded.
    """
    if not 0 < min_jaccard < 1:
        raise ValueError("min_jaccard must lie between 0 and 1")
    hashed = materialize(
        memberships.select("set_id", xxhash64("item").alias("item")).distinct()
    )
    rows_per_pass = max(hashed.count(), MIN_PASS_ROWS)
    sets = _with_representatives(hashed, min_size)
    representatives = sets.where(col("set_id") == col("like")).select("set_id", "size")
    prefixes = materialize_and_release(
        _build_prefix_index(hashed, representatives, min_jaccard), hashed
    )
    entries = materialize_and_release(_with_block_sizes(prefixes), prefixes)
    candidates = _generate_candidate_pairs(entries, min_jaccard, rows_per_pass)
    release(entries)
    verified_pairs = _verify_candidate_pairs(
        candidates, memberships, min_jaccard, rows_per_pass
    )
    release(candidates)
    return _expand_representative_pairs(verified_pairs, sets)


def _with_representatives(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size`` and assign one representative to each group of identical sets.

    ``like`` is the lowest ``set_id`` in the group, and ``twins`` is the number of sets in it.
    """
    sets = materialize(
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"), content_digest(["item"]).alias("content"))
        .where(col("size") >= min_size)
    )
    representatives = sets.groupBy("content").agg(
        F.min("set_id").alias("like"), count("*").alias("twins")
    )
    return materialize_and_release(
        salted_lookup(sets, representatives, ["content"], ["set_id"]).drop("content"),
        sets,
    )


def _min_overlap(total_size: Column, min_jaccard: float) -> Column:
    """Return the overlap needed for ``min_jaccard`` when two set sizes sum to ``total_size``."""
    return ceil(total_size * min_jaccard / (1 + min_jaccard) - _EPSILON)


def _suffix_length(overlap: Column) -> Column:
    """Return the number of trailing items excluded from the prefix for a required ``overlap``."""
    return floor(overlap * _PREFIX_EXTENSION_FACTOR)


def _build_prefix_index(
    memberships: DataFrame, sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Index each set's rarest items. ``rest`` counts the set's items from the current one onward.

    ``opens`` flags items in the shorter prefix used when the set is the smaller one of a pair.
    Each window partition is bounded by the catalog size.
    """
    with_frequency = salted_lookup(
        memberships, memberships.groupBy("item").count(), ["item"], ["set_id"]
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "item")
    size, remaining = col("size"), col("rest")
    in_short_prefix = remaining > _suffix_length(_min_overlap(2 * size, min_jaccard))
    return (
        with_frequency.join(sets, "set_id")
        .withColumn("rest", row_number().over(frequency_window))
        .where(
            (remaining > _suffix_length(ceil(min_jaccard * size - _EPSILON)))
            & (col("count") > 1)
        )
        .select("item", "set_id", "size", "rest", in_short_prefix.alias("opens"))
    )


def _with_block_sizes(prefixes: DataFrame) -> DataFrame:
    """Keep entries whose item can produce a pair, adding the item's entry count as ``block``."""
    blocks = (
        prefixes.groupBy("item")
        .agg(count("*").alias("block"), bool_or("opens").alias("is_open"))
        .where((col("block") > 1) & col("is_open"))
    )
    return salted_lookup(prefixes, blocks.drop("is_open"), ["item"], ["set_id"])


def _generate_candidate_pairs(
    entries: DataFrame, min_jaccard: float, rows_per_pass: int
) -> DataFrame:
    """Materialize the distinct pairs with enough prefix overlap to possibly reach the threshold.

    A shared item is missed only if it is in the suffix of either set. All later shared items are
    then in that suffix too, so the suffix length is an upper bound on the missed overlap.
    """
    total_size = col("a.size") + col("b.size")
    remaining = least("a.rest", "b.rest")
    required_overlap = _min_overlap(col("sizes"), min_jaccard)

    def as_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("item", "block", struct("size", "set_id", "rest").alias(side))

    def generate_candidates(batch: DataFrame) -> DataFrame:
        return (
            tiled_join(
                as_join_side(batch, "a"), as_join_side(entries, "b"), "item", "block"
            )
            .withColumn("sizes", total_size)
            .where(
                (remaining > _suffix_length(required_overlap))
                & (col("a.size") >= required_overlap)
            )
            .where(col("a") < col("b"))
            .groupBy(
                col("a.set_id").alias("like_a"),
                col("b.set_id").alias("like_b"),
                "sizes",
            )
            .count()
            .where(col("count") + _suffix_length(required_overlap) >= required_overlap)
            .drop("count")
        )

    short_prefixes = entries.where("opens")
    passes = _sum_column(short_prefixes, "block") / (
        _COMPARISONS_PER_MEMBERSHIP * rows_per_pass
    )
    return _in_passes(
        generate_candidates, short_prefixes, ["set_id"], math.ceil(passes)
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    memberships: DataFrame,
    min_jaccard: float,
    rows_per_pass: int,
) -> DataFrame:
    """Materialize the candidates that reach ``min_jaccard``, with ``shared`` and ``jaccard``."""
    candidate_ids = candidates.select(
        explode(array("like_a", "like_b")).alias("set_id")
    ).distinct()
    candidate_memberships = memberships.join(
        broadcast_if_small(candidate_ids), "set_id", "left_semi"
    )
    items = materialize(candidate_memberships.select("set_id", "item").distinct())
    jaccard = col("shared") / (col("sizes") - col("shared"))

    def get_items(side: str) -> DataFrame:
        return items.withColumnRenamed("set_id", f"like_{side}")

    def verify_batch(batch: DataFrame) -> DataFrame:
        return (
            salted_lookup(
                batch, get_items("a"), ["like_a"], ["like_b"], weight=col("sizes")
            )
            .join(get_items("b"), ["like_b", "item"])
            .groupBy("like_a", "like_b", "sizes")
            .agg(count("*").alias("shared"))
            .select("like_a", "like_b", "shared", jaccard.alias("jaccard"))
            .where(col("jaccard") >= min_jaccard)
        )

    # Only the items of each pair's smaller set are looked up.
    passes = _sum_column(candidates, "sizes") / 2 / rows_per_pass
    pairs = _in_passes(
        verify_batch, candidates, ["like_a", "like_b"], math.ceil(passes)
    )
    release(items)
    return pairs


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _in_passes(
    step: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    by: Sequence[str],
    passes: int,
) -> DataFrame:
    """Apply ``step`` to ``rows`` in hash-partitioned batches and materialize the union.

    Only one batch's shuffle files are on disk at a time.
    """
    if passes <= 1:
        return materialize(step(rows))
    batch_id = pmod(xxhash64(*by), passes)
    results = [materialize(step(rows.where(batch_id == i))) for i in range(passes)]
    return materialize_and_release(reduce(DataFrame.union, results), *results)


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand representative pairs to all their duplicates, and add the pairs of identical sets."""

    def select_sets(side: str, *extra_cols: str | Column) -> DataFrame:
        return sets.select(col("set_id").alias(side), *extra_cols)

    for side in "ab":
        set_lookup = select_sets(side, col("like").alias(f"like_{side}"))
        pairs = salted_lookup(pairs, set_lookup, [f"like_{side}"], pairs.columns)
    left = select_sets("a", "like", "twins", "size")
    right = select_sets("b", "like", "twins")
    identical_pairs = tiled_join(
        left.where("twins > 1"), right.where("twins > 1"), "like", "twins"
    )
    return (
        pairs.select(least("a", "b"), greatest("a", "b"), "shared", "jaccard")
        .union(
            identical_pairs.where(col("a") < col("b")).select(
                "a", "b", "size", lit(1.0)
            )
        )
        .toDF("set_a", "set_b", "shared", "jaccard")
    )

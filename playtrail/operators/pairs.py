"""Exact frequent item pair mining without generating a row for every pair.

Items are ranked by ascending frequency. The lower-ranked item of a pair is its leader and the other
its partner, so the most frequent items have the fewest partners. Identical baskets are deduplicated
and weighted. Leaders are hashed into shards of roughly equal cost. Each shard receives its leaders'
baskets once, as arrays, counts co-occurrences in memory and returns only the frequent pairs. Two
sources of skew are handled separately:

* Popular leaders. Their baskets are salted across several shards, which return unfiltered partial
  counts to be summed. Popular items rank last, so they only lead pairs with other popular items.
* Large baskets. Up to ``min_together - 1`` of the largest are excluded from the search, since a
  frequent pair must also occur in another basket. A per-item bitmask adds them back to the count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtrail.functions.aggregates import content_digest
from playtrail.operators.joins import join_dimension
from playtrail.operators.partitions import get_shuffle_partitions, repartition_by_keys
from playtrail.operators.ranking import top_n_rows, with_row_number
from playtrail.storage.scratch import materialize, materialize_and_release

# Average number of basket members scanned per shard, and number shuffled in a single array.
TARGET_SHARD_COST = 8_000_000
MAX_ARRAY_SIZE = 4_096

# Item code layout, from the highest bit down: popular flag, rank, large-basket bitmask.
_POPULAR_ITEM_FLAG = 1 << 62
_MAX_LARGE_BASKETS = 8
_LARGE_BASKET_MASK = (1 << _MAX_LARGE_BASKETS) - 1

# Assigning several shards to each task averages out random variation in shard cost.
_MIN_SHARDS_PER_TASK = 8


def find_frequent_pairs(
    memberships: DataFrame,
    min_together: int,
    shard_work: int = TARGET_SHARD_COST,
    array_size: int = MAX_ARRAY_SIZE,
) -> DataFrame:
    """Return all item pairs that co-occur in at least ``min_together`` baskets.

    ``memberships`` must be materialized, with distinct ``basket`` and ``item`` rows. The result has
    ``item_a`` < ``item_b``, their co-occurrence count ``together``, and the per-item basket counts
    ``baskets_a`` and ``baskets_b``.
    """
    if min_together < 1:
        raise ValueError("min_together must be at least 1")
    basket_items = join_dimension(
        memberships, _compute_basket_stats(memberships, min_together), ["basket"]
    )
    items = _encode_frequent_items(basket_items, min_together, shard_work)
    is_popular = col("code") >= _POPULAR_ITEM_FLAG
    total_cost, has_popular = (
        items.agg(F.sum("work"), bool_or(is_popular)).fillna(0).first()
    )

    min_shards = _MIN_SHARDS_PER_TASK * get_shuffle_partitions(items)
    num_shards = max(math.ceil(total_cost / shard_work), min_shards)
    salt = pmod(xxhash64("basket"), ceil(col("work") / shard_work))
    members = materialize(
        join_dimension(
            basket_items.where(_is_searchable_basket()), items, ["item"]
        ).select(
            "basket",
            "code",
            ceil(col("size") / array_size).alias("arrays"),
            pmod(xxhash64("code", salt), num_shards).alias("shard"),
        )
    )
    members = materialize_and_release(_deduplicate_baskets(members), members)

    pairs = _count_cooccurrences(members.where(~is_popular), members, min_together)
    if has_popular:
        partial_counts = _count_cooccurrences(
            members.where(is_popular), members, min_together=1
        )
        pairs = pairs.union(
            partial_counts.groupBy("leader", "partner").agg(F.sum("sightings"))
        )
    shared_basket_mask = (
        col("leader").bitwiseAND(col("partner")).bitwiseAND(_LARGE_BASKET_MASK)
    )
    pair_counts = pairs.withColumn(
        "together", col("sightings") + bit_count(shared_basket_mask)
    )
    return _decode_pairs(pair_counts.where(col("together") >= min_together), items)


def _compute_basket_stats(memberships: DataFrame, min_together: int) -> DataFrame:
    """Return each basket's ``size`` and ``giant_bit``, which is 0 for all but the largest."""
    sizes = materialize(memberships.groupBy("basket").agg(count("*").alias("size")))
    largest_baskets = top_n_rows(
        sizes, [desc("size"), "basket"], min(min_together - 1, _MAX_LARGE_BASKETS)
    )
    bit_exprs = (
        when(col("basket") == row.basket, 1 << bit_index)
        for bit_index, row in enumerate(largest_baskets.collect())
    )
    return sizes.withColumn("giant_bit", coalesce(*bit_exprs, lit(0)))


def _is_searchable_basket() -> Column:
    return (col("giant_bit") == 0) & (col("size") > 1)


def _encode_frequent_items(
    basket_items: DataFrame, min_together: int, shard_work: int
) -> DataFrame:
    """Return candidate items with their ``code`` and estimated cost as a leader (``work``)."""
    popular_flag = when(col("work") > shard_work, _POPULAR_ITEM_FLAG).otherwise(0)
    code = col("popular") + shiftleft("rank", _MAX_LARGE_BASKETS) + col("giants")
    items = (
        basket_items.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.sum(when(_is_searchable_basket(), col("size"))).alias("work"),
            bit_or("giant_bit").alias("giants"),
        )
        .where((col("baskets") >= min_together) & col("work").isNotNull())
        .withColumn("popular", popular_flag)
    )
    ranked = with_row_number(items, ["popular", "baskets"], "rank")
    return materialize(ranked.select("item", "baskets", "work", code.alias("code")))


def _deduplicate_baskets(members: DataFrame) -> DataFrame:
    """Keep one basket per distinct item set, with the number of identical baskets as ``weight``."""
    representatives = (
        members.groupBy("basket")
        .agg(content_digest(["code"]).alias("content"))
        .groupBy("content")
        .agg(F.min("basket").alias("basket"), count("*").alias("weight"))
    )
    return join_dimension(members, representatives, ["basket"])


def _count_cooccurrences(
    leaders: DataFrame, members: DataFrame, min_together: int
) -> DataFrame:
    """Count ``leader``/``partner`` pairs per shard, keeping those that reach ``min_together``."""

    def count_shard_pairs(shard: pa.Table) -> pa.Table:
        def factorize(column: str) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(
                pc.list_flatten(shard[column]).to_numpy(), return_inverse=True
            )

        (leader_codes, leader_idx), (partner_codes, partner_idx) = factorize(
            "leaders"
        ), factorize("partners")
        end_offsets = np.cumsum(pc.list_value_length(shard["partners"]), dtype=np.int32)
        partner_arrays = pa.ListArray.from_arrays(
            np.insert(end_offsets, 0, 0), partner_idx
        )
        basket_idx = pc.list_parent_indices(shard["leaders"]).to_numpy()
        leader_partners = partner_arrays.take(basket_idx)
        partner_counts = leader_partners.value_lengths().to_numpy()
        keys = (
            np.repeat(leader_idx * len(partner_codes), partner_counts)
            + leader_partners.values.to_numpy()
        )

        # Most baskets have weight 1, so count unweighted and then add any extra weight.
        pair_keys, pair_counts = np.unique(keys, return_counts=True)
        extra_weight = np.repeat(
            shard["weight"].to_numpy()[basket_idx] - 1, partner_counts
        )
        np.add.at(
            pair_counts,
            np.searchsorted(pair_keys, keys[extra_weight > 0]),
            extra_weight[extra_weight > 0],
        )
        leader = leader_codes[pair_keys // len(partner_codes)]
        partner = partner_codes[pair_keys % len(partner_codes)]
        support = pair_counts + np.bitwise_count(leader & partner & _LARGE_BASKET_MASK)
        pairs = pa.table(
            {"leader": leader, "partner": partner, "sightings": pair_counts}
        )
        return pairs.filter((leader < partner) & (support >= min_together))

    return (
        repartition_by_keys(_join_leaders_to_baskets(leaders, members), "shard")
        .groupBy("shard")
        .applyInArrow(count_shard_pairs, "leader long, partner long, sightings long")
    )


def _join_leaders_to_baskets(leaders: DataFrame, members: DataFrame) -> DataFrame:
    """Join the ``leaders`` of each ``shard`` and basket to that basket's ``partners`` arrays."""
    partner_arrays = members.groupBy(
        "basket", pmod(xxhash64("code"), col("arrays")).alias("array_no")
    ).agg(sort_array(collect_list("code")).alias("partners"))
    # Items up to the first leader cannot be partners here, so drop them to reduce shuffle size.
    slice_start = (array_position("partners", array_min("leaders")) + 1).cast("int")
    pruned_partners = F.slice("partners", slice_start, size("partners")).alias(
        "partners"
    )
    return (
        leaders.groupBy("basket", "weight", "arrays", "shard")
        .agg(collect_list("code").alias("leaders"))
        .withColumn("array_no", explode(sequence(lit(0), col("arrays") - 1)))
        .join(partner_arrays.hint("merge"), ["basket", "array_no"])
        .select("shard", "weight", "leaders", pruned_partners)
    )


def _decode_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Map codes back to items, ordering each pair so that ``item_a`` < ``item_b``."""
    for role in ("leader", "partner"):
        item_struct = struct("item", "baskets").alias(f"{role}_item")
        pairs = pairs.join(items.select(col("code").alias(role), item_struct), role)
    a = least("leader_item", "partner_item")
    b = greatest("leader_item", "partner_item")
    return pairs.select(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        "together",
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
    )

"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When every set is sorted by ascending shingle frequency, two similar sets must share a shingle in
their short prefixes. Sets with the same size and prefix behave identically under every filter, so
they are grouped, and pairs of groups are filtered before any members are compared (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012).

The join runs in two passes to avoid enumerating all pairs in a large cluster of near-duplicates:

1. Each group is paired only with the leader (the group with the highest ``commonness``) of each
   shingle in its prefix. Members verified as similar to a leader form that leader's cluster.
2. Clusters are split into blocks of bounded size (the ``bundle`` column), and all block pairs that
   pass the filters are expanded. Connected components need only one edge between two clusters, and
   none within a cluster.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playtrail.llm.frames import filter_by_row_keys
from playtrail.llm.repeats import expand_duplicates
from playtrail.llm.shingles import build_ordered_shingle_sets
from playtrail.operators.graphs import connected_components
from playtrail.operators.joins import salted_lookup, tiled_join
from playtrail.storage.scratch import materialize, materialize_and_release

# Upper bounds on the average number of sets and shingles per block.
SETS_PER_BLOCK = 128
BUNDLE_SHINGLES = 100_000

_TILE_SIZE = 64
# Weight of a block pair, in equivalent narrow rows, when salting a hot key.
_PAIR_WEIGHT = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``shingle_words``) and minimum Jaccard similarity (``percent``) for a match.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words never match.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of ``size`` must share with any match."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size``, given their overlap."""
        return floor((100 + self.percent) * overlap.cast("long") / self.percent) - size


DEFAULT_SIMILARITY = SimilarityConfig()


class SimilarPairs(NamedTuple):
    """The result of :func:`find_similar_pairs`."""

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ID in the row's connected component, including its own.
    Matching depends only on the text, so rows with duplicate or null IDs are clustered normally.
    ``component_id`` is null only if every ID in the component is null. Empty input yields no rows.
    """
    return expand_duplicates(_assign_components(docs, similarity)).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        col("first_key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest ID in each component from :func:`cluster_near_duplicates`."""
    components = _assign_components(docs, similarity)
    return filter_by_row_keys(
        docs, components.where(col("row_key") == col("first_key")).distinct()
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> SimilarPairs:
    """Find all matching pairs, representing identical shingle sets by their smallest document ID.

    ``pairs`` has one row of ``left_id``, ``right_id`` and ``jaccard`` per pair of matching
    representatives. ``members`` maps each row's ``doc_id`` to its ``representative_id``. The number
    of pairs is quadratic in cluster size, unlike the output of :func:`cluster_near_duplicates`.
    """
    rows, sets = _deduplicate_sets(docs, similarity)
    blocks = _assign_blocks(sets, similarity)
    candidates = _find_candidate_block_pairs(
        sets, blocks, similarity, within_clusters=True
    )
    members = _collect_block_members(candidates, sets, blocks)
    left, right = col("left"), col("right")
    overlap = F.size(array_intersect(left["shared"], right["shared"]))
    matches = (
        _with_members(candidates, members)
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .where(
            (col("left_bundle") != col("right_bundle"))
            | (left["set_key"] < right["set_key"])
        )
        .where(_meets_jaccard_threshold(left, right, similarity))
        .select(
            least(left["first"], right["first"])["row_key"]["doc_id"].alias("left_id"),
            greatest(left["first"], right["first"])["row_key"]["doc_id"].alias(
                "right_id"
            ),
            (overlap / (left["size"] + right["size"] - overlap)).alias("jaccard"),
        )
    )
    pairs = materialize_and_release(matches, blocks, candidates, members)
    assignments = materialize_and_release(
        _with_first_key(rows, sets.select("set_key", "first")), rows, sets
    )
    representative_id = col("first_key.doc_id").alias("representative_id")
    return SimilarPairs(
        pairs,
        expand_duplicates(assignments).select("row_key.doc_id", representative_id),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``copies`` and ``size`` with its component's ``first_key``."""
    rows, sets = _deduplicate_sets(docs, similarity)
    blocks = _assign_blocks(sets, similarity)
    candidates = _find_candidate_block_pairs(
        sets, blocks, similarity, within_clusters=False
    )
    members = _collect_block_members(candidates, sets, blocks)
    has_match = exists(
        "lefts",
        lambda left: exists(
            "rights", lambda right: _meets_jaccard_threshold(left, right, similarity)
        ),
    )
    edges = (
        _with_members(candidates, members)
        .where(has_match)
        .select(
            col("left_bundle.cluster").alias("source"),
            col("right_bundle.cluster").alias("target"),
        )
    )
    roots = connected_components(edges).toDF("cluster", "root")
    set_clusters = blocks.select("set_key", "bundle.cluster")
    representatives = salted_lookup(
        set_clusters, roots, ["cluster"], ["set_key"], "left"
    ).select("set_key", coalesce("root", "cluster").alias("first"))
    return materialize_and_release(
        _with_first_key(rows, representatives), rows, sets, blocks, candidates, members
    )


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows, and the distinct sets that could match with their ``prefix`` and ``group``.

    ``first`` identifies a set's representative row, as a struct that sorts by ID with nulls last.
    Shingles unique to one row count towards the prefix length but are not stored in the prefix.
    """
    rows = materialize(
        build_ordered_shingle_sets(
            docs, similarity.shingle_words, similarity.least_overlap
        )
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    set_cols = ("size", "commonness", "shared")
    prefix_length = F.size("shared") - ceil(col("size") * similarity.percent / 100) + 1
    sets = (
        rows.where(col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(
            F.min(sort_key).alias("first"),
            *(any_value(c, True).alias(c) for c in set_cols),
        )
        .withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
        .withColumn("shared_count", F.size("shared"))
        .withColumn("group", xxhash64("size", "prefix"))
    )
    return rows, materialize(sets)


def _build_prefix_postings(
    groups: DataFrame, similarity: SimilarityConfig, *kept: str
) -> DataFrame:
    """Explode each prefix into one row per ``shingle``, with the preceding one as ``previous``.

    ``reach`` is the maximum size of a matching set if this is the first shingle the two share.
    """
    position = col("place")
    return groups.select("*", posexplode("prefix").alias("place", "shingle")).select(
        *kept,
        "shingle",
        "size",
        get("prefix", position - 1).alias("previous"),
        similarity.largest_partner(col("size"), col("shared_count") - position).alias(
            "reach"
        ),
    )


def _find_leader_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``group`` with the leaders of its prefix shingles that pass the filters."""
    groups = materialize(
        sets.groupBy("group", "size", "shared_count", "prefix").agg(
            F.max(struct("commonness", "set_key")).alias("best")
        )
    )
    postings = _build_prefix_postings(groups, similarity, "group", "best")
    leaders = postings.groupBy("shingle").agg(
        F.max(struct("best", "size", "reach")).alias("leader")
    )
    pairs = (
        salted_lookup(
            postings.drop("best", "previous"), leaders, ["shingle"], ["group"]
        )
        .where(
            (col("size") <= col("leader.reach")) & (col("leader.size") <= col("reach"))
        )
        .select("group", col("leader.best.set_key").alias("leader_key"))
        .distinct()
    )
    return materialize_and_release(pairs, groups)


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``set_key`` to a block: a hash bucket (``stripe``) within its ``cluster``."""
    pairs = _find_leader_pairs(sets, similarity)
    members = sets.select("set_key", "group", _member_struct().alias("member"))
    leaders = sets.select(
        col("set_key").alias("leader_key"), _member_struct().alias("leader")
    )
    candidates = salted_lookup(
        members, pairs, ["group"], ["set_key"], weight=_skew_weight("member")
    )
    candidates = candidates.where(col("set_key") != col("leader_key"))
    leader_matches = (
        salted_lookup(
            candidates,
            leaders,
            ["leader_key"],
            ["set_key"],
            weight=_skew_weight("member"),
        )
        .where(_meets_jaccard_threshold(col("member"), col("leader"), similarity))
        .groupBy("set_key")
        .agg(
            F.max(struct("leader.commonness", "leader_key"))["leader_key"].alias(
                "leader_key"
            )
        )
    )
    assignments = materialize_and_release(
        sets.join(leader_matches, "set_key", "left").select(
            "set_key",
            "first",
            "size",
            coalesce("leader_key", "set_key").alias("leader_key"),
        ),
        pairs,
    )
    blocks_needed = greatest(
        count("*") / SETS_PER_BLOCK, F.sum("size") / BUNDLE_SHINGLES
    )
    clusters = assignments.groupBy("leader_key").agg(
        F.min("first").alias("cluster"), ceil(blocks_needed).alias("stripes")
    )
    bucket = pmod(xxhash64("set_key"), col("stripes")).alias("stripe")
    clustered_sets = salted_lookup(assignments, clusters, ["leader_key"], ["set_key"])
    return materialize_and_release(
        clustered_sets.select("set_key", struct("cluster", bucket).alias("bundle")),
        assignments,
    )


def _find_candidate_block_pairs(
    sets: DataFrame,
    blocks: DataFrame,
    similarity: SimilarityConfig,
    within_clusters: bool,
) -> DataFrame:
    """Find block pairs (``left_bundle``, ``right_bundle``) whose groups may pass the filters.

    The smaller set of a pair always has ``reach >= size``, so only those postings act as probes.
    Texts that merely share a long passage produce no probes. If a shared shingle has the same
    predecessor in both prefixes, the pair was already considered there and is skipped. Each pair is
    therefore generated roughly once rather than once per shared shingle.
    """
    groups = sets.join(blocks, "set_key").select(
        "bundle", "size", "shared_count", "prefix"
    )
    has_same_previous = (count("previous") == count("*")) & (
        F.min("previous") == F.max("previous")
    )
    postings = materialize(
        _build_prefix_postings(groups.distinct(), similarity, "bundle")
        .groupBy("shingle", "bundle")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(has_same_previous, F.min("previous")).alias("previous"),
        )
    )
    is_probe = col("reach") >= col("size")
    posting_counts = (
        postings.groupBy("shingle")
        .agg(count_if(is_probe).alias("openers"), count("*").alias("entries"))
        .where((col("openers") > 0) & (col("entries") > (0 if within_clusters else 1)))
    )
    entries = salted_lookup(postings, posting_counts, ["shingle"], ["bundle"])
    entry = struct("bundle", "size", "reach", "previous")
    probes = entries.where(is_probe).select(*posting_counts.columns, entry.alias("one"))
    candidates = entries.select(*posting_counts.columns, entry.alias("other"))

    probe, candidate = col("one"), col("other")
    block_pair = probe["bundle"], candidate["bundle"]
    pairs = (
        tiled_join(
            probes, candidates, "shingle", "openers", _TILE_SIZE, right_size="entries"
        )
        .where(
            lit(within_clusters)
            | (probe["bundle"]["cluster"] != candidate["bundle"]["cluster"])
        )
        .where(
            (probe["size"] <= candidate["reach"])
            & (candidate["size"] <= probe["reach"])
        )
        .where(coalesce(probe["previous"] != candidate["previous"], lit(True)))
        .select(
            least(*block_pair).alias("left_bundle"),
            greatest(*block_pair).alias("right_bundle"),
        )
        .distinct()
    )
    return materialize_and_release(pairs, postings)


def _collect_block_members(
    pairs: DataFrame, sets: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Collect the ``members`` and total ``size`` of each block that appears in ``pairs``."""
    paired_blocks = pairs.select(
        explode(array("left_bundle", "right_bundle")).alias("bundle")
    )
    return materialize(
        sets.join(
            blocks.join(paired_blocks.distinct(), "bundle", "left_semi"), "set_key"
        )
        .groupBy("bundle")
        .agg(
            F.sum("size").alias("size"), collect_list(_member_struct()).alias("members")
        )
    )


def _with_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join each block pair to its member sets, as ``lefts`` and ``rights``.

    The smaller block goes on the left and is shuffled with each pair. The larger block is shuffled
    only once per task that its pairs are salted across.
    """

    def join_block_column(
        rows: DataFrame, join_key: str, value: Column, output_col: str
    ) -> DataFrame:
        lookup = members.select(col("bundle").alias(join_key), value.alias(output_col))
        return salted_lookup(
            rows, lookup, [join_key], pairs.columns, weight=lit(_PAIR_WEIGHT)
        )

    sort_key = struct("size", "bundle")
    sets = col("members")
    sized_pairs = join_block_column(
        join_block_column(pairs, "left_bundle", sort_key, "one"),
        "right_bundle",
        sort_key,
        "other",
    )
    ordered_pairs = sized_pairs.select(
        least("one", "other")["bundle"].alias("left_bundle"),
        greatest("one", "other")["bundle"].alias("right_bundle"),
    )
    return join_block_column(
        join_block_column(ordered_pairs, "left_bundle", sets, "lefts"),
        "right_bundle",
        sets,
        "rights",
    )


def _with_first_key(rows: DataFrame, representatives: DataFrame) -> DataFrame:
    """Add each row's representative as ``first_key``, using its own key if ``set_key`` is null."""
    row_cols = ("row_key", "copies", "size")
    rows = rows.select(*row_cols, "set_key")
    is_singleton = col("set_key").isNull()
    matched_rows = salted_lookup(
        rows.where(~is_singleton), representatives, ["set_key"], ["row_key"]
    )
    return matched_rows.select(
        *row_cols, col("first.row_key").alias("first_key")
    ).union(rows.where(is_singleton).select(*row_cols, "row_key"))


def _member_struct() -> Column:
    return struct("set_key", "first", "size", "commonness", "shared")


def _skew_weight(member_col: str) -> Column:
    """Return a set's weight, in equivalent narrow rows, for salting a hot key."""
    return col(member_col)["size"] / 10 + 1


def _meets_jaccard_threshold(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two distinct sets match, intersecting them only if they pass a size filter."""

    def is_sufficient_overlap(overlap: Column) -> Column:
        return right["size"] <= similarity.largest_partner(left["size"], overlap)

    max_overlap = least(F.size(left["shared"]), F.size(right["shared"]))
    return is_sufficient_overlap(max_overlap) & is_sufficient_overlap(
        F.size(array_intersect(left["shared"], right["shared"]))
    )

"""Sample a corpus to target weights with hierarchical token budgets, using only DataFrame functions.

The budget is allocated top-down through a hierarchy, such as domain, language and source, and each
node splits its tokens among its children by weight. A child with too few tokens is capped at its
capacity and the shortfall is redistributed to its siblings; only what they cannot cover goes to the
parent's siblings. Each leaf then takes a prefix of its sequence of epochs, where every epoch is a
new seeded permutation of its documents.

The documents themselves are not shuffled. Two values determine a leaf's sample: its number of full
epochs, and the shuffle key cutoff for the partial epoch that follows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from playtrail.llm.frames import wrap_rows, row_key, text_or_empty, unwrap_rows
from playtrail.operators.joins import broadcast_or_salted_join, join_dimension
from playtrail.operators.partitions import get_shuffle_partitions
from playtrail.storage.scratch import materialize, materialize_and_release

_SHUFFLE_KEY_BITS = 63


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a column and the relative weights of its values.

    Values are compared as strings. Null forms its own group and, like any value missing from
    ``weights``, gets the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, value: Column) -> Column:
        entries = (lit(item) for entry in self.weights.items() for item in entry)
        weight_map = create_map(*entries).cast("map<string, double>")
        return coalesce(try_element_at(weight_map, value), lit(float(self.default)))


@dataclass(frozen=True)
class MixRecipe:
    """Mix configuration: the hierarchy's ``levels`` in top-down order and the target size.

    The target is ``budget`` tokens or, if unset, ``scale`` times the corpus token count. No
    document is sampled more than ``max_epochs`` times, even if that leaves the mix under budget.
    """

    levels: Sequence[MixLevel]
    budget: int | None = None
    scale: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.budget or 0, self.scale) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a size that is not negative"
            )

    @property
    def path(self) -> list[str]:
        """The internal column name for each level."""
        return [f"level_{depth}" for depth in range(len(self.levels))]


def estimate_token_count() -> Column:
    """Estimate the token count without a tokenizer: word count plus one end-of-text token."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long") + 1


def mix_documents(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` once per zero-based ``epoch`` in which it is sampled.

    Sort a leaf by ``epoch`` and ``draw`` to get its sampling order. ``tokens`` is a document's
    token count, defaulting to :func:`estimate_token_count`; null or less than 1 counts as 1.
    Documents are never truncated: the one that crosses a leaf's budget is included if at least half
    of it fits. Rows with the same id and text are included or excluded together. Empty input
    returns an empty mix.
    """
    sizes = materialize(_get_document_sizes(docs, recipe, tokens))
    leaves = _allocate_leaf_budgets(sizes, recipe)
    cutoffs = _compute_sampling_cutoffs(sizes, leaves, recipe)

    keyed_docs = wrap_rows(docs, *_path_columns(recipe), _row_key_hash())
    whole_epochs = col("whole_epochs")
    is_in_prefix = _shuffle_key(recipe, whole_epochs) <= col("last_draw")
    num_copies = (whole_epochs + is_in_prefix.cast("int")).cast("int")
    sampled = (
        broadcast_or_salted_join(keyed_docs, cutoffs, recipe.path, ["identity"])
        .select(
            "*", posexplode(array_repeat(lit(0), num_copies)).alias("epoch", "filler")
        )
        .withColumn("draw", _shuffle_key(recipe, col("epoch")))
    )
    return unwrap_rows(sampled, "epoch", "draw")


def compute_leaf_budgets(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's values, available ``tokens`` and ``budget`` in :func:`mix_documents`."""
    leaves = _allocate_leaf_budgets(_get_document_sizes(docs, recipe, tokens), recipe)
    level_cols = (
        col(name).alias(level.column) for name, level in zip(recipe.path, recipe.levels)
    )
    return leaves.select(*level_cols, "tokens", "budget")


def _get_document_sizes(
    docs: DataFrame, recipe: MixRecipe, tokens: Column | None
) -> DataFrame:
    size = greatest(
        (estimate_token_count() if tokens is None else tokens).cast("long"), lit(1)
    )
    return docs.select(*_path_columns(recipe), _row_key_hash(), size.alias("tokens"))


def _allocate_leaf_budgets(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Allocate the budget top-down. Each intermediate DataFrame has one row per node of a level."""
    path = recipe.path
    leaf_totals = materialize(sizes.groupBy(*path).agg(F.sum("tokens").alias("tokens")))
    weights = [level.weight_of(col(name)) for name, level in zip(path, recipe.levels)]
    leaves = leaf_totals.where(array_min(array(*weights)) > 0)

    scaled_total = F.round(F.sum("tokens") * recipe.scale)
    nodes = leaf_totals.agg(
        coalesce(lit(recipe.budget), scaled_total).cast("long").alias("budget")
    )
    for depth, weight in enumerate(weights):
        parent_keys = path[:depth]
        node_keys = path[: depth + 1]
        children = leaves.groupBy(*node_keys).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("supply")
        )
        with_parent_budget = join_dimension(
            children.withColumn("weight", weight), nodes, parent_keys
        )
        nodes = _allocate_child_budgets(
            with_parent_budget, parent_keys, path[depth]
        ).select(*node_keys, "budget")
    return materialize_and_release(join_dimension(leaves, nodes, path), leaf_totals)


def _allocate_child_budgets(
    children: DataFrame, parent_keys: list[str], child_key: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's share of it, in whole tokens.

    Uses weighted water-filling: each child gets a common rate times its weight, capped at its
    ``supply``. With the children sorted in saturation order, each yields a candidate rate that
    assumes all earlier children are saturated. The actual rate is the maximum candidate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_rate = col("supply") / col("weight")
    saturation_window = sibling_window.orderBy(saturation_rate, child_key)
    reverse_window = sibling_window.orderBy(desc(saturation_rate), desc(child_key))
    rate = (col("budget") - _exclusive_cumsum("supply", saturation_window)) / F.sum(
        "weight"
    ).over(reverse_window)
    share = least("supply", F.max("rate").over(sibling_window) * col("weight"))
    # Round the running totals to preserve the sum of the shares.
    cumulative_share = F.round(F.sum("share").over(saturation_window))
    rounded_share = (
        cumulative_share - F.round(_exclusive_cumsum("share", saturation_window))
    ).cast("long")
    return (
        children.withColumn("rate", rate)
        .withColumn("share", share)
        .withColumn("budget", least(rounded_share, "supply"))
    )


def _compute_sampling_cutoffs(
    sizes: DataFrame, leaves: DataFrame, recipe: MixRecipe
) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and the ``last_draw`` cutoff for its partial epoch.

    To avoid sorting a whole leaf, its shuffle keys are split into at least as many range slices as
    there are partitions. Cumulative slice totals identify the slice in which the budget runs out,
    and only that slice is sorted.
    """
    path = recipe.path
    targets = leaves.select(
        *path,
        expr("budget div tokens").alias("whole_epochs"),
        (col("budget") % col("tokens")).alias("rest"),
    )
    slice_shift = _SHUFFLE_KEY_BITS - get_shuffle_partitions(sizes).bit_length()
    candidates = (
        broadcast_or_salted_join(
            sizes, targets.where(col("rest") > 0), path, ["identity"]
        )
        .withColumn("draw", _shuffle_key(recipe, col("whole_epochs")))
        .withColumn("slice", shiftright("draw", slice_shift))
    )
    slice_window = Window.partitionBy(*path).orderBy("slice")
    boundary_slices = materialize(
        candidates.groupBy(*path, "rest", "slice")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("room", col("rest") - _exclusive_cumsum("tokens", slice_window))
        .where(col("room").between(1, col("tokens")))
        .select(*path, "slice", "room")
    )
    shuffle_key_window = Window.partitionBy(*path).orderBy("draw")
    is_midpoint_in_budget = _exclusive_cumsum("tokens", shuffle_key_window) + col(
        "tokens"
    ) / 2 <= col("room")
    max_sampled_key = F.max(when(col("is_taken"), col("draw")))
    partial_epoch_cutoffs = (
        broadcast_or_salted_join(
            candidates, boundary_slices, [*path, "slice"], ["identity"]
        )
        .groupBy(*path, "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("is_taken", is_midpoint_in_budget)
        .groupBy(*path)
        .agg(coalesce(max_sampled_key, F.min("draw") - 1).alias("last_draw"))
    )
    cutoffs = join_dimension(targets, partial_epoch_cutoffs, path, "left").fillna(
        {"last_draw": -1}
    )
    return materialize_and_release(cutoffs.drop("rest"), sizes, leaves, boundary_slices)


def _path_columns(recipe: MixRecipe) -> list[Column]:
    columns = (col(level.column).cast("string") for level in recipe.levels)
    return [column.alias(name) for column, name in zip(columns, recipe.path)]


def _row_key_hash() -> Column:
    return xxhash64(row_key()).alias("identity")


def _shuffle_key(recipe: MixRecipe, epoch: Column) -> Column:
    """Return a document's non-negative pseudorandom sort key for an epoch."""
    return shiftrightunsigned(
        xxhash64("identity", lit(recipe.seed), epoch.cast("long")), 1
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))

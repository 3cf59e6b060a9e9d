"""Join strategies that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playtrail.operators.partitions import repartition_by_keys
from playtrail.storage.scratch import materialize

# Maximum number of narrow rows (ids and numbers) that any operator broadcasts.
MAX_BROADCAST_ROWS = 500_000
BROADCAST_ROWS_SETTING = "spark.playtrail.maxBroadcastRows"

# Maximum number of narrow rows per key that a salted join assigns to a single task.
HOT_KEY_ROWS = 100_000
HOT_KEY_ROWS_SETTING = "spark.playtrail.hotKeyRows"
_MAX_HOT_KEYS = 10_000

TILE_SIZE = 256


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Return the broadcast row limit configured in the Spark session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit, or a sort-merge join hint otherwise.

    Triggers a count unless ``row_count`` is provided.
    """
    row_count = df.count() if row_count is None else row_count
    return (
        broadcast(df) if row_count <= get_max_broadcast_rows(df) else df.hint("merge")
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``dimension`` to ``facts`` using null-safe equality on ``keys``.

    Null-safe keys also force a separate exchange on each side, even when it was just aggregated by
    the same keys. Adaptive query execution only splits skewed partitions in joins of that shape.

    With no join keys, ``dimension`` must be a single row, whose values are added to every fact row.
    """
    if not keys:
        return facts.withColumns(
            {c: dimension.select(c).scalar() for c in dimension.columns}
        )
    aliases = {key: f"looked_up_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined = facts.join(dimension.withColumnsRenamed(aliases), join_conditions, how)
    return joined.drop(*aliases.values())


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Run :func:`join_dimension`, spreading hot keys across tasks by a hash of ``salt_cols``.

    ``facts`` is counted first, so it should be materialized or cheap to read twice. A wide row may
    count as ``weight`` narrow rows. Only the dimension rows of hot keys are replicated.
    """
    threshold = int(
        facts.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    row_count = count("*") if weight is None else F.sum(weight)
    salts_per_key = facts.groupBy(*keys).agg(ceil(row_count / threshold).alias("salts"))
    hot_keys = (
        salts_per_key.where(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    if hot_keys.first() is None:
        return join_dimension(facts, dimension, keys, how)
    hot_key_salts = broadcast(materialize(hot_keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_dimension(df, hot_key_salts, keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salt_count = coalesce("salts", lit(1))
    salted_facts = with_salt(facts, pmod(xxhash64(*salt_cols), salt_count))
    salted_dimension = with_salt(dimension, explode(sequence(lit(0), salt_count - 1)))
    return join_dimension(salted_facts, salted_dimension, [*keys, "salt"], how).drop(
        "salt"
    )


def broadcast_or_salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow ``dimension`` if it is within the row limit, or use a salted join."""
    if dimension.count() <= get_max_broadcast_rows(dimension):
        return join_dimension(facts, broadcast(dimension), keys, how)
    return salted_lookup(facts, dimension, keys, salt_cols, how)


def with_country(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join ``profiles`` on ``user_id``, producing one row per matching profile.

    Unmatched rows get a null country. A null ``user_id`` never matches.
    """
    return join_dimension(
        df, profiles.where(col("user_id").isNotNull()), ["user_id"], "left"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    size: str,
    tile_size: int = TILE_SIZE,
    right_size: str | None = None,
) -> DataFrame:
    """Join on ``join_key``, splitting the matches of large keys into square tiles across tasks.

    Both sides must have the row count per key in their ``size`` column. If the right side's count
    differs, both sides must also have that count in their ``right_size`` column.
    """
    size_cols = {"tile_row": size, "tile_column": right_size or size}
    tile_counts = {
        axis: ceil(col(name) / tile_size) for axis, name in size_cols.items()
    }
    tile_keys = [join_key, *size_cols]

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis, pmod(xxhash64(*df.columns), tile_counts[hash_axis])
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), tile_counts[replica_axis] - 1))
        )
        return repartition_by_keys(replicated.drop(*size_cols.values()), *tile_keys)

    left_tiles = assign_tiles(left, "tile_row", "tile_column")
    right_tiles = assign_tiles(right, "tile_column", "tile_row")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(*size_cols)

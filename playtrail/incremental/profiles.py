"""Current and historical user countries, built from the initial profiles and later updates.

Updates arrive out of order. They are applied in ``changed_at`` order, with ties resolved by the
highest ``update_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from playtrail.functions.times import month_start
from playtrail.incremental.batches import Progress
from playtrail.operators.copies import deduplicate_by_max
from playtrail.operators.joins import broadcast_if_small, with_country
from playtrail.operators.sequences import forward_fill, with_neighbours
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_KEY, LISTENS
from playtrail.sources.listens import typed_listens
from playtrail.sources.profiles import read_profile_updates, read_user_countries
from playtrail.sources.tables import read_table, write_table
from playtrail.storage import folders
from playtrail.storage.partitioned import StagedTable, hash_partitioning
from playtrail.storage.scratch import create_scratch_folder

_SCHEMA = "user_id string, changed_at timestamp, update_id bigint, is_deleted boolean, country string"
_NUM_SHARDS = 8


class ProfileTable:
    """A merge-on-read table of profile versions, where each user's latest version is current.

    Batches only append versions, and :meth:`compact` drops the superseded ones. A deleted user
    keeps a tombstone row, which prevents an older, late-arriving update from restoring them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StagedTable(
            spark, path, _SCHEMA, hash_partitioning("user_id", _NUM_SHARDS)
        )

    def load(self, countries: DataFrame) -> None:
        """Create the table with each user's initial country."""
        self.table.create(_build_initial_versions(countries))

    def apply(self, updates: DataFrame) -> None:
        """Append each user's latest update if it is newer than their stored versions."""
        stored = self.table.read(self.table.partition_sizes(updates))
        updated_users = broadcast_if_small(updates.select("user_id").distinct())
        existing_versions = stored.join(updated_users, "user_id", "left_semi")
        latest_versions = deduplicate_by_max(
            existing_versions.unionByName(updates), ["user_id"]
        )
        self.table.append(latest_versions.subtract(existing_versions))

    def compact(self) -> None:
        """Rewrite the table, keeping only each user's latest version."""
        latest_versions = deduplicate_by_max(self.table.read(), ["user_id"])
        self.table.replace(self.table.partitions(), latest_versions)

    def present_users(self) -> DataFrame:
        """Return the non-deleted users with their current country and last update time."""
        active_users = deduplicate_by_max(self.table.read(), ["user_id"]).where(
            ~col("is_deleted")
        )
        return active_users.select("user_id", "country", "changed_at")


def upsert_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    num_batches: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Upsert updates into ``current_profiles``, batched by ``update_id``; return non-deleted users.

    Set ``compact`` periodically to drop superseded versions at the end of the run.
    """
    output_dir = output_dir or create_scratch_folder(spark, "profiles")
    profiles = ProfileTable(spark, folders.join_path(output_dir, "current_profiles"))
    progress = Progress(
        spark, folders.join_path(output_dir, "current_profiles.progress")
    )
    progress.run_once("export", profiles.load, read_user_countries(spark, data_dir))

    updates = read_profile_updates(spark, data_dir)
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        ids_per_batch = math.ceil((max_id - min_id + 1) / num_batches)
        batch_id = floor((col("update_id") - float(min_id)) / ids_per_batch)
        progress.run_batches(profiles.apply, updates, format_string("%06d", batch_id))
    if compact:
        profiles.compact()
    return profiles.present_users()


def build_country_history(countries: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period of a user in one country.

    ``valid_from`` is inclusive and null for the initial version; ``valid_to`` is exclusive and null
    for the current version. Periods in which the user is deleted are omitted.
    """
    state_cols = ["is_deleted", "country"]
    order_cols = ["changed_at", *state_cols]
    versions = (
        _build_initial_versions(countries)
        .drop("update_id")
        .unionByName(_deduplicate_updates(updates))
    )
    is_unchanged = struct(*state_cols) == struct(
        *(f"previous.{name}" for name in state_cols)
    )
    timelines = Timelines.split(versions, counted=updates)
    changes = (
        with_neighbours(timelines, order_cols)
        .where(~is_unchanged)
        .select(*versions.columns)
    )
    return (
        with_neighbours(changes, order_cols)
        .union()
        .where(~col("is_deleted"))
        .select(
            "user_id",
            "country",
            col("changed_at").alias("valid_from"),
            col("next.changed_at").alias("valid_to"),
            col("next").isNull().alias("is_current"),
        )
    )


def profile_country_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``country_history`` table of every user's validity periods."""
    country_history = build_country_history(
        read_user_countries(spark, data_dir), read_profile_updates(spark, data_dir)
    )
    output_dir = output_dir or create_scratch_folder(spark, "profiles")
    return write_table(
        country_history, folders.join_path(output_dir, "country_history")
    )


def plays_by_country_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly plays and distinct listeners by the user's country as of each listen."""
    updates = read_profile_updates(spark, data_dir)
    update_events = _deduplicate_updates(updates).select(
        "user_id",
        col("changed_at").alias("start_time"),
        struct("country").alias("edit"),
    )
    raw_listens = read_table(spark, data_dir, LISTENS)
    listens = typed_listens(raw_listens, ["user_id", "start_time"], having=LISTEN_KEY)
    events = Timelines.split(
        listens.unionByName(update_events, allowMissingColumns=True),
        counted=typed_listens(raw_listens, ["user_id"]).union(
            updates.select("user_id")
        ),
    )
    month = month_start("start_time").alias("month_start")
    plays = F.sum("copies").alias("plays")
    monthly_user_plays = forward_fill(events.with_copies(), "edit").transform(
        lambda df: df.groupBy("user_id", month, "edit").agg(plays)
    )
    country = coalesce("edit", struct("country"))["country"]
    return (
        with_country(monthly_user_plays.union(), read_user_countries(spark, data_dir))
        .groupBy("month_start", country.alias("country"))
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("distinct_users"),
        )
    )


def _build_initial_versions(countries: DataFrame) -> DataFrame:
    """Convert initial profiles to versions whose null ``changed_at`` sorts before every update."""
    return countries.withColumns(
        {
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
            "is_deleted": lit(False),
        }
    )


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep the update with the highest id per user and timestamp. Deletes get a null country."""
    country = when(~col("is_deleted"), col("country")).alias("country")
    return (
        updates.groupBy("user_id", "changed_at")
        .agg(max_by(struct("is_deleted", country), "update_id").alias("state"))
        .select("user_id", "changed_at", "state.*")
    )

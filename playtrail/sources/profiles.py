"""Read raw user profiles and profile updates, projected to user ID and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtrail.functions.text import empty_to_null, has_text
from playtrail.schemas import PROFILE_UPDATES, USER_PROFILES
from playtrail.sources.tables import read_table


def parse_profiles(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``user_id`` and ``country`` from raw rows and append ``passthrough_cols``."""
    return raw_df.select(
        empty_to_null("userid").alias("user_id"),
        empty_to_null("country").alias("country"),
        *passthrough_cols,
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all profile rows, including duplicate and conflicting records."""
    return parse_profiles(read_table(spark, data_dir, USER_PROFILES))


def resolve_user_countries(profiles: DataFrame) -> DataFrame:
    """Return one row per user, resolving conflicts to the lexicographically smallest country."""
    valid_profiles = profiles.where(col("user_id").isNotNull())
    return valid_profiles.groupBy("user_id").agg(F.min("country").alias("country"))


def read_user_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one country, possibly null, for each user with a profile."""
    return resolve_user_countries(read_profiles(spark, data_dir))


def read_profile_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read profile updates and deletes, dropping rows without a user ID."""
    raw_df = read_table(spark, data_dir, PROFILE_UPDATES).where(has_text("userid"))
    return parse_profiles(raw_df, "changed_at", "update_id", "is_deleted")

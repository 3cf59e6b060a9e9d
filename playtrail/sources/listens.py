"""Read raw listens, renaming columns, parsing timestamps and converting empty strings to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrail.functions.columns import evaluate_once
from playtrail.functions.text import empty_to_null, has_text
from playtrail.functions.times import parse_export_time
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_COLUMNS, LISTEN_FEED, LISTEN_KEY, LISTENS
from playtrail.sources.tables import read_table

# Maps each parsed column to its source column in the raw export.
RAW_COLUMN_NAMES = {
    "user_id": "userid",
    "start_time": "timestamp",
    "artist_id": "artid",
    "artist_name": "artname",
    "track_id": "traid",
    "track_name": "traname",
}


def typed_listens(
    raw: DataFrame, columns: Sequence[str] = LISTEN_COLUMNS, having: Sequence[str] = ()
) -> DataFrame:
    """Parse ``columns`` from raw listens, dropping rows with no value in any ``having`` column.

    Supports batch and streaming DataFrames. Columns not in ``RAW_COLUMN_NAMES``, such as the
    feed's ``received_at``, are passed through unchanged.
    """
    for name in having:
        raw = raw.where(has_text(RAW_COLUMN_NAMES[name]))
    listens = raw.select(
        *(_parse_column(name, name in having).alias(name) for name in columns)
    )
    return (
        listens.where(col("start_time").isNotNull())
        if "start_time" in having
        else listens
    )


def read_listens(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = LISTEN_COLUMNS,
    having: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Read and parse the listening history. By default, drop only listens without a track id."""
    return typed_listens(read_table(spark, data_dir, LISTENS), columns, having)


def read_complete_listens(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read user id, start time, track id and ``extra_columns`` for listens with a complete key."""
    return read_listens(
        spark, data_dir, (*LISTEN_KEY, *extra_columns), having=LISTEN_KEY
    )


def read_timelines(
    spark: SparkSession,
    data_dir: str,
    *extra_columns: str,
    having: Sequence[str] = LISTEN_KEY,
) -> Timelines:
    """Read user id, start time, track id and ``extra_columns``, split for per-user processing.

    Rows are split before parsing, so counting by user needs no timestamp parsing and each split's
    scan can skip the other split's row groups.
    """
    splits = Timelines.split(
        read_table(spark, data_dir, LISTENS), RAW_COLUMN_NAMES["user_id"]
    )
    return splits.transform(
        lambda raw: typed_listens(raw, (*LISTEN_KEY, *extra_columns), having)
    )


def read_complete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed listens that have a user id, start time and track id, including ``received_at``."""
    raw = read_table(spark, data_dir, LISTEN_FEED)
    return typed_listens(raw, (*LISTEN_COLUMNS, "received_at"), having=LISTEN_KEY)


def _parse_column(name: str, is_non_empty: bool) -> Column:
    if name not in RAW_COLUMN_NAMES:
        return col(name)
    if name == "start_time":
        return evaluate_once(parse_export_time(RAW_COLUMN_NAMES[name]))
    return (
        col(RAW_COLUMN_NAMES[name])
        if is_non_empty
        else empty_to_null(RAW_COLUMN_NAMES[name])
    )

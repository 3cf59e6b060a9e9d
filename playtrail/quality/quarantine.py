"""Quarantine listens that fail input validation so a run can continue with the valid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    coalesce,
    col,
    lit,
    unix_micros,
    when,
)

from playtrail.functions.text import has_text
from playtrail.functions.times import start_of_day
from playtrail.schemas import LISTEN_COLUMNS, LISTENS
from playtrail.settings import (
    EARLIEST_LISTEN,
    LATEST_LISTEN,
    MAX_DELAY_SECONDS,
    MAX_TRACK_NAME_LENGTH,
)
from playtrail.sources.listens import typed_listens
from playtrail.sources.tables import read_table, write_table
from playtrail.storage import folders
from playtrail.storage.scratch import create_scratch_folder

_RAW_COLUMNS = ("userid", "timestamp", "traid", "traname")


def listen_error_conditions() -> dict[str, Column]:
    """Return named error conditions for parsed listens. Requires the raw ``timestamp`` column."""
    has_raw_timestamp = coalesce(has_text("timestamp"), lit(False))
    start_time = col("start_time")
    return {
        "missing_user": col("user_id").isNull(),
        "missing_time": ~has_raw_timestamp,
        "bad_time": has_raw_timestamp & start_time.isNull(),
        "time_out_of_range": ~start_time.between(
            start_of_day(EARLIEST_LISTEN), start_of_day(LATEST_LISTEN)
        ),
        "missing_track_id": col("track_id").isNull(),
        "missing_track_name": col("track_name").isNull(),
        "long_track_name": char_length("track_name") > MAX_TRACK_NAME_LENGTH,
    }


def timing_error_conditions(
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> dict[str, Column]:
    """Return conditions for listens received after the allowed delay or before their event time."""
    delay_micros = unix_micros("received_at") - unix_micros("start_time")
    return {
        "late": delay_micros > max_delay_seconds * 1_000_000,
        "early": delay_micros < 0,
    }


def error_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the error conditions a row matches, in the given order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def has_validation_error(conditions: Mapping[str, Column]) -> Column:
    """Return whether a row matches any error condition. The result is never null."""
    return coalesce(*(when(cond, True) for cond in conditions.values()), lit(False))


def get_valid_listens(raw: DataFrame) -> DataFrame:
    """Return the parsed listens that pass validation."""
    complete = typed_listens(raw, (*LISTEN_COLUMNS, "timestamp"), having=LISTEN_COLUMNS)
    return complete.where(~has_validation_error(listen_error_conditions())).select(
        *LISTEN_COLUMNS
    )


def get_rejected_listens(raw: DataFrame) -> DataFrame:
    """Return invalid listens with their unmodified raw values and their errors in ``reasons``."""
    conditions = listen_error_conditions()
    rejected = typed_listens(raw, (*LISTEN_COLUMNS, *_RAW_COLUMNS)).where(
        has_validation_error(conditions)
    )
    return rejected.select(*_RAW_COLUMNS, error_reasons(conditions).alias("reasons"))


def quarantine_listens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``accepted`` and ``quarantine`` tables and return the quarantined rows."""
    output_dir = output_dir or create_scratch_folder(spark, "quarantine")
    raw = read_table(spark, data_dir, LISTENS)
    write_table(get_valid_listens(raw), folders.join_path(output_dir, "accepted"))
    return write_table(
        get_rejected_listens(raw), folders.join_path(output_dir, "quarantine")
    )

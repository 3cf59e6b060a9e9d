"""Ingest the feed into a typed table and monitor its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from playtrail.functions.times import utc_date
from playtrail.quality.quarantine import (
    error_reasons,
    has_validation_error,
    listen_error_conditions,
    timing_error_conditions,
)
from playtrail.schemas import LISTEN_COLUMNS
from playtrail.sources.listens import typed_listens
from playtrail.storage import folders
from playtrail.storage.partitioned import StagedTable, by_month
from playtrail.streaming.feed import (
    LISTEN_WATERMARK,
    REPLAY_BATCHES,
    deduplicate_listen_stream,
    build_foreach_batch_writer,
    replay,
)

_LANDED_SCHEMA = "user_id string, start_time timestamp, track_id string, track_name string, delivery_id bigint"
_REJECTION_REASONS = ("missing_user", "missing_time", "bad_time", "missing_track_id")
_QUALITY_SCHEMA = (
    "hour_start timestamp, deliveries bigint, missing_user bigint, missing_time bigint, "
    "time_out_of_range bigint, missing_track_id bigint, bad_track_name bigint, late bigint, "
    "early bigint, fault_share double"
)


class ListenIngest:
    """Appends deduplicated, valid, on-time listens to ``landed`` and invalid rows to ``rejected``.

    Validation runs before deduplication, so a rejected delivery never suppresses a valid one.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.landed_dir = folders.join_path(output_dir, "landed")
        self.rejected_dir = folders.join_path(output_dir, "rejected")

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        listens = typed_listens(deliveries, (*LISTEN_COLUMNS, *deliveries.columns))
        listen_errors = listen_error_conditions()
        error_conditions = {
            name: listen_errors[name] for name in _REJECTION_REASONS
        } | timing_error_conditions()
        valid_df = listens.where(~has_validation_error(error_conditions)).select(
            *LISTEN_COLUMNS, "delivery_id"
        )
        rejected_df = listens.where(has_validation_error(error_conditions)).select(
            *deliveries.columns, error_reasons(error_conditions).alias("reasons")
        )
        return [
            _build_daily_writer(
                deduplicate_listen_stream(valid_df), "start_time", self.landed_dir
            ),
            _build_daily_writer(rejected_df, "received_at", self.rejected_dir),
        ]

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(_LANDED_SCHEMA).parquet(self.landed_dir).drop("day")
        )


class QualityMonitor:
    """Maintains ``hourly_quality``, a table of delivery and error counts per arrival hour."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = folders.join_path(output_dir, "hourly_quality")
        self.report = StagedTable(spark, path, _QUALITY_SCHEMA, by_month("hour_start"))

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        listen_errors = listen_error_conditions()
        error_conditions = {
            "missing_user": listen_errors["missing_user"],
            "missing_time": listen_errors["missing_time"] | listen_errors["bad_time"],
            "time_out_of_range": listen_errors["time_out_of_range"],
            "missing_track_id": listen_errors["missing_track_id"],
            "bad_track_name": listen_errors["missing_track_name"]
            | listen_errors["long_track_name"],
            **timing_error_conditions(),
        }
        hourly_metrics = (
            typed_listens(deliveries, (*LISTEN_COLUMNS, "timestamp", "received_at"))
            .withWatermark("received_at", LISTEN_WATERMARK)
            .groupBy(window("received_at", "1 hour"))
            .agg(
                count("*").alias("deliveries"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in error_conditions.items()
                ),
                avg(has_validation_error(error_conditions).cast("int")).alias(
                    "fault_share"
                ),
            )
            .select(
                col("window.start").alias("hour_start"),
                "deliveries",
                *error_conditions,
                "fault_share",
            )
        )
        return [
            build_foreach_batch_writer(
                hourly_metrics,
                self._store,
                folders.sibling_path(self.report.path, ".checkpoint"),
            )
        ]

    def result(self) -> DataFrame:
        return self.report.read()

    def _store(self, hourly_metrics: DataFrame, _: int) -> None:
        self.report.upsert(hourly_metrics, ["hour_start"])


def stream_ingest_listens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return each valid, on-time listen exactly once."""
    return replay(ListenIngest, spark, data_dir, output_dir, batches)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return error counts and the invalid-row rate per arrival hour."""
    return replay(QualityMonitor, spark, data_dir, output_dir, batches)


def _build_daily_writer(
    stream: DataFrame, timestamp_col: str, output_dir: str
) -> DataStreamWriter:
    writer = stream.withColumn("day", utc_date(timestamp_col)).writeStream.format(
        "parquet"
    )
    checkpoint_dir = folders.sibling_path(output_dir, ".checkpoint")
    return writer.partitionBy("day").options(
        path=output_dir, checkpointLocation=checkpoint_dir
    )

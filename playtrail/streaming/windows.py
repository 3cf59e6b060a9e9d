"""Streaming aggregations over event-time windows, including windows that are still open."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from playtrail.functions.times import SECONDS_PER_HOUR, time_bucket
from playtrail.operators.copies import count_copies
from playtrail.operators.joins import broadcast_if_small, with_country
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.spans import prefilter_by_users
from playtrail.schemas import LISTEN_KEY
from playtrail.settings import TOP_SONGS
from playtrail.sources.profiles import read_user_countries
from playtrail.storage import folders
from playtrail.storage.partitioned import (
    BatchLog,
    PartitionedTable,
    StagedTable,
    by_day,
    by_month,
)
from playtrail.storage.scratch import materialize
from playtrail.streaming.feed import (
    REPLAY_BATCHES,
    deduplicate_listen_stream,
    build_foreach_batch_writer,
    replay,
    filter_on_time_listens,
)

_HOURLY_SCHEMA = (
    "hour_start timestamp, country string, plays bigint, distinct_users bigint"
)
_LISTENER_SCHEMA = "hour_start timestamp, user_id string, batch string"


class HourlyCountryPlays:
    """Maintains ``hourly_plays``: exact play and distinct listener counts by hour and country.

    Each batch logs the listeners first seen in their hour and its delta for each metric. The
    published metrics are the sums of those deltas, so listener rows are never rewritten.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, countries: DataFrame
    ) -> None:
        self.countries = materialize(countries)
        path = folders.join_path(output_dir, "hourly_plays")
        partitioning = by_day("hour_start")
        self.figures = PartitionedTable(spark, path, _HOURLY_SCHEMA, partitioning)
        self.additions = BatchLog(
            spark,
            folders.sibling_path(path, ".additions"),
            f"{_HOURLY_SCHEMA}, batch string",
            partitioning,
        )
        self.listeners = BatchLog(
            spark,
            folders.sibling_path(path, ".listeners"),
            _LISTENER_SCHEMA,
            partitioning,
        )

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        hour_start = timestamp_seconds(
            time_bucket("start_time", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start")
        listens = filter_on_time_listens(deliveries).select(hour_start, "user_id")
        return [
            build_foreach_batch_writer(
                listens,
                self._store,
                folders.sibling_path(self.figures.path, ".checkpoint"),
            )
        ]

    def result(self) -> DataFrame:
        return self.figures.read()

    def _store(self, listens: DataFrame, batch_id: int) -> None:
        join_keys = ["hour_start", "user_id"]
        batch_label = str(batch_id)
        counts = materialize(count_copies(listens))
        days = self.figures.partition_sizes(counts)
        if not days:
            return
        hours = counts.select(unix_seconds("hour_start")).distinct().collect()
        in_batch_hours = col("hour_start").isin(
            [timestamp_seconds(lit(hour)) for (hour,) in hours]
        )
        previous_listeners = self.listeners.read(days).where(
            in_batch_hours & (col("batch") != batch_label)
        )
        seen_listeners = previous_listeners.join(
            broadcast_if_small(counts), join_keys, "left_semi"
        )
        flagged_counts = materialize(counts.join(seen_listeners, join_keys, "left"))

        is_new = col("batch").isNull()
        batch_deltas = (
            with_country(flagged_counts, prefilter_by_users(self.countries, counts))
            .groupBy("hour_start", "country")
            .agg(
                F.sum("copies").alias("plays"), count_if(is_new).alias("distinct_users")
            )
        )
        self.listeners.add(flagged_counts.where(is_new).select(*join_keys), batch_label)
        self.additions.add(batch_deltas, batch_label)
        sum_exprs = (F.sum(name).alias(name) for name in ("plays", "distinct_users"))
        logged_deltas = self.additions.read(days)
        self.figures.overwrite(
            logged_deltas.groupBy("hour_start", "country").agg(*sum_exprs)
        )


class TrendingTracks:
    """Maintains ``trending``: the top tracks per 24-hour window, sliding every six hours.

    Counts never decrease, so a track can enter a ranking only in a batch that raises its count.
    Each batch therefore ranks only the updated counts together with the stored top tracks.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, size: int = TOP_SONGS
    ) -> None:
        self.size = size
        self.rankings = StagedTable(
            spark,
            folders.join_path(output_dir, "trending"),
            "window_start timestamp, track_rank int, track_id string, plays bigint",
            by_month("window_start"),
        )

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        counts = (
            deduplicate_listen_stream(
                filter_on_time_listens(deliveries).select(*LISTEN_KEY, "delivery_id")
            )
            .groupBy(window("start_time", "24 hours", "6 hours"), "track_id")
            .agg(count("*").alias("plays"))
            .select(col("window.start").alias("window_start"), "track_id", "plays")
        )
        return [
            build_foreach_batch_writer(
                counts,
                self._store,
                folders.sibling_path(self.rankings.path, ".checkpoint"),
            )
        ]

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _store(self, counts: DataFrame, _: int) -> None:
        months = list(self.rankings.partition_sizes(counts))
        if months:
            latest_counts = (
                counts.unionByName(self.rankings.read(months).drop("track_rank"))
                .groupBy("window_start", "track_id")
                .agg(F.max("plays").alias("plays"))
            )
            order_by = [desc("plays"), "track_id"]
            top_tracks = top_n_rows(
                latest_counts, order_by, self.size, ["window_start"], "track_rank"
            )
            self.rankings.replace(months, top_tracks)


def stream_hourly_country_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed and count on-time plays and distinct listeners by hour and country."""
    make_job = partial(
        HourlyCountryPlays, countries=read_user_countries(spark, data_dir)
    )
    return replay(make_job, spark, data_dir, output_dir, batches)


def stream_trending_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return the top ten tracks per sliding 24-hour window.

    Only deduplicated, on-time listens are counted.
    """
    return replay(TrendingTracks, spark, data_dir, output_dir, batches)

"""Streaming jobs that maintain sessions and the top songs chart from the live feed.

Spark's session windows emit a session only once it is closed, process each user in a single task,
and can count distinct tracks only by keeping them all in one state row. These jobs avoid those
limitations by merging each micro-batch into a session table instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import DataStreamWriter

from playtrail.incremental.sessions import SessionTable
from playtrail.operators.longest import length_order
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.songs import build_song_chart
from playtrail.operators.spans import (
    SPAN_COLUMNS,
    time_bucket_id,
    sessionize_spans,
    prefilter_by_users,
    session_id,
)
from playtrail.schemas import LISTEN_KEY, SONG_KEY
from playtrail.settings import DEFAULT_CHART_CONFIG, SESSION_GAP_SECONDS, ChartRules
from playtrail.sources.listens import typed_listens
from playtrail.storage import folders, tsv
from playtrail.storage.partitioned import BatchLog, Partitioning, by_day, by_month
from playtrail.storage.scratch import materialize
from playtrail.streaming.feed import (
    REPLAY_BATCHES,
    build_foreach_batch_writer,
    replay,
    filter_on_time_listens,
)

BATCHES_PER_COMPACTION = 200

_LOG_SCHEMA = (
    "user_id string, track_id string, track_name string, start_time timestamp, copies bigint, "
    "batch string"
)
_CHART_SCHEMA = "track_id string, track_name string, plays bigint, distinct_users bigint, song_rank int"


class LiveSessions:
    """Maintains ``live_sessions``: sessions of on-time listens, including open sessions."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        self.path = folders.join_path(output_dir, "live_sessions")
        self.sessions = _open_session_table(spark, self.path, by_day, gap_seconds)

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        checkpoint_path = folders.sibling_path(self.path, ".checkpoint")
        return [
            build_foreach_batch_writer(
                filter_on_time_listens(deliveries), self._store, checkpoint_path
            )
        ]

    def result(self) -> DataFrame:
        return self.sessions.read().drop("history_sessions")

    def _store(self, listens: DataFrame, batch_id: int) -> None:
        _merge_batch(self.sessions, listens, batch_id)


class LiveTopSongs:
    """Republishes ``live_top_songs`` after each batch, including all late-arriving listens."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: ChartRules = DEFAULT_CHART_CONFIG,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.path = folders.join_path(output_dir, "live_top_songs")
        self.sessions = _open_session_table(
            spark,
            folders.sibling_path(self.path, ".sessions"),
            by_month,
            rules.gap_seconds,
        )

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        listens = typed_listens(deliveries, having=LISTEN_KEY)
        return [
            build_foreach_batch_writer(
                listens, self._publish, folders.sibling_path(self.path, ".checkpoint")
            )
        ]

    def result(self) -> DataFrame:
        folders.make_folder(self.spark, self.path)
        return tsv.read_tsv(self.spark, self.path, _CHART_SCHEMA)

    def _publish(self, listens: DataFrame, batch_id: int) -> None:
        _merge_batch(self.sessions, listens, batch_id)
        session_listens = self.sessions.listens_of(
            materialize(self._longest_sessions().select(*SPAN_COLUMNS))
        )
        # Materialize the new chart so that it is ready before the published one is removed.
        chart = materialize(build_song_chart(session_listens, self.rules.top_songs))
        tsv.write_report(chart, self.path, ["song_rank"])

    def _longest_sessions(self) -> DataFrame:
        """Return the longest sessions with their IDs.

        Late listens renumber sessions, so IDs are assigned here, for candidate users only.
        """
        candidates = self._contenders()
        user_sessions = self.sessions.read(
            lambda df: prefilter_by_users(df, candidates)
        )
        sessions_with_ids = sessionize_spans(
            user_sessions, self.rules.gap_seconds
        ).withColumn("session_id", session_id())
        return top_n_rows(sessions_with_ids, length_order(), self.rules.top_sessions)

    def _contenders(self) -> DataFrame:
        """Return the top sessions by track count, including all ties at the cutoff.

        Track counts never decrease, so the previous batch's cutoff lets the scan skip nearly all
        rows. A full scan is needed only when top sessions have merged and too few meet the cutoff.
        """
        cutoff_path = folders.sibling_path(self.path, ".bar")
        top_n = self.rules.top_sessions

        def read_candidates(min_tracks: int) -> DataFrame:
            return self.sessions.read(
                lambda df: df.where(col("tracks_count") >= min_tracks)
            )

        candidates = materialize(
            read_candidates(int(folders.read_text_file(self.spark, cutoff_path) or 0))
        )
        if candidates.count() < top_n:
            candidates = materialize(read_candidates(0))
        top_sessions = top_n_rows(candidates, [desc("tracks_count")], top_n)
        cutoff = top_sessions.agg(F.min("tracks_count")).first()[0] or 0
        folders.write_text_file(self.spark, cutoff_path, str(cutoff))
        return candidates.where(col("tracks_count") >= cutoff)


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the feed and sessionize on-time listens, with play and exact distinct track counts."""
    return replay(LiveSessions, spark, data_dir, output_dir, batches)


def stream_top_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed and return the final published chart."""
    return replay(LiveTopSongs, spark, data_dir, output_dir, batches)


def _open_session_table(
    spark: SparkSession,
    path: str,
    partition_by: Callable[[str], Partitioning],
    gap_seconds: int,
) -> SessionTable:
    log = BatchLog(
        spark,
        folders.sibling_path(path, ".plays"),
        _LOG_SCHEMA,
        partition_by("start_time"),
    )
    return SessionTable(path, log, partition_by, gap_seconds)


def _merge_batch(sessions: SessionTable, listens: DataFrame, batch_id: int) -> None:
    """Log a batch and merge it into the session table. Both steps are safe to retry."""
    # A time bucket never spans sessions, so a song's plays in a bucket can be logged as one row.
    plays = listens.groupBy(
        "user_id", *SONG_KEY, time_bucket_id(sessions.gap_seconds)
    ).agg(F.min("start_time").alias("start_time"), count("*").alias("copies"))
    sessions.log.add(plays.drop("cell"), str(batch_id))
    sessions.absorb(listens)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        sessions.compact()

"""Incremental sessionization: new and late-arriving listens create, extend and merge sessions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from playtrail.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    build_day_filter,
    week_start,
)
from playtrail.incremental.batches import Progress
from playtrail.incremental.history import ListenHistory
from playtrail.operators.copies import deduplicate_by_max
from playtrail.operators.joins import broadcast_if_small
from playtrail.operators.sessions import compute_session_lengths
from playtrail.operators.songs import count_plays
from playtrail.operators.spans import (
    SPAN_COLUMNS,
    aggregate_bucket_spans,
    merge_spans,
    join_sessions,
)
from playtrail.operators.timelines import Timelines
from playtrail.schemas import LISTEN_KEY
from playtrail.settings import SESSION_GAP_SECONDS
from playtrail.sources.listens import read_complete_feed, read_complete_listens
from playtrail.storage import folders
from playtrail.storage.partitioned import (
    PartitionedTable,
    Partitioning,
    StagedTable,
    by_month,
)
from playtrail.storage.scratch import materialize, create_scratch_folder

_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, is_outgrown boolean, "
    "plays bigint, tracks_count bigint, history_sessions bigint"
)
_COUNT_COLUMNS = ("plays", "tracks_count", "history_sessions")


class SessionTable:
    """Sessions built from ``log``, each stored in every ``period`` partition that it overlaps.

    The log is partitioned on ``start_time`` by the same period. Each log row represents one listen,
    or ``copies`` listens if that column exists. ``history_sessions`` is the number of sessions from
    the initial build that a session contains.

    Batches are append-only. Sessions never shrink, so among rows with the same bounds, the one with
    the most plays is current until an ``is_outgrown`` tombstone marks the session as superseded.
    """

    def __init__(
        self,
        path: str,
        log: PartitionedTable,
        period: Callable[[str], Partitioning],
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        self.table = StagedTable(
            log.spark, path, _SCHEMA, Partitioning("period", col("period"))
        )
        self.log = log
        self.period = period
        self.gap_seconds = gap_seconds

    def build(self) -> None:
        """Create the session table from the initial log, which must have one listen per row."""
        listens = Timelines.split(self.log.read().select(*LISTEN_KEY))
        sessions = compute_session_lengths(listens, self.gap_seconds)
        initial_sessions = sessions.withColumn("history_sessions", lit(1).cast("long"))
        self.table.create(self._filed(initial_sessions))

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read current sessions. ``prefilter`` may filter stored rows by user or minimum count."""
        return _get_current_sessions(prefilter(self.table.read()))

    def absorb(self, new_listens: DataFrame) -> None:
        """Update the table with listens that have already been appended to the log.

        The new listens' spans are merged with the same users' sessions in the surrounding hours.
        Counts for the affected sessions are recomputed from the log rows for the days they cover,
        which makes this operation idempotent.
        """
        spans = materialize(aggregate_bucket_spans(new_listens, self.gap_seconds))
        nearby_sessions = materialize(self._sessions_near(spans))
        merged_sessions = materialize(
            merge_spans(
                nearby_sessions.unionByName(spans, allowMissingColumns=True),
                self.gap_seconds,
                history_sessions=coalesce(F.sum("history_sessions"), lit(0)),
                is_changed=count("cell") > 0,
            )
        )
        changed = merged_sessions.where("is_changed").select(
            *SPAN_COLUMNS, "history_sessions"
        )
        listens = self.listens_of(changed)
        recomputed = listens.groupBy(*changed.columns).agg(
            count_plays(listens), count_distinct("track_id").alias("tracks_count")
        )
        upserts = recomputed.join(
            nearby_sessions, [*SPAN_COLUMNS, "plays"], "left_anti"
        )
        superseded = nearby_sessions.join(
            merged_sessions, list(SPAN_COLUMNS), "left_anti"
        )
        self.table.append(
            self._filed(upserts).union(self._filed(superseded, is_outgrown=True))
        )

    def compact(self) -> None:
        """Rewrite the partitions that contain superseded sessions, keeping only current rows."""
        superseded = self._filed(self.table.read().where("is_outgrown"))
        if periods := list(self.table.partition_sizes(superseded)):
            current = self._filed(_get_current_sessions(self.table.read(periods)))
            self.table.replace(periods, current.where(col("period").isin(periods)))

    def listens_of(self, sessions: DataFrame) -> DataFrame:
        """Return the log rows in the materialized ``sessions``, joined with the session columns."""
        periods = self._periods_by_day(sessions)
        listens = self.log.read(periods.values()).where(
            build_day_filter("start_time", periods)
        )
        return join_sessions(listens, sessions)

    def _sessions_near(self, spans: DataFrame) -> DataFrame:
        """Return the sessions that share a user and hour with a span padded by the session gap."""
        user_hours = spans.select(
            "user_id",
            _explode_time_buckets(SECONDS_PER_HOUR, self.gap_seconds).alias("hour"),
        ).distinct()
        stored = self.table.read(self._periods_by_day(spans, self.gap_seconds).values())
        matched = stored.withColumn(
            "hour", _explode_time_buckets(SECONDS_PER_HOUR)
        ).join(broadcast_if_small(user_hours), ["user_id", "hour"], "left_semi")
        return _get_current_sessions(matched.drop("hour"))

    def _periods_by_day(self, spans: DataFrame, padding: int = 0) -> dict[int, str]:
        return dict(
            self._by_day(spans, padding).select("day", "period").distinct().collect()
        )

    def _filed(self, sessions: DataFrame, is_outgrown: bool = False) -> DataFrame:
        """Explode each session into one row per period, taken from its first day in that period."""
        session_days = self._by_day(sessions).withColumn(
            "eve", timestamp_seconds(col("day") * SECONDS_PER_DAY - 1)
        )
        is_start_day = col("eve") < col("session_start")
        first_days = session_days.where(
            is_start_day | (self.period("eve").value != col("period"))
        )
        return first_days.select(
            *SPAN_COLUMNS,
            lit(is_outgrown).alias("is_outgrown"),
            *_COUNT_COLUMNS,
            "period",
        )

    def _by_day(self, spans: DataFrame, padding: int = 0) -> DataFrame:
        return (
            spans.withColumn("day", _explode_time_buckets(SECONDS_PER_DAY, padding))
            .withColumn("midnight", timestamp_seconds(col("day") * SECONDS_PER_DAY))
            .withColumn("period", self.period("midnight").value)
        )


def incremental_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    compact: bool = False,
) -> DataFrame:
    """Build the ``sessions`` table from history, apply the feed in weekly batches, and return it.

    Listens that were logged or delivered more than once are deduplicated. Set ``compact``
    periodically to drop superseded sessions at the end of the run.
    """
    output_dir = output_dir or create_scratch_folder(spark, "sessions")
    history = ListenHistory(spark, folders.join_path(output_dir, "session_listens"))
    sessions = SessionTable(
        folders.join_path(output_dir, "sessions"), history.table, by_month, gap_seconds
    )

    def initialize_tables(listens: DataFrame) -> None:
        history.load(listens)
        sessions.build()

    def apply_batch(batch: DataFrame) -> None:
        history.merge(batch)
        sessions.absorb(batch)

    progress = Progress(spark, folders.join_path(output_dir, "sessions.progress"))
    progress.run_once(
        "export",
        initialize_tables,
        read_complete_listens(spark, data_dir, "track_name"),
    )
    progress.run_batches(
        apply_batch, read_complete_feed(spark, data_dir), week_start("received_at")
    )
    if compact:
        sessions.compact()
    return sessions.read()


def _get_current_sessions(versions: DataFrame) -> DataFrame:
    return (
        deduplicate_by_max(versions, SPAN_COLUMNS)
        .where(~col("is_outgrown"))
        .drop("is_outgrown")
    )


def _explode_time_buckets(bucket_seconds: int, padding: int = 0) -> Column:
    """Explode a span, extended by ``padding`` seconds at each end, into one row per time bucket."""
    start = unix_seconds("session_start") - padding
    end = unix_seconds("session_end") + padding
    return explode(sequence(floor(start / bucket_seconds), floor(end / bucket_seconds)))

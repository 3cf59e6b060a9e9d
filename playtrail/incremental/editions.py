"""Weekly chart snapshots, each based on the data received by the end of its week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit

from playtrail.functions.aggregates import content_digest
from playtrail.functions.times import week_start
from playtrail.operators.copies import collapse_duplicates
from playtrail.operators.longest import top_sessions_by_tracks
from playtrail.operators.partitions import repartition_if_large
from playtrail.operators.songs import build_song_chart
from playtrail.operators.spans import (
    aggregate_bucket_spans,
    find_sessions,
    merge_spans,
    join_sessions,
)
from playtrail.schemas import LISTEN_COLUMNS, LISTEN_FEED, LISTENS
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.listens import read_complete_feed, read_complete_listens
from playtrail.sources.tables import read_table
from playtrail.storage import folders, tsv
from playtrail.storage.scratch import materialize, create_scratch_folder

SNAPSHOT_SCHEMA = (
    "week_start date, track_id string, track_name string, plays bigint, distinct_users bigint, "
    "song_rank int"
)
_SNAPSHOT_KEY = ["week_start"]


def compute_chart_snapshots(
    history: DataFrame, feed: DataFrame, weeks: Sequence[date], rules: ChartRules
) -> DataFrame:
    """Compute a chart per ``week_start`` from the history and the feed as of that week's end.

    The history is sessionized once, regardless of the number of weeks. Duplicates affect neither
    session bounds nor distinct track counts, so only the top sessions' listens are deduplicated.
    """
    gap_seconds = rules.gap_seconds
    feed_listens = feed.select(
        *LISTEN_COLUMNS, week_start("received_at").alias("known_from")
    )
    listens = history.unionByName(feed_listens, allowMissingColumns=True)
    is_in_snapshot = coalesce(col("known_from") <= col("week_start"), lit(True))

    def get_listens(sessions: DataFrame) -> DataFrame:
        return join_sessions(listens, sessions).where(is_in_snapshot)

    feed_spans = aggregate_bucket_spans(feed_listens, gap_seconds, ["known_from"])
    spans = find_sessions(history, gap_seconds).unionByName(
        feed_spans, allowMissingColumns=True
    )
    snapshot_spans = (
        repartition_if_large(spans, "user_id")
        .withColumn("week_start", explode(lit(sorted(set(weeks)))))
        .where(is_in_snapshot)
    )
    sessions = merge_spans(snapshot_spans, gap_seconds, _SNAPSHOT_KEY)
    top_sessions = top_sessions_by_tracks(
        sessions, get_listens, rules.top_sessions, _SNAPSHOT_KEY
    )
    deduped_listens = collapse_duplicates(get_listens(top_sessions), per=_SNAPSHOT_KEY)
    return build_song_chart(deduped_listens, rules.top_songs, _SNAPSHOT_KEY)


def refresh_top_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weeks: Sequence[date] | None = None,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish weekly snapshots to ``editions/<Monday>`` and return all published snapshots.

    By default, every week with deliveries is published unless it already has a snapshot built from
    the same history, deliveries and rules. Pass Mondays as ``weeks`` to republish only those weeks.
    """
    snapshot_dir = folders.join_path(
        output_dir or create_scratch_folder(spark, "editions"), "editions"
    )
    progress_dir = folders.sibling_path(snapshot_dir, ".progress")
    raw_history, raw_feed = (
        read_table(spark, data_dir, table) for table in (LISTENS, LISTEN_FEED)
    )
    history_digest = raw_history.agg(content_digest(LISTENS.required)).first()[0]
    by_week = raw_feed.groupBy(week_start("received_at"))
    weekly_digests = dict(
        sorted(by_week.agg(content_digest(LISTEN_FEED.required)).collect())
    )

    def build_fingerprint(week: date) -> str:
        feed_digests = [
            digest for monday, digest in weekly_digests.items() if monday <= week
        ]
        return f"history {history_digest}, deliveries {feed_digests}, {rules}"

    def is_published(week: date) -> bool:
        return folders.read_text_file(
            spark, folders.join_path(progress_dir, str(week))
        ) == build_fingerprint(week)

    if weeks is None:
        weeks = [week for week in weekly_digests if not is_published(week)]
    if weeks:
        history = read_complete_listens(spark, data_dir, "track_name")
        feed = read_complete_feed(spark, data_dir)
        snapshots = materialize(compute_chart_snapshots(history, feed, weeks, rules))
        for week in weeks:
            snapshot = snapshots.where(col("week_start") == week)
            # Clear the marker first so a partially rewritten snapshot does not count as published.
            folders.write_text_file(spark, folders.join_path(progress_dir, str(week)))
            tsv.write_report(
                snapshot, folders.join_path(snapshot_dir, str(week)), ["song_rank"]
            )
            folders.write_text_file(
                spark,
                folders.join_path(progress_dir, str(week)),
                build_fingerprint(week),
            )

    folders.make_folder(spark, snapshot_dir)
    return tsv.read_tsv(spark, snapshot_dir, SNAPSHOT_SCHEMA)

"""The listening history table, deduplicated across repeated deliveries."""

from __future__ import annotations

from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, struct

from playtrail.functions.times import (
    SECONDS_PER_DAY,
    build_day_filter,
    time_bucket,
    utc_date,
)
from playtrail.incremental.batches import Progress
from playtrail.operators.copies import collapse_duplicates
from playtrail.operators.joins import get_max_broadcast_rows
from playtrail.schemas import LISTEN_KEY
from playtrail.sources.listens import read_complete_feed, read_complete_listens
from playtrail.storage import folders
from playtrail.storage.partitioned import PartitionedTable, by_month
from playtrail.storage.scratch import create_scratch_folder

_SCHEMA = (
    "user_id string, start_time timestamp, track_id string, track_name string, "
    "received_at timestamp"
)


class ListenHistory:
    """An append-only table with one row per user, start time and track.

    ``received_at`` is the time of the first delivery, or null for listens from the initial export.
    The table is partitioned by month: late-arriving data touches most dates, so finer partitions
    would only create more small files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, _SCHEMA, by_month("start_time"))

    def load(self, listens: DataFrame) -> None:
        """Initialize the history with the deduplicated listens of an export."""
        deduped_listens = collapse_duplicates(listens)
        self.table.create(
            deduped_listens.withColumn("received_at", lit(None).cast("timestamp"))
        )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the first delivery of each listen that is not yet in the table.

        Only the listen dates in the batch are scanned. Keys for the dates with the fewest rows are
        broadcast, up to the broadcast limit, to filter stored listens during the scan. Only the
        remaining high-volume dates require shuffling all stored keys.
        """
        join_keys = list(LISTEN_KEY)
        day = time_bucket("start_time", SECONDS_PER_DAY).alias("day")
        month = self.table.partitioning.value.alias("month")
        day_counts = sorted(
            batch.groupBy(day, month).count().collect(), key=itemgetter("count")
        )
        max_rows = get_max_broadcast_rows(batch)
        cutoff = sum(
            total <= max_rows
            for total in accumulate(row["count"] for row in day_counts)
        )
        broadcast_days = day_counts[:cutoff]
        shuffle_days = day_counts[cutoff:]

        def read_days(days: list[Row]) -> DataFrame:
            df = self.table.read(row.month for row in days)
            return df.where(build_day_filter("start_time", (row.day for row in days)))

        broadcast_keys = batch.where(
            ~day.isin([row.day for row in shuffle_days])
        ).select(*join_keys)
        matched = read_days(broadcast_days).join(
            broadcast(broadcast_keys), join_keys, "left_semi"
        )
        existing = matched.unionByName(read_days(shuffle_days))
        first_delivery = F.min(struct("received_at", "track_name")).alias("first")
        listens = (
            batch.groupBy(*join_keys).agg(first_delivery).select(*join_keys, "first.*")
        )
        return listens.join(existing.hint("merge"), join_keys, "left_anti")

    def merge(self, batch: DataFrame) -> None:
        """Append the listens that are not yet in the table. This operation is idempotent."""
        self.table.append(self.unseen(batch))


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the ``history`` table in daily batches; return counts per listen date.

    ``ignored_deliveries`` counts the feed rows that duplicate an already stored listen.
    """
    output_dir = output_dir or create_scratch_folder(spark, "history")
    history = ListenHistory(spark, folders.join_path(output_dir, "history"))
    feed = read_complete_feed(spark, data_dir)

    progress = Progress(spark, folders.join_path(output_dir, "history.progress"))
    progress.run_once(
        "export", history.load, read_complete_listens(spark, data_dir, "track_name")
    )
    # Deduplicate a multi-day backlog against the history once, then append it day by day.
    progress.run_batches(
        history.table.append, feed, utc_date("received_at"), history.unseen
    )

    is_stored = col("is_stored")
    is_from_feed = col("received_at").isNotNull()
    added_count = count_if(is_stored & is_from_feed)
    return (
        history.table.read()
        .withColumn("is_stored", lit(True))
        .unionByName(feed.withColumn("is_stored", lit(False)))
        .groupBy(utc_date("start_time").alias("listen_date"))
        .agg(
            count_if(~is_from_feed).alias("history_plays"),
            added_count.alias("added_plays"),
            count_if(is_stored).alias("total_plays"),
            (count_if(~is_stored) - added_count).alias("ignored_deliveries"),
        )
    )

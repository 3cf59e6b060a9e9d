"""Read the feed as a stream, run streaming jobs on it, and replay a stored feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import cycle
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtrail.operators.partitions import get_task_parallelism, get_shuffle_partitions
from playtrail.quality.quarantine import timing_error_conditions
from playtrail.schemas import LISTEN_COLUMNS, LISTEN_FEED, LISTEN_KEY
from playtrail.session import configured
from playtrail.settings import MAX_DELAY_SECONDS
from playtrail.sources.listens import typed_listens
from playtrail.sources.tables import read_table
from playtrail.storage import folders
from playtrail.storage.scratch import materialize, create_scratch_folder, scratch_scope

REPLAY_BATCHES = 3
STATE_PARTITIONS_SETTING = "spark.playtrail.statePartitions"

_DEDUP_SALT_BUCKETS = 256
_STREAM_SETTINGS = {
    # Use RocksDB to keep a day of deduplication state on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job relies on the watermark to emit rows, so state eviction can wait for new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Spark drops rows that fall exactly on the watermark, so add a minute to the allowed lateness.
LISTEN_WATERMARK = f"{MAX_DELAY_SECONDS + 60} seconds"


class FeedJob(Protocol):
    """A streaming job over raw deliveries, which must be supplied in arrival order."""

    def writers(self, deliveries: DataFrame) -> Sequence[DataStreamWriter]:
        """Build the job's stream writers. The caller sets the trigger and starts them."""

    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


def read_deliveries(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream raw deliveries from Parquet files in ``inbox`` and its subfolders."""
    reader = spark.readStream.schema(LISTEN_FEED.schema)
    return reader.option("recursiveFileLookup", True).parquet(inbox)


def filter_on_time_listens(deliveries: DataFrame) -> DataFrame:
    """Return listens that have a user, timestamp and track and arrived neither late nor early."""
    columns = (*LISTEN_COLUMNS, "delivery_id", "received_at")
    listens = typed_listens(deliveries, columns, having=LISTEN_KEY)
    error_conditions = timing_error_conditions()
    return listens.where(~error_conditions["late"] & ~error_conditions["early"]).drop(
        "received_at"
    )


def deduplicate_listen_stream(listens: DataFrame) -> DataFrame:
    """Deduplicate on-time listens, retaining state while a duplicate could still arrive on time.

    Streaming ``dropDuplicates`` does no map-side aggregation before its shuffle. A first pass
    salted by ``delivery_id`` prevents a heavily duplicated key from skewing a single task.
    """
    salted_listens = listens.withColumn(
        "salt", pmod(xxhash64("delivery_id"), _DEDUP_SALT_BUCKETS)
    )
    return (
        salted_listens.withWatermark("start_time", LISTEN_WATERMARK)
        .dropDuplicates([*LISTEN_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(list(LISTEN_KEY))
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``batch_handler`` with each micro-batch and its ID.

    Each batch is materialized first, so the handler can reread it without repeating state updates.
    It is read back in the caller's session, where adaptive query execution is not disabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(materialize(batch_df, stream.sparkSession), batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch)


def catch_up(
    job: FeedJob, deliveries: DataFrame, state_partitions: int | None = None
) -> None:
    """Run a job until all available deliveries are processed, then stop it.

    ``state_partitions`` is fixed on the job's first run. It defaults to the session's
    ``spark.playtrail.statePartitions``, falling back to the shuffle partition count.
    """
    with _managed_queries(
        job, deliveries, state_partitions, availableNow=True
    ) as queries:
        for query in queries:
            query.awaitTermination()


def run_streaming_job(
    job: FeedJob,
    deliveries: DataFrame,
    every_seconds: int,
    state_partitions: int | None = None,
) -> None:
    """Run a job with a processing-time trigger until one of its queries stops or fails."""
    interval = f"{every_seconds} seconds"
    with _managed_queries(
        job, deliveries, state_partitions, processingTime=interval
    ) as queries:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1):
                break


def replay(
    make_job: Callable[[SparkSession, str], FeedJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored feed through a job in arrival order and return the job's output table.

    The feed is split into equal arrival-time intervals. The job restarts from its checkpoint for
    each interval, as a scheduled job would. Rerunning with the same ``output_dir`` resumes the
    replay with the deliveries whose IDs are not yet in the inbox.
    """
    output_dir = output_dir or create_scratch_folder(spark, "replay")
    job = make_job(spark, output_dir)
    inbox = folders.join_path(output_dir, "inbox")

    feed = read_table(spark, data_dir, LISTEN_FEED)
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival = (
        feed.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    batch_index_expr = floor(
        (arrival_micros - min_arrival) * batches / (max_arrival - min_arrival + 1)
    )
    folders.make_folder(spark, inbox)
    replayed_df = (
        spark.read.schema(LISTEN_FEED.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )
    with scratch_scope():
        pending_df = materialize(feed.join(replayed_df, "delivery_id", "left_anti"))
        pending_batches = {
            index
            for (index,) in pending_df.select(batch_index_expr).distinct().collect()
        }
        for batch_index in range(batches):
            if batch_index in pending_batches:
                pending_df.where(batch_index_expr == batch_index).write.mode(
                    "append"
                ).parquet(inbox)
            catch_up(job, read_deliveries(spark, inbox), _get_replay_partitions(feed))
    return job.result()


def _get_replay_partitions(feed: DataFrame) -> int | None:
    """Use one state partition per core on a fixed-size cluster, as each writes a file per batch."""
    conf = feed.sparkSession.conf
    has_dynamic_allocation = (
        conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    use_session_default = has_dynamic_allocation or conf.get(
        STATE_PARTITIONS_SETTING, None
    )
    return None if use_session_default else get_task_parallelism(feed)


@contextmanager
def _managed_queries(
    job: FeedJob,
    deliveries: DataFrame,
    state_partitions: int | None,
    **trigger: bool | str,
) -> Iterator[list[StreamingQuery]]:
    """Start a job's queries, which snapshot the session config, and stop them on exit."""
    requested_partitions = state_partitions or deliveries.sparkSession.conf.get(
        STATE_PARTITIONS_SETTING, None
    )
    num_partitions = str(requested_partitions or get_shuffle_partitions(deliveries))
    settings = {**_STREAM_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    queries = []
    try:
        with configured(deliveries.sparkSession, settings):
            for writer in job.writers(deliveries):
                queries.append(writer.trigger(**trigger).start())
        yield queries
    finally:
        for query in queries:
            query.stop()

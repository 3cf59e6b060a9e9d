"""Tests for streaming jobs, covering restarts, batch retries and delivery boundary cases."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playtrail import queries
from playtrail.functions.times import SECONDS_PER_DAY
from playtrail.session import configured
from playtrail.settings import ChartRules
from playtrail.storage.scratch import CHECKPOINT_SETTING
from playtrail.streaming import feed
from playtrail.streaming.feed import (
    STATE_PARTITIONS_SETTING,
    run_streaming_job,
    read_deliveries,
)
from playtrail.streaming.ingest import (
    ListenIngest,
    QualityMonitor,
    stream_ingest_listens,
)
from playtrail.streaming.sessions import LiveTopSongs
from playtrail.streaming.windows import TrendingTracks
from tests.support import (
    Crash,
    assert_matches_sql_definition,
    assert_same_rows,
    crashing,
    feed_record,
    read_single_file_lines,
    raw_listen,
    raw_profile,
    rows,
    select,
    create_typed_listens_df,
    write_tables,
)

# Replayed in two micro-batches. The second contains a duplicate that is exactly one day late, a
# listen that merges two sessions across midnight, one that exceeds the lateness threshold by a
# second, and an on-time redelivery of a listen that first arrived too early.
FIRST_BATCH = [
    feed_record(1, SECONDS_PER_DAY, raw_listen("u", SECONDS_PER_DAY - 500, "a")),
    feed_record(
        2, SECONDS_PER_DAY + 1500, raw_listen("u", SECONDS_PER_DAY + 1500, "b")
    ),
    feed_record(
        3, SECONDS_PER_DAY + 1500, raw_listen("v", SECONDS_PER_DAY + 5000, "early")
    ),
]
SECOND_BATCH = [
    feed_record(
        4, 2 * SECONDS_PER_DAY - 500, raw_listen("u", SECONDS_PER_DAY - 500, "a")
    ),
    feed_record(5, 2 * SECONDS_PER_DAY, raw_listen("u", SECONDS_PER_DAY + 500, "b")),
    feed_record(6, 2 * SECONDS_PER_DAY, raw_listen("u", SECONDS_PER_DAY - 1, "late")),
    feed_record(
        7, 2 * SECONDS_PER_DAY, raw_listen("v", SECONDS_PER_DAY + 5000, "early")
    ),
]


@pytest.fixture
def data_dir(tmp_path):
    deliveries = FIRST_BATCH + SECOND_BATCH
    profiles = [raw_profile("u", "Peru")]
    return write_tables(
        tmp_path / "data", listen_feed=deliveries, user_profiles=profiles
    )


def delete_last_checkpoint_commits(output_dir):
    """Delete the second batch's checkpoint commits to simulate a crash between write and commit."""
    commit_files = list(Path(output_dir).glob("*.checkpoint/commits/*1*"))
    assert commit_files
    for path in commit_files:
        path.unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_hourly_country_plays",
        "stream_quality_monitor",
        "stream_sessions",
        "stream_top_songs",
        "stream_trending_tracks",
    ],
)
def test_batch_retry_after_crash_is_idempotent(spark, data_dir, tmp_path, name):
    run_query = getattr(queries, name)
    output_dir = str(tmp_path / "out")
    run_query(spark, data_dir, output_dir, batches=2)
    delete_last_checkpoint_commits(output_dir)
    assert_matches_sql_definition(
        run_query(spark, data_dir, output_dir, batches=1), name, data_dir
    )


def test_ingest_recovers_from_crash_and_records_rejection_reasons(
    spark, data_dir, tmp_path
):
    stream_ingest_listens(spark, data_dir, str(tmp_path), batches=2)
    delete_last_checkpoint_commits(tmp_path)
    ingested_df = stream_ingest_listens(spark, data_dir, str(tmp_path), batches=1)
    assert sorted(row.delivery_id for row in rows(ingested_df)) == [1, 2, 5, 7]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "delivery_id", "reasons"
    )
    assert_same_rows(rows(rejected_df), [(3, ["early"]), (6, ["late"])])


def test_ingest_keeps_exactly_one_delivery_per_on_time_listen(spark, odd_dir):
    columns = "user_id, start_time, track_id, track_name, delivery_id"
    on_time_rows = set(select(odd_dir, f"SELECT {columns} FROM timely_feed"))
    ingested_rows = rows(stream_ingest_listens(spark, odd_dir, batches=5))
    assert set(ingested_rows) <= on_time_rows
    assert_same_rows(
        [row[:3] for row in ingested_rows], {row[:3] for row in on_time_rows}
    )


def test_publishes_chart_after_each_batch_and_cleans_up_scratch_directories(
    spark, data_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    initial_paths = set(checkpoint_dir.iterdir())
    with crashing(feed, "catch_up", on_call=2), pytest.raises(Crash):
        queries.stream_top_songs(spark, data_dir, str(tmp_path), batches=2)
    chart_lines = read_single_file_lines(tmp_path / "live_top_songs")
    assert [line.split("\t")[0] for line in chart_lines] == [
        "track_id",
        "a",
        "b",
        "early",
    ]
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_replay_partitions_state_by_default_parallelism_and_preserves_session_config(
    spark, data_dir, tmp_path
):
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        queries.stream_quality_monitor(spark, data_dir, str(tmp_path), batches=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    state_partition_dirs = list(tmp_path.glob("*.checkpoint/state/0/[0-9]*"))
    assert len(state_partition_dirs) == spark.sparkContext.defaultParallelism


def test_streaming_job_stops_and_propagates_batch_failure(spark, data_dir, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    spark.read.parquet(f"{data_dir}/listen_feed.parquet").write.parquet(inbox_dir)
    with crashing(QualityMonitor, "_store"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_streaming_job(
            QualityMonitor(spark, str(tmp_path)),
            read_deliveries(spark, inbox_dir),
            every_seconds=1,
        )
    assert spark.streams.active == []


def test_rerun_processes_delivery_with_same_arrival_time_as_last_replayed(
    spark, tmp_path
):
    deliveries = [
        feed_record(
            n, SECONDS_PER_DAY + n // 3, raw_listen("u", SECONDS_PER_DAY - n, "a")
        )
        for n in (1, 2, 3)
    ]
    for available_deliveries in (deliveries[:1], deliveries):
        data_dir = write_tables(tmp_path / "data", listen_feed=available_deliveries)
        with configured(spark, {STATE_PARTITIONS_SETTING: "3"}):
            hourly_metrics_df = queries.stream_quality_monitor(
                spark, data_dir, str(tmp_path), batches=1
            )
        assert [row.deliveries for row in rows(hourly_metrics_df)] == [
            len(available_deliveries)
        ]
    assert len(list(tmp_path.glob("*.checkpoint/state/0/[0-9]*"))) == 3


@pytest.mark.parametrize("make_job", [ListenIngest, TrendingTracks])
def test_hot_key_is_salted_and_deduplicated_in_jvm(spark, tmp_path, make_job):
    duplicates = [
        feed_record(delivery_id, SECONDS_PER_DAY, raw_listen("u", SECONDS_PER_DAY, "a"))
        for delivery_id in range(5_000)
    ]
    write_tables(tmp_path / "data", listen_feed=duplicates)
    spark.read.parquet(f"{tmp_path}/data/listen_feed.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    job = make_job(spark, str(tmp_path))
    deliveries_df = read_deliveries(spark, f"{tmp_path}/inbox")
    with feed._managed_queries(job, deliveries_df, None, availableNow=True) as (
        query,
        *_,
    ):
        query.awaitTermination()
        *_, final_dedup, salted_dedup = query.lastProgress.stateOperators
        assert "Arrow" not in query._jsq.explainInternal(False)
    assert salted_dedup.numRowsUpdated == 256 and final_dedup.numRowsUpdated == 1
    assert any(name.startswith("rocksdb") for name in final_dedup.customMetrics)
    assert job.result().select("track_id").distinct().count() == 1


def test_live_chart_includes_shorter_session_when_top_sessions_merge(spark, tmp_path):
    job = LiveTopSongs(spark, str(tmp_path), ChartRules(top_sessions=2))
    top_session_listens = [
        ("u", 0, "a"),
        ("u", 1, "b"),
        ("u", 2000, "a"),
        ("u", 2001, "b"),
    ]
    for batch_id, batch in enumerate(
        [[*top_session_listens, ("v", 0, "c")], [("u", 1000, "a")]]
    ):
        job._publish(create_typed_listens_df(spark, batch), batch_id)
        assert [row.track_id for row in rows(job.result())] == ["a", "b", "c"][
            : 2 + batch_id
        ]

"""Tests for incremental tables with replayed batches, late-arriving rows and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from playtrail.functions.times import SECONDS_PER_DAY
from playtrail.incremental.batches import Progress
from playtrail.incremental.editions import refresh_top_songs
from playtrail.incremental.history import ListenHistory, merge_feed_into_history
from playtrail.incremental.profiles import ProfileTable, upsert_profiles
from playtrail.incremental.sessions import SessionTable, incremental_sessions
from playtrail.session import configured
from playtrail.storage import folders
from playtrail.storage.partitioned import by_month
from playtrail.streaming.windows import HourlyCountryPlays
from tests.support import (
    Crash,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    crashing,
    get_data_file_mtimes,
    feed_record,
    create_df,
    raw_listen,
    raw_profile,
    rows,
    count_rows_shuffled,
    count_rows_written,
    create_typed_listens_df,
    write_tables,
)

FEBRUARY_OFFSET_SECONDS = 31 * SECONDS_PER_DAY
UPDATES_SCHEMA = "user_id string, country string, changed_at timestamp, update_id long, is_deleted boolean"

HISTORY = [
    raw_listen("u", 0, "a"),
    raw_listen("u", 2000, "b"),
    raw_listen("v", -SECONDS_PER_DAY, "a"),
]
# Two weeks of feed records: a duplicate listen, a new one, and a late one that merges two sessions.
FEED = [
    feed_record(1, 7 * SECONDS_PER_DAY, raw_listen("u", 0, "a")),
    feed_record(2, 8 * SECONDS_PER_DAY, raw_listen("u", 8 * SECONDS_PER_DAY, "c")),
    feed_record(3, 15 * SECONDS_PER_DAY, raw_listen("u", 8 * SECONDS_PER_DAY, "c")),
    feed_record(4, 15 * SECONDS_PER_DAY, raw_listen("u", 1000, "b")),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", listens=HISTORY, listen_feed=FEED)


def create_feed_df(spark, records):
    return create_typed_listens_df(spark, records).withColumn(
        "received_at", col("start_time")
    )


def test_merge_appends_only_new_listens_without_rewriting_files(spark, tmp_path):
    history = ListenHistory(spark, str(tmp_path))
    history.load(
        create_typed_listens_df(
            spark, [("u", 0, "a"), ("u", 0, "a"), ("u", FEBRUARY_OFFSET_SECONDS, "a")]
        )
    )
    mtimes_after_load = get_data_file_mtimes(tmp_path)
    batch_df = create_feed_df(spark, [("u", 0, "a"), ("u", 0, "b"), ("u", 0, "b")])
    history.merge(batch_df)
    mtimes_after_merge = get_data_file_mtimes(tmp_path)
    history.merge(batch_df)
    assert (
        mtimes_after_load.items() < mtimes_after_merge.items()
        and get_data_file_mtimes(tmp_path) == mtimes_after_merge
    )
    assert_same_rows(
        rows(history.table.read().select("start_time", "track_id", "received_at")),
        [
            (at(0), "a", None),
            (at(FEBRUARY_OFFSET_SECONDS), "a", None),
            (at(0), "b", at(0)),
        ],
    )


@pytest.mark.parametrize("job", [merge_feed_into_history, incremental_sessions])
def test_crash_before_batch_checkpoint_creates_no_duplicates(
    spark, data_dir, tmp_path, job
):
    output_dir = str(tmp_path / "out")
    with crashing(Progress, "_note_finished", on_call=3), pytest.raises(Crash):
        job(spark, data_dir, output_dir)
    with crashing(ListenHistory, "load"):
        assert_matches_sql_definition(
            job(spark, data_dir, output_dir), job.__name__, data_dir
        )


def test_extending_previous_month_session_preserves_other_sessions_in_partition(
    spark, tmp_path
):
    history = ListenHistory(spark, str(tmp_path / "listens"))
    session_table = SessionTable(str(tmp_path / "sessions"), history.table, by_month)
    cross_month_listens = [
        ("u", FEBRUARY_OFFSET_SECONDS - 9, "a"),
        ("u", FEBRUARY_OFFSET_SECONDS + 900, "b"),
    ]
    history.load(create_typed_listens_df(spark, [("v", 0, "a"), *cross_month_listens]))
    session_table.build()
    batch_df = create_feed_df(spark, [("u", FEBRUARY_OFFSET_SECONDS + 2000, "a")])
    history.merge(batch_df)
    session_table.absorb(batch_df)
    assert_same_rows(
        rows(session_table.read()),
        [
            ("v", at(0), at(0), 1, 1, 1),
            (
                "u",
                at(FEBRUARY_OFFSET_SECONDS - 9),
                at(FEBRUARY_OFFSET_SECONDS + 2000),
                3,
                2,
                1,
            ),
        ],
    )


def test_publishing_or_republishing_edition_leaves_other_editions_unchanged(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path)
    first_week_dir, second_week_dir = (
        Path(output_dir, "editions", week) for week in ("2024-01-08", "2024-01-15")
    )
    for feed in (FEED[:2], FEED):
        first_week_mtimes = get_data_file_mtimes(first_week_dir)
        write_tables(data_dir, listens=HISTORY, listen_feed=feed)
        refresh_top_songs(spark, str(data_dir), output_dir)
    second_week_mtimes = get_data_file_mtimes(second_week_dir)
    editions_df = refresh_top_songs(
        spark, str(data_dir), output_dir, weeks=[date(2024, 1, 15)]
    )
    assert (
        first_week_mtimes and get_data_file_mtimes(first_week_dir) == first_week_mtimes
    )
    assert second_week_mtimes and get_data_file_mtimes(
        second_week_dir
    ).keys().isdisjoint(second_week_mtimes)
    assert_matches_sql_definition(editions_df, "refresh_top_songs", str(data_dir))


def test_stale_updates_do_not_overwrite_newer_or_restore_deleted_profiles(
    spark, tmp_path
):
    profile_table = ProfileTable(spark, str(tmp_path / "profiles"))
    profile_table.load(
        create_df(
            spark, "user_id string, country string", [("gone", "A"), ("idle", "A")]
        )
    )
    newer_updates = [("moved", None, at(9), 1, False), ("gone", None, at(9), 2, True)]
    stale_updates = [
        ("moved", "Old", at(5), 3, False),
        ("gone", "Old", at(5), 4, False),
    ]
    for batch in (newer_updates, stale_updates, stale_updates):
        profile_table.apply(create_df(spark, UPDATES_SCHEMA, batch))
    assert_same_rows(
        rows(profile_table.present_users()),
        [("idle", "A", None), ("moved", None, at(9))],
    )


def test_upsert_applies_new_updates_on_each_run(spark, tmp_path):
    for update_id, country in enumerate(["Today", "Tomorrow"]):
        update = (update_id, at(update_id), False, *raw_profile("u", country))
        data_dir = write_tables(tmp_path / country, profile_updates=[update])
        profiles_df = upsert_profiles(spark, data_dir, str(tmp_path / "out"))
        assert rows(profiles_df) == [("u", country, at(update_id))]


@pytest.mark.parametrize("job", [merge_feed_into_history, incremental_sessions])
def test_different_batch_of_same_size_is_stored(spark, tmp_path, job):
    feed = [
        feed_record(number, SECONDS_PER_DAY, raw_listen("u", number, "a"))
        for number in (1, 2)
    ]
    for record in feed:
        job(spark, write_tables(tmp_path / "data", listen_feed=[record]), str(tmp_path))
    table_path = tmp_path / (
        "history" if job is merge_feed_into_history else "session_listens"
    )
    assert spark.read.parquet(str(table_path)).count() == 2


def test_editions_are_republished_when_input_changes_with_same_size(spark, tmp_path):
    for history_track, feed_track in ["ab", "cb", "cd"]:
        feed = [feed_record(1, SECONDS_PER_DAY, raw_listen("u", 5, feed_track))]
        tables = {"listens": [raw_listen("u", 0, history_track)], "listen_feed": feed}
        editions_df = refresh_top_songs(
            spark, write_tables(tmp_path, **tables), str(tmp_path)
        )
        assert {row.track_id for row in rows(editions_df)} == {
            history_track,
            feed_track,
        }


def generate_concurrent_listens(size):
    """Return listens for `size` users, each at the same two timestamps."""
    return [
        (f"u{number}", second, "a")
        for number in range(size)
        for second in (0, FEBRUARY_OFFSET_SECONDS)
    ]


def prepare_history(spark, folder, size):
    history = ListenHistory(spark, folder)
    history.load(create_typed_listens_df(spark, generate_concurrent_listens(size)))
    return lambda: history.merge(
        create_feed_df(spark, [("u1", 0, "a"), ("u1", 5, "b")])
    )


def prepare_sessions(spark, folder, size):
    history = ListenHistory(spark, f"{folder}-log")
    session_table = SessionTable(folder, history.table, by_month)
    history.load(create_typed_listens_df(spark, generate_concurrent_listens(size)))
    session_table.build()
    batch_df = create_feed_df(
        spark,
        [
            ("u1", -54 * 365 * SECONDS_PER_DAY, "wrong clock"),
            ("u2", FEBRUARY_OFFSET_SECONDS + 9, "b"),
        ],
    )
    history.merge(batch_df)
    return lambda: session_table.absorb(batch_df)


def prepare_profiles(spark, folder, size):
    profile_table = ProfileTable(spark, folder)
    profile_table.load(
        spark.range(size).selectExpr("'u' || id AS user_id", "'A' AS country")
    )
    return lambda: profile_table.apply(
        create_df(spark, UPDATES_SCHEMA, [("u1", "B", at(0), 1, False)])
    )


def prepare_hourly_plays(spark, folder, size):
    def create_hourly_listens_df(records):
        return create_typed_listens_df(spark, records).selectExpr(
            "start_time AS hour_start", "user_id"
        )

    countries_df = spark.range(size).selectExpr(
        "'u' || id AS user_id", "'A' AS country"
    )
    job = HourlyCountryPlays(spark, str(Path(folder).parent), countries_df)
    job._store(create_hourly_listens_df(generate_concurrent_listens(size)), 0)
    return lambda: job._store(
        create_hourly_listens_df([("u1", 0, "a"), ("new", 0, "a")]), 1
    )


@pytest.mark.parametrize(
    ("prepare", "table", "written"),
    [
        (prepare_history, "history", 1),
        (prepare_sessions, "sessions", 3),
        (prepare_profiles, "profiles", 1),
        (prepare_hourly_plays, "hourly_plays.listeners", 1),
    ],
)
def test_batch_cost_does_not_grow_with_table_size(
    spark, tmp_path, prepare, table, written
):
    shuffled_row_counts = []
    for size in (100, 1000):
        folder = tmp_path / str(size) / table
        apply_batch = prepare(spark, str(folder), size)
        mtimes_before = get_data_file_mtimes(folder)
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            shuffled_row_counts.append(count_rows_shuffled(spark, apply_batch))
        assert mtimes_before and count_rows_written(folder, mtimes_before) == written
    assert 0 < shuffled_row_counts[1] <= shuffled_row_counts[0] + 10


def test_partial_commit_is_recovered_and_compaction_drops_only_stale_rows(
    spark, data_dir, tmp_path
):
    with crashing(folders, "move_files", on_call=2), pytest.raises(Crash):
        incremental_sessions(spark, data_dir, str(tmp_path))
    for compact in (False, True):
        sessions_df = incremental_sessions(
            spark, data_dir, str(tmp_path), compact=compact
        )
        assert_matches_sql_definition(sessions_df, "incremental_sessions", data_dir)
    assert spark.read.parquet(str(tmp_path / "sessions")).count() == sessions_df.count()


def test_compaction_leaves_one_version_of_each_profile(spark, odd_dir, tmp_path):
    profiles_df = upsert_profiles(spark, odd_dir, str(tmp_path), compact=True)
    assert_matches_sql_definition(profiles_df, "upsert_profiles", odd_dir)
    stored_df = spark.read.parquet(str(tmp_path / "current_profiles"))
    assert stored_df.count() == stored_df.select("user_id").distinct().count()

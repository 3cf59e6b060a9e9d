"""Tests for the command-line interface."""

import pytest

from playtrail import schemas
from playtrail.cli import main
from tests.small_export import EXPECTED_CHART_LINES, LISTENS, PROFILES
from tests.support import feed_record, read_single_file_lines, rows, write_tables


@pytest.fixture
def playtrail(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def write_text(path, records):
    lines = ("\t".join(value or "" for value in record) + "\n" for record in records)
    path.write_text("".join(lines))
    return path


def test_stages_run_individually_on_tsv_files(playtrail, tmp_path, capsys):
    listens_path = write_text(
        tmp_path / "plays.tsv", [schemas.LISTENS.columns, *LISTENS]
    )
    profiles_path = write_text(
        tmp_path / "people.tsv", [schemas.USER_PROFILES.columns, *PROFILES]
    )
    input_args = ["--listens", listens_path, "--profiles", profiles_path]
    output_args = ["--output-dir", tmp_path, "--top-sessions", 2, "--top-songs", 3]

    assert playtrail("validate", "--strict", *input_args) == 0
    assert playtrail("compute", "--strict", *input_args, *output_args) == 0
    assert playtrail("publish", "--strict", *output_args) == 0
    assert read_single_file_lines(tmp_path / "top_songs") == EXPECTED_CHART_LINES
    stdout = capsys.readouterr().out
    assert "avg_plays_per_song" in stdout and "Chile,Peru" in stdout


def test_output_directories_can_be_set_individually(playtrail, tmp_path):
    data_dir = write_tables(tmp_path / "data", listens=LISTENS, user_profiles=PROFILES)
    command = ["run", "--data-dir", data_dir, "--top-sessions", 2, "--top-songs", 3]
    command += ["--top-sessions-dir", tmp_path / "a", "--profiles-dir", tmp_path / "b"]
    assert playtrail(*command) == 1
    assert playtrail(*command, "--result-dir", tmp_path / "c") == 0
    assert read_single_file_lines(tmp_path / "c") == EXPECTED_CHART_LINES
    assert (tmp_path / "a").exists() and (tmp_path / "b").exists()


def test_failed_strict_run_exits_with_error(playtrail, odd_dir, tmp_path, caplog):
    assert (
        playtrail("run", "--strict", "--data-dir", odd_dir, "--output-dir", tmp_path)
        == 1
    )
    assert (
        caplog.records[-1].levelname == "ERROR"
        and "not_null" in caplog.records[-1].message
    )


def test_query_writes_result_and_output_tables(spark, playtrail, tmp_path):
    data_dir = write_tables(tmp_path / "data", listens=LISTENS)
    output_dir = tmp_path / "out"
    for name in ("longest_sessions", "normalize_listens"):
        assert (
            playtrail("query", name, "--data-dir", data_dir, "--output-dir", output_dir)
            == 0
        )
    assert spark.read.parquet(str(output_dir / "longest_sessions.parquet")).count() == 3
    assert spark.read.parquet(str(output_dir / "typed_listens")).count() == len(LISTENS)


def test_streaming_job_processes_available_input_files(spark, playtrail, tmp_path):
    feed = [feed_record(seq, 5000, listen) for seq, listen in enumerate(LISTENS[4:8])]
    data_dir = write_tables(tmp_path / "data", listen_feed=feed, user_profiles=PROFILES)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.parquet").write_bytes(
        (tmp_path / "data" / "listen_feed.parquet").read_bytes()
    )

    dir_args = ["--inbox", inbox, "--data-dir", data_dir, "--output-dir", tmp_path]
    assert playtrail("stream", "hourly-plays", *dir_args) == 0
    (hourly_row,) = rows(spark.read.parquet(str(tmp_path / "hourly_plays")))
    assert (hourly_row.country, hourly_row.plays, hourly_row.distinct_users) == (
        "Chile",
        4,
        1,
    )

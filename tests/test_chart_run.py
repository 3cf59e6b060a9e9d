"""Tests for the chart run and its stage jobs: output files, strict mode, reruns and restarts."""

import logging
import shutil
from pathlib import Path

import pytest

from playtrail.jobs import chart_run, stages
from playtrail.jobs.cleaning import top_songs_after_cleaning
from playtrail.jobs.stages import Inputs, Outputs
from playtrail.quality.checks import QualityError
from playtrail.settings import ChartRules
from tests.small_export import EXPECTED_CHART_LINES, LISTENS, PROFILES, CHART_RULES
from tests.support import (
    Crash,
    assert_same_rows,
    crashing,
    get_data_file_mtimes,
    read_single_file_lines,
    raw_listen,
    raw_profile,
    rows,
    write_tables,
)


@pytest.fixture
def outputs(tmp_path):
    return Outputs.under(str(tmp_path / "out"))


@pytest.fixture
def export(spark, tmp_path):
    """Return an ``Inputs`` factory that writes the small export plus any extra rows."""

    def write_inputs(listens=(), profiles=()):
        tables = {
            "listens": [*LISTENS, *listens],
            "user_profiles": [*PROFILES, *profiles],
        }
        return Inputs(spark, write_tables(tmp_path / "data", **tables))

    return write_inputs


def test_interrupted_run_resumes_from_unfinished_stage(export, outputs, caplog):
    inputs = export()
    with crashing(stages, "publish"), pytest.raises(Crash):
        chart_run.run(inputs, outputs, rules=CHART_RULES, strict=True)
    mtimes_before = get_data_file_mtimes(outputs.top_sessions_dir)

    with caplog.at_level(logging.INFO, "playtrail"):
        chart_run.run(inputs, outputs, rules=CHART_RULES, strict=True)
    assert "had finished: validate, compute" in caplog.text
    assert get_data_file_mtimes(outputs.top_sessions_dir) == mtimes_before
    assert read_single_file_lines(outputs.result_dir) == EXPECTED_CHART_LINES
    assert (
        read_single_file_lines(outputs.result_dir + ".tsv.dir") == EXPECTED_CHART_LINES
    )

    with crashing(stages, "validate"), pytest.raises(Crash):
        chart_run.run(inputs, outputs, rules=CHART_RULES, strict=True)


def test_interrupted_run_restarts_when_input_changes(export, outputs):
    with crashing(stages, "publish"), pytest.raises(Crash):
        chart_run.run(export(), outputs, rules=CHART_RULES)
    updated_inputs = export(
        listens=[raw_listen("ann", second, "new") for second in range(9)]
    )
    assert (
        rows(chart_run.run(updated_inputs, outputs, rules=CHART_RULES))[0].track_id
        == "new"
    )


@pytest.mark.parametrize("mishap", ["recomputed", "removed"])
def test_interrupted_run_recomputes_when_intermediate_output_changes(
    export, outputs, mishap
):
    inputs = export()
    with crashing(stages, "publish"), pytest.raises(Crash):
        chart_run.run(inputs, outputs, rules=CHART_RULES)
    if mishap == "recomputed":
        stages.compute(inputs, outputs, rules=ChartRules(top_sessions=1))
    else:
        shutil.rmtree(outputs.profiles_dir)
    chart_run.run(inputs, outputs, rules=CHART_RULES)
    assert read_single_file_lines(outputs.result_dir) == EXPECTED_CHART_LINES


def test_strict_mode_writes_nothing_when_either_input_is_invalid(
    export, outputs, tmp_path
):
    with pytest.raises(QualityError, match=r"events: not_null\(user_id\)"):
        chart_run.run(export(listens=[raw_listen(None, 0, "a")]), outputs, strict=True)
    invalid_inputs = export(
        listens=[raw_listen("u", 0, "")], profiles=[raw_profile("u", "")]
    )
    with pytest.raises(QualityError, match=r"events: not_null\(track_id\)"):
        stages.compute_top_sessions(
            invalid_inputs, outputs.top_sessions_dir, strict=True
        )
    with pytest.raises(QualityError, match=r"profiles: not_null\(country\)"):
        stages.prepare_profiles(invalid_inputs, outputs.profiles_dir, strict=True)
    with pytest.raises(QualityError, match=r"profiles: not_null\(country\)"):
        stages.compute(export(profiles=[raw_profile("u", "")]), outputs, strict=True)
    assert get_data_file_mtimes(tmp_path / "out") == {}


def test_chart_with_too_few_rows_is_published_only_in_lenient_mode(
    spark, export, outputs
):
    stages.compute(export(), outputs, rules=CHART_RULES)
    with pytest.raises(QualityError, match="row_count"):
        stages.publish(spark, outputs, strict=True)
    assert not Path(outputs.result_dir).exists()
    assert stages.publish(spark, outputs).count() == 4


def test_publish_fails_fast_without_intermediate_outputs(spark, outputs):
    with pytest.raises(FileNotFoundError, match="top_sessions"):
        stages.publish(spark, outputs)
    with pytest.raises(ValueError, match="profiles_dir"):
        Outputs(outputs.top_sessions_dir, "", outputs.result_dir)


def test_recompute_overwrites_output_directory(spark, export, tmp_path):
    data_dir = export().data_dir
    output_dir = str(tmp_path / "out")
    chart_run.compute_top_sessions_job(spark, data_dir, output_dir)
    config = ChartRules(gap_seconds=60, top_sessions=1)
    listens_df = chart_run.compute_top_sessions_job(
        spark, data_dir, output_dir, rules=config
    )
    assert_same_rows(
        rows(listens_df.select("session_id", "tracks_count")), [("bob:1", 3)] * 4
    )


def test_cleaned_chart_ignores_invalid_listens_and_duplicate_records(
    spark, export, tmp_path
):
    invalid_rows = [raw_listen("ann", 1, "c", "x" * 501), raw_listen(None, 0, "c")]
    inputs = export(
        listens=[*invalid_rows, *LISTENS], profiles=[raw_profile("ann", "Zambia")]
    )
    top_songs_after_cleaning(spark, inputs.data_dir, str(tmp_path), rules=CHART_RULES)
    assert read_single_file_lines(tmp_path / "top_songs") == EXPECTED_CHART_LINES
    reasons_df = spark.read.parquet(str(tmp_path / "quarantine")).select("reasons")
    assert_same_rows(rows(reasons_df), [(["long_track_name"],), (["missing_user"],)])

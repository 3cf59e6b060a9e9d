"""Tests for data quality checks, suites and quarantine. The invalid rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.types import LongType

from playtrail.quality import checks, suites
from playtrail.quality.checks import QualityError, Suite, enforce_suites
from playtrail.quality.quarantine import quarantine_listens
from playtrail.quality.run_reports import top_session_quality_report
from tests.support import TYPED_LISTENS_SCHEMA, at, create_df, rows, select

CHART_SCHEMA = "track_id string, track_name string, plays long, distinct_users long"


def get_failed_checks(suite):
    """Return the unexpected count of each failed check, keyed by (expectation, column)."""
    failed_checks = [check for check in rows(suite.report()) if not check.success]
    return {
        (check.expectation, check.column_name): check.unexpected_count
        for check in failed_checks
    }


def test_listen_check_bounds_are_inclusive_and_nulls_fail_only_not_null(spark):
    listens = [
        ("u", datetime(2000, 1, 1), "t", "x"),
        ("u", datetime(2030, 1, 1), "t", "🎵" * 500),
        ("u", datetime(1999, 12, 31, 23, 59, 59), "", ""),
        ("u", datetime(2030, 1, 1, 0, 0, 1), "two\nlines", "x" * 501),
        (None, None, None, None),
    ]
    assert get_failed_checks(
        suites.build_listens_suite(create_df(spark, TYPED_LISTENS_SCHEMA, listens))
    ) == {
        ("not_null", "user_id"): 1,
        ("not_null", "start_time"): 1,
        ("not_null", "track_id"): 1,
        ("not_null", "track_name"): 1,
        ("regex", "track_id"): 2,
        ("between", "start_time"): 2,
        ("length", "track_name"): 2,
    }


def test_type_mismatch_flags_all_non_null_values(spark):
    df = create_df(spark, "plays string", [("1",), ("2",), (None,)])
    report_df = Suite("types", df, [checks.has_type("plays", LongType())]).report()
    assert rows(report_df) == [("types", "type", "plays", "error", 3, 2, False)]


def test_chart_suite_requires_positive_counts_and_expected_row_count(spark):
    chart_df = create_df(
        spark, CHART_SCHEMA, [("a", "A", 1, 1), ("b", "B", 0, 0), ("", "C", 1, 1)]
    )
    value_failures = {
        ("min", "plays"): 1,
        ("min", "distinct_users"): 1,
        ("length", "track_id"): 1,
    }
    assert get_failed_checks(suites.build_chart_suite(chart_df, 3)) == value_failures
    assert get_failed_checks(
        suites.build_chart_suite(chart_df, 10)
    ) == value_failures | {("row_count", "*"): 7}
    assert get_failed_checks(
        suites.build_chart_suite(chart_df, 2)
    ) == value_failures | {("row_count", "*"): 1}


def test_exceeding_max_sessions_only_warns_in_strict_mode(spark, caplog):
    listens = [("u", at(0), "t", "Song", f"u:{number}") for number in range(51)]
    listens_df = create_df(spark, f"{TYPED_LISTENS_SCHEMA}, session_id string", listens)
    enforce_suites(suites.build_top_sessions_suite(listens_df, 50), strict=True)
    assert "max_sessions(session_id) found 1 unexpected" in caplog.text


def test_failed_checks_are_raised_in_strict_mode_and_logged_otherwise(spark, caplog):
    suite = suites.build_profiles_suite(
        create_df(spark, "user_id string, country string", [(None, None)])
    )
    enforce_suites(suite, strict=False)
    assert "profiles: not_null(country)" in caplog.text
    with pytest.raises(
        QualityError, match=r"(?s)not_null\(user_id\).*not_null\(country\)"
    ):
        enforce_suites(suite, strict=True)


def test_strict_mode_error_lists_most_frequent_invalid_values(spark):
    years = [1970, 1970, *range(2031, 2061)]
    listens_df = create_df(
        spark,
        TYPED_LISTENS_SCHEMA,
        [("u", datetime(y, 3, 9, 5), "t", "x") for y in years],
    )
    with pytest.raises(QualityError) as exc_info:
        enforce_suites(suites.build_listens_suite(listens_df), strict=True)
    summary, *sample_lines = str(exc_info.value).splitlines()
    assert summary == "events: between(start_time) found 32 unexpected in 32 rows"
    assert sample_lines[:2] == [
        "  2 x '1970-03-09T05:00:00Z'",
        "  1 x '2031-03-09T05:00:00Z'",
    ]
    assert len(sample_lines) == checks.MAX_SAMPLE_VALUES


def test_chart_input_suites_require_both_inputs(spark):
    with pytest.raises(ValueError, match="both"):
        suites.build_chart_input_suites(spark.range(1), None)


def test_top_session_report_raises_in_strict_mode(spark, odd_dir):
    with pytest.raises(QualityError, match="top_sessions"):
        top_session_quality_report(spark, odd_dir, strict=True)


def test_quarantine_preserves_row_count_and_accepts_only_valid_rows(
    spark, odd_dir, tmp_path
):
    rejected_df = quarantine_listens(spark, odd_dir, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert (
        accepted_df.count() > 0
        and get_failed_checks(suites.build_listens_suite(accepted_df)) == {}
    )
    total_count = accepted_df.count() + rejected_df.count()
    assert [(total_count,)] == select(odd_dir, "SELECT count(*) FROM listens")

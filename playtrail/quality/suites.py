"""Validation suites for each table in the pipeline, from the export to the published chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, TimestampType

from playtrail.functions.times import start_of_day
from playtrail.quality import checks
from playtrail.quality.checks import Check, Suite
from playtrail.schemas import LISTEN_COLUMNS
from playtrail.settings import EARLIEST_LISTEN, LATEST_LISTEN, MAX_TRACK_NAME_LENGTH

# A track id must be a non-empty, single-line string.
TRACK_ID_PATTERN = r"^.{1,}$"


def build_listens_suite(listens: DataFrame) -> Suite:
    """Build a suite that checks parsed listens for nulls and invalid timestamps or track fields."""
    type_check = checks.has_type("start_time", TimestampType())
    return Suite("events", listens, [*_build_listen_checks(), type_check])


def build_profiles_suite(profiles: DataFrame) -> Suite:
    """Build a suite that requires a user id and a country in every parsed profile."""
    return Suite("profiles", profiles, _build_not_null_checks("user_id", "country"))


def build_top_sessions_suite(listens: DataFrame, session_limit: int) -> Suite:
    """Build a suite that validates top-session listens and warns if there are too many sessions."""
    session_checks = [checks.not_null("session_id"), checks.max_sessions(session_limit)]
    return Suite("top_sessions", listens, [*_build_listen_checks(), *session_checks])


def build_chart_input_suites(
    listens: DataFrame | None, profiles: DataFrame | None
) -> list[Suite]:
    """Build suites that check both chart inputs for nulls in required columns."""
    if listens is None or profiles is None:
        raise ValueError("a chart needs both the top-session listens and the profiles")
    not_null_checks = _build_not_null_checks(
        "user_id", "track_id", "track_name", "session_id"
    )
    return [
        Suite("top_sessions", listens, not_null_checks),
        build_profiles_suite(profiles),
    ]


def build_chart_suite(
    songs: DataFrame, expected_rows: int | None, name: str = "results"
) -> Suite:
    """Build a suite for ranked songs, with a row count check unless ``expected_rows`` is None."""
    count_columns = ("plays", "distinct_users")
    song_checks = [
        *_build_not_null_checks("track_id", "track_name", *count_columns),
        *(checks.has_type(column, LongType()) for column in count_columns),
        *(checks.at_least(column, 1) for column in count_columns),
        checks.length_between("track_id", 1),
        checks.length_between("track_name", 1, MAX_TRACK_NAME_LENGTH),
    ]
    if expected_rows is not None:
        song_checks.append(checks.row_count(expected_rows))
    return Suite(name, songs, song_checks)


def _build_listen_checks() -> list[Check]:
    return [
        *_build_not_null_checks(*LISTEN_COLUMNS),
        checks.matches("track_id", TRACK_ID_PATTERN),
        checks.between(
            "start_time", start_of_day(EARLIEST_LISTEN), start_of_day(LATEST_LISTEN)
        ),
        checks.length_between("track_name", 1, MAX_TRACK_NAME_LENGTH),
    ]


def _build_not_null_checks(*columns: str) -> list[Check]:
    return [checks.not_null(column) for column in columns]

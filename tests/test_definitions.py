"""Tests that every query with a SQL definition returns exactly the same result as that SQL."""

import pytest

from playtrail import queries
from playtrail.definitions import list_query_names
from playtrail.operators import longest, spans
from playtrail.session import configured
from tests.support import (
    ALL_USERS_HOT_CONF,
    NO_BROADCAST_CONF,
    SOME_USERS_HOT_CONF,
    assert_matches_sql_definition,
)

# Together, these queries cover every operator that has a separate plan for hot users.
PER_USER_QUERIES = [
    "implausible_listening_rates",
    "longest_sessions_per_user",
    "plays_by_country_at_play_time",
    "rank_all_sessions",
    "session_summaries",
    "sessionize_listens",
    "track_session_roles",
    "track_transitions",
]

LONGEST_SESSION_QUERIES = [
    "compute_top_sessions_job",
    "refresh_top_songs",
    "session_gap_sweep",
    "top_songs_by_name",
    "top_songs_per_country",
]

CHART_RUN_QUERIES = [
    "compute_top_sessions_job",
    "prepare_profiles_job",
    "read_listen_files",
    "sessionize_listens",
    "top_songs_end_to_end",
    "validate_inputs_job",
]


def assert_query_matches_definition(spark, query_name, data_dir):
    assert_matches_sql_definition(
        getattr(queries, query_name)(spark, data_dir), query_name, data_dir
    )


@pytest.mark.parametrize("name", list_query_names())
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_query_matches_definition(spark, name, odd_dir)


@pytest.mark.parametrize("name", PER_USER_QUERIES)
def test_matches_sql_with_hot_users_and_broadcast_disabled(spark, odd_dir, name):
    with configured(spark, SOME_USERS_HOT_CONF | NO_BROADCAST_CONF):
        assert_query_matches_definition(spark, name, odd_dir)


@pytest.mark.parametrize("name", ["profile_country_history", "sessionize_app_events"])
def test_matches_sql_with_hot_users_in_profile_updates_and_app_events(
    spark, odd_dir, name
):
    with configured(spark, ALL_USERS_HOT_CONF):
        assert_query_matches_definition(spark, name, odd_dir)


@pytest.mark.parametrize("name", LONGEST_SESSION_QUERIES)
def test_matches_sql_when_most_played_sessions_are_not_longest(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(longest, "TRIAL_SESSIONS", 1)
    monkeypatch.setattr(spans, "MAX_LISTED_SESSIONS", 1)
    with configured(spark, NO_BROADCAST_CONF):
        assert_query_matches_definition(spark, name, odd_dir)


@pytest.mark.parametrize("name", CHART_RUN_QUERIES)
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_query_matches_definition(spark, name, sample_dir)

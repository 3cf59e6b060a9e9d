"""Tests that sketches and samples match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from playtrail.plans.estimates import (
    approx_heavy_tracks,
    approx_period_reach,
    approx_session_percentiles,
    approx_track_listeners,
)
from playtrail.plans.sessions import sample_whole_sessions
from playtrail.session import configured
from tests.support import (
    SOME_USERS_HOT_CONF,
    assert_same_rows,
    get_reference_countries,
    plain_sessions,
    rows,
    select,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_track_listeners_within_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT track_id, count(*), count(DISTINCT user_id) FROM history
        WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY track_id""",
    )
    actual = rows(approx_track_listeners(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in exact])
    listener_counts = {track: users for track, _, users in exact}
    pairs = [(row.approx_users, listener_counts[row.track_id]) for row in actual]
    assert all(is_within_tolerance(*pair, 0.2, 5) for pair in pairs)
    assert sum(is_within_tolerance(*pair, 0.06, 2) for pair in pairs) >= 0.99 * len(
        pairs
    )


def test_approx_period_reach_from_compact_daily_sketches(spark, data_dir, tmp_path):
    exact = select(
        data_dir,
        """SELECT grain, date_trunc(nullif(grain, 'all'), start_time)::DATE,
            count(*), count(DISTINCT user_id), count(DISTINCT track_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM complete_history)
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in rows(approx_period_reach(spark, data_dir, str(tmp_path)))
    }
    assert actual.keys() == {row[:2] for row in exact}
    for grain, start, plays, users, tracks in exact:
        period = actual[grain, start]
        assert period.plays == plays
        assert is_within_tolerance(period.approx_users, users, 0.05, 2)
        assert is_within_tolerance(period.approx_tracks, tracks, 0.05, 2)

    daily_sketches = rows(spark.read.parquet(str(tmp_path / "daily_reach")))
    assert len(daily_sketches) == sum(grain == "day" for grain, _ in actual)
    assert all(len(row.users) + len(row.tracks) < 33_000 for row in daily_sketches)


def test_approx_session_percentiles_within_rank_tolerance(spark, data_dir):
    countries = get_reference_countries(data_dir)
    durations = defaultdict(list)
    for listens in plain_sessions(data_dir).values():
        seconds = (listens[-1].time - listens[0].time).total_seconds()
        durations[countries.get(listens[0].user)].append(seconds)

    actual = rows(approx_session_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(c, p) for c in durations for p in (50, 90, 99)]
    )
    for country, percentile, session_count, seconds in actual:
        ordered = sorted(durations[country])
        min_rank = bisect_left(ordered, seconds) + 1
        max_rank = bisect_right(ordered, seconds)
        rank_tol = 0.005 * session_count + 1
        assert session_count == len(ordered) and min_rank <= max_rank
        assert (
            min_rank - rank_tol
            <= session_count * percentile / 100
            <= max_rank + rank_tol
        )


def test_approx_heavy_tracks_finds_all_heavy_hitters(spark, data_dir):
    query = "SELECT track_id, count(*) FROM history WHERE track_id IS NOT NULL GROUP BY track_id"
    play_counts = dict(select(data_dir, query))
    exact_total = sum(play_counts.values())
    actual = rows(approx_heavy_tracks(spark, data_dir))
    heavy_hitters = {
        track for track, count in play_counts.items() if count > exact_total / 1000
    }
    assert heavy_hitters and heavy_hitters <= {row.track_id for row in actual}
    for track, estimate, total_plays in actual:
        assert (
            play_counts[track]
            >= exact_total / 2000
            >= abs(estimate - play_counts[track])
        )
        assert total_plays == exact_total


def test_sample_contains_all_listens_for_ten_percent_of_sessions(spark, data_dir):
    sessions = plain_sessions(data_dir)
    sample = rows(sample_whole_sessions(spark, data_dir))
    sampled_ids = {row.session_id for row in sample}
    expected = [
        (session_id, *listen[:3], listen.name)
        for session_id in sampled_ids
        for listen in sessions[session_id]
    ]
    assert_same_rows(sample, expected)

    session_ids_by_user = defaultdict(set)
    for session_id, listens in sessions.items():
        session_ids_by_user[listens[0].user].add(session_id)
    single_listen_sessions = {
        session_id for session_id, listens in sessions.items() if len(listens) == 1
    }
    for group in (
        set(sessions),
        single_listen_sessions,
        max(session_ids_by_user.values(), key=len),
    ):
        assert (
            abs(len(group & sampled_ids) - 0.1 * len(group))
            <= 1.2 * math.sqrt(len(group)) + 1
        )


def test_sample_is_independent_of_row_order_and_query_plan(spark, odd_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{odd_dir}/listens.parquet")[::-1], tmp_path / "listens.parquet"
    )
    with configured(spark, SOME_USERS_HOT_CONF):
        reordered_sample = rows(sample_whole_sessions(spark, str(tmp_path)))
    assert_same_rows(reordered_sample, rows(sample_whole_sessions(spark, odd_dir)))

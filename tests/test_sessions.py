"""The session rule, on the plan for ordinary users and on the plan for hot ones."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.operators.longest import TRIAL_SESSIONS
from playtrail.operators.sessions import (
    assign_listen_sessions,
    compute_session_lengths,
    sessionize,
)
from playtrail.operators.spans import (
    SPAN_COLUMNS,
    find_sessions,
    merge_spans,
    join_sessions,
)
from playtrail.operators.timelines import Timelines
from playtrail.plans.longest import top_session_listens
from playtrail.schemas import LISTENS
from playtrail.session import configured
from playtrail.settings import ChartRules
from tests.support import (
    ALL_USERS_HOT_CONF,
    assert_same_rows,
    at,
    create_df,
    raw_listen,
    rows,
    create_typed_listens_df,
)

# Maps each user ID to (listen offsets in seconds, expected session number of each listen).
SESSIONIZATION_CASES = {
    "quarter of an hour joins": ([0, 900, 2400], [1, 1, 2]),
    "exactly the gap joins": ([0, 1200, 2401], [1, 1, 2]),
    "fractions are floored": ([0.1, 1200.9], [1, 1]),
    "ties share a session": ([0, 5000, 5000, 5000], [1, 2, 2, 2]),
    "untimed listens stand alone": ([None, None, 0, 10], [1, 2, 3, 3]),
    "only untimed": ([None], [1]),
    "across days": (list(range(0, 200_000, 1200)), [1] * 167),
    None: ([0, 100, 9000], [1, 1, 2]),
}


def format_session_id(user, session_number):
    return str(session_number) if user is None else f"{user}:{session_number}"


def collect_top_session_listens(spark, listens, session_count):
    raw_df = create_df(spark, LISTENS.schema.toDDL(), listens)
    return rows(top_session_listens(raw_df, ChartRules(top_sessions=session_count)))


@pytest.mark.usefixtures("either_plan")
def test_gap_over_twenty_minutes_starts_new_session(spark):
    records = [
        (user, second, "t")
        for user, (times, _) in SESSIONIZATION_CASES.items()
        for second in times
    ]
    sessionized_df = assign_listen_sessions(
        Timelines.split(create_typed_listens_df(spark, records[::-1]))
    )
    expected = [
        (at(second), format_session_id(user, session_number))
        for user, timeline in SESSIONIZATION_CASES.items()
        for second, session_number in zip(*timeline, strict=True)
    ]
    assert_same_rows(rows(sessionized_df.select("start_time", "session_id")), expected)


@pytest.mark.usefixtures("either_plan")
def test_only_first_duplicate_listen_starts_new_session(spark):
    listens_df = create_typed_listens_df(
        spark, [("u", 0, "b"), ("u", 4000, "b"), ("u", 4000, "a"), ("u", 4000, "a")]
    )
    sessionized_df = assign_listen_sessions(Timelines.split(listens_df))
    assert_same_rows(
        rows(
            sessionized_df.select(
                "track_id", "prev_start", "gap_seconds", "is_new_session"
            )
        ),
        [
            ("b", None, None, True),
            ("a", at(0), 4000, True),
            ("a", at(4000), 0, False),
            ("b", at(4000), 0, False),
        ],
    )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    listens=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.integers(-60, 60),
            st.sampled_from("xyz"),
        ),
        min_size=20,
        max_size=60,
    ),
    gap=st.integers(0, 12),
)
def test_all_plans_match_reference_sessionization(spark, listens, gap):
    sessions = defaultdict(list)
    session_numbers = defaultdict(int)
    last_seen = {}
    for user, second, track in sorted(listens, key=lambda listen: listen[1]):
        session_numbers[user] += user not in last_seen or second - last_seen[user] > gap
        last_seen[user] = second
        sessions[format_session_id(user, session_numbers[user])].append(
            (at(second), track)
        )
    expected = [
        (
            session_id,
            events[0][0],
            events[-1][0],
            len(events),
            len({track for _, track in events}),
        )
        for session_id, events in sessions.items()
    ]

    listens_df = create_typed_listens_df(spark, listens)
    columns = ["session_id", "session_start", "session_end", "plays"]
    for conf in ({}, ALL_USERS_HOT_CONF):
        with configured(spark, conf):
            lengths_df = compute_session_lengths(Timelines.split(listens_df), gap)
            assert_same_rows(
                rows(lengths_df.select(*columns, "tracks_count")), expected
            )
    session_bounds = rows(find_sessions(listens_df, gap).select(*columns))
    assert_same_rows(session_bounds, [session[:4] for session in expected])


def test_sessionize_supports_custom_user_and_time_columns(spark):
    records = [
        (7, at(0), "a"),
        (7, at(60.9), "b"),
        (7, at(121), "c"),
        (None, at(0), "d"),
    ]
    clicks_df = create_df(spark, "device int, seen timestamp_ntz, page string", records)
    sessionized_df = sessionize(clicks_df, user="device", time="seen", gap_seconds=60)
    assert sessionized_df.dtypes == [*clicks_df.dtypes, ("session_id", "string")]
    assert dict(rows(sessionized_df.select("page", "session_id"))) == {
        "a": "7:1",
        "b": "7:1",
        "c": "7:2",
    }


def test_nested_span_does_not_end_session(spark):
    spans_df = create_df(
        spark,
        "user_id string, session_start timestamp, session_end timestamp, plays long",
        [
            ("u", at(start), at(end), 1)
            for start, end in [(0, 90), (1, 2), (100, 100), (111, 120)]
        ],
    )
    assert_same_rows(
        rows(merge_spans(spans_df, 10).select("session_id", "session_end", "plays")),
        [("u:1", at(100), 3), ("u:2", at(120), 1)],
    )


def test_join_sessions_matches_events_within_multi_hour_session(spark):
    sessions_df = create_df(
        spark,
        "user_id string, session_start timestamp, session_end timestamp",
        [("u", at(10), at(20_000)), (None, at(0), at(5))],
    ).select(*SPAN_COLUMNS)
    matched_listens = [
        ("u", 10, "first"),
        ("u", 9000, "middle"),
        ("u", 20_000, "last"),
        (None, 5, "nobody"),
    ]
    unmatched_listens = [
        ("u", 9, "x"),
        ("u", 20_001, "x"),
        ("v", 100, "x"),
        ("u", None, "x"),
    ]
    joined_rows = rows(
        join_sessions(
            create_typed_listens_df(spark, matched_listens + unmatched_listens),
            sessions_df,
        )
    )
    assert sorted(row.track_id for row in joined_rows) == [
        "first",
        "last",
        "middle",
        "nobody",
    ]


def test_top_sessions_rank_by_distinct_tracks_and_keep_all_listens(spark):
    tracks_by_user = {"loop": "aaaaa", "pair": "abb", "triple": "abc"}
    listens = [
        raw_listen(user, 0, track)
        for user, tracks in tracks_by_user.items()
        for track in tracks
    ]
    actual = [
        (row.session_id, row.tracks_count)
        for row in collect_top_session_listens(spark, listens, 2)
    ]
    assert sorted(actual) == [("pair:1", 2)] * 3 + [("triple:1", 3)] * 3


def test_session_with_more_distinct_tracks_outranks_many_with_more_plays(spark):
    repeated_listens = [
        raw_listen(f"loop{n}", 0, track)
        for n in range(TRIAL_SESSIONS)
        for track in "abab"
    ]
    distinct_listens = [raw_listen("varied", 0, track) for track in "abc"]
    top_listens = collect_top_session_listens(
        spark, repeated_listens + distinct_listens, 2
    )
    assert {row.session_id for row in top_listens} == {"varied:1", "loop0:1"}


def test_session_length_ties_are_broken_lexicographically_by_id(spark):
    listens = [raw_listen("u", 5000 * number, "t") for number in range(12)]
    assert {
        row.session_id for row in collect_top_session_listens(spark, listens, 2)
    } == {"u:1", "u:10"}


def test_listens_without_track_id_do_not_extend_session(spark):
    tracks = ["a", None, "", "b"]
    listens = [
        raw_listen("u", 900 * index, track) for index, track in enumerate(tracks)
    ]
    assert {
        row.session_id for row in collect_top_session_listens(spark, listens, 5)
    } == {"u:1", "u:2"}


@pytest.mark.usefixtures("either_plan")
def test_top_sessions_can_include_listens_with_invalid_timestamps(spark):
    invalid_time_listens = [
        ("u", "never", None, None, track, "Song") for track in "cab"
    ]
    top_listens = collect_top_session_listens(
        spark, [*invalid_time_listens, raw_listen("u", 0, "z")], 2
    )
    assert {(row.session_id, row.track_id) for row in top_listens} == {
        ("u:1", "a"),
        ("u:2", "b"),
    }


@pytest.mark.parametrize(
    "wrong", [{"gap_seconds": -1}, {"top_sessions": 0}, {"top_songs": 0}]
)
def test_chart_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ChartRules(**wrong)

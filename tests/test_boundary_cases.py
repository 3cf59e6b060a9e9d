"""Boundary-case tests for reports, using small synthetic inputs and hand-computed results."""

from datetime import date

import pytest

from playtrail import queries
from playtrail.functions.times import SECONDS_PER_DAY
from playtrail.settings import ChartRules
from tests.small_export import LISTENS, PROFILES, CHART_RULES
from tests.support import (
    assert_same_rows,
    at,
    feed_record,
    raw_listen,
    raw_profile,
    rows,
    write_tables,
)

WEEK = 7 * SECONDS_PER_DAY
# Bob has three profile rows, and one listen in the export has a null track id.
EXPORT_TABLES = {
    "listens": [*LISTENS, raw_listen("ann", 1, None)],
    "user_profiles": [*PROFILES, raw_profile("bob", "Chile"), raw_profile("bob", None)],
}


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes a dict of tables or (user, seconds, track) listens."""

    def run_query(query, tables, **options):
        if isinstance(tables, list):
            tables = {"listens": [raw_listen(*listen) for listen in tables]}
        return rows(query(spark, write_tables(tmp_path, **tables), **options))

    return run_query


def test_user_stays_active_for_exactly_7_and_28_days(run):
    listens = [
        ("old", SECONDS_PER_DAY - 1, "a"),
        *(("new", day * SECONDS_PER_DAY, "a") for day in (6, 7, 27, 28)),
    ]
    assert sorted(run(queries.rolling_active_users, listens)) == [
        (january(1), 1, 1, 1, 1),
        (january(7), 1, 2, 2, 1),
        (january(8), 1, 1, 2, 0),
        (january(28), 1, 1, 2, 0),
        (january(29), 1, 1, 1, 0),
    ]


def test_session_stays_open_through_last_second_and_across_midnight(run):
    listens = [
        ("u", SECONDS_PER_DAY - 9, "a"),
        ("u", SECONDS_PER_DAY + 9, "a"),
        ("v", SECONDS_PER_DAY + 9, "a"),
        ("w", SECONDS_PER_DAY + 10, "a"),
    ]
    assert sorted(run(queries.peak_concurrent_sessions, listens)) == [
        (january(1), 1, 1, at(SECONDS_PER_DAY - 9)),
        (january(2), 2, 2, at(SECONDS_PER_DAY + 9)),
    ]


def test_rolling_hour_window_looks_back_3599_seconds(run):
    listens = [(user, 0, "a") for user in "uv" for _ in range(30)]
    actual = run(
        queries.implausible_listening_rates,
        [*listens, ("u", 3599, "a"), ("v", 3600, "a")],
    )
    assert sorted(actual) == [("u", 31, at(3599), 1, True), ("v", 30, at(0), 0, False)]


def test_median_of_even_count_averages_middle_values(run):
    durations = {"t": 0, "u": 10, "v": 15, "w": 900}
    listens = [
        (user, second, "a") for user in durations for second in (0, durations[user])
    ]
    actual = run(
        queries.session_length_distribution,
        [*listens, ("u", SECONDS_PER_DAY, "a"), ("u", SECONDS_PER_DAY, "b")],
    )
    assert sorted(actual) == [(1, 4, 8, 4, 12.5, 0.8), (2, 1, 2, 1, 0.0, 1.0)]


def test_session_is_attributed_to_its_start_week(run):
    listens = [
        ("u", WEEK - 1, "a"),
        ("u", WEEK, "a"),
        ("v", 0, "a"),
        ("v", 2 * WEEK, "a"),
    ]
    assert sorted(run(queries.weekly_cohort_retention, listens)) == [
        (january(1), 0, 2, 2, 1.0),
        (january(1), 2, 2, 1, 0.5),
    ]


def test_previous_rank_is_null_after_skipped_week(run):
    first_week = [("u", 0, "a"), ("v", 0, "a"), *[("u", 5, "b")] * 3]
    actual = run(
        queries.weekly_track_chart,
        [*first_week, ("u", WEEK, "b"), ("u", 3 * WEEK, "b")],
    )
    assert sorted(actual) == [
        (january(1), 1, "a", 2, 2, None, 1),
        (january(1), 2, "b", 1, 3, None, 1),
        (january(8), 1, "b", 1, 1, 2, 2),
        (january(22), 1, "b", 1, 1, None, 3),
    ]


def test_track_change_in_under_30_seconds_counts_as_skip(run):
    listens = [
        ("u", 0, "a"),
        ("u", 29, "b"),
        ("u", 59, "a"),
        ("u", 60, "a"),
        ("v", 0, "b"),
    ]
    assert sorted(run(queries.track_session_roles, listens)) == [
        ("a", 3, 1, 1, 1, 1, 1),
        ("b", 2, 2, 1, 1, 0, 0),
    ]


def test_deleted_and_recreated_user_has_two_validity_periods(run):
    changes = [
        (5, False, "Peru"),
        (10, False, "Cuba"),
        (10, True, None),
        (20, False, "Peru"),
    ]
    updates = [
        (seq, at(second), is_deleted, *raw_profile("u", country))
        for seq, (second, is_deleted, country) in enumerate(changes)
    ]
    tables = {"user_profiles": [raw_profile("u", "Peru")], "profile_updates": updates}
    assert_same_rows(
        run(queries.profile_country_history, tables),
        [("u", "Peru", None, at(10), False), ("u", "Peru", at(20), None, True)],
    )


def test_grain_distinguishes_subtotal_from_null_country(run):
    february_start = 31 * SECONDS_PER_DAY
    listens = [
        ("u", february_start - 1, "a"),
        ("u", february_start, "b"),
        ("u", february_start + 1201, "a"),
    ]
    monthly_totals = [(january(1), 1, 2, 1, 2.0), (date(2024, 2, 1), 1, 1, 1, 1.0)]
    assert_same_rows(
        run(queries.country_month_session_totals, listens),
        [
            (grain, None, *row)
            for grain in ("country_month", "month")
            for row in monthly_totals
        ]
        + [(grain, None, None, 2, 3, 1, 1.5) for grain in ("country", "all")],
    )


def test_artist_lift_includes_listens_with_null_artist(run):
    listens = [
        ("u", "a", "x"),
        ("u", "b", None),
        ("v", "a", "x"),
        *[("v", "a", "y")] * 5,
    ]
    tables = {
        "listens": [
            raw_listen(u, 0, track, artist=artist) for u, track, artist in listens
        ]
    }
    actual = run(
        queries.top_artists_in_longest_sessions,
        tables,
        rules=ChartRules(top_sessions=1),
    )
    assert actual == [("x", "Artist x", 1, 1, 1, 2.0)]


def test_gap_equal_to_threshold_continues_session_for_every_threshold(run):
    listens = [("u", 0, "a"), ("u", 300, "b"), ("u", 901, "b")]
    assert sorted(
        run(queries.session_gap_sweep, listens, gaps_minutes=(5, 10, 20))
    ) == [
        (5, 2, 1, 1.5, 2, ["b", "a"]),
        (10, 2, 1, 1.5, 2, ["b", "a"]),
        (20, 1, 0, 3.0, 2, ["b", "a"]),
    ]


def test_malformed_line_gets_first_matching_reason(run):
    header = "userid\ttimestamp\tartid\tartname\ttraid\ttraname"
    prefix = "x\t" * 5
    texts = [
        "any header",
        " \t",
        header,
        '"x',
        f"{prefix}x\t",
        f'{prefix}"',
        f'{prefix}""',
    ]
    lines = [
        (line_no, "f", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    actual = run(queries.malformed_line_report, {"listen_lines": lines})
    assert sorted(row[2:] for row in actual) == [
        (2, 2, "blank"),
        (3, 6, "repeated_header"),
        (4, 1, "too_few_fields"),
        (5, 7, "too_many_fields"),
        (6, 6, "open_quote"),
    ]


def test_unexpected_value_percentage_excludes_missing_values(run):
    times = ["soon", "soon", "2030-01-01T00:00:00Z", "2030-01-01T00:00:01Z", ""]
    titles = ["x" * 500, "x" * 501, None, None, None]
    listens = [
        ("u", time, None, None, "a", title) for time, title in zip(times, titles)
    ]
    assert sorted(run(queries.unexpected_value_summary, {"listens": listens})) == [
        ("bad_time", "soon", 2, 1, 2, 50.0),
        ("long_track_name", "x" * 501, 1, 1, 1, 50.0),
        ("time_out_of_range", "2030-01-01T00:00:01Z", 1, 1, 1, 25.0),
    ]


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    listens = [(user, *[None] * 5) for user in ("b", "🎵🎵", "Z", "", "", None)]
    actual = {
        row[0]: row[1:]
        for row in run(queries.listen_column_profile, {"listens": listens})
    }
    assert actual["userid"] == (6, 1, 2, 3, 1, 2, "Z", 1)
    assert actual["traid"] == (6, 6, 0, 0, None, None, None, None)


def test_join_audit_assigns_first_matching_status_per_user(run):
    countries = {"b": ["X", "Y", "Y"], "c": ["X", ""], "d": [None], "e": ["X"]}
    tables = {
        "listens": [raw_listen(user, 0, "a") for user in "abbc"],
        "user_profiles": [
            raw_profile(user, c) for user in countries for c in countries[user]
        ],
    }
    assert sorted(run(queries.profile_join_audit, tables)) == [
        ("a", 1, 0, 0, 0, "no_profile"),
        ("b", 2, 3, 2, 4, "conflicting"),
        ("c", 1, 2, 1, 1, "repeated"),
        ("d", 0, 1, 0, 0, "no_country"),
        ("e", 0, 1, 1, 0, "ok"),
    ]


def test_concentration_matches_published_chart_with_duplicate_profiles(run):
    actual = run(queries.top_song_concentration, EXPORT_TABLES, rules=CHART_RULES)
    assert actual == [
        ("a", "Song a", 8, 2, 2, "bob", 0.75, 1),
        ("b", "Song b", 4, 2, 2, "bob", 0.75, 2),
        ("d", "Song d", 3, 1, 1, "bob", 1.0, 3),
    ]
    chart = run(queries.top_songs_end_to_end, EXPORT_TABLES, rules=CHART_RULES)
    assert [row[:3] for row in actual] == [row[:3] for row in chart]


def test_only_profile_join_fanout_increases_play_count(run):
    actual = sorted(
        run(queries.chart_play_accounting, EXPORT_TABLES, rules=CHART_RULES)
    )
    assert [row.plays for row in actual] == [18, 17, 8, 16, 15]


def test_chart_inputs_are_validated_after_session_selection(run):
    report = run(queries.chart_input_quality_report, EXPORT_TABLES, rules=CHART_RULES)
    (failed_check,) = (row for row in report if not row.success)
    assert failed_check == ("profiles", "not_null", "country", 5, 1, False)
    assert [row.element_count for row in report if row.suite == "top_sessions"] == [
        8
    ] * 4


def test_looped_track_charts_when_cutoff_includes_its_session(run):
    actual = run(
        queries.top_songs_by_session_cutoff,
        EXPORT_TABLES,
        cutoffs=(1, 2, 3),
        top_songs=1,
    )
    assert [(row.track_id, row.plays) for row in sorted(actual)] == [
        ("a", 2),
        ("a", 4),
        ("loop", 9),
    ]


@pytest.mark.parametrize(("limit", "leader"), [(9, "loop"), (8, "a")])
def test_account_is_excluded_only_above_hourly_limit(run, limit, leader):
    actual = run(
        queries.top_songs_without_flagged_accounts,
        EXPORT_TABLES,
        max_plays_per_hour=limit,
    )
    assert actual[0].track_id == leader


def test_delay_equal_to_limit_counts_as_on_time(run):
    feed = [
        feed_record(delay, delay, raw_listen("u", 0, "a")) for delay in (-1, 0, 60, 61)
    ]
    actual = run(
        queries.delivery_delay_profile, {"listen_feed": feed}, limits_seconds=(60, 61)
    )
    assert sorted(actual) == [(60, 2, 1, 1, 0.5), (61, 3, 0, 1, 0.75)]

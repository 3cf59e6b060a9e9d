"""Tests for song aggregation, ranking and chart summaries."""

from playtrail.operators.songs import (
    summarize_chart,
    aggregate_song_audience,
    build_song_chart,
    top_songs,
)
from tests.support import assert_same_rows, create_df, rows

LISTENS_SCHEMA = "user_id string, track_id string, track_name string"
PROFILES_SCHEMA = "user_id string, country string"
CHART_SCHEMA = "track_id string, track_name string, plays long, distinct_users long"


def test_audience_plays_and_countries_follow_left_join_semantics(spark):
    profiles = [
        ("twice", "b"),
        ("twice", "b"),
        ("torn", "É"),
        ("torn", "Z, The"),
        ("blank", None),
    ]
    listeners_by_track = {
        "no profile": ["stranger", "stranger"],
        "no user": [None],
        "no country": ["blank"],
        "repeated": ["twice"],
        "mixed": ["twice", "torn", "torn", "blank", None],
    }
    listens = [
        (user, track, None)
        for track, users in listeners_by_track.items()
        for user in users
    ]
    audience_df = aggregate_song_audience(
        create_df(spark, LISTENS_SCHEMA, listens),
        create_df(spark, PROFILES_SCHEMA, [*profiles, (None, "Nowhere")]),
    )
    assert_same_rows(
        rows(audience_df.drop("track_name")),
        [
            ("no profile", 2, 1, ""),
            ("no user", 1, 0, ""),
            ("no country", 1, 1, ""),
            ("repeated", 2, 1, "b"),
            ("mixed", 8, 3, "Z, The,b,É"),
        ],
    )


def test_songs_are_ordered_by_plays_then_title_then_id(spark):
    expected_order = [
        ("9", "z"),
        ("5", None),
        ("4", "Z"),
        ("1", "a"),
        ("2", "a"),
        ("1", "é"),
    ]
    listens_df = create_df(
        spark,
        LISTENS_SCHEMA,
        [("u", *song) for song in [*expected_order[::-1], ("9", "z")]],
    )
    chart_df = top_songs(listens_df, create_df(spark, PROFILES_SCHEMA, []), 5)
    assert rows(chart_df.select("track_id", "track_name")) == expected_order[:5]


def test_play_counts_are_weighted_by_copies_column(spark):
    listens_df = create_df(
        spark,
        f"{LISTENS_SCHEMA}, copies long",
        [("u", "a", "A", 1), ("u", "b", "B", 7)],
    )
    assert rows(build_song_chart(listens_df, 1)) == [("b", "B", 7, 1, 1)]


def test_summary_aggregates_all_songs_and_lists_top_five(spark):
    chart_df = create_df(
        spark,
        CHART_SCHEMA,
        [(f"t{plays}", "Song", plays, plays % 2) for plays in range(1, 7)],
    )
    assert rows(summarize_chart(chart_df)) == [
        (6, 21, 3.5, 6, 1, 0.5, ["t6", "t5", "t4", "t3", "t2"])
    ]

"""Tests for the skew-handling operators that spread a hot key across partitions."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, desc, lit, timestamp_seconds, when

from playtrail.operators import timelines
from playtrail.operators.copies import count_copies, repeat_rows
from playtrail.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    join_dimension,
    salted_lookup,
    tiled_join,
    with_country,
)
from playtrail.operators.ranking import top_n_rows, with_row_number
from playtrail.operators.sequences import forward_fill, with_neighbours
from playtrail.operators.sessions import with_session_no
from playtrail.operators.timelines import HOT_ROWS_SETTING, Timelines
from playtrail.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    at,
    create_df,
    get_largest_partition_share,
    rows,
    create_typed_listens_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_user_ids(df):
    return {row.user_id for row in rows(df.select("user_id").distinct())}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed listens where one user accounts for a third of the rows."""
    row_id = col("id")
    return spark.range(240_000, numPartitions=8).select(
        when(row_id % 3 == 0, "shared")
        .otherwise((row_id % 997).cast("string"))
        .alias("user_id"),
        timestamp_seconds(row_id * 7).alias("start_time"),
    )


def test_split_isolates_hot_user_with_one_third_of_rows(lopsided):
    split = Timelines.split(lopsided)
    assert get_user_ids(split.hot) == {"shared"}
    assert split.ordinary.count() == 160_000


def test_hot_user_sessionization_and_neighbours_are_spread_across_partitions(
    spark, lopsided
):
    split = Timelines.split(lopsided)
    with configured(spark, NO_COALESCE_CONF):
        assert (
            get_largest_partition_share(
                with_session_no(split).hot.where("session_no = 1")
            )
            < 0.2
        )
        with_next_df = with_neighbours(split, ["start_time"]).hot.where(
            "next IS NOT NULL"
        )
        assert get_largest_partition_share(with_next_df) < 0.2


def test_all_users_are_hot_when_max_hot_users_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(timelines, "MAX_HOT_USERS", 1)
    listens_df = create_typed_listens_df(
        spark, [(user, 0, "t") for user in ["a", "a", None, None, "rare"]]
    )
    with configured(spark, {HOT_ROWS_SETTING: "1"}):
        split = Timelines.split(listens_df)
    assert get_user_ids(split.hot) == {"a", None, "rare"}
    assert split.ordinary.isEmpty()


@pytest.mark.usefixtures("either_plan")
def test_with_neighbours_spans_hour_boundaries_and_gaps(spark):
    seconds = [None, 0, 3599, 3600, 3601, 7000, 500_000, 900_000]
    split = Timelines.split(
        create_typed_listens_df(spark, [("u", second, "t") for second in seconds])
    )
    neighbours_df = with_neighbours(split, ["start_time"]).union()
    result_df = neighbours_df.select(
        "previous.start_time", "start_time", "next.start_time"
    )
    times = [None, *map(at, seconds), None]
    assert_same_rows(rows(result_df), zip(times, times[1:], times[2:]))


@pytest.mark.usefixtures("either_plan")
def test_forward_fill_uses_latest_value_at_or_before_event_time(spark):
    updates = [
        ("u", at(100), "first"),
        ("u", at(90_000), "second"),
        ("other", at(0), "foreign"),
    ]
    expected = {
        99: None,
        100: "first",
        50_000: "first",
        90_000: "second",
        900_000: "second",
    }
    events = [("u", at(second), None) for second in expected]
    df = create_df(
        spark, "user_id string, start_time timestamp, plan string", updates + events
    )
    result_df = (
        forward_fill(Timelines.split(df), "plan").union().select("start_time", "plan")
    )
    assert_same_rows(
        rows(result_df), [(at(second), plan) for second, plan in expected.items()]
    )


def test_row_numbers_continue_across_range_partitions_and_restart_per_group(spark):
    group_key = when(col("id") % 3 > 0, col("id") % 5)
    df = spark.range(3000).select(
        group_key.alias("group"), (col("id") % 4).alias("tied")
    )
    with configured(spark, NO_COALESCE_CONF):
        actual = rows(with_row_number(df, [desc("tied")], "number", per=["group"]))
    group_counts, expected = Counter(), []
    for row in sorted(rows(df), key=lambda row: -row.tied):
        group_counts[row.group] += 1
        expected.append((*row, group_counts[row.group]))
    assert_same_rows(actual, expected)


def test_top_n_rows_handles_null_group_and_groups_smaller_than_n(spark):
    df = create_df(
        spark, "kind string, size int", [(None, 1), (None, 3), (None, 2), ("a", 5)]
    )
    top_df = top_n_rows(df, [desc("size")], 2, per=["kind"], rank="place")
    assert_same_rows(rows(top_df), [(None, 3, 1), (None, 2, 2), ("a", 5, 1)])
    assert rows(top_n_rows(df, [desc("size")], 2)) == [("a", 5), (None, 3)]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts_df = count_copies(spark.range(10_001).select(lit("same").alias("value")))
    repeated_df = repeat_rows(counts_df, "copies", "copy", chunk_size=100)
    assert sorted(row.copy for row in rows(repeated_df)) == list(range(1, 10_002))
    assert get_largest_partition_share(repeated_df) < 0.25


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_splits_hot_key_without_aqe(spark, hot_key):
    fact_df = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    dim_df = fact_df.where("id < 100").groupBy("key").count()
    no_aqe_conf = {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS_SETTING: "50"}
    with configured(spark, NO_BROADCAST_CONF | no_aqe_conf):
        joined_df = salted_lookup(fact_df, dim_df, ["key"], ["id"], "left")
        assert get_largest_partition_share(joined_df) < 0.2
        assert_same_rows(
            rows(joined_df), rows(join_dimension(fact_df, dim_df, ["key"], "left"))
        )


def test_dimension_join_is_null_safe_but_country_lookup_is_not(spark):
    listens_df = create_df(spark, "user_id string", [(None,), ("u",), ("stranger",)])
    profiles_df = create_df(
        spark, "user_id string, country string", [(None, "N"), ("u", "A"), ("u", "A")]
    )
    assert_same_rows(
        rows(join_dimension(listens_df, profiles_df, ["user_id"])), rows(profiles_df)
    )
    assert_same_rows(
        rows(with_country(listens_df, profiles_df)),
        [(None, None), ("u", "A"), ("u", "A"), ("stranger", None)],
    )


def test_tiled_join_emits_each_pair_once_and_spreads_large_group_across_partitions(
    spark,
):
    df = create_df(
        spark, "id int, kind string, size int", [(n, "all", 40) for n in range(40)]
    )
    joined_df = tiled_join(df, df.withColumnRenamed("id", "other"), "kind", "size", 4)
    assert_same_rows(rows(joined_df.drop("kind")), product(range(40), repeat=2))
    assert get_largest_partition_share(joined_df) < 0.25

"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from playtrail import queries
from playtrail.operators import spans
from playtrail.operators.joins import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    join_dimension,
)
from playtrail.operators.sessions import compute_session_lengths
from playtrail.operators.spans import find_sessions
from playtrail.plans.longest import top_session_listens
from playtrail.quality.suites import build_listens_suite
from playtrail.schemas import LISTENS
from playtrail.session import configured
from playtrail.sources.listens import read_listens, read_timelines
from playtrail.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF

# AQE thresholds low enough that a few thousand rows count as a skewed partition.
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_session_lengths_use_one_pruned_scan_and_one_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(
        compute_session_lengths(read_timelines(spark, odd_dir, having=["track_id"]))
    )
    assert (
        count_plan_operators(plan, "Scan")
        == count_plan_operators(plan, "Exchange")
        == count_plan_operators(plan, "Sort")
        == 1
    )
    assert "ReadSchema: struct<userid:string,timestamp:string,traid:string>" in plan
    assert "PushedFilters: [IsNotNull(traid)" in plan
    assert plan.count("RLIKE") == 1


def test_find_sessions_shuffles_only_aggregates(spark, odd_dir, plan_of):
    plan = plan_of(find_sessions(read_listens(spark, odd_dir)))
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(shuffle_inputs) == 2
    assert not any(
        name in columns
        for columns in shuffle_inputs
        for name in ("track", "start_time")
    )


def test_top_session_listens_are_fetched_without_a_shuffle(spark, sample_dir, plan_of):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(top_session_listens(read_table(spark, sample_dir, LISTENS)))
    assert (
        count_plan_operators(plan, "Exchange") == 0
        and count_plan_operators(plan, "BroadcastHashJoin") == 1
    )
    assert re.search(r"PushedFilters: .*In\(userid", plan)


def test_listens_are_filtered_to_session_users_before_shuffle(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(spans, "MAX_LISTED_SESSIONS", 1)
    user_count = read_listens(spark, odd_dir).select("user_id").distinct().count()
    with configured(
        spark, NO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: str(user_count)}
    ):
        plan = plan_of(queries.top_songs_per_country(spark, odd_dir))
    (semi_join_id,) = re.findall(
        r"BroadcastHashJoin LeftSemi BuildRight \((\d+)\)", plan
    )
    (exchange_id,) = re.findall(r"\((\d+)\) Exchange\nInput .*start_time", plan)
    assert int(semi_join_id) < int(exchange_id)


def test_quality_suite_runs_in_a_single_pass(spark, odd_dir, plan_of):
    plan = plan_of(build_listens_suite(read_listens(spark, odd_dir)).report())
    assert (
        count_plan_operators(plan, "Scan")
        == count_plan_operators(plan, "Exchange")
        == 1
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        queries.weekly_track_chart(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_within_row_limit(spark, plan_of, size, join):
    with configured(spark, {BROADCAST_ROWS_SETTING: "10"}):
        dimension_df = broadcast_if_small(spark.range(size))
    assert (
        count_plan_operators(
            plan_of(join_dimension(spark.range(100), dimension_df, ["id"])), join
        )
        == 1
    )


def test_join_to_aggregated_dimension_allows_skew_join_optimization(spark, plan_of):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with configured(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined_df = join_dimension(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)

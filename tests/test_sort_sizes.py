"""Tests that per-user sorts scale with input size by using more tasks rather than larger ones."""

import random
from unittest.mock import patch

import pytest

from playtrail import queries
from playtrail.operators.partitions import SORT_TASK_BYTES_SETTING
from playtrail.plans import robustness
from playtrail.session import configured
from tests.support import (
    assert_matches_sql_definition,
    feed_record,
    get_largest_partition_share,
    raw_listen,
    write_tables,
)

# Small enough that a few thousand listens need more tasks than spark.sql.shuffle.partitions.
SMALL_SORT_TASKS_CONF = {SORT_TASK_BYTES_SETTING: "1500"}


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a dataset of many users with few listens each to a path that Spark escapes."""
    rng = random.Random(0)
    listens = [
        raw_listen(f"u{n % 500}", rng.randrange(20_000), f"t{rng.randrange(30)}")
        for n in range(4_000)
    ]
    feed = [feed_record(1, 20_100, raw_listen("u0", 20_000, "t0"))]
    data_dir = tmp_path_factory.mktemp("crowd") / "all users"
    return write_tables(data_dir, listens=listens, listen_feed=feed)


def test_session_gap_sweep_uses_many_small_partitions(spark, crowd_dir):
    with configured(spark, SMALL_SORT_TASKS_CONF):
        with patch.object(
            robustness, "materialize", wraps=robustness.materialize
        ) as materialize_spy:
            sweep_df = queries.session_gap_sweep(spark, crowd_dir)
        assert_matches_sql_definition(sweep_df, "session_gap_sweep", crowd_dir)
        assert get_largest_partition_share(materialize_spy.call_args.args[0]) < 0.1


@pytest.mark.parametrize("name", ["refresh_top_songs", "user_listening_summary"])
def test_sorting_spans_across_many_partitions_preserves_sessions(
    spark, crowd_dir, name
):
    with configured(spark, SMALL_SORT_TASKS_CONF):
        assert_matches_sql_definition(
            getattr(queries, name)(spark, crowd_dir), name, crowd_dir
        )


def test_longest_sessions_per_user_uses_many_small_partitions(spark, crowd_dir):
    with configured(spark, SMALL_SORT_TASKS_CONF):
        longest_sessions_df = queries.longest_sessions_per_user(spark, crowd_dir)
        assert_matches_sql_definition(
            longest_sessions_df, "longest_sessions_per_user", crowd_dir
        )
        assert get_largest_partition_share(longest_sessions_df) < 0.1

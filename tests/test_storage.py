"""Tests for lossless TSV serialization, scratch tables and partitioned tables."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, desc

from playtrail.functions.times import SECONDS_PER_DAY
from playtrail.storage import tsv
from playtrail.storage.partitioned import BatchLog, StagedTable, by_day
from playtrail.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.odd_tables import TITLES
from tests.support import (
    Crash,
    assert_same_rows,
    at,
    crashing,
    get_data_file_mtimes,
    create_df,
    read_single_file_lines,
    rows,
)

COUNTS_SCHEMA = "moment timestamp, plays int"

special_text_strategy = st.none() | st.text(
    '\t\n\r"\\ #,aé🎵\0\ufeff', min_size=1, max_size=6
)
timestamp_strategy = st.none() | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30))


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(special_text_strategy, timestamp_strategy, special_text_strategy),
        min_size=40,
        max_size=80,
    )
)
@example(records=[(title or None, None, title or None) for title in TITLES])
@example(records=[])
def test_tsv_round_trip_is_lossless(spark, records):
    df = create_df(spark, "first string, time timestamp, last string", records)
    output_dir = create_scratch_folder(spark, "text")
    tsv.write_tsv(df, output_dir)
    assert_same_rows(rows(tsv.read_tsv(spark, output_dir, df.schema)), records)


def test_write_report_overwrites_with_single_sorted_file(spark, tmp_path):
    for num_rows in (5, 3):
        tsv.write_report(
            spark.range(num_rows, numPartitions=3), str(tmp_path), [desc("id")]
        )
    assert read_single_file_lines(tmp_path) == ["id", "2", "1", "0"]


def test_read_tsv_rejects_header_schema_mismatch(spark, tmp_path):
    tsv.write_tsv(spark.range(1), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        tsv.read_tsv(spark, str(tmp_path), "plays long").collect()


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    existing_dir = Path(create_scratch_folder(spark, "before"))
    with pytest.raises(Crash), scratch_scope():
        outer_dir = Path(create_scratch_folder(spark, "outer"))
        with scratch_scope():
            inner_dir = Path(create_scratch_folder(spark, "inner"))
        assert outer_dir.exists() and not inner_dir.exists()
        raise Crash
    assert existing_dir.exists() and not outer_dir.exists()


def test_create_scratch_folder_requires_checkpoint_directory_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "table")


@pytest.fixture
def three_days(spark, tmp_path):
    table = StagedTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, by_day("moment")
    )
    table.create(
        create_df(
            spark,
            COUNTS_SCHEMA,
            [
                (at(0), 1),
                (at(5), 1),
                (at(SECONDS_PER_DAY), 1),
                (at(2 * SECONDS_PER_DAY), 1),
            ],
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, three_days):
    unaffected_mtimes = get_data_file_mtimes(Path(three_days.path) / "day=2024-01-02")
    updates = [(at(5), 9), (at(3 * SECONDS_PER_DAY), 9)]
    affected_partitions = three_days.upsert(
        create_df(spark, COUNTS_SCHEMA, updates), ["moment"]
    )
    assert sorted(affected_partitions) == ["2024-01-01", "2024-01-04"]
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_data_file_mtimes(three_days.path).items()
    )
    unchanged_rows = [
        (at(0), 1),
        (at(SECONDS_PER_DAY), 1),
        (at(2 * SECONDS_PER_DAY), 1),
    ]
    assert_same_rows(
        rows(spark.read.parquet(three_days.path).drop("day")), unchanged_rows + updates
    )


def test_replace_clears_partition_with_no_replacement_rows(spark, three_days):
    three_days.replace(
        ["2024-01-01", "2024-01-02"],
        create_df(spark, COUNTS_SCHEMA, [(at(SECONDS_PER_DAY), 4)]),
    )
    assert_same_rows(
        rows(three_days.read()),
        [(at(SECONDS_PER_DAY), 4), (at(2 * SECONDS_PER_DAY), 1)],
    )


def test_read_completes_interrupted_partition_swap(spark, three_days):
    doubled_df = three_days.read(["2024-01-01"]).withColumn("plays", col("plays") * 2)
    with crashing(StagedTable, "_publish_pending", on_call=2), pytest.raises(Crash):
        three_days.replace(["2024-01-01"], doubled_df)
    # Simulate the worst-case crash: old files are deleted but new ones are not yet published.
    for path in get_data_file_mtimes(Path(three_days.path) / "day=2024-01-01"):
        path.unlink()
    assert_same_rows(rows(three_days.read(["2024-01-01"])), [(at(0), 2), (at(5), 2)])


def test_batch_log_add_is_idempotent(spark, tmp_path):
    batch_log = BatchLog(
        spark, str(tmp_path / "log"), f"{COUNTS_SCHEMA}, batch string", by_day("moment")
    )
    for batch_id in ("0", "1", "1"):
        batch_log.add(create_df(spark, COUNTS_SCHEMA, [(at(0), 1)]), batch_id)
    assert_same_rows(rows(batch_log.read()), [(at(0), 1, "0"), (at(0), 1, "1")])

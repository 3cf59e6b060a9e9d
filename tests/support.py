"""Test helpers for building inputs, collecting results, and computing reference sessions in Python."""

import math
import uuid
from collections import defaultdict, namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail import schemas
from playtrail.definitions import load_query_sql, prepend_shared_ctes
from playtrail.operators.joins import BROADCAST_ROWS_SETTING
from playtrail.operators.timelines import HOT_ROWS_SETTING

INPUT_TABLES = (
    schemas.LISTENS,
    schemas.USER_PROFILES,
    schemas.LISTEN_FEED,
    schemas.PROFILE_UPDATES,
    schemas.LISTEN_LINES,
    schemas.PROFILE_LINES,
    schemas.APP_EVENTS,
)
TYPED_LISTENS_SCHEMA = (
    "user_id string, start_time timestamp, track_id string, track_name string"
)

# Configs that force small test inputs to use the query plans meant for large tables.
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
ALL_USERS_HOT_CONF = {HOT_ROWS_SETTING: "0"}
SOME_USERS_HOT_CONF = {HOT_ROWS_SETTING: "60"}

# A Monday. Naive datetimes represent UTC throughout the tests.
BASE_TIME = datetime(2024, 1, 1)

Listen = namedtuple("Listen", "user time track artist name")


def at(seconds):
    """Return ``BASE_TIME`` plus ``seconds``, or None if ``seconds`` is None."""
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def format_timestamp(time):
    """Format a datetime in the export's ISO 8601 format."""
    return time.isoformat(timespec="seconds") + "Z"


def raw_listen(user, seconds, track, name=None, artist="a"):
    return (
        user,
        format_timestamp(at(seconds)),
        artist,
        f"Artist {artist}",
        track,
        name or f"Song {track}",
    )


def raw_profile(user, country):
    return (user, None, None, country, None)


def feed_record(delivery_id, received_seconds, listen):
    return (delivery_id, at(received_seconds), *listen)


def create_df(spark, schema, records):
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(records, to_arrow_schema(schema)), schema
    )


def create_typed_listens_df(spark, records):
    """Create a typed listens DataFrame from (user, seconds after ``BASE_TIME``, track) tuples."""
    listens = [
        (user, at(seconds), track, f"Song {track}") for user, seconds, track in records
    ]
    return create_df(spark, TYPED_LISTENS_SCHEMA, listens)


def write_tables(data_dir, **records):
    """Write every input table to ``data_dir`` as Parquet, empty unless records are provided."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = _strip_timezones(to_arrow_schema(table.schema))
        arrow_table = _to_arrow_table(records.get(table.name, []), schema)
        pq.write_table(arrow_table, Path(data_dir) / f"{table.name}.parquet")
    return str(data_dir)


def rows(df):
    """Collect a DataFrame as named tuples, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    table = table.cast(_strip_timezones(table.schema))
    record_type = namedtuple("Record", table.column_names, rename=True)
    return [
        record_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
    return connection


def select(data_dir, query):
    """Run a DuckDB query over ``data_dir`` with the SQL definitions' shared CTEs in scope."""
    return connect_duckdb(data_dir).sql(prepend_shared_ctes(query)).fetchall()


def assert_matches_sql_definition(actual_df, name, data_dir):
    """Assert that a DataFrame's column names and rows match the named query's SQL definition."""
    expected = connect_duckdb(data_dir).sql(load_query_sql(name))
    assert actual_df.columns == expected.columns
    assert_same_rows(rows(actual_df), expected.fetchall())


@cache
def complete_listens(data_dir):
    """Return listens that have a user, time and track, sorted by those fields."""
    query = "SELECT user_id, start_time, track_id, artist_id, track_name FROM complete_history"
    return sorted(
        (Listen(*row) for row in select(data_dir, query)), key=lambda row: row[:3]
    )


@cache
def plain_sessions(data_dir):
    """Sessionize the sorted complete listens in a single pass and return them keyed by session id."""
    sessions = defaultdict(list)
    session_numbers = defaultdict(int)
    last_time = {}
    for listen in complete_listens(data_dir):
        previous_time = last_time.get(listen.user)
        if previous_time is None or listen.time - previous_time > timedelta(minutes=20):
            session_numbers[listen.user] += 1
        last_time[listen.user] = listen.time
        sessions[f"{listen.user}:{session_numbers[listen.user]}"].append(listen)
    return dict(sessions)


def get_reference_countries(data_dir):
    return dict(select(data_dir, "SELECT user_id, country FROM user_countries"))


def get_data_file_mtimes(directory):
    """Return the modification time of each data file under ``directory``."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def count_rows_written(directory, mtimes_before):
    """Count rows in newly added Parquet files, asserting that existing files are unchanged."""
    mtimes_after = get_data_file_mtimes(directory)
    assert mtimes_before.items() <= mtimes_after.items()
    return sum(
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    )


def count_rows_shuffled(spark, action):
    """Run ``action`` and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark may already have evicted skipped stages from the status store.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def get_largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def read_single_file_lines(directory):
    """Read the lines of the only data file under ``directory``."""
    (path,) = get_data_file_mtimes(directory)
    return path.read_text(encoding="utf-8").splitlines()


class Crash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def crashing(owner, name, on_call=1):
    """Temporarily patch a function or method to raise ``Crash`` on call number ``on_call``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def maybe_crash(*args, **kwargs):
        if next(call_counter) == on_call:
            raise Crash
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_crash):
        yield


def _to_arrow_table(records, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def _strip_timezones(schema):
    naive_type = pa.timestamp("us")
    return pa.schema(
        f.with_type(naive_type) if pa.types.is_timestamp(f.type) else f for f in schema
    )


def _sort_key(row):
    rounded = (f"{value:.6e}" if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

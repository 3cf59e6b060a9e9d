"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from playtrail.session import build_session, configured
from tests.odd_tables import write_edge_case_tables
from tests.support import ALL_USERS_HOT_CONF, write_tables

_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "playtrail tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Compilation dominates the runtime on tiny tables, so limit JIT compilation.
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic dataset of about 30,000 listens."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a realistic dataset large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables covering nulls, ties, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=[{}, ALL_USERS_HOT_CONF], ids=["ordinary users", "hot users"])
def either_plan(spark, request):
    """Runs a test once with the plans for ordinary users and once with those for hot ones."""
    with configured(spark, request.param):
        yield

"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playtrail.session import configured
from playtrail.storage import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, folders.TemporaryFolder] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing :func:`scratch_scope`, or else as long as the application.
    """
    return _create_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so they do not accumulate across batches."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` or the original session.

    This truncates the lineage, so losing an executor causes a task retry rather than a full
    recomputation. Downstream plans also get accurate size statistics and column pruning.
    """
    spark = spark or rows.sparkSession
    folder = _create_folder(spark, "table")
    path = folders.join_path(folder.path, "rows")
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Others are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_and_release(rows: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release ``upstream_dfs``, which must have no other consumers."""
    materialized_df = materialize(rows)
    release(*upstream_dfs)
    return materialized_df


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by the driver and executors.

    It must be configured on a cluster. In local mode, a temporary one is created if none is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = folders.make_temporary_folder(
        spark, f"file://{tempfile.gettempdir()}", "playtrail"
    )
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> folders.TemporaryFolder:
    folder = folders.make_temporary_folder(
        spark, get_shared_folder(spark), f"playtrail-{label}"
    )
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder

"""Spark session setup for operators that process full texts in Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from playtrail.storage import folders
from playtrail.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]

# Arrow batches default to 64 MB, and the executor and its Python worker each hold several copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and reduce the Arrow batch size if it is not configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    # A package imported from an archive was already shipped with the application.
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = folders.make_temporary_folder(
        spark, get_shared_folder(spark), "playtrail-source"
    )
    path = folders.join_path(folder.path, f"playtrail-{uuid.uuid4().hex}.zip")
    folders.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)

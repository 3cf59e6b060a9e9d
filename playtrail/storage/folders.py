"""File utilities for any Spark-supported file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary folder owned by this application, with a callback to delete it early."""

    path: str
    remove: Callable[[], None]


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def sibling_path(folder: str, suffix: str) -> str:
    """Return the sibling path formed by appending ``suffix`` to the name of ``folder``."""
    return str(folder).rstrip("/") + suffix


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move all files from ``source`` to ``target``, which must have no conflicting file names."""
    fs, source_path = _resolve(spark, source)
    make_folder(spark, target)
    for status in fs.listStatus(source_path):
        _, target_path = _resolve(spark, join_path(target, status.getPath().getName()))
        if not fs.rename(status.getPath(), target_path):
            raise OSError(f"could not move {status.getPath()} to {target}")


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> TemporaryFolder:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def remove() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return TemporaryFolder(path, remove)


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file as UTF-8 text."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file as text, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the path is replaced, gains files or changes size."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return "absent"
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    # Object stores have no folder modification time, but Spark uses new file names on each write.
    file_name = _first_file_name(fs, hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}:{file_name}"


def _first_file_name(fs: JavaObject, hadoop_path: JavaObject) -> str | None:
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return name
    return None


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

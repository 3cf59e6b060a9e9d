"""Readers for a data folder's corpus tables, each a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playtrail.storage import folders


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return _read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return _read_table(spark, data_dir, "labels")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return _read_table(spark, data_dir, "pages")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id`` and ``embedding`` (an array of floats)."""
    return _read_table(spark, data_dir, "embeddings")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(folders.join_path(data_dir, f"{name}.parquet"))

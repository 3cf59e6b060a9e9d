"""Locate and read raw Parquet or TSV inputs, and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from playtrail.schemas import Table
from playtrail.storage import folders, tsv

_PARQUET_SUFFIX = ".parquet"

# Per-type default for a column missing from a file. Each sentinel sorts after all real values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "9223372036854775807",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00'",
}


def locate(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return a table's path under ``data_dir``: ``NAME.parquet``, ``NAME.tsv`` or ``NAME``."""
    if not data_dir:
        raise ValueError("no data folder was given")
    for suffix in (_PARQUET_SUFFIX, ".tsv", ""):
        path = folders.join_path(data_dir, table.name + suffix)
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table named {table.name}")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's raw rows from ``data_dir``."""
    return read_path(spark, locate(spark, data_dir, table), table)


def read_path(
    spark: SparkSession,
    path: str,
    table: Table,
    export_format: tsv.ExportFormat = tsv.DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Read the raw rows at ``path`` using the table's declared schema.

    Columns are resolved by name from each file's Parquet footer or TSV header. Missing optional
    columns are read as null; a missing required column raises an error identifying the file.
    """
    if not is_parquet(spark, path):
        return tsv.read_export(spark, path, table, export_format)
    is_folder = folders.is_folder(spark, path)
    for file in _find_suspect_files(spark, path, table) if is_folder else [path]:
        table.require_columns(spark.read.parquet(file).columns, file)
    return spark.read.schema(table.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path or its files have a Parquet extension. Anything else is text."""
    if str(path).rstrip("/").endswith(_PARQUET_SUFFIX):
        return True
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_by_format = files.groupBy(col("path").endswith(_PARQUET_SUFFIX))
    sample_paths = dict(files_by_format.agg(F.min("path")).collect())
    if len(sample_paths) > 1:
        raise ValueError(
            f"{path} mixes Parquet and text: {sample_paths[True]}, {sample_paths[False]}"
        )
    return True in sample_paths


def _find_suspect_files(
    spark: SparkSession, folder: str, table: Table
) -> Iterator[str]:
    """Find the Parquet files in a folder that may be missing a required column.

    Missing columns default to a sentinel, so predicate pushdown can use footer statistics to skip
    files that have the column. For types without a sentinel, any file containing nulls is flagged.
    """
    fields = [table.schema[name] for name in table.required]
    sentinels = [
        _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString(), "NULL")
        for field in fields
    ]
    fields_with_defaults = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for field, sentinel in zip(fields, sentinels)
    ]
    has_sentinel = " OR ".join(
        f"`{field.name}` <=> {sentinel}" for field, sentinel in zip(fields, sentinels)
    )
    flagged_df = (
        spark.read.schema(StructType(fields_with_defaults))
        .parquet(folder)
        .where(has_sentinel)
    )
    files = flagged_df.select("_metadata.file_path").distinct()
    return (unquote(file) for (file,) in files.toLocalIterator())

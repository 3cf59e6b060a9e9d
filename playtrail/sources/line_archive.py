"""Restore and read raw export files that were archived in a table, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from playtrail.schemas import LISTEN_LINES, LISTENS, PROFILE_LINES, USER_PROFILES, Table
from playtrail.sources.tables import read_table
from playtrail.storage import folders, tsv
from playtrail.storage.scratch import create_scratch_folder

HEADER_LINE = 1
LINES_PER_CHUNK = 1_000_000


def restore_files(
    lines: DataFrame,
    table: Table,
    output_dir: str,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write archived lines back as export files of ``table``, one per ``file_name``.

    Files longer than ``lines_per_piece`` are split into chunks so that no single task writes a
    very large file. Every file or chunk starts with the table's header.
    """
    data_lines = lines.where(col("line_no") != HEADER_LINE).select(
        "file_name",
        floor(col("line_no") / lines_per_piece).alias("piece"),
        "line_no",
        "line_text",
    )
    headers = (
        data_lines.select("file_name", "piece")
        .distinct()
        .withColumns(
            {"line_no": lit(HEADER_LINE), "line_text": lit(format_header_line(table))}
        )
    )
    (
        headers.unionByName(data_lines)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )


def format_header_line(table: Table) -> str:
    """Return the tab-separated header line for an export of ``table``."""
    return "\t".join(table.columns)


def restore_to_scratch_folder(
    spark: SparkSession, data_dir: str, archive: Table, table: Table
) -> str:
    """Restore the files in a line archive to a scratch folder and return its path."""
    export_dir = folders.join_path(create_scratch_folder(spark, "export"), table.name)
    restore_files(read_table(spark, data_dir, archive), table, export_dir)
    return export_dir


def read_listen_files(
    spark: SparkSession, data_dir: str, *, quoting: bool = True
) -> DataFrame:
    """Read the six raw columns from the archived listen files."""
    export_dir = restore_to_scratch_folder(spark, data_dir, LISTEN_LINES, LISTENS)
    return tsv.read_export(
        spark, export_dir, LISTENS, tsv.ExportFormat(quoting=quoting)
    )


def read_profile_files(
    spark: SparkSession, data_dir: str, *, quoting: bool = True
) -> DataFrame:
    """Read the five raw columns from the archived profile files."""
    export_dir = restore_to_scratch_folder(
        spark, data_dir, PROFILE_LINES, USER_PROFILES
    )
    return tsv.read_export(
        spark, export_dir, USER_PROFILES, tsv.ExportFormat(quoting=quoting)
    )

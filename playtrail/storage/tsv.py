"""TSV I/O in two dialects: raw exports and the lossless format used for job output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat,
    count,
    get,
    left,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from playtrail.functions.columns import evaluate_once
from playtrail.operators.joins import broadcast_or_salted_join
from playtrail.schemas import Table
from playtrail.storage.scratch import materialize

# Maximum number of distinct headers across the files of one export.
MAX_LAYOUTS = 100

# Match a tab and a field: quoted text without its closing quote, or plain text up to the next tab.
_TAB_AND_FIELD_PATTERN = r'\t("(?:\\"|[^"])*+|[^\t]*)'

# Doubling quotes keeps backslashes literal, and an explicit lineSep preserves carriage returns.
_LOSSLESS_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline files are not splittable, so cap each file at a size that one task can handle.
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class ExportFormat:
    """Parsing options for a raw export: whether files have a ``header`` row and quoted fields.

    With ``quoting``, a field starting with a double quote extends to its closing quote or the end
    of the line, and ``\\"`` inside it is an escaped quote. Otherwise, every tab is a delimiter.
    """

    header: bool = True
    quoting: bool = True


DEFAULT_EXPORT_FORMAT = ExportFormat()


def read_export(
    spark: SparkSession,
    path: str,
    table: Table,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Read a raw export file or folder using the schema of ``table``.

    Columns are resolved by name from each file's header, or by position if there are no headers.
    A missing required column raises an error. Lines with only spaces and tabs are skipped, and each
    line is parsed independently. Missing and empty fields become null; extra fields are dropped.

    Only LF terminates a line. A preceding CR is treated as part of the line ending, unless the
    file has a header that does not end in CR.
    """
    lines = _read_lines(spark, path)
    if export_format.header:
        data_lines, columns_by_header = _separate_headers(
            lines, table, export_format.quoting
        )
    else:
        data_lines, columns_by_header = lines.withColumn("header", lit("\r")), {
            "\r": table.columns
        }

    line, header = col("line"), col("header")
    is_crlf = header.endswith("\r") & line.endswith("\r")
    stripped_line = when(is_crlf, left(line, char_length(line) - 1)).otherwise(line)
    fields_df = (
        data_lines.withColumn("line", stripped_line)
        .where(~line.rlike(r"\A[ \t]*\z"))
        .select(
            "header",
            evaluate_once(_split_fields(line, export_format.quoting)).alias("fields"),
        )
    )

    def extract_column(field: StructField) -> Column:
        positions = (
            when(header == header_text, column_names.index(field.name))
            for header_text, column_names in columns_by_header.items()
            if field.name in column_names
        )
        raw_value = get("fields", coalesce(*positions, lit(None).cast("int")))
        return nullif(raw_value, lit("")).cast(field.dataType).alias(field.name)

    return fields_df.select(*map(extract_column, table.schema))


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with TSV files that round-trip through :func:`read_tsv`.

    Empty strings are read back as null. All fields are quoted because an all-null row would
    otherwise be written as a blank line.
    """
    writer = df.write.options(
        **_LOSSLESS_TSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path)


def write_report(df: DataFrame, path: str, sort_cols: Sequence[Column | str]) -> None:
    """Overwrite ``path`` with one sorted TSV file. Intended for materialized top-N results."""
    sorted_df = df.coalesce(1).sortWithinPartitions(*sort_cols)
    sorted_df.write.options(**_LOSSLESS_TSV_OPTIONS).mode("overwrite").csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's TSV output, failing on any header or value that does not match ``schema``."""
    reader = spark.read.options(
        **_LOSSLESS_TSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.option("recursiveFileLookup", True).schema(schema).csv(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(path)
    return lines.select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        col("value").alias("line"),
    )


def _separate_headers(
    lines: DataFrame, table: Table, quoting: bool
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return each data ``line`` with its file's ``header``, and the column names per header.

    File scans provide no line numbers, so every line equal to its header is filtered out. Data
    lines that duplicate the header are counted beforehand and added back.
    """
    spark = lines.sparkSession
    headers = _extract_headers(lines, table.required[0])
    layouts = (
        headers.groupBy("header")
        .agg(F.min("file").alias("file"), F.sum("repeats").alias("repeats"))
        .withColumn("names", _split_fields(lower(rtrim("header", lit("\r"))), quoting))
        .take(MAX_LAYOUTS + 1)
    )
    for layout in layouts:
        table.require_columns(layout.names or [], layout.file)
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"the files of {table.name} have over {MAX_LAYOUTS} different headers"
        )

    if len(layouts) == 1:
        lines_with_header = lines.withColumn("header", lit(layouts[0].header))
    else:
        lines_with_header = broadcast_or_salted_join(
            lines, materialize(headers), ["file"], ["line"]
        )
    data_lines = lines_with_header.where(col("line") != col("header")).select(
        "header", "line"
    )
    for layout in (layout for layout in layouts if layout.repeats):
        data_lines = data_lines.union(
            spark.range(layout.repeats).select(*[lit(layout.header)] * 2)
        )
    return data_lines, {layout.header: layout.names for layout in layouts}


def _extract_headers(lines: DataFrame, required_col: str) -> DataFrame:
    """Return each file's ``header`` (null if it lacks ``required_col``) and ``repeats`` count."""
    header_candidate = when(
        col("line").rlike(f"(?i){required_col}"), col("line")
    ).alias("header")
    line_order = when(col("in_first_block"), monotonically_increasing_id()).alias(
        "place"
    )
    return (
        lines.select("file", header_candidate, line_order)
        .groupBy("file", "header")
        .agg(F.min("place").alias("place"), (count("*") - 1).alias("repeats"))
        .groupBy("file")
        .agg(min_by(struct("header", "repeats"), "place").alias("first"))
        .select("file", "first.*")
    )


def _split_fields(line: Column, quoting: bool) -> Column:
    plain_fields = split(line, "\t")
    if not quoting:
        return plain_fields

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substr(field, lit(2)), lit(r"\""), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    matched_fields = regexp_extract_all(
        concat(lit("\t"), line), lit(_TAB_AND_FIELD_PATTERN)
    )
    return when(line.contains('"'), transform(matched_fields, unquote_field)).otherwise(
        plain_fields
    )

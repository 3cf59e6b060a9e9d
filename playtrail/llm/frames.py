"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    bool_or,
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long not null>"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a compact, non-null key whose text hash distinguishes rows with null or duplicate ids."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return struct(*fields).alias("row_key")


def wrap_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the :func:`wrap_rows` struct and append ``result_cols``, replacing same-named columns."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``keys``. Every key must exist in ``docs``.

    A single aggregation replaces a join and a deduplication, so the texts are shuffled only once
    and duplicate rows are combined map-side.
    """
    selected_keys = keys.select("row_key", lit(True).alias("is_wanted"))
    unioned = wrap_rows(docs, row_key()).unionByName(
        selected_keys, allowMissingColumns=True
    )
    merged = unioned.groupBy("row_key").agg(
        any_value("row", True).alias("row"), bool_or("is_wanted").alias("is_wanted")
    )
    return unwrap_rows(merged.where("is_wanted"))

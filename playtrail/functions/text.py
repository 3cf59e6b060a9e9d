"""Expressions for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim, when


def has_text(col_name: str) -> Column:
    """Match strings that are neither null nor empty. Supports predicate pushdown."""
    return col(col_name) != ""


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null."""
    return when(has_text(col_name), col(col_name))


def normalize_join_key(col_name: str) -> Column:
    """Trim and lowercase a join key, returning null if the result is empty."""
    return nullif(lower(trim(col_name)), lit(""))

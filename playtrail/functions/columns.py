"""Expressions that optimize scans by avoiding recomputation and enabling predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream operators reuse it instead of recomputing it.

    Spark inlines a projected expression into the filters and lambdas that reference it. For
    timestamp parsing, this doubles the cost of the scan.
    """
    return explode(array(expr))


def is_one_of(col_name: str, values: Collection[object]) -> Column:
    """Build an IN predicate that supports pushdown and never evaluates to null.

    Null and the empty string both represent a missing value, so listing either matches both.
    """
    column = col(col_name)
    non_empty_values = [value for value in values if value not in (None, "")]
    is_listed = column.isNotNull() & _sql_isin(col_name, non_empty_values)
    if len(non_empty_values) == len(values):
        return is_listed
    return is_listed | column.isNull() | (column.cast("string") == "")


def _sql_isin(col_name: str, values: list[object]) -> Column:
    """Build one SQL IN expression for strings, as ``isin`` makes several JVM calls per value."""
    if not values or not all(isinstance(value, str) for value in values):
        return col(col_name).isin(values)
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"`{col_name}` IN ({literals})")

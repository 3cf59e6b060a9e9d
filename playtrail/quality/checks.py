"""Data quality expectations for a table, evaluated in a single aggregation.

Null values fail only :func:`not_null`; all other value checks ignore them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DataType, StructType, TimestampType

from playtrail.functions.times import format_export_time

logger = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

# Maximum number of unexpected values shown per check in a strict-mode error message.
MAX_SAMPLE_VALUES = 20

_RESULT_COLUMNS = (
    "expectation",
    "column_name",
    "severity",
    "element_count",
    "unexpected_count",
)
_FAILURE_MESSAGE_TEMPLATE = (
    "{suite}: {expectation}({column_name}) found {unexpected_count} unexpected "
    "in {element_count} rows"
)


class QualityError(RuntimeError):
    """Raised when a check with severity ``error`` fails in strict mode."""


@dataclass(frozen=True)
class Check:
    """A named expectation. ``unexpected`` maps the table schema to a violation count expression.

    Row-level checks also set ``holds``, a predicate that is true for valid values.
    """

    expectation: str
    column: str
    unexpected: Callable[[StructType], Column]
    severity: str = ERROR
    holds: Column | None = None


def not_null(column: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check("not_null", column, lambda _: count_if(col(column).isNull()))


def matches(column: str, pattern: str) -> Check:
    """Expect values to match a regular expression."""
    return _build_row_check("regex", column, col(column).rlike(pattern))


def between(column: str, min_value: Column | float, max_value: Column | float) -> Check:
    """Expect values to be within an inclusive range."""
    return _build_row_check(
        "between", column, col(column).between(min_value, max_value)
    )


def at_least(column: str, min_value: float) -> Check:
    """Expect values to be greater than or equal to ``min_value``."""
    return _build_row_check("min", column, col(column) >= min_value)


def length_between(column: str, min_len: int, max_len: int | None = None) -> Check:
    """Expect string lengths, in code points, to be within an inclusive range."""
    length = char_length(column)
    in_range = (
        length >= min_len if max_len is None else length.between(min_len, max_len)
    )
    return _build_row_check("length", column, in_range)


def has_type(column: str, expected: DataType) -> Check:
    """Expect the given column type. On a mismatch, every non-null value counts as unexpected."""

    def count_unexpected(schema: StructType) -> Column:
        return lit(0) if schema[column].dataType == expected else count(column)

    return Check("type", column, count_unexpected)


def row_count(expected: int) -> Check:
    """Expect an exact row count. Missing or extra rows count as unexpected."""
    return Check("row_count", "*", lambda _: F.abs(count("*") - expected))


def max_sessions(limit: int) -> Check:
    """Warn if there are more than ``limit`` distinct sessions. The excess counts as unexpected."""
    excess = greatest(count_distinct("session_id") - limit, lit(0))
    return Check("max_sessions", "session_id", lambda _: excess, WARN)


@dataclass(frozen=True)
class Suite:
    """A named set of checks on a DataFrame."""

    name: str
    rows: DataFrame
    checks: Sequence[Check]

    def report(self) -> DataFrame:
        """Return one result row per check, computed in a single pass."""
        results = [
            struct(
                lit(check.expectation),
                lit(check.column),
                lit(check.severity),
                count("*"),
                check.unexpected(self.rows.schema).cast("long"),
            )
            for check in self.checks
        ]
        return (
            self.rows.agg(array(*results).alias("outcomes"))
            .select(
                lit(self.name).alias("suite"),
                inline("outcomes").alias(*_RESULT_COLUMNS),
            )
            .withColumn("success", col("unexpected_count") == 0)
        )

    def offending_values(self, expectation: str, column: str) -> list[tuple[str, int]]:
        """Return a check's most frequent unexpected values as (string value, row count) pairs."""
        (check,) = (
            c for c in self.checks if (c.expectation, c.column) == (expectation, column)
        )
        if check.holds is None:
            return []
        is_timestamp = isinstance(self.rows.schema[column].dataType, TimestampType)
        formatted = (
            format_export_time(column) if is_timestamp else col(column).cast("string")
        )
        counts = self.rows.where(~check.holds).groupBy(formatted.alias("value")).count()
        return list(
            map(tuple, counts.orderBy(desc("count"), "value").take(MAX_SAMPLE_VALUES))
        )


def build_combined_report(suites: Sequence[Suite]) -> DataFrame:
    """Union the reports of multiple suites."""
    return reduce(DataFrame.unionByName, (suite.report() for suite in suites))


def enforce_suites(*suites: Suite, strict: bool) -> DataFrame:
    """Run the suites, log failed checks and return the combined report.

    In strict mode, a failed check with severity ``error`` raises :class:`QualityError` with a
    sample of the unexpected values.
    """
    report = build_combined_report(suites)
    results = report.toArrow()
    suites_by_name = {suite.name: suite for suite in suites}
    errors = []
    for failure in (result for result in results.to_pylist() if not result["success"]):
        description = _FAILURE_MESSAGE_TEMPLATE.format(**failure)
        logger.warning("Failed check, %s", description)
        if strict and failure["severity"] == ERROR:
            suite = suites_by_name[failure["suite"]]
            values = suite.offending_values(
                failure["expectation"], failure["column_name"]
            )
            errors.append(
                description + "".join(f"\n  {n} x {value!r}" for value, n in values)
            )
    if errors:
        raise QualityError("\n".join(errors))
    return report.sparkSession.createDataFrame(results, report.schema)


def _build_row_check(expectation: str, column: str, predicate: Column) -> Check:
    return Check(expectation, column, lambda _: count_if(~predicate), holds=predicate)

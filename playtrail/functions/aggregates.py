"""Aggregate expressions with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)


def max_by_weight(value: str, weight: str) -> Column:
    """Return the non-null ``value`` with the highest ``weight``; ties go to the smallest value."""
    candidate = struct((-col(weight)).alias("lightness"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), candidate))["value"]


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))


def content_digest(columns: Sequence[str]) -> Column:
    """Return an order-independent digest of a group: its row count and sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(col(col_name).isNull() for col_name in columns))
    hash_sum = F.sum(shiftrightunsigned(row_hash, 1).cast("decimal(38, 0)"))
    return concat_ws("-", count("*").cast("string"), hash_sum.cast("string"))

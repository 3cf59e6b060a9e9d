"""Reports that identify data quality issues in the raw inputs and measure their impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    replace,
    struct,
    try_divide,
    when,
)

from playtrail.functions.aggregates import max_by_weight, sum_if
from playtrail.functions.text import empty_to_null, has_text
from playtrail.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from playtrail.operators.joins import join_dimension
from playtrail.operators.ranking import top_n_rows
from playtrail.quality.quarantine import (
    has_validation_error,
    listen_error_conditions,
    timing_error_conditions,
)
from playtrail.schemas import LISTEN_LINES, LISTENS
from playtrail.sources.line_archive import HEADER_LINE, format_header_line
from playtrail.sources.listens import read_complete_feed, read_listens
from playtrail.sources.profiles import read_profiles
from playtrail.sources.tables import read_table
from playtrail.storage.scratch import materialize

# Source string column for each value check.
_FAULT_SOURCE_COLUMNS = {
    "bad_time": "timestamp",
    "time_out_of_range": "timestamp",
    "long_track_name": "track_name",
}

_BLANK_LINE_PATTERN = r"^[ \t]*\z"
# Matches a field that starts with a quote but does not end with a closing quote.
_UNCLOSED_QUOTE_PATTERN = r'(?:^|\t)"(?![^\t]*"(?:\t|\z))'


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines in the listen archive, with a reason for each.

    A permissive read would skip, pad, truncate or misparse these lines.
    """
    line = col("line_text")
    field_count = octet_length(line) - octet_length(replace(line, lit("\t"))) + 1
    expected_count = len(LISTENS.columns)
    reason = (
        when(line.rlike(_BLANK_LINE_PATTERN), "blank")
        .when(line == format_header_line(LISTENS), "repeated_header")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN), "open_quote")
    )
    return (
        read_table(spark, data_dir, LISTEN_LINES)
        .where((col("line_no") != HEADER_LINE) & reason.isNotNull())
        .select(
            "line_id",
            "file_name",
            "line_no",
            field_count.alias("field_count"),
            reason.alias("reason"),
        )
    )


def unexpected_value_summary(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the most frequent unexpected values for each value check, with per-check totals."""
    error_conditions = listen_error_conditions()
    check_results = [
        struct(
            lit(check_name).alias("check_name"),
            has_text(column).alias("is_checked"),
            when(error_conditions[check_name], col(column)).alias("bad_value"),
        )
        for check_name, column in _FAULT_SOURCE_COLUMNS.items()
    ]
    # Valid values have a null bad_value, so they form a single group per check.
    value_counts = materialize(
        read_listens(
            spark, data_dir, ("timestamp", "start_time", "track_name"), having=()
        )
        .select(inline(array(*check_results)))
        .where("is_checked")
        .groupBy("check_name", "bad_value")
        .agg(F.count("*").alias("occurrences"))
    )
    is_bad = col("bad_value").isNotNull()
    unexpected_count = sum_if(is_bad, "occurrences")
    totals = value_counts.groupBy("check_name").agg(
        unexpected_count.alias("unexpected_count"),
        (100.0 * unexpected_count / F.sum("occurrences")).alias("unexpected_percent"),
    )
    order = [desc("occurrences"), "bad_value"]
    top_values = top_n_rows(
        value_counts.where(is_bad), order, count, ["check_name"], "value_rank"
    )
    return join_dimension(top_values, totals, ["check_name"])


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null and empty counts, cardinality, length range and mode."""
    grouped = df.unpivot([], df.columns, "column_name", "raw").groupBy(
        "column_name", "raw"
    )
    value_counts = grouped.agg(F.count("*").alias("rows"))
    # Add a zero-count row per column so every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("value", empty_to_null("raw"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(col("raw").isNull(), "rows").alias("null_count"),
            sum_if(col("raw") == "", "rows").alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.min(char_length("value")).alias("min_length"),
            F.max(char_length("value")).alias("max_length"),
            max_by_weight("value", "rows").alias("top_value"),
            F.max(when(col("value").isNotNull(), col("rows"))).alias("top_count"),
        )
    )


def listen_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six raw listen columns so a new export can be reviewed before use."""
    return profile_text_columns(read_table(spark, data_dir, LISTENS))


def profile_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the profile join per user for missing countries and fan-out that duplicates plays."""
    listens = read_listens(
        spark, data_dir, ("user_id",), having=("user_id", "track_id")
    )
    play_counts = listens.groupBy("user_id").agg(F.count("*").alias("plays"))
    profile_stats = (
        read_profiles(spark, data_dir)
        .where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("profile_rows"),
            count_distinct("country").alias("country_count"),
        )
    )
    profile_count = col("profile_rows")
    country_count = col("country_count")
    status = (
        when(profile_count == 0, "no_profile")
        .when(country_count > 1, "conflicting")
        .when(profile_count > 1, "repeated")
        .when(country_count == 0, "no_country")
        .otherwise("ok")
    )
    extra_plays = col("plays") * greatest(profile_count - 1, lit(0))
    users = play_counts.join(profile_stats, "user_id", "full").fillna(0)
    return users.withColumns({"extra_plays": extra_plays, "status": status})


def delivery_delay_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    limits_seconds: Sequence[int] = (
        60,
        600,
        SECONDS_PER_HOUR,
        6 * SECONDS_PER_HOUR,
        SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY,
        7 * SECONDS_PER_DAY,
    ),
) -> DataFrame:
    """Count the complete listens in the feed that each lateness threshold would accept.

    Streaming state grows with the threshold, so use this to weigh completeness against state size.
    """
    results = []
    for limit in sorted(set(limits_seconds)):
        conditions = timing_error_conditions(limit)
        on_time_count = count_if(~has_validation_error(conditions))
        results.append(
            struct(
                lit(limit).alias("max_delay_seconds"),
                on_time_count.alias("timely"),
                *(count_if(cond).alias(name) for name, cond in conditions.items()),
                try_divide(on_time_count, F.count("*")).alias("timely_share"),
            )
        )
    totals = read_complete_feed(spark, data_dir).agg(array(*results).alias("outcomes"))
    return totals.select(inline("outcomes"))

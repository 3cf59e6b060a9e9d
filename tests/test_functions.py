"""Tests for timestamp, string and aggregate column expressions."""

from datetime import date, datetime

from pyspark.sql.functions import array, col

from playtrail.functions.aggregates import max_by_weight, sum_if
from playtrail.functions.columns import is_one_of
from playtrail.functions.text import empty_to_null, normalize_join_key
from playtrail.functions.times import (
    month_start,
    parse_export_time,
    seconds_between,
    utc_date,
    ntz_to_utc,
    week_start,
)
from tests.support import at, create_df, rows


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(df.select("value", expression)))


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-01-02T02:52:21Z": datetime(2024, 1, 2, 2, 52, 21),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    # Synthetic values, intentionally malformed for this test.
    invalid = [
        *(None, "", "soon", "2023-02-29T00:00:00Z", "2024-13-01T00:00:00Z"),
        *("2024-01-02T24:00:00Z", "2024-01-02T02:60:00Z", "2024-01-02T02:52:60Z"),
        *("2024-01-02T02:52:21", "2024-01-02T02:52:21+01:00", "2024-01-02T02:52:21.5Z"),
        *("2024-1-2T02:52:21Z", "2024-01-02 02:52:21Z", "2024-01-02t02:52:21z"),
        *(
            " 2024-01-02T02:52:21Z",
            "2024-01-02T02:52:21Z\n",
            "２０２４-01-02T02:52:21Z",
        ),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, "string", expected, parse_export_time("value"))
        == expected
    )


def test_calendar_periods_use_utc_instead_of_session_timezone(spark):
    periods = array(utc_date("value"), week_start("value"), month_start("value"))
    expected = {
        at(0): [date(2024, 1, 1)] * 3,
        at(-1): [date(2023, 12, 31), date(2023, 12, 25), date(2023, 12, 1)],
        datetime(1969, 12, 31, 23, 59): [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }
    assert evaluate_expression(spark, "timestamp", expected, periods) == expected


def test_timestamp_ntz_is_interpreted_as_utc_even_in_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    actual = evaluate_expression(
        spark, "timestamp_ntz", [dst_gap_time], ntz_to_utc("value")
    )
    assert actual == {dst_gap_time: dst_gap_time}


def test_seconds_between_floors_timestamps_before_subtracting(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 900_000)
    pairs = [
        (at(0.1), at(1200.9)),
        (at(0.9), at(1.1)),
        (before_epoch, datetime(1970, 1, 1)),
    ]
    df = create_df(spark, "earlier timestamp, later timestamp", pairs)
    assert rows(df.select(seconds_between("earlier", "later"))) == [(1200,), (1,), (1,)]


def test_empty_to_null_converts_only_empty_strings(spark):
    expected = {"": None, None: None, " ": " ", "NULL": "NULL"}
    assert (
        evaluate_expression(spark, "string", expected, empty_to_null("value"))
        == expected
    )


def test_normalize_join_key_ignores_only_case_and_surrounding_spaces(spark):
    expected = {" ÉCHO ": "écho", "a  B": "a  b", "\tA": "\ta", "  ": None, None: None}
    assert (
        evaluate_expression(spark, "string", expected, normalize_join_key("value"))
        == expected
    )


def test_is_one_of_treats_null_and_empty_string_as_equal(spark):
    values = ["a", "b", "", None]
    predicates = array(
        *(is_one_of("value", allowed) for allowed in (["a"], ["b", None], [""], []))
    )
    assert evaluate_expression(spark, "string", values, predicates) == {
        "a": [True, False, False, False],
        "b": [False, True, False, False],
        "": [False, True, True, False],
        None: [False, True, True, False],
    }


def test_max_by_weight_skips_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, "value string, weight int", [(None, 9), ("b", 3), ("a", 3), ("A", 1)]
    )
    result_df = df.agg(
        max_by_weight("value", "weight"), sum_if(col("weight") > 9, "weight")
    )
    assert rows(result_df) == [("a", 0)]

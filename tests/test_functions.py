"""Tests for column expressions against hand-written cases and Python reference calculations."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, settings
from tillhouse.functions.calendar import build_calendar
from tillhouse.functions.conversions import DATE, DOUBLE, INTEGER, TIME, cut_text
from tillhouse.functions.money import derive_amounts, to_decimal
from tillhouse.functions.times import (
    epoch_seconds,
    format_time,
    from_epoch_seconds,
    start_of_hour,
)

# Synthetic input strings for each type: valid (mapped to expected values), malformed, and out of range.
CASES = {
    INTEGER: (
        {"7": 7, " +007\t": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1, "\v3\f": 3},
        ["", " ", "7.0", "1e1", "abc", "３", "1 2", "\u00a07", "7\x00", "--1"],
        ["2147483648", "99999999999999999999"],
    ),
    DOUBLE: (
        {
            "12": 12,
            "12.": 12,
            ".5": 0.5,
            " 2.5E1\n": 25,
            "0e999": 0,
            "-nAn": nan,
            " +INF": inf,
            "5e-324": 5e-324,
        },
        ["", ".", "1.5d", "1.5f", "0x1p3", "1,5", "1 299.00", "1e", "infinite", "¤7"],
        ["1e400", "-1e400", "1e-400", "0." + "0" * 400 + "1", "9" * 400],
    ),
    DATE: (
        {
            "1/5/2019": date(2019, 1, 5),
            " 2020-02-29 ": date(2020, 2, 29),
            "2019-1-5": date(2019, 1, 5),
        },
        ["", "2019", "today", "1/5/19", "2019-01-05T10:00", "5.1.2019"],
        ["2019-13-01", "2/29/2023", "27/8/2022", "0000-01-01", "0/1/2020"],
    ),
    TIME: (
        {
            "1:08": "01:08:00.000000",
            "13:08:59.5": "13:08:59.500000",
            "0:00:00.0000005": "00:00:00.000001",
            "23:59:59.9999996": "24:00:00.000000",
            "24:00": "24:00:00.000000",
            " 1:08 pm ": "13:08:00.000000",
            "12:05:07 AM": "00:05:07.000000",
            "12:05PM": "12:05:00.000000",
        },
        ["", "noon", "13", "1:8", "13:08.5", "--:--"],
        ["25:10", "24:00:01", "13:60", "13:08:61", "13:08 PM"],
    ),
}


def evaluate(spark, values, data_type, *expressions):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        tuple(row)
        for row in df.select(
            "value", *(expr(col("value")) for expr in expressions)
        ).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.name)
def test_conversions(spark, kind, ansi):
    valid, malformed, out_of_range = CASES[kind]
    convert = (
        (lambda text: format_time(kind.convert(text))) if kind is TIME else kind.convert
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(evaluate(spark, valid, "string", convert), valid.items())
        for texts, sql_state in (
            (malformed, kind.malformed_state),
            (out_of_range, kind.out_of_range_state),
        ):
            failures = evaluate(
                spark, texts, "string", kind.convert, kind.failure_state
            )
            assert failures == [(text, None, sql_state) for text in texts]


def test_truncates_strings_by_code_point(spark):
    texts = ["😀é😀é", "ab  c", "a\t", "", None]
    truncated = evaluate(
        spark,
        texts,
        "string",
        lambda text: cut_text(text, 3),
        lambda text: cut_text(text, 3, trim=True),
    )
    assert [row[1:] for row in truncated] == [
        ("😀é😀",) * 2,
        ("ab ", "ab"),
        ("a\t",) * 2,
        ("", ""),
        (None, None),
    ]


@pytest.mark.parametrize("scale", [1, 2, 4])
def test_rounding_uses_shortest_decimal_representation(spark, scale):
    rng = Random(scale)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 10**scale
        for digits in range(1, 14)
        for _ in range(400)
    ]
    values = [*ties, *(tie * 100 / 100 for tie in ties), 1.005, 2.675, 1 / 3]
    for value, rounded in evaluate(
        spark, values, "double", lambda value: to_decimal(value, f"decimal(18,{scale})")
    ):
        assert rounded == Decimal(repr(value)).quantize(
            Decimal(1).scaleb(-scale), ROUND_HALF_UP
        )


def test_to_decimal_returns_null_for_overflow_and_non_finite_values(spark):
    rounded = evaluate(
        spark,
        [nan, inf, -inf, 99.95, 99.94],
        "double",
        lambda value: to_decimal(value, "decimal(3,1)"),
    )
    assert [row[1] for row in rounded] == [None, None, None, None, Decimal("99.9")]


def test_margin_is_null_when_total_is_zero(spark):
    margins = evaluate(
        spark,
        [0.0, 10.0],
        "double",
        lambda price: derive_amounts(price, lit(2))["gross_margine_percentage"],
    )
    assert_same_rows(margins, [(0.0, None), (10.0, 100 / 21)])


def test_epoch_seconds_round_half_away_from_zero_and_ignore_session_time_zone(spark):
    half_second_us = 500_000
    expected = {
        datetime(1969, 12, 31, 23, 59, 58, half_second_us): (
            -2,
            datetime(1969, 12, 31, 23, 59, 58),
        ),
        datetime(1970, 1, 1, 0, 0, 0, half_second_us - 1): (0, datetime(1970, 1, 1)),
        datetime(2021, 3, 14, 2, 59, 59, half_second_us): (
            1615690800,
            datetime(2021, 3, 14, 3),
        ),
    }
    expressions = (
        epoch_seconds,
        lambda timestamp: from_epoch_seconds(epoch_seconds(timestamp)),
        start_of_hour,
    )
    for timestamp, *rounded, hour in evaluate(
        spark, expected, "timestamp_ntz", *expressions
    ):
        assert (tuple(rounded), hour) == (
            expected[timestamp],
            timestamp.replace(minute=0, second=0, microsecond=0),
        )


def test_calendar_has_fifty_years_and_iso_weeks(spark):
    days = {row.id: row for row in build_calendar(spark).collect()}
    assert (len(days), min(days), max(days), len(days[20190101])) == (
        18263,
        20190101,
        20681231,
        28,
    )
    assert (days[20191230].week_of_year, days[20191230].year_actual) == (1, 2019)
    assert days[20210101].first_day_of_week == date(2020, 12, 28)
    assert [days[20190100 + day].day_suffix for day in (1, 2, 3, 11, 22)] == [
        "1st",
        "2nd",
        "3rd",
        "11th",
        "22nd",
    ]

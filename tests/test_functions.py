"""Tests for scalar parsing and date/time helpers. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from earshot.functions.casts import parse_date, parse_int, parse_time
from earshot.functions.times import (
    is_in_dates,
    utc_date,
    utc_midnight,
    week_start,
    expand_dates,
)
from tests.support import assert_rows, utc_datetime, make_df, settings


def assert_parses(spark, parser, expected):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert_rows(input_df.select("text", parser("text")), expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int(spark, ansi):
    valid = {
        "7": 7,
        "007": 7,
        "+7": 7,
        "-0": 0,
        " \t7\r\n": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = (
        None,
        "",
        " ",
        "12.0",
        "1e3",
        "7L",
        "1 2",
        "+-1",
        "2147483648",
        "٧",
        " 7",
        "\x007",
        "41:07",
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(spark, parse_int, valid | dict.fromkeys(invalid))


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = (
        None,
        "",
        "2025-02-29",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T00:00:00",
        "0000-01-01",
    )
    assert_parses(spark, parse_date, valid | dict.fromkeys(invalid))


def test_parse_time_uses_utc_even_in_session_timezone_dst_gap(spark):
    valid = (
        "2025-03-09T02:30:00",
        "2025-11-02T01:30:00",
        "1969-12-31T23:59:59",
        "9999-12-31T23:59:59",
    )
    invalid_times = (
        "10:00:00Z",
        "10:00:00.5",
        "10:00",
        "24:00:00",
        "23:59:60",
        "1:2:3",
        "10:00:00\n",
    )
    invalid = (
        None,
        "",
        "2025-03-03 10:00:00",
        "2025-02-30T10:00:00",
        *(f"2025-03-03T{text}" for text in invalid_times),
    )
    assert_parses(
        spark,
        parse_time,
        {text: utc_datetime(text) for text in valid} | dict.fromkeys(invalid),
    )


def test_parse_time_with_custom_format(spark):
    expected = {
        "09.03.2025 02:30": utc_datetime("2025-03-09T02:30:00"),
        "2025-03-09T02:30:00": None,
    }
    assert_parses(
        spark, lambda column: parse_time(column, "dd.MM.yyyy HH:mm"), expected
    )


def test_strict_parsing_accepts_null_and_reports_invalid_value(spark):
    assert_parses(
        spark, lambda column: parse_int(column, strict=True), {"5": 5, None: None}
    )
    with pytest.raises(PySparkException, match="text is not a valid int: 12.0"):
        make_df(spark, "text string", [("12.0",)]).select(
            parse_int("text", strict=True)
        ).collect()


def test_calendar_arithmetic(spark):
    timestamps_df = make_df(
        spark,
        "moment timestamp",
        [
            (utc_datetime("2025-03-03T00:00:00"),),
            (utc_datetime("1969-12-31T23:59:59"),),
        ],
    )
    dates_df = timestamps_df.select(utc_date("moment").alias("day"))
    assert_rows(
        dates_df.select(
            "day",
            utc_midnight("day"),
            week_start("day"),
            is_in_dates("day", [date(2025, 3, 3)]),
        ),
        [
            (date(2025, 3, 3), utc_datetime("2025-03-03"), date(2025, 3, 3), True),
            (date(1969, 12, 31), utc_datetime("1969-12-31"), date(1969, 12, 29), False),
        ],
    )
    assert dates_df.filter(is_in_dates("day", [])).select(lit(1)).isEmpty()


def test_expand_dates_clamps_to_supported_date_range():
    assert expand_dates([date.min, date.max], 1, 1) == {
        date.min,
        date(1, 1, 2),
        date(9999, 12, 30),
        date.max,
    }

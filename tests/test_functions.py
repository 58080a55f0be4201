"""Example-based tests for column expressions. The malformed inputs are synthetic."""

import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, split, transform

from obsmart.functions import dates, delimited, numbers, responses, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_expression(expression, cases):
        input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect()) == cases
        )

    return assert_expression


def test_strip_to_null_trims_whitespace_but_preserves_other_invisible_characters(check):
    padded = {f"{space}a b{space}{space}": "a b" for space in text.WHITE_SPACE}
    unchanged = {
        code: code
        for code in [
            "0012",
            "~a",
            "\xe9",
            "\N{BYTE ORDER MARK}a",
            "a\N{ZERO WIDTH SPACE}",
            "\x1fa",
        ]
    }
    check(
        text.strip_to_null, {**padded, **unchanged, "": None, " \t": None, None: None}
    )


def test_line_break_pattern_matches_python_splitlines(check):
    line_breaks = [
        chr(code_point)
        for code_point in range(0x2100)
        if len(f"a{chr(code_point)}b".splitlines()) == 2
    ]
    samples = [
        f"a{first}{second}b"
        for first in [*line_breaks, "\x1f"]
        for second in ["", "\n", "\r"]
    ]
    check(
        lambda body: split(body, text.LINE_BREAK),
        {sample: sample.splitlines() for sample in samples},
    )


def test_parse_number_accepts_only_plain_finite_decimals(check):
    valid = {"5.": 5.0, ".5": 0.5, "+5.00": 5.0, "-1.2e+03": -1200.0, "007": 7.0}
    invalid = [
        "..",
        "n/a",
        "NA",
        "inf",
        "NaN",
        "1d",
        "1f",
        "0x10",
        "1,000",
        "1_0",
        "4.5%",
        "1e999",
        "1\n",
        ".",
        "",
    ]
    check(numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_value_rounds_half_up_exactly_and_returns_null_on_overflow(check):
    check(
        numbers.parse_value,
        {
            "0.0000005": Decimal("0.000001"),
            "-0.0000005": Decimal("-0.000001"),
            "0.00000049999999999999999999": Decimal(0),
            "999999999999.9999994": Decimal("999999999999.999999"),
            "999999999999.9999995": None,
            "1e-999999999": Decimal(0),
            "1e999999999": None,
        },
    )


def test_default_date_format_ignores_case_and_spacing_but_rejects_invalid_dates(check):
    valid = dict.fromkeys(
        ["1 Feb 2024", "01 FEB 2024", "1  feb\xa02024"], date(2024, 2, 1)
    )
    invalid = [
        "30 Feb 2024",
        "1 February 2024",
        "001 Feb 2024",
        "1 Feb 24",
        "1 Feb 0000",
        "1 Feb 2024 10:00",
    ]
    check(
        lambda col: dates.parse_date(col, dates.DEFAULT_DATE_FORMAT),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_date_format_detection_assumes_day_first(check):
    numeric = {
        "13/1/2024": "d/M/yyyy",
        "1-2-2024": "d-M-yyyy",
        "2024-01-13": "yyyy-MM-dd",
    }
    named_month = {"1 June 2024": "d MMMM yyyy", "1 May 2024": "d MMM yyyy"}
    check(
        dates.format_of,
        {**numeric, **named_month, "1/13/2024": None, "2024-1-13": None},
    )


def test_parse_iso_day_accepts_optional_time(check):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29T00:00:00"], date(2024, 2, 29)
    )
    check(
        dates.parse_iso_day,
        {
            **valid,
            **dict.fromkeys(["2023-02-29", "2024-2-29", "2024-02-29 10:00", "2024"]),
        },
    )


def test_split_fields_matches_csv_reader(check):
    lines = [
        "a,b,c",
        "a,,",
        ",",
        '"a,b",c',
        '"say ""no"", twice",""',
        'a"b,c"d',
        '"' + "x," * 20_000 + '",y',
    ]
    expected = {line: next(csv.reader([line])) for line in lines}
    check(
        lambda line: transform(delimited.split_fields(line), delimited.unquote),
        expected,
    )


def test_is_html_only_matches_tags_near_start_of_body(check):
    html_bodies = [
        "\n\xa0<!DOCTYPE html>",
        "Sorry <HEAD>",
        "x" * 1995 + "<html",
        " " * 5000 + "<html>",
    ]
    non_html_bodies = [
        "x" * 1996 + "<html",
        "\N{BYTE ORDER MARK}<!doctype html>",
        "a < b",
        "",
        None,
    ]
    check(
        responses.is_html,
        {**dict.fromkeys(html_bodies, True), **dict.fromkeys(non_html_bodies, False)},
    )


def test_weekdays_between_matches_brute_force(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(24)]
    expected = {
        (a, b): sum(a < day < b and day.weekday() < 5 for day in days)
        for a in days
        for b in days
        if a < b
    }
    pairs_df = spark.createDataFrame(list(expected), "a date, b date")
    result_df = pairs_df.withColumn(
        "weekdays", dates.weekdays_between(F.col("a"), F.col("b"))
    )
    assert {(a, b): weekdays for a, b, weekdays in result_df.collect()} == expected

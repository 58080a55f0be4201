"""Strict date parsing, calendar arithmetic, and UTC dates independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    floor,
    least,
    lit,
    month,
    substring,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

from obsmart.functions.evaluation import chain
from obsmart.functions.text import SPACE, squeeze

DEFAULT_DATE_FORMAT = "d MMM yyyy"
PAYLOAD_FORMATS = (
    DEFAULT_DATE_FORMAT,
    "d/M/yyyy",
    "d-M-yyyy",
    "yyyy-MM-dd",
    "d MMMM yyyy",
)
REQUEST_FORMAT = "dd/MMM/yyyy"

_YEAR = r"(?!0000)\d{4}"
# Validation regex per format. Spark's parser is more lenient (001 Jan, year 0) and is slow to reject invalid input.
_FORMAT_PATTERNS = {
    "d MMM yyyy": rf"\d\d? [A-Za-z]{{3}} {_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d-M-yyyy": rf"\d\d?-\d\d?-{_YEAR}",
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "d MMMM yyyy": rf"\d\d? [A-Za-z]{{3,9}} {_YEAR}",
    "dd/MMM/yyyy": rf"\d\d/[A-Za-z]{{3}}/{_YEAR}",
}
_TIME_OF_DAY = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_EPOCH = date(1970, 1, 1)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _allow_repeated_whitespace(pattern: str) -> str:
    return pattern.replace(" ", f"{SPACE}++")


def may_contain_date(line: Column, date_format: str) -> Column:
    """Check whether any part of the line matches the date format's regex. Cheaper than splitting it into fields."""
    return line.rlike(_allow_repeated_whitespace(_FORMAT_PATTERNS[date_format]))


def parse_date(text: Column, date_format: str) -> Column:
    """Parse trimmed text as a date in the given format, or return null. Repeated inner whitespace is allowed."""
    pattern = _FORMAT_PATTERNS[date_format]
    candidate = when(_matches_pattern(text, pattern), text)
    if " " in pattern:
        candidate = candidate.when(
            _matches_pattern(text, _allow_repeated_whitespace(pattern)), squeeze(text)
        )
    return try_to_date(candidate, date_format)


def parse_date_as(text: Column, date_format: Column) -> Column:
    """Parse a date like ``parse_date``, taking the format (one of ``PAYLOAD_FORMATS``) from a column."""
    return coalesce(
        *[when(date_format == fmt, parse_date(text, fmt)) for fmt in PAYLOAD_FORMATS]
    )


def format_of(text: Column) -> Column:
    """Return the first payload format that parses the text, or null. Expects trimmed, whitespace-collapsed text."""
    matched_format = coalesce(
        *[
            when(_matches_pattern(text, _FORMAT_PATTERNS[fmt]), fmt)
            for fmt in PAYLOAD_FORMATS
        ]
    )
    return chain(
        matched_format, lambda fmt: when(try_to_timestamp(text, fmt).isNotNull(), fmt)
    )


def parse_iso_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time component as a date, or return null."""
    is_iso_format = _matches_pattern(
        text, f"{_FORMAT_PATTERNS['yyyy-MM-dd']}(?:{_TIME_OF_DAY})?"
    )
    return when(is_iso_format, substring(text, 1, 10)).try_cast("date")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_number(date_col: Column) -> Column:
    """Return the number of months since January 1970, for month arithmetic."""
    return (year(date_col) - _EPOCH.year) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return add_months(lit(_EPOCH), month_index)


def week_number(date_col: Column) -> Column:
    """Return the Monday-to-Sunday week index, where week 0 contains Thursday, 1 January 1970."""
    return floor((unix_date(date_col) + _EPOCH.weekday()) / 7)


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    weekdays_before_end = week_number(end) * 5 + least(weekday(end), lit(5))
    weekdays_through_start = week_number(start) * 5 + least(weekday(start) + 1, lit(5))
    return weekdays_before_end - weekdays_through_start

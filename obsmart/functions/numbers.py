"""Lenient number parsing, range checks for warehouse values, and absolute and relative changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from obsmart.schemas import VALUE

# Placeholders that publishers use for missing values.
MISSING_MARKERS = ("..", "n/a", "NA")
# Spark's cast alone would also accept 'nan', 'inf', '1d' and hexadecimal numbers.
_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_VALUE_LIMIT = 10.0 ** (VALUE.precision - VALUE.scale)
_ROUNDS_TO_ZERO = 10.0 ** -(VALUE.scale + 1)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign and exponent as a finite double, or return null."""
    number = when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def fits_value(number: Column) -> Column:
    """Check that a double is within the ``VALUE`` range, rejecting NaN and infinities. Supports Parquet pushdown."""
    return (number > -_VALUE_LIMIT) & (number < _VALUE_LIMIT)


def parse_value(text: Column) -> Column:
    """Parse text as a ``VALUE`` decimal, rounding the original digits half up. Null if invalid or out of range."""
    magnitude = F.abs(text.try_cast("double"))
    # Check the magnitude first because an exponent like 1e-999999999 stalls the decimal cast.
    bounded_text = when(magnitude < _ROUNDS_TO_ZERO, "0").when(
        magnitude <= _VALUE_LIMIT, text
    )
    return when(text.rlike(_DECIMAL_NUMBER), bounded_text).try_cast(VALUE)


def in_smallest_units(value: Column) -> Column:
    """Scale a stored value to integer millionths, which is lossless and much faster than decimal arithmetic."""
    return (value * 10**VALUE.scale).cast("bigint")


def relative_change(value: Column, base: Column) -> Column:
    """Return the change from ``base`` to ``value`` as a fraction of the signed base, or null if the base is 0."""
    return try_divide((value - base).cast("double"), base.cast("double"))


def change_columns(value: str, base: str) -> dict[str, Column]:
    """Build the ``change_abs`` and ``change_pct`` expressions between two named columns."""
    value_col, base_col = col(value), col(base)
    return {
        "change_abs": value_col - base_col,
        "change_pct": relative_change(value_col, base_col),
    }

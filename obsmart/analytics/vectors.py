"""Conversion of series to arrays of monthly values, and vector arithmetic on array columns."""

from __future__ import annotations

import json
from datetime import date
from operator import add, mul, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    forall,
    from_json,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from obsmart.functions.dates import month_number
from obsmart.functions.evaluation import computed_once
from obsmart.functions.numbers import in_smallest_units
from obsmart.operators.timeseries import last_values_by_month, select_non_null_values


def monthly_vectors(facts: DataFrame, first_month: date, months: int) -> DataFrame:
    """Collect each month's last value into an ordered ``values`` array, dropping series with missing months."""
    start = lit(first_month.replace(day=1))
    in_range_df = facts.filter(
        (col("date_id") >= start) & (col("date_id") < add_months(start, months))
    )
    return (
        select_non_null_values(in_range_df)
        .withColumn("month", month_number(col("date_id")) - month_number(start))
        .groupBy("series_id")
        .agg(last_values_by_month(range(months)).alias("values"))
        .filter(forall("values", isnotnull))
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a small nested Python value, such as a fitted model, to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def total(vector: Column) -> Column:
    """Return the sum of the elements."""
    return aggregate(vector, lit(0.0), add)


def mean(vector: Column) -> Column:
    """Return the mean of the elements."""
    return total(vector) / size(vector)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    return total(zip_with(left, right, mul))


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def lagged_slices(vector: Column, lag: int) -> tuple[Column, Column]:
    """Return aligned (current, lagged) slices, which omit the first and last ``lag`` elements respectively."""
    length = size(vector) - lag
    return F.slice(vector, lag + 1, length), F.slice(vector, 1, length)


def differences(vector: Column, lag: int = 1) -> Column:
    """Return the difference between each element and the one ``lag`` positions earlier."""
    return zip_with(*lagged_slices(vector, lag), sub)


def standardise_vectors(
    vectors_df: DataFrame, decimal_array: Column, length: float
) -> DataFrame:
    """Centre each series' decimal array and scale it to L2 norm ``length``, as ``vector``. Drop constant arrays.

    The decimals are first min-max scaled to [0, 1] as ratios of integers, so series that differ only in level and
    scale produce identical doubles.
    """
    min_value = col("low")
    value_range = col("span")
    return (
        vectors_df.select(
            "series_id", transform(decimal_array, in_smallest_units).alias("exact")
        )
        .withColumns(
            {"low": array_min("exact"), "span": array_max("exact") - array_min("exact")}
        )
        .withColumn(
            "vector",
            when(
                value_range > 0,
                transform("exact", lambda x: (x - min_value) / value_range),
            ),
        )
        .transform(computed_once, "vector")
        .filter(isnotnull("vector"))
        .select("series_id", _centred(col("vector")).alias("vector"))
        .select("series_id", _scaled(col("vector"), length).alias("vector"))
    )


def _centred(vector: Column) -> Column:
    return zip_with(vector, array_repeat(mean(vector), size(vector)), sub)


def _scaled(vector: Column, length: float) -> Column:
    return zip_with(vector, array_repeat(length / norm(vector), size(vector)), mul)

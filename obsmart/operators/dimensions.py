"""Maintain the series catalogue and the date dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    size,
    struct,
    when,
    year,
)

from obsmart.operators.merge import insert_if_absent, keep_last_per_key
from obsmart.operators.skew import exclude_keys
from obsmart.schemas import DIM_SERIES, SERIES_ATTRIBUTES, SERIES_KEY

# Default attributes for a series that has no catalogue metadata yet.
PLACEHOLDER_NAME = "(pending)"
PLACEHOLDER_SOURCE = "unknown"


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return catalogue entries with null required columns, listed in ``missing_columns``. These fail their script."""
    missing_cols = array_compact(
        array(*[when(isnull(name), name) for name in DIM_SERIES.required])
    )
    return entries.withColumn("missing_columns", missing_cols).filter(
        size("missing_columns") > 0
    )


def _merge_entries(dim_series: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the merged catalogue with each row's previous (``stored``) attributes and source ``entry_id``, if any.

    This single aggregate is equivalent to replaying the entries in order: the last update of a series takes
    precedence, then the stored row, then the first insert.
    """
    entry_id = col("entry_id")
    is_stored = entry_id.isNull()
    is_update = col("on_conflict") == "update"
    valid_entries = exclude_keys(entries, find_invalid_entries(entries), "script_id")
    candidates = valid_entries.unionByName(dim_series, allowMissingColumns=True).select(
        *DIM_SERIES.columns,
        "entry_id",
        when(is_update, 2).when(is_stored, 1).otherwise(0).alias("force"),
        when(is_update, entry_id).otherwise(bitwise_not(entry_id)).alias("turn"),
    )
    stored = F.max(when(is_stored, struct(*SERIES_ATTRIBUTES)))
    return keep_last_per_key(candidates, SERIES_KEY, ["force", "turn"], stored=stored)


def apply_entries(dim_series: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert entries into the catalogue in ``entry_id`` order.

    Each entry inserts its series if absent. With ``on_conflict = 'update'`` it also overwrites an existing
    row, including with nulls. A script containing an invalid entry is skipped entirely.
    """
    return _merge_entries(dim_series, entries).select(DIM_SERIES.columns)


def preview_entry_changes(dim_series: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each field that ``apply_entries`` would change, with its old and new values and source entry."""
    upserted = _merge_entries(dim_series, entries).filter(isnotnull("entry_id"))
    fields = [
        struct(
            lit(name).alias("attribute"),
            when(isnull("stored"), "insert").otherwise("update").alias("action"),
            col("stored")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in SERIES_ATTRIBUTES
    ]
    comparisons = upserted.select("series_id", inline(array(*fields)), "entry_id")
    return comparisons.filter("old_value IS DISTINCT FROM new_value")


def add_placeholder_series(dim_series: DataFrame, df: DataFrame) -> DataFrame:
    """Add a placeholder row for every series code in ``df`` that is missing from the catalogue."""
    defaults = {"series_name": lit(PLACEHOLDER_NAME), "source": lit(PLACEHOLDER_SOURCE)}
    return insert_if_absent(
        dim_series, df.select("series_id").distinct().withColumns(defaults), SERIES_KEY
    )


def add_missing_dates(dim_date: DataFrame, df: DataFrame) -> DataFrame:
    """Add new dates from ``df`` to the date dimension, leaving their calendar columns null."""
    return insert_if_absent(dim_date, df.select("date_id").distinct(), ["date_id"])


def flag_new(dimension: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Add an ``is_new`` column that is true for rows absent from the ``previous`` snapshot of the dimension."""
    existing_keys = previous.select(key, lit(False).alias("is_new"))
    return dimension.join(existing_keys, key, "left").fillna({"is_new": True})


def build_date_dimension(*tables: DataFrame) -> DataFrame:
    """Return every distinct ``date_id`` across the tables, with its year, quarter and month."""
    dates = (
        reduce(DataFrame.union, [table.select("date_id") for table in tables])
        .dropna()
        .distinct()
    )
    return dates.withColumns(
        {
            "year": year("date_id"),
            "quarter": quarter("date_id"),
            "month": month("date_id"),
        }
    )

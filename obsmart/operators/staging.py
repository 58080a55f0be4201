"""Clean staged rows and preview the effect of loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from obsmart.functions.bitmaps import count_distinct_in_word, bitmap_word_index
from obsmart.functions.dates import parse_iso_day, utc_day
from obsmart.functions.evaluation import computed_once
from obsmart.functions.numbers import fits_value, parse_value
from obsmart.functions.text import strip_to_null
from obsmart.operators.merge import keep_first_per_key, keep_last_per_key
from obsmart.schemas import (
    OBSERVATION_FIELDS,
    OBSERVATION_KEY,
    STAGED,
    VALUE,
    require_columns,
)
from obsmart.sources.scratch import Scratch, materialize

# Staged and uploaded rows are applied in this order, regardless of read order.
WRITE_ORDER = ["received_at", "row_id"]


def with_trimmed_codes(staged: DataFrame) -> DataFrame:
    """Trim series codes, replacing blank codes with null."""
    return staged.withColumn("series_id", strip_to_null(col("series_id")))


def _is_usable() -> Column:
    return fits_value(col("value")) & isnotnull("date_id") & isnotnull("series_id")


def filter_complete_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows with a date and a storable value, for callers that trim codes after aggregating."""
    return staged.filter(fits_value(col("value")) & isnotnull("date_id"))


def filter_usable_rows(staged: DataFrame) -> DataFrame:
    """Trim series codes and return the staged rows that have a code, a date and a storable value."""
    require_columns(staged.columns, [*OBSERVATION_KEY, "value"], STAGED.name)
    return with_trimmed_codes(staged).filter(_is_usable())


def round_values(df: DataFrame) -> DataFrame:
    """Cast values to the storage type, rounding half up. The cast is slow, so filter or aggregate first if possible."""
    return df.withColumn("value", col("value").cast(VALUE))


def coerce_text_rows(df: DataFrame) -> DataFrame:
    """Parse the four observation fields from strings and add a ``drop_reason`` for invalid rows."""
    trimmed = df.withColumns(
        {name: strip_to_null(col(name)) for name in OBSERVATION_FIELDS}
    )
    typed = trimmed.withColumns(
        {
            "date_id": parse_iso_day(col("date_id")),
            "value": parse_value(col("value")),
            "release_date": parse_iso_day(col("release_date")),
        }
    )
    drop_reason = (
        when(isnull("series_id"), "no_code")
        .when(isnull("date_id"), "bad_date")
        .when(isnull("value"), "bad_value")
    )
    return typed.withColumn("drop_reason", drop_reason)


def select_usable_observations(df: DataFrame) -> DataFrame:
    """Cast typed or string observation fields to storage types, dropping rows without a valid code, date or value."""
    dtypes = dict(df.dtypes)

    def coerce_date(name: str) -> Column:
        if dtypes[name] == "string":
            return parse_iso_day(strip_to_null(col(name)))
        return (
            utc_day(col(name))
            if dtypes[name] == "timestamp"
            else col(name).cast("date")
        )

    value = col("value")
    fields = {
        "series_id": strip_to_null(col("series_id").cast("string")),
        "date_id": coerce_date("date_id"),
        "value": (
            parse_value(strip_to_null(value))
            if dtypes["value"] == "string"
            else value.try_cast(VALUE)
        ),
        "release_date": coerce_date("release_date"),
    }
    return computed_once(df.withColumns(fields), *fields).dropna(
        subset=[*OBSERVATION_KEY, "value"]
    )


def find_unknown_codes(
    df: DataFrame, dim_series: DataFrame, delivery_col: str
) -> DataFrame:
    """Count rows per delivery (batch or payload) and series code, for codes missing from the catalogue."""
    code_counts = df.groupBy(delivery_col, "series_id").agg(count("*").alias("rows"))
    return code_counts.join(dim_series, "series_id", "left_anti").select(
        delivery_col, "series_id", "rows"
    )


def count_distinct_rows(staged: DataFrame, *key_cols: str) -> DataFrame:
    """Count staged ``rows`` per key, counting redelivered rows once. Only keys and bitmaps are shuffled."""
    row_id = col("row_id")
    partial_counts = staged.groupBy(*key_cols, bitmap_word_index(row_id)).agg(
        count_distinct_in_word(row_id).alias("rows")
    )
    return partial_counts.groupBy(*key_cols).agg(
        zeroifnull(F.sum("rows")).alias("rows")
    )


def count_rows_by_batch_and_code(staged: DataFrame) -> DataFrame:
    """Count distinct usable ``rows`` per batch and raw code. Codes are trimmed after aggregation, once per group."""
    raw_code_counts = count_distinct_rows(
        filter_complete_rows(staged), "batch_id", "series_id"
    )
    return computed_once(with_trimmed_codes(raw_code_counts), "series_id").filter(
        isnotnull("series_id")
    )


def filter_uncatalogued_codes(
    batch_codes: DataFrame, dim_series: DataFrame
) -> DataFrame:
    """Filter ``count_rows_by_batch_and_code`` output to uncatalogued codes, summed per batch and code."""
    unknown_codes = batch_codes.join(dim_series, "series_id", "left_anti")
    return unknown_codes.groupBy("batch_id", "series_id").agg(
        F.sum("rows").alias("rows")
    )


def split_by_catalogue(
    df: DataFrame, dim_series: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(matched, unmatched)`` by whether their series code is in the catalogue.

    Only distinct codes are joined to the catalogue. The rows are then joined to the unknown codes, which Spark
    broadcasts as long as there are few of them, regardless of catalogue size.
    """
    unknown_codes = scratch.table(
        df.select("series_id").distinct().join(dim_series, "series_id", "left_anti")
    )
    return df.join(unknown_codes, "series_id", "left_anti"), df.join(
        unknown_codes, "series_id", "left_semi"
    )


def get_latest_writes(staged: DataFrame) -> DataFrame:
    """Return the latest usable row per key with its number of ``writes``, counting redelivered rows once."""
    usable_rows = filter_usable_rows(staged)
    latest = round_values(keep_last_per_key(usable_rows, OBSERVATION_KEY, WRITE_ORDER))
    return latest.join(
        count_distinct_rows(usable_rows, *OBSERVATION_KEY), OBSERVATION_KEY
    ).select(
        *OBSERVATION_KEY,
        "row_id",
        "batch_id",
        "received_at",
        "value",
        "release_date",
        col("rows").alias("writes"),
    )


def preview_changes(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the action a load would take for each staged key: ``insert``, ``revise``, ``redate`` or ``touch``."""
    usable_rows = filter_usable_rows(staged).select(*WRITE_ORDER, *OBSERVATION_FIELDS)
    stored = facts.select(
        *OBSERVATION_KEY, struct("value", "release_date").alias("stored")
    )
    new_value = col("value")
    old_value = col("stored.value")
    action = (
        when(isnull("stored"), "insert")
        .when(~new_value.eqNullSafe(old_value), "revise")
        .when(~col("release_date").eqNullSafe(col("stored.release_date")), "redate")
        .otherwise("touch")
    )
    return (
        round_values(keep_last_per_key(usable_rows, OBSERVATION_KEY, WRITE_ORDER))
        .join(stored, OBSERVATION_KEY, "left")
        .select(
            *OBSERVATION_KEY,
            action.alias("action"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            (new_value - old_value).alias("revision"),
        )
    )


def _count_batch_rows(staged: DataFrame) -> DataFrame:
    """Count distinct rows per batch: the total (``received``) and those passed to the upsert (``given``)."""
    row_id = col("row_id")
    return (
        with_trimmed_codes(staged)
        .groupBy("batch_id", bitmap_word_index(row_id))
        .agg(
            count_distinct_in_word(row_id).alias("received"),
            count_distinct_in_word(when(_is_usable(), row_id)).alias("given"),
        )
        .groupBy("batch_id")
        .agg(F.sum("received").alias("received"), F.sum("given").alias("given"))
    )


def _count_batch_keys(df: DataFrame, dim_series: DataFrame) -> DataFrame:
    """Count distinct ``keys`` per batch and add a ``has_unknown_code`` flag."""
    # collect_set is safe here: dates have bounded cardinality, and the sets are built before the shuffle.
    return (
        df.groupBy("batch_id", "series_id")
        .agg(size(collect_set("date_id")).alias("dates"))
        .join(
            dim_series.select("series_id", lit(True).alias("is_known")),
            "series_id",
            "left",
        )
        .groupBy("batch_id")
        .agg(
            F.sum("dates").alias("keys"),
            bool_or(isnull("is_known")).alias("has_unknown_code"),
        )
    )


def summarize_batches(
    staged: DataFrame, dim_series: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report each batch's status, rows received and passed to the upsert, and keys inserted and updated.

    A new key counts as an insert for the first loaded batch that writes it, and as an update for later batches.
    """
    usable_rows = filter_usable_rows(staged).select(
        "batch_id", *OBSERVATION_KEY, *WRITE_ORDER
    )
    key_counts = materialize(_count_batch_keys(usable_rows, dim_series))
    loaded_rows = usable_rows.join(
        materialize(key_counts.filter("has_unknown_code").select("batch_id")),
        "batch_id",
        "left_anti",
    )
    insert_counts = (
        keep_first_per_key(loaded_rows, OBSERVATION_KEY, WRITE_ORDER)
        .join(facts, OBSERVATION_KEY, "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("new_keys"))
    )
    status = (
        when(col("given") == 0, "empty")
        .when(col("has_unknown_code"), "rejected")
        .otherwise("loaded")
    )
    inserted = zeroifnull("new_keys")
    return (
        _count_batch_rows(staged)
        .join(key_counts, "batch_id", "left")
        .join(insert_counts, "batch_id", "left")
        .select(
            "batch_id",
            status.alias("status"),
            "received",
            "given",
            inserted.alias("inserted"),
            when(status == "loaded", col("keys") - inserted)
            .otherwise(0)
            .alias("updated"),
        )
    )

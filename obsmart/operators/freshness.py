"""Freshness and completeness checks for series. The reference date is always a parameter, never the system date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lag,
    percentile,
    when,
    year,
    zeroifnull,
)

from obsmart.functions.dates import month_number, week_number, weekdays_between
from obsmart.functions.text import label

# Long enough to allow for a monthly value that is published late.
MAX_AGE_DAYS = 120
OK, TOO_OLD, NO_DATA = "ok", "too_old", "no_data"


def freshness_status(
    latest_date: Column, as_of: date, max_age_days: int = MAX_AGE_DAYS
) -> Column:
    """Return ``no_data`` for a null date, ``too_old`` if over ``max_age_days`` before ``as_of``, else ``ok``."""
    oldest_allowed = as_of - timedelta(days=max_age_days)
    return (
        when(latest_date.isNull(), NO_DATA)
        .when(latest_date < oldest_allowed, TOO_OLD)
        .otherwise(OK)
    )


def get_watched_codes(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null series codes in a watchlist, without normalizing them."""
    return watchlist.select("series_id").dropna().distinct()


def normalize_frequency(dim_series: DataFrame) -> DataFrame:
    """Normalize the frequency labels in the series catalogue."""
    return dim_series.withColumn("frequency", label(col("frequency")))


def validate(
    watchlist: DataFrame,
    facts: DataFrame,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return the row count, latest date and status of every watched series, including those with no data."""
    series_stats = facts.groupBy("series_id").agg(
        count("*").alias("rows"), F.max("date_id").alias("latest_date")
    )
    return (
        get_watched_codes(watchlist)
        .join(series_stats, "series_id", "left")
        .select(
            "series_id",
            zeroifnull("rows").alias("row_count"),
            "latest_date",
            freshness_status(col("latest_date"), as_of, max_age_days).alias("status"),
        )
    )


def compute_staleness_by_source(
    dim_series: DataFrame,
    freshness: DataFrame,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Count all catalogue series by status for each source and frequency, using the freshness view."""
    latest_date = col("latest_observation_date")
    status = freshness_status(latest_date, as_of, max_age_days)
    return (
        normalize_frequency(dim_series)
        .join(freshness, "series_id", "left")
        .groupBy("source", "frequency")
        .agg(
            count("*").alias("series"),
            *[count_if(status == name).alias(name) for name in (OK, TOO_OLD, NO_DATA)],
            F.min(latest_date).alias("oldest_latest_date"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )


def compute_release_lags(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize the lag in days from observation to release for each source and frequency.

    The median is exact. It is computed from a histogram of lags, which stays small regardless of the row count.
    """
    lag_counts = facts.groupBy(
        "series_id", datediff("release_date", "date_id").alias("lag")
    ).count()
    return (
        lag_counts.join(normalize_frequency(dim_series), "series_id")
        .groupBy("source", "frequency", "lag")
        .agg(F.sum("count").alias("rows"))
        .groupBy("source", "frequency")
        .agg(
            F.sum("rows").alias("observations"),
            F.sum(when(isnotnull("lag"), col("rows")).otherwise(0)).alias("released"),
            F.min("lag").alias("min_lag"),
            percentile("lag", 0.5, col("rows")).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def _periods_between(start_date: Column, end_date: Column) -> dict[str, Column]:
    """Map each regular frequency to the number of whole periods strictly between two dates."""
    first_month = month_number(start_date)
    last_month = month_number(end_date)
    return {
        "daily": weekdays_between(start_date, end_date),
        "weekly": week_number(end_date) - week_number(start_date) - 1,
        "monthly": last_month - first_month - 1,
        "quarterly": floor(last_month / 3) - floor(first_month / 3) - 1,
        "annual": year(end_date) - year(start_date) - 1,
    }


def find_gaps(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Find gaps of one or more whole periods with no value in each series that has a regular frequency."""
    periods_by_frequency = _periods_between(col("gap_after"), col("gap_before"))
    frequency = col("frequency")
    missing_periods = coalesce(
        *[
            when(frequency == name, periods)
            for name, periods in periods_by_frequency.items()
        ]
    )
    regular_series = normalize_frequency(dim_series).filter(
        frequency.isin(*periods_by_frequency)
    )
    return (
        facts.filter(isnotnull("value"))
        .select("series_id", col("date_id").alias("gap_before"))
        .join(regular_series, "series_id")
        .withColumn(
            "gap_after",
            lag("gap_before").over(
                Window.partitionBy("series_id").orderBy("gap_before")
            ),
        )
        .select(
            "series_id",
            "gap_after",
            "gap_before",
            missing_periods.cast("int").alias("missing_periods"),
        )
        .filter("missing_periods > 0")
    )

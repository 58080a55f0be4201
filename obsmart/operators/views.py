"""The three reporting views and the dashboard queries built on them.

A series' latest row is used even if its value is null: the views never fall back to an older value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, max_by, row_number, when

from obsmart.functions.numbers import change_columns
from obsmart.operators.freshness import MAX_AGE_DAYS, OK, freshness_status


def latest_value(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the metadata and latest observation of each catalogued series that has observations."""
    latest = facts.groupBy("series_id").agg(
        F.max("date_id").alias("latest_date"),
        max_by("value", "date_id").alias("latest_value"),
        max_by("fetched_at", "date_id").alias("fetched_at"),
    )
    return dim_series.select(
        "series_id", "series_name", "source", "unit", "frequency"
    ).join(latest, "series_id")


def get_latest_two_rows(facts: DataFrame) -> DataFrame:
    """Return the latest two rows per series, with ``rn`` 1 and 2. Spark drops older rows before the shuffle."""
    series_window = Window.partitionBy("series_id").orderBy(desc("date_id"))
    return facts.withColumn("rn", row_number().over(series_window)).filter("rn <= 2")


def compute_latest_change(facts: DataFrame) -> DataFrame:
    """Compute the change between each series' latest two observations, regardless of the gap between them."""

    def get_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("rn") == rank, col(column)))

    return (
        get_latest_two_rows(facts)
        .groupBy("series_id")
        .agg(
            get_at_rank(1, "date_id").alias("latest_date"),
            get_at_rank(1, "value").alias("latest_value"),
            get_at_rank(2, "date_id").alias("prev_date"),
            get_at_rank(2, "value").alias("prev_value"),
        )
        .withColumns(change_columns("latest_value", "prev_value"))
    )


def compute_freshness(facts: DataFrame) -> DataFrame:
    """Return the last fetch time and latest observation date of each series."""
    return facts.groupBy("series_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("date_id").alias("latest_observation_date"),
    )


def look_up_watchlist(watchlist: DataFrame, latest: DataFrame) -> DataFrame:
    """Look up each team's watched codes in the latest-value view; ``found`` is false for unmatched codes."""
    watched = (
        watchlist.select("team", "series_id").filter(isnotnull("series_id")).distinct()
    )
    return watched.join(latest, "series_id", "left").select(
        "team",
        "series_id",
        isnotnull("latest_date").alias("found"),
        "latest_date",
        "latest_value",
    )


def top_movers(
    dim_series: DataFrame,
    changes: DataFrame,
    as_of: date,
    top_n: int = 10,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return each publisher's ``top_n`` fresh series from the change view, ranked by absolute percentage change.

    Changes are compared to nine decimal places, with ties broken by series code. Each task keeps only its local
    top N before the shuffle, so skew towards one publisher is not a bottleneck.
    """
    is_fresh = freshness_status(col("latest_date"), as_of, max_age_days) == OK
    rank_window = Window.partitionBy("source").orderBy(
        F.round(F.abs("change_pct"), 9).desc(), "series_id"
    )
    return (
        changes.filter(is_fresh & isnotnull("change_pct"))
        .join(dim_series, "series_id")
        .select(
            "source",
            row_number().over(rank_window).alias("place"),
            "series_id",
            "series_name",
            "latest_date",
            "latest_value",
            "prev_value",
            "change_pct",
        )
        .filter(col("place") <= top_n)
    )

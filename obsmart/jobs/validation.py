"""Data quality check for schedulers: verify that every watched series has data and that the data is fresh."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsmart.jobs.reporting import CHANGE_VIEW, FRESHNESS_VIEW, publish_views
from obsmart.operators.freshness import MAX_AGE_DAYS, OK, validate
from obsmart.schemas import DIM_SERIES
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Snapshot
from obsmart.warehouse import read_facts

logger = logging.getLogger(__name__)

MAX_SERIES_IN_ERROR = 10


class ValidationError(Exception):
    """Raised when one or more watched series have missing or stale data."""


def validate_published(
    warehouse: Snapshot,
    watchlist: DataFrame,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Return the validation status of each watched series, joined with its values from the reporting views."""
    publish_views(warehouse)
    spark = warehouse.spark
    return (
        validate(watchlist, read_facts(warehouse), as_of, max_age_days)
        .join(warehouse.read(DIM_SERIES.name), "series_id", "left")
        .join(
            spark.table(CHANGE_VIEW).select("series_id", "latest_value"),
            "series_id",
            "left",
        )
        .join(spark.table(FRESHNESS_VIEW), "series_id", "left")
        .select(
            "series_id",
            "series_name",
            "row_count",
            "latest_date",
            "latest_value",
            "last_fetched_at",
            "status",
        )
    )


def require_ok(report: DataFrame) -> None:
    """Raise ``ValidationError`` if any series is not ok, reporting counts by status and the first few series IDs."""
    with Scratch(report.sparkSession) as scratch:
        failed_df = scratch.table(
            report.filter(col("status") != OK).select(
                "status", "series_id", "latest_date"
            )
        )
        status_counts = sorted(failed_df.groupBy("status").count().collect())
        if not status_counts:
            logger.info("every watched series is ok")
            return
        first_failures = failed_df.orderBy("series_id").take(MAX_SERIES_IN_ERROR)
    reasons = ", ".join(f"{count} {status}" for status, count in status_counts)
    examples = "; ".join(
        f"{series_id!r} {status} (latest date {latest_date})"
        for status, series_id, latest_date in first_failures
    )
    raise ValidationError(f"series failed validation: {reasons}. First: {examples}")

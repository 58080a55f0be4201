"""Health metrics for source endpoints, computed from the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    octet_length,
    struct,
    window,
    zeroifnull,
)

from obsmart.functions.dates import utc_day
from obsmart.operators.payloads import blocked_by
from obsmart.operators.skew import HOT_GROUP_ROWS, slice_hot_groups, with_lag_and_lead
from obsmart.sources.scratch import materialize

MIN_OUTAGE_ATTEMPTS = 3


def compute_daily_health(payloads: DataFrame) -> DataFrame:
    """Aggregate attempts, requests, failures by type and bytes received per UTC day and endpoint."""
    attempts = payloads.select(
        utc_day(col("received_at")).alias("day"),
        "endpoint_rank",
        "request_id",
        blocked_by().alias("reason"),
        zeroifnull(octet_length("body")).alias("bytes"),
    )
    reason = col("reason")
    return attempts.groupBy("day", "endpoint_rank").agg(
        count("*").alias("attempts"),
        count_distinct("request_id").alias("requests"),
        count_if(reason == "no_response").alias("no_response"),
        count_if(reason == "http_error").alias("http_errors"),
        count_if(reason == "html").alias("html_pages"),
        (count(reason) / count("*")).alias("blocked_share"),
        F.sum("bytes").alias("body_bytes"),
    )


def count_hourly_attempts(payloads: DataFrame) -> DataFrame:
    """Count total and blocked attempts per endpoint and UTC hour. Supports batch and streaming input."""
    return (
        payloads.groupBy("endpoint_rank", window("received_at", "1 hour"))
        .agg(count("*").alias("attempts"), count(blocked_by()).alias("blocked"))
        .select(
            "endpoint_rank",
            col("window.start").alias("hour_start"),
            "attempts",
            "blocked",
        )
    )


def detect_outages(
    payloads: DataFrame,
    min_attempts: int = MIN_OUTAGE_ATTEMPTS,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Find runs of consecutive blocked attempts per endpoint, with their recovery times.

    Uses gaps and islands: the difference between an attempt's row number among all attempts and among blocked
    attempts is constant within a run, and so identifies it. There are only a few endpoints, so their logs are
    scanned in slices to avoid skew.
    """
    key_cols = ["endpoint_rank"]
    order_cols = ["received_at", "payload_id"]
    attempts = materialize(
        payloads.select(
            *key_cols,
            *order_cols,
            "request_id",
            blocked_by().isNotNull().alias("blocked"),
        )
    )
    blocked = (
        with_lag_and_lead(
            slice_hot_groups(attempts, key_cols, order_cols, hot_rows),
            key_cols,
            order_cols,
            "received_at",
        )
        .filter("blocked")
        .withColumnsRenamed(
            {"position": "place_in_log", "following": "next_attempt_at"}
        )
    )
    sort_key = struct(*order_cols)
    return (
        with_lag_and_lead(blocked, key_cols, order_cols, "received_at")
        .groupBy(*key_cols, (col("place_in_log") - col("position")).alias("run"))
        .agg(
            min_by("payload_id", sort_key).alias("first_payload_id"),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("attempts"),
            count_distinct("request_id").alias("requests"),
            max_by("next_attempt_at", sort_key).alias("recovered_at"),
        )
        .filter(col("attempts") >= min_attempts)
        .drop("run")
    )

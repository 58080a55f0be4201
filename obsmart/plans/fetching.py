"""Plans over the fetch log: response outcomes, parsed payloads and source health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from obsmart.functions.dates import REQUEST_FORMAT
from obsmart.jobs import download, refresh
from obsmart.operators import (
    attempts,
    dimensions,
    endpoints,
    parsing,
    payloads,
    requests,
    revisions,
)
from obsmart.operators.skew import ensure_parallelism
from obsmart.plans import settings
from obsmart.schemas import DIM_SERIES, ENTRIES, FACTS, PAYLOADS, REQUESTS, WATCHLIST
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import open_snapshot
from obsmart.sources.tables import read_table, read_tables

_OBSERVATION_COLUMNS = (
    "payload_id",
    "line_no",
    "series_id",
    "date_id",
    "value",
    "release_date",
)


def _read_payloads_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, PAYLOADS), "payload_id")


def next_fetch_requests(
    spark: SparkSession, data_dir: str, as_of: date = settings.STORED_AS_OF
) -> DataFrame:
    """Build the incremental fetch requests needed to bring every watched series up to date."""
    watchlist, dim_series, facts = read_tables(
        spark, data_dir, WATCHLIST, DIM_SERIES, FACTS
    )
    lookback_starts = requests.get_lookback_starts(facts, settings.RECENT_YEARS, as_of)
    return requests.plan_requests(watchlist, dim_series, starts=lookback_starts)


def plan_range_requests(
    spark: SparkSession, data_dir: str, input_dir: str | None = None
) -> DataFrame:
    """Return each series' requested but unfulfilled date ranges, and write new requests for them to ``input_dir``."""
    return download.record_outstanding(
        spark, data_dir, input_dir or Scratch(spark).folder()
    ).select(
        "series_id",
        date_format("first_day", REQUEST_FORMAT).alias("date_from"),
        date_format("last_day", REQUEST_FORMAT).alias("date_to"),
        col("request_id").alias("request_no"),
    )


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each payload was accepted or why it was rejected, with a preview of HTML responses."""
    attempt_log = payloads.build_attempt_log(read_table(spark, data_dir, PAYLOADS))
    return attempt_log.select("payload_id", "request_id", "outcome", "preview")


def payload_table_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the table in each payload and extract its text, excluding notes and blank lines."""
    return payloads.extract_tables(_read_payloads_for_parsing(spark, data_dir))


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date, code and value strings of every record in the accepted payloads."""
    records = parsing.parse_text_records(_read_payloads_for_parsing(spark, data_dir))
    return records.select("payload_id", "line_no", *parsing.TEXT_COLUMNS)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all accepted payloads into typed observations."""
    return parsing.extract_observations(
        _read_payloads_for_parsing(spark, data_dir)
    ).select(*_OBSERVATION_COLUMNS)


def payload_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload's date format and how many records it parsed, to detect format drift at the source."""
    return parsing.detect_date_formats(_read_payloads_for_parsing(spark, data_dir))


def parse_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of data lines that yield no observation."""
    quarantine = refresh.quarantine_lines(
        _read_payloads_for_parsing(spark, data_dir), Scratch(spark).folder()
    )
    return quarantine.read(refresh.REJECTED_LINES)


def first_valid_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first successful attempt, or its last error."""
    return attempts.resolve_requests(read_table(spark, data_dir, PAYLOADS))


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests recovered by each retry and fallback endpoint, to help tune the retry limit."""
    return attempts.compute_retry_stats(read_table(spark, data_dir, PAYLOADS))


def fetch_observations(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Parse each request's first accepted payload into typed observations, logging failures to ``log_dir``."""
    logs = open_snapshot(spark, log_dir or Scratch(spark).folder()).draft()
    accepted_payloads = refresh.deduplicate_accepted_payloads(
        logs, read_table(spark, data_dir, PAYLOADS)
    )
    logs.commit()
    return parsing.extract_observations(accepted_payloads).select(
        "request_id", *_OBSERVATION_COLUMNS
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the series in each request with those returned in its response."""
    return requests.compute_request_coverage(
        read_table(spark, data_dir, REQUESTS),
        _read_payloads_for_parsing(spark, data_dir),
    )


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the refresh outcome and the number of upserted observations for each request."""
    dim_series = read_table(spark, data_dir, DIM_SERIES)
    entries = read_table(spark, data_dir, ENTRIES)
    fetch_requests = read_table(spark, data_dir, REQUESTS)
    return requests.build_run_report(
        fetch_requests,
        _read_payloads_for_parsing(spark, data_dir),
        dimensions.apply_entries(dim_series, entries),
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each series' stored facts with the latest data from the source."""
    return revisions.reconcile(
        _read_payloads_for_parsing(spark, data_dir), read_table(spark, data_dir, FACTS)
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which an endpoint repeatedly failed or blocked requests."""
    return endpoints.detect_outages(read_table(spark, data_dir, PAYLOADS))


def endpoint_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts per day and endpoint, broken down by failure type."""
    return endpoints.compute_daily_health(read_table(spark, data_dir, PAYLOADS))

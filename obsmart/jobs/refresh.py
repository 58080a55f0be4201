"""Load catalogue entries and landed payloads into a new warehouse version and publish its views."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from obsmart.jobs.dimensions import stage_catalogue
from obsmart.jobs.load import commit_load
from obsmart.jobs.reporting import VIEWS_DATABASE, look_up, publish_views
from obsmart.operators.attempts import failed_requests, drop_superseded_payloads
from obsmart.operators.parsing import get_rejected_lines, extract_storable_observations
from obsmart.operators.payloads import build_attempt_log, with_default_header
from obsmart.operators.revisions import LINE_ORDER
from obsmart.operators.skew import ensure_parallelism, exclude_keys
from obsmart.operators.staging import find_unknown_codes
from obsmart.schemas import DIM_SERIES, ENTRIES, PAYLOADS, require_columns
from obsmart.session import meanwhile
from obsmart.sources import files
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.sources.tables import standalone_table_path, read_delivery
from obsmart.warehouse import UpsertCounts, open_warehouse, upsert_observations

logger = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"


class RefreshResult(NamedTuple):
    """The refreshed warehouse, the upsert counts, and the latest-value row for the requested series."""

    warehouse: Snapshot
    counts: UpsertCounts
    latest: Row | None


def log_attempts(draft: Transaction, payloads: DataFrame) -> DataFrame:
    """Log each attempt's outcome to ``fetch_attempts``, with a preview of HTML responses, and return those rows."""
    return draft.log("fetch_attempts", build_attempt_log(payloads).hint("rebalance"))


def deduplicate_accepted_payloads(draft: Transaction, payloads: DataFrame) -> DataFrame:
    """Log the attempts and deduplicate the accepted payloads, keeping the first for each request.

    A request whose attempts all failed is logged to ``failed_requests`` with its last error and does not fail the job.
    """
    attempts_df = log_attempts(draft, payloads)
    draft.log("failed_requests", failed_requests(attempts_df))
    return drop_superseded_payloads(
        ensure_parallelism(payloads, "payload_id"), attempts_df
    )


def materialize_observations(payloads: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize the storable observations from the accepted payloads so that they are parsed only once."""
    return scratch.table(
        extract_storable_observations(
            payloads.select("payload_id", "received_at", "http_status", "body")
        )
    )


def filter_loadable_rows(draft: Transaction, parsed_df: DataFrame) -> DataFrame:
    """Drop all rows of any payload with an unknown series code, and log that payload to ``rejected_payloads``."""
    unknown_codes_df = find_unknown_codes(
        parsed_df, draft.read(DIM_SERIES.name), "payload_id"
    )
    return exclude_keys(
        parsed_df, draft.log("rejected_payloads", unknown_codes_df), "payload_id"
    )


def stage_refresh(
    draft: Transaction, entries: DataFrame | None, payloads: DataFrame
) -> UpsertCounts:
    """Stage a refresh in ``draft``: apply any catalogue entries, then upsert each request's first accepted payload."""
    require_columns(payloads.columns, PAYLOADS.columns, PAYLOADS.name)
    draft.marks.setdefault(VIEWS_DATABASE, draft.spark.catalog.currentDatabase())
    with Scratch(draft.spark) as scratch:
        with meanwhile(draft.spark, stage_catalogue, draft, entries):
            parsed_df = materialize_observations(
                deduplicate_accepted_payloads(draft, payloads), scratch
            )
        return upsert_observations(
            draft, filter_loadable_rows(draft, parsed_df), LINE_ORDER
        )


def refresh(
    warehouse: Snapshot,
    entries: DataFrame | None,
    payloads: DataFrame,
    series_id: str | None = None,
) -> RefreshResult:
    """Refresh the warehouse in a single commit, publish its views, and optionally look up a series in them.

    The views persist in the warehouse's configured catalog database, which defaults to the session's current one.
    """
    draft = warehouse.draft()
    refreshed, counts = commit_load(draft, stage_refresh(draft, entries, payloads))
    publish_views(refreshed)
    latest = None
    if series_id is not None:
        latest = look_up(refreshed.spark, series_id)
        logger.info("latest for %s: %s", series_id, latest)
    return RefreshResult(refreshed, counts, latest)


def read_input(
    spark: SparkSession, input_dir: str, allow_headerless: bool = False
) -> tuple[DataFrame | None, DataFrame]:
    """Read the catalogue entries, if any, and the fetch log from ``input_dir``.

    With ``allow_headerless``, every line of a body without a header is treated as data; see ``with_default_header``.
    """
    has_entries = files.glob_paths(spark, standalone_table_path(input_dir, ENTRIES))
    entries = read_delivery(spark, input_dir, ENTRIES) if has_entries else None
    payloads = read_delivery(spark, input_dir, PAYLOADS)
    return entries, with_default_header(payloads) if allow_headerless else payloads


def run_refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    series_id: str | None = None,
    allow_headerless: bool = False,
) -> RefreshResult:
    """Refresh the warehouse in ``warehouse_dir`` from the catalogue entries and fetch log in ``input_dir``."""
    entries, payloads = read_input(spark, input_dir, allow_headerless)
    return refresh(open_warehouse(spark, warehouse_dir), entries, payloads, series_id)


def quarantine_lines(payloads: DataFrame, quarantine_dir: str) -> Snapshot:
    """Publish the data lines that yield no observation to ``rejected_lines``, with their rejection reasons."""
    return open_snapshot(payloads.sparkSession, quarantine_dir).publish(
        REJECTED_LINES, get_rejected_lines(payloads)
    )

"""Streaming upserts into the warehouse. The queries keep no state other than the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from obsmart.jobs.refresh import (
    filter_loadable_rows,
    log_attempts,
    materialize_observations,
)
from obsmart.operators.skew import ensure_parallelism
from obsmart.operators.staging import split_by_catalogue, filter_usable_rows
from obsmart.schemas import DIM_SERIES
from obsmart.session import meanwhile
from obsmart.sources.landing import to_payloads, find_misnamed_files, scan_landing
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot
from obsmart.streaming.increments import publish_micro_batches
from obsmart.warehouse import upsert_increment

QUARANTINED_ROWS = "quarantined_rows"
SKIPPED_FILES = "skipped_files"


def _stage_payloads(draft: Transaction, payloads: DataFrame) -> None:
    with Scratch(draft.spark) as scratch, meanwhile(
        draft.spark, log_attempts, draft, payloads
    ):
        observations = materialize_observations(
            ensure_parallelism(payloads, "payload_id"), scratch
        )
        upsert_increment(draft, filter_loadable_rows(draft, observations), "payload_id")


def start_payload_ingestion(
    warehouse: Snapshot, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that parses and upserts payloads as they arrive.

    An earlier attempt may still arrive late, so every accepted payload is loaded, not only the first per request.
    Outcomes are logged to ``fetch_attempts`` and unknown series codes to ``rejected_payloads``.
    """
    return publish_micro_batches(
        payloads, warehouse.location, "payloads", _stage_payloads, every
    )


def start_landing_ingestion(
    warehouse: Snapshot, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like ``start_payload_ingestion``, but for raw response files.

    Files that do not follow the payload naming convention are logged to ``skipped_files``.
    """

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        with Scratch(draft.spark) as scratch:
            batch_df = scratch.table(batch_df)
            draft.log(SKIPPED_FILES, find_misnamed_files(batch_df))
            _stage_payloads(draft, to_payloads(batch_df))

    files = scan_landing(warehouse.spark, landing_dir, streaming=True)
    return publish_micro_batches(
        files, warehouse.location, "landing", process_batch, every
    )


def _quarantine(draft: Transaction, rows: DataFrame) -> None:
    new_rows = rows.distinct()
    if QUARANTINED_ROWS in draft.tables:
        new_rows = new_rows.join(draft.read(QUARANTINED_ROWS), "row_id", "left_anti")
    draft.log(QUARANTINED_ROWS, new_rows.select(rows.columns))


def _stage_rows(draft: Transaction, rows: DataFrame) -> None:
    with Scratch(draft.spark) as scratch:
        matched, unmatched = split_by_catalogue(
            rows, draft.read(DIM_SERIES.name), scratch
        )
        with meanwhile(draft.spark, _quarantine, draft, unmatched):
            upsert_increment(draft, matched, "row_id")


def start_staged_ingestion(
    warehouse: Snapshot, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts staged rows as they arrive.

    A source batch may span micro-batches, so it cannot be rejected as a whole. Rows with unknown series codes are
    written to ``quarantined_rows`` individually, and redeliveries are deduplicated.
    """
    return publish_micro_batches(
        filter_usable_rows(staged), warehouse.location, "staged", _stage_rows, every
    )

"""Load standalone batches, staged batches and uploaded history files into the warehouse."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from obsmart.jobs.reporting import commit_with_views
from obsmart.operators import staging
from obsmart.operators.skew import exclude_keys
from obsmart.operators.staging import WRITE_ORDER
from obsmart.schemas import DIM_SERIES, OBSERVATION_FIELDS, STAGED, require_columns
from obsmart.session import meanwhile
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot
from obsmart.sources.uploads import (
    MALFORMED_RECORD_COLUMN,
    SOURCE_POSITION_COLUMN,
    read_uploads,
)
from obsmart.warehouse import UpsertCounts, upsert_observations

logger = logging.getLogger(__name__)

REJECTED_BATCHES = "rejected_batches"
REPLAYED_BATCHES = "replayed_batches"
MAX_CODES_IN_ERROR = 10


class UnknownSeriesError(ValueError):
    """Raised when a batch contains codes missing from the catalogue. No rows from the batch are written."""


class LoadResult(NamedTuple):
    """The warehouse snapshot after a load, and the load's upsert counts."""

    warehouse: Snapshot
    counts: UpsertCounts


def commit_load(draft: Transaction, counts: UpsertCounts) -> LoadResult:
    """Commit dates, facts and logs atomically."""
    warehouse = commit_with_views(draft)
    logger.info("version %d of %s: %s", warehouse.version, warehouse.location, counts)
    return LoadResult(warehouse, counts)


def load_batch(
    warehouse: Snapshot,
    batch: DataFrame | None,
    batch_ts: datetime | None = None,
    order_by: Column | None = None,
) -> LoadResult:
    """Upsert one batch of ``series_id``, ``date_id``, ``value`` and ``release_date``, as typed or string columns.

    Rows without a code, a date or a storable value are dropped. Duplicate keys keep the last row by ``order_by``,
    which defaults to input order. All rows are timestamped with ``batch_ts``, which defaults to now. Any code missing
    from the catalogue fails the whole batch. A ``None`` or empty batch is a no-op, regardless of its schema.
    """
    if batch is None or batch.isEmpty():
        return LoadResult(warehouse, UpsertCounts())
    require_columns(batch.columns, OBSERVATION_FIELDS, "the batch")
    position = monotonically_increasing_id() if order_by is None else order_by
    draft = warehouse.draft()
    with Scratch(warehouse.spark) as scratch:
        valid_df = scratch.table(
            staging.select_usable_observations(
                batch.select(
                    *OBSERVATION_FIELDS, position.alias(SOURCE_POSITION_COLUMN)
                )
            )
        )
        unmatched_df = (
            valid_df.select("series_id")
            .distinct()
            .join(draft.read(DIM_SERIES.name), "series_id", "left_anti")
        )
        if unknown_codes := [
            code
            for (code,) in unmatched_df.orderBy("series_id").take(MAX_CODES_IN_ERROR)
        ]:
            raise UnknownSeriesError(
                f"the catalogue lacks codes of the batch, such as {unknown_codes}"
            )
        timestamped_df = valid_df.withColumn(
            "received_at", lit(batch_ts or datetime.now(UTC))
        )
        counts = upsert_observations(
            draft, timestamped_df, ["received_at", SOURCE_POSITION_COLUMN]
        )
    return commit_load(draft, counts) if counts.given else LoadResult(warehouse, counts)


def load_batch_file(
    warehouse: Snapshot, path: str, batch_ts: datetime | None = None
) -> LoadResult:
    """Run ``load_batch`` on files, ordered by file name and row. Read ``.parquet`` paths as Parquet, others as CSV."""
    if path.endswith(".parquet"):
        file_order = struct("_metadata.file_path", "_metadata.row_index")
        return load_batch(
            warehouse, warehouse.spark.read.parquet(path), batch_ts, file_order
        )
    uploaded = read_uploads(warehouse.spark, path, datetime.now(UTC))
    return load_batch(
        warehouse,
        uploaded.filter(isnull(MALFORMED_RECORD_COLUMN)),
        batch_ts,
        struct("row_id", SOURCE_POSITION_COLUMN),
    )


def accepted_batches(
    draft: Transaction, staged: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the usable rows and ``count_rows_by_batch_and_code`` counts of batches whose codes are all catalogued.

    The other batches are logged to ``rejected_batches`` with their unknown codes.
    """
    require_columns(staged.columns, STAGED.columns, STAGED.name)
    code_counts = scratch.table(staging.count_rows_by_batch_and_code(staged))
    rejected_df = draft.log(
        REJECTED_BATCHES,
        staging.filter_uncatalogued_codes(code_counts, draft.read(DIM_SERIES.name)),
    )
    accepted_df = exclude_keys(
        staging.filter_usable_rows(staged), rejected_df, "batch_id"
    )
    return accepted_df, exclude_keys(code_counts, rejected_df, "batch_id")


def _total_rows(batches: DataFrame) -> int:
    return batches.agg(zeroifnull(F.sum("rows"))).first()[0]


def load_staged(warehouse: Snapshot, staged: DataFrame | None) -> LoadResult:
    """Upsert the usable rows of each staged batch atomically. Redelivered rows are counted once.

    ``None`` or empty input is a no-op, regardless of its schema. Input without any delivery metadata columns
    is loaded as a single batch; see ``load_batch``.
    """
    if (
        staged is None
        or {"batch_id", *WRITE_ORDER}.isdisjoint(staged.columns)
        or staged.isEmpty()
    ):
        return load_batch(warehouse, staged)
    draft = warehouse.draft()
    with Scratch(warehouse.spark) as scratch:
        accepted_df, code_counts = accepted_batches(draft, staged, scratch)
        with meanwhile(warehouse.spark, _total_rows, code_counts) as row_count_future:
            counts = upsert_observations(draft, accepted_df, WRITE_ORDER)
    return commit_load(draft, replace(counts, given=row_count_future.result()))


def replay_rejected(warehouse: Snapshot, staged: DataFrame) -> LoadResult:
    """Replay batches in ``rejected_batches`` whose codes are now in the catalogue, using their staged rows.

    Existing rows fetched at the same time as a replayed row, or later, are not overwritten. Replayed batches move to
    ``replayed_batches``. The rest stay recorded with their remaining unknown codes, even if absent from ``staged``.
    """
    if REJECTED_BATCHES not in warehouse.tables:
        return LoadResult(warehouse, UpsertCounts())
    draft = warehouse.draft()
    rejected_df = warehouse.read(REJECTED_BATCHES)
    with Scratch(warehouse.spark) as scratch:
        catalogued_df = rejected_df.join(
            draft.read(DIM_SERIES.name), "series_id", "left_semi"
        )
        to_replay = scratch.table(
            staged.join(
                scratch.table(catalogued_df.select("batch_id")), "batch_id", "left_semi"
            )
        )
        if to_replay.isEmpty():
            return LoadResult(warehouse, UpsertCounts())
        draft.replace(
            REJECTED_BATCHES, exclude_keys(rejected_df, to_replay, "batch_id")
        )
        accepted_df, code_counts = accepted_batches(draft, to_replay, scratch)
        replayed_df = draft.log(
            REPLAYED_BATCHES,
            code_counts.groupBy("batch_id").agg(F.sum("rows").alias("rows")),
        )
        counts = upsert_observations(draft, accepted_df, WRITE_ORDER, keep_later=True)
    return commit_load(draft, replace(counts, given=_total_rows(replayed_df)))


def _parse_uploads(uploaded: DataFrame) -> DataFrame:
    """Cast uploaded rows to typed columns, keeping the raw text in ``as_written`` and any error in ``reason``."""
    typed_df = staging.coerce_text_rows(
        uploaded.withColumn("as_written", struct(*OBSERVATION_FIELDS))
    )
    is_malformed = (
        isnotnull(MALFORMED_RECORD_COLUMN)
        | (isnull("row_id") & isnull(SOURCE_POSITION_COLUMN))
        | isnull("received_at")
    )
    reason = when(is_malformed, MALFORMED_RECORD_COLUMN).otherwise(col("drop_reason"))
    return typed_df.withColumn("reason", reason).drop("drop_reason")


def _build_quarantine_rows(invalid_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    rejected_df = invalid_df.unionByName(
        unmatched_df.withColumn("reason", lit("unknown_series"))
    )
    output_columns = [
        "upload_id",
        "row_id",
        "received_at",
        "reason",
        "as_written.*",
        MALFORMED_RECORD_COLUMN,
        f"{SOURCE_POSITION_COLUMN}.file",
    ]
    return rejected_df.select(output_columns).hint("rebalance")


def accepted_uploads(
    draft: Transaction, uploaded: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return valid uploaded rows, typed. Only rows that are invalid or uncatalogued go to ``quarantined_uploads``."""
    parsed_df = scratch.table(_parse_uploads(uploaded))
    valid_df = parsed_df.filter(isnull("reason"))
    invalid_df = parsed_df.filter(isnotnull("reason"))
    matched_df, unmatched_df = staging.split_by_catalogue(
        valid_df, draft.read(DIM_SERIES.name), scratch
    )
    draft.log("quarantined_uploads", _build_quarantine_rows(invalid_df, unmatched_df))
    return matched_df


def load_uploads(
    warehouse: Snapshot,
    upload_dir: str,
    batch_ts: datetime | None = None,
    multi_line: bool = False,
) -> LoadResult:
    """Upsert uploaded CSV history; see ``read_uploads``. Files without an arrival time use ``batch_ts``, or now."""
    uploaded = read_uploads(
        warehouse.spark, upload_dir, batch_ts or datetime.now(UTC), multi_line
    )
    draft = warehouse.draft()
    with Scratch(warehouse.spark) as scratch:
        counts = upsert_observations(
            draft,
            accepted_uploads(draft, uploaded, scratch),
            [*WRITE_ORDER, SOURCE_POSITION_COLUMN],
        )
    return commit_load(draft, counts)

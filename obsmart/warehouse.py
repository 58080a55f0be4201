"""Star schema storage and observation upserts.

Facts are plain Parquet, partitioned by ``period`` and ``bucket``. Both batch and streaming upserts overwrite the
affected partitions (copy-on-write), so reading the facts is always a single scan. Small upserts shuffle only the
incoming rows; large ones are sort-merged with the stored rows in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from obsmart.operators.dimensions import add_missing_dates
from obsmart.operators.merge import keep_last_per_key
from obsmart.operators.revisions import diff_facts
from obsmart.operators.skew import compute_num_partitions
from obsmart.operators.staging import round_values
from obsmart.schemas import DIM_DATE, FACTS, OBSERVATION_KEY, STAR_SCHEMA
from obsmart.session import meanwhile
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import (
    Transaction,
    Partition,
    Snapshot,
    open_snapshot,
    read_folders,
)

PARTITION_COLUMNS = ["period", "bucket"]
ROWS_PER_PARTITION = 50_000_000
TYPICAL_YEARS = 32
ROWS_PER_FILE = 1_000_000
# Above this many keys a broadcast is not guaranteed, and without one each join to the stored rows shuffles both sides.
FEW_WINNERS = 500_000

# Streamed facts store their write order, so that a late-arriving row cannot overwrite a more recent one.
_WRITE_ORDER_TYPE = "struct<received_at: timestamp, delivery_id: bigint, line_no: int>"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme of the fact table: periods of ``years`` years and ``buckets`` hash buckets of series.

    An upsert rewrites only the affected partitions. New observations for many series affect one period; the full
    history of a few series affects a few buckets.
    """

    years: int = 10
    buckets: int = 1

    @classmethod
    def for_size(cls, rows: int) -> PartitionLayout:
        """Choose a layout by row count: decades for small tables, otherwise years, quadrupling buckets as needed."""
        target_partitions = rows / ROWS_PER_PARTITION
        buckets = 1
        while buckets * TYPICAL_YEARS < target_partitions:
            buckets *= 4
        return cls() if target_partitions <= 1 else cls(years=1, buckets=buckets)

    @classmethod
    def of(cls, snapshot: Snapshot) -> PartitionLayout:
        """Return the layout recorded in the snapshot, defaulting to the small-table layout."""
        return cls(**snapshot.marks.get("layout", {}))

    def period(self, day: Column | str = "date_id") -> Column:
        """Return the first year of the period that contains ``day``."""
        return year(day) - pmod(year(day), self.years)

    def bucket(self, code: Column | str = "series_id") -> Column:
        """Return the hash bucket for a series code."""
        return pmod(xxhash64(code), self.buckets).cast("int")

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to ``rows``."""
        return rows.withColumns({"period": self.period(), "bucket": self.bucket()})

    def partitions(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions that ``rows`` belong to."""
        return set(self.placed(rows).select(PARTITION_COLUMNS).distinct().collect())


@dataclass(frozen=True)
class UpsertCounts:
    """Upsert metrics: input rows including duplicate keys (``given``), and distinct keys inserted and updated."""

    given: int = 0
    inserted: int = 0
    updated: int = 0


def open_warehouse(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open the latest committed snapshot of a warehouse, or the given ``version``."""
    snapshot = open_snapshot(spark, location, version)
    if any(table.name not in snapshot.tables for table in STAR_SCHEMA):
        raise FileNotFoundError(f"no warehouse has been initialised at {location}")
    return snapshot


def _extend_facts_schema(columns: str) -> StructType:
    return StructType([*FACTS.schema, *StructType.fromDDL(columns)])


def read_facts(
    warehouse: Snapshot,
    codes: Sequence[str] | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Read the fact table, optionally filtered by series ``codes`` and date range, with partition pruning.

    A downstream filter on a single code, for example in a view, also prunes the other buckets.
    """
    layout = PartitionLayout.of(warehouse)
    is_partitioned = "layout" in warehouse.marks
    facts = warehouse.read(
        FACTS.name, schema=_extend_facts_schema("period int, bucket int")
    )
    filters = []
    if codes is not None:
        buckets = [layout.bucket(lit(code)) for code in codes]
        filters.append(
            (col("series_id").isin(list(codes)), col("bucket").isin(buckets))
        )
    if date_from is not None:
        filters.append(
            (
                col("date_id") >= date_from,
                col("period") >= layout.period(lit(date_from)),
            )
        )
    if date_to is not None:
        filters.append(
            (col("date_id") <= date_to, col("period") <= layout.period(lit(date_to)))
        )
    for row_filter, partition_filter in filters:
        facts = facts.filter(
            row_filter & partition_filter if is_partitioned else row_filter
        )
    if layout.buckets > 1:
        # Always true, but given a filter on one code, Catalyst constant-folds this into a partition filter.
        facts = facts.filter(col("bucket") == layout.bucket())
    return facts.select(FACTS.columns)


def read_changes_between(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Return the observations inserted or revised between two snapshots, skipping unchanged partitions."""
    old_dirs = set(old_snapshot.folders(FACTS.name))
    new_dirs = set(new_snapshot.folders(FACTS.name))
    return diff_facts(
        *[
            read_folders(new_snapshot.spark, dirs, FACTS.schema)
            for dirs in (old_dirs - new_dirs, new_dirs - old_dirs)
        ]
    )


def replace_facts(
    draft: Transaction, facts: DataFrame, updates: DataFrame | None = None
) -> None:
    """Overwrite the fact table, choosing a layout by row count. This is the only operation that changes the layout.

    Optional ``updates`` are upserted into ``facts`` in the same shuffle, and must have the same columns and unique
    keys. The larger of the two DataFrames then determines the layout.
    """
    # Range partitioning gives evenly sized files despite skew, each with a narrow range of codes for data skipping.
    if updates is None:
        layout = PartitionLayout.for_size(facts.count())
        range_partitioned = layout.placed(facts).repartitionByRange(
            *PARTITION_COLUMNS, *OBSERVATION_KEY
        )
    else:
        layout = PartitionLayout.for_size(max(facts.count(), updates.count()))
        range_partitioned = _sort_merge_updates(
            layout.placed(facts), layout.placed(updates)
        )
    draft.replace(
        FACTS.name,
        range_partitioned.sortWithinPartitions(*PARTITION_COLUMNS, *OBSERVATION_KEY),
        PARTITION_COLUMNS,
    )
    draft.marks["layout"] = asdict(layout)


def add_dates(draft: Transaction, rows: DataFrame) -> None:
    """Add any missing dates from ``rows`` to the date dimension within the transaction."""
    draft.replace(DIM_DATE.name, add_missing_dates(draft.read(DIM_DATE.name), rows))


def upsert_observations(
    draft: Transaction,
    writes: DataFrame,
    order: Sequence[str],
    keep_later: bool = False,
) -> UpsertCounts:
    """Upsert a batch of observations into the fact table and add any missing dates to the date dimension.

    ``writes`` must have the four observation fields and the ``order`` columns, starting with ``received_at``.
    For each key, the last write in that order wins. It sets ``value`` and ``release_date``, and updates
    ``fetched_at`` to its ``received_at`` even if nothing else changes. It always overwrites the stored row, unless
    ``keep_later`` is set and that row was fetched at the same time or later.
    """
    layout = PartitionLayout.of(draft)
    observations = writes.select(*OBSERVATION_KEY, *order, "value", "release_date")
    deduplicated = round_values(
        keep_last_per_key(observations, OBSERVATION_KEY, order, writes=count("*"))
    )
    with Scratch(draft.spark) as scratch:
        updates = scratch.table(
            deduplicated.withColumnRenamed("received_at", "fetched_at").select(
                *FACTS.columns, "writes"
            )
        )
        if keep_later:
            updates = scratch.table(_drop_stale_updates(updates, draft, "fetched_at"))
        partition_counts = (
            layout.placed(updates)
            .groupBy(PARTITION_COLUMNS)
            .agg(F.sum("writes"), count("*"))
        )
        affected_partitions = {
            (period, bucket): counts
            for period, bucket, *counts in partition_counts.collect()
        }
        if not affected_partitions:
            return UpsertCounts()
        old_dirs = set(draft.folders(FACTS.name))
        old_row_count = draft.read(FACTS.name, affected_partitions).count()
        input_count, key_count = map(sum, zip(*affected_partitions.values()))
        batch_updates = updates.select(
            *FACTS.columns, lit(None).cast(_WRITE_ORDER_TYPE).alias("write_order")
        )
        _merge(
            draft, batch_updates, affected_partitions, are_many=key_count > FEW_WINNERS
        )
    inserted_count = (
        read_folders(
            draft.spark, set(draft.folders(FACTS.name)) - old_dirs, FACTS.schema
        ).count()
        - old_row_count
    )
    return UpsertCounts(input_count, inserted_count, key_count - inserted_count)


def upsert_increment(draft: Transaction, writes: DataFrame, delivery_id: str) -> None:
    """Streaming version of ``upsert_observations``, ordered by ``received_at``, an id column and any ``line_no``.

    A streamed row always overwrites a batch-loaded row, but overwrites another streamed row only if its write order
    is later. This makes the result independent of micro-batch boundaries. Partitions that receive only stale or
    redelivered rows are not rewritten.
    """
    line_no = col("line_no") if "line_no" in writes.columns else lit(0)
    write_order = (
        struct("received_at", delivery_id, line_no)
        .cast(_WRITE_ORDER_TYPE)
        .alias("write_order")
    )
    observations = writes.select(*OBSERVATION_KEY, write_order, "value", "release_date")
    deduplicated = round_values(
        keep_last_per_key(observations, OBSERVATION_KEY, ["write_order"])
    )
    with Scratch(draft.spark) as scratch:
        updates = scratch.table(
            deduplicated.withColumn("fetched_at", col("write_order.received_at"))
        )
        is_large_batch = updates.count() > FEW_WINNERS
        pending_updates = (
            _filter_to_outdated_partitions(updates, draft, scratch)
            if is_large_batch
            else _materialize_fresh_updates(updates, draft, scratch)
        )
        if affected_partitions := PartitionLayout.of(draft).partitions(pending_updates):
            _merge(draft, pending_updates, affected_partitions, is_large_batch)


def read_stored_rows(
    warehouse: Snapshot, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Read all or selected fact partitions, including ``write_order``, which is set only for streamed rows."""
    return warehouse.read(
        FACTS.name, partitions, _extend_facts_schema(f"write_order {_WRITE_ORDER_TYPE}")
    )


def _drop_stale_updates(
    updates: DataFrame, warehouse: Snapshot, version_column: str
) -> DataFrame:
    """Drop updates whose stored row has an equal or greater value in ``version_column``."""
    stored = read_stored_rows(
        warehouse, PartitionLayout.of(warehouse).partitions(updates)
    )
    stored_versions = stored.select(
        *OBSERVATION_KEY, col(version_column).alias("rival")
    ).filter(isnotnull("rival"))
    stale_updates = stored_versions.join(updates, OBSERVATION_KEY).filter(
        col("rival") >= col(version_column)
    )
    return updates.join(
        stale_updates.select(OBSERVATION_KEY), OBSERVATION_KEY, "left_anti"
    )


def _materialize_fresh_updates(
    updates: DataFrame, warehouse: Snapshot, scratch: Scratch
) -> DataFrame:
    """Materialize the streamed updates that are neither stale nor redelivered."""
    return scratch.table(_drop_stale_updates(updates, warehouse, "write_order"))


def _filter_to_outdated_partitions(
    updates: DataFrame, warehouse: Snapshot, scratch: Scratch
) -> DataFrame:
    """Return all fresh streamed updates. Stale ones may remain, but only in partitions that also have a fresh one.

    A partition's latest update is almost always fresh, in which case its other updates need no lookup.
    """
    with_partitions = PartitionLayout.of(warehouse).placed(updates)
    write_orders = with_partitions.select(
        *PARTITION_COLUMNS, "write_order", *OBSERVATION_KEY
    )
    latest_per_partition = scratch.table(
        keep_last_per_key(write_orders, PARTITION_COLUMNS, ["write_order"])
    )
    outdated_partitions = _materialize_fresh_updates(
        latest_per_partition, warehouse, scratch
    )
    if outdated_partitions.count() == latest_per_partition.count():
        return updates
    updates_to_check = scratch.table(
        with_partitions.join(outdated_partitions, PARTITION_COLUMNS, "left_anti")
    )
    updates_to_merge = with_partitions.join(
        outdated_partitions, PARTITION_COLUMNS, "left_semi"
    )
    return updates_to_merge.unionByName(
        _materialize_fresh_updates(updates_to_check, warehouse, scratch)
    ).select(updates.columns)


def _sort_merge_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into the stored rows by key, ignoring streamed updates that are no later than the stored row.

    Both inputs must have the partition columns. Range partitioning by series keeps each series' rows together, so
    the shuffle compresses well, and the sort that finds the latest row per key also gives the file sort order.
    """
    is_new = col("is_new")
    write_order = col("write_order")
    precedence = [is_new.desc()]
    if "write_order" in updates.columns:
        precedence = [
            desc(is_new & write_order.isNull()),
            write_order.desc_nulls_last(),
            is_new,
        ]
    key_window = Window.partitionBy(*PARTITION_COLUMNS, *OBSERVATION_KEY).orderBy(
        *precedence
    )
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        updates.withColumn("is_new", lit(True))
    )
    num_partitions = compute_num_partitions(
        combined.sparkSession, combined.count(), ROWS_PER_FILE
    )
    return (
        combined.repartitionByRange(num_partitions, *PARTITION_COLUMNS, "series_id")
        .withColumn(
            "is_replaced",
            first(is_new).over(key_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(is_new == col("is_replaced"))
        .select(stored.columns)
    )


def _merge(
    draft: Transaction,
    updates: DataFrame,
    affected_partitions: Collection[Partition],
    are_many: bool,
) -> None:
    """Rewrite the affected partitions with the materialized ``updates``.

    Unless ``are_many`` is set, the updates must all be fresh; Spark broadcasts their keys for the anti join.
    """
    layout = PartitionLayout.of(draft)
    with meanwhile(draft.spark, add_dates, draft, updates):
        stored = layout.placed(read_stored_rows(draft, affected_partitions))
        incoming = layout.placed(updates)
        if are_many:
            merged = _sort_merge_updates(stored, incoming)
        else:
            unchanged = stored.join(updates, OBSERVATION_KEY, "left_anti")
            merged = unchanged.unionByName(
                incoming.hint("rebalance", *PARTITION_COLUMNS)
            )
        sorted_facts = merged.sortWithinPartitions(*PARTITION_COLUMNS, *OBSERVATION_KEY)
        draft.replace_partitions(
            FACTS.name, sorted_facts, PARTITION_COLUMNS, affected_partitions
        )
    draft.marks["layout"] = asdict(layout)

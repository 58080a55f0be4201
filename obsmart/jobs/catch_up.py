"""Process a payload backlog month by month, resuming where the previous run stopped.

Each month's row in ``refresh_runs`` is committed atomically with its data, so the table records exactly which
months have been loaded.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, zeroifnull
from pyspark.sql.types import StructType

from obsmart.functions.dates import utc_day
from obsmart.jobs.refresh import stage_refresh
from obsmart.jobs.reporting import commit_with_views, publish_views
from obsmart.schemas import DIM_DATE
from obsmart.sources.snapshots import Transaction, Snapshot, read_folders
from obsmart.warehouse import read_facts

RUNS = "refresh_runs"
_RUN_COLUMNS = (
    "run_month date, payloads bigint, inserted bigint, updated bigint, "
    "fact_rows bigint, date_rows bigint, value_sum decimal(38,6)"
)


def finished_runs(warehouse: Snapshot) -> DataFrame:
    """Return the payload count, upsert counts and post-run warehouse control totals for each completed month."""
    folders = warehouse.folders(RUNS) if RUNS in warehouse.tables else []
    return read_folders(warehouse.spark, folders, StructType.fromDDL(_RUN_COLUMNS))


def pending_months(warehouse: Snapshot, payloads: DataFrame) -> list[date]:
    """Return the UTC months that still need processing, oldest first.

    A completed month with late-arriving payloads is reprocessed along with all later months, as the last write wins.
    """
    received_month = trunc(utc_day(col("received_at")), "month")
    landed_counts = dict(payloads.groupBy(received_month).count().collect())
    processed_counts = dict(
        finished_runs(warehouse).select("run_month", "payloads").collect()
    )
    return list(
        dropwhile(
            lambda month: processed_counts.get(month) == landed_counts[month],
            sorted(landed_counts),
        )
    )


def stage_month(
    warehouse: Snapshot, entries: DataFrame | None, payloads: DataFrame, month: date
) -> Transaction:
    """Stage one month's refresh and its ``refresh_runs`` row, and return the uncommitted transaction."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    month_payloads = payloads.filter(
        (col("received_at") >= start) & (col("received_at") < end)
    )
    draft = warehouse.draft()
    counts = stage_refresh(draft, entries, month_payloads)
    run_metrics = read_facts(draft).agg(
        lit(month).alias("run_month"),
        lit(month_payloads.count()).cast("bigint").alias("payloads"),
        lit(counts.inserted).cast("bigint").alias("inserted"),
        lit(counts.updated).cast("bigint").alias("updated"),
        count("*").alias("fact_rows"),
        lit(draft.read(DIM_DATE.name).count()).cast("bigint").alias("date_rows"),
        zeroifnull(F.sum(col("value").cast("decimal(38,6)"))).alias("value_sum"),
    )
    draft.replace(
        RUNS,
        finished_runs(warehouse)
        .filter(col("run_month") != month)
        .unionByName(run_metrics),
    )
    return draft


def catch_up(
    warehouse: Snapshot, entries: DataFrame | None, payloads: DataFrame
) -> Snapshot:
    """Run one refresh per pending month, each starting from the snapshot committed by the previous one."""
    for month in pending_months(warehouse, payloads):
        warehouse = commit_with_views(stage_month(warehouse, entries, payloads, month))
        publish_views(warehouse)
    return warehouse

"""Reporting views maintained incrementally from streamed staged rows, without loading them or rescanning the facts.

The stored facts are aggregated once. Each micro-batch appends a partial aggregate of its own rows, so its cost is
proportional to its size. Partial aggregates can be merged in any order: readers merge the few that exist, and the
stream periodically compacts them into one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from obsmart.operators import views
from obsmart.operators.freshness import MAX_AGE_DAYS, freshness_status
from obsmart.operators.merge import keep_last_per_key
from obsmart.operators.staging import WRITE_ORDER, round_values, filter_usable_rows
from obsmart.schemas import OBSERVATION_KEY, STAGED
from obsmart.sources.snapshots import Transaction, open_snapshot
from obsmart.streaming.increments import append_summary, publish_micro_batches, seed

LATEST_ROWS = "newest_rows"
SERIES_FRESHNESS = "series_reach"


def _deduplicate_writes(writes: DataFrame) -> DataFrame:
    return keep_last_per_key(
        writes.select(*OBSERVATION_KEY, *WRITE_ORDER, "value"),
        OBSERVATION_KEY,
        WRITE_ORDER,
    )


def _keep_latest_two_dates(writes: DataFrame) -> DataFrame:
    """Return the last write for each of the two latest dates per series.

    Dates are never deleted, so an older date cannot re-enter the latest two. The same holds within each task,
    so each task passes on only the rows for its own two latest dates per series.
    """
    task_window = Window.partitionBy("series_id", "task").orderBy(desc("date_id"))
    ranked = writes.withColumn("task", spark_partition_id()).withColumn(
        "rank", dense_rank().over(task_window)
    )
    return round_values(
        views.get_latest_two_rows(_deduplicate_writes(ranked.filter("rank <= 2"))).drop(
            "rn"
        )
    )


def start_changes_stream(
    staged: DataFrame, facts: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each series' latest value and change as observations and revisions arrive."""

    def process_batch(draft: Transaction, writes: DataFrame) -> None:
        append_summary(
            draft, LATEST_ROWS, _keep_latest_two_dates(writes), _keep_latest_two_dates
        )

    # Stored rows get a null write order, so any streamed row takes precedence.
    null_order_columns = [
        lit(None).cast(STAGED.schema[name].dataType).alias(name) for name in WRITE_ORDER
    ]
    stored = views.get_latest_two_rows(facts).select(
        *OBSERVATION_KEY, *null_order_columns, "value"
    )
    seed(staged.sparkSession, location, LATEST_ROWS, stored)
    return publish_micro_batches(
        filter_usable_rows(staged).select(stored.columns),
        location,
        LATEST_ROWS,
        process_batch,
        every,
    )


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """Read the change view as of the last micro-batch published by ``start_changes_stream``."""
    return views.compute_latest_change(
        _deduplicate_writes(open_snapshot(spark, location).read(LATEST_ROWS))
    )


def _aggregate_freshness(rows: DataFrame) -> DataFrame:
    return rows.groupBy("series_id").agg(
        *[F.max(name).alias(name) for name in ("fetched_at", "date_id")]
    )


def start_freshness_stream(
    staged: DataFrame, facts: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each series' last fetch time and latest date as staged rows arrive."""

    def process_batch(draft: Transaction, rows: DataFrame) -> None:
        append_summary(
            draft, SERIES_FRESHNESS, _aggregate_freshness(rows), _aggregate_freshness
        )

    seed(staged.sparkSession, location, SERIES_FRESHNESS, _aggregate_freshness(facts))
    fetch_times = filter_usable_rows(staged).select(
        *OBSERVATION_KEY, col("received_at").alias("fetched_at")
    )
    return publish_micro_batches(
        fetch_times, location, SERIES_FRESHNESS, process_batch, every
    )


def read_freshness(
    spark: SparkSession, location: str, as_of: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Read the freshness view last published by ``start_freshness_stream`` and add a ``status`` column."""
    freshness = views.compute_freshness(
        open_snapshot(spark, location).read(SERIES_FRESHNESS)
    )
    return freshness.withColumn(
        "status", freshness_status(col("latest_observation_date"), as_of, max_age_days)
    )

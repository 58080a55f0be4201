"""A change feed for downstream consumers, built from a source that repeatedly resends its full history."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from obsmart.operators.staging import round_values, filter_usable_rows
from obsmart.schemas import FACTS, OBSERVATION_KEY
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.streaming.increments import publish_micro_batches, seed
from obsmart.warehouse import PARTITION_COLUMNS, PartitionLayout

FEED = "new_values"
_FEED_KEY = [*OBSERVATION_KEY, "value"]
_FEED_SCHEMA = "series_id string, date_id date, value decimal(18,6), kind string, stored_value decimal(18,6), version int"


def _filter_new_or_revised(values_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    stored_df = facts_df.select(
        *OBSERVATION_KEY,
        lit("revised").alias("kind"),
        col("value").alias("stored_value"),
    )
    joined_df = values_df.join(stored_df, OBSERVATION_KEY, "left").fillna(
        {"kind": "new"}
    )
    return joined_df.filter("value IS DISTINCT FROM stored_value")


def start_new_values_stream(
    staged_df: DataFrame, warehouse: Snapshot, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each value not in the fact table to the feed once, as ``new`` or ``revised``.

    Values are deduplicated against the feed itself. ``dropDuplicates`` would keep the entire refetched history in
    the state store indefinitely, and shuffle all duplicates of a key to one task without partial aggregation. The
    feed is partitioned like the fact table, and each micro-batch reads only the affected partitions of both.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.marks.setdefault("layout", asdict(PartitionLayout.of(warehouse)))
        with Scratch(txn.spark) as scratch:
            values_df = scratch.table(round_values(batch_df).distinct())
            series_ids_df = scratch.table(values_df.select("series_id").distinct())
            affected_partitions = {
                layout: layout.partitions(values_df)
                for layout in {PartitionLayout.of(warehouse), PartitionLayout.of(txn)}
            }
            facts_df, feed_df = (
                source.read(name, affected_partitions[PartitionLayout.of(source)]).join(
                    series_ids_df, "series_id", "left_semi"
                )
                for source, name in ((warehouse, FACTS.name), (txn, FEED))
            )
            changes_df = PartitionLayout.of(txn).placed(
                _filter_new_or_revised(
                    values_df.join(feed_df, _FEED_KEY, "left_anti"), facts_df
                )
            )
            txn.log(
                FEED,
                changes_df.hint("rebalance", *PARTITION_COLUMNS),
                PARTITION_COLUMNS,
            )

    seed(staged_df.sparkSession, location, FEED, _FEED_SCHEMA)
    return publish_micro_batches(
        filter_usable_rows(staged_df).select(_FEED_KEY),
        location,
        FEED,
        stage_batch,
        every,
    )


def read_new_values(
    spark: SparkSession, location: str, after_version: int = 0
) -> DataFrame:
    """Read the change feed. To read incrementally, pass the highest ``version`` already consumed."""
    return (
        open_snapshot(spark, location).read(FEED).filter(col("version") > after_version)
    )

"""Exactly-once commits for streaming micro-batches."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from obsmart.jobs.reporting import commit_with_views
from obsmart.sources import files
from obsmart.sources.snapshots import ConcurrentWriteError, Transaction, open_snapshot

logger = logging.getLogger(__name__)

MAX_SUMMARIES = 16


def seed(
    spark: SparkSession, location: str, name: str, content: DataFrame | str
) -> None:
    """Create a stream's output table if it does not exist, either from initial rows or empty from a DDL schema."""
    txn = open_snapshot(spark, location).draft()
    if name in txn.tables:
        return
    if isinstance(content, str):
        txn.attach(name, StructType.fromDDL(content))
    else:
        txn.replace(name, content)
    txn.commit()


def append_summary(
    txn: Transaction,
    name: str,
    summary_df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a micro-batch summary to a table, compacting periodically to limit the number of files readers open."""
    txn.append(name, summary_df)
    if len(txn.folders(name)) > MAX_SUMMARIES:
        txn.replace(name, compact(txn.read(name)))


def publish_micro_batches(
    stream: DataFrame,
    location: str,
    name: str,
    stage_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a transaction using ``stage_batch``, then commits it.

    Spark checkpoints a batch only after the commit, so it may replay one after a crash. To keep writes idempotent,
    the batch ID is committed with the data and batches that are already committed are skipped.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{location}/progress/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so track them by query ID rather than by name alone.
        query_id = json.loads(files.read_text(spark, f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        progress_key = f"{name}/{query_id}"
        while (txn := open_snapshot(spark, location).draft()).marks.get(
            progress_key, -1
        ) < batch_id:
            stage_batch(txn, batch_df)
            txn.marks[progress_key] = batch_id
            try:
                commit_with_views(txn)
                return
            except ConcurrentWriteError:
                logger.warning(
                    "another job wrote to %s first; staging increment %d again",
                    location,
                    batch_id,
                )
        # Stateful operators commit their state only if their output is fully consumed.
        batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()

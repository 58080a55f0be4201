"""Streaming monitors for the source: blocked attempts per hour and requests that missed their deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from obsmart.operators.endpoints import count_hourly_attempts
from obsmart.operators.merge import keep_last_per_key
from obsmart.operators.payloads import blocked_by
from obsmart.session import changed_settings
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, open_snapshot
from obsmart.streaming.increments import append_summary, publish_micro_batches, seed

HOURLY_ATTEMPTS = "hourly_attempts"
REQUEST_STATS = "request_tallies"
EARLY_RESPONSES = "early_answers"
# Six attempts of sixty seconds each.
DEADLINE = timedelta(minutes=6)
# Each state store writes files every micro-batch, and hourly counts are too small to need one per shuffle partition.
STATE_PARTITIONS = 4
# Request ids are sequential, so a micro-batch touches few id ranges. Scattered ids share a bounded set of partitions.
STRETCH_IDS, STRETCHES = 2**18, 4096

_HOURLY_SCHEMA = (
    "endpoint_rank int, hour_start timestamp, attempts bigint, blocked bigint"
)
_REQUEST_STATS_SCHEMA = "request_id bigint, requested_at timestamp, attempts bigint, answered_at timestamp, stretch int"
_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp, blocked boolean, stretch int"
)


def _get_latest_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per endpoint and hour. Counts only increase, so the highest is the latest."""
    return keep_last_per_key(hours, ["endpoint_rank", "hour_start"], ["attempts"])


def start_failure_monitor(
    payloads: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts total and blocked attempts, keeping one state row per endpoint and hour."""

    def process_batch(draft: Transaction, updated_counts: DataFrame) -> None:
        append_summary(draft, HOURLY_ATTEMPTS, updated_counts, _get_latest_counts)

    seed(payloads.sparkSession, location, HOURLY_ATTEMPTS, _HOURLY_SCHEMA)
    with changed_settings(
        payloads.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return publish_micro_batches(
            count_hourly_attempts(payloads),
            location,
            HOURLY_ATTEMPTS,
            process_batch,
            every,
            "update",
        )


def read_failures(spark: SparkSession, location: str) -> DataFrame:
    """Read the counts published by ``start_failure_monitor``, flagging fully blocked hours as ``all_blocked``."""
    hourly_counts = _get_latest_counts(
        open_snapshot(spark, location).read(HOURLY_ATTEMPTS)
    )
    return hourly_counts.withColumn("all_blocked", col("blocked") == col("attempts"))


def _merge_request_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("request_id").agg(
        F.min("requested_at").alias("requested_at"),
        zeroifnull(F.sum("attempts")).alias("attempts"),
        F.min("answered_at").alias("answered_at"),
    )


def _request_partition() -> Column:
    return (
        pmod(floor(col("request_id") / STRETCH_IDS), STRETCHES)
        .cast("int")
        .alias("stretch")
    )


def _match_responses(
    draft: Transaction, scratch: Scratch, batch_df: DataFrame, deadline: timedelta
) -> None:
    events = scratch.table(batch_df)
    affected_partitions = events.select(_request_partition()).distinct().collect()
    early_responses, stored_stats = (
        draft.read(name, affected_partitions).drop("stretch")
        for name in (EARLY_RESPONSES, REQUEST_STATS)
    )
    responses = early_responses.union(
        events.filter(isnotnull("received_at")).select(early_responses.columns)
    )
    new_requests = events.filter(isnotnull("requested_at")).select(
        "request_id", "requested_at"
    )
    all_requests = new_requests.union(
        stored_stats.select(new_requests.columns).dropna()
    )
    requests = scratch.table(
        all_requests.join(
            responses.select("request_id").distinct(), "request_id", "left_semi"
        )
    )
    received_at = col("received_at")
    requested_at = col("requested_at")
    on_time_attempts = (
        responses.join(requests, "request_id")
        .filter(received_at.between(requested_at, requested_at + deadline))
        .select(
            "request_id",
            lit(1).alias("attempts"),
            when(~col("blocked"), received_at).alias("answered_at"),
        )
    )
    stats = _merge_request_stats(
        stored_stats.unionByName(
            new_requests.unionByName(on_time_attempts, allowMissingColumns=True)
        )
    )
    for name, df in (
        (REQUEST_STATS, stats),
        (EARLY_RESPONSES, responses.join(requests, "request_id", "left_anti")),
    ):
        draft.replace_partitions(
            name,
            df.select("*", _request_partition()).hint("rebalance", "stretch"),
            ["stretch"],
            affected_partitions,
        )


def start_deadline_monitor(
    requests: DataFrame,
    payloads: DataFrame,
    location: str,
    every: str | None = None,
    deadline: timedelta = DEADLINE,
) -> StreamingQuery:
    """Start a stream that matches requests to responses, regardless of arrival order.

    Each response is aggregated into its request's stats and then discarded; only responses whose request has not
    arrived yet are buffered. A stream-stream join without a watermark would retain every response indefinitely
    and could not report requests with no response.
    """

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        with Scratch(draft.spark) as scratch:
            _match_responses(draft, scratch, batch_df, deadline)

    seed(requests.sparkSession, location, REQUEST_STATS, _REQUEST_STATS_SCHEMA)
    seed(requests.sparkSession, location, EARLY_RESPONSES, _RESPONSE_SCHEMA)
    responses = payloads.select(
        "request_id", "received_at", blocked_by().isNotNull().alias("blocked")
    )
    events = requests.select("request_id", "requested_at").unionByName(
        responses, allowMissingColumns=True
    )
    return publish_micro_batches(events, location, REQUEST_STATS, process_batch, every)


def read_deadlines(spark: SparkSession, location: str) -> DataFrame:
    """Return each request's on-time attempt count, first non-blocked response time and ``missed`` flag."""
    stats = _merge_request_stats(open_snapshot(spark, location).read(REQUEST_STATS))
    return stats.select(
        "request_id", "attempts", "answered_at", isnull("answered_at").alias("missed")
    )

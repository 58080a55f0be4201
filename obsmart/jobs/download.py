"""Send requests and write the responses to a fetch log, with retries and fallback endpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, zeroifnull

from obsmart.operators.payloads import ACCEPTED, build_attempt_log
from obsmart.operators.requests import group_into_requests, find_outstanding_ranges
from obsmart.schemas import PAYLOADS, REQUESTS, Table
from obsmart.sources import files
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import read_folders
from obsmart.sources.tables import standalone_table_path
from obsmart.sources.web import Transport, ask, web_transport


@dataclass(frozen=True)
class Publisher:
    """A publisher's URL templates in priority order, and its retry settings. Retries use linear backoff."""

    endpoints: Sequence[str]
    attempts: int = 3
    pause_seconds: float = 0.6
    connections: int = 4
    transport: Transport = field(default_factory=web_transport)

    def __post_init__(self) -> None:
        # A payload id is the request id followed by one digit for the endpoint and one for the attempt.
        if not (1 <= len(self.endpoints) <= 9 and 1 <= self.attempts <= 9):
            raise ValueError(
                "a publisher has 1 to 9 endpoints, and 1 to 9 attempts at each"
            )


def _read_input_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a table from the input folder, returning an empty DataFrame if it does not exist yet."""
    return read_folders(
        spark,
        files.glob_paths(spark, standalone_table_path(input_dir, table)),
        table.schema,
    )


def next_request_id(spark: SparkSession, input_dir: str) -> int:
    """Return the highest request id in ``input_dir`` plus one, or 1 if there are no requests."""
    return (
        _read_input_table(spark, input_dir, REQUESTS)
        .agg(zeroifnull(F.max("request_id")))
        .first()[0]
        + 1
    )


def record_requests(requests: DataFrame, input_dir: str) -> None:
    """Append planned requests to the requests table in ``input_dir``."""
    with_metadata = requests.withColumns(
        {"requested_at": current_timestamp(), "started_by": lit("schedule")}
    )
    REQUESTS.conform(with_metadata).write.mode("append").parquet(
        standalone_table_path(input_dir, REQUESTS)
    )


def record_outstanding(spark: SparkSession, log_dir: str, input_dir: str) -> DataFrame:
    """Record requests in ``input_dir`` for date ranges still outstanding in ``log_dir``, and return the ranges."""
    logs = [_read_input_table(spark, log_dir, table) for table in (REQUESTS, PAYLOADS)]
    ranges = find_outstanding_ranges(*logs, next_request_id(spark, input_dir))
    record_requests(group_into_requests(ranges), input_dir)
    return ranges


def download(requests: DataFrame, publisher: Publisher, input_dir: str) -> int:
    """Append responses to the fetch log in ``input_dir`` and return the number of requests with no accepted response.

    Each round attempts all pending requests, and those without an accepted response are retried in the next round.
    Attempts already in the log are skipped, so an interrupted download can be resumed by rerunning it.
    """
    spark = requests.sparkSession
    is_accepted = col("outcome") == ACCEPTED
    with Scratch(spark) as scratch:
        all_requests = scratch.table(REQUESTS.conform(requests))
        prior_attempts = scratch.table(
            build_attempt_log(
                _read_input_table(spark, input_dir, PAYLOADS).join(
                    all_requests, "request_id", "left_semi"
                )
            )
        )
        pending = scratch.table(
            all_requests.join(
                prior_attempts.filter(is_accepted), "request_id", "left_anti"
            )
        )
        for (rank, endpoint), attempt in product(
            enumerate(publisher.endpoints, 1), range(1, publisher.attempts + 1)
        ):
            already_attempted = prior_attempts.filter(
                (col("endpoint_rank") == rank) & (col("attempt") == attempt)
            )
            to_fetch = pending.join(already_attempted, "request_id", "left_anti")
            if to_fetch.isEmpty():
                continue
            responses = ask(
                to_fetch,
                endpoint,
                publisher.transport,
                publisher.pause_seconds * attempt,
                publisher.connections,
            )
            attempt_columns = {
                "payload_id": col("request_id") * 100 + rank * 10 + attempt,
                "endpoint_rank": lit(rank),
                "attempt": lit(attempt),
            }
            payloads = scratch.table(
                PAYLOADS.conform(responses.withColumns(attempt_columns))
            )
            payloads.write.mode("append").parquet(
                standalone_table_path(input_dir, PAYLOADS)
            )
            pending = scratch.table(
                pending.join(
                    build_attempt_log(payloads).filter(is_accepted),
                    "request_id",
                    "left_anti",
                )
            )
        return pending.count()

"""Resolve each request's retries and endpoint fallbacks to a single response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from obsmart.operators.merge import keep_first_per_key
from obsmart.operators.payloads import ACCEPTED, build_attempt_log
from obsmart.operators.skew import salted_join
from obsmart.sources.scratch import materialize

# The order in which a request's attempts were made, regardless of when their responses arrived.
ATTEMPT_ORDER = ("endpoint_rank", "attempt", "payload_id")
ATTEMPTS_PER_TASK = 1_000_000


def _is_accepted() -> Column:
    return col("outcome") == ACCEPTED


def summarize_requests(attempt_log: DataFrame) -> DataFrame:
    """Return each request's ``attempts`` count, ``winner`` (first accepted attempt, if any) and ``last_outcome``."""
    attempt_key = struct(*ATTEMPT_ORDER)
    return attempt_log.groupBy("request_id").agg(
        count("*").alias("attempts"),
        F.min(when(_is_accepted(), attempt_key)).alias("winner"),
        max_by("outcome", attempt_key).alias("last_outcome"),
    )


def failed_requests(attempt_log: DataFrame) -> DataFrame:
    """Return the requests whose attempts all failed, with the last error."""
    failed = summarize_requests(attempt_log).filter(col("winner").isNull())
    return failed.select(
        "request_id", "attempts", col("last_outcome").alias("last_error")
    )


def get_first_accepted_attempts(attempt_log: DataFrame) -> DataFrame:
    """Return the first accepted attempt for each request."""
    accepted = attempt_log.filter(_is_accepted()).select("request_id", *ATTEMPT_ORDER)
    return keep_first_per_key(accepted, ["request_id"], ATTEMPT_ORDER)


def drop_superseded_payloads(payloads: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Drop every accepted payload after the first for each request, so that only the first is parsed.

    The selection uses the attempt log, which has no bodies. Superseded responses are rare and their IDs are
    materialized first, so Spark knows their size. If they can be broadcast, no bodies are shuffled; otherwise
    the join key is a unique ID, which avoids skew.
    """
    superseded = attempt_log.filter(_is_accepted()).join(
        get_first_accepted_attempts(attempt_log), "payload_id", "left_anti"
    )
    return payloads.join(
        materialize(superseded.select("payload_id")), "payload_id", "left_anti"
    )


def resolve_requests(
    payloads: DataFrame, attempts_per_task: int = ATTEMPTS_PER_TASK
) -> DataFrame:
    """Return each request's first accepted attempt, prior failure count and last error, and ignored attempt count."""
    attempt_log = materialize(
        build_attempt_log(payloads).select("request_id", *ATTEMPT_ORDER, "outcome")
    )
    winners = summarize_requests(attempt_log).select("request_id", "winner")
    attempt_key = struct(*ATTEMPT_ORDER)
    winner = col("winner")
    is_failed = winner.isNull() | (attempt_key < winner)
    return (
        salted_join(attempt_log, winners, "request_id", "payload_id", attempts_per_task)
        .groupBy(
            "request_id", "winner.payload_id", "winner.endpoint_rank", "winner.attempt"
        )
        .agg(
            count_if(is_failed).alias("failed_attempts"),
            max_by("outcome", when(is_failed, attempt_key)).alias("last_error"),
            count_if(attempt_key > winner).alias("ignored"),
        )
    )


def compute_retry_stats(payloads: DataFrame) -> DataFrame:
    """Count attempts, accepted attempts and resolved requests per endpoint and attempt number."""
    attempt_log = materialize(
        build_attempt_log(payloads).select("request_id", *ATTEMPT_ORDER, "outcome")
    )
    group_cols = ["endpoint_rank", "attempt"]
    attempt_counts = attempt_log.groupBy(group_cols).agg(
        count("*").alias("attempts"), count_if(_is_accepted()).alias("accepted")
    )
    resolved_counts = (
        get_first_accepted_attempts(attempt_log)
        .groupBy(group_cols)
        .agg(count("*").alias("requests_won"))
    )
    return attempt_counts.join(resolved_counts, group_cols, "left").fillna(
        {"requests_won": 0}
    )

"""Plan requests and compare them with the responses received and the stored facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    date_add,
    date_format,
    date_sub,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    make_date,
    sort_array,
    split,
    transform,
    trim,
    when,
    year,
    zeroifnull,
)

from obsmart.functions.dates import REQUEST_FORMAT, parse_date, utc_day
from obsmart.functions.text import strip_to_null
from obsmart.operators.attempts import summarize_requests, get_first_accepted_attempts
from obsmart.operators.parsing import (
    extract_observations,
    extract_storable_observations,
)
from obsmart.operators.payloads import ACCEPTED, build_attempt_log
from obsmart.operators.skew import join_aggregated, with_global_position, salted_join
from obsmart.sources.scratch import materialize

# Default start date for requests that omit one. A request that ends 'now' has no upper bound.
HISTORY_START = date(1990, 1, 1)
OPEN_END = "now"
REQUESTS_PER_TASK = 2_000
CODES_PER_REQUEST = 50


def _explode_requested_codes() -> Column:
    codes = transform(split("series_codes", ","), strip_to_null)
    return explode(array_distinct(array_compact(codes))).alias("series_id")


def _with_request_ids(
    ranges: DataFrame, group_cols: Sequence[str], first_id: int, codes_per_request: int
) -> DataFrame:
    """Batch each group's codes into requests, ordered by ``first_day``. IDs increase, with gaps between groups."""
    indexed = with_global_position(ranges, [*group_cols, "first_day", "series_id"])
    group_start = col("start")
    group_starts = indexed.groupBy(*group_cols).agg(F.min("position").alias("start"))
    request_id = (
        first_id
        + group_start
        + floor((col("position") - group_start) / codes_per_request)
    )
    return join_aggregated(indexed, group_starts, group_cols).select(
        request_id.alias("request_id"), *ranges.columns
    )


def group_into_requests(planned_ranges: DataFrame) -> DataFrame:
    """Aggregate to one row per ``request_id``, with comma-separated codes and a date range that covers them all."""
    return planned_ranges.groupBy("request_id").agg(
        array_join(sort_array(collect_list("series_id")), ",").alias("series_codes"),
        date_format(F.min("first_day"), REQUEST_FORMAT).alias("date_from"),
        coalesce(date_format(F.max("last_day"), REQUEST_FORMAT), lit(OPEN_END)).alias(
            "date_to"
        ),
    )


def get_lookback_starts(facts: DataFrame, years: int, as_of: date) -> DataFrame:
    """Return each series' ``first_day``: January 1, ``years`` years before its latest stored date up to ``as_of``."""
    first_day = make_date(
        greatest(year(F.max("date_id")) - years, lit(1)), lit(1), lit(1)
    )
    return (
        facts.filter(col("date_id") <= as_of)
        .groupBy("series_id")
        .agg(first_day.alias("first_day"))
    )


def plan_requests(
    watchlist: DataFrame,
    dim_series: DataFrame,
    date_from: date = HISTORY_START,
    date_to: date | None = None,
    starts: DataFrame | None = None,
    first_id: int = 1,
    codes_per_request: int = CODES_PER_REQUEST,
) -> DataFrame:
    """Plan requests for the watched series over a date range, which defaults to their full history.

    Codes are trimmed and deduplicated. Codes missing from the catalogue are batched separately, because one unknown
    code causes the entire response to be rejected. ``starts``, from ``get_lookback_starts``, sets per-series start
    dates; series with similar date ranges are then batched together.
    """
    if date_to is not None and date_to < date_from:
        raise ValueError(f"the range from {date_from} to {date_to} is reversed")
    codes = (
        watchlist.select(col("series_id").alias("series_codes"))
        .select(_explode_requested_codes())
        .distinct()
    )
    to_request = codes.join(
        dim_series.select("series_id", lit(False).alias("is_unknown")),
        "series_id",
        "left",
    )
    date_bounds = {"first_day": lit(date_from), "last_day": lit(date_to).cast("date")}
    if starts is not None:
        to_request = to_request.join(starts, "series_id", "left")
        date_bounds["first_day"] = least(
            greatest("first_day", date_bounds["first_day"]), date_bounds["last_day"]
        )
    to_request = materialize(
        to_request.fillna({"is_unknown": True}).withColumns(date_bounds)
    )
    return group_into_requests(
        _with_request_ids(to_request, ["is_unknown"], first_id, codes_per_request)
    )


def get_requested_ranges(
    requests: DataFrame, open_end: Column | date = date.max
) -> DataFrame:
    """Return the date range for each request and distinct code. Unparseable and reversed ranges are dropped."""
    start = trim("date_from")
    end = trim("date_to")
    first_day = when(start.isNull(), HISTORY_START).otherwise(
        parse_date(start, REQUEST_FORMAT)
    )
    last_day = when(end.isNull() | (end == OPEN_END), open_end).otherwise(
        parse_date(end, REQUEST_FORMAT)
    )
    ranges = requests.withColumns({"first_day": first_day, "last_day": last_day})
    return (
        ranges.filter("first_day <= last_day")
        .select("*", _explode_requested_codes())
        .drop("series_codes", "date_from", "date_to")
    )


def find_outstanding_ranges(
    requests: DataFrame,
    payloads: DataFrame,
    first_id: int = 1,
    codes_per_request: int = CODES_PER_REQUEST,
) -> DataFrame:
    """Find each code's requested date ranges with no accepted response, and assign each a planned ``request_id``.

    An open-ended range ends on its request date. Ranges are reduced to their boundary dates before the shuffle,
    so the window for one series is bounded by the number of calendar days, however often it was requested.
    """
    accepted = build_attempt_log(payloads).filter(col("outcome") == ACCEPTED)
    answered_ids = accepted.select("request_id", lit(1).alias("answered")).distinct()
    ranges = get_requested_ranges(
        requests.join(answered_ids, "request_id", "left"), utc_day(col("requested_at"))
    )
    boundaries = create_map(lit(1), col("first_day"), lit(-1), date_add("last_day", 1))
    date_window = Window.partitionBy("series_id").orderBy("first_day")
    outstanding_ranges = (
        ranges.select(
            "series_id", "answered", explode(boundaries).alias("step", "first_day")
        )
        .groupBy("series_id", "first_day")
        .agg(
            F.sum("step").alias("asked"),
            F.sum(col("step") * zeroifnull("answered")).alias("answered"),
        )
        .withColumn(
            "is_open",
            (F.sum("asked").over(date_window) > 0)
            & (F.sum("answered").over(date_window) == 0),
        )
        .withColumn("was_open", lag("is_open", default=False).over(date_window))
        .filter("is_open != was_open")
        .withColumn("last_day", date_sub(lead("first_day").over(date_window), 1))
        .filter("is_open")
        .select("series_id", "first_day", "last_day")
    )
    return _with_request_ids(
        materialize(outstanding_ranges),
        ["first_day", "last_day"],
        first_id,
        codes_per_request,
    )


def serve_requests(
    requests: DataFrame, facts: DataFrame, requests_per_task: int = REQUESTS_PER_TASK
) -> DataFrame:
    """Return the stored facts matching each request. A salted join spreads hot series across tasks."""
    joined = salted_join(
        get_requested_ranges(requests),
        facts,
        "series_id",
        "request_id",
        requests_per_task,
    )
    in_range = joined.filter("date_id BETWEEN first_day AND last_day")
    return in_range.select("request_id", "series_id", "date_id", "value")


def compute_request_coverage(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Classify each request and code as ``delivered``, ``missing`` or ``unasked`` (returned but not requested)."""
    requested = requests.select(
        "request_id", _explode_requested_codes(), lit(True).alias("asked")
    )
    first_accepted = get_first_accepted_attempts(build_attempt_log(payloads)).join(
        requests, "request_id", "left_semi"
    )
    # Aggregate payloads before joining to the first accepted attempts to avoid shuffling response bodies.
    delivered = (
        extract_observations(payloads)
        .groupBy("payload_id", "series_id")
        .agg(
            count("*").alias("observations"),
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
        )
        .join(first_accepted, "payload_id")
    )
    status = (
        when(col("observations").isNull(), "missing")
        .when(col("asked"), "delivered")
        .otherwise("unasked")
    )
    return requested.join(delivered, ["request_id", "series_id"], "full").select(
        "request_id",
        "series_id",
        status.alias("status"),
        zeroifnull("observations").alias("observations"),
        "first_date",
        "last_date",
    )


def build_run_report(
    requests: DataFrame, payloads: DataFrame, dim_series: DataFrame
) -> DataFrame:
    """Report each request's load status and upserted observation count for a refresh against this catalogue."""
    attempts = summarize_requests(build_attempt_log(payloads)).select(
        "request_id", "attempts", "winner.payload_id"
    )
    payload_stats = (
        extract_storable_observations(payloads)
        .groupBy("request_id", "payload_id", "series_id")
        .count()
        .join(
            dim_series.select("series_id", lit(True).alias("known")),
            "series_id",
            "left",
        )
        .groupBy("request_id", "payload_id")
        .agg(
            F.sum("count").alias("observations"),
            bool_or(isnull("known")).alias("has_unknown_code"),
        )
    )
    status = (
        when(isnull("attempts"), "not_landed")
        .when(isnull("payload_id"), "fetch_failed")
        .when(isnull("observations"), "empty")
        .when(col("has_unknown_code"), "rejected")
        .otherwise("loaded")
    )
    return (
        requests.join(attempts, "request_id", "left")
        .join(payload_stats, ["request_id", "payload_id"], "left")
        .select(
            "request_id",
            zeroifnull("attempts").alias("attempts"),
            "payload_id",
            status.alias("status"),
            when(status == "loaded", col("observations"))
            .otherwise(0)
            .alias("upserted"),
        )
    )

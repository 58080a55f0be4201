"""Reconstruct the revision history that upserts overwrite, and reconcile the source with the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    rint,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from obsmart.functions.bitmaps import count_distinct_in_word, bitmap_word_index
from obsmart.functions.dates import utc_day
from obsmart.operators.freshness import normalize_frequency
from obsmart.operators.merge import keep_last_per_key
from obsmart.operators.parsing import extract_storable_observations
from obsmart.operators.skew import (
    HOT_GROUP_ROWS,
    slice_hot_groups,
    hot_keys,
    with_lag_and_lead,
)
from obsmart.operators.staging import (
    WRITE_ORDER,
    filter_complete_rows,
    round_values,
    filter_usable_rows,
    with_trimmed_codes,
)
from obsmart.schemas import OBSERVATION_KEY, VALUE
from obsmart.session import meanwhile
from obsmart.sources.scratch import materialize

# The order in which payload lines are applied.
LINE_ORDER = ["received_at", "payload_id", "line_no"]


def filter_to_delivered_ranges(facts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Filter facts to the delivered series, between each one's first and last delivered date.

    The date ranges are materialized first, so Spark can broadcast them when small and avoid shuffling unrelated facts.
    Codes are trimmed only after aggregation, so each raw variant of a code gets its own range.
    """
    bounds = F.min("date_id").alias("first_date"), F.max("date_id").alias("last_date")
    bounds_by_code = with_trimmed_codes(delivered.groupBy("series_id").agg(*bounds))
    ranges = materialize(bounds_by_code.withColumnRenamed("series_id", "code"))
    return facts.join(
        ranges,
        expr("series_id = code AND date_id BETWEEN first_date AND last_date"),
        "left_semi",
    )


def _union_staged_and_stored(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Union staged and stored values. Stored rows have null ``WRITE_ORDER`` columns, so they sort first."""
    writes = round_values(filter_usable_rows(staged)).select(
        *OBSERVATION_KEY, "value", *WRITE_ORDER
    )
    return writes.unionByName(
        facts.select(*OBSERVATION_KEY, "value"), allowMissingColumns=True
    )


def build_vintages(
    staged: DataFrame, facts: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Build the value history of each staged key, as vintages numbered from 1 with their validity intervals.

    The stored value, if any, comes first and has a null ``valid_from``. A write starts a new vintage if its
    value differs from the previous one. Hot keys are processed in slices to mitigate skew.
    """
    # The facts have at most one row per key, so the staged rows are enough to detect hot keys.
    with meanwhile(
        staged.sparkSession,
        hot_keys,
        filter_usable_rows(staged),
        OBSERVATION_KEY,
        hot_rows,
    ) as hot_future:
        stored = filter_to_delivered_ranges(facts, filter_complete_rows(staged))
    writes = slice_hot_groups(
        _union_staged_and_stored(staged, stored),
        OBSERVATION_KEY,
        WRITE_ORDER,
        hot=hot_future.result(),
    )
    # Staged values are never null, so both columns are null only for a stored row with no subsequent write.
    is_staged_key = isnotnull("row_id") | isnotnull("following")
    is_change = (col("position") == 1) | ~col("value").eqNullSafe(col("previous"))
    changes = with_lag_and_lead(writes, OBSERVATION_KEY, WRITE_ORDER, "value").filter(
        is_staged_key & is_change
    )
    return with_lag_and_lead(
        changes, OBSERVATION_KEY, WRITE_ORDER, "received_at"
    ).select(
        *OBSERVATION_KEY,
        col("position").cast("int").alias("vintage"),
        "value",
        col("received_at").alias("valid_from"),
        col("following").alias("valid_to"),
    )


def _with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], bin_col: str
) -> DataFrame:
    """Add each group's cumulative (``up_to``) and ``total`` counts of ``revised`` rows, ignoring null bins."""
    revised_sum = F.sum(when(isnotnull(bin_col), col("revised")))
    window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "up_to": revised_sum.over(window.orderBy(bin_col)),
            "total": revised_sum.over(window),
        }
    )


def _quantile(bin_col: str, percent: int) -> Column:
    """Aggregate ``_with_cumulative_counts`` output to the nearest-rank percentile of ``bin_col`` over revised rows."""
    return F.min(
        when(
            (col("revised") > 0) & (100 * col("up_to") >= percent * col("total")),
            col(bin_col),
        )
    )


def summarize_revisions(
    dim_series: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the staged observations ever ``revised`` from their first known value, by source and frequency.

    Each is classified by its final value as revised up, revised down or ``reverted``. Revision size is the largest
    absolute deviation from the first value, as a fraction of that value. The median is the lower median of sizes
    rounded to the nearest basis point.
    """
    write_struct = struct(*WRITE_ORDER, "value")
    group_cols = ["source", "frequency"]
    first_value = col("first.value")
    final_value = col("final.value")
    low = col("low")
    high = col("high")
    max_deviation = greatest(high - first_value, first_value - low)
    conditions = {
        "observations": lit(True),
        "revised": low < high,
        "revised_up": final_value > first_value,
        "revised_down": final_value < first_value,
        "reverted": (low < high) & (final_value == first_value),
    }
    histogram = (
        _union_staged_and_stored(
            staged,
            filter_to_delivered_ranges(
                facts.filter(isnotnull("value")), filter_complete_rows(staged)
            ),
        )
        .groupBy(OBSERVATION_KEY)
        .agg(F.min(write_struct), F.max(write_struct), F.min("value"), F.max("value"))
        .toDF(*OBSERVATION_KEY, "first", "final", "low", "high")
        .filter(isnotnull("final.row_id"))
        .withColumn(
            "size",
            try_divide(max_deviation.cast("double"), F.abs(first_value).cast("double")),
        )
        .join(normalize_frequency(dim_series), "series_id")
        .groupBy(*group_cols, (rint(col("size") * 10_000) / 10_000).alias("step"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
            F.max("size").alias("size"),
        )
    )
    size_aggs = _quantile("step", 50).alias("median_revision_pct"), F.max("size").alias(
        "max_revision_pct"
    )
    totals = [F.sum(name).alias(name) for name in conditions]
    return (
        _with_cumulative_counts(histogram, group_cols, "step")
        .groupBy(group_cols)
        .agg(*totals, *size_aggs)
    )


def compute_revision_depth(
    dim_series: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report per source how many stored rows were ``compared`` with staged rows and ``revised``, and at what depth.

    A row is revised if any staged value differs from it, even one that was later reverted. Its depth is the number of
    calendar years before its series' latest stored date. A lookback of ``window_years`` captures every revision;
    ``p50_years`` and ``p95_years`` capture at least 50% and 95% of them.
    """
    # Rounding is monotonic, so the min and max are enough to tell whether any staged value differs.
    value_bounds = [
        agg_func("value").cast(VALUE).alias(name)
        for agg_func, name in ((F.min, "low"), (F.max, "high"))
    ]
    usable_rows = filter_usable_rows(staged)
    stored = facts.join(
        materialize(usable_rows.select("series_id").distinct()),
        "series_id",
        "left_semi",
    )
    is_revised = expr("value IS DISTINCT FROM low OR value IS DISTINCT FROM high")
    histogram = (
        stored.join(
            usable_rows.groupBy(OBSERVATION_KEY).agg(*value_bounds), OBSERVATION_KEY
        )
        .groupBy("series_id", year("date_id").alias("year"))
        .agg(count("*").alias("compared"), count_if(is_revised).alias("revised"))
        .join(
            stored.groupBy("series_id").agg(year(F.max("date_id")).alias("last_year")),
            "series_id",
        )
        .join(dim_series, "series_id", "right")
        .groupBy("source", (col("last_year") - col("year")).alias("reach"))
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("compared", "revised")]
    percentiles = {"p50_years": 50, "p95_years": 95, "window_years": 100}
    depth_aggs = [
        _quantile("reach", percent).alias(name) for name, percent in percentiles.items()
    ]
    return (
        _with_cumulative_counts(histogram.agg(*totals), ["source"], "reach")
        .groupBy("source")
        .agg(*totals, *depth_aggs)
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return observations ``inserted`` or ``revised`` between two fact snapshots. Assumes keys are never deleted."""
    old_values = before.select(
        *OBSERVATION_KEY,
        lit("revised").alias("change"),
        col("value").alias("old_value"),
    )
    return (
        after.join(old_values, OBSERVATION_KEY, "left")
        .filter("change IS NULL OR value IS DISTINCT FROM old_value")
        .fillna({"change": "inserted"})
        .select(*old_values.columns, col("value").alias("new_value"))
    )


def get_latest_as_of(
    staged: DataFrame, facts: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each series' observation count and latest value as of 00:00 UTC on each cutoff date.

    All cutoffs are computed as columns of the same two aggregations, so rows are not replicated or rescanned per cutoff.
    """
    received_on = col("received_on")
    epoch_day = unix_date("date_id")
    write_struct = struct("date_id", *WRITE_ORDER, "value")
    bitmap_word_aggs, series_aggs = [], []
    for index, cutoff in enumerate(cutoffs):
        is_known = received_on.isNull() | (received_on < cutoff)
        bitmap_word_aggs.append(
            count_distinct_in_word(when(is_known, epoch_day)).alias(f"dates_{index}")
        )
        bitmap_word_aggs.append(
            F.max(when(is_known, write_struct)).alias(f"latest_{index}")
        )
        latest = F.max(f"latest_{index}")
        series_aggs.append(
            struct(
                lit(cutoff).alias("cutoff"),
                col("series_id"),
                F.sum(f"dates_{index}").alias("observations"),
                latest["date_id"].alias("latest_date"),
                latest["value"].alias("latest_value"),
            )
        )
    return (
        _union_staged_and_stored(staged, facts)
        .withColumn("received_on", utc_day(col("received_at")))
        .groupBy("series_id", bitmap_word_index(epoch_day))
        .agg(*bitmap_word_aggs)
        .groupBy("series_id")
        .agg(array(*series_aggs).alias("states"))
        .select(inline("states"))
        .filter("observations > 0")
    )


def get_last_delivered_values(payloads: DataFrame) -> DataFrame:
    """Return the most recently delivered value for each series and date."""
    observations = extract_storable_observations(payloads).select(
        *OBSERVATION_KEY, *LINE_ORDER, "value"
    )
    return round_values(
        keep_last_per_key(observations, OBSERVATION_KEY, LINE_ORDER)
    ).drop(*LINE_ORDER)


def reconcile(payloads: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare the most recently delivered value for each date with the stored value, and summarize per series."""
    delivered = materialize(get_last_delivered_values(payloads))
    stored = filter_to_delivered_ranges(facts, delivered)
    combined = delivered.select(
        *OBSERVATION_KEY, col("value").alias("sent")
    ).unionByName(
        stored.select(
            *OBSERVATION_KEY, col("value").alias("kept"), lit(True).alias("is_stored")
        ),
        allowMissingColumns=True,
    )
    delivered_value = col("sent")
    stored_value = col("kept")
    is_stored = col("is_stored")
    # Keys are already unique on both sides, so a single shuffle by series serves both aggregations.
    return (
        combined.repartition("series_id")
        .groupBy(OBSERVATION_KEY)
        .agg(
            F.max(delivered_value).alias("sent"),
            F.max(stored_value).alias("kept"),
            F.max(is_stored).alias("is_stored"),
        )
        .groupBy("series_id")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            count_if(delivered_value == stored_value).alias("matching"),
            count_if(
                delivered_value.isNotNull()
                & is_stored
                & ~delivered_value.eqNullSafe(stored_value)
            ).alias("differing"),
            count_if(is_stored.isNull()).alias("not_stored"),
            count_if(delivered_value.isNull()).alias("not_delivered"),
            F.max(F.abs(delivered_value - stored_value)).alias("max_abs_diff"),
        )
    )

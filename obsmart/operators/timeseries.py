"""Time series transforms for charts and exports: changes, calendar rollups, rolling windows and spreads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    make_date,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
    zeroifnull,
)

from obsmart.functions.dates import month_number, month_start
from obsmart.functions.numbers import change_columns
from obsmart.operators.freshness import MAX_AGE_DAYS
from obsmart.operators.skew import compute_num_partitions
from obsmart.schemas import OBSERVATION_KEY
from obsmart.sources.scratch import materialize

CALENDAR_GRAINS = ("month", "quarter", "year")


def select_non_null_values(facts: DataFrame) -> DataFrame:
    """Select the series code, date and value of observations with a non-null value."""
    return facts.filter(isnotnull("value")).select(*OBSERVATION_KEY, "value")


def _get_monthly_values(facts: DataFrame) -> DataFrame:
    """Return the last non-null value and its ``observed_on`` date per series and ``month_number``."""
    return (
        select_non_null_values(facts)
        .groupBy("series_id", month_number(col("date_id")).alias("month"))
        .agg(
            F.max("date_id").alias("observed_on"),
            max_by("value", "date_id").alias("value"),
        )
    )


def last_values_by_month(months: range) -> Column:
    """Build an aggregate that returns an array of each month's last value, with null for missing months.

    Expects non-null values and a ``month`` column. The aggregation buffer is fixed-width, so each group is
    reduced to one row before the shuffle without a sort.
    """
    return array(
        *[
            expr(f"max_by(value, date_id) FILTER (WHERE month = {month})")
            for month in months
        ]
    )


def _collect_months_by_year(facts: DataFrame) -> DataFrame:
    """Collect each month's last non-null value into a 12-element ``months`` array per series and ``year``."""
    return (
        select_non_null_values(facts)
        .withColumn("month", F.month("date_id"))
        .groupBy("series_id", year("date_id").alias("year"))
        .agg(last_values_by_month(range(1, 13)).alias("months"))
    )


def change_history(facts: DataFrame) -> DataFrame:
    """Rank each series' observations, latest first, and compute the change from the previous observation."""
    series_window = Window.partitionBy("series_id").orderBy(desc("date_id"))
    return facts.select(
        *OBSERVATION_KEY,
        "value",
        row_number().over(series_window).alias("rn"),
        lead("date_id").over(series_window).alias("prev_date"),
        lead("value").over(series_window).alias("prev_value"),
    ).withColumns(change_columns("value", "prev_value"))


def find_constant_value_runs(
    dim_series: DataFrame, facts: DataFrame, unit: str = "percent"
) -> DataFrame:
    """Find runs of consecutive equal values for series in ``unit``; ``step`` is the change from the previous run."""
    series_window = Window.partitionBy("series_id").orderBy("date_id")
    return (
        select_non_null_values(facts)
        .join(dim_series.filter(col("unit") == unit), "series_id", "left_semi")
        .withColumn("step", col("value") - lag("value").over(series_window))
        .withColumn("spell", count_if(col("step") != 0).over(series_window))
        .groupBy("series_id", "spell")
        .agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            count("*").alias("observations"),
            F.min("value").alias("value"),
            min_by("step", "date_id").alias("step"),
        )
        .drop("spell")
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Compute each series' count, mean, min, max and last value by month, quarter, year and full history."""
    period_starts = {grain: trunc("date_id", grain) for grain in CALENDAR_GRAINS}
    period_starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # Most series are monthly or coarser and produce more periods than rows, so pre-aggregating would enlarge the
    # shuffle. A series has at most one row per day, which limits skew. A task holds all periods of its series
    # in memory at once, so the partition count scales with the number of facts.
    return (
        select_non_null_values(facts)
        .repartition(
            compute_num_partitions(facts.sparkSession, facts.count()), "series_id"
        )
        .select("*", inline(array(*periods)))
        .groupBy("series_id", "grain", "period_start")
        .agg(
            count("*").alias("observations"),
            (F.sum("value").cast("double") / count("*")).alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "date_id").alias("last_value"),
        )
    )


def yearly_wide(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Pivot to one row per catalogued series and year, with each month's last value in ``m01`` to ``m12``."""
    month_cols = [
        col("months")[index].alias(f"m{index + 1:02d}") for index in range(12)
    ]
    return (
        _collect_months_by_year(facts)
        .join(dim_series, "series_id")
        .select("series_id", "year", "series_name", "unit", *month_cols)
    )


def month_end_snapshots(
    facts: DataFrame, end_date: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Resample each series to month ends through the month of ``end_date``, forward-filling the last known value."""
    next_month = lead("month").over(Window.partitionBy("series_id").orderBy("month"))
    month_end = last_day(month_start(col("month")))
    return (
        _get_monthly_values(facts.filter(col("date_id") <= end_date))
        .withColumn(
            "holds_until", coalesce(next_month - 1, month_number(lit(end_date)))
        )
        .withColumn("month", explode(sequence("month", "holds_until")))
        .select("series_id", month_end.alias("month_end"), "observed_on", "value")
        .withColumn("is_stale", datediff("month_end", "observed_on") > max_age_days)
    )


def compute_year_on_year(facts: DataFrame) -> DataFrame:
    """Compare each month's last value with the same month a year earlier; the change is null if that is missing."""
    year_window = Window.partitionBy("series_id").orderBy("year")
    prev_year_values = when(
        lag("year").over(year_window) == col("year") - 1,
        lag("months").over(year_window),
    )
    return (
        _collect_months_by_year(facts)
        .withColumn("year_before", prev_year_values)
        .select("*", posexplode("months").alias("index", "value"))
        .filter(isnotnull("value"))
        .select(
            "series_id",
            make_date("year", col("index") + 1, lit(1)).alias("month_start"),
            "value",
            get("year_before", "index").alias("year_ago_value"),
        )
        .withColumns(change_columns("value", "year_ago_value"))
    )


def compute_rolling_stats(facts: DataFrame, window_days: int = 365) -> DataFrame:
    """Compute the count, mean, min and max over the ``window_days`` days ending at each observation.

    A sliding frame would re-aggregate the whole window for every row. Instead, dates are bucketed into blocks
    of the window's length. Each window is then a prefix of its own block plus a suffix of the previous one, both
    running aggregates. Each row is replicated to its own block and the next, so blocks are independent.
    """
    epoch_day = unix_date("date_id")
    replicated = facts.select(
        *OBSERVATION_KEY,
        "value",
        pmod(epoch_day, window_days).alias("offset"),
        explode(lit([0, 1])).alias("blocks_ahead"),
    ).withColumn("block", floor(epoch_day / window_days) + col("blocks_ahead"))
    is_current_block = col("blocks_ahead") == 0
    block_window = Window.partitionBy("series_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    window_segments = [
        (when(is_current_block, col("value")), block_window.orderBy("offset")),
        (
            when(~is_current_block, col("value")),
            block_window.orderBy(desc("offset"), "blocks_ahead"),
        ),
    ]
    counts, sums, mins, maxes = (
        [aggregate(value).over(window) for value, window in window_segments]
        for aggregate in (count, F.sum, F.min, F.max)
    )
    observation_count = counts[0] + counts[1]
    total = zeroifnull(sums[0]) + zeroifnull(sums[1])
    return (
        replicated.withColumns(
            {
                "observations": observation_count,
                "mean_value": try_divide(total.cast("double"), observation_count),
                "min_value": least(*mins),
                "max_value": greatest(*maxes),
            }
        )
        .filter(is_current_block)
        .select(
            *OBSERVATION_KEY, "observations", "mean_value", "min_value", "max_value"
        )
    )


def compute_spread_to_base(
    dim_series: DataFrame, facts: DataFrame, base_series: str, unit: str = "percent"
) -> DataFrame:
    """Compute the spread of each observation in ``unit`` over the latest base value on or before its date.

    The base series is forward-filled to one row per day up to its last observation, which turns the as-of join
    into an equi-join. That table is materialized so Spark can tell it is small enough to broadcast.
    """
    is_base = col("series_id") == base_series
    base = (
        select_non_null_values(facts)
        .filter(is_base)
        .select(
            col("date_id").alias("base_date"),
            col("value").alias("base_value"),
            lead("date_id")
            .over(Window.partitionBy("series_id").orderBy("date_id"))
            .alias("next_date"),
        )
    )
    first_day = unix_date("base_date")
    effective_days = sequence(
        first_day, coalesce(unix_date("next_date") - 1, first_day)
    )
    base_by_day = base.select(
        explode(effective_days).alias("day"), "base_date", "base_value"
    )
    last_base_date = base.agg(F.max("base_date")).scalar()
    return (
        select_non_null_values(facts)
        .filter(~is_base)
        .join(dim_series.filter(col("unit") == unit), "series_id", "left_semi")
        .withColumn("day", unix_date(least(col("date_id"), last_base_date)))
        .join(materialize(base_by_day), "day", "left")
        .select(*OBSERVATION_KEY, "value", "base_date", "base_value")
        .withColumn("spread", col("value") - col("base_value"))
    )


def _compute_monthly_changes(facts: DataFrame) -> DataFrame:
    """Compute the month-on-month change in each month's last value, where both calendar months have one."""
    month_window = Window.partitionBy("series_id").orderBy("month")
    is_consecutive = lag("month").over(month_window) == col("month") - 1
    change = when(is_consecutive, col("value") - lag("value").over(month_window)).alias(
        "change"
    )
    return (
        _get_monthly_values(facts.repartition("series_id"))
        .select("series_id", "month", change)
        .dropna()
    )


def estimate_pass_through(
    dim_series: DataFrame,
    facts: DataFrame,
    base_series: str,
    max_lag: int = 12,
    unit: str = "percent",
) -> DataFrame:
    """Fit the least-squares ``slope`` of monthly changes on lagged base changes, per lag and series in ``unit``.

    Each lag requires at least three ``pairs`` and non-constant base changes. A series with constant changes has
    slope 0 and null ``correlation``. The base changes for all lags are materialized as one row per month, so the
    facts are shuffled only once.
    """
    is_base = col("series_id") == base_series
    lagged = _compute_monthly_changes(facts.filter(is_base)).withColumn(
        "lag", explode(sequence(lit(0), lit(max_lag)))
    )
    changes_by_lag = collect_list(
        struct(col("lag").alias("lag_months"), col("change").alias("base"))
    ).alias("earlier")
    base_by_month = materialize(
        lagged.groupBy((col("month") + col("lag")).alias("month")).agg(changes_by_lag)
    )
    target_series = materialize(
        dim_series.filter((col("unit") == unit) & ~is_base).select("series_id")
    )

    def normalize_covariance(divisor: Column) -> Column:
        quotient = try_divide(covar_pop("change", "base"), divisor)
        return when(
            F.min("change") < F.max("change"),
            when(F.abs(quotient) < 1e-9, 0.0).otherwise(quotient),
        )

    return (
        _compute_monthly_changes(
            select_non_null_values(facts).join(target_series, "series_id", "left_semi")
        )
        .join(base_by_month, "month")
        .select("series_id", "change", inline("earlier"))
        .groupBy("series_id", "lag_months")
        .agg(
            count("*").alias("pairs"),
            zeroifnull(normalize_covariance(var_pop("base"))).alias("slope"),
            normalize_covariance(stddev_pop("base") * stddev_pop("change")).alias(
                "correlation"
            ),
            (F.min("base") < F.max("base")).alias("base_varies"),
        )
        .filter("pairs >= 3 AND base_varies")
        .drop("base_varies")
    )

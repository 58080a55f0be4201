"""Classical seasonal decomposition of monthly and quarterly series.

1. Estimate the deseasonalised level with a centred one-year moving average, wherever the window is complete.
2. Estimate the seasonal pattern as the median deviation from that level for each month or quarter of the year.
   The pattern is additive or multiplicative, whichever fits the series better, and is centred on zero.
3. Keep the pattern only if period-over-period changes differ significantly by time of year (Kruskal-Wallis
   test). Removing a spurious pattern from a rate would only add noise.
4. Estimate the trend by local linear regression on the deseasonalised values in the year around each period.
   Unlike a moving average, this handles gaps and extends to the latest period.

Every step uses a window within a single series, so the facts are shuffled only once. Each distinct window spec
re-sorts the partition, so the partition count scales with the number of fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    max_by,
    median,
    pmod,
    regr_slope,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from obsmart.functions.dates import month_number
from obsmart.functions.numbers import relative_change
from obsmart.operators.freshness import normalize_frequency
from obsmart.operators.skew import compute_num_partitions
from obsmart.operators.timeseries import select_non_null_values
from obsmart.sources.scratch import materialize

PERIODS_PER_YEAR = {"monthly": 12, "quarterly": 4}
# Minimum observations of every period of the year needed to use a seasonal pattern; a single one is just noise.
MIN_YEARS = 2
# Chi-squared critical values at the 5% significance level, for 11 and 3 degrees of freedom.
CHI_SQUARE_CRITICAL_VALUES = {"monthly": 19.68, "quarterly": 7.81}


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_id")


def _centred_month_window(half_width: int) -> WindowSpec:
    return _series_window().orderBy("month").rangeBetween(-half_width, half_width)


def _by_frequency(mapping: Mapping[str, float]) -> Column:
    return coalesce(
        *[when(col("frequency") == name, value) for name, value in mapping.items()]
    )


def _previous_period_value(column: str) -> Column:
    """Return the column's value in the previous period, or null if that period is missing."""
    window = _series_window().orderBy("month")
    is_consecutive = (col("month") - lag("month").over(window)) * col("per_year") == 12
    return when(is_consecutive, lag(column).over(window))


def _last_value_per_period(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the last value of each period, keyed by the period's first ``month``."""
    periods_per_year = _by_frequency(PERIODS_PER_YEAR)
    series_df = normalize_frequency(dim_series).select(
        "series_id", "frequency", periods_per_year.alias("per_year")
    )
    month = month_number(col("date_id"))
    first_month = month - pmod(month, (12 / col("per_year")).cast("int"))
    return (
        select_non_null_values(facts)
        .join(materialize(series_df.dropna()), "series_id")
        .repartition(
            compute_num_partitions(facts.sparkSession, facts.count()), "series_id"
        )
        .groupBy("series_id", "frequency", "per_year", first_month.alias("month"))
        .agg(
            F.max("date_id").alias("date_id"), max_by("value", "date_id").alias("value")
        )
        .withColumn("observed", col("value").cast("double"))
    )


def _with_level(periods_df: DataFrame) -> DataFrame:
    """Add the ``level`` and each change's ``rank``. The window endpoints share a season, so each gets half weight."""
    outer_window = _centred_month_window(6)
    inner_window = _centred_month_window(5)
    is_complete = count("*").over(outer_window) == col("per_year") + 1
    level = (
        F.sum("observed").over(outer_window) + F.sum("observed").over(inner_window)
    ) / (2 * col("per_year"))
    change = col("observed") - _previous_period_value("observed")
    rank = when(isnotnull("step"), F.rank().over(_series_window().orderBy("step")))
    return periods_df.withColumns(
        {"level": when(is_complete, level), "step": change}
    ).withColumn("rank", rank)


def _with_seasonality(periods_df: DataFrame) -> DataFrame:
    """Add the ``method`` and the additive (``amount``) and multiplicative (``share``) effects, at most one nonzero."""
    season_window = Window.partitionBy("series_id", pmod("month", 12))
    level = col("level")
    amount = col("amount")
    share = col("share")
    detrended = col("observed") - level

    def sum_abs_error(seasonal: Column) -> Column:
        return F.sum(F.abs(detrended - seasonal)).over(_series_window())

    def centre_effect(effect: Column, method_name: str) -> Column:
        yearly_mean = F.sum(effect / col("rows_alike")).over(_series_window()) / col(
            "per_year"
        )
        return when(method == method_name, effect - yearly_mean).otherwise(0.0)

    is_positive = F.min("observed").over(_series_window()) > 0
    var_ratio = try_divide(
        var_pop("usual_rank").over(_series_window()),
        var_pop("rank").over(_series_window()),
    )
    is_insignificant = zeroifnull(
        (count("rank").over(_series_window()) - 1) * var_ratio
    ) < _by_frequency(CHI_SQUARE_CRITICAL_VALUES)
    method = (
        when(
            is_insignificant
            | (count_if("opens_measured").over(_series_window()) < col("per_year")),
            "none",
        )
        .when(
            is_positive & (sum_abs_error(share * level) < sum_abs_error(amount)),
            "multiplicative",
        )
        .otherwise("additive")
    )
    has_enough_years = count(level).over(season_window) >= MIN_YEARS
    return periods_df.withColumns(
        {
            "amount": median(detrended).over(season_window),
            "share": median(try_divide(detrended, level)).over(season_window),
            "usual_rank": when(isnotnull("rank"), avg("rank").over(season_window)),
            "rows_alike": count("*").over(season_window),
            "opens_measured": has_enough_years
            & (col("month") == F.min("month").over(season_window)),
        }
    ).withColumns(
        {
            "method": method,
            "amount": centre_effect(amount, "additive"),
            "share": centre_effect(share, "multiplicative"),
        }
    )


def _with_trend(periods_df: DataFrame) -> DataFrame:
    year_window = _centred_month_window(6)
    slope = zeroifnull(regr_slope("plain", "month").over(year_window))
    trend = avg("plain").over(year_window) + slope * (
        col("month") - avg("month").over(year_window)
    )
    deseasonalised = try_divide(col("observed") - col("amount"), 1 + col("share"))
    return periods_df.withColumn("plain", deseasonalised).withColumn("trend", trend)


def decompose(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Decompose each period's ``value`` into the sum of ``trend``, ``seasonal`` and ``remainder``.

    ``adjusted`` is the seasonally adjusted value. ``adjusted_change`` and ``adjusted_change_pct`` (a fraction)
    compare it with the previous period, and are null if that period is missing. Series with no significant
    seasonality, or less than about three years of data, have ``method`` ``none`` and are not adjusted.
    """
    adjusted = col("adjusted")
    previous_adjusted = col("before")
    return (
        _with_trend(
            _with_seasonality(_with_level(_last_value_per_period(dim_series, facts)))
        )
        .withColumn("seasonal", col("amount") + col("share") * col("trend"))
        .withColumn("adjusted", col("observed") - col("seasonal"))
        .withColumn("before", _previous_period_value("adjusted"))
        .select(
            "series_id",
            "date_id",
            "frequency",
            "method",
            "value",
            "trend",
            "seasonal",
            (adjusted - col("trend")).alias("remainder"),
            "adjusted",
            (adjusted - previous_adjusted).alias("adjusted_change"),
            relative_change(adjusted, previous_adjusted).alias("adjusted_change_pct"),
        )
    )

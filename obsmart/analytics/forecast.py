"""Short-horizon forecasting of monthly series, with backtesting on a holdout period.

A forecast is the last value plus three components: drift, seasonality, and mean reversion after a transient
shock. Each component is shrunk towards zero unless the series' own history supports it, so a random walk is
forecast at its last value. The component weights are fitted across all series, using forecasts from earlier
origins whose outcomes are already known.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    element_at,
    explode,
    greatest,
    lit,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from obsmart.analytics.vectors import (
    differences,
    dot,
    mean,
    monthly_vectors,
    norm,
    lagged_slices,
)
from obsmart.sources.scratch import materialize

YEAR = 12
FEATURE_COLUMNS = ("drift_move", "season_move", "return_move")
# The seasonal feature needs a two-year lookback from the origin, plus the preceding month.
MIN_KNOWN_MONTHS = 2 * YEAR + 1
# Strength, in training examples, of the prior that shrinks the weights towards 1 so a few series cannot skew them.
PRIOR_EXAMPLES = 50.0


def _autocorrelation(vector: Column, lag: int) -> Column:
    current, lagged = lagged_slices(vector, lag)
    return zeroifnull(try_divide(dot(current, lagged), norm(current) * norm(lagged)))


def _evidence_weight(strength: Column) -> Column:
    """Return a shrinkage factor in [0, 1] that is near 0 for patterns weak enough to be noise."""
    return F.pow(greatest(strength, lit(0.0)), 2)


def _history_statistics(histories_df: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Compute statistics per series and ``origin``, using only the first ``origin`` months to avoid leakage."""
    known = col("known")
    origin = col("origin")
    drift = col("drift")
    yearly_diffs = col("yearly")
    shocks = col("shocks")
    drift_noise = F.pow(norm(shocks), 2) / origin
    return (
        histories_df.withColumn("origin", explode(lit(list(origins))))
        .withColumn("known", F.slice("history", 1, origin))
        .withColumns(
            {
                "steps": differences(known),
                "yearly": differences(known, YEAR),
                "drift": (
                    mean(F.slice(known, -YEAR, YEAR)) - mean(F.slice(known, 1, YEAR))
                )
                / (origin - YEAR),
            }
        )
        .withColumns(
            {
                "shocks": differences(yearly_diffs),
                "swings": transform("steps", lambda diff: diff - drift),
            }
        )
        .withColumns(
            {
                "scale": mean(transform("steps", F.abs)),
                "last_shock": element_at(yearly_diffs, -1) - mean(yearly_diffs),
                "drifts": _evidence_weight(
                    try_divide(drift * drift, drift * drift + drift_noise)
                ),
                "has_season": _evidence_weight(_autocorrelation(col("swings"), YEAR)),
                "returns": _evidence_weight(-_autocorrelation(shocks, 1)),
            }
        )
    )


def _change_from_origin(years_back: int) -> Column:
    start = col("origin") - years_back * YEAR
    return try_element_at("history", start + col("ahead")) - try_element_at(
        "history", start
    )


def _build_features(
    histories_df: DataFrame, origins: Sequence[int], horizon: int
) -> DataFrame:
    """Build the drift, seasonal and mean-reversion features for each series, origin and month ``ahead``."""
    cumulative_drift = col("drift") * col("ahead")
    mean_past_change = (_change_from_origin(1) + _change_from_origin(2)) / 2
    return (
        _history_statistics(histories_df, origins)
        .withColumn("ahead", explode(lit(list(range(1, horizon + 1)))))
        .withColumns(
            {
                "drift_move": cumulative_drift * col("drifts"),
                "season_move": (mean_past_change - cumulative_drift)
                * col("has_season"),
                "return_move": -col("last_shock") * col("returns"),
            }
        )
    )


def _fit_ridge_weights(training_df: DataFrame) -> list[float]:
    """Fit a ridge regression of the actual change on the features. Spark aggregates the 3x3 normal equations.

    Each series is scaled by its mean absolute monthly change. Examples with extreme features or residuals, such as
    those caused by misplaced decimal points, are downweighted.
    """
    scaled_df = training_df.filter("scale > 0").select(
        *[(col(name) / col("scale")).alias(name) for name in FEATURE_COLUMNS],
        (_change_from_origin(0) / col("scale")).alias("change"),
    )
    features = [col(name) for name in FEATURE_COLUMNS]
    target = col("change")
    error = F.abs(target - sum(features))
    magnitude = sum(map(F.abs, features)) / len(features)
    weighted_df = scaled_df.withColumn(
        "weight", 1 / greatest(error, lit(1.0)) / greatest(magnitude, lit(1.0))
    )
    products = [
        F.sum(col("weight") * left * right)
        for left in features
        for right in (*features, target)
    ]
    sums = np.array(
        [value or 0.0 for value in weighted_df.agg(*products).first()]
    ).reshape(len(features), -1)
    weights = np.linalg.solve(
        sums[:, :-1] + PRIOR_EXAMPLES * np.eye(len(features)),
        sums[:, -1] + PRIOR_EXAMPLES,
    )
    # Round so that the forecasts do not depend on task completion order.
    return weights.round(4).tolist()


def backtest(
    facts: DataFrame, first_month: date, known_months: int = 36, horizon: int = 6
) -> DataFrame:
    """Forecast ``horizon`` months past the training period, for each series with no missing months in either period.

    Returns one row per series and holdout month, with the ``actual`` value, the ``naive`` forecast (the last known
    value) and the model's ``forecast``. Holdout values are not used for training or forecasting.
    """
    if not 1 <= horizon <= YEAR or known_months < MIN_KNOWN_MONTHS + horizon:
        raise ValueError(
            f"needs a horizon of 1 to {YEAR} months, and {MIN_KNOWN_MONTHS} more months known"
        )
    complete_df = materialize(
        monthly_vectors(facts, first_month, known_months + horizon)
    )
    histories_df = complete_df.withColumn(
        "history", F.slice("values", 1, known_months).cast("array<double>")
    )
    training_origins = range(known_months - horizon, MIN_KNOWN_MONTHS - 1, -2)
    weights = _fit_ridge_weights(
        _build_features(histories_df, training_origins, horizon)
    )
    predicted_change = sum(
        weight * col(name)
        for weight, name in zip(weights, FEATURE_COLUMNS, strict=True)
    )
    month_index = col("ahead") + known_months
    return _build_features(histories_df, [known_months], horizon).select(
        "series_id",
        add_months(lit(first_month.replace(day=1)), month_index - 1).alias(
            "month_start"
        ),
        element_at("values", month_index).alias("actual"),
        element_at("values", known_months).alias("naive"),
        (element_at("history", -1) + predicted_change).alias("forecast"),
    )

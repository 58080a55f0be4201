"""Detect outliers, such as misplaced decimal points, by iterative sigma clipping within each series."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    get,
    greatest,
    inline,
    sort_array,
    stddev,
    struct,
)

from obsmart.functions.numbers import in_smallest_units
from obsmart.operators.timeseries import select_non_null_values
from obsmart.sources.scratch import materialize


def _find_candidate_series(values_df: DataFrame, num_stddevs: int) -> DataFrame:
    """Return the series that may have an outlier in the first round. The margins allow for floating-point error."""
    value = col("value").cast("double")
    mean = avg(value)
    max_deviation = (
        greatest(F.max(value) - mean, mean - F.min(value)) + F.abs(mean) * 1e-9
    )
    is_candidate = (F.min("value") < F.max("value")) & (
        max_deviation >= stddev(value) * num_stddevs * 0.999
    )
    return (
        values_df.groupBy("series_id")
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )


def detect_spikes(facts: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Return values over ``num_stddevs`` sample standard deviations from their series' mean, with their ``round_no``.

    A large spike inflates the standard deviation and masks smaller ones, so each series is clipped repeatedly
    until a round removes nothing. A single aggregation finds the few candidate series. Only their histories (at
    most one value per day) are collected into arrays, and each round is vectorized over a whole batch with NumPy.
    Values too close to the threshold for double precision are checked with exact integer arithmetic.
    """

    def is_outlier_exact(value: int, history: np.ndarray) -> bool:
        # |x - mean| > k * sd, squared and rearranged to avoid division.
        ints, n = history.astype(object), len(history)
        total = ints.sum()
        return (n * value - total) ** 2 * (n - 1) > num_stddevs**2 * n * (
            n * (ints @ ints) - total**2
        )

    def flag_outliers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one round's outlier mask for concatenated series, each sorted ascending and starting at its offset."""
        sizes = np.diff(offsets, append=len(values))
        series_idx = np.repeat(np.arange(len(offsets)), sizes)
        # Subtract the median in integer arithmetic first, so large values do not lose precision as doubles.
        centred = (values - values[offsets + sizes // 2][series_idx]).astype(float)
        squared_devs = (
            centred - (np.add.reduceat(centred, offsets) / sizes)[series_idx]
        ) ** 2
        thresholds = (
            num_stddevs**2
            * np.add.reduceat(squared_devs, offsets)
            / np.maximum(sizes - 1, 1)
        )[series_idx]
        is_outlier = squared_devs > thresholds
        for pos in np.flatnonzero(
            np.abs(squared_devs - thresholds) < 1e-9 * thresholds
        ):
            idx = series_idx[pos]
            is_outlier[pos] = is_outlier_exact(
                int(values[pos]), values[offsets[idx] : offsets[idx] + sizes[idx]]
            )
        return is_outlier

    @arrow_udf("array<struct<place: int, round_no: int>>")
    def sigma_clip(histories: pa.Array) -> pa.Array:
        values = histories.flatten().to_numpy()
        series_idx = histories.value_parent_indices().to_numpy()
        removal_rounds = np.zeros(len(values), np.int32)
        active = np.arange(len(values))
        for round_no in count(1):
            removed = active[
                flag_outliers(
                    values[active],
                    np.flatnonzero(np.diff(series_idx[active], prepend=-1)),
                )
            ]
            removal_rounds[removed] = round_no
            active = active[
                (removal_rounds[active] == 0)
                & np.isin(series_idx[active], series_idx[removed])
            ]
            if not len(active):
                break
        removed = np.flatnonzero(removal_rounds)
        offsets = np.searchsorted(series_idx, np.arange(len(histories) + 1))
        positions = (removed - offsets[series_idx[removed]]).astype(np.int32)
        outliers = pa.StructArray.from_arrays(
            [positions, removal_rounds[removed]], ["place", "round_no"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(removed, offsets), outliers)

    values_df = select_non_null_values(facts)
    units = in_smallest_units(col("value")).alias("units")
    return (
        values_df.join(
            materialize(_find_candidate_series(values_df, num_stddevs)),
            "series_id",
            "left_semi",
        )
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct(units, "date_id", "value"))).alias("history")
        )
        .withColumn("removals", sigma_clip("history.units"))
        .select("series_id", "history", inline("removals"))
        .select("series_id", get("history", "place").alias("spike"), "round_no")
        .select("series_id", "spike.date_id", "spike.value", "round_no")
    )

"""Infer a series' frequency from its observation dates.

The model is a naive Bayes classifier over a few bucketed date features. It consists only of counts, so a series'
own label can be subtracted exactly, giving leave-one-out predictions in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    lag,
    last_day,
    lit,
    log2,
    median,
    struct,
    transform,
    when,
)

from obsmart.analytics.vectors import nested_literal
from obsmart.functions.text import label
from obsmart.sources.scratch import materialize

# Valid catalogue frequencies. The last is the fallback when there is no evidence for any of them.
FREQUENCIES = ("daily", "weekly", "monthly", "quarterly", "annual", "irregular")
# Additive smoothing for feature values never seen with a frequency, assuming about ten values per feature.
SMOOTHING_COUNT = 0.1
_ANY_SERIES = "any"


def _extract_date_features(facts: DataFrame) -> DataFrame:
    """Return each series' ``observations`` count and date features (``traits``), each a name plus a bucket."""
    gap, median_gap = col("gap"), col("usual_gap")
    series_window = Window.partitionBy("series_id")

    def bucketize_fraction(condition: Column) -> Column:
        return F.round(avg(condition.cast("int")) * 3)

    buckets = {
        "usual gap": F.round(log2(F.max(median_gap)) * 2),
        "shortest gap": F.round(log2(F.min(gap))),
        "even gaps": bucketize_fraction(F.abs(gap - median_gap) <= median_gap * 0.1),
        "whole weeks": bucketize_fraction(gap % 7 == 0),
        "month ends": bucketize_fraction(col("date_id") == last_day("date_id")),
    }
    features = array(
        *[
            concat_ws(" ", lit(name), bucket.cast("int"))
            for name, bucket in buckets.items()
        ]
    )
    return (
        facts.withColumn(
            "gap",
            datediff("date_id", lag("date_id").over(series_window.orderBy("date_id"))),
        )
        .withColumn("usual_gap", median(gap).over(series_window))
        .groupBy("series_id")
        .agg(count("*").alias("observations"), features.alias("traits"))
    )


def _count_features(series_df: DataFrame) -> dict[str, list[int]]:
    """Count series by feature value and frequency. There are under 100 feature values, so collecting is safe."""
    frequency_counts = array(
        *[count_if(col("declared") == name) for name in FREQUENCIES]
    )
    features_df = series_df.select(
        "declared", explode(array_append("traits", _ANY_SERIES)).alias("trait")
    )
    return dict(features_df.groupBy("trait").agg(frequency_counts).collect())


def _predict_frequency(counts: dict[str, list[int]]) -> Column:
    model = nested_literal(counts, "map<string, array<bigint>>")

    def score(frequency: Column, index: Column) -> Column:
        def count_excluding_self(feature: Column) -> Column:
            return model[feature][index] - col("declared").eqNullSafe(frequency).cast(
                "int"
            )

        class_count = count_excluding_self(lit(_ANY_SERIES))
        likelihood = aggregate(
            "traits",
            class_count + SMOOTHING_COUNT,
            lambda acc, feature: acc
            * (count_excluding_self(feature) + SMOOTHING_COUNT)
            / (class_count + 1),
        )
        return struct(
            likelihood.alias("likelihood"),
            index.alias("index"),
            frequency.alias("frequency"),
        )

    return array_max(transform(lit(list(FREQUENCIES)), score))["frequency"]


def infer_frequencies(
    dim_series: DataFrame, facts: DataFrame, min_observations: int = 3
) -> DataFrame:
    """Return the ``declared`` (null if invalid) and ``predicted`` frequency of catalogued series with enough rows."""
    frequency = label(col("frequency"))
    declared_df = dim_series.select(
        "series_id", when(frequency.isin(*FREQUENCIES), frequency).alias("declared")
    )
    features_df = _extract_date_features(facts).filter(
        col("observations") >= min_observations
    )
    series_df = materialize(features_df.join(declared_df, "series_id"))
    predicted = _predict_frequency(_count_features(series_df))
    return series_df.select(
        "series_id", "observations", "declared", predicted.alias("predicted")
    )

"""Joins and window operations that stay parallel under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from obsmart.sources.scratch import materialize

# The row count at which a group is worth slicing, and the expected number of sampled rows for a group of that size.
HOT_GROUP_ROWS = 200_000
_HOT_KEY_SAMPLE_ROWS = 200
# A row of a dozen bytes in a shuffle can take a kilobyte in a task that sorts or aggregates it repeatedly.
ROWS_PER_TASK = 250_000


def compute_num_partitions(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return a partition count that uses every core and averages at most ``rows_per_task`` rows per task.

    By default, Spark sizes tasks by compressed bytes and never creates more than ``spark.sql.shuffle.partitions``.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / (rows_per_task or ROWS_PER_TASK)),
    )


def ensure_parallelism(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition only if there are fewer partitions than cores. Intended for expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, partition_col)
        if rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table that has just been aggregated on the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. An
    aggregation on the same key would sit between the shuffle and the join; rebalancing moves it into its own stage.
    """
    return rows.join(aggregated.hint("rebalance"), list(key), how)


def exclude_keys(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded``."""
    return join_aggregated(rows, excluded.select(key).distinct(), [key], "left_anti")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(rows: DataFrame, key: Sequence[str], hot_rows: int) -> DataFrame:
    """Find keys with roughly ``hot_rows`` rows or more by sampling. ``shares`` is the estimated count / ``hot_rows``.

    The estimate only selects a key's code path; both paths process every row and give the same result. The
    keys are materialized, so Spark knows their size and broadcasts them only when small enough.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_rows)
    size_ratio = (count("*") / (hot_rows * fraction)).alias("shares")
    sampled_keys = (
        rows.select(*key).sample(fraction, seed=0).groupBy(*key).agg(size_ratio)
    )
    return materialize(sampled_keys.filter("shares >= 1"))


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Perform an inner join, salting hot keys with a hash of ``salt_by`` to spread their rows across tasks.

    Rows in ``other`` are replicated only for hot keys. Use this for skewed joins that AQE does not split:
    those with small input and large output, and those followed by an aggregation on the join key.
    """
    hot = hot_keys(rows, [key], rows_per_salt)
    if hot.isEmpty():
        return rows.join(other, key)
    num_salts = ceil("shares")

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        # An explicit partition count prevents AQE from coalescing the small partitions.
        salted = side.join(hot, key).withColumn("salt", salt).drop("shares")
        return salted.repartition(_shuffle_partitions(rows), key, "salt")

    replicated = salt_and_repartition(other, explode(sequence(lit(0), num_salts - 1)))
    hot_joined = (
        salt_and_repartition(rows, pmod(xxhash64(salt_by), num_salts))
        .join(replicated, [key, "salt"])
        .drop("salt")
    )
    return rows.join(hot, key, "left_anti").join(other, key).unionByName(hot_joined)


def slice_hot_groups(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    hot_rows: int = HOT_GROUP_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add a ``slice`` column that splits hot groups into contiguous ranges for ``with_lag_and_lead``.

    Other groups pass through unshuffled, with a null ``slice``. Hot groups have exact duplicates removed and are
    range-partitioned into ``spark.sql.shuffle.partitions`` slices. Range boundaries can differ between
    evaluations, so the slices are materialized before use. Pass ``hot`` if ``hot_keys`` can be computed from a
    cheaper table than ``rows``.
    """
    hot = hot_keys(rows, key, hot_rows) if hot is None else hot
    unsliced = rows.withColumn("slice", lit(None).cast("int"))
    if hot.isEmpty():
        return unsliced
    hot_groups = rows.join(hot, list(key), "left_semi").distinct()
    partitioned = hot_groups.repartitionByRange(
        _shuffle_partitions(rows), *key, *order_by
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    return unsliced.join(hot, list(key), "left_anti").unionByName(sliced)


def with_lag_and_lead(
    sliced: DataFrame, key: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` per group without shuffling a hot group into a single task.

    Takes the output of ``slice_hot_groups``, or a subset of it, and adds a 1-based ``position`` and the
    ``previous`` and ``following`` values of ``column``. Each slice is processed independently. Row offsets and
    values across slice boundaries come from a summary whose size is bounded by the number of ranges plus hot keys.
    """
    sort_key = struct(*order_by)
    group_window = Window.partitionBy(*key).orderBy("slice")
    slice_boundaries = (
        sliced.filter(col("slice").isNotNull())
        .groupBy(*key, "slice")
        .agg(
            count("*").alias("size"),
            min_by(column, sort_key).alias("head"),
            max_by(column, sort_key).alias("tail"),
        )
        .select(
            *key,
            "slice",
            (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
            lag("tail").over(group_window).alias("before"),
            lead("head").over(group_window).alias("after"),
        )
    )
    slice_window = Window.partitionBy(*key, "slice").orderBy(*order_by)
    row_number = F.row_number().over(slice_window)
    is_last = lead(lit(False), 1, True).over(slice_window)
    windowed = sliced.join(slice_boundaries, [*key, "slice"], "left").withColumns(
        {
            "position": row_number + coalesce("rows_before", lit(0)),
            "previous": when(row_number == 1, col("before")).otherwise(
                lag(column).over(slice_window)
            ),
            "following": when(is_last, col("after")).otherwise(
                lead(column).over(slice_window)
            ),
        }
    )
    return windowed.drop("rows_before", "before", "after")


def with_global_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based ``position`` in global sort order. Only per-partition statistics are collected to the driver."""
    partitioned = rows.repartitionByRange(
        _shuffle_partitions(rows), *order_by
    ).sortWithinPartitions(*order_by)
    index_cols = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(index_cols))
    offsets = [0] * _shuffle_partitions(rows)
    rows_before = 0
    for partition_id, min_id, row_count in sorted(
        indexed.groupBy("slice").agg(F.min("position"), count("*")).collect()
    ):
        offsets[partition_id], rows_before = (
            rows_before - min_id,
            rows_before + row_count,
        )
    offset = lit(np.array(offsets, np.int64))[col("slice")]
    return indexed.withColumn("position", col("position") + offset).drop("slice")

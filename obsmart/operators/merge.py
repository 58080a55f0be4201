"""Set-based equivalents of ``INSERT ... ON CONFLICT``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    selected_row = agg_func(struct(*order_by, *value_cols)).alias("winner")
    grouped = rows.groupBy(*key).agg(
        selected_row, *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return grouped.select(*key, "winner.*", *extra_aggs)


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by`` (nulls first) and adding any per-key ``extra_aggs``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    return _deduplicate_by_key(rows, key, order_by, F.max, extra_aggs)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate like ``keep_last_per_key``, but keep the first row by ``order_by``."""
    return _deduplicate_by_key(rows, key, order_by, F.min, extra_aggs)


def insert_if_absent(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append batch rows whose key is not in the target. Batch keys must be unique; missing columns become null."""
    return target.unionByName(
        batch.join(target, list(key), "left_anti"), allowMissingColumns=True
    )

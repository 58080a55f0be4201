"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def chain(value: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply transforms in order, evaluating each once no matter how often the next references its result.

    Intended for use inside higher-order functions, where Spark does not eliminate common subexpressions.
    """
    wrapped = array(value)
    for transform in transforms:
        wrapped = F.transform(wrapped, transform)
    return wrapped[0]


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so that downstream filters do not recompute them."""
    other_columns = [name for name in rows.columns if name not in names]
    return rows.select(*other_columns, inline(array(struct(*names))))

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so components of any size stay distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from obsmart.operators.skew import join_aggregated
from obsmart.sources.scratch import Scratch


def _with_least_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("label")).toDF(join_key, "least")
    return join_aggregated(edges, min_neighbours, [join_key], "left")


def _contract_edges(edges: DataFrame) -> DataFrame:
    large_star = _with_least_neighbour(edges, "label").select(
        "node", coalesce("least", "label").alias("label")
    )
    small_star = _with_least_neighbour(large_star, "node").select(
        explode(array("node", "label")), "least"
    )
    return small_star.toDF("node", "label")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple labels or appears in both the ``node`` and ``label`` columns."""
    endpoints = edges.select(
        posexplode(array("label", "node")).alias("has_label", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.max("has_label") == 1) & (count("*") > 1)).alias("odd"))
        .filter("odd")
        .isEmpty()
    )


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Given a two-column edge list, map each non-root ``node`` to its component's minimum node as ``label``."""
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("label")
    )
    while True:
        edges = scratch.table(edges.filter("node != label").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _contract_edges(edges)


def with_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``label`` for each row's ``node``. Root and isolated nodes are their own label."""
    return df.join(components, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )

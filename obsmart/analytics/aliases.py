"""Entity resolution for series ids that refer to the same series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from obsmart.functions.text import label
from obsmart.operators.dimensions import PLACEHOLDER_NAME
from obsmart.operators.skew import join_aggregated
from obsmart.operators.timeseries import select_non_null_values
from obsmart.sources.scratch import Scratch, materialize

# Shorter histories, like constant ones, are too likely to match by chance.
MIN_HISTORY = 12


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's priority. Iteration 0 orders by id, collapsing a star centred on its smallest id in one pass."""
    priority = xxhash64(lit(iteration), node_col) if iteration else lit(0)
    return struct(priority.alias("lot"), col(node_col).alias("node"))


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its connected ``component``, given (``node``, ``other``) edges.

    Uses randomized graph contraction: in each iteration, every node picks the lowest-ranked of itself and its
    neighbours as its leader, and nodes with the same leader are merged. Rehashing the ranks each time shrinks the
    graph by a constant fraction, so even a long chain needs only O(log n) iterations, each on less data.
    """
    with Scratch(links_df.sparkSession) as scratch:
        forward = struct("node", "other")
        backward = struct(col("other").alias("node"), col("node").alias("other"))
        edges_df = scratch.table(
            links_df.filter("node <> other").select(inline(array(forward, backward)))
        )
        leader_dfs = []
        while not edges_df.isEmpty():
            ranks = [
                _node_priority(endpoint, len(leader_dfs))
                for endpoint in ("node", "other")
            ]
            leaders_df = scratch.table(
                edges_df.groupBy("node").agg(
                    F.min(least(*ranks))["node"].alias("leader")
                )
            )
            joined_df = edges_df.join(leaders_df, "node").join(
                leaders_df.toDF("other", "other_leader"), "other"
            )
            contracted_df = joined_df.select("leader", "other_leader").toDF(
                "node", "other"
            )
            edges_df = scratch.table(contracted_df.filter("node <> other").distinct())
            leader_dfs.append(leaders_df)

        labels_df = edges_df.toDF("node", "component")
        for leaders_df in reversed(leader_dfs):
            propagated_df = leaders_df.join(
                labels_df.toDF("leader", "component"), "leader", "left"
            )
            labels_df = propagated_df.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels_df)


def _name_match_keys(dim_series: DataFrame) -> DataFrame:
    normalized_name = label(col("series_name"))
    named_df = dim_series.filter(~normalized_name.isin("", PLACEHOLDER_NAME))
    return named_df.select(
        "series_id", array(lit("name"), "source", normalized_name).alias("mark")
    )


def _history_match_keys(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Build a match key from each history's count, sum and 128-bit fingerprint, to avoid shuffling fact rows."""
    hashes = [bit_xor(xxhash64(lit(seed), "date_id", "value")) for seed in (0, 1)]
    key_parts = [part.cast("string") for part in (count("*"), F.sum("value"), *hashes)]
    is_distinctive = (count("*") >= MIN_HISTORY) & (F.min("value") < F.max("value"))
    return (
        select_non_null_values(facts)
        .groupBy("series_id")
        .agg(when(is_distinctive, array(lit("history"), *key_parts)).alias("mark"))
        .filter(isnotnull("mark"))
        .join(dim_series, "series_id", "left_semi")
    )


def find_alias_groups(dim_series: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each catalogued series' ``canonical_id`` (the smallest id in its alias group) and ``group_size``.

    Series match if they share a publisher and name (ignoring case and surrounding whitespace) or have identical
    histories. Alias groups are the connected components of these matches. Series that share a match key are
    linked only to the smallest id with that key, rather than pairwise.
    """
    with Scratch(facts.sparkSession) as scratch:
        keys_df = scratch.table(
            _name_match_keys(dim_series).union(_history_match_keys(dim_series, facts))
        )
        key_stats_df = keys_df.groupBy("mark").agg(
            F.min("series_id").alias("other"), count("*").alias("holders")
        )
        links_df = join_aggregated(
            keys_df, key_stats_df.filter("holders > 1"), ["mark"]
        )
        components_df = connected_components(
            links_df.select(col("series_id").alias("node"), "other")
        )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    aliases_df = join_aggregated(
        components_df, groups_df, ["component"]
    ).withColumnRenamed("node", "series_id")
    return dim_series.join(aliases_df, "series_id", "left").select(
        "series_id",
        coalesce("first", "series_id").alias("canonical_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )

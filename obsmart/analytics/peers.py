"""Approximate nearest-neighbour search for each series' most correlated peer, avoiding an all-pairs comparison.

Monthly differences are centred and scaled to unit length, so their dot product equals their correlation. Each
vector gets a random-hyperplane LSH signature, and sorting by signature places correlated series close together.
Each series is compared with nearby rows in several such orderings. Unlike bucketing, sorting avoids task skew
even if a third of all series are similar. The block size and the number of orderings grow with the number of
series. One additional ordering groups series that share a peer.

Recall is measured on a sample whose exact best correlations are computed by a full scan. More orderings are
added until nearly all sampled series are within the tolerance of their exact result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from datetime import date
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    xxhash64,
)

from obsmart.analytics.vectors import differences, monthly_vectors, standardise_vectors
from obsmart.operators.merge import keep_last_per_key
from obsmart.sources.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

SIGNATURE_BITS = 62
# Each block is compared with itself and an adjacent block in one similarity matrix of at most 64 MB.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 512, 2048
ROWS_PER_TASK = 500_000
RECALL_SAMPLE_SIZE = 500
# A sample recall of 97% implies an overall recall above 90% with near certainty.
MIN_RECALL = 0.97
_PEER_COLUMNS = "series_id string, peer_id string, correlation double"


def _sorted_by_signature(
    vectors_df: DataFrame, hyperplanes: np.ndarray, num_tasks: int
) -> DataFrame:
    """Replicate the series once per set of hyperplanes and sort each copy by its LSH signature."""
    bit_values = 2 ** np.arange(hyperplanes.shape[2], dtype=np.int64)

    def hash_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sign_bits = np.stack(batch["vector"]) @ hyperplanes > 0
            yield batch.assign(signatures=list((sign_bits @ bit_values).T))

    hashed_df = vectors_df.mapInPandas(
        hash_vectors, "series_id string, vector array<double>, signatures array<bigint>"
    )
    exploded_df = hashed_df.select(
        posexplode("signatures").alias("ordering", "signature"), "series_id", "vector"
    )
    keys = ["ordering", "signature", "series_id"]
    return (
        exploded_df.repartitionByRange(num_tasks, *keys)
        .sortWithinPartitions(*keys)
        .select("series_id", "vector")
    )


def _sorted_by_peer(
    vectors_df: DataFrame, peers_df: DataFrame, num_tasks: int
) -> DataFrame:
    """Sort so that each series' current best peer is adjacent to the series that have it as their own best peer."""
    edges = create_map("series_id", "peer_id", "peer_id", "series_id")
    df = peers_df.select(explode(edges).alias("centre", "series_id")).join(
        vectors_df, "series_id"
    )
    return (
        df.repartitionByRange(num_tasks, "centre", "series_id")
        .sortWithinPartitions("centre")
        .drop("centre")
    )


def _best_match_in_adjacent_blocks(sorted_df: DataFrame, block_rows: int) -> DataFrame:
    """Find each row's best matches within its own block and the two adjacent blocks."""

    def find_best_matches(
        queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        query_ids = queries["series_id"].to_numpy()
        peer_ids = candidates["series_id"].to_numpy()
        id_codes = pd.factorize(np.concatenate([query_ids, peer_ids]))[0]
        similarity = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
        similarity[id_codes[: len(queries), None] == id_codes[None, len(queries) :]] = (
            -np.inf
        )
        matches = {
            "series_id": query_ids,
            "peer_id": peer_ids[similarity.argmax(1)],
            "correlation": similarity.max(1),
        }
        return pd.DataFrame(matches)

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous_block = None
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.iloc[start : start + block_rows]
                yield find_best_matches(block, pd.concat([previous_block, block]))
                if previous_block is not None:
                    yield find_best_matches(previous_block, block)
                previous_block = block

    return sorted_df.mapInPandas(scan_partition, _PEER_COLUMNS).where(
        "series_id <> peer_id"
    )


def _exact_best_correlations(vectors_df: DataFrame) -> dict[str, float]:
    """Compute the exact maximum correlation with any other series, for each series in a fixed-size sample."""
    sample_rows = vectors_df.orderBy(xxhash64("series_id")).take(RECALL_SAMPLE_SIZE)
    sample_ids = pd.Index([row.series_id for row in sample_rows])
    sample_matrix = np.array([row.vector for row in sample_rows])

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        max_similarity = np.full(len(sample_ids), -np.inf)
        for batch in batches:
            similarity = np.stack(batch["vector"]) @ sample_matrix.T
            self_indices = sample_ids.get_indexer(batch["series_id"])
            similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
            max_similarity = np.maximum(max_similarity, similarity.max(0))
        yield pd.DataFrame({"series_id": sample_ids, "best": max_similarity})

    partition_max_df = vectors_df.mapInPandas(
        scan_partition, "series_id string, best double"
    )
    return dict(partition_max_df.groupBy("series_id").max("best").collect())


def _meets_recall_target(
    peers_df: DataFrame, ground_truth: dict[str, float], tolerance: float
) -> bool:
    sample_rows = peers_df.where(col("series_id").isin(list(ground_truth))).collect()
    num_hits = sum(
        row.correlation >= ground_truth[row.series_id] - tolerance
        for row in sample_rows
    )
    return num_hits >= MIN_RECALL * len(ground_truth)


def nearest_peers(
    facts: DataFrame,
    first_month: date,
    months: int = 24,
    tolerance: float = 0.05,
    block_rows: int | None = None,
) -> DataFrame:
    """Return a ``peer_id`` and the exact ``correlation`` with that peer for each series with no missing months.

    For at least 90% of series, the correlation is within ``tolerance`` (which must be positive) of the best
    possible. Series with a constant monthly change have undefined correlation and are excluded.
    """
    spark = facts.sparkSession
    complete_df = monthly_vectors(facts, first_month, months)
    vectors_df = materialize(
        standardise_vectors(complete_df, differences(col("values")), length=1.0)
    )
    peers_df = spark.createDataFrame([], _PEER_COLUMNS).limit(0)
    num_series = vectors_df.count()
    if num_series < 2:
        return peers_df

    block_rows = block_rows or min(
        max(2 * math.isqrt(num_series), MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    num_orderings = 2 * (num_series // block_rows + 1).bit_length()
    num_rows = num_series * num_orderings
    tasks = max(
        1,
        num_rows // ROWS_PER_TASK,
        min(spark.sparkContext.defaultParallelism, num_rows // (4 * block_rows)),
    )
    ground_truth = _exact_best_correlations(vectors_df)
    with Scratch(spark) as scratch:
        for iteration in count():
            planes = np.random.default_rng(iteration).normal(
                size=(num_orderings, months - 1, SIGNATURE_BITS)
            )
            sorted_df = _sorted_by_signature(vectors_df, planes, tasks).union(
                _sorted_by_peer(vectors_df, peers_df, tasks)
            )
            candidates_df = peers_df.unionByName(
                _best_match_in_adjacent_blocks(sorted_df, block_rows)
            )
            peers_df = scratch.only_table(
                keep_last_per_key(candidates_df, ["series_id"], ["correlation"])
            )
            if (
                _meets_recall_target(peers_df, ground_truth, tolerance)
                and peers_df.count() == num_series
            ):
                logger.info(
                    "peers of %d series took %d passes of %d orderings",
                    num_series,
                    iteration + 1,
                    num_orderings,
                )
                clamped_correlation = greatest(
                    lit(-1.0), least(lit(1.0), "correlation")
                )
                return materialize(
                    peers_df.select(
                        "series_id", "peer_id", clamped_correlation.alias("correlation")
                    )
                )

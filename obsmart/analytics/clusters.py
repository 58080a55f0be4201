"""K-means clustering of series by shape, independent of level and scale."""

from __future__ import annotations

import math
from datetime import date
from operator import sub

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    desc,
    get,
    lit,
    transform,
    zip_with,
)

from obsmart.analytics.vectors import (
    nested_literal,
    monthly_vectors,
    norm,
    standardise_vectors,
)
from obsmart.sources.scratch import materialize

Centres = list[list[float]]

# Convergence threshold: the maximum fraction of series that may be closer to another centre than to their own.
MAX_MISPLACED_SHARE = 0.005
# Distances within this tolerance are treated as equal, to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-9


def _distances(centres: Centres) -> Column:
    return transform(
        nested_literal(centres, "array<array<double>>"),
        lambda centre: norm(zip_with("vector", centre, sub)),
    )


def _assign_clusters(vectors_df: DataFrame, centres: Centres) -> DataFrame:
    min_distance = array_min("distances")
    cluster_id = (array_position("distances", min_distance) - 1).cast("int")
    distances_df = vectors_df.withColumn("distances", _distances(centres))
    return distances_df.withColumns(
        {"cluster_id": cluster_id, "distance": min_distance}
    ).drop("distances")


def _compute_centres(assignments_df: DataFrame) -> Centres:
    """Return the mean vector of each non-empty cluster, ordered by cluster id."""
    rows = (
        assignments_df.groupBy("cluster_id")
        .agg(Summarizer.mean(array_to_vector("vector")))
        .collect()
    )
    return [
        centre.toArray().tolist()
        for _, centre in sorted(rows, key=lambda row: row.cluster_id)
    ]


def refine_clusters(
    vectors_df: DataFrame, centres: Centres, clusters: int
) -> DataFrame:
    """Run k-means from the given centres until no empty cluster can be reseeded and few series are misassigned.

    MLlib stops when its centres barely move, which guarantees neither condition, and its centres are the means of
    the second-to-last assignment. One iteration is usually enough.
    """
    while True:
        assignments_df = _assign_clusters(vectors_df, centres)
        new_centres = _compute_centres(assignments_df)
        if len(new_centres) < clusters:
            farthest = assignments_df.orderBy(desc("distance"), "series_id").first()
            if farthest.distance > DISTANCE_TOLERANCE:
                centres = [*new_centres, farthest.vector]
                continue
        if len(new_centres) == len(centres):
            distances_df = assignments_df.withColumn(
                "distances", _distances(new_centres)
            )
            distances_df = distances_df.withColumn(
                "distance", get("distances", "cluster_id")
            )
            is_misassigned = (
                col("distance") > array_min("distances") + DISTANCE_TOLERANCE
            )
            if (
                distances_df.agg(avg(is_misassigned.cast("int"))).first()[0]
                <= MAX_MISPLACED_SHARE
            ):
                return distances_df.select("series_id", "cluster_id", "distance")
        centres = new_centres


def cluster_by_shape(
    facts: DataFrame,
    first_month: date,
    months: int = 24,
    clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Return the ``cluster_id`` and ``distance`` to the cluster centre for each series with no missing months.

    Monthly values are converted to z-scores using the population standard deviation. Constant series cannot be
    standardised and are excluded.
    """
    complete_df = monthly_vectors(facts, first_month, months)
    vectors_df = materialize(
        standardise_vectors(complete_df, col("values"), length=math.sqrt(months))
    )
    if vectors_df.isEmpty():
        return vectors_df.select(
            "series_id", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    features_df = vectors_df.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=clusters, seed=seed, maxIter=200, tol=0.01).fit(features_df)
    return refine_clusters(
        vectors_df, [centre.tolist() for centre in model.clusterCenters()], clusters
    )

"""Human-annotated document quality labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col


def quality_labels(labels: DataFrame) -> DataFrame:
    """Aggregate binary ``quality`` labels (1 or 0) into one ``is_good`` row per ``doc_id``.

    Labels with a null id or quality are dropped. Documents with conflicting labels are treated as unlabelled.
    """
    non_null = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("is_good")
    ).dropna()
    votes = non_null.groupBy("doc_id").agg(
        bool_and("is_good").alias("is_good"), bool_or("is_good").alias("by_any")
    )
    return votes.filter("is_good = by_any").select("doc_id", "is_good")

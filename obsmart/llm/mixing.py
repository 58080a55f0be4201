"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 2.3 epochs contributes two copies of every document, plus a sample for the remainder.
The sample has a fixed word budget and is filled in order of Pareto rank (a document's random odds divided by its
inclusion odds). It lands within half a document of the budget, whereas independent draws would have high variance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    regexp_count,
    struct,
    try_divide,
    when,
)

from obsmart.llm.documents import WORD_PATTERN, uniform, text_or_empty
from obsmart.sources.scratch import Scratch, materialize

# Weights are configured per source, so a source column with higher cardinality is treated as an error.
MAX_SOURCES = 100_000

Source = str | None
_QUOTA_SCHEMA = "of_source string, source_size long, target double, certain long, rest double, scale double, bins long"


def prefer_longer(size: Column) -> Column:
    """Return relative inclusion odds that mildly favour full articles over short fragments."""
    return log(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` is either a mapping by source (missing sources get zero) or a sequence assigned round-robin to the
    sources in code point order, nulls last. The total budget is ``volume`` times the corpus word count, with each
    source capped at ``max_epochs`` times its own word count. ``preference`` maps a document's size to its relative
    inclusion odds, which must be positive.
    """

    weights: Mapping[Source, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    preference: Callable[[Column], Column] = prefer_longer
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the target word count per source, redistributing any capped source's shortfall by weight."""
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sorted_sources, cycle(self.weights)))
        )
        if min(*raw_weights.values(), self.volume, self.max_epochs) < 0:
            raise ValueError("weights, volume and max_epochs cannot be negative")
        weights = {
            source: Fraction(raw_weights[source])
            for source in sizes
            if raw_weights.get(source)
        }
        words_left = Fraction(self.volume) * sum(sizes.values())
        weight_left = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs) * sizes[source],
            )
            words_left -= targets[source]
            weight_left -= weights[source]
        return targets


def _sampling_columns(config: MixConfig) -> list[Column]:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    draw = uniform(lit(config.seed), "doc_id", text_or_empty())
    return [col("source"), size.alias("size"), draw.alias("draw")]


def _compute_quotas(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full epochs (``certain``) and fractional epoch to sample (``rest``)."""
    aggregates = (
        F.sum("size"),
        count("*"),
        F.sum(config.preference(col("size")).cast("decimal(38,9)")),
    )
    source_stats = doc_stats.groupBy("source").agg(*aggregates).take(MAX_SOURCES + 1)
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"cannot weigh more than {MAX_SOURCES} sources")
    targets = config.targets({source: size for source, size, *_ in source_stats})
    quotas = []
    for source, size, n_docs, preference_sum in source_stats:
        full_epochs, sample_fraction = divmod(targets[source] / max(size, 1), 1)
        mean_preference = float(preference_sum) / n_docs
        n_bins = math.isqrt(n_docs)
        quotas.append(
            (
                source,
                size,
                float(targets[source]),
                full_epochs,
                float(sample_fraction),
                mean_preference,
                n_bins,
            )
        )
    return materialize(
        doc_stats.sparkSession.createDataFrame(quotas, _QUOTA_SCHEMA).coalesce(1)
    )


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table of at most ``MAX_SOURCES`` rows and left-join it on source, using null-safe equality."""
    return df.join(
        broadcast(lookup), col("source").eqNullSafe(col("of_source")), "left"
    ).drop("of_source")


def _with_pareto_rank(
    doc_stats: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the Pareto ``rank`` (null if the source needs no sampling) and its roughly equal-frequency ``bin``."""

    def odds(probability: Column) -> Column:
        return try_divide(probability, 1 - probability)

    inclusion_odds = odds(col("rest")) * config.preference(col("size")) / col("scale")
    ranked = _join_on_source(doc_stats, quotas).withColumn(
        "rank", try_divide(odds(col("draw")), inclusion_odds)
    )
    return ranked.withColumn(
        "bin", floor(col("bins") * (1 - 1 / (1 + col("rank") * odds(col("rest")))))
    )


def _cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find the rank at which each source's sample reaches its word budget.

    Avoids a full sort per source: for n documents, one task handles the totals of sqrt(n) bins, and another the
    sqrt(n) ranks in the boundary bin.
    """
    word_budget = (col("rest") * col("source_size")).alias("wanted")
    candidates = ranked.filter(isnotnull("rank")).select(
        "source", "bin", "rank", "size", word_budget
    )
    total_size = F.sum("size").alias("size")

    def remaining_budget(order_col: str) -> Column:
        return (
            col("wanted")
            - F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
            + col("size")
        )

    bin_totals = candidates.groupBy("source", "wanted", "bin").agg(
        total_size, F.max("rank").alias("rank")
    )
    bins = materialize(bin_totals.withColumn("room", remaining_budget("bin")))
    boundary_bins = bins.filter("room >= 0 AND room < size").selectExpr(
        "source of_source", "bin last_bin", "room wanted"
    )
    boundary_docs = _join_on_source(candidates.drop("wanted"), boundary_bins).filter(
        "bin = last_bin"
    )
    rank_totals = (
        boundary_docs.groupBy("source", "wanted", "rank")
        .agg(total_size)
        .withColumn("room", remaining_budget("rank"))
    )
    selected = bins.filter("room >= size").unionByName(
        rank_totals.filter("room >= size / 2"), allowMissingColumns=True
    )
    return materialize(
        selected.groupBy(col("source").alias("of_source")).agg(
            F.max("rank").alias("last_rank")
        )
    )


def _with_copies(df: DataFrame, doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Plan the mix from the materialized ``doc_stats``, then add ``copies`` to ``df`` without shuffling it."""
    quotas = _compute_quotas(doc_stats, config)
    cutoffs = _cutoff_ranks(_with_pareto_rank(doc_stats, quotas, config))
    is_sampled = coalesce(col("rank") <= col("last_rank"), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("int")).otherwise(0)
    return _join_on_source(_with_pareto_rank(df, quotas, config), cutoffs).withColumn(
        "copies", copies
    )


def allocate_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``size`` (in words), the source's ``source_size`` and ``target``, ``taken`` (words contributed),
    ``source`` and ``copies`` for each input row. Random draws depend only on seed, id and text, so results are
    reproducible and duplicate rows get the same sampling decision. Null is a regular source or id value. Texts that
    are null or contain no words are never included, and long texts are never truncated. Other columns are ignored,
    and empty input produces empty output.
    """
    doc_stats = materialize(documents.select("doc_id", *_sampling_columns(config)))
    allocated_words = (col("copies") * col("size")).alias("taken")
    allocated = _with_copies(doc_stats, doc_stats, config)
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``allocate_copies`` count, preserving all columns. No text is shuffled."""
    inputs = documents.select(struct("*").alias("document"), *_sampling_columns(config))
    with Scratch(documents.sparkSession) as scratch:
        allocated = _with_copies(inputs, scratch.table(inputs.drop("document")), config)
    return allocated.select(inline(array_repeat("document", col("copies").cast("int"))))

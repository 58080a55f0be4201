"""Near-duplicate detection by improved consistent weighted sampling (Ioffe, 2010) of TF-IDF-weighted shingles.

Two documents produce the same sample with a probability equal to their weighted Jaccard similarity. Documents that
match on a whole LSH band are candidates, and get an edge if their exact similarity meets the threshold. A cluster is
a connected component of the resulting graph.

Buckets are never expanded into all pairs. Members are first compared with one bucket leader, which resolves groups of
copies in linear time. Members still in different clusters go through a prefix filter with no false negatives. It
yields candidate pairs of clusters rather than documents, which are verified in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from obsmart.llm.arrays import RaggedArray, WordSpans, concat_ranges, prefix_sums, mix64
from obsmart.llm.components import connected_components, with_labels
from obsmart.llm.documents import ROW_KEY, row_key, valid_utf8_text
from obsmart.llm.runtime import (
    group_starts,
    map_groups,
    map_slices,
    map_tasks,
    slice_bounds,
    workspace,
)
from obsmart.llm.sieve import bloom_filtered_join
from obsmart.operators.skew import join_aggregated
from obsmart.sources.scratch import Scratch, materialize

# Document frequencies are counted in this many hash bins, which caps the broadcast weights at 1 MB.
FREQUENCY_BINS = 2**18

_TABLE_BITS = 12
_SAMPLING_ROWS = 1024
_SMALL_BUCKET = 8
_TILE_KEY = ["label", "probe_block", "member_block"]
# Prevents floating-point error from rejecting a similarity that exactly equals a bound.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default bands, the false negative probability is 0.0004 at the threshold and 2e-8 at similarity 0.9.
    ``idf_smoothing`` is the fraction of the document count added to every document frequency. Edits create unique
    shingles; without smoothing, a few of them would outweigh the text shared by a large group of copies.
    Each tile compares about ``tile_shingles`` probe shingles with as many member shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    idf_smoothing: float = 0.05
    tile_shingles: int = 20_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and all counts must be positive"
            )


def count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each lowercased text, and their counts.

    A text shorter than a shingle, including an empty one, yields a single shingle of all its words.
    """
    words = WordSpans.of(RaggedArray.of_bytes(pc.utf8_lower(texts))).hashes()
    padding = np.maximum(shingle_words - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    counts = words.lengths + padding - shingle_words + 1
    rolling_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded[shift : shift + len(rolling_hashes)]
        )
    starts = concat_ranges(prefix_sums(words.lengths + padding)[:-1], counts)
    shingles = RaggedArray.of_lengths(mix64(rolling_hashes[starts]), counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_duplicate = shingles.values == np.roll(shingles.values, 1)
    is_duplicate[shingles.offsets[:-1]] = False
    return shingles.without(np.flatnonzero(is_duplicate)), np.diff(
        np.flatnonzero(~is_duplicate), append=len(is_duplicate)
    )


def _get_frequency_bins(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (FREQUENCY_BINS - 1)


@dataclass(frozen=True)
class TfidfVectorizer:
    """Converts texts to TF-IDF vectors, weighting each shingle by (1 + ln(count)) times the ``idf`` of its bin."""

    similarity: SimilarityConfig
    idf: Broadcast

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the sorted shingles of each text and their weights."""
        shingles, counts = count_shingles(texts, self.similarity.shingle_words)
        return shingles, RaggedArray(
            (1 + np.log(counts)) * self.idf.value[_get_frequency_bins(shingles.values)],
            shingles.offsets,
        )


def fit_tfidf(texts: DataFrame, similarity: SimilarityConfig) -> TfidfVectorizer:
    """Fit IDF weights from shingle document frequencies per hash bin. An extra bin holds the document count."""

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(FREQUENCY_BINS + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in slice_bounds(batch["text"]):
                np.add.at(
                    counts,
                    _get_frequency_bins(
                        count_shingles(batch["text"][chunk], similarity.shingle_words)[
                            0
                        ].values
                    ),
                    1,
                )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    bin_counts = (
        map_tasks(texts.select("text"), count_bins, "bin int, count bigint")
        .groupBy("bin")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(FREQUENCY_BINS + 1)
    frequencies[bin_counts[0].to_numpy()] = bin_counts[1].to_numpy()
    smoothed = frequencies + max(similarity.idf_smoothing * frequencies[-1], 10)
    idf = 1 + np.log(np.maximum(smoothed[-1] / smoothed[:-1], 1))
    return TfidfVectorizer(
        similarity, texts.sparkSession.sparkContext.broadcast(idf.astype(np.float32))
    )


@cache
def _build_random_tables(samples: int) -> tuple[np.ndarray, ...]:
    """Precompute r, beta and ln(c) for every sample. Each table is indexed by different bits of the shingle hash."""
    rng = np.random.RandomState(0)
    shape = (2**_TABLE_BITS, samples)
    draws = (
        rng.gamma(2, size=shape),
        rng.uniform(size=shape),
        np.log(rng.gamma(2, size=shape)),
    )
    return tuple(table.astype(np.float32) for table in draws)


def compute_weighted_minhash(
    shingles: RaggedArray, weights: RaggedArray, samples: int
) -> np.ndarray:
    """Return each vector's signature. A sample hashes the shingle with minimum ln(a) and its quantised log weight t."""
    tables = _build_random_tables(samples)
    columns = np.arange(samples)
    table_indices = [
        shingles.values.view(np.int64) >> 64 - i * _TABLE_BITS & 2**_TABLE_BITS - 1
        for i in (1, 2, 3)
    ]
    log_weights = np.log(weights.values).astype(np.float32)[:, None]
    min_log_a = np.full((len(shingles), samples), np.inf, np.float32)
    sampled_indices, levels = np.zeros((2, len(shingles), samples), np.int64)
    for row, (row_start, row_end) in enumerate(pairwise(shingles.offsets.tolist())):
        for start in range(row_start, row_end, _SAMPLING_ROWS):
            chunk = slice(start, min(start + _SAMPLING_ROWS, row_end))
            r, beta, log_a = (
                table.take(indices[chunk], axis=0)
                for table, indices in zip(tables, table_indices)
            )
            t = np.floor(log_weights[chunk] / r + beta)
            log_a -= r * (t - beta + 1)
            best = log_a.argmin(axis=0)
            is_new_min = log_a[best, columns] < min_log_a[row]
            for dst, src in (
                (min_log_a, log_a[best, columns]),
                (levels, t[best, columns]),
                (sampled_indices, best + start),
            ):
                np.copyto(dst[row], src, "unsafe", is_new_min)
    return mix64(shingles.values[sampled_indices] + levels.view(np.uint64))


def _compute_signatures(weighting: TfidfVectorizer, batch: pa.RecordBatch) -> list:
    """Compute the 128-bit vector digest, shingle count and LSH band keys of each text."""
    bands = weighting.similarity.bands
    band_size = weighting.similarity.band_samples
    shingles, weights = weighting.vectors(batch["text"])
    samples = compute_weighted_minhash(shingles, weights, bands * band_size)
    band_keys = (
        mix64(samples + np.arange(bands * band_size, dtype=np.uint64))
        .reshape(-1, band_size)
        .sum(axis=1)
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[row].tobytes() + weights[row].tobytes())
        for row in range(len(batch))
    ]
    keys_per_text = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1) * bands, band_keys.view(np.int64)
    )
    return [
        *batch.drop_columns("text").columns,
        digests,
        shingles.lengths,
        keys_per_text,
    ]


def _verify_tiles(weighting: TfidfVectorizer, batch: pa.RecordBatch) -> list:
    """Return the probes whose weighted Jaccard similarity to any member of their tile meets the threshold."""
    shingles, weights = weighting.vectors(batch["text"])
    total_weights = np.add.reduceat(weights.values, weights.offsets[:-1])
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    sizes = shingles.lengths
    matched_probes = []
    for tile_start, tile_end in pairwise([*group_starts(batch, _TILE_KEY), len(batch)]):
        members = tile_start + np.flatnonzero(~is_probe[tile_start:tile_end])
        positions = concat_ranges(shingles.offsets[members], sizes[members])
        order = np.argsort(shingles.values[positions], kind="stable")
        member_shingles = shingles.values[positions[order]]
        member_weights = weights.values[positions[order]]
        member_indices = np.repeat(np.arange(len(members)), sizes[members])[order]
        for probe in tile_start + np.flatnonzero(is_probe[tile_start:tile_end]):
            starts = np.searchsorted(member_shingles, shingles[probe])
            counts = np.searchsorted(member_shingles, shingles[probe], "right") - starts
            matches = concat_ranges(starts, counts)
            min_weights = np.minimum(
                member_weights[matches], np.repeat(weights[probe], counts)
            )
            intersections = np.bincount(
                member_indices[matches], min_weights, len(members)
            )
            unions = total_weights[members] + total_weights[probe] - intersections
            if np.any(
                intersections
                >= weighting.similarity.threshold * _TOLERANCE_FACTOR * unions
            ):
                matched_probes.append(probe)
    return [batch[name].to_numpy()[matched_probes] for name in ("node", "label")]


def _verify_candidates(
    probes: DataFrame, members: DataFrame, texts: DataFrame, weighting: TfidfVectorizer
) -> DataFrame:
    """Return the ``probes`` that are near-duplicates of any of the ``members`` with the same ``label``.

    Both inputs also have ``node`` and ``size``. Each label's probes and members are hash-partitioned into blocks,
    and every (probe block, member block) pair forms a tile processed by one task.
    """
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    sides = {"probe_block": col("is_probe"), "member_block": ~col("is_probe")}
    fraction = col("size") / weighting.similarity.tile_shingles
    block_counts = combined.groupBy("label").agg(
        *[
            ceil(F.sum(when(on_side, fraction))).alias(name)
            for name, on_side in sides.items()
        ]
    )
    tiles = join_aggregated(combined, block_counts, ["label"]).join(
        texts.select("node", "text"), "node"
    )
    for name, on_side in sides.items():
        hashed_block = array(pmod(xxhash64("node"), name))
        all_blocks = sequence(lit(0), col(name) - 1)
        tiles = tiles.withColumn(
            name, explode(when(on_side, hashed_block).otherwise(all_blocks))
        )
    return map_groups(
        tiles, _TILE_KEY, partial(_verify_tiles, weighting), "node bigint, label bigint"
    )


def _explode_shingles(weighting: TfidfVectorizer, batch: pa.RecordBatch) -> list:
    shingles, weights = weighting.vectors(batch["text"])
    row_indices = shingles.owners()
    total_weights = np.add.reduceat(weights.values, weights.offsets[:-1])
    metadata = [
        batch[name].to_numpy()[row_indices] for name in ("node", "label", "size")
    ]
    return [
        *metadata,
        total_weights[row_indices],
        shingles.values.view(np.int64),
        weights.values,
    ]


def _prefix_filter(
    texts: DataFrame, weighting: TfidfVectorizer, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return probes and members covering all cross-cluster edges, given texts with a ``node`` and cluster ``label``.

    With shingles sorted rarest first, the overlap of two texts is bounded by the suffix weight (``remains``) of either,
    starting at their rarest common shingle. Shingles found in only one cluster are excluded, so boilerplate alone
    produces no candidates.
    """
    threshold = weighting.similarity.threshold
    overlap_ratio = _TOLERANCE_FACTOR * threshold / (1 + threshold)
    schema = "node bigint, label bigint, size bigint, total double, shingle bigint, weight double"
    postings = scratch.table(
        map_slices(texts, partial(_explode_shingles, weighting), schema)
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("texts"), _has_multiple_values("label").alias("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("texts"), "shingle")
    prefixes = scratch.table(
        join_aggregated(postings, shingle_stats.filter("crosses"), ["shingle"])
        .select(
            "node",
            "label",
            "size",
            "total",
            "shingle",
            F.sum("weight").over(frequency_window).alias("remains"),
        )
        .filter(col("remains") >= _TOLERANCE_FACTOR * threshold * col("total"))
    )
    bounds = struct(
        count("*").alias("texts"),
        col("label"),
        F.min("total").alias("lightest"),
        F.max(col("remains") - overlap_ratio * col("total")).alias("spare"),
        # The lower-weight text of a matching pair must share a larger fraction of its weight, so its prefix is shorter.
        bool_or(col("remains") >= 2 * overlap_ratio * col("total")).alias(
            "can_be_lighter"
        ),
    )
    cluster_bounds = (
        prefixes.groupBy("shingle", "label").agg(bounds.alias("one")).drop("label")
    )
    left, right = col("one"), col("other")
    lighter_bounds = cluster_bounds.filter(left.can_be_lighter).toDF("shingle", "other")
    pairs = join_aggregated(
        cluster_bounds.hint("rebalance"), lighter_bounds, ["shingle"]
    )
    can_match = (left.spare >= overlap_ratio * right.lightest) & (
        right.spare >= overlap_ratio * left.lightest
    )
    smaller = least(left, right).label.alias("label")
    larger = greatest(left, right).label.alias("larger")
    candidate_pairs = scratch.table(
        pairs.filter((left.label != right.label) & can_match)
        .select(smaller, larger)
        .distinct()
    )
    nodes = prefixes.select("node", "label", "size").distinct()
    probes = nodes.join(candidate_pairs, "label").select(
        "node", col("larger").alias("label"), "size"
    )
    return probes, nodes.join(
        candidate_pairs.select(col("larger").alias("label")), "label", "left_semi"
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_connected_components(
    nodes: DataFrame, corpus: DataFrame, weighting: TfidfVectorizer, scratch: Scratch
) -> DataFrame:
    """Find the connected components of the similarity graph over distinct vectors."""
    banded = nodes.select("node", "size", explode("bands").alias("band"))
    # Large buckets pick a different leader per band, so a single outlier cannot leave a cluster unresolved.
    hashed_leader = min_by("node", xxhash64("band", "node"))
    leader = when(count("*") <= _SMALL_BUCKET, F.min("node")).otherwise(hashed_leader)
    leaders = banded.groupBy("band").agg(
        leader.alias("leader"), count("*").alias("members")
    )
    buckets = scratch.table(
        bloom_filtered_join(
            banded,
            scratch.table(leaders.filter("members > 1").drop("members")),
            ["band"],
        )
    )
    candidates = scratch.table(
        nodes.join(buckets.select("node"), "node", "left_semi").select(
            *ROW_KEY, "node", "size"
        )
    )
    texts = scratch.table(
        bloom_filtered_join(corpus, candidates, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("node", "size", "text")
    )

    leader_pairs = buckets.select(
        "node", col("leader").alias("label"), "size"
    ).distinct()
    leader_edges = _verify_candidates(
        leader_pairs.filter("node != label"),
        leader_pairs.filter("node = label"),
        texts,
        weighting,
    )
    components = connected_components(leader_edges, scratch)

    non_leaders = with_labels(buckets.filter("node != leader"), components)
    unresolved_bands = (
        non_leaders.groupBy("band")
        .agg(_has_multiple_values("label").alias("is_open"))
        .filter("is_open")
    )
    unresolved_nodes = scratch.table(
        join_aggregated(non_leaders, unresolved_bands, ["band"])
        .select("node", "label")
        .distinct()
    )
    if unresolved_nodes.isEmpty():
        return components
    probes, members = _prefix_filter(
        texts.join(unresolved_nodes, "node"), weighting, scratch
    )
    return connected_components(
        components.union(_verify_candidates(probes, members, texts, weighting)), scratch
    )


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the materialized result of ``cluster_near_duplicates``, including the row key columns."""
    corpus = documents.select("doc_id", *row_key(), valid_utf8_text().alias("text"))
    with workspace(documents.sparkSession) as scratch:
        weighting = fit_tfidf(corpus, similarity)
        schema = "doc_id bigint, id_key bigint, text_key bigint, digest binary, size bigint, bands array<bigint>"
        signatures = map_slices(corpus, partial(_compute_signatures, weighting), schema)
        # Row IDs are assigned by the task that writes them, so a retry cannot change them after they are read.
        indexed_signatures = scratch.table(
            signatures.withColumn("row", monotonically_increasing_id())
        )
        representative = F.min(
            struct(col("row").alias("node"), *ROW_KEY, "size", "bands")
        ).alias("one_row")
        nodes = scratch.table(
            indexed_signatures.groupBy("digest")
            .agg(representative)
            .select("digest", "one_row.*")
        )
        components = _find_connected_components(nodes, corpus, weighting, scratch)

        labeled = indexed_signatures.drop("size", "bands").join(
            with_labels(nodes.select("digest", "node"), components), "digest"
        )
        labeled = scratch.table(labeled.select("doc_id", *ROW_KEY, "row", "label"))
        canonical_row = F.min(
            struct(isnull("doc_id"), "doc_id", "text_key", "row")
        ).alias("first")
        clusters = labeled.groupBy("label").agg(
            canonical_row, count("*").alias("class_size")
        )
        cluster_cols = (
            col("first.doc_id").alias("class_id"),
            "class_size",
            expr("row = first.row").alias("kept"),
        )
        return materialize(
            join_aggregated(labeled, clusters, ["label"]).select(
                "doc_id", *cluster_cols, *ROW_KEY
            )
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest ID), ``class_size`` and ``kept`` for every input row.

    Exactly one row is kept per cluster, even if rows are duplicated: the one with the lowest ID, nulls last. Matching
    ignores case and whitespace. Texts shorter than a shingle match only if their words are equal, so null and empty
    texts form one cluster. Long texts are not truncated. The threshold is inclusive. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _cluster_documents(documents, similarity).drop(*ROW_KEY)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    duplicates_by_key = (
        _cluster_documents(documents, similarity)
        .filter("class_size > 1")
        .groupBy(*ROW_KEY)
    )
    keep_flags = duplicates_by_key.agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    keys_to_drop = materialize(keep_flags.filter("NOT all_stay"))
    keyed_docs = documents.select(struct("*").alias("document"), *row_key())
    deduplicated = bloom_filtered_join(keyed_docs, keys_to_drop, ROW_KEY, "left_anti")
    keys_to_restore = keys_to_drop.filter("one_stays")
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.union(
            bloom_filtered_join(
                keyed_docs, keys_to_restore, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("document.*")

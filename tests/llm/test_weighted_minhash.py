"""Test near-duplicate clusters against an all-pairs comparison, and MinHash estimates against weighted Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from obsmart.llm.arrays import RaggedArray, mix64
from obsmart.llm.components import connected_components
from obsmart.llm.weighted_minhash import (
    SimilarityConfig,
    compute_weighted_minhash,
    count_shingles,
    drop_near_duplicates,
    fit_tfidf,
    cluster_near_duplicates,
)
from obsmart.sources.scratch import Scratch
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.rows import collect_sorted


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Build variants near the similarity threshold, a transitive chain with dissimilar ends, and boilerplate with varying amounts of unique text."""
    texts = [apply_random_edits(prose(0, 200), seed % 7, seed) for seed in range(60)]
    texts += [
        " ".join(prose(1, 400).split()[start : start + 120])
        for start in range(0, 240, 8)
    ]
    texts += [
        f"{prose(2, 100)} {prose(100 + length, length)}" for length in range(1, 70)
    ]
    texts += [prose(seed, 80) for seed in range(200, 230)]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_all_pairs_connected_components(spark):
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(tile_shingles=600)
    df = create_documents_df(spark, enumerate(texts))
    shingles, weights = fit_tfidf(df, config).vectors(pa.array(texts))
    vectors = [
        Counter(dict(zip(shingles[doc_id].tolist(), weights[doc_id].tolist())))
        for doc_id in range(len(texts))
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (vectors[left] & vectors[right]).total() >= 0.8 * (
            vectors[left] | vectors[right]
        ).total():
            ids_to_merge = cluster_ids[left], cluster_ids[right]
            cluster_ids = [
                min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for cluster_id in cluster_ids
            ]
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert collect_sorted(cluster_near_duplicates(df, config)) == expected
    assert 80 < len(set(cluster_ids)) < 150


def test_weights_increase_with_term_frequency_and_decrease_with_document_frequency(
    spark,
):
    texts = [f"common rare{i}" for i in range(400)]
    tfidf = fit_tfidf(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    _, weights = tfidf.vectors(pa.array(["common", "rare7", "rare7 RARE7"]))
    idf = 1 + np.log(420 / 21)
    assert weights.values == pytest.approx([1, idf, (1 + np.log(2)) * idf])


def test_shingles_do_not_cross_document_boundaries():
    shingles, counts = count_shingles(
        pa.array(["a b c d e f", "", "B c d\ne f", "a b", "x x x x x x x"]), 5
    )
    assert shingles.lengths.tolist() == [2, 1, 1, 1, 1]
    assert shingles[2][0] in shingles[0]
    assert len(set(shingles.values)) == 5
    assert counts.tolist() == [1, 1, 1, 1, 1, 3]


@pytest.mark.parametrize("size", [3, 2500])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    weights = np.random.default_rng(0).uniform(0.5, 9, (2, size))
    shingles = RaggedArray.of_lengths(
        np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2), [size, size]
    )
    left, right = compute_weighted_minhash(
        shingles, RaggedArray(weights.ravel(), shingles.offsets), 1500
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    edge_rows = make_edge_case_rows()
    similar_rows = [
        (1, edge_rows[6][1].upper() + " more"),
        (9999, apply_random_edits(edge_rows[-1][1], 200, 0)),
        (2, "two words"),
        (3, "two others"),
    ]
    df = create_documents_df(spark, [*edge_rows, *similar_rows])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df) == collect_sorted(
        create_documents_df(
            spark,
            [
                edge_rows[0],
                edge_rows[3],
                edge_rows[5],
                *edge_rows[7:],
                similar_rows[0],
                *similar_rows[2:],
            ],
        )
    )


def test_similarity_threshold_is_inclusive(spark):
    # Every word appears in two documents, so all weights are equal. The first two documents share 8 of 10 distinct words.
    texts = ["a b c d e f g h x", "a b c d e f g h y", "x y"]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    assert collect_sorted(clusters_df, "doc_id", "class_id") == [(0, 0), (1, 0), (2, 2)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 130)), (300, 300)]
    with Scratch(spark) as scratch:
        components = collect_sorted(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            )
        )
    assert components == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 130), 200)
    ]

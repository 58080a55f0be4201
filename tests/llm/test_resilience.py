"""Test that multi-stage operators return the same results under executor loss."""

import pytest

from obsmart.llm.weighted_minhash import cluster_near_duplicates
from tests.llm.corpus import create_documents_df, prose
from tests.llm.test_repeats import (
    make_boilerplate_rows,
    assert_word_dedup_matches_reference,
)
from tests.rows import collect_sorted

pytestmark = pytest.mark.usefixtures("losing_executors")


def test_word_dedup_tolerates_executor_loss(spark):
    assert_word_dedup_matches_reference(
        spark, make_boilerplate_rows(), 8, max_suffixes=60
    )


def test_finds_large_near_duplicate_cluster_despite_executor_loss(spark):
    texts = [
        f"{prose(0, 100)} {seed % 2 * seed}" if seed % 3 == 0 else prose(seed, 100)
        for seed in range(300)
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts)).repartition(4)
    )
    assert collect_sorted(clusters_df, "doc_id", "class_id") == [
        (doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(300)
    ]

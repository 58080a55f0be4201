"""Test Bloom-filtered joins against regular joins."""

import pytest

from obsmart.llm import sieve
from tests.rows import collect_sorted


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_join_with_saturated_bloom_filter_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(sieve, "FILTER_WORDS", 4)
    left_df = spark.range(1000).selectExpr("nullif(id, 7) AS key", "id")
    right_df = spark.range(0, 1200, 7).selectExpr("id AS key", "-id AS partner")
    assert collect_sorted(
        sieve.bloom_filtered_join(left_df, right_df, ["key"], how)
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_bloom_filter_separates_unmatched_rows_from_join_candidates(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (1000, 99_000)

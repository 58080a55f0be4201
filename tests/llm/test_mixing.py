"""Test source mixing against hand-computed targets and a sort-based reference sample."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from obsmart.llm.documents import uniform
from obsmart.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.rows import collect_sorted

RECIPE = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)


def test_targets_redistribute_excess_from_capped_sources():
    # Splitting 1,500 words 3:1:2:3 gives "B" 500, capped at 20; null then gets 740, capped at 700; the other two share 780.
    targets = RECIPE.targets({None: 350, "é": 300, "a": 340, "B": 10})
    assert targets == {"B": 20, "a": 260, "é": 520, None: 700}


def test_named_weights_exclude_unlisted_sources():
    assert MixConfig({"a": 1, "b": 3}).targets({"a": 40, "b": 40, "c": 20}) == {
        "a": 25,
        "b": 75,
        "c": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1}).targets({"a": 1})


def test_allocation_matches_reference_pareto_sampling(spark):
    df = create_documents_df(
        spark,
        [
            (doc_id, prose(doc_id, 1 + doc_id % 90), None, "web")
            for doc_id in range(600)
        ],
    )
    random_draws = collect_sorted(
        df.select("doc_id", uniform(lit(0), "doc_id", "text"))
    )
    sizes = {doc_id: 1 + doc_id % 90 for doc_id, _ in random_draws}
    remaining_budget = 0.5 * sum(sizes.values())
    expected = {}
    for doc_id, _ in sorted(
        random_draws,
        key=lambda row: row[1] / (1 - row[1]) / math.log(sizes[row[0]] + 2),
    ):
        expected[doc_id] = 1 + (remaining_budget >= sizes[doc_id] / 2)
        remaining_budget -= sizes[doc_id]
    assert (
        dict(
            collect_sorted(
                allocate_copies(df.repartition(3), RECIPE), "doc_id", "copies"
            )
        )
        == expected
    )
    assert (
        abs(
            sum(expected[doc_id] * size for doc_id, size in sizes.items())
            - 1.5 * sum(sizes.values())
        )
        <= 45
    )


def test_mixed_output_matches_allocation_with_edge_case_rows(spark):
    regular_rows = [
        (doc_id, prose(doc_id, 500), None, ("web", "books", None)[doc_id % 3])
        for doc_id in range(150)
    ]
    df = create_documents_df(spark, [*regular_rows, *make_edge_case_rows()])
    allocations = allocate_copies(df, RECIPE).collect()
    assert len(allocations) == df.count()
    assert all(
        row.taken == row.copies * row.size <= 2 * row.size for row in allocations
    )
    assert [row.copies for row in allocations if row.size == 0] == [0, 0, 0]
    for source in ("web", "books", None):
        source_rows = [row for row in allocations if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    mixed_df = mix_sources(df, RECIPE)
    assert mixed_df.dtypes == df.dtypes
    copy_counts = Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    )
    assert copy_counts == Counter(
        (row.doc_id, row.size) for row in allocations for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    assert allocate_copies(create_documents_df(spark, []), RECIPE).isEmpty()

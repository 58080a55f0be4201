"""Test the quality rules against brute-force and exact results, and the co-trained classifier on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from obsmart.llm.co_training import CoTrainingConfig, score_quality
from obsmart.llm.labels import quality_labels
from obsmart.llm.quality_rules import (
    COUNT_COLUMNS,
    Rule,
    apply_cutoffs,
    binomial_cdf,
    certify_cutoffs,
    judge_quality,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    create_labels_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.rows import collect_sorted


def junk(seed: int, length: int) -> str:
    """Generate low-quality text: symbol-heavy, uppercase or menu-like, depending on the seed."""
    words = prose(seed, length).split()
    return ("$$$ ".join(words), "!! ".join(words).upper(), " | ".join(words))[seed % 3]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
        not base_failed,
    )


def test_metrics_match_brute_force_and_base_rules_apply_without_labels(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    texts = [
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a\tb\nc",
        "x\n\nx\n \n \nx\r\nx",
        "<#> 5% & a|b *$",
    ]
    texts += [
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        half_repeated.replace(prose(2, 30), prose(2, 29)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = judge_quality(
        create_documents_df(spark, rows), create_labels_df(spark, [])
    )
    expected = sort_rows((row[0], *compute_expected_metrics(row[1])) for row in rows)
    assert (
        collect_sorted(result_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept")
        == expected
    )


def test_binomial_cdf_matches_exact_sum(spark):
    cases_df = spark.createDataFrame(
        [(0, 0), (0, 59), (3, 200), (40, 1000), (7, 7)], "k long, n long"
    )
    for k, n, cdf in cases_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        assert cdf == pytest.approx(
            sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)),
            rel=1e-9,
        )


def test_certifies_cutoffs_only_for_strata_with_enough_labels(spark):
    # With four strata, 0.95 ** n must be below 0.05 / 4, which requires 86 good documents (59 with a single stratum).
    good_counts = {"enough": 86, None: 120, "few": 85}
    cases = [
        (prose(seed, 60), stratum, 1)
        for stratum, count in good_counts.items()
        for seed in range(count)
    ]
    cases += [(junk(3 * seed + 2, 60), "tables", 1) for seed in range(100)]
    cases += [
        (junk(seed, 60), stratum, 0)
        for stratum in (*good_counts, "tables")
        for seed in range(9)
    ]
    metrics_df = compute_quality_metrics(
        create_documents_df(
            spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
        ),
        "lang",
    )
    cutoffs_df = certify_cutoffs(
        metrics_df,
        create_labels_df(
            spark, [(doc_id, case[2]) for doc_id, case in enumerate(cases)]
        ),
    )
    assert collect_sorted(cutoffs_df, "stratum", "good_rejected", "bad_kept") == [
        ("enough", 0, 0),
        ("tables", 0, 3),
        (None, 0, 0),
    ]
    rejected = collect_sorted(
        apply_cutoffs(metrics_df, cutoffs_df).filter("NOT kept AND NOT base_failed"),
        "doc_id",
    )
    assert Counter(cases[doc_id][1:] for (doc_id,) in rejected) == {
        ("enough", 0): 9,
        (None, 0): 9,
        ("tables", 0): 6,
    }


def test_ratio_equal_to_cutoff_passes(spark):
    df = create_documents_df(
        spark, [(n_symbols, "#" * n_symbols + prose(0, 64)) for n_symbols in (32, 33)]
    )
    cutoffs_df = spark.createDataFrame([(None, 20)], "stratum string, step int")
    result_df = apply_cutoffs(
        compute_quality_metrics(df, "lang"),
        cutoffs_df,
        [Rule("symbols", "n_symbols", "n_words", 1.0, 0.0)],
    )
    assert collect_sorted(result_df, "doc_id", "failed_rule") == [
        (32, None),
        (33, "symbols"),
    ]


def test_ignores_null_and_conflicting_labels(spark):
    labels_df = create_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (None, 1)]
    )
    assert collect_sorted(quality_labels(labels_df)) == [(1, True), (2, False)]


def test_co_training_corrects_metadata_view_on_unlabeled_sources(spark):
    def make_uppercase_row(doc_id):
        return (
            doc_id,
            prose(doc_id, 80).upper(),
            "aa",
            "labelled farm" if doc_id < 100 else "new farm",
        )

    rows = [
        (
            make_uppercase_row(doc_id)
            if doc_id % 4 == 0
            else (doc_id, prose(doc_id, 80), "aa", "web")
        )
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, prose(doc_id, 80), "aa", "new library")
        for doc_id in range(401, 800, 4)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(100)]
    )

    def count_metadata_errors(rounds):
        scored_rows = score_quality(
            create_documents_df(spark, rows),
            labels_df,
            schedule=CoTrainingConfig(rounds=rounds),
        ).collect()
        assert all(row.kept == (row.doc_id % 4 != 0) for row in scored_rows)
        return sum(
            (row.metadata_score > 0.5) != (row.doc_id % 4 != 0) for row in scored_rows
        )

    assert count_metadata_errors(rounds=0) > 30
    assert count_metadata_errors(rounds=2) == 0


def test_rejects_unlabeled_low_quality_text_and_scores_edge_case_rows(spark):
    rows = [
        (doc_id, (junk if doc_id % 5 == 0 else prose)(doc_id, 40 + doc_id % 200))
        for doc_id in range(600)
    ]
    labels_df = create_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 5 != 0)) for doc_id in range(300)),
            (9004, 1),
            (77777, 0),
        ],
    )
    corpus_df = create_documents_df(spark, [*rows, *make_edge_case_rows()])
    scored_rows = score_quality(
        corpus_df, labels_df, schedule=CoTrainingConfig(max_labelled=200, rounds=1)
    ).collect()
    assert len(scored_rows) == corpus_df.count()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        sum(
            row.kept != (row.doc_id % 5 != 0)
            for row in scored_rows
            if row.doc_id in range(300, 600)
        )
        <= 3
    )


def test_scores_default_to_one_half_without_labels(spark):
    scored_df = score_quality(
        create_documents_df(spark, [(1, "a"), (2, None)]),
        create_labels_df(spark, []),
        schedule=CoTrainingConfig(rounds=1),
    )
    assert collect_sorted(scored_df, "score", "kept") == [(0.5, True)] * 2


@pytest.mark.parametrize("judge", [judge_quality, score_quality])
def test_empty_input_returns_no_rows(spark, judge):
    assert judge(
        create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()

"""Test language identification accuracy on held-out texts and the Bloom filter false positive correction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from obsmart.llm.language_id import (
    LanguageFilters,
    identify_languages,
    keep_known_languages,
    train_language_filters,
)
from tests.llm.corpus import SYLLABLES, create_documents_df, make_edge_case_rows, prose
from tests.rows import collect_sorted

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rows = [
        (seed, prose(seed, 300, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in range(90)
    ]
    mislabeled_row = (90, prose(90, 300, "bb"), "cc")
    return train_language_filters(
        create_documents_df(spark, [*rows, mislabeled_row, *make_edge_case_rows()])
    )


def test_identifies_short_unseen_texts_regardless_of_case_and_label(spark, filters):
    rows = [
        (seed, prose(seed, 4, LANGUAGES[seed % 3]).title() + "!!! 123", "aa")
        for seed in range(300, 600)
    ]
    predictions = collect_sorted(
        identify_languages(create_documents_df(spark, rows), filters)
    )
    assert [language for _, language, _ in predictions] == [
        LANGUAGES[seed % 3] for seed in range(300, 600)
    ]
    assert keep_known_languages(
        create_documents_df(spark, rows), filters
    ).count() == len(rows)
    assert 0.8 < np.mean([score for *_, score in predictions]) <= 1


def test_handles_edge_case_rows(spark, filters):
    mixed_language_text = prose(1, 20_000, "aa") + " " + prose(2, 100_000, "bb")
    df = create_documents_df(
        spark,
        [
            (1, "12 + 34 \U0001f600"),
            (2, "qqq xxx"),
            (3, mixed_language_text),
            *make_edge_case_rows(),
        ],
    )
    predictions = identify_languages(df, filters).collect()
    assert len(predictions) == df.count()
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert [predictions_by_id[doc_id] for doc_id in (1, 9001, 9002, 9003, 2)] == [
        ("und", 0)
    ] * 4 + [("aa", 0)]
    assert predictions_by_id[3][0] == "bb"
    filtered_df = keep_known_languages(df, filters)
    assert filtered_df.dtypes == df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df, "doc_id")] == [
        3,
        9004,
        9004,
        9004,
        9009,
        None,
        None,
    ]


def test_scores_are_corrected_for_false_positives():
    noise = np.random.default_rng(0).integers(0, 2**32, 2**14, np.uint32)
    saturated_filters = LanguageFilters.of({"noise": noise}, slot_bits=14)
    random_text = "".join(
        np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 50_000)
    )
    assert saturated_filters.false_positive_rates[0] > 0.7
    assert saturated_filters.shares(pa.array([random_text]))[0, 0] < 0.05


def test_supports_more_than_eight_languages(spark):
    df = create_documents_df(
        spark,
        [(ord(letter), f"{letter * 3} {letter}z", letter) for letter in "abcdefghijk"],
    )
    predictions_df = identify_languages(df, train_language_filters(df))
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == collect_sorted(
        df, "doc_id", "lang"
    )


def test_untrained_filters_predict_undetermined(spark, filters):
    untrained_filters = train_language_filters(
        create_documents_df(spark, [(1, "text", None)])
    )
    assert collect_sorted(
        identify_languages(create_documents_df(spark, [(1, "text")]), untrained_filters)
    ) == [(1, "und", 0)]
    assert identify_languages(create_documents_df(spark, []), filters).isEmpty()

"""Test URL rules on hand-written cases and the language models against a reference implementation. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from obsmart.llm.queries import URL_RULES
from obsmart.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import sort_rows, prose, add_conflicting_columns
from tests.rows import collect_sorted


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def make_url(seed: int, is_spam: bool) -> str:
    host, path_segment = prose(seed, 2, "bb" if is_spam else "aa").split()
    return f"https://{host}.example/{path_segment}/{seed}"


def create_labeled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, is_rejected boolean")


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    matched_cases = [
        (
            "http://A.Example.NET/en/Page?x=/y#z",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/a://b",
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/\n\U0001f600", "É.org", "/fr/\n\U0001f600", "org/fr/", "allow"),
        ("http://net/" + "é" * 200_000, "net", "/" + "é" * 200_000, "net/", "block"),
    ]
    unmatched_cases = [
        ("http://example.net", "example.net", "", None),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    cases = [
        *enumerate(matched_cases + unmatched_cases),
        (0, matched_cases[0]),
        (None, matched_cases[1]),
    ]
    actual = collect_sorted(
        classify_urls(
            create_pages_df(spark, [(page_id, case[0]) for page_id, case in cases]),
            URL_RULES,
        )
    )
    expected = sort_rows((page_id, *case[1:]) for page_id, case in cases)
    assert [
        row[: len(expected_row)]
        for row, expected_row in zip(actual, expected, strict=True)
    ] == expected
    assert {row[4] for row in actual} == {"allow", "block"}
    assert actual[-2][4:] == ("allow", None, None)


def test_scores_are_witten_bell_log_ratios(spark):
    training_rows = [
        (make_url(seed, seed % 2 == 1), seed % 2 == 1) for seed in range(60)
    ]

    def extract_ngrams(url):
        padded = "\x02\x02" + re.sub("[0-9]", "0", url) + "\x03"
        return [(padded[end - 2 : end], padded[end]) for end in range(2, len(padded))]

    ngram_counts = defaultdict(Counter)
    for url, is_rejected in training_rows:
        for context, char in extract_ngrams(url):
            for start in range(3):
                ngram_counts[is_rejected, context[start:]][char] += 1

    def log_probability(is_rejected, context, char):
        probability = 1 / 256
        for char_counts in (
            ngram_counts[is_rejected, context[start:]] for start in (2, 1, 0)
        ):
            if char_counts.total() >= 3:
                probability = (char_counts[char] + len(char_counts) * probability) / (
                    char_counts.total() + len(char_counts)
                )
        return math.log(probability)

    model = train_url_model(
        create_labeled_urls_df(spark, [*training_rows, (None, True), ("x", None)]),
        order=2,
        held_out=0,
    )
    unseen_df = create_labeled_urls_df(
        spark,
        [
            (make_url(100, False), None),
            (make_url(101, True), None),
            ("\U0001f600?", None),
        ],
    )
    for url, score in collect_sorted(model.score(unseen_df), "url", "log_ratio"):
        log_ratios = [
            log_probability(True, *ngram) - log_probability(False, *ngram)
            for ngram in extract_ngrams(url)
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-5)


def test_model_blocks_unseen_spam_without_python_udfs(spark):
    model = train_url_model(
        create_labeled_urls_df(
            spark,
            [(make_url(seed, seed % 3 == 0), seed % 3 == 0) for seed in range(600)],
        )
    )
    classified_df = classify_urls(
        create_pages_df(
            spark, [(seed, make_url(seed, seed % 2 == 0)) for seed in range(1000, 1200)]
        ),
        {},
        model,
    )
    verdict_counts = Counter(
        (seed % 2 == 0, verdict)
        for seed, verdict in collect_sorted(classified_df, "page_id", "verdict")
    )
    assert verdict_counts[False, "allow"] == 100
    assert verdict_counts[True, "block"] >= 95
    assert not re.search(
        "Python|Arrow|Pandas",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_weak_labels_generalize_to_hosts_without_spam_keywords(spark):
    hosts = [f"{prose(seed, 1)}.example" for seed in range(300)]
    hosts += [f"jackpot-{word}.example" for word in ("casino", "poker")] * 20 + [
        "jackpot-casinos.example"
    ]
    classified_df = classify_urls(
        create_pages_df(
            spark,
            [
                (page_id, f"https://{host}/{page_id}")
                for page_id, host in enumerate(hosts)
            ],
        ),
        {},
    )
    assert collect_sorted(classified_df.where("verdict = 'block'"), "page_id") == [
        (page_id,) for page_id in range(300, 341)
    ]


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    assert classify_urls(create_pages_df(spark, []), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(create_pages_df(spark, []), {"example.net": "block"})

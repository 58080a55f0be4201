"""Test byte- and word-level substring deduplication against brute force, plus the underlying data structures."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsmart.llm.arrays import RaggedArray, WordSpans
from obsmart.llm.run_length_dedup import RunLengthIndex, remove_repeated_bytes
from obsmart.llm.suffix_tree_dedup import internal_nodes, remove_repeated_passages
from obsmart.llm.winnowing import MARKS_SCHEMA, Winnower, merge_marks
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.rows import collect_sorted


def brute_force_remove_repeats(
    texts: Sequence[Sequence], window: int
) -> list[tuple[int, list, list]]:
    """Remove all repeated windows and return each text's original length, removed spans and retained symbols."""
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        keep_mask = [True] * len(text)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                keep_mask[start : start + window] = [False] * window
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not is_kept
        ]
        results.append(
            (
                len(text),
                [(run[0], run[-1] + 1) for run in removed_runs],
                list(compress(text, keep_mask)),
            )
        )
    return results


def collect_results(deduped_df) -> list[tuple]:
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in deduped_df.collect()
    )


def assert_byte_dedup_matches_reference(spark, rows, window, **options):
    expected = brute_force_remove_repeats(
        [(row[1] or "").encode() for row in rows], window
    )
    deduped_df = remove_repeated_bytes(
        create_documents_df(spark, rows), window, **options
    )
    assert collect_results(deduped_df) == sort_rows(
        (row[0], *size_and_spans, bytes(retained))
        for row, (*size_and_spans, retained) in zip(rows, expected)
    )


def assert_word_dedup_matches_reference(spark, rows, window, **options):
    expected = brute_force_remove_repeats(
        [tuple(split_words(row[1])) for row in rows], window
    )
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, **options
    )
    assert collect_results(deduped_df) == sort_rows(
        (row[0], *size_and_spans, " ".join(retained))
        for row, (*size_and_spans, retained) in zip(rows, expected)
    )


def make_threshold_repeat_rows() -> list[tuple]:
    """Build rows with repeats at and just below both thresholds, within and across documents, and in the very long text."""
    passage = prose(1, 120)
    words = prose(2, 69).split()
    texts = [
        *(f"{marker}{passage[:200]}{marker}" for marker in (1, 2)),
        *(f"{marker}{passage[300:499]}{marker}" for marker in (3, 4)),
        *(
            separator.join([marker, *words[:35], marker])
            for marker, separator in (("x", " "), ("y", "\r\n\t"))
        ),
        *(" ".join([marker, *words[35:], marker]) for marker in "xy"),
        f"{prose(3, 50, 'cc')} between {prose(3, 50, 'cc')}",
        *("a" * 200, "b" * 201, "ab " * 35, "cd " * 36, "e f g " * 3000),
        *(prose(4, 60), prose(4, 60)[:150], prose(4, 60)[150:300]),
        prose(9009, 40_000)[32_500:33_500],
        prose(9009, 40_000)[190_000:230_000],
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def make_boilerplate_rows() -> list[tuple]:
    """Build rows that embed slices of one passage in varying contexts, plus random texts with many short repeats."""
    rng = random.Random(0)
    passage = prose(5, 30).split()
    boilerplate_texts = [
        f"{prose(100 + seed, 6)} {' '.join(passage[rng.randrange(6) : rng.randrange(8, 31)])} {prose(seed % 50, 6)}"
        for seed in range(150)
    ]
    return list(
        enumerate(
            [
                *boilerplate_texts,
                *(" ".join(rng.choices("abc", k=60)) for _ in range(30)),
            ]
        )
    )


def test_byte_dedup_removes_all_occurrences_of_repeats(spark):
    assert_byte_dedup_matches_reference(spark, make_threshold_repeat_rows(), 200)


def test_word_dedup_removes_all_occurrences_of_repeats(spark):
    assert_word_dedup_matches_reference(spark, make_threshold_repeat_rows(), 35)


def test_splitting_skewed_anchors_preserves_results(spark):
    assert_byte_dedup_matches_reference(
        spark, make_boilerplate_rows(), 18, shard_bytes=40
    )


@pytest.mark.parametrize(("window", "max_suffixes"), [(8, 2), (8, 60), (13, 4), (1, 2)])
def test_extending_skewed_prefixes_preserves_results(spark, window, max_suffixes):
    assert_word_dedup_matches_reference(
        spark, make_boilerplate_rows(), window, max_suffixes=max_suffixes
    )


def test_merges_overlapping_and_adjacent_marks_per_chunk(spark):
    marks = [
        (1, 1, *span) for span in [(0, 9), (2, 4), (9, 12), (13, 15), (13, 15)]
    ] + [(1, 2, 14, 20)]
    assert collect_sorted(merge_marks(spark.createDataFrame(marks, MARKS_SCHEMA))) == [
        (1, 1, 0, 12),
        (1, 1, 13, 15),
        (1, 2, 14, 20),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_byte_dedup_matches_reference(spark, [], 200)
    assert_word_dedup_matches_reference(spark, [], 35)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rejects_zero_length_window(spark, remove):
    with pytest.raises(ValueError):
        remove(create_documents_df(spark, []), 0)


small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=30
).map(bytes)


@settings(deadline=None)
@given(st.dictionaries(small_alphabet_bytes, st.integers(1, 3), min_size=1, max_size=6))
def test_matching_statistics_equal_longest_repeat_lengths(copy_counts):
    chunks = RaggedArray.of_bytes(pa.array(list(copy_counts)))
    substring_counts = Counter()
    for chunk, n_copies in copy_counts.items():
        substring_counts.update(
            [chunk[start:end] for end in range(len(chunk) + 1) for start in range(end)]
            * n_copies
        )
    expected = [
        sum(
            substring_counts[chunk[start : end + 1]] > 1
            for end in range(start, len(chunk))
        )
        for chunk in copy_counts
        for start in range(len(chunk))
    ]
    index = RunLengthIndex.build(chunks, np.array(list(copy_counts.values())))
    assert index.matching_statistics(chunks.lengths).tolist() == expected


def test_duplicates_increase_run_lengths_but_not_run_count():
    chunks = RaggedArray.of_bytes(pa.array([prose(seed, 40) for seed in range(5)]))
    single_copy_index, multi_copy_index = (
        RunLengthIndex.build(chunks, np.full(5, n_copies)) for n_copies in (1, 10**9)
    )
    assert np.array_equal(multi_copy_index.bounds, single_copy_index.bounds * 2)


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    st.integers(1, 4),
    st.integers(0, 5),
)
def test_winnowing_covers_each_window_once_and_duplicates_share_a_repeated_anchor(
    texts, anchor_length, extra_length
):
    window = anchor_length + extra_length
    keys = dict.fromkeys(["id_key", "text_key"], range(len(texts)))
    batch = pa.RecordBatch.from_pydict(
        {**keys, "copies": [1] * len(texts), "content": texts}
    )
    anchor_counts, anchors_by_window = Counter(), {}
    for columns in Winnower(window, anchor_length).pieces([batch]):
        for text_index, _, _, offset, _, size, anchor_hash, _, extra_occurrences in zip(
            *columns
        ):
            anchor_counts[anchor_hash] += 1 + extra_occurrences
            for start in range(offset, offset + size - window + 1):
                anchors_by_window.setdefault(
                    texts[text_index][start : start + window], []
                ).append(anchor_hash)
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    assert {
        content: len(anchors) for content, anchors in anchors_by_window.items()
    } == window_counts
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] > 1
        for anchors in anchors_by_window.values()
        if len(anchors) > 1
    )


def test_internal_nodes_match_lcp_intervals():
    levels = internal_nodes(np.array([3, 5, 3, 0, 5, 5, 2]), min_depth=3)
    nodes = [
        (depth, start, end)
        for depth, starts, ends in levels
        for start, end in zip(starts, ends)
    ]
    assert nodes == [(3, 0, 3), (5, 1, 2), (5, 4, 6)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "\n", "\x00", "é", "a", "b" * 7, "c" * 61])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    word_hashes = WordSpans.of(RaggedArray.of_bytes(pa.array(texts))).hashes()
    all_words = [word for text in texts for word in split_words(text)]
    assert word_hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(all_words, word_hashes.values)))
        == len(set(all_words))
        == len(set(word_hashes.values))
    )

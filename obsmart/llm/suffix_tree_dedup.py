"""Remove repeated passages using a word-level suffix tree built as independent subtrees (Mansour et al., 2011).

The tree holds the suffixes of the corpus pieces that may contain a repeat (see ``winnowing``). Each suffix is assigned
to a subtree by its shortest prefix that is rare enough for the subtree to fit in a task's memory. Within a subtree, an
internal node at least one window deep represents a right-maximal repeat. If its leaves are preceded by different
words, it is also left-maximal and therefore a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from obsmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    common_prefix_lengths,
    concat_ranges,
    prefix_sums,
    true_runs,
)
from obsmart.llm.documents import words
from obsmart.llm.runtime import map_groups, map_slices, shuffle_partitions, workspace
from obsmart.llm.sieve import bloom_filtered_join
from obsmart.llm.winnowing import (
    MARKS_SCHEMA,
    PIECE_KEY,
    SPANS_TYPE,
    Winnower,
    prepare_texts,
    find_candidates,
    merge_marks,
    with_spans,
    remove_spans,
)
from obsmart.sources.scratch import Scratch

_SPACE = 0x20
_STEM_WORDS = 8
# Approximate number of sampled suffixes needed to detect that a prefix exceeds the subtree capacity.
_SIGHTINGS = 50


def _with_words(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("words", words(col("content").cast("string")))


def _with_suffix_starts(
    pieces: DataFrame, min_words: int, scratch: Scratch
) -> DataFrame:
    """Return the pieces with ``starts``, the offsets of their suffixes that can begin a maximal repeat.

    A branch whose suffixes are all preceded by the same word contains no maximal repeat and is pruned. For a piece
    flagged ``alone``, this applies to every suffix but the first. Other suffixes are checked by their first few words.
    """
    start, prev_word = col("start"), col("before")
    stem_hash = xxhash64(
        "anchor", F.slice("words", start + 1, min(_STEM_WORDS, min_words))
    ).alias("stem")
    prev_word_hash = when(start > 0, xxhash64(get("words", start - 1))).alias("before")
    is_left_diverse = (count(prev_word) < count("*")) | (
        F.min(prev_word) != F.max(prev_word)
    )
    non_singletons = pieces.filter("NOT alone")
    with Scratch(pieces.sparkSession) as temp_scratch:
        all_starts = explode(sequence(lit(0), size("words") - min_words))
        suffixes = _with_words(non_singletons).withColumn("start", all_starts)
        stems = temp_scratch.table(
            suffixes.select(*PIECE_KEY, "copies", "start", stem_hash, prev_word_hash)
        )
        branches = (
            stems.groupBy("stem")
            .agg(((F.sum("copies") > 1) & is_left_diverse).alias("is_built"))
            .filter("is_built")
        )
        candidate_suffixes = bloom_filtered_join(
            stems, temp_scratch.table(branches), ["stem"], "left_semi"
        )
        starts = candidate_suffixes.groupBy(*PIECE_KEY).agg(
            collect_set("start").alias("starts")
        )
        singletons = pieces.filter("alone").withColumn("starts", lit([0]))
        return scratch.table(
            non_singletons.join(starts, PIECE_KEY).unionByName(singletons)
        )


def _explode_suffixes(pieces: DataFrame) -> DataFrame:
    """Return one row per start, with the suffix ``length`` in words and the preceding word in its piece (``before``).

    Every word in a ``label`` is followed by a space, so that sorting by bytes keeps labels with the same words adjacent.
    """
    start = col("start")
    length = size("words") - col("start")
    label = concat_ws(" ", F.slice("words", start + 1, length), lit(""))
    suffix_columns = (
        label.alias("label"),
        length.alias("length"),
        get("words", start - 1).alias("before"),
    )
    return (
        _with_words(pieces)
        .withColumn("start", explode("starts"))
        .select(*PIECE_KEY, "copies", start, *suffix_columns)
    )


def _prefix_hash(depth: Column | int) -> Column:
    return xxhash64(
        call_function("substring_index", col("label"), lit(" "), lit(depth))
    )


def _with_subtrees(
    suffixes: DataFrame, min_words: int, max_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Add the ``subtree`` partition key: the hash of each suffix's shortest prefix that is not hot (over capacity).

    Prefix lengths double up to the window size, then grow one word at a time. Hot prefixes are detected by sampling,
    which affects only how the tree is partitioned, never its contents. A hot prefix at least one window long is itself
    a deep node above the subtrees, so ``known`` records that this many words of its suffixes are repeated.
    """
    suffixes_per_partition = suffixes.count() // shuffle_partitions(
        suffixes.sparkSession
    )
    capacity = max(2, min(max_suffixes, max(suffixes_per_partition, _SIGHTINGS)))
    fraction = min(1.0, _SIGHTINGS / capacity)
    short_hashes = [
        _prefix_hash(2**power) for power in range((min_words - 1).bit_length())
    ]
    window_hash = _prefix_hash(min_words)
    long_hashes = transform(sequence(lit(min_words), "length"), _prefix_hash)
    # Key long prefixes by their window hash, so that a single join finds them all.
    join_keys = concat(
        array(*short_hashes, window_hash),
        array_repeat(window_hash, col("length") - min_words),
    )
    keyed_prefixes = inline(
        arrays_zip(
            join_keys, concat(array(*short_hashes).cast("array<bigint>"), long_hashes)
        )
    ).alias("key", "prefix")
    sample_counts = (
        suffixes.sample(fraction, seed=0)
        .select(keyed_prefixes)
        .groupBy("key", "prefix")
        .count()
    )
    over_capacity = sample_counts.filter(col("count") > capacity * fraction)
    hot_prefixes = scratch.table(
        over_capacity.groupBy("key").agg(collect_list("prefix"))
    )

    joined, subtree_candidates = suffixes, []
    for i, prefix_hash in enumerate([*short_hashes, window_hash]):
        key_column = f"key_{i}"
        hot_column = f"crowded_{i}"
        joined = joined.join(
            hot_prefixes.toDF(key_column, hot_column),
            prefix_hash == col(key_column),
            "left",
        )
        subtree_candidates.append(when(isnull(hot_column), prefix_hash))
    known_length = when(isnull(hot_column), 0).otherwise(
        min_words - 1 + size(array_intersect(long_hashes, hot_column))
    )
    subtree_candidates.append(
        when(col("known") < col("length"), _prefix_hash(col("known") + 1))
    )
    subtree = coalesce(*subtree_candidates, xxhash64(*PIECE_KEY, "start")).alias(
        "subtree"
    )
    return joined.withColumn("known", known_length).select(
        *suffixes.columns, "known", subtree
    )


def _branch_depths(labels: RaggedArray, leaves: np.ndarray) -> np.ndarray:
    """Return the depth, in words, of the lowest common ancestor of each pair of adjacent leaves."""
    starts = labels.offsets[leaves]
    lengths = labels.lengths[leaves]
    lcp_bytes = common_prefix_lengths(
        labels.values, starts[:-1], starts[1:], np.minimum(lengths[:-1], lengths[1:])
    )
    spaces = np.flatnonzero(labels.values == _SPACE)
    return np.searchsorted(spaces, starts[1:] + lcp_bytes) - np.searchsorted(
        spaces, starts[1:]
    )


def internal_nodes(
    branch_depths: np.ndarray, min_depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (depth, first leaves, last leaves) for the internal nodes at each level, starting at ``min_depth``."""
    for depth in np.unique(branch_depths[branch_depths >= min_depth]):
        first_leaves, last_leaves = true_runs(branch_depths >= depth)
        branch_counts = prefix_sums(branch_depths == depth)
        is_branching = branch_counts[last_leaves] > branch_counts[first_leaves]
        yield depth, first_leaves[is_branching], last_leaves[is_branching]


def _mark_maximal_repeats(min_words: int, suffixes: pa.RecordBatch) -> list:
    """Build the subtrees for a batch of suffixes and mark the longest maximal repeat starting at each leaf."""
    sort_order = pc.sort_indices(suffixes["label"]).to_numpy().astype(np.int64)
    # Cap copies at two: further copies would only add leaves to the node created by the second.
    leaves = np.repeat(
        sort_order, np.minimum(suffixes["copies"].to_numpy()[sort_order], 2)
    )
    prev_words = suffixes["before"].take(leaves)
    change_counts = prefix_sums(
        pc.not_equal(prev_words[1:], prev_words[:-1])
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    repeat_lengths = np.zeros(len(suffixes), np.int64)
    for depth, first_leaves, last_leaves in internal_nodes(
        _branch_depths(RaggedArray.of_bytes(suffixes["label"]), leaves), min_words
    ):
        is_maximal = change_counts[last_leaves] > change_counts[first_leaves]
        repeat_lengths[
            leaves[
                concat_ranges(
                    first_leaves[is_maximal],
                    (last_leaves - first_leaves + 1)[is_maximal],
                )
            ]
        ] = depth
    repeat_lengths = np.maximum(repeat_lengths, suffixes["known"].to_numpy())
    repeat_rows = np.flatnonzero(repeat_lengths)
    starts = suffixes["start"].to_numpy()[repeat_rows]
    return [
        *(suffixes[name].take(repeat_rows) for name in PIECE_KEY),
        starts,
        starts + repeat_lengths[repeat_rows],
    ]


def _remove_spans(batch: pa.RecordBatch) -> list:
    word_spans = WordSpans.of(RaggedArray.of_bytes(batch["content"]))
    kept_indices, spans = remove_spans(
        RaggedArray(np.arange(len(word_spans.starts)), word_spans.offsets),
        batch["spans"],
    )
    # Gaps and words alternate, so after splitting at every word boundary, word i is segment 2 * i + 1.
    segments = RaggedArray(
        word_spans.data,
        np.append(0, np.column_stack([word_spans.starts, word_spans.ends])),
    ).to_binary()
    words_per_text = pa.LargeListArray.from_arrays(
        kept_indices.offsets, segments.take(2 * kept_indices.values + 1)
    )
    cleaned = pc.binary_join(words_per_text, pa.scalar(b" ", pa.large_binary()))
    return [batch["doc_id"], np.diff(word_spans.offsets), spans, cleaned]


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 35, max_suffixes: int = 100_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_words``, the maximal ``removed`` spans (word offsets, end
    exclusive) and the ``kept`` words joined by spaces. Words are compared without normalization, ignoring the whitespace
    between them. All occurrences are removed, including those within one document. Nothing is removed from null, empty
    or short texts. Rows with a null or duplicate id are treated as separate documents, so a duplicate row is handled
    like any other copy. Long texts are scanned in blocks, and a subtree is limited to roughly ``max_suffixes``
    suffixes. Other columns are ignored, and empty input produces empty output.
    """
    winnower = Winnower(min_words, anchor=(min_words + 2) // 3, by_words=True)
    texts = prepare_texts(documents)
    with workspace(documents.sparkSession) as scratch:
        candidates = find_candidates(texts, winnower, scratch)
        suffixes = _explode_suffixes(
            _with_suffix_starts(candidates.pieces, min_words, scratch)
        )
        keyed_suffixes = _with_subtrees(suffixes, min_words, max_suffixes, scratch)
        marks = map_groups(
            keyed_suffixes,
            ["subtree"],
            partial(_mark_maximal_repeats, min_words),
            MARKS_SCHEMA,
            "label",
        )
        marked = with_spans(texts, candidates.spans(scratch.table(merge_marks(marks))))
    cleaned = map_slices(
        marked,
        _remove_spans,
        f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, kept binary",
        "content",
    )
    return cleaned.withColumn("kept", col("kept").cast("string"))

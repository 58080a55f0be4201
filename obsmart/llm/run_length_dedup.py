"""Remove long repeated byte strings using run-length indexes (Gagie, Navarro and Prezza, 2020).

Spark partitions the corpus pieces into shards so that identical windows are co-located (see ``winnowing``). Each shard
is indexed with a run-length encoded Burrows-Wheeler transform (BWT) that samples the suffix array only at run
boundaries. Duplicates only lengthen runs, so the index of a piece with a million copies is no larger than that of one.
Each piece is then scanned backwards through the index to compute its matching statistics, and long matches are marked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from obsmart.llm.arrays import (
    RaggedArray,
    common_prefix_lengths,
    merge_spans,
    run_starts,
    prefix_sums,
)
from obsmart.llm.documents import ROW_KEY
from obsmart.llm.runtime import map_groups, map_slices, workspace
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

# Two ranks and a position must fit in one sort key, which limits a slice of shards to 2 ** 21 symbols.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**19
# Small shards are batched into an index of about this size, so that random reads stay within the CPU cache.
_INDEX_BYTES = 2**18
_SEPARATOR, _FIRST_BYTE = 0, 1


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols) > 0)
    bits = int(codes[-1]).bit_length()
    depth = 2 * _POSITION_BITS // bits
    padded = np.pad(codes.take(symbols), (0, depth))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys <<= bits
        keys |= padded[shift : shift + size]
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = tied = np.arange(size)
    while len(tied):
        packed = np.sort(keys << _POSITION_BITS | tied)
        order[rows] = tied = packed & (1 << _POSITION_BITS) - 1
        packed >>= _POSITION_BITS
        is_first = np.ones(len(tied) + 1, bool)
        np.not_equal(packed[1:], packed[:-1], out=is_first[1:-1])
        ranks[tied] = group_ranks = np.maximum.accumulate((rows + 1) * is_first[:-1])
        unresolved = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] << _POSITION_BITS | ranks.take(
            tied + depth, mode="clip"
        )
        depth *= 2
    return order


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of a set of pieces and their duplicates. Its size is proportional to the number of runs.

    Run ``i`` covers rows ``bounds[i]:bounds[i + 1]``, and LF-mapping (one step backwards in the text) adds ``shifts[i]``
    to each. The run's first and last rows get new neighbours in that step, from the nearest runs of the same symbol,
    with longest common prefix (LCP) lengths ``above[i]`` and ``below[i]``. Piece ``j`` ends at row ``end_rows[j]``.
    """

    bounds: np.ndarray
    shifts: np.ndarray
    above: np.ndarray
    below: np.ndarray
    end_rows: np.ndarray

    @classmethod
    def build(cls, pieces: RaggedArray, copy_counts: np.ndarray) -> RunLengthIndex:
        """Build an index of distinct byte pieces. Copy counts are capped at two, since more cannot change any match."""
        symbols = np.insert(
            pieces.values.astype(np.uint16) + _FIRST_BYTE,
            pieces.offsets[1:],
            _SEPARATOR,
        )
        suffixes = _suffix_array(symbols)
        first_rows = prefix_sums(
            np.repeat(np.minimum(copy_counts, 2).astype(np.int8), pieces.lengths + 1)[
                suffixes
            ]
        )
        bwt = symbols[suffixes - 1]
        run_offsets = np.append(run_starts(bwt), len(symbols))
        run_symbols = bwt[run_offsets[:-1]]
        bounds = first_rows[run_offsets]
        first_samples = suffixes[run_offsets[:-1]]
        last_samples = suffixes[run_offsets[1:] - 1]

        by_symbol = np.argsort(run_symbols, kind="stable")
        shifts = -bounds[:-1]
        shifts[by_symbol] += prefix_sums(np.diff(bounds)[by_symbol])[:-1]
        same_symbol = np.flatnonzero(np.diff(run_symbols[by_symbol]) == 0)
        prev_runs = by_symbol[same_symbol]
        next_runs = by_symbol[same_symbol + 1]
        left = last_samples[prev_runs]
        right = first_samples[next_runs]
        lcp_above, lcp_below = np.zeros((2, len(run_symbols)), np.int32)
        lcp_above[next_runs] = lcp_below[prev_runs] = 1 + common_prefix_lengths(
            symbols, left, right, len(symbols) - np.maximum(left, right)
        )
        # Separators sort first, so the first suffixes are the ends of the pieces.
        return cls(
            bounds,
            shifts,
            lcp_above,
            lcp_below,
            first_rows[np.argsort(suffixes[: len(pieces)])],
        )

    def matching_statistics(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte of the indexed pieces.

        All pieces are scanned together from their last byte to their first, each tracking its LCP with the rows
        above and below its current row. A match never extends past the end of a piece.
        """
        longest_first = np.argsort(-lengths)
        ends = np.cumsum(lengths)[longest_first]
        rows = self.end_rows[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        )
        lcp_above = lcp_below = np.zeros(len(lengths), np.int32)
        match_lengths = np.empty(lengths.sum(), np.int32)
        # Precompute tables so that the scan needs one lookup for a row's run and one for all of that run's fields.
        row_to_run = np.repeat(
            np.arange(len(self.shifts), dtype=np.int32), np.diff(self.bounds)
        )
        run_fields = (
            self.bounds[:-1],
            self.bounds[1:] - 1,
            self.shifts,
            self.above,
            self.below,
        )
        runs = np.stack(run_fields, axis=1, dtype=np.int32)
        for bytes_scanned, num_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:num_active]
            first_row, last_row, shift, new_lcp_above, new_lcp_below = runs.take(
                row_to_run.take(rows), axis=0
            ).T
            lcp_above = np.where(
                rows == first_row, new_lcp_above, lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                rows == last_row, new_lcp_below, lcp_below[:num_active] + 1
            )
            match_lengths[ends[:num_active] - bytes_scanned] = np.minimum(
                np.maximum(lcp_above, lcp_below), bytes_scanned
            )
            rows = rows + shift
        return match_lengths


def _mark_long_matches(min_bytes: int, shard: pa.RecordBatch) -> list:
    pieces = RaggedArray.of_bytes(shard["content"])
    match_lengths = RunLengthIndex.build(
        pieces, shard["copies"].to_numpy()
    ).matching_statistics(pieces.lengths)
    positions = np.flatnonzero(match_lengths >= min_bytes)
    # Pad each piece by one position so that its last match is not merged with the next piece's first.
    padded_offsets = pieces.offsets + np.arange(len(pieces) + 1)
    starts = positions + np.repeat(
        np.arange(len(pieces)), np.diff(np.searchsorted(positions, pieces.offsets))
    )
    starts, ends = merge_spans(starts, starts + match_lengths[positions])
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return [
        *(shard[name].take(rows) for name in PIECE_KEY),
        starts - padded_offsets[rows],
        ends - padded_offsets[rows],
    ]


def _repeated_spans(
    texts: DataFrame, winnowers: Sequence[Winnower], shard_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the text spans covered by repeated windows.

    An anchor in boilerplate can have more distinct contexts than fit in a shard. Its pieces are then treated as a
    separate corpus and split recursively with longer anchors. The longest anchor is the full window, which has no context.
    """
    winnower, *remaining_winnowers = winnowers
    candidates = find_candidates(texts, winnower, scratch)
    is_oversized = (col("anchor_bytes") > shard_bytes) & lit(bool(remaining_winnowers))
    pieces = candidates.pieces.select(
        *PIECE_KEY, "copies", "content", is_oversized.alias("is_crowded")
    )
    mark_matches = partial(_mark_long_matches, winnower.window)
    marks = scratch.table(
        map_groups(
            pieces.filter("NOT is_crowded"),
            ["anchor"],
            mark_matches,
            MARKS_SCHEMA,
            "content",
            _INDEX_BYTES,
        )
    )
    oversized = pieces.filter("is_crowded").withColumnsRenamed(
        dict(zip(PIECE_KEY, ROW_KEY))
    )
    if not oversized.isEmpty():
        marks = marks.union(
            scratch.table(
                merge_marks(
                    _repeated_spans(
                        oversized, remaining_winnowers, shard_bytes, scratch
                    )
                )
            )
        )
    return candidates.spans(marks)


def _remove_spans(batch: pa.RecordBatch) -> list:
    texts = RaggedArray.of_bytes(batch["content"])
    cleaned, spans = remove_spans(texts, batch["spans"])
    return [batch["doc_id"], texts.lengths, spans, cleaned.to_binary()]


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**16
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte offsets, end
    exclusive) and the ``kept`` bytes, which may begin or end inside a multi-byte character. All occurrences are removed,
    including overlapping ones and those within one document; matches never cross documents. Nothing is removed from
    null, empty or short texts. Rows with a null or duplicate id are treated as separate documents, so a duplicate row
    is handled like any other copy. Long texts are scanned in blocks, and an anchor's shard holds at most
    ``shard_bytes``. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_bytes <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(f"need 0 < min_bytes <= shard_bytes <= {MAX_SHARD_BYTES}")
    anchor_sizes = sorted(
        {max(1, min_bytes // 6), min_bytes - min_bytes // 8, min_bytes}
    )
    winnowers = [Winnower(min_bytes, anchor_size) for anchor_size in anchor_sizes]
    texts = prepare_texts(documents)
    with workspace(documents.sparkSession) as scratch:
        marked = with_spans(
            texts, _repeated_spans(texts, winnowers, shard_bytes, scratch)
        )
    return map_slices(
        marked,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary",
        "content",
    )

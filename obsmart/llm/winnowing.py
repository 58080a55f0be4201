"""Winnowing-based candidate generation that shuffles only the parts of a corpus that may share a long substring.

A window is a fixed number of consecutive symbols (bytes or words). Its anchor is the minimum hash of its shorter
substrings (Schleimer, Wilkerson and Aiken, 2003), so equal windows have equal anchors. A piece is a span of text
whose windows all share one anchor, and every window belongs to exactly one piece. A piece whose anchor occurs only
once in the corpus therefore cannot contain a duplicate window, and is never read again. Nothing else is pruned.

Pieces are deduplicated by anchor and 64-bit fingerprint: one representative is fetched, along with its copy count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    first,
    lit,
    struct,
)

from obsmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    merge_spans,
    concat_ranges,
    run_starts,
    prefix_sums,
    mix64,
)
from obsmart.llm.documents import ROW_KEY, row_key, text_or_empty
from obsmart.llm.runtime import map_tasks, slice_bounds
from obsmart.llm.sieve import bloom_filtered_join
from obsmart.operators.skew import join_aggregated
from obsmart.sources.scratch import Scratch, materialize

PIECE_KEY = ["anchor", "fingerprint"]
MARKS_SCHEMA = "anchor bigint, fingerprint bigint, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_PIECES_SCHEMA = (
    "id_key bigint, text_key bigint, copies bigint, offset int, first_byte int, n_bytes int, "
    "anchor bigint, fingerprint bigint, loops boolean"
)
_BLOCK_WINDOWS, _BLOCK_PIECES = 2**15, 2**12
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class Winnower:
    """Splits texts into pieces. ``window`` and ``anchor`` are lengths in bytes, or in words if ``by_words`` is set."""

    window: int
    anchor: int
    by_words: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window must have at least one symbol, and no fewer than its anchor"
            )

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield each piece's location, hashes and ``loops`` flag (whether its anchor repeats within the piece)."""
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in slice_bounds(batch["content"])
        ):
            texts = RaggedArray.of_bytes(batch["content"])
            words = WordSpans.of(texts) if self.by_words else None
            symbols = words.hashes() if words else texts
            for block_start in range(
                0, len(symbols.values) - self.window + 1, _BLOCK_WINDOWS
            ):
                rows, starts, ends, *metadata = self._cut_block(symbols, block_start)
                byte_starts, byte_ends = (
                    (words.starts[starts], words.ends[ends - 1])
                    if words
                    else (starts, ends)
                )
                location = [
                    starts - symbols.offsets[rows],
                    byte_starts - texts.offsets[rows],
                    byte_ends - byte_starts,
                ]
                yield [
                    *(batch[name].to_numpy()[rows] for name in (*ROW_KEY, "copies")),
                    *location,
                    *metadata,
                ]

    def _cut_block(
        self, symbols: RaggedArray, block_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the pieces for windows starting in one block, as (row, start, end, anchor, fingerprint, loops)."""
        block = symbols.values[
            block_start : block_start + _BLOCK_WINDOWS + self.window - 1
        ]
        powers, inv_powers = (
            _powers(base, _BLOCK_WINDOWS + self.window)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_hashes = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            (block if self.by_words else _BYTE_HASHES.take(block))
            * powers[: len(block)],
            out=prefix_hashes[1:],
        )
        hashes = (
            prefix_hashes[self.anchor :] - prefix_hashes[: -self.anchor]
        ) * inv_powers[: len(prefix_hashes) - self.anchor]
        hashes_per_window = self.window - self.anchor + 1
        anchors = _sliding_minimum(hashes, hashes_per_window)

        text_offsets = symbols.offsets - block_start
        text_boundaries = np.concatenate(
            [text_offsets, text_offsets - self.window + 1]
        ).clip(0, len(anchors))
        splits = np.union1d(run_starts(anchors), text_boundaries)
        rows = np.searchsorted(text_offsets, splits[:-1], "right") - 1
        within_text = splits[:-1] + self.window <= text_offsets[rows + 1]
        rows = rows[within_text]
        starts = splits[:-1][within_text]
        stops = splits[1:][within_text]
        # A piece with two equal windows is periodic: its anchor stays the same after one occurrence leaves the window.
        anchor_repeats = np.flatnonzero(
            (anchors[:-1] == hashes[: len(anchors) - 1]) & (anchors[:-1] == anchors[1:])
        )
        has_repeat = np.searchsorted(anchor_repeats, stops - 1) > np.searchsorted(
            anchor_repeats, starts
        )

        # Only periodic text keeps an anchor for more than hashes_per_window windows; split such runs to cap piece size.
        piece_counts = -((starts - stops) // hashes_per_window)
        run_indices = np.repeat(np.arange(len(starts)), piece_counts)
        starts = starts[run_indices] + hashes_per_window * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        ends = (
            np.minimum(starts + hashes_per_window, stops[run_indices]) + self.window - 1
        )
        fingerprints = (prefix_hashes[ends] - prefix_hashes[starts]) * inv_powers[
            starts
        ]
        piece_keys = anchors[starts].view(np.int64), fingerprints.view(np.int64)
        return (
            rows[run_indices],
            starts + block_start,
            ends + block_start,
            *piece_keys,
            has_repeat[run_indices],
        )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Prepare documents for ``find_candidates`` with a row key, UTF-8 ``content`` and a ``copies`` count."""
    content = text_or_empty().cast("binary").alias("content")
    return documents.select(
        "doc_id", *row_key(), content, lit(1).cast("bigint").alias("copies")
    )


@dataclass(frozen=True)
class Candidates:
    """The distinct ``pieces`` that may contain a duplicate window, and all their ``occurrences`` in the texts.

    Each piece has ``content``, ``copies`` and ``anchor_bytes`` (the total size of all distinct pieces with its anchor).
    ``alone`` is true if its windows can recur only in its own copies, at the same offset.
    """

    pieces: DataFrame
    occurrences: DataFrame

    def spans(self, piece_spans: DataFrame) -> DataFrame:
        """Map piece-relative spans to offsets in every text that contains the piece."""
        shifted = [(col("offset") + col(name)).alias(name) for name in ("start", "end")]
        return self.occurrences.join(piece_spans, PIECE_KEY).select(*ROW_KEY, *shifted)


def merge_marks(piece_spans: DataFrame) -> DataFrame:
    """Merge each piece's overlapping or adjacent spans to minimize fan-out when joining to its occurrences."""
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        piece_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        piece_spans.toDF(*PIECE_KEY, "start", "end")
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(piece_window))
        .groupBy(*PIECE_KEY, "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps")
    )


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the requested pieces in bounded chunks, deduplicating each batch of texts by row key."""
    for batch in (
        batch[chunk] for batch in batches for chunk in slice_bounds(batch["content"])
    ):
        keys = np.column_stack([batch[name].to_numpy() for name in ROW_KEY])
        distinct_rows = batch.take(np.unique(keys, axis=0, return_index=True)[1])
        texts, requested = (
            RaggedArray.of_bytes(distinct_rows["content"]),
            distinct_rows["wanted"].flatten(),
        )
        text_starts = texts.offsets[
            pc.list_parent_indices(distinct_rows["wanted"]).to_numpy()
        ]
        for chunk in (
            slice(start, start + _BLOCK_PIECES)
            for start in range(0, len(requested), _BLOCK_PIECES)
        ):
            byte_starts, sizes, *metadata = requested[chunk].flatten()
            positions = concat_ranges(
                text_starts[chunk] + byte_starts.to_numpy(), sizes.to_numpy()
            )
            yield [
                *metadata,
                RaggedArray.of_lengths(
                    texts.values[positions], sizes.to_numpy()
                ).to_binary(),
            ]


def find_candidates(
    texts: DataFrame, winnower: Winnower, scratch: Scratch
) -> Candidates:
    """Count anchors across all texts and fetch one copy of every piece whose anchor occurs more than once."""
    with Scratch(texts.sparkSession) as temp_scratch:
        pieces = temp_scratch.table(
            map_tasks(
                texts.select(*ROW_KEY, "copies", "content"),
                winnower.pieces,
                _PIECES_SCHEMA,
            )
        )
        anchor_count = F.sum(col("copies") + col("loops").cast("int")).alias(
            "sightings"
        )
        repeated_anchors = (
            pieces.groupBy("anchor")
            .agg(anchor_count)
            .filter("sightings > 1")
            .select("anchor")
        )
        occurrences = scratch.table(
            join_aggregated(pieces, repeated_anchors, ["anchor"], "left_semi")
        )

        first_location = [
            first(name).alias(name) for name in (*ROW_KEY, "first_byte", "n_bytes")
        ]
        totals = [F.sum("copies").alias("copies"), bool_or("loops").alias("loops")]
        distinct_pieces = temp_scratch.table(
            occurrences.groupBy(*PIECE_KEY).agg(*totals, *first_location)
        )
        anchor_sizes = distinct_pieces.groupBy("anchor").agg(
            F.sum("n_bytes").alias("anchor_bytes")
        )
        is_isolated = ((col("anchor_bytes") == col("n_bytes")) & ~col("loops")).alias(
            "alone"
        )
        piece = struct(
            "first_byte", "n_bytes", *PIECE_KEY, "copies", "anchor_bytes", is_isolated
        )
        by_text = join_aggregated(distinct_pieces, anchor_sizes, ["anchor"]).groupBy(
            *ROW_KEY
        )
        requested = temp_scratch.table(by_text.agg(collect_list(piece).alias("wanted")))

        schema = "anchor bigint, fingerprint bigint, copies bigint, anchor_bytes bigint, alone boolean, content binary"
        sources = bloom_filtered_join(
            texts.select(*ROW_KEY, "content"), requested, ROW_KEY
        )
        return Candidates(
            scratch.table(map_tasks(sources, _extract_pieces, schema)), occurrences
        )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``content`` and ``spans`` (null if none) for every text. Spans are materialized eagerly."""
    spans_by_text = materialize(
        spans.groupBy(*ROW_KEY).agg(collect_set(struct("start", "end")).alias("spans"))
    )
    return bloom_filtered_join(texts, spans_by_text, ROW_KEY, "left").select(
        "doc_id", "content", "spans"
    )


def remove_spans(
    texts: RaggedArray, spans: pa.ListArray
) -> tuple[RaggedArray, pa.ListArray]:
    """Remove the spans from each text, returning the remaining symbols and the merged spans."""
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    # Leave a gap after each text so that spans cannot merge across text boundaries.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_spans(
        *(
            padded_offsets[rows] + bound.to_numpy()
            for bound in spans.flatten().flatten()
        )
    )
    rows, span_offsets = np.searchsorted(
        padded_offsets, starts, "right"
    ) - 1, np.searchsorted(starts, padded_offsets)
    run_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(texts.values),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining = RaggedArray(
        texts.values[keep_mask],
        texts.offsets - prefix_sums(ends - starts)[span_offsets],
    )
    merged = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return remaining, pa.ListArray.from_arrays(span_offsets, merged)

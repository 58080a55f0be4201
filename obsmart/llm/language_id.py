"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are packed with
one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of the matching languages. Hits are
counted per language for each text and corrected for expected false positives. The highest-scoring language is the
prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from obsmart.llm.arrays import RaggedArray, concat_ranges, run_starts
from obsmart.llm.documents import valid_utf8_text
from obsmart.llm.runtime import map_tasks, prepare_workers, slice_bounds, workspace

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
SLOT_BITS = 22
# Each group of eight languages uses 2 ** SLOT_BITS bytes, so this caps the broadcast filters at 128 MB.
MAX_LANGUAGES = 256

_SPACE = 0x20
# Non-ASCII bytes count as letters; ASCII digits, punctuation and whitespace are word separators.
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
# Odd multipliers: one for the incremental n-gram hash, and one per Bloom filter hash function.
_ROLL = 0x01000193
_PROBES = (0x9E3779B1, 0x85EBCA6B)
_MASK_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COUNT_SLICE_BYTES = 2**21


def _hash_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield 32-bit n-gram hashes for each n-gram size, after lowercasing and padding words with single spaces."""
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    letters = _LETTERS_ONLY.take(padded.values)
    is_extra_space = letters == _SPACE
    is_extra_space[1:] &= letters[:-1] == _SPACE
    is_extra_space[padded.offsets[:-1]] = False
    cleaned = RaggedArray(letters, padded.offsets).without(
        np.flatnonzero(is_extra_space)
    )
    hashes = np.zeros(len(cleaned.values), np.uint32)
    for size in range(1, max(NGRAM_BYTES) + 1):
        hashes = (hashes ^ np.roll(cleaned.values, 1 - size)) * _ROLL
        if size in NGRAM_BYTES:
            n_partial = np.minimum(cleaned.lengths, size - 1)
            yield RaggedArray(hashes, cleaned.offsets).without(
                concat_ranges(cleaned.offsets[1:] - n_partial, n_partial)
            )


def _bloom_slots(ngram_hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    mixed = ngram_hashes ^ (ngram_hashes >> 15)
    return [(mixed * multiplier) >> (32 - slot_bits) for multiplier in _PROBES]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters ordered by training text volume. Bit ``i % 8`` of ``planes[i // 8]`` is for ``languages[i]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    slot_bits: int

    @classmethod
    def of(cls, ngrams: dict[str, np.ndarray], slot_bits: int) -> LanguageFilters:
        """Build the filters from each language's n-gram hashes."""
        planes = np.zeros((-(-len(ngrams) // 8), 2**slot_bits), np.uint8)
        fp_rates = np.zeros(len(ngrams))
        for lang_idx, hashes in enumerate(ngrams.values()):
            plane = planes[lang_idx // 8]
            bit = np.uint8(1 << lang_idx % 8)
            for slots in _bloom_slots(hashes, slot_bits):
                plane[slots] |= bit
            fp_rates[lang_idx] = (
                np.count_nonzero(plane & bit) / (len(plane) + 1)
            ) ** len(_PROBES)
        return cls(list(ngrams), planes, fp_rates, slot_bits)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), 8 * len(self.planes)))
        totals = np.zeros((len(texts), 1))
        for ngrams in _hash_ngrams(texts):
            probe_slots = _bloom_slots(ngrams.values, self.slot_bits)
            totals[:, 0] += ngrams.lengths
            for i, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(
                    [plane.take(slots) for slots in probe_slots]
                )
                hits[:, 8 * i : 8 * i + 8] += (
                    RaggedArray(masks, ngrams.offsets).histograms(256) @ _MASK_BITS
                )
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)
        return (
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``. ``text`` must be non-null."""
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prepare_workers(spark)
        broadcast_filters = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            filters = broadcast_filters.value
            scores = np.concatenate(
                [filters.shares(texts[bounds]) for bounds in slice_bounds(texts)]
            )
            predictions = pa.array(filters.languages).take(scores.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, scores.max(axis=1)], ["lang_pred", "score"]
            )

        return when(text.rlike(r"\p{L}"), predict_language(text)).otherwise(
            undetermined
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunks = (
                texts[bounds] for bounds in slice_bounds(texts, _COUNT_SLICE_BYTES)
            )
            partial_counts = [
                np.unique(ngrams.values, return_counts=True)
                for chunk in chunks
                for ngrams in _hash_ngrams(chunk)
            ]
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            order = np.argsort(ngrams, kind="stable")
            group_starts = run_starts(ngrams[order])
            totals = np.add.reduceat(counts[order], group_starts)
            yield [
                pa.repeat(language, len(group_starts)),
                ngrams[order[group_starts]].view(np.int32),
                totals,
            ]


def train_language_filters(
    documents: DataFrame,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.1,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Build filters of characteristic n-grams from the full text of all documents with a non-null ``lang``.

    An n-gram's rate within a language must be at least ``min_rate``, which caps each filter at 1 / ``min_rate``
    n-grams. It must also reach ``min_relative_rate`` times its highest rate in any language, which excludes n-grams
    from quotations and mislabelled documents.
    """
    labelled = documents.filter(isnotnull("lang")).select(
        "lang", valid_utf8_text().alias("text")
    )
    with workspace(documents.sparkSession) as scratch:
        partial_counts = map_tasks(
            labelled, _count_ngrams, "lang string, gram int, count bigint"
        )
        counts = scratch.table(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = [
            row.lang
            for row in totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
        rate = col("count") / col("total")
        frequent = counts.join(broadcast(totals), "lang").filter(rate >= min_rate)
        relative_rate = (rate / F.max(rate).over(Window.partitionBy("gram"))).alias(
            "relative_rate"
        )
        selected = frequent.select("lang", "gram", relative_rate).filter(
            col("relative_rate") >= min_relative_rate
        )
        profiles = (
            selected.groupBy("lang").agg(collect_list("gram").alias("grams")).toArrow()
        )
    ngrams = dict(zip(profiles["lang"].to_pylist(), profiles["grams"]))
    ordered_ngrams = {
        lang: ngrams[lang].values.to_numpy().view(np.uint32)
        for lang in languages
        if lang in ngrams
    }
    return LanguageFilters.of(ordered_ngrams, slot_bits)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, based only on its full text.

    The score is the fraction of the text's n-grams found in the predicted language. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the filters contain no languages. Ties go to the language
    with more training text. Ids may be null or duplicated. Other columns are ignored, and empty input produces empty
    output.
    """
    prediction = filters.prediction(documents.sparkSession, valid_utf8_text())
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def keep_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Filter to rows whose ``identify_languages`` score exceeds ``min_score``, preserving all columns."""
    return documents.filter(
        filters.prediction(documents.sparkSession, valid_utf8_text()).score > min_score
    )

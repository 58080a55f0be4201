"""Divide-and-conquer byte-level BPE, so that no single task has to encode a very long text.

A long text is recursively split at its midpoint, regardless of token boundaries, and Spark encodes the leaves in
parallel. The halves are then merged bottom-up. Tokens near a split may be wrong, so a window around each boundary is
re-encoded, doubling in size until it starts with the left half's tokens and ends with the right half's. Whether two
adjacent tokens are correct depends only on those tokens and a few surrounding characters, so the result is identical
to encoding the text in a single pass.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from obsmart.llm.arrays import RaggedArray, run_starts, prefix_sums
from obsmart.llm.documents import ROW_KEY, row_key, valid_utf8_text
from obsmart.llm.runtime import (
    group_starts,
    map_groups,
    map_slices,
    prepare_workers,
    shuffle_partitions,
)
from obsmart.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
OUTPUTS = {
    "ids": "array<int>",
    "n_tokens": "bigint",
    "packed": "binary",
    "decoded": "string",
}

_LEAF_SCHEMA = "doc_id bigint, id_key bigint, text_key bigint, leaf int"
# A split pattern boundary depends on at most four characters on either side, each up to four bytes long.
_PATTERN_CONTEXT_CHARS = 16


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes map to themselves; the rest use code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


class Vocabulary:
    """A tokenizer's JSON definition, from which each Python worker builds its lookup tables once."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        if not _is_plain_byte_level(parsed):
            raise ValueError(
                "only byte-level BPE without normalisation, numbered in merge order, is supported"
            )
        self._definition = definition
        self._special = {
            token["content"]: token["id"] for token in parsed["added_tokens"]
        }
        # Twice the distance in bytes over which a leaf boundary can affect pre-tokenization.
        self._margin = 2 * max(
            [
                _PATTERN_CONTEXT_CHARS,
                *(len(content.encode()) for content in self._special),
            ]
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        alphabet = _byte_alphabet()
        vocab = json.loads(self._definition)["model"]["vocab"]
        regular_tokens = (token for token in vocab if token not in self._special)
        return {
            token.translate(alphabet).encode("latin-1"): vocab[token]
            for token in regular_tokens
        }

    @cached_property
    def _token_bytes(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in (self._ranks | self._special).items()
        }
        return pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _patient_encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_str(self._definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def encode(self, text: str) -> np.ndarray:
        """Encode a leaf or a boundary window as token IDs."""
        try:
            return self._fast_encoder.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex engine fails on a run of a million whitespace characters.
            return np.array(
                self._patient_encoder.encode(text, add_special_tokens=False).ids,
                np.int32,
            )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping out-of-vocabulary IDs."""
        tokens = self._token_bytes.take(
            np.minimum(ids.view(np.uint32), len(self._token_bytes) - 1)
        )
        return RaggedArray.of_bytes(tokens).values.tobytes().decode(errors="replace")

    def _begins_character(self, token_id: int) -> bool:
        return self._token_bytes[token_id].as_py()[0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token IDs of two adjacent texts, re-encoding a window around the boundary."""
        margin = self._margin
        lookbehind = lookahead = 2 * margin
        while True:
            start = max(0, len(left) - lookbehind)
            end = min(len(right), lookahead)
            while start > 0 and not self._begins_character(left[start]):
                start -= 1
            while end < len(right) and not self._begins_character(right[end]):
                end += 1
            window_ids = np.concatenate([left[start:], right[:end]])
            reencoded_ids = self.encode(self.decode(window_ids))
            left_matches = start == 0 or np.array_equal(
                reencoded_ids[:margin], window_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                reencoded_ids[-margin:], window_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded_ids, right[end:]])
            lookbehind *= 1 if left_matches else 2
            lookahead *= 1 if right_matches else 2

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge encoded leaves into the token IDs of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self.join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )


def _bisect_text(text: str, leaf_chars: int) -> Iterator[str]:
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from _bisect_text(text[: len(text) // 2], leaf_chars)
        yield from _bisect_text(text[len(text) // 2 :], leaf_chars)


@dataclass(frozen=True)
class _OutputBuilder:
    """Builds the requested columns in the task that holds the token IDs, avoiding a second JVM-Python round trip."""

    vocabulary: Broadcast
    names: Sequence[str]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["doc_id bigint", *(f"{name} {OUTPUTS[name]}" for name in self.names)]
        )

    def columns(self, doc_ids: pa.Array, encoded: Sequence[np.ndarray]) -> list:
        token_counts = [len(ids) for ids in encoded]
        column_builders = {
            "ids": lambda: pa.ListArray.from_arrays(
                prefix_sums(token_counts), np.concatenate(encoded)
            ),
            "n_tokens": lambda: token_counts,
            "packed": lambda: [ids.astype("<u4").tobytes() for ids in encoded],
            "decoded": lambda: list(map(self.vocabulary.value.decode, encoded)),
        }
        return [doc_ids, *(column_builders[name]() for name in self.names)]


def _encode_whole(output: _OutputBuilder, batch: pa.RecordBatch) -> list:
    return output.columns(
        batch["doc_id"],
        list(map(output.vocabulary.value.encode, batch["text"].to_pylist())),
    )


def _split_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> list:
    texts = enumerate(batch["text"].to_pylist())
    row_indices, leaf_indices, leaves = zip(
        *(
            (row, *leaf)
            for row, text in texts
            for leaf in enumerate(_bisect_text(text, leaf_chars))
        )
    )
    return [
        *batch.drop_columns("text").take(list(row_indices)).columns,
        leaf_indices,
        leaves,
    ]


def _encode_leaves(vocabulary: Broadcast, batch: pa.RecordBatch) -> list:
    packed = [
        vocabulary.value.encode(text).tobytes() for text in batch["text"].to_pylist()
    ]
    return [*batch.drop_columns("text").columns, packed]


def _merge_leaves(output: _OutputBuilder, batch: pa.RecordBatch) -> list:
    """Merge each document's leaves. Duplicate rows share a group, which is merged once and emitted for each of them."""
    leaf_indices = batch["leaf"].to_numpy()
    packed = RaggedArray.of_bytes(batch["packed"])
    row_indices, encoded = [], []
    for start, end in pairwise([*group_starts(batch, ROW_KEY), len(batch)]):
        sorted_rows = start + np.argsort(leaf_indices[start:end])
        leaves = [
            packed[row].view(np.int32)
            for row in sorted_rows[run_starts(leaf_indices[sorted_rows])]
        ]
        num_copies = (end - start) // len(leaves)
        row_indices += [start] * num_copies
        encoded += [output.vocabulary.value.concatenate(leaves)] * num_copies
    return output.columns(batch["doc_id"].take(row_indices), encoded)


class BytePairCodec:
    """Encodes and decodes text using a ``tokenizer.json`` at any path that Spark can read.

    Defaults to ``byte_bpe_50k.json`` in the local directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(files.read_text(spark, path))
        )

    def encode(
        self,
        documents: DataFrame,
        leaf_chars: int = 2**14,
        columns: Sequence[str] = ("ids",),
    ) -> DataFrame:
        """Return ``doc_id`` and the full text's token ``ids`` for every row, including duplicates and null doc IDs.

        ``columns`` can also include ``n_tokens``, ``packed`` (the IDs as little-endian unsigned 32-bit integers) and
        ``decoded`` (the text decoded from the IDs).

        Null and empty texts produce no tokens. No special tokens are added, but any that appear in the text are
        encoded as their IDs. Only texts longer than ``leaf_chars`` are shuffled. Other input columns are ignored, and
        empty input produces an empty result.
        """
        if leaf_chars < 1:
            raise ValueError("leaf_chars must be positive")
        output = _OutputBuilder(self._vocabulary, columns)
        texts_df = documents.select("doc_id", valid_utf8_text().alias("text"))
        is_long = length("text") > leaf_chars
        encoded_short_df = map_slices(
            texts_df.filter(~is_long), partial(_encode_whole, output), output.schema
        )
        long_texts_df = texts_df.filter(is_long).select("doc_id", *row_key(), "text")
        leaves_df = map_slices(
            long_texts_df,
            partial(_split_into_leaves, leaf_chars),
            f"{_LEAF_SCHEMA}, text string",
        )
        repartitioned_df = leaves_df.repartition(
            shuffle_partitions(documents.sparkSession), *ROW_KEY, "leaf"
        )
        encoded_leaves_df = map_slices(
            repartitioned_df,
            partial(_encode_leaves, self._vocabulary),
            f"{_LEAF_SCHEMA}, packed binary",
        )
        return encoded_short_df.union(
            map_groups(
                encoded_leaves_df,
                ROW_KEY,
                partial(_merge_leaves, output),
                output.schema,
                "packed",
            )
        )

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ID arrays to text, including special tokens.

        A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode_ids(id_arrays: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(id_arrays).fill_null(0).to_numpy()
            token_ids = RaggedArray.of_lengths(
                id_arrays.flatten().fill_null(-1).to_numpy(), lengths
            )
            texts = (
                vocabulary.value.decode(token_ids[row]) for row in range(len(id_arrays))
            )
            return pa.array(texts, pa.string(), size=len(id_arrays))

        return decode_ids(ids.cast("array<int>"))

"""Test BPE tree concatenation against the tokenizers library, using synthetic text with difficult split points."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from obsmart.llm.bpe import DEFAULT_TOKENIZER, OUTPUTS, BytePairCodec, Vocabulary
from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from tests.rows import collect_sorted

FRAGMENTS = [
    "a",
    "th",
    " ",
    "\n",
    "'",
    "'ll",
    "0",
    "=",
    "é",
    "語",
    "\U0001f600",
    "\u00a0",
    "<|endoftext|>",
    "<|",
    " of",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text()


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition) -> Vocabulary:
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark)


repeated_fragments = st.builds(
    str.__mul__,
    st.sampled_from(FRAGMENTS) | st.text(max_size=4),
    st.sampled_from([1, 2, 3, 70, 901]),
)


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(repeated_fragments, max_size=12).map("".join),
    places=st.lists(st.floats(0, 1), min_size=1, max_size=7),
)
def test_concatenated_chunks_match_full_text_encoding(
    library, vocabulary, text, places
):
    offsets = [0, *sorted(int(fraction * len(text)) for fraction in places), len(text)]
    token_ids = vocabulary.concatenate(
        [vocabulary.encode(text[start:end]) for start, end in pairwise(offsets)]
    )
    assert token_ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_join_window_expands_across_long_newline_run(library, vocabulary):
    left, right = "\n" * 1001, "\n" * 1_100_000 + "a"
    token_ids = vocabulary.join(vocabulary.encode(left), vocabulary.encode(right))
    assert (
        token_ids.tolist() == library.encode(left + right, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("leaf_chars", [150, 2**14])
def test_edge_case_rows_match_library_encoding_and_round_trip(
    spark, library, codec, leaf_chars
):
    rows = [
        *enumerate(fragment * 777 + "." for fragment in FRAGMENTS),
        *make_edge_case_rows(),
    ]
    encoded = codec.encode(create_documents_df(spark, rows), leaf_chars).withColumn(
        "text", codec.decode(col("ids"))
    )
    texts = [(row[0], row[1] or "") for row in rows]
    expected = [
        (doc_id, library.encode(text, add_special_tokens=False).ids, text)
        for doc_id, text in texts
    ]
    assert collect_sorted(encoded) == sort_rows(expected)


def test_decode_matches_library_for_malformed_and_unknown_ids(spark, library, codec):
    malformed_ids = [*library.encode("\U0001f600").ids[:1], 64, 99_999, 50_256]
    df = spark.createDataFrame(
        [(1, malformed_ids), (2, None), (3, [None, 64, -1])], "n int, ids array<int>"
    )
    expected = [
        (1, library.decode(malformed_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]
    assert collect_sorted(df.select("n", codec.decode(col("ids")))) == expected


def test_packs_token_ids_as_little_endian(spark, codec):
    encoded = codec.encode(
        create_documents_df(spark, [(7, '"<|endoftext|>')]), columns=list(OUTPUTS)
    )
    assert collect_sorted(encoded) == [
        (7, [1, 50_256], 2, b"\x01\0\0\0\x50\xc4\0\0", '"<|endoftext|>')
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.encode(create_documents_df(spark, [])).isEmpty()

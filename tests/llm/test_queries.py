"""Test the report queries on the sample tables, and the corpus pipeline end to end."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from obsmart.llm import queries, statements
from obsmart.llm.__main__ import main
from obsmart.llm.bpe import DEFAULT_TOKENIZER
from tests.comparison import assert_matches_sql
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.rows import collect_sorted


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def test_streaming_exact_dedup_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.streaming_exact_dedup(spark, sample_dir),
        statements.IDENTICAL_TEXT_GROUPS,
        sample_dir,
    )


def test_suffix_tree_dedup_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.suffix_tree_dedup(spark, sample_dir),
        statements.REPEATED_PASSAGES,
        sample_dir,
    )


def test_run_length_dedup_matches_brute_force(spark, sample_dir, sample):
    expected = [
        (row["doc_id"], size, size - len(retained), len(spans), sha256(bytes(retained)))
        for row, (size, spans, retained) in zip(
            sample,
            brute_force_remove_repeats([row["text"].encode() for row in sample], 200),
        )
    ]
    assert collect_sorted(queries.run_length_dedup(spark, sample_dir)) == expected


def test_token_digests_match_reference_tokenizer(spark, sample_dir, sample):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    encodings = reference_tokenizer.encode_batch(
        [row["text"] for row in sample], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(encoding.ids),
            sha256(np.array(encoding.ids, "<u4").tobytes()),
            sha256(row["text"].encode()),
        )
        for row, encoding in zip(sample, encodings)
    ]
    assert collect_sorted(queries.tree_bpe(spark, sample_dir)) == expected


def test_identifies_languages_of_held_out_documents(
    spark, sample_dir, sample, tmp_path
):
    main(
        [
            "bloom_language_id",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "languages"),
        ]
    )
    predictions = collect_sorted(spark.read.parquet(str(tmp_path / "languages")))
    assert [row[1] for row in predictions] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in sample
    ]
    assert (
        np.mean(
            [
                prediction[2] == row["lang"]
                for prediction, row in zip(predictions, sample)
                if prediction[1]
            ]
        )
        >= 0.95
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(doc_id, prose(doc_id, 150), "aa", "books") for doc_id in range(40)]
    dirty_rows = [
        (100, clean_rows[0][1], "aa", "books"),
        (101, clean_rows[1][1] + " too", "aa", "books"),
        (102, "1 2 3", "aa"),
    ]
    create_documents_df(
        spark, [*clean_rows, *dirty_rows, *make_edge_case_rows()]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in tokenized_rows)
    assert set(copy_counts) == {*range(1, 40), 100, 9004, 9009, None}
    assert {copy_counts[doc_id] for doc_id in range(1, 40)} == {1, 2}
    assert all(
        row.decoded_sha256 == sha256(clean_rows[7][1].encode())
        for row in tokenized_rows
        if row.doc_id == 7
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

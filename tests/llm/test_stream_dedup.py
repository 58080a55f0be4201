"""Test exact deduplication across multiple batches, with hash collisions, and after a restart."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from obsmart.llm.stream_dedup import drop_exact_duplicates, ingest, read_dedup_results
from obsmart.sources.snapshots import Transaction
from tests.llm.corpus import to_arrow_table, create_documents_df, make_edge_case_rows
from tests.rows import collect_sorted

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new source file, ingests it, and returns the cumulative deduplication results."""
    source_dir = tmp_path / "new documents"
    output_dir = str(tmp_path / "dedup")
    source_dir.mkdir()

    def write_and_ingest(rows, **options):
        pq.write_table(
            to_arrow_table(rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            row_group_size=2,
        )
        ingest(spark, str(source_dir), output_dir, **options)
        return read_dedup_results(spark, output_dir)

    return write_and_ingest


def test_hash_collisions_do_not_merge_distinct_texts(spark, deliver, tmp_path):
    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    deliver([(5, "abc"), (6, "abC"), (7, "abc"), (8, None)], digest=hash_by_length)
    result_df = deliver(
        [(1, "abC"), (9, "abc"), (2, ""), (3, "ab "), (4, "unique")],
        digest=hash_by_length,
    )
    assert collect_sorted(result_df, *DEDUP_RESULT_COLUMNS, "stable_id") == [
        (1, 6, 2, False, 5),
        (2, 8, 2, False, 8),
        (3, 3, 1, True, 5),
        (4, 4, 1, True, 4),
        (5, 9, 3, False, 5),
        (6, 6, 2, True, 5),
        (7, 9, 3, False, 5),
        (8, 8, 2, True, 8),
        (9, 9, 3, True, 5),
    ]
    assert list(
        tmp_path.glob("dedup/state/state/0/*/2.changelog")
    ), "the state is kept by RocksDB"


def test_failure_before_commit_does_not_lose_or_duplicate_rows(deliver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", lambda _: 1 / 0)
        deliver([(1, "a"), (2, "a")])
    assert collect_sorted(deliver([(3, "a")]), *DEDUP_RESULT_COLUMNS) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    edge_rows = make_edge_case_rows()
    df = create_documents_df(
        spark,
        [
            *edge_rows,
            (1, edge_rows[6][1], "aa", "copy"),
            (2, edge_rows[-1][1]),
            (3, edge_rows[-1][1] + " "),
        ],
    )
    expected_df = create_documents_df(
        spark,
        [
            *edge_rows[1:4],
            edge_rows[5],
            *edge_rows[7:],
            (1, edge_rows[6][1], "aa", "copy"),
            (3, edge_rows[-1][1] + " "),
        ],
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df) == collect_sorted(expected_df)


def test_results_are_empty_before_ingestion(spark, tmp_path):
    assert (
        read_dedup_results(spark, str(tmp_path)).select(DEDUP_RESULT_COLUMNS).isEmpty()
    )

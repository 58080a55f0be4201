"""Streaming exact deduplication with on-disk state that never expires.

The RocksDB state store has one small entry per digest: the id of the first document with that digest, which never
changes, and its locator (file and row index). It stores no text. When a later document matches an entry, both texts are
fetched by locator and compared in full, so a digest collision cannot merge different texts. Executors run no Python.

A ``location`` stores the streaming checkpoints, the state and a ledger of all ingested documents. Source files must
not be moved or deleted, since the locators point into them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from obsmart.llm.documents import text_or_empty
from obsmart.llm.runtime import workspace
from obsmart.llm.sieve import bloom_filtered_join
from obsmart.operators.skew import join_aggregated
from obsmart.session import changed_settings
from obsmart.sources import files
from obsmart.sources.scratch import Scratch, materialize
from obsmart.sources.snapshots import open_snapshot

MAX_INCREMENT_BYTES = 2**40

_LEDGER = "ledger"
_LOCATOR_COLUMNS = ["file", "row"]
_SOURCE_SCHEMA = "doc_id bigint, text string"
_LEDGER_TYPES = {
    "digest": "binary",
    "doc_id": "bigint",
    "file": "string",
    "row": "bigint",
    "stable_id": "bigint",
    "other_text": "string",
}
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "256",
    # Preallocating log files costs tens of megabytes per partition, even if its state store is nearly empty.
    f"{_ROCKSDB}.allowFAllocate": "false",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


def _locator() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _fetch_texts(spark: SparkSession, source: str, locators: DataFrame) -> DataFrame:
    """Fetch texts by locator, reading only the referenced files. The source's file count bounds the collected list."""
    file_paths = [path for (path,) in locators.select("file").distinct().collect()]
    source_df = (
        spark.read.schema(_SOURCE_SCHEMA)
        .parquet(source)
        .filter(col("_metadata.file_path").isin(file_paths))
    )
    return bloom_filtered_join(
        source_df.select(*_locator(), text_or_empty().alias("text")),
        locators,
        _LOCATOR_COLUMNS,
        "left_semi",
    )


def _verify_digest_matches(
    increment: DataFrame, source: str, scratch: Scratch
) -> DataFrame:
    """Return an increment's ledger rows. ``other_text`` holds a document's text if it differs from its state entry's."""
    entry_columns = [
        col("doc_id").alias("stable_id"),
        col("file").alias("entry_file"),
        col("row").alias("entry_row"),
    ]
    entries = increment.filter("is_entry").select("digest", *entry_columns)
    new_documents = scratch.table(
        increment.filter("NOT is_entry").join(entries, "digest")
    )
    matches = new_documents.filter("file != entry_file OR row != entry_row")
    locators = scratch.table(
        matches.select(_LOCATOR_COLUMNS)
        .union(matches.select("entry_file", "entry_row"))
        .distinct()
    )
    texts = scratch.table(_fetch_texts(increment.sparkSession, source, locators))
    if texts.count() < locators.count():
        raise FileNotFoundError(
            f"documents that the state points to are no longer in {source}"
        )
    entry_texts = texts.toDF("entry_file", "entry_row", "entry_text")
    text_pairs = matches.join(texts, _LOCATOR_COLUMNS).join(
        entry_texts, ["entry_file", "entry_row"]
    )
    collisions = scratch.table(
        text_pairs.filter("text != entry_text").select(
            *_LOCATOR_COLUMNS, col("text").alias("other_text")
        )
    )
    return new_documents.join(collisions, _LOCATOR_COLUMNS, "left").select(
        *_LEDGER_TYPES
    )


def _append_to_ledger(
    spark: SparkSession, source: str, location: str, rows: DataFrame, number: int
) -> None:
    """Append a micro-batch to the ledger exactly once. A replayed batch is still evaluated to update the state store."""
    draft = open_snapshot(spark, location).draft()
    with workspace(spark) as scratch:
        increment = scratch.table(rows)
        if number > draft.marks.get("increment", -1):
            draft.append(_LEDGER, _verify_digest_matches(increment, source, scratch))
            draft.marks["increment"] = number
            draft.commit()


def ingest(
    spark: SparkSession,
    source: str,
    location: str,
    digest: Callable[[Column], Column] = sha256,
    max_increment_bytes: int = MAX_INCREMENT_BYTES,
) -> None:
    """Ingest the documents in a Parquet directory or file that are new since the last call for this location.

    One streaming query reads each text once to compute its binary ``digest``. A second runs a stateful aggregation
    over the digests. A call that is interrupted at any point is safe to retry.
    """
    parent_dir, _, name = files.escape_glob(
        files.qualify_path(spark, source)
    ).rpartition("/")
    # The streaming file source accepts a single file only as a glob pattern.
    pattern = f"{parent_dir}/{{{name}}}"

    def read_stream(path: str, schema: StructType | str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_increment_bytes)
            .parquet(path)
        )

    digests = read_stream(pattern, _SOURCE_SCHEMA).select(
        digest(text_or_empty()).alias("digest"),
        current_timestamp().alias("arrived_at"),
        "doc_id",
        *_locator(),
    )
    digest_writer = digests.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{location}/progress"
    )
    digest_writer.start(
        f"{location}/arrivals", "parquet", compression=files.COMPRESSION
    ).awaitTermination()

    new_documents = read_stream(f"{location}/arrivals", digests.schema)
    earliest = F.min(struct("arrived_at", "doc_id", *_LOCATOR_COLUMNS)).alias("entry")
    entries = new_documents.groupBy("digest").agg(earliest).select("digest", "entry.*")
    combined = new_documents.withColumn("is_entry", lit(False)).union(
        entries.withColumn("is_entry", lit(True))
    )
    ledger_writer = combined.writeStream.outputMode("update").foreachBatch(
        partial(_append_to_ledger, spark, pattern, location)
    )
    with changed_settings(spark, _STATE_SETTINGS):
        query = (
            ledger_writer.trigger(availableNow=True)
            .option("checkpointLocation", f"{location}/state")
            .start()
        )
    query.awaitTermination()


def read_dedup_results(spark: SparkSession, location: str) -> DataFrame:
    """Return the deduplication result for each ingested document. Among identical texts, the largest id is kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, the digest's ``stable_id``, and the locator
    columns ``file`` and ``row``. Texts are compared in full without normalization, and null equals empty. Null ids
    sort lowest. Ties on id go to the last row in the source, so every group keeps exactly one row. Other source
    columns are ignored, and empty input produces empty output.
    """
    snapshot = open_snapshot(spark, location)
    if _LEDGER in snapshot.tables:
        ledger = snapshot.read(_LEDGER)
    else:
        ledger = spark.range(0).select(
            *[
                lit(None).cast(dtype).alias(name)
                for name, dtype in _LEDGER_TYPES.items()
            ]
        )
    keyed_ledger = ledger.withColumn("content", struct("digest", "other_text"))
    row_key = struct("doc_id", *_LOCATOR_COLUMNS)
    groups = keyed_ledger.groupBy("content").agg(
        F.max(row_key).alias("keeper"), count("*").alias("group_size")
    )
    result_columns = [
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (row_key == col("keeper")).alias("kept"),
    ]
    return join_aggregated(keyed_ledger, groups, ["content"]).select(
        "doc_id", *result_columns, "digest", "stable_id", *_LOCATOR_COLUMNS
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``read_dedup_results`` keeps, with all columns. Input is first staged as files for streaming."""
    spark = documents.sparkSession
    source = Scratch(spark).folder()
    row = struct("*")
    staging_df = documents.select(
        col("doc_id").cast("bigint"), "text", row.dropFields("text").alias("rest")
    )
    staging_df.write.parquet(source, compression=files.COMPRESSION)
    with workspace(spark) as scratch:
        location = scratch.folder()
        ingest(spark, source, location)
        duplicates = materialize(
            read_dedup_results(spark, location)
            .filter("NOT kept")
            .select(_LOCATOR_COLUMNS)
        )
    source_df = (
        spark.read.schema(staging_df.schema)
        .parquet(source)
        .select("text", "rest", *_locator())
    )
    original_columns = [
        col("text") if name == "text" else col("rest")[name].alias(name)
        for name in documents.columns
    ]
    return bloom_filtered_join(
        source_df, duplicates, _LOCATOR_COLUMNS, "left_anti"
    ).select(original_columns)

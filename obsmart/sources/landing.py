"""Read raw responses from a landing folder: one UTF-8 file per payload, named ``<payload_id>`` plus any extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    when,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PAYLOAD_FILE = r"/(-?[0-9]+)(?:\.[^/]*)?\z"
# Spark packs only about 30 files into a split, however small they are, so coalesce splits to avoid tiny tasks.
_SPLITS_PER_TASK = 64


def scan_landing(
    spark: SparkSession, landing_dir: str, streaming: bool = False
) -> DataFrame:
    """Return one row per non-empty file: ``payload_id``, ``body``, ``size_bytes``, ``path``, ``landed_at``.

    Files are read recursively as binary, preserving byte order marks and line endings. Invalid UTF-8 bytes are
    replaced with U+FFFD. If a file name is not a valid payload ID, ``payload_id`` and ``body`` are null.
    """
    reader = spark.readStream if streaming else spark.read
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    if not streaming:
        num_splits = files_df.rdd.getNumPartitions()
        files_df = files_df.coalesce(
            max(spark.sparkContext.defaultParallelism, num_splits // _SPLITS_PER_TASK)
        )
    payload_id = regexp_extract("path", _PAYLOAD_FILE, 1).try_cast("bigint")
    return files_df.filter(col("length") > 0).select(
        payload_id.alias("payload_id"),
        when(
            payload_id.isNotNull(), make_valid_utf8(col("content").cast("string"))
        ).alias("body"),
        col("length").alias("size_bytes"),
        "path",
        col("modificationTime").alias("landed_at"),
    )


def to_payloads(files_df: DataFrame) -> DataFrame:
    """Convert landed files to the fetch log schema, treating each payload as a separate, single-attempt request."""
    return files_df.filter(isnotnull("payload_id")).select(
        "payload_id",
        col("payload_id").alias("request_id"),
        lit(1).alias("endpoint_rank"),
        lit(1).alias("attempt"),
        col("landed_at").alias("received_at"),
        lit(200).alias("http_status"),
        "body",
    )


def find_misnamed_files(files_df: DataFrame) -> DataFrame:
    """Return the landed files without a valid payload ID, which ``to_payloads`` filters out."""
    return files_df.filter(isnull("payload_id")).select(
        "path", "size_bytes", "landed_at"
    )

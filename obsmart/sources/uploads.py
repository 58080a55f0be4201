"""Readers for user-uploaded CSV files: historical backfills and catalogue entries."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from obsmart.functions.text import BYTE_ORDER_MARK
from obsmart.schemas import (
    BACKFILL,
    DIM_SERIES,
    ENTRIES,
    OBSERVATION_FIELDS,
    TEXT,
    Table,
    require_columns,
)
from obsmart.sources import files

MALFORMED_RECORD_COLUMN = "malformed_record"
SOURCE_POSITION_COLUMN = "place"

_CSV_OPTIONS = {"header": True, "escape": '"'}
_SOURCE_POSITION_TYPE = "struct<file: string, split: bigint, line: bigint>"
_HEADER_READERS = 16


def _group_files_by_header(
    spark: SparkSession, path: str, table: Table, required: Iterable[str]
) -> Iterator[tuple[list[str], StructType]]:
    """Yield the file paths and schema for each distinct header. Columns not declared in ``table`` are strings."""
    file_paths = [
        unquote(uri)
        for uri in spark.read.text(path, recursiveFileLookup=True).inputFiles()
    ]
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file_path, header in zip(
            file_paths, pool.map(partial(files.first_line, spark), file_paths)
        ):
            paths_by_header[header.lstrip(BYTE_ORDER_MARK)].append(file_path)
    paths_by_header.pop("", None)
    declared_types = {field.name: field.dataType for field in table.schema}
    for header, group_paths in paths_by_header.items():
        columns = [
            name.strip() or f"_c{index}"
            for index, name in enumerate(next(csv.reader([header])))
        ]
        require_columns(columns, required, f"the CSV file {group_paths[0]}")
        schema = StructType(
            [StructField(name, declared_types.get(name, TEXT)) for name in columns]
        )
        yield [files.escape_glob(file_path) for file_path in group_paths], schema


def read_uploads(
    spark: SparkSession, path: str, received_at: datetime, multi_line: bool = False
) -> DataFrame:
    """Read backfill CSVs, matching columns to ``backfill_rows`` by name and keeping observation fields as strings.

    Only the four observation fields are required. Files without ``received_at`` default to the given timestamp.
    Files without ``row_id`` get a ``place`` column that sorts by file name, then line. Records with the wrong field
    count, or an unparseable ID or timestamp, keep their raw text in ``malformed_record``.

    By default each line is one record, so an unbalanced quote corrupts only that record and large files are
    splittable. ``multi_line`` allows line breaks in quoted fields but loses both properties.
    """
    source_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    fallbacks = {
        "received_at": lit(received_at).alias("received_at"),
        "row_id": source_position.cast(_SOURCE_POSITION_TYPE).alias(
            SOURCE_POSITION_COLUMN
        ),
    }
    options = {
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
        **_CSV_OPTIONS,
    }
    uploads_df = to_uploads(spark.createDataFrame([], BACKFILL.schema).limit(0))
    for file_paths, schema in _group_files_by_header(
        spark, path, BACKFILL, OBSERVATION_FIELDS
    ):
        input_columns = [name for name in BACKFILL.columns if name in schema.names]
        df = spark.read.csv(
            file_paths, schema.add(MALFORMED_RECORD_COLUMN, TEXT), **options
        )
        df = df.select(
            *input_columns,
            MALFORMED_RECORD_COLUMN,
            *[
                column
                for name, column in fallbacks.items()
                if name not in input_columns
            ],
        )
        uploads_df = uploads_df.unionByName(df, allowMissingColumns=True)
    return uploads_df


def to_uploads(backfill_df: DataFrame) -> DataFrame:
    """Convert an existing backfill DataFrame to the schema returned by ``read_uploads``."""
    return backfill_df.withColumns(
        {
            MALFORMED_RECORD_COLUMN: lit(None).cast(TEXT),
            SOURCE_POSITION_COLUMN: lit(None).cast(_SOURCE_POSITION_TYPE),
        }
    )


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue entries from CSV, failing on malformed records. Unit, frequency and notes are optional.

    Notes may contain line breaks, so each file (one script) is read by a single task.
    """
    groups = _group_files_by_header(
        spark, path, ENTRIES, ENTRIES.required + DIM_SERIES.required
    )
    dfs = [
        spark.read.csv(
            file_paths, schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
        )
        for file_paths, schema in groups
    ]
    return reduce(
        DataFrame.union,
        map(ENTRIES.conform, dfs),
        spark.createDataFrame([], ENTRIES.schema).limit(0),
    )

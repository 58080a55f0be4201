"""Read tables from a data folder using their declared schemas.

A data folder contains a warehouse, standalone Parquet files or folders named ``<table>.parquet``, or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.schemas import FACTS, STAR_SCHEMA, Table
from obsmart.sources import files
from obsmart.sources.snapshots import Snapshot, StoredTable, open_snapshot
from obsmart.warehouse import read_facts

MAX_INCREMENT_BYTES = 256 * 2**30


def standalone_table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path for a table that is not part of a warehouse."""
    return f"{data_dir}/{table.name}.parquet"


def _existing_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    path = standalone_table_path(data_dir, table)
    if not files.glob_paths(spark, path):
        raise FileNotFoundError(f"{data_dir} has no table {table.name}")
    return path


def open_folder(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open a data folder's star schema as a snapshot for reading, falling back to standalone tables."""
    snapshot = open_snapshot(spark, data_dir)
    for table in STAR_SCHEMA:
        snapshot.tables.setdefault(
            table.name,
            StoredTable(
                table.schema.jsonValue(),
                [standalone_table_path(snapshot.location, table)],
            ),
        )
    return snapshot


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the warehouse, falling back to its standalone Parquet path."""
    warehouse = open_snapshot(spark, data_dir)
    if table.name not in warehouse.tables:
        return spark.read.schema(table.schema).parquet(
            _existing_path(spark, data_dir, table)
        )
    return read_facts(warehouse) if table is FACTS else warehouse.read(table.name)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_delivery(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read loader input. Columns missing from the files are omitted, not null-filled, so validation detects them."""
    input_columns = spark.read.parquet(_existing_path(spark, input_dir, table)).columns
    return read_table(spark, input_dir, table).select(
        [name for name in table.columns if name in input_columns]
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    max_bytes: int = MAX_INCREMENT_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, reading at most ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    ).parquet(input_dir)

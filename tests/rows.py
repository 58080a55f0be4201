"""Helpers for building small test tables. Rows are tuples in schema order; omitted trailing columns are null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from obsmart.schemas import DELIVERIES, PAYLOADS, STAR_SCHEMA, Table

parse_date = date.fromisoformat


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return parse_date(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return at(value)
    return value


def create_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table with the table's schema. Dates and timestamps accept ISO strings; decimals accept any number."""
    schema = to_arrow_schema(table.schema)
    records = [
        {
            field.name: _cast_value(value, field.type)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_fetch_log_df(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Create a fetch log with one request and one response per body, with IDs starting at 1."""
    return create_df(
        spark,
        PAYLOADS,
        [(n, n, 1, 1, "2025-01-02", 200, body) for n, body in enumerate(bodies, 1)],
    )


def append_table_file(data_dir: Path, table: Table, rows: Iterable[tuple]) -> str:
    """Atomically add a Parquet file to a table in the data directory and return the table's path."""
    table_path = data_dir / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    staging_path = data_dir / "_unfinished"
    pq.write_table(create_arrow_table(table, rows), staging_path)
    staging_path.rename(table_path / f"{len(list(table_path.iterdir()))}.parquet")
    return str(table_path)


def write_data_folder(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table to the data directory and return its path. Tables missing from the mapping are written empty."""
    for table in (*STAR_SCHEMA, *DELIVERIES):
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(record.values()) for record in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_type(data_type: pa.DataType) -> str:
    """Return a type label that ignores DuckDB's differences in count and sum widths and time zone names."""
    if pa.types.is_decimal(data_type):
        return (
            f"decimal with {data_type.scale} places" if data_type.scale else "integer"
        )
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        "integer"
        if pa.types.is_integer(data_type)
        else str(data_type).removeprefix("large_")
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-14,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(result.toArrow(), run_sql(query, data_dir))

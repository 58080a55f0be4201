"""Schemas, keys and required columns of the warehouse tables and their input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
VALUE = DecimalType(18, 6)

SERIES_KEY = ["series_id"]
OBSERVATION_KEY = ["series_id", "date_id"]
OBSERVATION_FIELDS = [*OBSERVATION_KEY, "value", "release_date"]
SERIES_ATTRIBUTES = ["series_name", "source", "unit", "frequency", "notes"]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Table:
    """A table definition. Parquet has no constraints, so the loaders and validation checks enforce them."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema, filling missing optional columns with null."""
        input_columns = df.columns
        require_columns(input_columns, self.required, self.name)
        return df.select(
            [
                (col(field.name) if field.name in input_columns else lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ]
        )


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_SERIES_COLUMNS = dict.fromkeys(SERIES_KEY + SERIES_ATTRIBUTES, TEXT)

DIM_SERIES = Table(
    "dim_series",
    _schema(**_SERIES_COLUMNS),
    key=("series_id",),
    not_null=("series_name", "source"),
)
DIM_DATE = Table(
    "dim_date",
    _schema(date_id=DATE, year=INT, quarter=INT, month=INT),
    key=("date_id",),
)
FACTS = Table(
    "fact_observation",
    _schema(
        series_id=TEXT,
        date_id=DATE,
        value=VALUE,
        release_date=DATE,
        fetched_at=TIMESTAMP,
    ),
    key=("series_id", "date_id"),
)
STAR_SCHEMA = (DIM_SERIES, DIM_DATE, FACTS)

ENTRIES = Table(
    "series_metadata",
    _schema(entry_id=BIGINT, script_id=BIGINT, on_conflict=TEXT, **_SERIES_COLUMNS),
    key=("entry_id",),
    not_null=("script_id", "on_conflict"),
)
WATCHLIST = Table("watchlist", _schema(series_id=TEXT, team=TEXT))
REQUESTS = Table(
    "fetch_requests",
    _schema(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        series_codes=TEXT,
        date_from=TEXT,
        date_to=TEXT,
        started_by=TEXT,
    ),
    key=("request_id",),
    not_null=("requested_at",),
)
PAYLOADS = Table(
    "fetch_payloads",
    _schema(
        payload_id=BIGINT,
        request_id=BIGINT,
        endpoint_rank=INT,
        attempt=INT,
        received_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    key=("payload_id",),
    not_null=("request_id", "endpoint_rank", "attempt", "received_at"),
)
STAGED = Table(
    "staged_observations",
    _schema(
        row_id=BIGINT,
        batch_id=BIGINT,
        received_at=TIMESTAMP,
        series_id=TEXT,
        date_id=DATE,
        value=DOUBLE,
        release_date=DATE,
    ),
    not_null=("row_id", "batch_id", "received_at"),
)
BACKFILL = Table(
    "backfill_rows",
    _schema(
        row_id=BIGINT,
        upload_id=BIGINT,
        received_at=TIMESTAMP,
        series_id=TEXT,
        date_id=TEXT,
        value=TEXT,
        release_date=TEXT,
    ),
    key=("row_id",),
    not_null=("upload_id", "received_at"),
)
DELIVERIES = (ENTRIES, WATCHLIST, REQUESTS, PAYLOADS, STAGED, BACKFILL)

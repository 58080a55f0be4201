"""Reporting views in the Spark catalog, visible to other sessions and, with a metastore, to other applications.

Each view is a SQL query over the folders of one warehouse snapshot. Registering it does not read or copy any rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from obsmart.schemas import DIM_SERIES, FACTS, Table
from obsmart.sources import files
from obsmart.sources.snapshots import Snapshot, group_by_table_folder

LATEST_VIEW = "vw_latest_value_per_series"
CHANGE_VIEW = "vw_change_vs_prev_period"
FRESHNESS_VIEW = "vw_data_freshness"

_DEFINITIONS = {
    LATEST_VIEW: """
        SELECT series_id, series_name, source, unit, frequency, latest_date, latest_value, fetched_at
        FROM ({series}) JOIN (
            SELECT series_id, max(date_id) AS latest_date, max_by(value, date_id) AS latest_value,
                   max_by(fetched_at, date_id) AS fetched_at
            FROM ({facts}) GROUP BY series_id
        ) USING (series_id)""",
    CHANGE_VIEW: """
        SELECT *, latest_value - prev_value AS change_abs,
               try_divide(double(latest_value - prev_value), double(prev_value)) AS change_pct
        FROM (
            SELECT series_id, max(date_id) AS latest_date, max(value) FILTER (WHERE rn = 1) AS latest_value,
                   max(date_id) FILTER (WHERE rn = 2) AS prev_date, max(value) FILTER (WHERE rn = 2) AS prev_value
            FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS rn FROM ({facts}))
            WHERE rn <= 2 GROUP BY series_id
        )""",
    FRESHNESS_VIEW: """
        SELECT series_id, max(fetched_at) AS last_fetched_at, max(date_id) AS latest_observation_date
        FROM ({facts}) GROUP BY series_id""",
}


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _table_scan_sql(warehouse: Snapshot, table: Table) -> str:
    """Build the SQL that reads a table. Folders under one base path share a glob so they are read in a single scan."""
    patterns = []
    for base, folders in group_by_table_folder(warehouse.folders(table.name)).items():
        subpaths = [
            files.escape_glob(folder.removeprefix(f"{base}/")) for folder in folders
        ]
        patterns += (
            [f"{files.escape_glob(base)}/{{{','.join(subpaths)}}}"]
            if base
            else subpaths
        )
    scans = [
        f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(pattern)}"
        for pattern in patterns
    ]
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])


def _create_views(spark: SparkSession, database: str, queries: dict[str, str]) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
        )


def register_views(warehouse: Snapshot, database: str) -> None:
    """Create or replace the three reporting views in a catalog database, pinned to this warehouse snapshot."""
    scans = {
        "series": _table_scan_sql(warehouse, DIM_SERIES),
        "facts": _table_scan_sql(warehouse, FACTS),
    }
    _create_views(
        warehouse.spark,
        database,
        {name: sql.format(**scans) for name, sql in _DEFINITIONS.items()},
    )


def register_export(exported: Snapshot, database: str) -> None:
    """Register a catalog view over each exported table for SQL-based dashboards."""
    folders = {
        name: _quote_identifier(files.escape_glob(*exported.folders(name)))
        for name in exported.tables
    }
    _create_views(
        exported.spark,
        database,
        {name: f"SELECT * FROM parquet.{path}" for name, path in folders.items()},
    )

"""Publish the reporting views and export tables for file-based dashboards."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from obsmart.jobs.catalog_views import (
    CHANGE_VIEW,
    FRESHNESS_VIEW,
    LATEST_VIEW,
    register_views,
)
from obsmart.operators import views
from obsmart.operators.timeseries import yearly_wide
from obsmart.schemas import DIM_SERIES
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.warehouse import read_facts

# Snapshot metadata key for the catalog database whose views are kept in sync with the warehouse.
VIEWS_DATABASE = "views_database"
YEARLY_EXPORT = "yearly_wide"
EXPORTS = (LATEST_VIEW, CHANGE_VIEW, FRESHNESS_VIEW, YEARLY_EXPORT)


def _views(warehouse: Snapshot) -> dict[str, DataFrame]:
    facts_df = read_facts(warehouse)
    return {
        LATEST_VIEW: views.latest_value(warehouse.read(DIM_SERIES.name), facts_df),
        CHANGE_VIEW: views.compute_latest_change(facts_df),
        FRESHNESS_VIEW: views.compute_freshness(facts_df),
    }


def publish_views(warehouse: Snapshot) -> None:
    """Create or replace the three temporary reporting views, all backed by the same warehouse snapshot."""
    for name, df in _views(warehouse).items():
        df.createOrReplaceTempView(name)


def commit_with_views(draft: Transaction) -> Snapshot:
    """Commit the transaction and point the warehouse's catalog views, if any, at the new version."""
    warehouse = draft.commit()
    if database := warehouse.marks.get(VIEWS_DATABASE):
        register_views(warehouse, database)
    return warehouse


def publish_persistent_views(warehouse: Snapshot, database: str) -> Snapshot:
    """Register the reporting views in a catalog database. All subsequent write jobs keep them up to date."""
    draft = warehouse.draft()
    draft.marks[VIEWS_DATABASE] = database
    return commit_with_views(draft)


def look_up(spark: SparkSession, series_id: str) -> Row | None:
    """Return a series' row from the published latest-value view. Only its bucket's directories are scanned."""
    return spark.table(LATEST_VIEW).filter(col("series_id") == series_id).first()


def dashboard(spark: SparkSession) -> DataFrame:
    """Join the three published views into one row per series."""
    change_df = spark.table(CHANGE_VIEW).drop("latest_date", "latest_value")
    freshness_df = spark.table(FRESHNESS_VIEW).select("series_id", "last_fetched_at")
    return (
        spark.table(LATEST_VIEW)
        .join(change_df, "series_id")
        .join(freshness_df, "series_id")
    )


def export(
    warehouse: Snapshot, export_dir: str, names: Collection[str] = EXPORTS
) -> Snapshot:
    """Export the views and the yearly pivot table, or a subset, replacing their previous exports in one commit."""
    yearly_df = yearly_wide(warehouse.read(DIM_SERIES.name), read_facts(warehouse))
    tables = {**_views(warehouse), YEARLY_EXPORT: yearly_df}
    draft = open_snapshot(warehouse.spark, export_dir).draft()
    for name in names:
        draft.replace(name, tables[name])
    return draft.commit()

"""Plans that run data quality checks on incoming data and stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsmart.operators import constraints, freshness, sketches, views
from obsmart.plans import settings
from obsmart.schemas import DIM_SERIES, ENTRIES, FACTS, STAGED, STAR_SCHEMA, WATCHLIST
from obsmart.sources.tables import read_table, read_tables


def validate_series(
    spark: SparkSession, data_dir: str, as_of: date = settings.STORED_AS_OF
) -> DataFrame:
    """Check that each watched series has data and that its latest observation is fresh."""
    return freshness.validate(*read_tables(spark, data_dir, WATCHLIST, FACTS), as_of)


def stale_series_by_source(
    spark: SparkSession, data_dir: str, as_of: date = settings.STORED_AS_OF
) -> DataFrame:
    """Check freshness across the whole catalogue, aggregated by publisher and frequency."""
    dim_series, facts = read_tables(spark, data_dir, DIM_SERIES, FACTS)
    return freshness.compute_staleness_by_source(
        dim_series, views.compute_freshness(facts), as_of
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods within each series' history, based on its declared frequency."""
    return freshness.find_gaps(*read_tables(spark, data_dir, DIM_SERIES, FACTS))


def release_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between observation date and release date for each publisher."""
    return freshness.compute_release_lags(
        *read_tables(spark, data_dir, DIM_SERIES, FACTS)
    )


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown series codes that would cause a staged batch to be rejected."""
    return constraints.find_orphan_codes(
        *read_tables(spark, data_dir, STAGED, DIM_SERIES)
    )


def pk_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys within each staged batch."""
    return constraints.find_duplicate_keys(read_table(spark, data_dir, STAGED))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required fields in catalogue entries and staged rows."""
    return constraints.find_missing_fields(
        *read_tables(spark, data_dir, ENTRIES, STAGED)
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each star schema constraint."""
    return constraints.audit_star_schema(*read_tables(spark, data_dir, *STAR_SCHEMA))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of period-to-period changes per unit and frequency, for setting alert thresholds."""
    return sketches.change_quantiles(*read_tables(spark, data_dir, DIM_SERIES, FACTS))

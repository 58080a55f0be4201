"""Plans that serve dashboards from the stored facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsmart.jobs import reporting
from obsmart.operators import requests, timeseries, views
from obsmart.plans import settings
from obsmart.schemas import DIM_SERIES, FACTS, REQUESTS, WATCHLIST
from obsmart.sources.scratch import Scratch
from obsmart.sources.tables import open_folder, read_table, read_tables


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' metadata and latest observation."""
    return views.latest_value(*read_tables(spark, data_dir, DIM_SERIES, FACTS))


def change_vs_prev_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between each series' latest two observations."""
    return views.compute_latest_change(read_table(spark, data_dir, FACTS))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last fetch time and latest observation date of each series."""
    return views.compute_freshness(read_table(spark, data_dir, FACTS))


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three reporting views in the session and query them for one row per series."""
    reporting.publish_views(open_folder(spark, data_dir))
    return reporting.dashboard(spark)


def latest_for_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each team's watched series."""
    return views.look_up_watchlist(
        read_table(spark, data_dir, WATCHLIST), latest_value_per_series(spark, data_dir)
    )


def top_movers(
    spark: SparkSession, data_dir: str, as_of: date = settings.STORED_AS_OF
) -> DataFrame:
    """Return each publisher's top ten fresh series by absolute percentage change."""
    dim_series, facts = read_tables(spark, data_dir, DIM_SERIES, FACTS)
    return views.top_movers(dim_series, views.compute_latest_change(facts), as_of)


def request_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stored facts for each request's series and date range."""
    return requests.serve_requests(*read_tables(spark, data_dir, REQUESTS, FACTS))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation with its rank within the series and its change from the previous observation."""
    return timeseries.change_history(read_table(spark, data_dir, FACTS))


def rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rate's history into constant-value runs, each with its change from the previous run."""
    return timeseries.find_constant_value_runs(
        *read_tables(spark, data_dir, DIM_SERIES, FACTS)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by month, quarter, year and full history."""
    return timeseries.calendar_rollup(read_table(spark, data_dir, FACTS))


def yearly_wide_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export and return the yearly wide table: one row per series and year, with a column per month."""
    name = reporting.YEARLY_EXPORT
    return reporting.export(
        open_folder(spark, data_dir), export_dir or Scratch(spark).folder(), [name]
    ).read(name)


def month_end_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = settings.STORED_THROUGH
) -> DataFrame:
    """Resample series of all frequencies to month ends, forward-filling the last known value."""
    return timeseries.month_end_snapshots(read_table(spark, data_dir, FACTS), as_of)


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month of a series with the same month a year earlier."""
    return timeseries.compute_year_on_year(read_table(spark, data_dir, FACTS))


def rolling_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year mean, min and max at every observation."""
    return timeseries.compute_rolling_stats(read_table(spark, data_dir, FACTS))


def spread_to_base_rate(
    spark: SparkSession, data_dir: str, series_id: str = settings.BASE_RATE
) -> DataFrame:
    """Compute the spread of each observation in percent over the latest base rate on or before its date."""
    return timeseries.compute_spread_to_base(
        *read_tables(spark, data_dir, DIM_SERIES, FACTS), series_id
    )


def base_rate_pass_through(
    spark: SparkSession, data_dir: str, series_id: str = settings.BASE_RATE
) -> DataFrame:
    """Estimate the pass-through of base rate changes to every other series in percent, at lags of 0 to 12 months."""
    return timeseries.estimate_pass_through(
        *read_tables(spark, data_dir, DIM_SERIES, FACTS), series_id
    )

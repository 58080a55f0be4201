"""Plans that run the models and searches on the stored facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsmart.analytics import (
    aliases,
    clusters,
    forecast,
    frequency,
    peers,
    seasonal,
    spikes,
)
from obsmart.plans import settings
from obsmart.schemas import DIM_SERIES, FACTS
from obsmart.sources.tables import open_folder, read_table, read_tables
from obsmart.warehouse import read_facts


def _read_facts_since(
    spark: SparkSession, data_dir: str, first_month: date
) -> DataFrame:
    return read_facts(
        open_folder(spark, data_dir), date_from=first_month.replace(day=1)
    )


def nearest_peer_series(
    spark: SparkSession, data_dir: str, first_month: date = settings.COMPARISON_START
) -> DataFrame:
    """Find each series' most similar peer, to use as a proxy when it goes stale or to detect duplicates."""
    return peers.nearest_peers(
        _read_facts_since(spark, data_dir, first_month), first_month
    )


def series_shape_clusters(
    spark: SparkSession, data_dir: str, first_month: date = settings.COMPARISON_START
) -> DataFrame:
    """Group the series into eight clusters by their shape over two years."""
    return clusters.cluster_by_shape(
        _read_facts_since(spark, data_dir, first_month), first_month
    )


def series_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that are aliases of the same series, linked by an identical name or history."""
    return aliases.find_alias_groups(*read_tables(spark, data_dir, DIM_SERIES, FACTS))


def spike_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers that suggest a misplaced decimal point."""
    return spikes.detect_spikes(read_table(spark, data_dir, FACTS))


def monthly_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    first_month: date = settings.FORECAST_HISTORY_START,
) -> DataFrame:
    """Backtest six-month forecasts, fitted on three years of history, against holdout values."""
    return forecast.backtest(
        _read_facts_since(spark, data_dir, first_month), first_month
    )


def infer_series_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' declared frequency with the frequency inferred from its dates."""
    return frequency.infer_frequencies(*read_tables(spark, data_dir, DIM_SERIES, FACTS))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly and quarterly series into trend, seasonal and residual components, with adjusted changes."""
    return seasonal.decompose(*read_tables(spark, data_dir, DIM_SERIES, FACTS))

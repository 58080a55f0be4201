"""Plans that run the warehouse jobs against a scratch warehouse and return their output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obsmart.jobs import (
    dimensions,
    load,
    rebuild,
    refresh,
    reporting,
    setup,
    validation,
)
from obsmart.jobs.setup import create_scratch_warehouse
from obsmart.operators.dimensions import flag_new
from obsmart.plans import settings
from obsmart.schemas import DIM_DATE, DIM_SERIES, ENTRIES, STAGED, WATCHLIST
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Snapshot
from obsmart.sources.tables import read_delivery, read_table
from obsmart.warehouse import read_changes_between, open_warehouse, read_facts


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Snapshot:
    location = create_scratch_warehouse(spark, data_dir).location
    return refresh.run_refresh(spark, data_dir, location, settings.BASE_RATE).warehouse


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the star schema from the stored tables twice, to exercise idempotency, and describe its columns."""
    location = Scratch(spark).folder()
    setup.initialise(spark, location, data_dir)
    return setup.describe(setup.initialise(spark, location, data_dir))


def apply_series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending catalogue entries and return the series dimension."""
    entries_df = read_table(spark, data_dir, ENTRIES)
    return dimensions.update_catalogue(
        create_scratch_warehouse(spark, data_dir), entries_df
    ).read(DIM_SERIES.name)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end refresh from the catalogue entries and landed payloads, and return the fact table."""
    return read_facts(_build_refreshed_warehouse(spark, data_dir))


def refresh_and_validate(
    spark: SparkSession, data_dir: str, as_of: date = settings.LOADED_AS_OF
) -> DataFrame:
    """Run a refresh and return each watchlist series from the reporting views, with its validation status."""
    watchlist_df = read_table(spark, data_dir, WATCHLIST)
    return validation.validate_published(
        _build_refreshed_warehouse(spark, data_dir), watchlist_df, as_of
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations a refresh inserts or updates, by comparing the snapshots before and after it."""
    after = _build_refreshed_warehouse(spark, data_dir)
    return read_changes_between(
        open_warehouse(spark, after.location, after.version - 1), after
    )


def lasting_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard rows a separate session reads from the persistent views before and after a refresh."""
    warehouse = reporting.publish_persistent_views(
        create_scratch_warehouse(spark, data_dir), settings.TRIAL_DATABASE
    )
    output_dir = Scratch(spark).folder()

    def capture_dashboard(stage: str) -> None:
        session = spark.newSession()
        session.catalog.setCurrentDatabase(settings.TRIAL_DATABASE)
        reporting.dashboard(session).select(lit(stage).alias("stage"), "*").write.mode(
            "append"
        ).parquet(output_dir)

    capture_dashboard("before")
    refresh.run_refresh(spark, data_dir, warehouse.location)
    capture_dashboard("after")
    return spark.read.parquet(output_dir)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches and return the fact table."""
    staged_df = read_delivery(spark, data_dir, STAGED)
    return read_facts(
        load.load_staged(create_scratch_warehouse(spark, data_dir), staged_df).warehouse
    )


def replay_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged batches, apply pending catalogue entries, replay rejected batches and return the fact table."""
    staged_df = read_delivery(spark, data_dir, STAGED)
    loaded_warehouse = load.load_staged(
        create_scratch_warehouse(spark, data_dir), staged_df
    ).warehouse
    updated_warehouse = dimensions.update_catalogue(
        loaded_warehouse, read_table(spark, data_dir, ENTRIES)
    )
    return read_facts(load.replay_rejected(updated_warehouse, staged_df).warehouse)


def rebuild_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all three delivery types, with each row's source delivery and position."""
    return rebuild.rebuild(spark, data_dir, Scratch(spark).folder()).read(
        rebuild.LINEAGE
    )


def register_unknown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a placeholder for each unknown staged series ID and return the series dimension."""
    before = create_scratch_warehouse(spark, data_dir)
    after = dimensions.register_unknown_series(
        before, read_table(spark, data_dir, STAGED)
    )
    return flag_new(
        after.read(DIM_SERIES.name), before.read(DIM_SERIES.name), "series_id"
    )


def dim_date_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing dates from the usable staged rows and return the date dimension."""
    before = create_scratch_warehouse(spark, data_dir)
    after = dimensions.register_dates(before, read_table(spark, data_dir, STAGED))
    return flag_new(after.read(DIM_DATE.name), before.read(DIM_DATE.name), "date_id")


def dim_date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with year, quarter and month populated for every stored or staged date."""
    staged_df = read_table(spark, data_dir, STAGED)
    return dimensions.complete_calendar(
        create_scratch_warehouse(spark, data_dir), staged_df
    ).read(DIM_DATE.name)

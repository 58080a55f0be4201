"""Jobs that rewrite the series catalogue or the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsmart.jobs.reporting import commit_with_views
from obsmart.operators import dimensions
from obsmart.operators.staging import filter_usable_rows
from obsmart.schemas import DIM_DATE, DIM_SERIES, ENTRIES
from obsmart.sources.snapshots import Transaction, Snapshot
from obsmart.warehouse import read_facts


def stage_catalogue(draft: Transaction, entries: DataFrame | None) -> None:
    """Apply any catalogue entries in a transaction, logging those that fail their script to ``rejected_scripts``."""
    if entries is None:
        return
    entries = ENTRIES.conform(entries)
    invalid_df = dimensions.find_invalid_entries(entries).select(
        "script_id", "entry_id", "series_id", "missing_columns"
    )
    draft.log("rejected_scripts", invalid_df)
    draft.replace(
        DIM_SERIES.name, dimensions.apply_entries(draft.read(DIM_SERIES.name), entries)
    )


def update_catalogue(warehouse: Snapshot, entries: DataFrame) -> Snapshot:
    """Apply catalogue entries and commit the updated catalogue."""
    draft = warehouse.draft()
    stage_catalogue(draft, entries)
    return commit_with_views(draft)


def register_unknown_series(warehouse: Snapshot, staged: DataFrame) -> Snapshot:
    """Add a placeholder series for each unknown code in the usable rows, so that their batches can be loaded."""
    catalogue = dimensions.add_placeholder_series(
        warehouse.read(DIM_SERIES.name), filter_usable_rows(staged)
    )
    return warehouse.publish(DIM_SERIES.name, catalogue)


def register_dates(warehouse: Snapshot, staged: DataFrame) -> Snapshot:
    """Insert missing dates from the usable rows into the date dimension, leaving existing rows unchanged."""
    dates = dimensions.add_missing_dates(
        warehouse.read(DIM_DATE.name), filter_usable_rows(staged)
    )
    return warehouse.publish(DIM_DATE.name, dates)


def complete_calendar(warehouse: Snapshot, *incoming: DataFrame) -> Snapshot:
    """Backfill the date dimension with every stored or incoming date, populating year, quarter and month."""
    dates = dimensions.build_date_dimension(
        warehouse.read(DIM_DATE.name), read_facts(warehouse), *incoming
    )
    return warehouse.publish(DIM_DATE.name, dates)

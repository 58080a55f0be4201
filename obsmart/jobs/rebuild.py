"""Rebuild the warehouse from the stored tables and all delivery types, recording the lineage of each fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from obsmart.jobs import load, refresh
from obsmart.jobs.dimensions import stage_catalogue
from obsmart.jobs.reporting import VIEWS_DATABASE, commit_with_views
from obsmart.operators.merge import keep_last_per_key
from obsmart.operators.staging import round_values
from obsmart.schemas import (
    BACKFILL,
    DIM_DATE,
    DIM_SERIES,
    FACTS,
    OBSERVATION_FIELDS,
    OBSERVATION_KEY,
    STAGED,
)
from obsmart.session import meanwhile
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.sources.tables import read_delivery, read_table
from obsmart.sources.uploads import to_uploads
from obsmart.warehouse import add_dates, replace_facts

LINEAGE = "fact_lineage"
# In ascending order of precedence, used to break ties between writes with the same received_at.
ORIGINS = ("payload", "staged", "backfill")
_LINEAGE_COLUMNS = ("origin", "delivery_id", "position")


def _latest_writes_per_key(
    df: DataFrame, origin: str, delivery_id_col: str, *order_cols: str
) -> DataFrame:
    """Return one origin's latest write per key. The last of ``order_cols`` is the position within a delivery."""
    selected_df = df.select(
        *dict.fromkeys(
            [*OBSERVATION_FIELDS, "received_at", delivery_id_col, *order_cols]
        )
    )
    return round_values(
        keep_last_per_key(selected_df, OBSERVATION_KEY, ["received_at", *order_cols])
    ).select(
        *OBSERVATION_FIELDS,
        col("received_at").alias("fetched_at"),
        lit(ORIGINS.index(origin)).alias("precedence"),
        lit(origin).alias("origin"),
        col(delivery_id_col).alias("delivery_id"),
        col(order_cols[-1]).cast("bigint").alias("position"),
    )


def _write_dimensions_and_filter_rows(
    draft: Transaction, input_dir: str, entries: DataFrame | None, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Write the dimensions with catalogue entries applied, and return the valid staged and uploaded rows."""
    spark = draft.spark
    for table in (DIM_SERIES, DIM_DATE):
        draft.replace(table.name, read_table(spark, input_dir, table))
    stage_catalogue(draft, entries)
    staged_df, _ = load.accepted_batches(
        draft, read_delivery(spark, input_dir, STAGED), scratch
    )
    return staged_df, load.accepted_uploads(
        draft, to_uploads(read_table(spark, input_dir, BACKFILL)), scratch
    )


def _write_facts_with_lineage(
    draft: Transaction, stored_df: DataFrame, updates_df: DataFrame
) -> None:
    """Write the facts and their lineage once. Both tables share the same files, each reading its own columns."""
    null_bigint = lit(None).cast("bigint")
    replace_facts(
        draft,
        stored_df.withColumns(
            dict(zip(_LINEAGE_COLUMNS, (lit("stored"), null_bigint, null_bigint)))
        ),
        updates_df,
    )
    written_df = draft.read(FACTS.name)
    folders = draft.folders(FACTS.name)
    draft.attach(
        LINEAGE, written_df.select(*FACTS.columns, *_LINEAGE_COLUMNS).schema, folders
    )
    draft.attach(FACTS.name, written_df.drop(*_LINEAGE_COLUMNS).schema, folders)


def rebuild(spark: SparkSession, input_dir: str, warehouse_dir: str) -> Snapshot:
    """Apply the catalogue entries, payloads, staged batches and uploaded rows in ``input_dir`` to its stored tables.

    Each delivery type is cleaned and quarantined using its own loader's rules, then merged last-write-wins by
    ``received_at``. ``fact_lineage`` holds every rebuilt fact with its ``origin``, ``delivery_id`` and ``position``.
    The result is a single new warehouse version that is independent of previous ones, so the rebuild is idempotent.
    """
    previous_snapshot = open_snapshot(spark, warehouse_dir)
    draft = Snapshot(
        spark, previous_snapshot.location, previous_snapshot.version
    ).draft()
    if VIEWS_DATABASE in previous_snapshot.marks:
        draft.marks[VIEWS_DATABASE] = previous_snapshot.marks[VIEWS_DATABASE]
    entries, payloads = refresh.read_input(spark, input_dir)
    with Scratch(spark) as scratch:
        with meanwhile(
            spark, _write_dimensions_and_filter_rows, draft, input_dir, entries, scratch
        ) as valid_rows_future:
            parsed_df = refresh.materialize_observations(
                refresh.deduplicate_accepted_payloads(draft, payloads), scratch
            )
        staged_df, uploaded_df = valid_rows_future.result()
        origin_dfs = [
            _latest_writes_per_key(
                refresh.filter_loadable_rows(draft, parsed_df),
                "payload",
                "payload_id",
                "payload_id",
                "line_no",
            ),
            _latest_writes_per_key(staged_df, "staged", "batch_id", "row_id"),
            _latest_writes_per_key(uploaded_df, "backfill", "upload_id", "row_id"),
        ]
        latest_df = keep_last_per_key(
            reduce(DataFrame.union, origin_dfs),
            OBSERVATION_KEY,
            ["fetched_at", "precedence"],
        )
        stored_df = read_table(spark, input_dir, FACTS)
        updates_df = scratch.table(latest_df.drop("precedence"))
        with meanwhile(
            spark,
            add_dates,
            draft,
            stored_df.select("date_id").union(updates_df.select("date_id")),
        ):
            _write_facts_with_lineage(draft, stored_df, updates_df)
    return commit_with_views(draft)

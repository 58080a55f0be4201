"""Create a warehouse, either empty or from stored tables, and run maintenance on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from obsmart.jobs.reporting import VIEWS_DATABASE, commit_with_views
from obsmart.schemas import FACTS, STAR_SCHEMA, Table
from obsmart.sources.scratch import Scratch
from obsmart.sources.snapshots import Transaction, Snapshot, open_snapshot
from obsmart.sources.tables import open_folder, read_table
from obsmart.warehouse import read_facts, replace_facts, read_stored_rows


def initialise(
    spark: SparkSession, warehouse_dir: str, seed_dir: str | None = None
) -> Snapshot:
    """Create any of the three star schema tables that are missing, leaving existing ones untouched.

    If ``seed_dir`` is given, new tables are populated from the tables stored there.
    """
    snapshot = open_snapshot(spark, warehouse_dir)
    missing_tables = [
        table for table in STAR_SCHEMA if table.name not in snapshot.tables
    ]
    if not missing_tables:
        return snapshot
    draft = snapshot.draft()
    for table in missing_tables:
        if seed_dir is None:
            draft.attach(table.name, table.schema)
        elif table is FACTS:
            replace_facts(draft, read_table(spark, seed_dir, table))
        else:
            draft.replace(table.name, read_table(spark, seed_dir, table))
    return draft.commit()


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Snapshot:
    """Create a scratch warehouse for trial runs as a shallow clone of the tables in ``data_dir``.

    Each table reads the source files until a job first writes to it. The source files and the
    catalog views are never modified.
    """
    source = open_folder(spark, data_dir)
    return Transaction(
        spark,
        Scratch(spark).folder(),
        1,
        source.tables,
        source.marks | {VIEWS_DATABASE: None},
    ).commit()


def compact(warehouse: Snapshot) -> Snapshot:
    """Compact the facts into large sorted files laid out for the current row count, and each log into one directory."""
    draft = warehouse.draft()
    replace_facts(draft, read_stored_rows(draft))
    for name in warehouse.tables.keys() - {FACTS.name}:
        if len(draft.folders(name)) > 1:
            draft.replace(name, draft.read(name).hint("rebalance"))
    return commit_with_views(draft)


def _describe_table(rows: DataFrame, table: Table) -> DataFrame:
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(name in table.key).alias("is_key"),
            lit(name in table.required).alias("required"),
            count("*").alias("row_count"),
            count(name).alias("non_null_count"),
        )
        for position, name in enumerate(rows.columns, start=1)
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def describe(warehouse: Snapshot) -> DataFrame:
    """Return one row per star schema column with its position, constraints, row count and non-null count."""
    table_dfs = [
        read_facts(warehouse) if table is FACTS else warehouse.read(table.name)
        for table in STAR_SCHEMA
    ]
    return reduce(DataFrame.union, map(_describe_table, table_dfs, STAR_SCHEMA))

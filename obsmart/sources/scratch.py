"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size statistics,
so Spark broadcasts it only if it is small.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from obsmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsmart-"))
    return sc.getCheckpointDir()


class Scratch:
    """A temporary folder under the shared folder, deleted when the ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.root = files.qualify_path(
            spark, f"{get_shared_folder(spark)}/obsmart-{uuid.uuid4().hex}"
        )
        self._file_system, self._own_folder = files.resolve_filesystem(spark, self.root)
        self._file_system.mkdirs(self._own_folder)
        self._file_system.deleteOnExit(self._own_folder)
        self._last_pass: str | None = None

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)

    def folder(self) -> str:
        """Return a unique, unused path under the scratch root."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame to Parquet and read it back."""
        return self._written(df, self.folder())

    def only_table(self, df: DataFrame) -> DataFrame:
        """Materialize like ``table``, then delete the output of the previous call. Intended for use in loops."""
        previous_path, self._last_pass = self._last_pass, self.folder()
        materialized_df = self._written(df, self._last_pass)
        if previous_path:
            self._file_system.delete(
                files.resolve_filesystem(self._spark, previous_path)[1], True
            )
        return materialized_df

    def _written(self, df: DataFrame, folder: str) -> DataFrame:
        df.write.parquet(folder, compression=files.COMPRESSION)
        return self._spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table that is kept until the application exits."""
    return Scratch(df.sparkSession).table(df)

"""Helpers for running NumPy transforms on size-bounded batch slices in Spark, and scratch space for multi-step jobs."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import obsmart
from obsmart.llm.arrays import run_starts, prefix_sums
from obsmart.session import changed_settings
from obsmart.sources import files
from obsmart.sources.scratch import Scratch

# Arrays derived from this much text fit in the CPU caches.
SLICE_BYTES = 2**19
# Per-row overhead added to the text size, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "16m"
_JOB_SETTINGS = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

BatchTransform = Callable[[pa.RecordBatch], Sequence]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield shared scratch space for a job's intermediate tables. The tables and shuffle files do not outlive the block."""
    with changed_settings(spark, _JOB_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, and ship this package to executors unless it was submitted as an archive.

    Evaluation is lazy, so the limit must remain set after the call. An existing session limit is preserved.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)
    package_dir = Path(obsmart.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{Scratch(spark).folder()}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def slice_bounds(
    texts: pa.Array,
    max_bytes: int = SLICE_BYTES,
    split_points: np.ndarray | None = None,
) -> list[slice]:
    """Return consecutive slices of at most ``max_bytes`` plus one text, or plus one group if group starts are given."""
    split_points = np.arange(len(texts)) if split_points is None else split_points
    byte_offsets = prefix_sums(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        split_points
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*split_points[run_starts(byte_offsets // max_bytes)].tolist(), len(texts)]
        )
    ]


def map_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns as Arrow arrays, NumPy arrays or lists."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, transform: BatchTransform, schema: str, size_column: str = "text"
) -> DataFrame:
    """Apply ``transform`` to batch slices bounded by the byte size of ``size_column``."""
    return map_tasks(
        df,
        lambda batches: (
            transform(batch[bounds])
            for batch in batches
            for bounds in slice_bounds(batch[size_column])
        ),
        schema,
    )


def group_starts(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return the first row index of each group. The batch must be sorted by the numeric, non-null ``key_columns``."""
    return np.unique(
        np.concatenate([run_starts(batch[name].to_numpy()) for name in key_columns])
    )


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    transform: BatchTransform,
    schema: str,
    size_column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but never splits a group across slices. The caller must bound the group size.

    Small groups share a slice, which avoids the per-group call overhead of ``applyInArrow``.
    """

    def rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            *complete_slices, last_slice = slice_bounds(
                batch[size_column], max_bytes, group_starts(batch, key_columns)
            )
            yield from (batch[bounds] for bounds in complete_slices)
            pending = [batch[last_slice]]
        yield from pending

    # An explicit partition count prevents AQE from coalescing partitions that are small in bytes.
    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession), *key_columns
    ).sortWithinPartitions(*key_columns)
    return map_tasks(
        partitioned, lambda batches: map(transform, rebatch_by_group(batches)), schema
    )

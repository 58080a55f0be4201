"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, and overwriting a folder that a plan reads destroys its input. Instead, a job
writes new folders under ``data/`` and then adds a numbered JSON manifest under ``versions/`` listing the folders
of every table. Readers use the latest manifest, so they see all of a job's writes or none, and a failed job
leaves only unreferenced folders. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from obsmart.sources import files

# The values of a table's integer partition columns.
Partition = tuple[int, ...]
# Each write gets a Hive-style folder name, so partition discovery treats multiple writes as one table.
_WRITE_FOLDER_PREFIX = "/write=v"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. None of this job's writes are visible, so it is safe to retry."""


@dataclass
class StoredTable:
    """A table's schema and data folders."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """The tables at a location as of one version, plus the progress markers that jobs resume from."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def folders(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """List a table's Parquet folders, optionally pruned to those that may contain the given partitions."""
        selected = {(), *(partitions or ())}
        return [
            folder
            for folder in self.tables[name].folders
            if partitions is None or _parse_partition(folder) in selected
        ]

    def read(
        self,
        name: str,
        partitions: Collection[Partition] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table, using its stored schema unless ``schema`` is given."""
        schema = schema or StructType.fromJson(self.tables[name].schema)
        return read_folders(self.spark, self.folders(name, partitions), schema)

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        tables, marks = copy.deepcopy((self.tables, self.marks))
        return Transaction(self.spark, self.location, self.version + 1, tables, marks)

    def publish(self, name: str, df: DataFrame) -> Snapshot:
        """Replace one table and commit the result as a new version."""
        txn = self.draft()
        txn.replace(name, df)
        return txn.commit()


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until ``commit``."""

    def attach(
        self, name: str, schema: StructType, folders: Sequence[str] = ()
    ) -> None:
        """Register a table with the given schema, either empty or backed by existing folders."""
        self.tables[name] = StoredTable(schema.jsonValue(), list(folders))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and read back the written rows."""
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), self._write(name, df, partition_by)
        )
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table and read back the appended rows."""
        new_folders = self._write(name, df, partition_by)
        self.tables.setdefault(name, StoredTable(df.schema.jsonValue())).folders.extend(
            new_folders
        )
        return read_folders(self.spark, new_folders, df.schema)

    def log(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` with a ``version`` column set to this transaction's version."""
        return self.append(
            name, df.withColumn("version", lit(self.version)), partition_by
        ).drop("version")

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Collection[Partition],
    ) -> None:
        """Replace the rows that ``read`` returns for the given partitions with ``df``."""
        retained_folders = set(self.folders(name)) - set(self.folders(name, partitions))
        self.tables[name].folders = [
            *sorted(retained_folders),
            *self._write(name, df, partition_by),
        ]

    def commit(self) -> Snapshot:
        """Atomically commit all writes in this transaction."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest_json = json.dumps(
            {"version": self.version, "tables": tables, "marks": self.marks}, indent=1
        )
        try:
            files.create_text_atomically(
                self.spark, _version_file(self.location, self.version), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {self.version} of {self.location} exists"
            ) from error
        return _from_json(self.spark, self.location, manifest_json)

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        folder = f"{self.location}/data/{name}{_WRITE_FOLDER_PREFIX}{self.version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            folder,
            partitionBy=list(partition_by) or None,
            compression=files.COMPRESSION,
        )
        return files.glob_paths(
            self.spark,
            files.escape_glob(folder)
            + "".join(f"/{column}=*" for column in partition_by),
        )


def _parse_partition(folder: str) -> Partition:
    """Parse partition values from a path. Return ``()`` for an unpartitioned folder, which may contain any row."""
    _, separator, suffix = folder.rpartition(_WRITE_FOLDER_PREFIX)
    return tuple(map(int, re.findall(r"=(-?\d+)", suffix))) if separator else ()


def _version_file(location: str, version: int) -> str:
    return f"{location}/versions/{version:012d}.json"


def _from_json(spark: SparkSession, location: str, manifest_json: str) -> Snapshot:
    manifest = json.loads(manifest_json)
    tables = {name: StoredTable(**table) for name, table in manifest["tables"].items()}
    return Snapshot(spark, location, manifest["version"], tables, manifest["marks"])


def group_by_table_folder(folders: Collection[str]) -> dict[str, list[str]]:
    """Group folders by table base path. Externally written folders are grouped under the empty string."""
    return {
        base_path: list(paths)
        for base_path, paths in groupby(
            sorted(folders), lambda folder: folder.rpartition(_WRITE_FOLDER_PREFIX)[0]
        )
    }


def read_folders(
    spark: SparkSession, folders: Collection[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet folders into one DataFrame that supports partition pruning."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    dfs = [
        spark.read.schema(schema)
        .options(**{"basePath": base_path} if base_path else {})
        .parquet(*paths)
        .select(schema.names)
        for base_path, paths in group_by_table_folder(folders).items()
    ]
    return reduce(DataFrame.union, dfs)


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest version by exponential search, since versions are contiguous and streams can create many."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _version_file(location, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def open_snapshot(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open the given version, or the latest by default. A location with no commits has version 0 and no tables."""
    location = files.qualify_path(spark, location)
    version = _find_latest_version(spark, location) if version is None else version
    if not version:
        return Snapshot(spark, location)
    return _from_json(
        spark, location, files.read_text(spark, _version_file(location, version))
    )


def find_unreferenced_folders(latest: Snapshot, keep_versions: int) -> list[str]:
    """List data folders not referenced by the last ``keep_versions`` versions, so they can be archived or deleted.

    Folders of versions that are not yet committed are excluded because they may belong to a running job.
    """
    spark, location = latest.spark, latest.location
    referenced = set()
    for version in range(
        max(1, latest.version - max(keep_versions, 1) + 1), latest.version + 1
    ):
        snapshot = open_snapshot(spark, location, version)
        referenced.update(
            folder for name in snapshot.tables for folder in snapshot.folders(name)
        )
    depths = {
        folder.rsplit("/", depth)[0]: depth
        for folder in referenced
        if (depth := len(_parse_partition(folder)))
    }
    candidates = []
    for folder in files.glob_paths(
        spark, f"{files.escape_glob(location)}/data/*{_WRITE_FOLDER_PREFIX}*"
    ):
        if (
            int(folder.rpartition(_WRITE_FOLDER_PREFIX)[2].partition("-")[0])
            <= latest.version
        ):
            candidates += files.glob_paths(
                spark, files.escape_glob(folder) + "/*=*" * depths.get(folder, 0)
            )
    return [folder for folder in candidates if folder not in referenced]

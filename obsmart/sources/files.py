"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import os
import re
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Codec for all Parquet output: about 25% smaller than the default, and no slower.
COMPRESSION = "zstd"
SINGLE_WRITER_SETTING = "spark.obsmart.singleWriter"
# File systems where rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    file_system, hadoop_path = resolve_filesystem(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of an optionally compressed UTF-8 file, or an empty string if there is none."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        reader = jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        return next(
            filter(str.strip, iter(jvm.java.io.BufferedReader(reader).readLine, None)),
            "",
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. With concurrent writers, all but one get ``FileExistsError``.

    Uses a hard link on local disk and a rename on HDFS and Azure. Other stores have no equivalent atomic operation,
    so the session must declare itself the only writer via ``SINGLE_WRITER_SETTING``.
    """
    file_system, target_path = resolve_filesystem(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    write_bytes(spark, temp_path.toString(), text.encode())
    try:
        temp_uri = file_system.resolvePath(temp_path).toUri()
        if temp_uri.getScheme() == "file":
            os.link(
                temp_uri.getPath(),
                Path(temp_uri.getPath()).with_name(target_path.getName()),
            )
            return
        require_exclusive_rename(spark, temp_uri.getScheme())
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)
    finally:
        file_system.delete(temp_path, False)


def require_exclusive_rename(spark: SparkSession, scheme: str) -> None:
    """Raise unless the file system supports atomic rename without overwrite, or single-writer mode is enabled."""
    if (
        scheme not in _EXCLUSIVE_RENAME
        and spark.conf.get(SINGLE_WRITER_SETTING, "false").lower() != "true"
    ):
        raise RuntimeError(
            f"{scheme} cannot refuse a second writer; set {SINGLE_WRITER_SETTING}=true if there is none"
        )

"""Helpers for small-file I/O and folder listings on any file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(fs_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def new_run_path(folder: str) -> str:
    """Return a unique timestamped path in `folder`, so reruns do not collide with earlier output."""
    return (
        f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )


def describe(spark: SparkSession, path: str, data_files: Sequence[str]) -> str:
    """Return a metadata signature that changes when the `data_files` at `path` are replaced.

    Uses a data file's modification time because object stores do not track one for folders.
    """
    fs, fs_path = hadoop_path(spark, path)
    mtime = fs.getFileStatus(
        hadoop_path(spark, unquote(min(data_files)))[1]
    ).getModificationTime()
    return f"{sorted(data_files)} {mtime} {fs.getContentSummary(fs_path).getLength()}"


def read_json(spark: SparkSession, path: str) -> Any:
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically, failing if it already exists."""
    fs, fs_path = hadoop_path(spark, path)
    _, staging_path = hadoop_path(spark, _new_staging_path(path))
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(value, indent=1, sort_keys=True).encode())
    finally:
        stream.close()
    if fs.exists(fs_path) or not fs.rename(staging_path, fs_path):
        raise FileExistsError(f"{path} was created by another writer")


def write_parquet_atomically(df: DataFrame, folder: str, rows_per_file: int) -> None:
    """Write `df` to a Parquet folder atomically, skipping the write if the folder already exists."""
    fs, fs_path = hadoop_path(df.sparkSession, folder)
    if fs.exists(fs_path):
        return
    staging_path = _new_staging_path(folder)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
    if not fs.rename(hadoop_path(df.sparkSession, staging_path)[1], fs_path):
        raise OSError(f"could not move {staging_path} to {folder}")


def _new_staging_path(path: str) -> str:
    """Return a unique hidden path next to `path` that Spark readers ignore."""
    return f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"

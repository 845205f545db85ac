"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint folder.

Writing a table truncates lineage and survives executor loss. Unlike a checkpointed RDD, it also gives
the optimizer accurate size statistics, so iterative jobs broadcast only their small intermediate results.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from larder.sources.files import hadoop_path

# The folder backing each DataFrame returned by `materialize`. `discard` deletes only these folders.
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[ScratchScope | None] = ContextVar("open_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_dir(spark)}/larder-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint folder, to be deleted when the application exits."""
    path = new_scratch_path(spark, purpose)
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return path


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects the row count (as `rows`) and `metrics` during the write."""
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_exprs), observation


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using `session` if one is given.

    The files are deleted by `discard`, when their `scratch_scope` closes or when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return _read_back(session or rows.sparkSession, rows, path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the metrics from `observe_metrics`, saving loops a second job."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def discard(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed; ignore other DataFrames."""
    for df in dfs:
        path = _checkpoint_folders.pop(df, None)
        if path is not None:
            fs, fs_path = hadoop_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(fs_path)
            fs.delete(fs_path, True)


class ScratchScope:
    """Tracks the DataFrames materialized within a `scratch_scope` block."""

    def __init__(self, outer: ScratchScope | None):
        self.made: list[DataFrame] = []
        self._outer = outer

    def keep(self, df: DataFrame) -> None:
        """Exclude `df` from this scope's cleanup and transfer it to the outer scope, if any."""
        self.made = [tracked for tracked in self.made if tracked is not df]
        if self._outer is not None:
            self._outer.made.append(df)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Discard everything materialized in the block on exit, so that long jobs do not accumulate files."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        discard(*scope.made)


def _read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    fs, fs_path = hadoop_path(spark, path)
    fs.deleteOnExit(fs_path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _checkpoint_folders[materialized] = path
    if (scope := _active_scope.get()) is not None:
        scope.made.append(materialized)
    return materialized

"""DataFrame size estimation, partition sizing and physical plan checks."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame

# Number of narrow rows that one task can group and sort within a few hundred megabytes.
TASK_ROWS = 2_500_000
_MIN_TASKS = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The session's `spark.sql.shuffle.partitions`; for a local one that leaves it unset, its cores."""
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None and spark.sparkContext.master.startswith(
        "local"
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def estimate_num_partitions(rows: DataFrame, count: float) -> int:
    """Return the smallest partition count that fits `count` narrow rows and keeps the session's cores busy."""
    tasks_per_wave = min(
        get_shuffle_partitions(rows),
        max(rows.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS),
    )
    return tasks_per_wave * max(1, math.ceil(count / TASK_ROWS / tasks_per_wave))


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` before a transformation that multiplies the row count.

    The partition count is explicit because adaptive query execution would coalesce the small input partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold_bytes


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan for `rows` is a plain scan, with no shuffle or broadcast exchange."""
    return "Exchange" not in _get_physical_plan(rows)


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether computing `rows` requires a shuffle, rather than only scans and broadcasts."""
    return re.search(r"\bExchange\b", _get_physical_plan(rows)) is not None


def _get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

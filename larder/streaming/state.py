"""Stateful deduplication that emits only the rows a batch changed. Requires the `update` output mode.

Unlike `dropDuplicates`, these aggregations partially aggregate hot keys before the shuffle. Their state
never expires. It records the ID of the batch in which each retained row first appeared. A retried batch
keeps its ID, so a row is new if and only if that ID is the current one. No timestamps are involved.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from larder.operators.upsert import get_latest_rows


def deduplicate_latest(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the latest row per key, ranked by `order_by`, whenever a batch adds or supersedes it."""
    latest = get_latest_rows(
        stream.withColumn("earliness", -_current_batch_id()),
        key,
        [*order_by, "earliness"],
    )
    return latest.filter(col("earliness") == -_current_batch_id()).drop("earliness")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    return deduplicate_latest(stream, stream.columns, [])


def _current_batch_id() -> Column:
    """Return the current batch ID, which Spark exposes as a task property but not as a SQL function."""

    def repeat_batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    return arrow_udf(repeat_batch_id, "bigint").asNondeterministic()(lit(True))

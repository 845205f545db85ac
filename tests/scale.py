"""Helpers for testing large-scale query plans and I/O on small tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import SparkSession

from larder.plans import skew


@dataclass
class StageIOMetrics:
    """Per-stage input records, shuffle write records, shuffle write bytes and output bytes."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)
    shuffled_bytes: list[int] = field(default_factory=list)
    stored_bytes: list[int] = field(default_factory=list)


@contextmanager
def plans_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans by disabling automatic broadcast joins and lowering the hot-key salting threshold."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 5)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def measured_traffic(spark: SparkSession) -> Iterator[StageIOMetrics]:
    """Yield I/O metrics for jobs started in the block. They are populated from Spark's status store on exit."""
    metrics = StageIOMetrics()
    tag = uuid.uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.read.append(stage.inputRecords())
            metrics.shuffled.append(stage.shuffleWriteRecords())
            metrics.shuffled_bytes.append(stage.shuffleWriteBytes())
            metrics.stored_bytes.append(stage.outputBytes())

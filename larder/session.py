"""SparkSession setup for the CLI. Library functions work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied unless overridden by the deployment.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat the same few plans, so let them reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state never expires because late data is always accepted. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using `DEFAULT_SETTINGS` as defaults and `settings` as overrides."""
    overrides = list((settings or {}).items())
    # Settings from `spark-submit` and `spark-defaults.conf` are only visible once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf.setAll(overrides)).getOrCreate()

"""Backfill a streaming job's store from completed exports, in batches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.sources import files
from larder.sources.exports import Exports, Source
from larder.sources.store import Store
from larder.streaming.runner import StreamJob, read_stream

FILES_PER_BATCH = 1_000


class BatchConfig(NamedTuple):
    """Micro-batch limits: at most `max_files` per batch, and at least `min_batches` per export with enough rows."""

    max_files: int = FILES_PER_BATCH
    min_batches: int = 3


def backfill(
    job_factory: Callable[..., StreamJob],
    exports: Exports,
    sources: Sequence[Source],
    store: Store,
    config: BatchConfig = BatchConfig(),
) -> Store:
    """Build a job by passing `job_factory` one stream per source, and run it on all available data.

    Calling this again on the same store resumes from the job's checkpoint.
    """
    return job_factory(
        *(read_export_stream(exports, source, store.path, config) for source in sources)
    ).catch_up(store)


def read_export_stream(
    exports: Exports, source: Source, work_folder: str, config: BatchConfig
) -> DataFrame:
    """Read an export as a stream, in place where possible.

    A file stream reads whole files with the declared schema. An export with different types, or with fewer files
    than `min_batches`, is first rewritten into suitable files under `work_folder`, without a shuffle.
    """
    spark = exports.spark
    df = exports[source]
    folder = exports.paths[source]
    num_files = len(df.inputFiles())
    if num_files < config.min_batches or not source.is_stored_as(
        spark.read.parquet(folder, recursiveFileLookup=True)
    ):
        folder = f"{work_folder}/landing/{source.name}"
        landing_path = f"{folder}/{exports.fingerprint([source])}"
        files.write_parquet_atomically(
            df, landing_path, rows_per_file=math.ceil(df.count() / config.min_batches)
        )
        num_files = len(files.list_names(spark, landing_path))
    return read_stream(
        spark,
        source,
        folder,
        min(config.max_files, max(1, num_files // config.min_batches)),
    )

"""Read export files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.plans.scratch import materialize, scratch_scope
from larder.sources.exports import Source
from larder.sources.store import Store, StoreTransaction


def read_stream(
    spark: SparkSession, source: Source, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the declared schema of `source`."""
    reader = spark.readStream.schema(source.schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(NamedTuple):
    """A stream and the function that stages each of its micro-batches.

    Table changes and the batch ID are committed atomically, which makes replays idempotent: after a
    restart, a committed batch is skipped and an uncommitted one resumes from the tables it had staged.
    """

    name: str
    stream: DataFrame
    stage: Callable[[StoreTransaction, DataFrame], None]
    output_mode: str = "append"

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger_interval`, it processes the available data and stops."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Consume the batch even if it is skipped, as that is what advances the streaming state.
                df = materialize(batch, store.spark)
                last_committed_id = store.mark(self.name)
                if last_committed_id is None or last_committed_id < batch_id:
                    txn = store.update(f"{self.name}-{batch_id}")
                    self.stage(txn, df)
                    txn.commit({self.name: batch_id})

        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.path}/streams/{self.name}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store: Store) -> Store:
        """Process all files that have arrived since the last run, then stop."""
        self.start(store).awaitTermination()
        return store

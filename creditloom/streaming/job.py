"""Shared support for streaming jobs: checkpointing and idempotent micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.runtime import cached
from creditloom.sources.outputs import OutputFolder

# Deduplication state never expires, so it would outgrow the default on-heap state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles every row to the task holding the state for its key. Each
    Arrow batch is deduplicated first, so that a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint to ``output``.

    On restart, Spark replays the unfinished batch with the same batch number. ``handle`` keys its
    writes on that number, so no rows are lost or duplicated. Jobs do not set a watermark: late rows
    must still be processed, and duplicates must be detected however late they arrive.
    """

    def __init__(self, output: OutputFolder):
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations, such as deduplication, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, number: int) -> None:
        """Write one cached micro-batch. Numbers start at 1; 0 is reserved for the initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table for the batches processed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run at the interval ``every``, such as '1 minute'."""

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.handle(batch, batch_id + 1)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        with _state_store_defaults(stream.sparkSession):
            return writer.start(checkpointLocation=self.output.path("_checkpoint"))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session while a query starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

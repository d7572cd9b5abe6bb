"""Shared logic for starting, draining and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocktake.storage.store import Store

# Late rows must not be dropped, so state is never evicted and belongs on disk. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamFlow(NamedTuple):
    """A streaming DataFrame and its ``foreachBatch`` handler, which receives the updated rows and the batch id."""

    name: str
    rows: DataFrame
    on_batch: Callable[[DataFrame, int], object]


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in a store.

    Checkpoints are also kept in the store, so restarting a job with the same store resumes it.
    An interrupted micro-batch is replayed, so every ``on_batch`` must be idempotent.
    """

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        """Define the transformations of the stream and their sinks."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table. Safe to call while the job is running."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggered every ``interval`` (e.g. ``"10 seconds"``), or else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _use_rocksdb_state_store(stream.sparkSession):
            return [
                flow.rows.writeStream.outputMode("update")
                .option(
                    "checkpointLocation", self.store.path(f"checkpoints/{flow.name}")
                )
                .trigger(**trigger)
                .foreachBatch(flow.on_batch)
                .start()
                for flow in self.flows(stream)
            ]

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, wait for it to terminate and return its :meth:`result`."""
        queries = self.start(stream, interval)
        try:
            # Poll the queries round-robin so that a failure in any flow stops them all.
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()
        try:
            return self.result()
        except FileNotFoundError:
            # A stream with no input files triggers no batch, so process an empty one to create the tables.
            for flow in self.flows(self.store.spark.createDataFrame([], stream.schema)):
                flow.on_batch(flow.rows, -1)
            return self.result()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings. Queries copy the session config when they start."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

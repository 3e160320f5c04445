"""Base class for streaming jobs, covering checkpointing and query startup.

A job writes each micro-batch's output under its batch id, based on the state written by earlier
batches. Spark retries a failed batch with the same id and rows, so these idempotent writes give
exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapledger.session import session_conf
from tapledger.sources.folders import join_path

# State grows with the input, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job whose tables and checkpoint are stored in ``folder`` and are only valid together."""

    columns: tuple[str, ...] = ("*",)
    output_mode = "append"
    is_stateful = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        Args:
            interval: The trigger interval, such as ``"1 minute"``. If omitted, the job processes
                all available data and stops.
            state_partitions: The number of state store partitions for a stateful job, fixed
                permanently on first start. Defaults to ``spark.sql.shuffle.partitions``.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .foreachBatch(self.store)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        state_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.is_stateful and state_partitions:
            state_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_conf(self.spark, state_conf):
            return writer.trigger(**trigger).start()

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, select ``columns`` from the single input."""
        (stream,) = streams
        return stream.select(*self.columns)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`transform` output to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.session import new_scratch_folder, shuffle_partitions
from tapledger.sources import folders
from tapledger.streaming.job import StreamingJob

_ROWS_PER_STATE_STORE = 50_000
# A batch often has only a few files; small row groups let Spark split each across many tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(job: StreamingJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream all rows of each table through a new job and return its result.

    The job stops after each batch and resumes from its checkpoint for the next.

    Args:
        tables: One per job input, with an extra numeric ``arrival`` column that increases in
            arrival order. Its range is split into ``num_batches`` equal-width intervals.
    """
    sources = [_ReplayInputFolder(df, num_batches) for df in tables]
    # Each state store adds a commit per batch, so scale the partition count with the row count.
    num_state_partitions = min(
        sum(source.size for source in sources) // _ROWS_PER_STATE_STORE + 2,
        shuffle_partitions(job.spark),
    )
    for batch_number in range(1, num_batches + 1):
        streams = [source.deliver(batch_number) for source in sources]
        job.start(*streams, state_partitions=num_state_partitions).awaitTermination()
    return job.read()


class _ReplayInputFolder:
    """A streaming source folder and the staged batches to be moved into it."""

    def __init__(self, df: DataFrame, num_batches: int) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        root = new_scratch_folder(self._spark, "replay")
        self._waiting = folders.join_path(root, "waiting")
        self._watched = folders.join_path(root, "inbox")

        self.size, min_arrival, max_arrival = df.selectExpr(
            "count(*)", "min(arrival)", "max(arrival)"
        ).first()
        min_arrival, span = (
            (min_arrival, max_arrival - min_arrival + 1) if self.size else (0, 1)
        )
        normalized_arrival = (
            F.col("arrival").cast("double") - float(min_arrival)
        ) / float(span)
        batch_number = F.least(
            F.floor(normalized_arrival * num_batches) + 1, F.lit(num_batches)
        )
        batched_df = df.withColumn("part", batch_number).drop("arrival")
        writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(self._waiting, partitionBy="part")
        folders.make_folder(self._spark, self._watched)

    def deliver(self, batch_number: int) -> DataFrame:
        """Move a staged batch into the source folder and return a stream over that folder."""
        staged_path = folders.join_path(self._waiting, f"part={batch_number}")
        if folders.exists(self._spark, staged_path):
            folders.move(
                self._spark,
                staged_path,
                folders.join_path(self._watched, str(batch_number)),
            )
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._watched, recursiveFileLookup=True)

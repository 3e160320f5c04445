"""Materialize intermediate tables in the shared scratch directory.

A materialized table survives executor loss and gives Spark accurate size statistics. Both sides
of a join between two such tables come directly from a shuffle, so adaptive query execution (AQE)
can split a skewed key across many tasks.
"""

from __future__ import annotations

import itertools
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tapledger.session import new_scratch_folder, scratch_root, session_conf
from tapledger.sources.folders import (
    join_path,
    success_marker_writer,
    resolve_hadoop_path,
)

_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table and read it back. The table is not cleaned up."""
    return write_table(df, new_scratch_folder(df.sparkSession, "table"))


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, which must not exist, and read it back."""
    spark = df.sparkSession
    with session_conf(spark, _WRITE_CONF):
        success_marker_writer(df).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class ScratchWorkspace:
    """A temporary folder for one job's tables, deleted when the ``with`` block exits.

    It is located in the shared scratch directory by default. Pass ``inside`` to place it in the
    folder that its output will be moved to.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, inside: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = join_path(
            inside or scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}"
        )
        self._numbers = itertools.count()

    def new_folder(self) -> str:
        """Return an unused path inside the workspace."""
        return join_path(self._folder, str(next(self._numbers)))

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`store`, but the result is only readable until the ``with`` block exits."""
        return write_table(df, self.new_folder())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, workspace_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(workspace_path, True)

"""Helpers for Spark sessions, checkpoints and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakSet

from pyspark import SparkConf
from pyspark.sql import Column, DataFrame, SparkSession

from tapledger.errors import ConfigurationError
from tapledger.sources.folders import join_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_checkpointed: WeakSet[DataFrame] = WeakSet()


def build_session(
    app_name: str = "tapledger",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master and resources normally come from ``spark-submit``."""
    spark_conf = SparkConf().setAppName(app_name)
    spark_conf.set("spark.sql.session.timeZone", "UTC")
    spark_conf.set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if master:
        spark_conf.setMaster(master)
    spark_conf.setAll(list((conf or {}).items()))
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because a temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapledger-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once to the shared scratch directory, truncating its lineage."""
    if df in _checkpointed:
        return df
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    _checkpointed.add(checkpointed_df := df.checkpoint())
    return checkpointed_df


def checkpoint_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``condition`` is true and those where it is false.

    Both results read from a single checkpoint, and calling :func:`checkpoint` on either is a
    no-op. Upstream shuffle files are cleaned up as soon as the checkpoint is written.
    """
    with session_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # A DataFrame captures this setting at creation, so select("*") creates a new one.
        checkpointed_df = checkpoint(df.select("*"))
    splits = checkpointed_df.filter(condition), checkpointed_df.filter(~condition)
    _checkpointed.update(splits)
    return splits


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Repartitioning to an explicit count stops Spark from coalescing small partitions, which
    matters when a few rows are about to be exploded into many.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

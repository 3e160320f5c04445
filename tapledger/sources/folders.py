"""Hadoop file system utilities for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_SUCCESS_MARKER = "_SUCCESS"
_OUTGOING_NAME = "_outgoing"
_PAGE_ROW_GROUP_BYTES = 16 * 2**20


def join_path(root: str, *parts: str) -> str:
    """Join path segments with slashes, preserving a URI scheme such as ``s3a://``."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def timestamped_name() -> str:
    """Return a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path`` as an absolute URI."""
    return qualify_path(spark, path).rpartition("/")[0]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option(SUCCESS_MARKER_SETTING, "true")


def page_writer(df: DataFrame) -> DataFrameWriter:
    """Return a :func:`success_marker_writer` for Parquet rows that contain whole API pages.

    Row groups are kept small because readers decode up to a full row group at once and a page
    can be 100 kB.
    """
    return success_marker_writer(df).option("parquet.block.size", _PAGE_ROW_GROUP_BYTES)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker from :func:`success_marker_writer`."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_folder(spark: SparkSession, new: str, folder: str) -> None:
    """Replace ``folder`` with ``new``, archiving the old contents under ``<folder>_retired``."""
    backup_path = folder + _OUTGOING_NAME

    def archive_backup() -> None:
        if exists(spark, backup_path):
            move(spark, backup_path, join_path(f"{folder}_retired", timestamped_name()))

    if exists(spark, folder):
        archive_backup()
        move(spark, folder, backup_path)
    move(spark, new, folder)
    archive_backup()


def find_interrupted_swap_backup(spark: SparkSession, folder: str) -> str | None:
    """Return the backup path if an interrupted :func:`replace_folder` left ``folder`` missing."""
    backup_path = folder + _OUTGOING_NAME
    return (
        backup_path
        if exists(spark, backup_path) and not exists(spark, folder)
        else None
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = join_path(folder, f"_{name}")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

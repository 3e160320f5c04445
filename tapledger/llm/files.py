"""Read and write custom-format files directly from Spark tasks.

Each task attempt writes to unique file names and returns one row per completed file. Spark commits
those rows as a manifest table, and readers open only the files it lists. Orphaned files from failed
or speculative attempts are therefore never read, and no renames are needed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tapledger.errors import ConfigurationError, MissingTableError
from tapledger.scratch import write_table
from tapledger.sources import folders

_MANIFEST = "manifest"


def create_dataset_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` for a new dataset and return its fully qualified URI for use in tasks."""
    if folders.exists(spark, folders.join_path(folder, _MANIFEST)):
        raise ConfigurationError(f"{folder} already holds a dataset")
    folders.make_folder(spark, folder)
    return folders.qualify_path(spark, folder)


def commit_manifest(completed_files: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and record their completed files in the manifest."""
    return write_table(completed_files, folders.join_path(folder, _MANIFEST))


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest written by :func:`commit_manifest`."""
    manifest_path = folders.join_path(folder, _MANIFEST)
    if not folders.is_complete(spark, manifest_path):
        raise MissingTableError(f"{folder} holds no finished dataset")
    return spark.read.schema(schema).parquet(manifest_path)


def new_file_name(file_index: int, suffix: str) -> str:
    """Generate a unique file name for this task. Names sort by partition, then ``file_index``."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_filesystem(folders.join_path(folder, name))
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, path = uri.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, '/:@')}"
    )

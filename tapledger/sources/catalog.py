"""Publish DataFrames as catalog tables and read them back by name.

New data is always staged first, so a failed write leaves the table unchanged. The staging folder
then either replaces the table folder, which preserves the table's location, or becomes the new
location in the catalog, which is atomic for all readers. Replaced files are retained until the
table owner expires them.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapledger import __version__
from tapledger.errors import ConfigurationError, MissingTableError
from tapledger.functions.text import quoted
from tapledger.scratch import ScratchWorkspace
from tapledger.session import session_conf
from tapledger.sources import folders

_log = logging.getLogger(__name__)

VERSION_PROPERTY = "tapledger.version"

# Built-in Spark file formats. Any other format is written through its DataSource V2 catalog.
_FILE_FORMATS = ("parquet", "orc")

_TABLE_PROPERTIES = f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{__version__}')"
_PARTITIONED_WRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Per-file overhead dominates for small partitions, so avoid coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@dataclass(frozen=True)
class Table:
    """The name and location of a catalog table, which may not exist yet.

    Names are always qualified, so the session's current database is neither used nor changed.

    Attributes:
        atomic: Write each load to a new folder under ``<location>_versions`` and point the catalog
            at it. Otherwise the data stays at ``location``, old files move to
            ``<location>_retired``, and a query that runs during the swap may need to be retried.
    """

    database: str
    name: str
    location: str
    database_location: str
    table_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    atomic: bool = False

    @property
    def qualified_name(self) -> str:
        return f"{self._quoted_database}.{quoted(self.name)}"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.qualified_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame.

        A session without a metastore starts with an empty catalog, so a table published by an
        earlier session is re-registered first.

        Raises:
            MissingTableError: The table was never published.
        """
        if (
            backup_path := folders.find_interrupted_swap_backup(spark, self.location)
        ) is not None:
            return spark.read.load(backup_path, format=self.table_format)
        if not self._is_published(spark):
            label = f"table {self.database}.{self.name}"
            raise MissingTableError(f"{label} does not exist; publish it first")
        return spark.table(self.qualified_name)

    def preview(self, spark: SparkSession, key: str, num_rows: int = 100) -> DataFrame:
        """Return the first rows ordered by non-null ``key``; deterministic if the key is unique."""
        return self.read(spark).dropna(subset=[key]).orderBy(key).limit(num_rows)

    def file_layout(self, spark: SparkSession) -> DataFrame:
        """Return all rows with their file name (``data_file``) and 0-based index (``file_row``)."""
        return self.read(spark).selectExpr(
            "*", "_metadata.file_name AS data_file", "_metadata.row_index AS file_row"
        )

    def create(
        self, spark: SparkSession, schema: StructType, folder: str | None = None
    ) -> None:
        """Create the database and table if missing. ``folder`` defaults to ``location``."""
        folder = folder or self.location
        self._create_database(spark)
        if self.table_format in _FILE_FORMATS and not folders.exists(spark, folder):
            folders.make_folder(spark, folder)
        partition_cols = ", ".join(map(quoted, self.partition_by))
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified_name} ({schema.toNullable().toDDL()})",
            f"USING {self.table_format}",
            f"PARTITIONED BY ({partition_cols})" if partition_cols else "",
            f"LOCATION {_path_literal(spark, folder)}",
            _TABLE_PROPERTIES,
        ]
        spark.sql(" ".join(clauses))
        if self._has_partitions(spark):
            spark.catalog.recoverPartitions(self.qualified_name)

    def add_columns(self, spark: SparkSession, columns: StructType) -> None:
        """Add any ``columns`` missing from the table. New columns are null in existing rows.

        Raises:
            ConfigurationError: A column already exists with a different type.
        """
        dtypes = dict(self.read(spark).dtypes)
        for column in columns:
            if dtypes.get(column.name) not in (None, column.dataType.simpleString()):
                raise ConfigurationError(
                    f"{column.name} already is of type {dtypes[column.name]}"
                )
        new_columns = StructType(
            [column for column in columns if column.name not in dtypes]
        )
        if new_columns.fields:
            spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )

    def publish(
        self, df: DataFrame, *, sort_by: Sequence[str] = (), ignore_empty: bool = False
    ) -> None:
        """Overwrite the table with ``df``, creating the database and table if needed.

        The schema and properties are only set at creation; columns are matched by name. ``df`` may
        read from the table itself. Partitioned tables use dynamic partition overwrite, so only the
        partitions present in ``df`` are replaced.

        Args:
            sort_by: Columns to sort by within each data file. There is no order across files.
            ignore_empty: Leave a published table unchanged when ``df`` is empty.
        """
        is_published = self._is_published(df.sparkSession)
        if is_published:
            df = self._in_table_form(df)
        if self.partition_by:
            # Rebalance to write few files per partition while letting AQE split large partitions.
            df = df.hint("rebalance", *self.partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *sort_by)

        if self.partition_by or self.table_format not in _FILE_FORMATS:
            self._overwrite_partitions(df, is_published)
        else:
            self._replace_files(df, is_published, ignore_empty)

    def publish_view(self, spark: SparkSession, query: str) -> None:
        """Publish ``query`` as a view under this name, until :meth:`publish` replaces it."""
        self._note_source(spark, query=query)
        self._create_view(spark, query)

    @property
    def _quoted_database(self) -> str:
        return ".".join(map(quoted, self.database.split(".")))

    @property
    def _source_notes(self) -> str:
        """Folder of pointer files that record the data path or view query behind this name.

        It only exists once the name has pointed to something other than ``location``.
        """
        return f"{self.location}_source"

    def _overwrite_partitions(self, df: DataFrame, is_published: bool) -> None:
        spark = df.sparkSession
        if not is_published:
            self.create(spark, df.schema)
            df = self._in_table_form(df)
        if self.table_format not in _FILE_FORMATS:
            df.writeTo(self.qualified_name).overwritePartitions()
        else:
            with session_conf(spark, _PARTITIONED_WRITE_CONF):
                df.write.insertInto(self.qualified_name, overwrite=True)
        _log.info("Published %s", self.qualified_name)

    def _replace_files(
        self, df: DataFrame, is_published: bool, ignore_empty: bool
    ) -> None:
        spark = df.sparkSession
        current_path = self._registered_folder(spark) if is_published else None
        update_location = self.atomic or folders.exists(spark, self._source_notes)
        version_path = folders.join_path(
            f"{self.location}_versions", folders.timestamped_name()
        )
        target_path = (
            version_path
            if self.atomic
            else current_path if current_path and not update_location else self.location
        )

        with ScratchWorkspace(
            spark, "_staged", inside=folders.parent(spark, target_path)
        ) as workspace:
            staging_path = workspace.new_folder()
            folders.success_marker_writer(df).save(
                staging_path, format=self.table_format
            )
            if is_published and ignore_empty:
                if spark.read.load(
                    staging_path, self.table_format, df.schema
                ).isEmpty():
                    _log.warning(
                        "The load for %s is empty; nothing changes", self.qualified_name
                    )
                    return
            folders.replace_folder(spark, staging_path, target_path)

        if update_location:
            self._note_source(spark, folder=target_path)
        if current_path is None:
            if is_published:
                spark.sql(f"DROP VIEW {self.qualified_name}")
            self.create(spark, df.schema, target_path)
        elif update_location:
            location = _path_literal(spark, target_path)
            spark.sql(f"ALTER TABLE {self.qualified_name} SET LOCATION {location}")
        else:
            spark.catalog.refreshTable(self.qualified_name)
        _log.info("Published %s at %s", self.qualified_name, target_path)

    def _is_published(self, spark: SparkSession) -> bool:
        """Return whether the table or view exists, re-registering one from an earlier session."""
        if self.exists(spark):
            return True
        source = {"folder": self.location}
        if pointer_files := [
            n for n in folders.list_names(spark, self._source_notes) if n[0].isdigit()
        ]:
            pointer_df = spark.read.text(
                folders.join_path(self._source_notes, pointer_files[-1])
            )
            source = json.loads(pointer_df.first().value)
        if "query" in source:
            self._create_view(spark, source["query"])
        elif folders.is_complete(spark, source["folder"]) or self._has_partitions(
            spark
        ):
            schema = spark.read.load(source["folder"], format=self.table_format).schema
            self.create(spark, schema, source["folder"])
        else:
            return False
        return True

    def _note_source(self, spark: SparkSession, **source: str) -> None:
        path = folders.join_path(
            self._source_notes, f"{folders.timestamped_name()}.json"
        )
        folders.write_text(spark, path, json.dumps(source))

    def _registered_folder(self, spark: SparkSession) -> str | None:
        """Return the table location registered in the catalog, or ``None`` for a view."""
        return self._description(spark).get("Location")

    def _description(self, spark: SparkSession) -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified_name}").collect()
        return {row.col_name: row.data_type for row in rows}

    def _create_database(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._quoted_database} "
            f"LOCATION {_path_literal(spark, self.database_location)}"
        )

    def _create_view(self, spark: SparkSession, query: str) -> None:
        if not self.exists(spark):
            self._create_database(spark)
        elif self._description(spark)["Type"] == "EXTERNAL":
            # Dropping an external table only removes the catalog entry; its files are kept.
            spark.sql(f"DROP TABLE {self.qualified_name}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified_name} {_TABLE_PROPERTIES} AS {query}"
        )

    def _has_partitions(self, spark: SparkSession) -> bool:
        """Return whether ``location`` has partition folders, which only committed writes create."""
        if not self.partition_by or self.table_format not in _FILE_FORMATS:
            return False
        names = folders.list_names(spark, self.location)
        return any(name.startswith(f"{self.partition_by[0]}=") for name in names)

    def _in_table_form(self, df: DataFrame) -> DataFrame:
        schema = df.sparkSession.table(self.qualified_name).schema
        mismatched_cols = sorted(set(schema.names) ^ set(df.columns))
        if mismatched_cols:
            raise ConfigurationError(
                f"the load and {self.database}.{self.name} differ in the columns {mismatched_cols}"
            )
        return df.to(schema.toNullable())


def _path_literal(spark: SparkSession, path: str) -> str:
    escaped = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"

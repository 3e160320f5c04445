"""Versioned Parquet tables for jobs that update their own output incrementally.

Plain Parquet has no ``MERGE INTO``, and overwriting a table while reading it can lose data. Each
write therefore creates a new version folder, which becomes visible once Spark commits it. A failed
write leaves the previous state readable, and a retry overwrites only its own folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.text import quoted
from tapledger.operators.ranking import top_per_group
from tapledger.operators.skew import fits_broadcast
from tapledger.session import checkpoint
from tapledger.sources import folders

VERSION_COLUMN = "table_version"
DELETED_COLUMN = "row_deleted"


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned Parquet folders that share one schema, given as a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, version: int, df: DataFrame) -> None:
        folders.success_marker_writer(df).parquet(
            self.version_path(version), mode="overwrite"
        )

    def versions(
        self, after: int | None = None, before: int | None = None
    ) -> list[int]:
        """Return the committed versions between the exclusive bounds, in ascending order."""
        return list(filter(self._is_complete, self._started(after, before)))

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally below ``before``."""
        return next(
            filter(self._is_complete, reversed(self._started(None, before))), None
        )

    def read(self, *versions: int | None) -> DataFrame:
        """Read the given versions, including :data:`VERSION_COLUMN`. ``None`` contributes no rows."""
        paths = [
            self.version_path(version) for version in versions if version is not None
        ]
        reader = self.spark.read.schema(f"{self.schema}, {VERSION_COLUMN} bigint")
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*paths)

    def size_bytes(self, version: int | None) -> int:
        return (
            0
            if version is None
            else folders.size_bytes(self.spark, self.version_path(version))
        )

    def version_path(self, version: int) -> str:
        return folders.join_path(self.path, f"{VERSION_COLUMN}={version}")

    def as_relation(self, version: int) -> str:
        """Return a table reference to the version for use in a SQL ``FROM`` clause."""
        return f"parquet.{quoted(folders.qualify_path(self.spark, self.version_path(version)))}"

    def _started(self, after: int | None, before: int | None) -> list[int]:
        name_parts = (
            name.partition("=") for name in folders.list_names(self.spark, self.path)
        )
        versions = sorted(
            int(value) for column, _, value in name_parts if column == VERSION_COLUMN
        )
        return [
            v
            for v in versions
            if (after is None or v > after) and (before is None or v < before)
        ]

    def _is_complete(self, version: int) -> bool:
        return folders.is_complete(self.spark, self.version_path(version))


class AppendLog:
    """An append-only table, compacted so that a read opens O(log n) folders after n appends.

    Versions start at 0. Compaction works like a binary counter: every second version includes the
    previous one, every fourth includes the previous three, and so on. It requires no shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = VersionedFolder(spark, path, schema)

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df``. Versions must increase, except that the latest may be retried."""
        to_compact = [
            v
            for v in self.versions(before=version)
            if v >= _first_covered_version(version)
        ]
        self._folder.write(
            version, self._folder.read(*to_compact).drop(VERSION_COLUMN).unionByName(df)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those appended before version ``before``."""
        return self._folder.read(*self.versions(before)).drop(VERSION_COLUMN)

    def versions(self, before: int | None = None) -> list[int]:
        """Return the versions that :meth:`read` scans."""
        active_versions = []
        while (version := self._folder.newest(before)) is not None:
            active_versions.append(version)
            before = _first_covered_version(version)
        return active_versions


def _first_covered_version(version: int) -> int:
    return version & (version + 1)


class KeyedTable:
    """A merge-on-read table with one row per key, where a merge writes only the changed rows.

    Reads apply subsequent deltas to the latest snapshot. Once ``max_changes`` deltas have
    accumulated, the next merge compacts them into a new snapshot. Null is a valid key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 8,
        large_bytes: int = 256 * 2**20,
    ) -> None:
        self._keys = list(keys)
        self._max_changes = max_changes
        self._large_bytes = large_bytes
        self._snapshots = VersionedFolder(
            spark, folders.join_path(path, "snapshots"), schema
        )
        self._changes = VersionedFolder(
            spark,
            folders.join_path(path, "changes"),
            f"{schema}, {DELETED_COLUMN} boolean",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of just before version ``before``."""
        return self._read(before, narrow=lambda df: df)

    def read_around(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, which has some or all of the key columns.

        If the table exceeds ``large_bytes`` and ``keys_df`` is small enough to broadcast, a semi join
        filters the table during the scan, so a small batch never causes a large shuffle.
        """
        if self._is_large(before) and fits_broadcast(
            keys_df := checkpoint(keys_df.distinct())
        ):
            broadcast_keys_df = F.broadcast(keys_df)
            return self._read(
                before, lambda df: self._join(df, broadcast_keys_df, "left_semi")
            )
        return self.read(before)

    def as_query(self, columns: Sequence[str]) -> str:
        """Build SQL that selects ``columns`` from the current rows and stays valid after later merges."""
        base_version, delta_versions = self._layers(None)
        column_list = ", ".join(columns)
        key_list = ", ".join(self._keys)
        snapshot_sql = (
            f"SELECT {column_list} FROM {self._snapshots.as_relation(base_version)} a"
        )
        if not delta_versions:
            return snapshot_sql
        delta_queries = (
            f"SELECT *, {v} {VERSION_COLUMN} FROM {self._changes.as_relation(v)}"
            for v in delta_versions
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {key_list} ORDER BY {VERSION_COLUMN} DESC)"
        return f"""
            WITH changes AS ({" UNION ALL ".join(delta_queries)})
            {snapshot_sql} ANTI JOIN changes b ON {_null_safe_join_condition(self._keys)}
            UNION ALL
            SELECT {column_list} FROM (SELECT *, {row_number_sql} AS _place FROM changes)
            WHERE _place = 1 AND NOT {DELETED_COLUMN}"""

    def newest_version(self) -> int | None:
        base_version, delta_versions = self._layers(None)
        return delta_versions[-1] if delta_versions else base_version

    def merge(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which has one row per key. Rows flagged :data:`DELETED_COLUMN` delete their key.

        Versions must increase, except that the latest may be retried.
        """
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        base_version, delta_versions = self._layers(version)
        if base_version is None:
            self._snapshots.write(
                version, df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
            )
        elif len(delta_versions) < self._max_changes:
            self._changes.write(version, df)
        else:
            incoming_df = df.withColumn(VERSION_COLUMN, F.lit(version))
            changes_df = self._changes.read(*delta_versions).unionByName(incoming_df)
            merged_df = self._overlay(self._snapshots.read(base_version), changes_df)
            self._snapshots.write(version, merged_df.drop(VERSION_COLUMN))

    def with_stored(
        self, df: DataFrame, columns: Sequence[str], before: int
    ) -> DataFrame:
        """Add a ``stored`` struct with the existing ``columns`` for each row's key; null for new keys."""
        df = checkpoint(df) if self._is_large(before) else df
        stored_df = self.read_around(df.select(*self._keys), before)
        stored_df = stored_df.select(*self._keys, F.struct(*columns).alias("stored"))
        return self._join(df, stored_df.hint("merge"), "left").select("a.*", "stored")

    def superseded_paths(self) -> list[str]:
        """List folders that are safe to expire: neither reads nor a retry of the latest merge need them."""
        base_version = self._snapshots.newest(before=self.newest_version())
        if base_version is None:
            return []
        stores = (self._snapshots, self._changes)
        return [
            store.version_path(v)
            for store in stores
            for v in store.versions(before=base_version)
        ]

    def _is_large(self, before: int | None) -> bool:
        return (
            self._snapshots.size_bytes(self._snapshots.newest(before))
            > self._large_bytes
        )

    def _layers(self, before: int | None) -> tuple[int | None, list[int]]:
        base_version = self._snapshots.newest(before)
        return base_version, self._changes.versions(after=base_version, before=before)

    def _read(
        self, before: int | None, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_version, delta_versions = self._layers(before)
        df = narrow(self._snapshots.read(base_version))
        if delta_versions:
            df = self._overlay(df, narrow(self._changes.read(*delta_versions)))
        return df.drop(VERSION_COLUMN)

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = self._join(
            snapshot_df, changes_df.select(*self._keys), "left_anti"
        )
        latest_df = top_per_group(
            changes_df, self._keys, [F.desc(VERSION_COLUMN)], 1, "_place"
        )
        return unchanged_df.union(
            latest_df.filter(f"NOT {DELETED_COLUMN}").selectExpr(*snapshot_df.columns)
        )

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        join_keys = [key for key in self._keys if key in right.columns]
        return left.alias("a").join(
            right.alias("b"), F.expr(_null_safe_join_condition(join_keys)), how
        )


def _null_safe_join_condition(keys: Sequence[str]) -> str:
    return " AND ".join(f"a.{key} <=> b.{key}" for key in keys)

"""Maintain the gold reports incrementally by applying deltas to the stored counts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.errors import TapledgerError
from tapledger.operators.cleaning import trim_strings
from tapledger.operators.ranking import latest_per_key
from tapledger.operators.reports import (
    GROUP_COLUMNS,
    explode_by_report,
    count_by,
    compute_count_deltas,
)
from tapledger.plans.gold import publish_reports
from tapledger.schema import FETCH_ORDER, ORDER_TYPES
from tapledger.session import checkpoint
from tapledger.settings import Settings
from tapledger.sources.folders import join_path
from tapledger.sources.versioned import VERSION_COLUMN, KeyedTable, VersionedFolder

# Sorts before every possible 32-bit batch number.
_STARTING_VERSION = -(2**32)

MEMBERSHIP_COLUMNS = ("id", *GROUP_COLUMNS, *FETCH_ORDER)

_GROUP_KEY = ("report", "group_key")
_MEMBERSHIP_SCHEMA = ", ".join(
    f"{name} {ORDER_TYPES.get(name, 'string')}" for name in MEMBERSHIP_COLUMNS
)


class VersionedReports:
    """Versioned snapshots of both reports, each built by applying changes to the previous one.

    ``settings`` defines the gold tables that :meth:`publish` writes; without it, that is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        self._settings = settings
        self.versions = VersionedFolder(
            spark,
            join_path(folder, "reports"),
            "report string, group_key string, count bigint",
        )

    def start_from(self, listings_df: DataFrame) -> None:
        """Initialize the counts from ``listings_df``. No-op if a version already exists."""
        if self.versions.newest() is None:
            self.versions.write(
                _STARTING_VERSION, count_by(explode_by_report(listings_df), *_GROUP_KEY)
            )

    def adjust(self, version: int, changes_df: DataFrame) -> None:
        """Apply ``changes_df`` and write the counts as ``version``, dropping empty groups."""
        counts_df = self.versions.read(self.versions.newest(before=version)).drop(
            VERSION_COLUMN
        )
        grouped = counts_df.union(compute_count_deltas(changes_df)).groupBy(*_GROUP_KEY)
        self.versions.write(
            version, grouped.agg(F.sum("count").alias("count")).filter("count > 0")
        )

    def read(self) -> DataFrame:
        """Return the current reports as ``report``, ``group_key`` and ``count``."""
        return self.versions.read(self.versions.newest()).drop(VERSION_COLUMN)

    def publish(self) -> None:
        """Publish the current version to the gold tables."""
        if self._settings:
            publish_reports(self.read(), self._settings)


class IncrementalCounts:
    """Maintains both reports in ``folder``, with a membership table mapping each id to its groups.

    Each increment is compared with the membership table, and listings that are new or have changed
    group adjust the previous counts. Both reports are committed last, in a single write, so they
    stay consistent and their version tracks the job's progress. If ``settings`` is given, the gold
    tables are updated as well.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        self._members = KeyedTable(
            spark, join_path(folder, "members"), _MEMBERSHIP_SCHEMA, ["id"]
        )
        self._reports = VersionedReports(spark, folder, settings)
        self._counts = self._reports.versions

    def start_from(self, listings_df: DataFrame) -> None:
        """Initialize from published listings, skipping null ids. No-op if already initialized."""
        if self._counts.newest() is not None:
            return
        members_df = listings_df.filter("id IS NOT NULL").select("id", *GROUP_COLUMNS)
        self._members.merge(_STARTING_VERSION, members_df)
        self._reports.start_from(members_df)

    def apply_batches(self, raw_df: DataFrame) -> list[int]:
        """Apply the pending extraction batches in order and return their batch numbers.

        A later batch overrides earlier ones regardless of when its records were fetched. Records
        with a null id are skipped.
        """
        applied = self._counts.versions()
        batches = {
            row.batch_no for row in raw_df.select("batch_no").distinct().collect()
        }
        pending = sorted(batches.difference(applied))
        if not pending:
            self._reports.publish()
            return []
        # An interrupted batch has updated the membership but not the counts, so it must run first.
        last_started = self._members.newest_version()
        if last_started is not None and (
            pending[0] < last_started or last_started not in (*applied, pending[0])
        ):
            raise TapledgerError(
                f"batch {pending[0]} cannot follow the work on batch {last_started}"
            )

        changes_df = checkpoint(self._moves_by_batch(raw_df, pending))
        for batch_no in pending:
            self._store(batch_no, changes_df.filter(f"batch_no = {batch_no}"))
        self._reports.publish()
        return pending

    def apply_newer(self, version: int, records_df: DataFrame) -> None:
        """Upsert records newer than the stored ones and update the counts. Idempotent per version."""
        latest_df = latest_per_key(
            trim_strings(records_df.select(*MEMBERSHIP_COLUMNS)), ["id"], FETCH_ORDER
        )
        joined_df = self._members.with_stored(
            latest_df, MEMBERSHIP_COLUMNS[1:], before=version
        )
        stored_order = F.struct(*(f"stored.{column}" for column in FETCH_ORDER))
        newer_df = joined_df.filter(
            F.isnull("stored") | (F.struct(*FETCH_ORDER) > stored_order)
        )
        self._store(version, checkpoint(newer_df.withColumnRenamed("stored", "before")))
        self._reports.publish()

    def reports(self) -> DataFrame:
        """Return the current reports as ``report``, ``group_key`` and ``count``."""
        return self._reports.read()

    def history(self) -> DataFrame:
        """Return the counts after each ``batch_no``, with the ``change`` from the previous version.

        A group emptied by a batch appears one last time, with a count of 0.
        """
        versions = self._counts.versions()
        snapshots_df = self._counts.read(*versions)
        when_clauses = "".join(
            f"WHEN {a} THEN {b} " for a, b in pairwise([*versions, "null"])
        )
        next_version_sql = (
            f"CASE {VERSION_COLUMN} {when_clauses} END" if versions else "null"
        )
        deltas_df = snapshots_df.selectExpr(
            *_GROUP_KEY,
            f"stack(2, {VERSION_COLUMN}, count, count, bigint({next_version_sql}), 0L, -count)"
            " AS (version, count, change)",
        )
        return (
            deltas_df.filter(f"version > {_STARTING_VERSION}")
            .groupBy(F.expr("int(version) AS batch_no"), *_GROUP_KEY)
            .agg(F.sum("count").alias("count"), F.sum("change").alias("change"))
        )

    def _moves_by_batch(self, raw_df: DataFrame, batches: list[int]) -> DataFrame:
        """Compute group changes for all ``batches`` in one scan, at most one per id and batch."""
        records_df = raw_df.filter(F.col("batch_no").isin(batches) & F.isnotnull("id"))
        records_df = trim_strings(records_df.select("batch_no", *MEMBERSHIP_COLUMNS))
        # Stored membership rows have a null batch_no, so they sort first.
        states_df = latest_per_key(
            records_df, ["id", "batch_no"], FETCH_ORDER
        ).unionByName(self._members.read(before=batches[0]), allowMissingColumns=True)
        groups = F.struct(*GROUP_COLUMNS)
        previous_groups = F.lag(groups).over(
            Window.partitionBy("id").orderBy("batch_no")
        )
        is_changed = F.isnotnull("batch_no") & ~groups.eqNullSafe(F.col("before"))
        return states_df.withColumn("before", previous_groups).filter(is_changed)

    def _store(self, version: int, changes_df: DataFrame) -> None:
        self._members.merge(version, changes_df.select(*MEMBERSHIP_COLUMNS))
        self._reports.adjust(version, changes_df)

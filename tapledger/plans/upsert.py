"""Update silver incrementally with upserts instead of full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.reports import GROUP_COLUMNS
from tapledger.plans.silver import get_latest_listings
from tapledger.schema import ATTRIBUTES, FETCH_ORDER, FIELDS, ORDER_TYPES, SILVER_DDL
from tapledger.session import checkpoint_split
from tapledger.sources.catalog import Table
from tapledger.sources.folders import join_path
from tapledger.sources.versioned import KeyedTable


class SilverUpsertTable:
    """A versioned silver table, stored in ``folder``, that supports upserts by id.

    Each row stores its ``order`` columns and is replaced only by a record with greater values. The
    final state is therefore the same regardless of how records are batched, ordered or replayed.

    If ``table`` is given, the current listings are published under that catalog name after every
    merge. It is a view over the stored versions, so publishing copies no data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: tuple[str, ...] = FETCH_ORDER,
        table: Table | None = None,
    ) -> None:
        schema = ", ".join(
            [*(f"{column} {ORDER_TYPES[column]}" for column in order), SILVER_DDL]
        )
        self._spark = spark
        self._order = order
        self._table = table
        self._listings = KeyedTable(
            spark, join_path(folder, "listings"), schema, ["id"]
        )
        self._without_id = KeyedTable(
            spark, join_path(folder, "without_id"), schema, order
        )

    def start_from(self, listings: DataFrame) -> None:
        """Seed the table with published listings, unless it already has a version.

        Seed rows have null ordering columns, so any incoming record with the same id replaces them.
        """
        if self._listings.newest_version() is None:
            null_order = (
                f"CAST(null AS {ORDER_TYPES[name]}) AS {name}" for name in self._order
            )
            self._listings.merge(-1, listings.selectExpr(*null_order, *FIELDS))
        self._publish()

    def upsert(self, records: DataFrame) -> None:
        """Upsert raw records by id and quarantine those with a null id, in a single scan."""
        latest_version = self._listings.newest_version()
        version = 0 if latest_version is None else latest_version + 1
        latest = get_latest_listings(records, self._order, keep_without_id=True)
        without_id, with_id = checkpoint_split(latest, F.isnull("id"))
        self._without_id.merge(version, without_id)
        self.merge(version, with_id, are_latest=True)

    def merge(
        self, version: int, records: DataFrame, *, are_latest: bool = False
    ) -> None:
        """Write as ``version`` the raw records that are new or newer than their id's stored row.

        Set ``are_latest`` if the records are already cleaned and deduplicated by id.
        """
        self.apply(version, self.moves(version, records, are_latest=are_latest))

    def moves(
        self, version: int, records: DataFrame, *, are_latest: bool = False
    ) -> DataFrame:
        """Return the rows :meth:`merge` would write, with previous report groups in ``before``."""
        latest = records if are_latest else get_latest_listings(records, self._order)
        incoming = self._listings.with_stored(
            latest, (*self._order, *GROUP_COLUMNS), before=version
        )
        stored_order = F.struct(*(f"stored.{column}" for column in self._order))
        is_newer = F.isnull("stored") | (F.struct(*self._order) > stored_order)
        return incoming.filter(is_newer).withColumnRenamed("stored", "before")

    def apply(self, version: int, changes: DataFrame) -> None:
        """Write the changes returned by :meth:`moves` as ``version``."""
        self._listings.merge(version, changes.drop("before"))
        self._publish()

    def read(self) -> DataFrame:
        """Return the current listings."""
        return self._listings.read().select(*FIELDS)

    def set_aside(self) -> DataFrame:
        """Return the deduplicated records that :meth:`upsert` quarantined for having a null id."""
        return self._without_id.read()

    def compared_with(self, listings: DataFrame) -> DataFrame:
        """Return the current listings with non-null ids, classified against ``listings``.

        The ``action`` column is ``inserted``, ``updated``, ``unchanged`` (upserted with identical
        values) or ``untouched`` (never upserted).
        """
        attributes = f"struct({', '.join(ATTRIBUTES)})"
        original = listings.selectExpr("id", f"{attributes} AS original")
        action = f"""CASE WHEN original IS NULL THEN 'inserted'
                          WHEN {self._order[0]} IS NULL THEN 'untouched'
                          WHEN {attributes} = original THEN 'unchanged'
                          ELSE 'updated' END AS action"""
        current = self._listings.read().filter("id IS NOT NULL")
        return current.join(original, "id", "left").selectExpr(*FIELDS, action)

    def _publish(self) -> None:
        if self._table:
            self._table.publish_view(self._spark, self._listings.as_query(FIELDS))

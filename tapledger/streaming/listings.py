"""Streaming jobs over incoming lines and records. None uses a watermark, so late data is processed."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.cleaning import trim_strings
from tapledger.operators.pages import extract_page_records
from tapledger.operators.ranking import latest_per_key
from tapledger.operators.skew import prefilter_by_keys, salted_join
from tapledger.plans.live_counts import (
    MEMBERSHIP_COLUMNS,
    IncrementalCounts,
    VersionedReports,
)
from tapledger.plans.upsert import SilverUpsertTable
from tapledger.schema import LANDING_ORDER
from tapledger.session import checkpoint
from tapledger.settings import Settings
from tapledger.sources.catalog import Table
from tapledger.sources.folders import join_path
from tapledger.sources.landing import add_line_numbers
from tapledger.sources.versioned import AppendLog
from tapledger.streaming.job import StreamingJob

WATCHED_FIELDS = ("name", "brewery_type", "address_1", "country")


class LandingToSilver(StreamingJob):
    """Upsert records from incoming lines into a silver table.

    The input is either ``landing.stream_lines`` output or lines that are already numbered.
    If ``table`` is given, the current listings are published under that name after each micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._silver = SilverUpsertTable(spark, folder, LANDING_ORDER, table)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._silver.merge(
            batch_id, extract_page_records(_ensure_line_numbers(batch_df))
        )

    def read(self) -> DataFrame:
        return self._silver.read()


class IncrementalMedallionRefresh(StreamingJob):
    """Update silver and both gold reports from incoming lines, under their standard catalog names.

    Takes the same input as :class:`LandingToSilver`, but ignores text after a line's leading JSON
    value and drops null ids. Reports are updated incrementally from the changed rows, not recomputed.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings.silver("live").location)
        self._settings = settings
        self._silver = SilverUpsertTable(
            spark, self.folder, LANDING_ORDER, settings.silver()
        )
        self._reports = VersionedReports(spark, self.folder, settings)

    def start_from(self, listings: DataFrame) -> None:
        """Bootstrap from published listings. An already initialized job keeps its existing state."""
        listings = listings.dropna(subset="id")
        self._silver.start_from(listings)
        self._reports.start_from(listings)
        self._reports.publish()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = extract_page_records(
            _ensure_line_numbers(batch_df), ignore_trailing=True
        ).dropna(subset="id")
        changes_df = checkpoint(self._silver.moves(batch_id, records_df))
        self._silver.apply(batch_id, changes_df)
        self._reports.adjust(batch_id, changes_df)
        self._reports.publish()

    def read(self) -> DataFrame:
        return self._settings.silver().read(self.spark)


class GoldCounts(StreamingJob):
    """Update both reports from raw records, reassigning a listing's count when its group changes.

    If ``settings`` is given, the counts are published to the gold tables after each micro-batch.
    """

    columns = MEMBERSHIP_COLUMNS

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._counts = IncrementalCounts(spark, folder, settings)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.apply_newer(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._counts.reports()


class _NotificationJob(StreamingJob):
    """Compare raw records with published listings and append each resulting notification once.

    The listings and previously sent notifications are filtered by the micro-batch's keys during
    the scan, so a small batch shuffles only the matching rows.
    """

    key: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame) -> None:
        super().__init__(spark, folder)
        self.listings = listings
        self._sent = AppendLog(spark, join_path(folder, "sent"), self.schema)

    @abstractmethod
    def findings(self, batch_df: DataFrame, listings: DataFrame) -> DataFrame:
        """Return the notifications triggered by a micro-batch, one per ``key``."""

    def unsent(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the notifications not already sent by an earlier micro-batch."""
        listings = prefilter_by_keys(self.listings, batch_df.select("id"))
        sent_df = prefilter_by_keys(
            self._sent.read(before=batch_id), batch_df.select(self.key[0])
        )
        notifications_df = self.findings(batch_df, listings)
        return notifications_df.join(sent_df.hint("merge"), list(self.key), "left_anti")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sent.append(batch_id, self.unsent(batch_df, batch_id))

    def read(self) -> DataFrame:
        return self._sent.read()


class NewListings(_NotificationJob):
    """Emit each id missing from the published listings, in the first micro-batch that contains it."""

    columns = ("id", "record_no", "name", "country")
    key = ("id",)
    schema = "id string, record_no bigint, name string, country string"

    def transform(self, *streams: DataFrame) -> DataFrame:
        return trim_strings(super().transform(*streams)).filter("id != ''")

    def findings(self, batch_df: DataFrame, listings: DataFrame) -> DataFrame:
        latest_df = latest_per_key(batch_df, ["id"], ["record_no"])
        return latest_df.join(listings.hint("merge"), "id", "left_anti")


class ChangeAlerts(_NotificationJob):
    """Emit one alert per record and watched field whose value differs from the published listing."""

    columns = ("record_no", "id", *WATCHED_FIELDS)
    key = ("record_no", "field")
    schema = "record_no bigint, field string, id string, published_value string, new_value string"

    def transform(self, *streams: DataFrame) -> DataFrame:
        return trim_strings(super().transform(*streams)).dropna(subset="id")

    def findings(self, batch_df: DataFrame, listings: DataFrame) -> DataFrame:
        published_df = listings.select(
            "id", F.struct(*WATCHED_FIELDS).alias("published")
        )
        stack_args = ", ".join(
            f"'{field}', published.{field}, {field}" for field in WATCHED_FIELDS
        )
        unpivoted_df = salted_join(batch_df, published_df, ["id"]).selectExpr(
            "record_no",
            "id",
            f"stack({len(WATCHED_FIELDS)}, {stack_args}) AS (field, published_value, new_value)",
        )
        return unpivoted_df.filter("NOT published_value <=> new_value").distinct()


def _ensure_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df if "line_no" in lines_df.columns else add_line_numbers(lines_df)

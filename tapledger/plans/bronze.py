"""Bronze layer: fetch every page from the service, log each request and land the response bodies.

An extraction keeps a journal next to the landing folder, recording the feeds with their totals and
every response from each *pass* over the pages. Both auditing and landing read from the journal, so
a successfully fetched page is never requested again. Each pass lands as one delivery, which is
visible only once complete, so an interrupted run can always be resumed from stored state alone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.errors import IncompleteExtractionError, TapledgerError
from tapledger.operators.ranking import latest_per_key
from tapledger.operators.skew import salted_join
from tapledger.settings import Settings
from tapledger.sources import folders, landing
from tapledger.sources.service import (
    PAGE_KEY,
    PagedService,
    plan_pages,
    read_feeds,
    read_pages,
)

_log = logging.getLogger(__name__)

_SPLIT_START = "_metadata.file_block_start"
_FEEDS_SCHEMA = (
    "feed_id bigint, status int, total bigint, planned_pages bigint, error string"
)
_REQUESTS_SCHEMA = (
    "feed_id bigint, page int, status int, succeeded boolean, body string, error string, "
    "worker int, requested_at timestamp, elapsed_ms int, pass_no int"
)


@dataclass(frozen=True)
class Extraction:
    """The persisted journal of one extraction."""

    spark: SparkSession
    settings: Settings
    name: str

    @classmethod
    def started(cls, spark: SparkSession, settings: Settings) -> list[Extraction]:
        """Return the extractions whose feed metadata has been fully written, oldest first."""
        extractions = (
            cls(spark, settings, name)
            for name in folders.list_names(spark, settings.journal)
        )
        return [
            extraction
            for extraction in extractions
            if folders.is_complete(spark, extraction.path("feeds"))
        ]

    @classmethod
    def latest(cls, spark: SparkSession, settings: Settings) -> Extraction:
        """Return the most recent of the :meth:`started` extractions."""
        if started := cls.started(spark, settings):
            return started[-1]
        raise TapledgerError(f"{settings.journal} holds no extraction")

    def path(self, *parts: str) -> str:
        return folders.join_path(self.settings.journal, self.name, *parts)

    def pass_path(self, pass_no: int) -> str:
        return self.path("requests", f"pass_no={pass_no}")

    def passes(self) -> list[int]:
        """Return the 1-based numbers of the completed passes."""
        completed = takewhile(
            lambda n: folders.is_complete(self.spark, self.pass_path(n)), count(1)
        )
        return list(completed)

    def feeds(self) -> DataFrame:
        """Return every feed with its total and planned page count."""
        return self.spark.read.schema(_FEEDS_SCHEMA).parquet(self.path("feeds"))

    def unusable_feeds(self) -> DataFrame:
        """Return the feeds that reported no total, with their errors."""
        return self.feeds().filter("total IS NULL").select("feed_id", "status", "error")

    def requests(self) -> DataFrame:
        """Return the page requests from all passes, with their responses."""
        return self.spark.read.schema(_REQUESTS_SCHEMA).parquet(self.path("requests"))

    def as_runs(self) -> tuple[DataFrame, DataFrame]:
        """Return the runs (one per feed) and request log for the ``analytics.fetching`` audits."""
        request_log_df = self.requests().withColumn(
            "request_id", F.xxhash64(*PAGE_KEY, "pass_no")
        )
        renames = {"feed_id": "run_id"}
        return self.feeds().withColumnsRenamed(
            renames
        ), request_log_df.withColumnsRenamed(renames)

    def page_outcomes(self) -> DataFrame:
        """Return the latest request for each page. Its ``pass_no`` is also the attempt count.

        This holds because every pass requests exactly the pages that have not yet succeeded.
        """
        return self.requests().filter(f"succeeded OR pass_no = {len(self.passes())}")

    def failed_pages(self) -> DataFrame:
        """Return the pages that are still failing, with their latest status and error."""
        return (
            self.page_outcomes()
            .filter("NOT succeeded")
            .select(*PAGE_KEY, "status", "error")
        )

    def landed_pages(self) -> DataFrame:
        """Return :meth:`page_outcomes` joined to each page's ``line`` in the landing folder."""
        lines_df = landing.read_lines(self.spark, self.settings.landing)
        landed_df = latest_per_key(
            lines_df.withColumn("digest", F.sha2("line", 256)), ["digest"]
        )
        expected_df = self.page_outcomes().withColumn(
            "digest", F.sha2(landing.to_single_line("body"), 256)
        )
        return salted_join(
            expected_df.drop("body"), landed_df, ["digest"], "left"
        ).drop("digest")


def run_bronze(
    spark: SparkSession,
    settings: Settings,
    service: PagedService,
    name: str | None = None,
) -> Extraction:
    """Run a full extraction of the service, overwriting or appending to the landing folder.

    If failures leave nothing to land, existing data is left unchanged, even with ``allow_partial``.

    Args:
        name: The extraction to start or resume. Defaults to a new one.

    Raises:
        IncompleteExtractionError: A feed or page failed and ``allow_partial`` is disabled. The
            landing folder is left untouched and the failures are recorded in the journal.
    """
    extraction = Extraction(spark, settings, name or folders.timestamped_name())
    if not folders.is_complete(spark, extraction.path("feeds")):
        folders.success_marker_writer(read_feeds(service, settings)).parquet(
            extraction.path("feeds")
        )
    return _run_extraction(extraction, service)


def resume_bronze(
    spark: SparkSession, settings: Settings, service: PagedService
) -> Extraction:
    """Resume the latest extraction: fetch only its missing pages and land any pending passes."""
    return _run_extraction(Extraction.latest(spark, settings), service)


def _run_extraction(extraction: Extraction, service: PagedService) -> Extraction:
    settings = extraction.settings
    unusable_df = extraction.unusable_feeds()
    failure_count = _audit_failures(
        settings, unusable_df, "feeds are unusable", extraction.path("feeds")
    )
    _fetch_missing_pages(extraction, service)

    failed_df = extraction.failed_pages()
    follow_up_path = extraction.path("follow_up")
    failed_df.write.parquet(follow_up_path, mode="overwrite")
    failure_count += _audit_failures(
        settings, failed_df, "pages failed", follow_up_path
    )

    if failure_count and extraction.requests().filter("succeeded").isEmpty():
        folders.make_folder(extraction.spark, settings.landing)
    else:
        _land_passes(extraction)
    return extraction


def _fetch_missing_pages(extraction: Extraction, service: PagedService) -> None:
    plan_df = plan_pages(extraction.feeds())
    num_passes = len(extraction.passes())
    if num_passes:
        fetched_df = extraction.requests().filter(
            f"succeeded AND pass_no <= {num_passes}"
        )
        plan_df = plan_df.join(fetched_df, PAGE_KEY, "left_anti")
    responses_df = read_pages(service, plan_df, extraction.settings)
    folders.page_writer(responses_df).parquet(
        extraction.pass_path(num_passes + 1), mode="overwrite"
    )


def _land_passes(extraction: Extraction) -> None:
    """Land pending passes without a shuffle, writing each journal split's page range as one run."""
    settings = extraction.settings
    file_no = F.regexp_extract("_metadata.file_name", "-c([0-9]+)[.]", 1).cast("int")
    run_key = F.format_string(
        "%08d-%06d-%015d", landing.part_number(), file_no, _SPLIT_START
    )
    for pass_no in extraction.passes():
        delivery = f"{extraction.name}-{pass_no:04d}"
        if not landing.is_delivered(extraction.spark, settings.landing, delivery):
            pages_df = extraction.requests().filter(
                f"succeeded AND pass_no = {pass_no}"
            )
            landing.write_delivery(
                pages_df.select(
                    run_key.alias("run"),
                    *PAGE_KEY,
                    landing.to_single_line("body").alias("line"),
                ),
                settings.landing,
                overwrite=settings.overwrite and pass_no == 1,
                delivery=delivery,
                run_order=PAGE_KEY,
            )


def _audit_failures(
    settings: Settings, failures_df: DataFrame, description: str, details_path: str
) -> int:
    failure_count, sample_error = failures_df.selectExpr(
        "count(*)", "min(error)"
    ).first()
    if not failure_count:
        return 0
    message = f"{failure_count} {description} (for example: {sample_error or 'no answer'}). See {details_path}"
    if not settings.allow_partial:
        raise IncompleteExtractionError(f"Nothing was landed: {message}")
    _log.warning(message)
    return failure_count

"""Bronze queries: fetch pages from the recorded service, land the responses and scan them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.paging import PAUSE_SECONDS
from tapledger.plans.bronze import resume_bronze, run_bronze
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.scratch import store
from tapledger.sources import landing
from tapledger.sources.datasets import load
from tapledger.sources.http_service import HttpService
from tapledger.sources.service import (
    REQUEST_DETAILS,
    RecordedService,
    plan_pages,
    read_feeds,
    read_pages,
)

SERVICE_URL_SETTING = "spark.tapledger.serviceUrl"

PAGE_RESULTS_SQL = f"""
WITH {sql.SERVICE_CTE}
SELECT feed_id, page, status, succeeded, body, error FROM results
"""


def paged_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per planned page of the service, including failures and their errors."""
    settings = sandbox(spark)
    service = RecordedService.from_folder(spark, data_dir)
    plan = plan_pages(read_feeds(service, settings))
    return read_pages(service, plan, settings).drop(*REQUEST_DETAILS)


def live_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all planned pages with up to ten workers, each pausing one second after every request.

    Uses the host in ``spark.tapledger.serviceUrl`` if set, otherwise the recorded service.
    """
    settings = sandbox(spark, pause_seconds=PAUSE_SECONDS)
    service = replace(RecordedService.from_folder(spark, data_dir), paced=True)
    if url := spark.conf.get(SERVICE_URL_SETTING, None):
        service = HttpService(url, service.feeds)
    # Materialize both results so that later actions do not call the service again.
    plan = plan_pages(store(read_feeds(service, settings)))
    return store(read_pages(service, plan, settings)).drop(*REQUEST_DETAILS)


FETCHED_LINES_SQL = f"WITH {sql.SERVICE_CTE} SELECT line FROM results WHERE succeeded"


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze twice in overwrite mode; only the second run's landed lines are returned."""
    settings = sandbox(spark)
    service = RecordedService.from_folder(spark, data_dir)
    for _ in range(2):
        run_bronze(spark, settings, service)
    return landing.read_lines(spark, settings.landing)


APPENDED_LINE_COPIES_SQL = f"""
WITH {sql.SERVICE_CTE}
SELECT line, sum(copies)::BIGINT AS copies
FROM (SELECT line, 1 AS copies FROM landed_lines
      UNION ALL SELECT line, 2 FROM results WHERE succeeded)
GROUP BY line
"""


def bronze_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two bronze extractions to the archived lines and count the copies of each line."""
    settings = sandbox(spark, overwrite=False)
    service = RecordedService.from_folder(spark, data_dir)
    landing.write_delivery(load(spark, data_dir, "landed_lines"), settings.landing)
    for _ in range(2):
        run_bronze(spark, settings, service)
    return _count_line_copies(spark, settings.landing)


RESUMED_PAGES_SQL = f"""
WITH {sql.SERVICE_CTE},
retried AS (
    SELECT r.feed_id, r.page, if(r.succeeded, 1, 2) AS requests, again.error,
           coalesce(r.line, CASE WHEN again.status = 200
                                 THEN replace(replace(again.body, chr(13), ' '), chr(10), ' ')
                            END) AS line
    FROM results r
    LEFT JOIN api_pages again
        ON again.feed_id = r.feed_id AND again.page = r.page AND again.attempt = 2
)
SELECT feed_id, page, requests, line, CASE WHEN line IS NULL THEN error END AS error FROM retried
"""


def bronze_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, retry the failed pages once and return the final result for every page."""
    settings = sandbox(spark)
    run_bronze(spark, settings, RecordedService.from_folder(spark, data_dir))
    retry_service = RecordedService.from_folder(spark, data_dir, attempt=2)
    pages = resume_bronze(spark, settings, retry_service).landed_pages()
    return pages.selectExpr(
        "feed_id",
        "page",
        "pass_no AS requests",
        "line",
        "if(succeeded, null, error) AS error",
    )


ARCHIVED_LINES_SQL = "SELECT line FROM landed_lines"


def raw_land_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived lines twice in overwrite mode and return the single resulting copy."""
    folder = sandbox(spark).landing
    lines = load(spark, data_dir, "landed_lines")
    for _ in range(2):
        landing.write_delivery(lines, folder, overwrite=True)
    return landing.read_lines(spark, folder)


DOUBLED_LINE_COPIES_SQL = (
    "SELECT line, 2 * count(*) AS copies FROM landed_lines GROUP BY line"
)


def raw_land_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived lines twice in append mode and count the copies of each line."""
    folder = sandbox(spark).landing
    lines = load(spark, data_dir, "landed_lines")
    for _ in range(2):
        landing.write_delivery(lines, folder)
    return _count_line_copies(spark, folder)


RAW_RECORDS_SQL = (
    f"WITH {sql.parsed('landed_lines')} SELECT {sql.FIELD_LIST} FROM records"
)


def json_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived lines as text files and parse them into flattened raw records."""
    folder = sandbox(spark).landing
    landing.write_delivery(load(spark, data_dir, "landed_lines"), folder)
    return landing.scan_records(spark, folder)


def _count_line_copies(spark: SparkSession, folder: str) -> DataFrame:
    return (
        landing.read_lines(spark, folder)
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )

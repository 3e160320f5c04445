"""Queries for the gold reports and end-to-end refreshes."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.reports import count_by
from tapledger.plans.gold import read_reports, run_gold
from tapledger.plans.refresh import refresh, retry_refresh
from tapledger.plans.silver import publish_silver
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox, create_listings_sandbox
from tapledger.schema import LINE_ORDER
from tapledger.sources import landing
from tapledger.sources.datasets import load
from tapledger.sources.service import RecordedService

TYPE_COUNTS_SQL = (
    "SELECT brewery_type, count(*) AS count FROM listings GROUP BY brewery_type"
)


def count_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published listings per brewery type."""
    return count_by(load(spark, data_dir, "listings"), "brewery_type")


COUNTRY_COUNTS_SQL = "SELECT country, count(*) AS count FROM listings GROUP BY country"


def count_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published listings per country."""
    return count_by(load(spark, data_dir, "listings"), "country")


LISTING_REPORTS_SQL = sql.report_counts_sql("listings")


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return both gold reports from the published listings."""
    settings = create_listings_sandbox(spark, data_dir)
    run_gold(spark, settings)
    return read_reports(spark, settings)


FETCHED_REPORTS_SQL = f"""
WITH {sql.SERVICE_CTE},
{sql.parsed("(SELECT feed_id, page, line FROM results WHERE succeeded)")},
silver AS (
    SELECT {sql.CLEANED_FIELDS} FROM records
    QUALIFY row_number() OVER (
        PARTITION BY trim(records.id, ' ') ORDER BY feed_id DESC, page DESC, position DESC) = 1
)
{sql.report_counts_sql("silver")}
"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold against the recorded service and return both reports."""
    settings = sandbox(spark)
    refresh(spark, settings, service=RecordedService.from_folder(spark, data_dir))
    return read_reports(spark, settings)


def full_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh that appends an extraction to the archived lines and return silver."""
    settings = sandbox(spark, overwrite=False)
    landing.write_delivery(load(spark, data_dir, "landed_lines"), settings.landing)
    refresh(spark, settings, service=RecordedService.from_folder(spark, data_dir))
    return settings.silver().read(spark)


ARCHIVED_REPORTS_SQL = f"""
WITH {sql.parsed("landed_lines")},
silver AS (
    SELECT {sql.CLEANED_FIELDS} FROM records
    QUALIFY row_number() OVER (
        PARTITION BY trim(records.id, ' ') ORDER BY {sql.LATEST_LANDED_FIRST}) = 1
    UNION ALL
    SELECT {sql.FIELD_LIST} FROM listings WHERE NOT EXISTS (SELECT 1 FROM records)
)
{sql.report_counts_sql("silver")}
"""


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure after the first gold report, retry the refresh and return both reports."""
    settings = sandbox(spark)
    publish_silver(load(spark, data_dir, "listings"), settings.silver())
    run_gold(spark, settings)
    landing.write_delivery(
        load(spark, data_dir, "landed_lines").orderBy(*LINE_ORDER), settings.landing
    )

    with suppress(_InjectedFailure):
        refresh(spark, settings, ["silver", "gold"], on_published=_inject_failure)
    retry_refresh(spark, settings)
    return read_reports(spark, settings)


class _InjectedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def _inject_failure(report: str) -> None:
    raise _InjectedFailure(f"stopped on purpose after publishing {report}")

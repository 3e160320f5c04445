"""Maintenance jobs for published tables: write failure recovery, purges and schema evolution."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.reports import REPORT_KEYS, explode_by_report, count_by
from tapledger.plans.extra_fields import backfill_extra_fields
from tapledger.plans.gold import read_reports, run_gold
from tapledger.plans.purge import purge_listings
from tapledger.plans.silver import get_latest_listings, publish_silver
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.scratch import store
from tapledger.settings import Settings
from tapledger.sources import landing
from tapledger.sources.datasets import load

_log = logging.getLogger(__name__)

NEWER_FIELDS = "opened_year int, verified boolean, tags array<string>, hours struct<open: int, name: string>"

_INJECTED_FAILURE_MESSAGE = "the write was stopped on purpose"

PHASE_COUNTS_SQL = f"""
WITH {sql.CLEANED_CTE},
load AS (
    SELECT brewery_type, country FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) = 1
    UNION ALL
    SELECT brewery_type, country FROM listings WHERE NOT EXISTS (SELECT 1 FROM cleaned)
)
SELECT phase, report, group_key, count AS silver_count, count AS report_count
FROM (SELECT 'failed' AS phase, * FROM ({sql.report_counts_sql("listings")})
      UNION ALL SELECT 'retried', * FROM ({sql.report_counts_sql("load")}))
"""


def failsafe_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and gold counts after injected mid-write failures and after a retry."""
    settings = sandbox(spark, atomic_publish=True)
    publish_silver(load(spark, data_dir, "listings"), settings.silver())
    run_gold(spark, settings)

    listings = store(get_latest_listings(load(spark, data_dir, "raw_listings")))
    writes = [(partial(publish_silver, table=settings.silver()), listings)]
    for report, key in REPORT_KEYS.items():
        publish = partial(settings.gold(report).publish, ignore_empty=True)
        writes.append((publish, count_by(listings, key)))

    for publish, df in writes:
        _inject_write_failure(publish, df)
    counts_after_failure = store(_read_stored_counts(spark, settings, "failed"))
    for publish, df in writes:
        publish(df)
    return counts_after_failure.union(_read_stored_counts(spark, settings, "retried"))


def listing_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge closed listings from all three layers and return the resulting raw lines."""
    settings = sandbox(spark)
    listings = load(spark, data_dir, "listings")
    landing.replace_lines(load(spark, data_dir, "landed_lines"), settings.landing)
    publish_silver(listings, settings.silver())
    closed_listings = listings.filter("brewery_type = 'closed' AND id != ''")
    purge_results = purge_listings(spark, settings, closed_listings)
    lines = landing.read_numbered_lines(spark, settings.landing)
    return lines.drop("landed_at").join(purge_results, ["file_name", "line_no"], "left")


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add typed columns to silver, backfill them from the raw lines and return the result."""
    settings = sandbox(spark, extra_fields=NEWER_FIELDS)
    landing.replace_lines(load(spark, data_dir, "landed_lines"), settings.landing)
    publish_silver(load(spark, data_dir, "listings"), settings.silver())
    backfill_extra_fields(spark, settings)
    return settings.silver().read(spark).dropna(subset="id")


def _inject_write_failure(publish: Callable[[DataFrame], None], df: DataFrame) -> None:
    """Simulate a partial write in which the first tasks write all rows and later tasks fail."""
    failing_df = df.select(
        *(
            F.raise_error(_INJECTED_FAILURE_MESSAGE).cast(field.dataType)
            for field in df.schema
        )
    )
    try:
        publish(df.union(failing_df))
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        _log.warning("A table keeps its last good rows: %s", _INJECTED_FAILURE_MESSAGE)


def _read_stored_counts(
    spark: SparkSession, settings: Settings, phase: str
) -> DataFrame:
    group_cols = ("report", "group_key")
    silver_df = explode_by_report(settings.silver().read(spark)).selectExpr(
        *group_cols, "1L AS a", "0L AS b"
    )
    return (
        silver_df.union(
            read_reports(spark, settings).selectExpr(*group_cols, "0L", "count")
        )
        .groupBy(F.lit(phase).alias("phase"), *group_cols)
        .agg(F.sum("a").alias("silver_count"), F.sum("b").alias("report_count"))
    )

"""Gold layer: aggregate the silver table into counts and publish one table per report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapledger.operators.reports import (
    REPORT_KEYS,
    explode_by_report,
    count_by,
    union_reports,
)
from tapledger.session import checkpoint
from tapledger.settings import Settings


def run_gold(
    spark: SparkSession,
    settings: Settings,
    on_published: Callable[[str], None] | None = None,
) -> None:
    """Recompute every report from the silver table and overwrite the gold tables.

    Silver is scanned once, reading only the grouping columns, so all reports share one snapshot.

    Args:
        on_published: Called with each report's name after it is written.

    Raises:
        MissingTableError: Silver has not been published. No report is written.
    """
    counts_df = count_by(
        explode_by_report(settings.silver().read(spark)), "report", "group_key"
    )
    publish_reports(checkpoint(counts_df), settings, on_published)


def publish_reports(
    counts_df: DataFrame,
    settings: Settings,
    on_published: Callable[[str], None] | None = None,
) -> None:
    """Publish rows of ``report``, ``group_key`` and ``count`` as one table per report."""
    for report, key in REPORT_KEYS.items():
        report_df = counts_df.filter(f"report = '{report}'").selectExpr(
            f"group_key AS {key}", "count"
        )
        settings.gold(report).publish(report_df)
        if on_published:
            on_published(report)


def read_reports(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read all published reports as ``report``, ``group_key`` and ``count``."""
    return union_reports(
        {report: settings.gold(report).read(spark) for report in REPORT_KEYS}
    )

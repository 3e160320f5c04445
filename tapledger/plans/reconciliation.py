"""Reconcile row counts across the landing folder, silver and the gold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.errors import ReconciliationError
from tapledger.operators.pages import parse_pages, build_string_schema
from tapledger.operators.reports import REPORT_KEYS
from tapledger.session import checkpoint
from tapledger.settings import Settings
from tapledger.sources import landing


def reconcile(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row of reconciliation metrics, each computed from its layer's persisted data.

    Raises:
        ReconciliationError: The deduplicated landing record count differs from the silver row
            count, or a report's counts do not sum to the silver row count.
    """
    parsed = parse_pages(
        landing.read_lines(spark, settings.landing), build_string_schema(["id"])
    )
    records = parsed.selectExpr(
        "corrupt", "explode(if(corrupt, array(null), records.id)) AS id"
    )
    counts_by_id = records.groupBy(F.trim("id").alias("id")).agg(
        F.count("*").alias("records"), F.count_if("corrupt").alias("corrupt")
    )
    landing_metrics = counts_by_id.agg(
        F.sum("corrupt").alias("corrupt_lines"),
        F.sum("records").alias("records"),
        F.expr("sum(if(id IS NULL, records, 0)) AS null_id_records"),
        F.expr("sum(records - 1) AS dropped_repeats"),
    )
    line_count = landing.read_lines(spark, settings.landing).agg(F.count("*"))
    silver_count = settings.silver().read(spark).agg(F.count("*"))
    report_totals = {
        f"{report}_total": settings.gold(report).read(spark).agg(F.sum("count"))
        for report in REPORT_KEYS
    }
    metrics = checkpoint(
        landing_metrics.select(
            line_count.scalar().alias("lines"),
            "*",
            silver_count.scalar().alias("silver_rows"),
            *(total.scalar().alias(name) for name, total in report_totals.items()),
        ).fillna(0)
    )

    actual = metrics.first().asDict()
    expected = actual["records"] - actual["dropped_repeats"]
    if any(actual[name] != expected for name in ("silver_rows", *report_totals)):
        raise ReconciliationError(
            f"the landing folder holds {expected} ids, but found {actual}"
        )
    return metrics

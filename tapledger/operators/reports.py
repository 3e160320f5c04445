"""Aggregations for the gold reports: listing counts per type and per country."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each report name to its grouping column.
REPORT_KEYS = {"per_type": "brewery_type", "per_country": "country"}
GROUP_COLUMNS = tuple(REPORT_KEYS.values())


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows grouped by ``keys`` into a ``count`` column. Nulls form their own group."""
    return df.groupBy(*keys).count()


def explode_by_report(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each row into one row per report, with ``id_cols``, ``report`` and ``group_key``."""
    group_cols = [F.col(key).alias(report) for report, key in REPORT_KEYS.items()]
    return df.unpivot(list(id_cols), group_cols, "report", "group_key")


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the report tables into one DataFrame of ``report``, ``group_key`` and ``count``."""
    report_dfs = (
        df.select(F.lit(report), REPORT_KEYS[report], "count")
        for report, df in reports.items()
    )
    return reduce(DataFrame.union, report_dfs).toDF("report", "group_key", "count")


def compute_count_deltas(changes_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the net ``change`` in count for each report group, per ``partition_cols``.

    Each input row holds a listing's new group columns, with the previous values in the
    ``before`` struct. ``before`` is null for a new listing.
    """
    new_cols = ", ".join(GROUP_COLUMNS)
    old_cols = ", ".join(f"before.{key}" for key in GROUP_COLUMNS)
    deltas_df = changes_df.selectExpr(
        *partition_cols,
        f"stack(2, 1, {new_cols}, if(before IS NULL, 0, -1), {old_cols}) AS (step, {new_cols})",
    )
    return (
        explode_by_report(deltas_df.filter("step != 0"), *partition_cols, "step")
        .groupBy(*partition_cols, "report", "group_key")
        .agg(F.sum("step").alias("change"))
    )

"""Approximate aggregations computed directly from raw records and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import sketches
from tapledger.queries.sandbox import published, sandbox
from tapledger.sources.datasets import load


def approx_ids_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing counts per type and per country without building silver."""
    return sketches.estimate_distinct_ids_per_group(
        load(spark, data_dir, "raw_listings")
    )


def approx_rolling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 14-day and cumulative distinct listing counts from stored daily sketches."""
    daily_sketches = sketches.daily_id_sketches(load(spark, data_dir, "raw_listings"))
    return sketches.estimate_rolling_distinct_ids(
        published(daily_sketches, sandbox(spark).gold("daily_id_sketches"))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per HTTP status."""
    return sketches.estimate_latency_percentiles(load(spark, data_dir, "request_log"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the ids, cities, phones and websites in the raw records."""
    return sketches.find_frequent_values(load(spark, data_dir, "raw_listings"))

"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling every value.

Distinct counts use theta sketches. These keep the smallest hashes, so they are exact for small
groups and, unlike HyperLogLog's running estimate, do not depend on row order.

Every map task emits one sketch per group, which would overload a single reducer on a very large
table. Sketches are therefore merged in two stages: within a fixed number of salt buckets, and then
across the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.analytics.fetching import deduplicate_requests
from tapledger.functions.times import utc_day
from tapledger.operators.cleaning import trim_strings
from tapledger.operators.reports import GROUP_COLUMNS, explode_by_report

# 2 ** 14 hashes: at most 128 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
_SALT_BUCKETS = 512

HEAVY_HITTER_FIELDS = ("id", "city", "phone", "website_url")


def estimate_distinct_ids_per_group(raw_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids ever seen for each type and for each country."""
    records_df = trim_strings(raw_df.select("id", *GROUP_COLUMNS)).dropna(subset="id")
    sketches_df = _build_id_sketches(
        explode_by_report(records_df, "id"), "report", "group_key"
    )
    return sketches_df.withColumn("approx_ids", F.theta_sketch_estimate("sketch")).drop(
        "sketch"
    )


def daily_id_sketches(raw_df: DataFrame) -> DataFrame:
    """Build one ``sketch`` of the ids fetched on each UTC ``day``, to be stored and merged later."""
    records_df = trim_strings(raw_df.select("id", "fetched_at")).dropna(subset="id")
    return _build_id_sketches(
        records_df.withColumn("day", utc_day("fetched_at")), "day"
    )


def estimate_rolling_distinct_ids(
    daily_sketches_df: DataFrame, days: int = 14
) -> DataFrame:
    """Estimate rolling and cumulative distinct ids for every day from the first sketch to the last.

    Each day merges the daily sketches of the last ``days`` days, plus older data pre-aggregated
    into periods of ``days`` days. The two overlap, which is safe because union is idempotent.
    """
    period_end = F.expr(f"day + ({days - 1} - pmod(unix_date(day), {days}))").alias(
        "day"
    )
    period_sketches_df = daily_sketches_df.groupBy(period_end).agg(
        _union_sketches("sketch").alias("sketch")
    )
    sketch_ranges_df = (
        daily_sketches_df.selectExpr(
            "day", "sketch", f"day + {days - 1} AS recent_until"
        )
        .unionByName(period_sketches_df, allowMissingColumns=True)
        .withColumn(
            "until",
            F.least("recent_until", daily_sketches_df.agg(F.max("day")).scalar()),
        )
        .filter("day <= until")
    )
    recent_sketch = F.when(F.isnotnull("recent_until"), F.col("sketch"))
    return (
        sketch_ranges_df.withColumn("day", F.explode(F.sequence("day", "until")))
        .groupBy("day")
        .agg(
            F.theta_sketch_estimate(_union_sketches(recent_sketch)).alias(
                f"approx_ids_{days}d"
            ),
            F.theta_sketch_estimate(_union_sketches("sketch")).alias(
                "approx_ids_to_date"
            ),
        )
    )


def estimate_latency_percentiles(
    request_log_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate response time percentiles per HTTP status, with a rank error of at most 0.01%."""
    requests_df = deduplicate_requests(
        request_log_df.dropna(subset="elapsed_ms"), "status", "elapsed_ms"
    )
    estimates = F.percentile_approx(
        "elapsed_ms", [percentile / 100 for percentile in percentiles], 10_000
    )
    return requests_df.groupBy("status").agg(
        F.count("*").alias("requests"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_values(
    raw_df: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    min_support: float = 0.005,
) -> DataFrame:
    """Find the trimmed values with a relative frequency of at least ``min_support``, in one pass.

    All such values are reported, and none below half that frequency. A frequent-items sketch with
    m counters has an error of at most 3.5 / m of the row count; m is chosen to make that a tenth
    of ``min_support``.
    """
    num_counters = math.ceil(35 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches_df = raw_df.groupBy(_salt_bucket()).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(
                f"approx_top_k_accumulate(coalesce(trim({field}), ''), {num_counters}) AS {field}"
            )
            for field in fields
        ),
    )
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no row.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("all_rows"),
        *(
            F.expr(f"approx_top_k_combine({field}, {num_counters}) AS {field}")
            for field in fields
        ),
    )
    top_k_exprs = (
        f"approx_top_k_estimate({field}, {top_k}) AS {field}" for field in fields
    )
    return (
        merged_df.selectExpr("all_rows", *top_k_exprs)
        .unpivot("all_rows", list(fields), "field", "top")
        .selectExpr("all_rows", "field", "inline(top) AS (field_value, approx_rows)")
        .filter(f"field_value != '' AND approx_rows >= all_rows * {0.75 * min_support}")
        .drop("all_rows")
    )


def _build_id_sketches(df: DataFrame, *keys: str) -> DataFrame:
    # Hash first because the sketch would skip the empty string, which is a valid id.
    sketch = F.theta_sketch_agg(F.xxhash64("id"), _SKETCH_BITS)
    partial_sketches_df = df.groupBy(*keys, _salt_bucket()).agg(sketch.alias("sketch"))
    return partial_sketches_df.groupBy(*keys).agg(
        _union_sketches("sketch").alias("sketch")
    )


def _salt_bucket() -> Column:
    return (F.spark_partition_id() % _SALT_BUCKETS).alias("lane")


def _union_sketches(sketch: Column | str) -> Column:
    return F.theta_union_agg(sketch, _SKETCH_BITS)

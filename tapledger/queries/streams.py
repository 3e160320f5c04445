"""Replay tables through the streaming jobs, stopping and restarting after each increment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.operators.reports import REPORT_KEYS
from tapledger.operators.skew import lookup_join
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.session import new_scratch_folder
from tapledger.sources.datasets import load
from tapledger.streaming.listings import (
    WATCHED_FIELDS,
    ChangeAlerts,
    GoldCounts,
    IncrementalMedallionRefresh,
    LandingToSilver,
    NewListings,
)
from tapledger.streaming.replay import replay
from tapledger.streaming.requests import FailureBursts, RequestWindows, RunCompletion

# Arrival order of each table's rows. The request log assigns request IDs in arrival order.
_ARRIVAL_EXPRESSIONS = {
    "landed_lines": "unix_seconds(landed_at)",
    "raw_listings": "unix_seconds(landed_at)",
    "fetch_runs": "unix_seconds(started_at)",
    "request_log": "request_id",
}

LAST_LANDED_LISTINGS_SQL = f"""
WITH {sql.parsed("landed_lines")}
SELECT {sql.CLEANED_FIELDS} FROM records
QUALIFY row_number() OVER (
    PARTITION BY trim(records.id, ' ') ORDER BY {sql.LATEST_LANDED_FIRST}) = 1
"""


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table from raw landing lines and return it."""
    job = LandingToSilver(
        spark, new_scratch_folder(spark, "silver"), sandbox(spark).silver()
    )
    return replay(job, _load_with_arrival(spark, data_dir, "landed_lines"))


REFRESHED_LISTINGS_SQL = f"""
WITH {sql.parsed("landed_lines")},
arrived AS (
    SELECT {sql.CLEANED_FIELDS} FROM records WHERE records.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trim(records.id, ' ') ORDER BY {sql.LATEST_LANDED_FIRST}) = 1
)
SELECT *, count(*) OVER (PARTITION BY brewery_type) AS type_count,
       count(*) OVER (PARTITION BY country) AS country_count
FROM (SELECT * FROM arrived
      UNION ALL
      SELECT {sql.FIELD_LIST} FROM listings ANTI JOIN arrived USING (id) WHERE id IS NOT NULL)
"""


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh silver and gold, and return the listings with their gold counts."""
    settings = sandbox(spark)
    job = IncrementalMedallionRefresh(spark, settings)
    job.start_from(load(spark, data_dir, "listings"))
    listings = replay(job, _load_with_arrival(spark, data_dir, "landed_lines"))
    for report, key in REPORT_KEYS.items():
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(key).alias("group")
        count_col = f"{report.removeprefix('per_')}_count"
        counts = (
            settings.gold(report)
            .read(spark)
            .select(join_key, F.col("count").alias(count_col))
        )
        listings = lookup_join(
            listings.select("*", join_key), counts, ["group"], "left"
        ).drop("group")
    return listings


LATEST_REPORTS_SQL = f"""
WITH {sql.CLEANED_CTE},
latest AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) = 1
)
{sql.report_counts_sql("latest")}
"""


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both gold reports as records arrive and return their counts."""
    job = GoldCounts(spark, new_scratch_folder(spark, "gold"), sandbox(spark))
    return replay(job, _load_with_arrival(spark, data_dir, "raw_listings", job.columns))


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event for each incoming ID that is not in the published table."""
    job = NewListings(
        spark, new_scratch_folder(spark, "new"), load(spark, data_dir, "listings")
    )
    return replay(job, _load_with_arrival(spark, data_dir, "raw_listings", job.columns))


CONTRADICTIONS_SQL = f"WITH {sql.CLEANED_CTE}" + "UNION ALL".join(f"""
SELECT record_no, '{field}' AS field, id, l.{field} AS published_value, c.{field} AS new_value
FROM cleaned c JOIN listings l USING (id) WHERE l.{field} IS DISTINCT FROM c.{field}
""" for field in WATCHED_FIELDS)


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for records that differ from the published name, type, address or country."""
    listings = load(spark, data_dir, "listings")
    job = ChangeAlerts(spark, new_scratch_folder(spark, "alerts"), listings)
    return replay(job, _load_with_arrival(spark, data_dir, "raw_listings", job.columns))


SLIDING_FAILURE_RATES_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT to_timestamp((floor(epoch(requested_at) / 60) - back) * 60) AS window_start,
       count(*) AS requests, count(*) FILTER (NOT ok) AS failures,
       count(*) FILTER (NOT ok) / count(*) AS failure_rate, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT *, unnest(range(5)) AS back FROM requests)
GROUP BY window_start
"""


def stream_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request failure rate over five-minute windows that slide every minute."""
    job = RequestWindows(spark, new_scratch_folder(spark, "windows"))
    return replay(job, _load_with_arrival(spark, data_dir, "request_log", job.columns))


FAILURE_BURSTS_SQL = f"""
WITH {sql.REQUESTS_CTE},
paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER in_turn AS pause
    FROM requests WHERE NOT ok WINDOW in_turn AS (PARTITION BY run_id ORDER BY requested_at)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 5000000) OVER (PARTITION BY run_id ORDER BY requested_at)
                  AS burst_no
    FROM paused
)
SELECT run_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled
FROM numbered GROUP BY run_id, burst_no HAVING failures >= 3
"""


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: three or more failures in a run, with gaps of at most five seconds."""
    job = FailureBursts(spark, new_scratch_folder(spark, "bursts"))
    return replay(job, _load_with_arrival(spark, data_dir, "request_log", job.columns))


RUN_PROGRESS_SQL = """
WITH plans AS (
    SELECT run_id, (total + 199) // 200 AS planned_pages FROM fetch_runs WHERE total > 0
),
pages AS (
    SELECT run_id, page, min(requested_at) AS fetched_at
    FROM request_log WHERE status = 200 GROUP BY ALL
)
SELECT plans.run_id, planned_pages, count(page) AS fetched_pages,
       if(count(page) = planned_pages, max(fetched_at), NULL) AS completed_at
FROM plans LEFT JOIN pages ON pages.run_id = plans.run_id AND page BETWEEN 1 AND planned_pages
GROUP BY plans.run_id, planned_pages
"""


def stream_run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's fetched page count and its completion time once all pages are fetched."""
    job = RunCompletion(spark, new_scratch_folder(spark, "runs"))
    return replay(
        job,
        _load_with_arrival(spark, data_dir, "fetch_runs"),
        _load_with_arrival(spark, data_dir, "request_log"),
    )


def _load_with_arrival(
    spark: SparkSession, data_dir: str, table: str, columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    return load(spark, data_dir, table).selectExpr(
        *columns, f"{_ARRIVAL_EXPRESSIONS[table]} AS arrival"
    )

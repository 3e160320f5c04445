"""Audit queries for extraction runs and the source service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import fetching
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.sources.datasets import load
from tapledger.sources.service import (
    RecordedService,
    plan_pages,
    read_feeds,
    read_pages,
)

WORKER_AUDIT_SQL = f"""
WITH {sql.REQUESTS_CTE},
roster AS (
    SELECT run_id, unnest(range(10))::INT AS worker FROM fetch_runs WHERE total IS NOT NULL
    UNION SELECT run_id, worker FROM requests
)
SELECT run_id, worker, count(ok) AS requests, count(*) FILTER (ok) AS succeeded,
       coalesce(list(DISTINCT page ORDER BY page) FILTER (NOT ok), []) AS failed_pages,
       count(*) FILTER (NOT ok) = 0 AS is_success
FROM roster LEFT JOIN requests USING (run_id, worker)
GROUP BY run_id, worker
"""


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, successes and failed pages per run and worker."""
    return fetching.audit_workers(*_load_runs_and_requests(spark, data_dir))


FEED_TOTALS_SQL = f"""
WITH {sql.SERVICE_CTE},
{sql.parsed("(SELECT feed_id, page, line FROM results WHERE succeeded)")},
counted AS (
    SELECT *,
        (SELECT count(*) FROM results r WHERE r.feed_id = f.feed_id AND succeeded) AS fetched_pages,
        (SELECT count(*) FROM records r WHERE r.feed_id = f.feed_id AND NOT corrupt) AS records,
        (SELECT count(DISTINCT trim(id, ' ')) FROM records r WHERE r.feed_id = f.feed_id)
            AS distinct_ids
    FROM feeds f
)
SELECT *, coalesce(fetched_pages = planned_pages AND records = total, false) AS complete
FROM counted
"""


def source_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's reported total with the number of records fetched."""
    settings = sandbox(spark)
    service = RecordedService.from_folder(spark, data_dir)
    feeds = read_feeds(service, settings)
    return fetching.reconcile_feed_totals(
        feeds, read_pages(service, plan_pages(feeds), settings)
    )


RETRY_YIELD_SQL = """
WITH pages AS (
    SELECT feed_id, page, max(attempt) AS last_attempt,
           min(attempt) FILTER (status = 200 AND body IS NOT NULL) AS first_good
    FROM api_pages GROUP BY ALL
)
SELECT status AS first_status, count(*) AS failed_pages,
       count(*) FILTER (last_attempt > 1) AS retried_pages,
       count(*) FILTER (first_good = 2) AS recovered_at_once,
       count(*) FILTER (first_good > 2) AS recovered_later
FROM api_pages JOIN pages USING (feed_id, page)
WHERE attempt = 1 AND (status IS DISTINCT FROM 200 OR body IS NULL)
GROUP BY status
"""


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed pages recovered by retries, grouped by the status of the first attempt."""
    return fetching.compute_retry_recovery(load(spark, data_dir, "api_pages"))


RUN_GRADES_SQL = f"""
WITH {sql.REQUESTS_CTE},
plans AS (SELECT *, if(total > 0, (total + 199) // 200, 0) AS planned_pages FROM fetch_runs),
flagged AS (SELECT *, bool_and(ok) OVER (PARTITION BY run_id, worker) AS clean FROM requests)
SELECT p.run_id, planned_pages, count(DISTINCT page) AS fetched_pages,
       count(DISTINCT page) FILTER (clean) AS kept_pages,
       CASE WHEN total IS NULL OR total < 0 THEN 'aborted'
            WHEN kept_pages = planned_pages THEN 'complete'
            WHEN fetched_pages = planned_pages THEN 'discarded'
            ELSE 'incomplete' END AS outcome
FROM plans p
LEFT JOIN flagged f ON f.run_id = p.run_id AND ok AND page BETWEEN 1 AND planned_pages
GROUP BY p.run_id, planned_pages, total
"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's outcome and count its pages before and after dropping failed workers."""
    return fetching.grade_runs(*_load_runs_and_requests(spark, data_dir))


MISSING_RANGES_SQL = """
WITH planned AS (
    SELECT run_id, unnest(generate_series(1, (total + 199) // 200)) AS page
    FROM fetch_runs WHERE total > 0
),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY run_id ORDER BY page) AS island
    FROM planned ANTI JOIN (SELECT * FROM request_log WHERE status = 200) USING (run_id, page)
)
SELECT run_id, min(page) AS first_page, max(page) AS last_page, count(*) AS pages
FROM missing GROUP BY run_id, island
"""


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges missing from each run, for use as a backfill plan."""
    return fetching.find_missing_page_ranges(*_load_runs_and_requests(spark, data_dir))


SHORT_PAUSES_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT request_id, run_id, worker, lag(request_id) OVER turn AS previous_request_id,
       epoch_us(requested_at)
       - lag(epoch_us(requested_at) + greatest(coalesce(elapsed_ms, 0), 0)::BIGINT * 1000) OVER turn
           AS pause_micros
FROM requests
WINDOW turn AS (PARTITION BY run_id, worker ORDER BY requested_at, request_id)
QUALIFY pause_micros < 1000000
"""


def request_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests sent less than one second after the worker's previous request ended."""
    return fetching.find_rate_limit_violations(load(spark, data_dir, "request_log"))


DAILY_HEALTH_SQL = f"""
WITH {sql.REQUESTS_CTE},
days AS (
    SELECT {sql.utc_day("requested_at")} AS day, count(*) AS requests,
           count(*) FILTER (NOT ok) AS failures, count(*) FILTER (status = 429) AS throttled,
           count(*) FILTER (status IS NULL) AS unanswered,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM requests GROUP BY day
)
SELECT * EXCLUDE (times), times[(len(times) * 50 + 99) // 100] AS p50_ms,
       times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM days
"""


def source_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's daily failure and throttling counts and exact latency percentiles."""
    return fetching.compute_daily_health(load(spark, data_dir, "request_log"))


DAILY_PEAKS_SQL = f"""
WITH {sql.REQUESTS_CTE},
spans AS (
    SELECT requested_at, epoch_us(requested_at) AS began,
           epoch_us(requested_at) + elapsed_ms::BIGINT * 1000 AS ended
    FROM requests WHERE elapsed_ms > 0
),
instants AS (
    SELECT {sql.utc_day("i.requested_at")} AS day, count(*) AS peak, i.requested_at AS peak_at
    FROM (SELECT DISTINCT requested_at, began FROM spans) i
    JOIN spans s ON s.began <= i.began AND i.began < s.ended
    GROUP BY i.requested_at
)
SELECT *, peak > 10 AS over_limit FROM instants
QUALIFY row_number() OVER (PARTITION BY day ORDER BY peak DESC, peak_at) = 1
"""


def peak_requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak request concurrency and flag days that exceed the worker limit."""
    return fetching.compute_daily_peak_concurrency(load(spark, data_dir, "request_log"))


def _load_runs_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "fetch_runs"), load(spark, data_dir, "request_log")

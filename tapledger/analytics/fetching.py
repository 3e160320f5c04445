"""Audits of extraction runs and of the source API's behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.paging import (
    PAGE_SIZE,
    PAUSE_SECONDS,
    WORKERS,
    is_ok,
    is_throttled,
    page_count,
)
from tapledger.functions.times import (
    DAY,
    MILLISECOND,
    SECOND,
    floor_div,
    time_slot,
    utc_day,
)
from tapledger.operators.ordered import OrderedGroups, group_sum, lag_value, running_sum
from tapledger.operators.pages import parse_pages, build_string_schema
from tapledger.operators.quantiles import exact_percentiles
from tapledger.operators.skew import lookup_join
from tapledger.session import checkpoint

_WORKER_KEY = ["run_id", "worker"]


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` once per request, as the log has duplicate rows."""
    return request_log.select("request_id", *columns).distinct()


def audit_workers(
    runs: DataFrame, request_log: DataFrame, num_workers: int = WORKERS
) -> DataFrame:
    """Report total requests, successful requests and failed pages per run and worker.

    A page is listed as failed even if a later request for it succeeded. For runs with a known
    total, workers that were assigned no pages are included and reported as successful.
    """
    requests = deduplicate_requests(request_log, *_WORKER_KEY, "page", "status").select(
        *_WORKER_KEY, "page", is_ok().alias("ok")
    )
    expected_workers = runs.filter("total IS NOT NULL").selectExpr(
        "run_id", f"explode(sequence(0, {num_workers - 1})) AS worker"
    )
    return (
        requests.unionByName(expected_workers, allowMissingColumns=True)
        .groupBy(*_WORKER_KEY)
        .agg(
            F.count("ok").alias("requests"),
            F.count_if("ok").alias("succeeded"),
            F.sort_array(F.collect_set(F.expr("if(ok, null, page)"))).alias(
                "failed_pages"
            ),
        )
        .withColumn("is_success", F.expr("requests = succeeded"))
    )


def reconcile_feed_totals(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile each feed's reported total with the pages, records and distinct ids received.

    Takes the results of ``read_feeds`` and ``read_pages``. A feed is complete if all its pages
    succeeded and their record count equals its total. A corrupt body counts as zero records.
    """
    parsed = parse_pages(
        pages.filter("succeeded"), build_string_schema(["id"]), body="body"
    )
    received_counts = (
        parsed.select(
            "feed_id", F.posexplode_outer("records.id").alias("position", "id")
        )
        .groupBy("feed_id")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS fetched_pages"),
            F.count("position").alias("records"),
            F.count_distinct(F.trim("id")).alias("distinct_ids"),
        )
    )
    return (
        feeds.select("feed_id", "total", "planned_pages")
        .join(received_counts, "feed_id", "left")
        .fillna(0, ["fetched_pages", "records", "distinct_ids"])
        .withColumn(
            "complete", F.expr("fetched_pages = planned_pages AND records <=> total")
        )
    )


def compute_retry_recovery(attempts: DataFrame) -> DataFrame:
    """Count pages whose first attempt failed, and those recovered by a retry, per initial status.

    ``attempts`` has the ``api_pages`` schema. The counts show which failures are worth retrying
    and whether a second retry helps.
    """
    successful_attempt = F.when(is_ok() & F.isnotnull("body"), F.col("attempt"))
    pages = attempts.groupBy("feed_id", "page").agg(
        F.expr("bool_or(attempt = 1) AS began"),
        F.expr("max(if(attempt = 1, status, null)) AS first_status"),
        F.max("attempt").alias("last_attempt"),
        F.min(successful_attempt).alias("first_good"),
    )
    return (
        pages.filter("began AND NOT first_good <=> 1")
        .groupBy("first_status")
        .agg(
            F.count("*").alias("failed_pages"),
            F.expr("count_if(last_attempt > 1) AS retried_pages"),
            F.expr("count_if(first_good = 2) AS recovered_at_once"),
            F.expr("count_if(first_good > 2) AS recovered_later"),
        )
    )


def grade_runs(
    runs: DataFrame, request_log: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Classify each run of a loader that discards a worker's entire file after any failure.

    ``fetched_pages`` counts pages that succeeded at least once, and ``kept_pages`` those fetched by
    a worker with no failures. The outcome is ``aborted`` (no total), ``complete``, ``discarded``
    (all fetched, not all kept) or ``incomplete``.
    """
    plans = runs.select(
        "run_id", "total", page_count("total", page_size).alias("planned_pages")
    )
    workers = (
        request_log.groupBy(*_WORKER_KEY)
        .agg(F.bool_and(is_ok()).alias("clean"))
        .join(plans.drop("total"), "run_id")
    )
    successes = request_log.filter(is_ok()).select(*_WORKER_KEY, "page")
    fetched = (
        lookup_join(successes, workers, _WORKER_KEY)
        .filter("page BETWEEN 1 AND planned_pages")
        .groupBy("run_id", "page")
        .agg(F.bool_or("clean").alias("kept"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("fetched_pages"), F.count_if("kept").alias("kept_pages")
        )
    )
    outcome = F.expr("""CASE WHEN total IS NULL OR total < 0 THEN 'aborted'
                WHEN kept_pages = planned_pages THEN 'complete'
                WHEN fetched_pages = planned_pages THEN 'discarded'
                ELSE 'incomplete' END""")
    counts = plans.join(fetched, "run_id", "left").fillna(
        0, ["fetched_pages", "kept_pages"]
    )
    return counts.withColumn("outcome", outcome).drop("total")


def find_missing_page_ranges(
    runs: DataFrame, request_log: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Find the maximal contiguous ranges of planned pages that never succeeded, per run.

    Ranges are the gaps between successful pages, with a sentinel after the last planned page to
    close the final gap, so the cost does not grow with the number of missing pages.
    """
    fetched = request_log.filter(is_ok() & (F.col("page") >= 1)).selectExpr(
        "run_id", "bigint(page) AS page", "0L AS plan_size"
    )
    sentinels = runs.withColumn("plan_size", page_count("total", page_size)).selectExpr(
        "run_id", "plan_size + 1 AS page", "plan_size"
    )
    boundaries = (
        fetched.union(sentinels)
        .groupBy("run_id", "page")
        .agg(F.max("plan_size").alias("size"))
    )
    by_page = OrderedGroups(fetched, ["run_id"], ["page"])
    return (
        by_page.annotate(
            boundaries, page_before=lag_value("page"), planned_pages=group_sum("size")
        )
        .filter("page <= planned_pages + 1")
        .selectExpr(
            "run_id",
            "coalesce(page_before, 0) + 1 AS first_page",
            "page - 1 AS last_page",
        )
        .withColumn("pages", F.expr("last_page - first_page + 1"))
        .filter("pages > 0")
    )


def find_rate_limit_violations(
    request_log: DataFrame, pause_seconds: float = PAUSE_SECONDS
) -> DataFrame:
    """Find requests that a worker sent less than ``pause_seconds`` after its previous one ended."""
    duration_sql = f"bigint(greatest(elapsed_ms, 0)) * {MILLISECOND}"
    requests = deduplicate_requests(
        request_log, *_WORKER_KEY, "requested_at", "elapsed_ms"
    )
    requests = requests.withColumn(
        "ended", F.expr(f"unix_micros(requested_at) + {duration_sql}")
    )
    by_time = OrderedGroups(request_log, _WORKER_KEY, ["requested_at", "request_id"])
    return (
        by_time.annotate(requests, before=lag_value(F.struct("request_id", "ended")))
        .selectExpr(
            "request_id",
            *_WORKER_KEY,
            "before.request_id AS previous_request_id",
            "unix_micros(requested_at) - before.ended AS pause_micros",
        )
        .filter(F.col("pause_micros") < pause_seconds * SECOND)
    )


def compute_daily_health(request_log: DataFrame) -> DataFrame:
    """Count total, failed, throttled and unanswered requests per UTC day.

    Also reports exact p50 and p95 latencies.
    """
    histogram = checkpoint(
        deduplicate_requests(request_log, "requested_at", "elapsed_ms", "status")
        .groupBy(utc_day("requested_at").alias("day"), "elapsed_ms")
        .agg(
            F.count("*").alias("count"),
            F.count_if(~is_ok()).alias("failures"),
            F.count_if(is_throttled()).alias("throttled"),
            F.count_if(F.isnull("status")).alias("unanswered"),
        )
    )
    totals = histogram.groupBy("day").agg(
        F.sum("count").alias("requests"),
        *(F.sum(name).alias(name) for name in ("failures", "throttled", "unanswered")),
    )
    latencies = exact_percentiles(
        histogram, ["day"], "elapsed_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    return totals.join(latencies.drop("count"), "day", "left")


def compute_daily_peak_concurrency(
    request_log: DataFrame, limit: int = WORKERS
) -> DataFrame:
    """Compute peak concurrency and its timestamp per UTC day, measured at request start times.

    A request that spans midnight is replicated to the next day. This makes the days independent,
    so the running count does not need a global sort of the log.
    """
    timed_requests = request_log.filter("elapsed_ms > 0")
    intervals = deduplicate_requests(
        timed_requests, "requested_at", "elapsed_ms"
    ).selectExpr(
        "unix_micros(requested_at) AS began",
        f"unix_micros(requested_at) + bigint(elapsed_ms) * {MILLISECOND} AS ended",
    )
    days = F.sequence(floor_div("began", DAY), floor_div(F.expr("ended - 1"), DAY))
    events = (
        intervals.withColumn("day_no", F.explode(days))
        .selectExpr(
            "day_no",
            f"stack(2, began, 1, began >= day_no * {DAY}, ended, -1, false) AS (at, step, starts)",
        )
        .groupBy("day_no", "at")
        .agg(F.sum("step").alias("step"), F.bool_or("starts").alias("starts"))
    )
    request_days = timed_requests.select(time_slot("requested_at", DAY).alias("day_no"))
    by_time = OrderedGroups(request_days, ["day_no"], ["at"])
    return (
        by_time.annotate(events, in_flight=running_sum("step"))
        .filter("starts")
        .groupBy("day_no")
        .agg(
            F.max("in_flight").alias("peak"),
            F.expr("max_by(at, struct(in_flight, -at)) AS at"),
        )
        .selectExpr(
            "date_from_unix_date(int(day_no)) AS day",
            "peak",
            "timestamp_micros(at) AS peak_at",
            f"peak > {limit} AS over_limit",
        )
    )

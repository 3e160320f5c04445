"""Streaming jobs that monitor the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.paging import PAGE_SIZE, is_ok, is_throttled, page_count
from tapledger.functions.times import SECOND, time_slot
from tapledger.operators.ordered import OrderedGroups, max_before, running_sum
from tapledger.operators.skew import lookup_join
from tapledger.session import checkpoint
from tapledger.sources.folders import join_path
from tapledger.sources.versioned import DELETED_COLUMN, KeyedTable
from tapledger.streaming.job import StreamingJob


def deduplicate_requests(requests_df: DataFrame, lateness: str | None) -> DataFrame:
    """Deduplicate the request log by request id and timestamp.

    Without ``lateness``, state is kept indefinitely and late rows are always processed. With a
    watermark delay such as ``"30 days"``, state is bounded and rows later than that are dropped.
    """
    if lateness:
        requests_df = requests_df.withWatermark("requested_at", lateness)
    return requests_df.dropDuplicates(["request_id", "requested_at"])


class RequestWindows(StreamingJob):
    """Aggregate request counts, failures and maximum latency over sliding windows."""

    columns = ("request_id", "requested_at", "status", "elapsed_ms")
    output_mode = "update"
    is_stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "5 minutes",
        slide: str = "1 minute",
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._window = F.window("requested_at", length, slide)
        self._lateness = lateness
        self._windows = KeyedTable(
            spark,
            join_path(folder, "windows"),
            "window_start timestamp, requests bigint, failures bigint, failure_rate double, "
            "max_elapsed_ms int",
            ["window_start"],
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        return (
            deduplicate_requests(super().transform(*streams), self._lateness)
            .groupBy(self._window)
            .agg(
                F.count("*").alias("requests"),
                F.count_if(~is_ok()).alias("failures"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_exprs = (
            "window.start AS window_start",
            "failures / requests AS failure_rate",
        )
        self._windows.merge(
            batch_id, batch_df.selectExpr("*", *derived_exprs).drop("window")
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class FailureBursts(StreamingJob):
    """Sessionize each run's failed requests into bursts with gaps of at most ``gap_seconds``.

    Spark's session windows do not support update mode, and a late failure may merge two bursts that
    were already reported. All bursts, even those below ``min_failures``, are therefore stored as
    intervals, and each micro-batch's failures are merged into the intervals of the same run.
    """

    columns = ("request_id", "run_id", "requested_at", "status")
    is_stateful = True
    _KEY = ("run_id", "first_at")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 5,
        min_failures: int = 3,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap_seconds * SECOND
        self._min_failures = min_failures
        self._lateness = lateness
        self._bursts = KeyedTable(
            spark,
            join_path(folder, "bursts"),
            "run_id bigint, first_at timestamp, last_at timestamp, failures bigint, "
            "throttled bigint",
            self._KEY,
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        return deduplicate_requests(
            super().transform(*streams).filter(~is_ok()), self._lateness
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by gap-sized time bucket: failures in one bucket always belong to the same burst.
        incoming_df = checkpoint(
            batch_df.groupBy(
                "run_id", time_slot("requested_at", self._gap).alias("slot")
            )
            .agg(
                F.min("requested_at").alias("first_at"),
                F.max("requested_at").alias("last_at"),
                F.count("*").alias("failures"),
                F.count_if(is_throttled()).alias("throttled"),
            )
            .drop("slot")
        )
        stored_df = self._bursts.read_around(
            incoming_df.select("run_id"), before=batch_id
        )
        intervals_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        self._bursts.merge(batch_id, self._changes(checkpoint(intervals_df)))

    def read(self) -> DataFrame:
        return self._bursts.read().filter(F.col("failures") >= self._min_failures)

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for bursts with new failures and deletes for stored bursts merged into them."""
        ordered_groups = OrderedGroups(intervals_df, ["run_id"], ["first_at", "is_new"])
        gap_sql = "unix_micros(first_at) - unix_micros(reached)"
        flagged_df = ordered_groups.annotate(
            intervals_df, reached=max_before("last_at")
        ).withColumn("opens", F.expr(f"int(coalesce({gap_sql} > {self._gap}, true))"))
        sessionized_df = checkpoint(
            ordered_groups.annotate(flagged_df, burst_no=running_sum("opens"))
        )
        upserts_df = (
            sessionized_df.groupBy("run_id", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("failures").alias("failures"),
                F.sum("throttled").alias("throttled"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
        )
        deletes_df = sessionized_df.filter("NOT is_new AND opens = 0")
        columns = (
            *self._KEY,
            "last_at",
            "failures",
            "throttled",
            f"NOT is_new AS {DELETED_COLUMN}",
        )
        return upserts_df.selectExpr(*columns).union(deletes_df.selectExpr(*columns))


class RunCompletion(StreamingJob):
    """Track each run's progress and record when all of its planned pages have been fetched.

    Takes two input streams: the runs, then the request log. Each page's earliest successful request
    is stored, so requests that arrive before their run are counted once the run arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, page_size: int = PAGE_SIZE
    ) -> None:
        super().__init__(spark, folder)
        self._page_size = page_size
        self._pages = KeyedTable(
            spark,
            join_path(folder, "pages"),
            "run_id bigint, page int, fetched_at timestamp",
            ["run_id", "page"],
        )
        self._runs = KeyedTable(
            spark,
            join_path(folder, "runs"),
            "run_id bigint, planned_pages bigint, fetched_pages bigint, completed_at timestamp",
            ["run_id"],
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        runs_df, requests_df = streams
        plans_df = runs_df.select(
            "run_id", page_count("total", self._page_size).alias("planned_pages")
        )
        successes_df = requests_df.filter(is_ok()).select(
            "run_id", "page", "requested_at"
        )
        return plans_df.unionByName(successes_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fetched_df = (
            batch_df.filter("page >= 1")
            .groupBy("run_id", "page")
            .agg(F.min("requested_at").alias("fetched_at"))
        )
        joined_df = self._pages.with_stored(fetched_df, ["fetched_at"], before=batch_id)
        upserts_df = joined_df.filter(
            "stored IS NULL OR fetched_at < stored.fetched_at"
        )
        self._pages.merge(batch_id, upserts_df.drop("stored"))

        plan_columns = ["run_id", "planned_pages"]
        stored_runs_df = self._runs.read(before=batch_id).select(plan_columns)
        affected_runs_df = (
            stored_runs_df.join(
                batch_df.select("run_id").distinct(), "run_id", "left_semi"
            )
            .union(batch_df.filter("planned_pages > 0").select(plan_columns))
            .distinct()
        )
        self._runs.merge(batch_id, self._progress(checkpoint(affected_runs_df)))

    def read(self) -> DataFrame:
        return self._runs.read()

    def _progress(self, plans_df: DataFrame) -> DataFrame:
        stored_df = self._pages.read_around(plans_df.select("run_id"))
        pages_df = lookup_join(stored_df, plans_df, ["run_id"]).filter(
            "page <= planned_pages"
        )
        return (
            pages_df.unionByName(plans_df, allowMissingColumns=True)
            .groupBy("run_id", "planned_pages")
            .agg(
                F.count("page").alias("fetched_pages"),
                F.expr(
                    "if(count(page) = planned_pages, max(fetched_at), null) AS completed_at"
                ),
            )
        )

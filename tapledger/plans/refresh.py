"""Run the bronze, silver and gold stages in order, and retry interrupted refreshes.

Each stage reads only the persisted output of the previous stage, so any stage can run
independently, in the same Spark session or a different one.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.plans.bronze import Extraction, run_bronze
from tapledger.plans.gold import run_gold
from tapledger.plans.silver import run_silver
from tapledger.settings import Settings
from tapledger.sources import folders
from tapledger.sources.service import PagedService

_log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")

_RUN_LOG_SCHEMA = (
    "run string, entry_no int, logged_at timestamp, status string, "
    "pending_stages array<string>, error string, extraction string"
)


def refresh(
    spark: SparkSession,
    settings: Settings,
    stages: Sequence[str] = STAGES,
    service: PagedService | None = None,
    on_published: Callable[[str], None] | None = None,
    extraction: str | None = None,
) -> None:
    """Run ``stages`` in layer order. On failure, log and re-raise without running later stages.

    Args:
        service: The source service for the bronze stage.
        on_published: Callback invoked with each gold report's name after it is published.
        extraction: The name of an extraction for bronze to resume. Defaults to a new extraction.
    """
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ConfigurationError(
            f"unknown stages {unknown_stages}; choose from {STAGES}"
        )
    if "bronze" in stages and service is None:
        raise ConfigurationError("the bronze stage needs a service to fetch")

    extraction = extraction or folders.timestamped_name()
    jobs = {
        "bronze": lambda: run_bronze(spark, settings, service, extraction),
        "silver": lambda: run_silver(spark, settings),
        "gold": lambda: run_gold(spark, settings, on_published),
    }
    pending = [stage for stage in STAGES if stage in stages]
    run_log = _RunLog(spark, settings.run_log, extraction)
    while pending:
        run_log.add("running", pending)
        try:
            jobs[pending[0]]()
        except Exception as error:
            run_log.add("failed", pending, f"{type(error).__name__}: {error}")
            raise
        pending.pop(0)
    run_log.add("succeeded", pending)


def retry_refresh(
    spark: SparkSession, settings: Settings, service: PagedService | None = None
) -> list[str]:
    """Run the pending stages of the last refresh, whether it failed or was killed.

    Bronze requests only the missing pages. The later stages overwrite their entire output, so the
    result matches an uninterrupted refresh. Returns the stages that were run.
    """
    entry = _read_last_log_entry(spark, settings)
    pending = entry.pending_stages if entry else []
    if pending:
        has_pages = (
            entry.extraction and Extraction(spark, settings, entry.extraction).passes()
        )
        extraction_to_resume = entry.extraction if has_pages else None
        refresh(spark, settings, pending, service, extraction=extraction_to_resume)
    return pending


def list_expirable_journals(spark: SparkSession, settings: Settings) -> list[str]:
    """Return the journal folders no longer needed for a resume or retry, oldest first.

    Each holds a second copy of its extraction's pages, used only to audit that run.
    """
    entry = _read_last_log_entry(spark, settings)
    awaiting_retry = (
        entry.extraction if entry and "bronze" in entry.pending_stages else None
    )
    superseded = Extraction.started(spark, settings)[:-1]
    return [
        extraction.path()
        for extraction in superseded
        if extraction.name != awaiting_retry
    ]


def read_run_log(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the run log: one row per started stage and one for each refresh's final status."""
    if not folders.exists(spark, settings.run_log):
        return spark.createDataFrame([], _RUN_LOG_SCHEMA)
    return spark.read.schema(_RUN_LOG_SCHEMA).json(settings.run_log)


def _read_last_log_entry(spark: SparkSession, settings: Settings) -> Row | None:
    return (
        read_run_log(spark, settings).orderBy(F.desc("run"), F.desc("entry_no")).first()
    )


class _RunLog:
    """Log writer for a single refresh that stores each entry in its own JSON file."""

    def __init__(self, spark: SparkSession, folder: str, extraction: str) -> None:
        self._spark = spark
        self._extraction = extraction
        self._folder = folder
        self._run = folders.timestamped_name()
        self._entries = 0

    def add(
        self, status: str, pending_stages: list[str], error: str | None = None
    ) -> None:
        self._entries += 1
        entry = json.dumps(
            {
                "run": self._run,
                "entry_no": self._entries,
                "logged_at": datetime.now(UTC).isoformat(),
                "status": status,
                "pending_stages": pending_stages,
                "error": error,
                "extraction": self._extraction,
            }
        )
        _log.log(logging.ERROR if error else logging.INFO, entry)
        path = folders.join_path(self._folder, f"{self._run}-{self._entries}.json")
        folders.write_text(self._spark, path, entry)

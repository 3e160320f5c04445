"""Command-line interface for the bronze, silver and gold stages."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, fields

from pyspark.sql import SparkSession

from tapledger.errors import ConfigurationError, TapledgerError
from tapledger.operators.reports import REPORT_KEYS
from tapledger.plans.bronze import resume_bronze
from tapledger.plans.extra_fields import backfill_extra_fields
from tapledger.plans.purge import purge_listings
from tapledger.plans.refresh import (
    STAGES,
    list_expirable_journals,
    refresh,
    retry_refresh,
)
from tapledger.session import build_session
from tapledger.settings import Settings
from tapledger.sources.http_service import HttpService
from tapledger.sources.service import PagedService, RecordedService

_log = logging.getLogger(__name__)

_ENVIRONMENT_PREFIX = "TAPLEDGER_"
_BOOLEAN_VALUES = {
    "1": True,
    "true": True,
    "yes": True,
    "0": False,
    "false": False,
    "no": False,
}
_ACTIONS = {
    "bronze": "fetch the service into the landing folder",
    "silver": "rebuild the silver table from the landing folder",
    "gold": "rebuild the reports from the silver table",
    "all": "bronze, silver and gold in order",
    "resume": "fetch the pages that the last extraction did not land",
    "retry": "run the stages that the last refresh left undone",
    "widen": "add the extra fields to the silver table and fill them from the landing folder",
    "purge": "delete the listings named in --ids from all three layers",
    "stale": "list the journals that no resume or retry needs any more",
    "show": "print the first rows of the silver table and the reports",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one action and return the exit code."""
    args = parse_arguments(argv, os.environ)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapledger").setLevel(args.log_level)
    try:
        settings = Settings(**{f.name: getattr(args, f.name) for f in fields(Settings)})
        spark = build_session()
        _run(spark, args, settings)
    except TapledgerError as error:
        _log.error("%s", error)
        return 1
    return 0


def parse_arguments(
    argv: Sequence[str] | None, environ: Mapping[str, str]
) -> argparse.Namespace:
    """Parse the action and options. Precedence: flags, then environment variables, then defaults."""
    actions_help = "\n".join(
        f"  {action:8}{summary}" for action, summary in _ACTIONS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tapledger",
        description=f"actions:\n{actions_help}",
        epilog=f"Options can also be environment variables, such as {_ENVIRONMENT_PREFIX}ROOT.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("action", choices=_ACTIONS)

    def add_option(name: str, default: object, description: str) -> None:
        converter = {bool: _parse_bool, int: int, float: float}.get(type(default), str)
        value = environ.get(_ENVIRONMENT_PREFIX + name.upper(), default)
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            type=converter,
            default=value,
            required=value is MISSING,
            help=description,
        )

    add_option("root", MISSING, "folder that holds all layers")
    add_option("service_url", None, "address of the paged list to fetch")
    add_option("recording", None, "folder of recorded answers to fetch instead")
    add_option("ids", None, "text file with the ids to purge, one on each line")
    add_option("log_level", "INFO", "default: INFO")
    for field in fields(Settings):
        if field.default is not MISSING:
            add_option(field.name, field.default, f"default: {field.default}")
    return parser.parse_args(argv)


def _parse_bool(text: str) -> bool:
    try:
        return _BOOLEAN_VALUES[text.strip().lower()]
    except KeyError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither true nor false"
        ) from None


def _create_service(
    spark: SparkSession, args: argparse.Namespace
) -> PagedService | None:
    if args.service_url and args.recording:
        raise ConfigurationError("give either --service-url or --recording, not both")
    if args.service_url:
        return HttpService.single_feed(spark, args.service_url)
    if args.recording:
        return RecordedService.from_folder(spark, args.recording)
    if args.action in ("bronze", "all", "resume"):
        raise ConfigurationError(f"{args.action} needs --service-url or --recording")
    return None


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    action = args.action
    service = _create_service(spark, args)
    if action == "resume":
        resume_bronze(spark, settings, service)
    elif action == "retry":
        retry_refresh(spark, settings, service)
    elif action == "widen":
        backfill_extra_fields(spark, settings)
    elif action == "purge":
        if not args.ids:
            raise ConfigurationError("purge needs --ids")
        purge_listings(
            spark, settings, spark.read.text(args.ids).toDF("id").filter("id != ''")
        )
    elif action == "stale":
        for journal in list_expirable_journals(spark, settings):
            print(journal)
    elif action == "show":
        _show_reports(spark, settings)
    else:
        refresh(spark, settings, STAGES if action == "all" else [action], service)


def _show_reports(spark: SparkSession, settings: Settings, num_rows: int = 100) -> None:
    settings.silver().preview(spark, "id", num_rows).show(num_rows, truncate=40)
    for report, key in REPORT_KEYS.items():
        counts_df = settings.gold(report).read(spark)
        counts_df.orderBy("count", key, ascending=[False, True]).show(
            num_rows, truncate=False
        )

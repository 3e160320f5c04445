"""End-to-end refresh tests: stage order, failures, retries, reconciliation and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tapledger import cli
from tapledger.errors import (
    ConfigurationError,
    MissingTableError,
)
from tapledger.plans.gold import run_gold
from tapledger.plans.landing_upkeep import quarantine_corrupt_lines
from tapledger.plans.refresh import refresh
from tapledger.plans.silver import run_silver
from tapledger.queries.bronze import FETCHED_LINES_SQL
from tapledger.queries.gold import full_append_job
from tapledger.queries.silver import silver_job
from tapledger.session import session_conf
from tapledger.settings import Settings
from tapledger.sources import landing
from tapledger.sources.datasets import load
from tests.comparison import assert_rows_equal, to_sorted_rows, run_sql
from tests.plain_python import parse_and_clean_line
from tests.tables import read_rows


def page(*listings):
    return json.dumps(
        [
            {"id": listing_id, "brewery_type": brewery_type, "country": "X"}
            for listing_id, brewery_type in listings
        ]
    )


def assert_one_whole_record_per_id(silver_df, lines):
    records = {record for line in lines for record in parse_and_clean_line(line)}
    rows = to_sorted_rows(silver_df)
    assert set(rows) <= records
    assert (
        len(rows)
        == len({row[0] for row in rows})
        == len({record[0] for record in records})
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_silver_contains_one_cleaned_record_per_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    archived_lines = [row["line"] for row in read_rows(data_dir, "landed_lines")]
    fetched_lines = run_sql(FETCHED_LINES_SQL, data_dir)["line"].to_pylist()
    assert_one_whole_record_per_id(silver_job(spark, data_dir), archived_lines)
    assert_one_whole_record_per_id(
        full_append_job(spark, data_dir), archived_lines + fetched_lines
    )


@pytest.mark.parametrize("overwrite", [True, False])
def test_deduplication_keeps_last_record_across_files_and_splits(
    spark, settings, overwrite
):
    lines_df = spark.range(0, 600, numPartitions=12).selectExpr(
        "to_json(named_struct('id', string(id % 3), 'name', string(1000 - id))) AS line"
    )
    landing.write_delivery(lines_df, settings.landing, overwrite=overwrite)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        run_silver(spark, settings)
    silver_df = settings.silver().read(spark)
    assert_rows_equal(
        silver_df.select("id", "name"), [("0", "403"), ("1", "402"), ("2", "401")]
    )


def test_reruns_are_idempotent(spark, settings, awkward_dir):
    lines_df = load(spark, awkward_dir, "landed_lines")
    landing.write_delivery(lines_df, settings.landing)
    side_tables = [settings.silver("records"), settings.silver("quarantine")]
    tables = [
        settings.silver(),
        settings.gold("per_type"),
        settings.gold("per_country"),
    ]

    def run_and_read():
        refresh(spark, settings, ["silver", "gold"])
        quarantine_corrupt_lines(lines_df, *side_tables)
        return [to_sorted_rows(table.read(spark)) for table in tables + side_tables]

    first_result = run_and_read()
    assert all(first_result) and run_and_read() == first_result


def test_gold_without_silver_writes_nothing(spark, settings):
    with pytest.raises(MissingTableError):
        run_gold(spark, settings)
    assert not Path(settings.root).exists()


@pytest.mark.parametrize("stages", [["bronze"], ["platinum"]])
def test_refresh_rejects_invalid_configuration(spark, settings, stages):
    with pytest.raises(ConfigurationError):
        refresh(spark, settings, stages)


@pytest.mark.parametrize(
    "wrong", [{"root": ""}, {"dataset": ".."}, {"workers": 0}, {"pause_seconds": -1}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ConfigurationError):
        Settings(**{"root": "/lake", **wrong})


def test_config_precedence_is_flags_then_environment_then_defaults():
    environ = {
        "TAPLEDGER_ROOT": "/lake",
        "TAPLEDGER_WORKERS": "3",
        "TAPLEDGER_OVERWRITE": "0",
    }
    args = cli.parse_arguments(["silver", "--workers", "4"], environ)
    assert (args.root, args.workers, args.overwrite) == ("/lake", 4, False)
    assert (args.page_size, args.pause_seconds) == (200, 1.0)
    with pytest.raises(SystemExit):
        cli.parse_arguments(["silver"], {})

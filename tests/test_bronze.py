"""Tests for bronze extraction: landed data, reporting and restart behaviour."""

from dataclasses import replace
from pathlib import Path

import pytest
from tapledger.plans.bronze import Extraction
from tapledger.sources import landing
from tests.tables import make_df_from_columns


def read_landed_lines(spark, settings):
    return sorted(
        row.line for row in landing.read_lines(spark, settings.landing).collect()
    )


def test_failed_overwrite_preserves_existing_lines(spark, settings):
    landing.write_delivery(
        make_df_from_columns(spark, line=["earlier"]), settings.landing
    )
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('disk full'), 'new') AS line"
    )
    with pytest.raises(Exception, match="disk full"):
        landing.write_delivery(failing_df, settings.landing, overwrite=True)
    assert read_landed_lines(spark, settings) == ["earlier"]


def test_crash_before_old_file_cleanup_exposes_only_new_lines(
    spark, settings, monkeypatch
):
    def simulate_crash(*_args):
        raise OSError("lost power")

    landing.write_delivery(
        make_df_from_columns(spark, line=["earlier"]), settings.landing
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(landing, "_retire", simulate_crash)
        landing.write_delivery(
            make_df_from_columns(spark, line=["new"]), settings.landing, overwrite=True
        )
    assert read_landed_lines(spark, settings) == ["new"]
    landing.write_delivery(
        make_df_from_columns(spark, line=["newer"]), settings.landing
    )
    assert read_landed_lines(spark, settings) == ["new", "newer"]


def test_delivery_without_commit_marker_is_ignored(spark, settings):
    uncommitted_dir = Path(settings.landing, "delivery-unfinished")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.txt").write_text("{}\n")
    assert landing.scan_records(spark, settings.landing).isEmpty()
    landing.write_delivery(
        make_df_from_columns(spark, line=["whole"]), settings.landing
    )
    assert read_landed_lines(spark, settings) == ["whole"]

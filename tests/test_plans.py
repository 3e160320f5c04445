"""Tests for the physical plans that matter most at scale, and for scratch data locations."""

from types import SimpleNamespace

import pytest

from tapledger.errors import ConfigurationError
from tapledger.plans.silver import get_latest_batch
from tapledger.queries import __main__ as runner
from tapledger.queries import directory, gold, landed_files, silver
from tapledger.session import (
    CHECKPOINT_DIR,
    checkpoint,
    checkpoint_split,
    new_scratch_folder,
)
from tapledger.sources.datasets import load
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_deduplication_shuffles_once_after_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(silver.dedup_by_key(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_count_reads_only_grouping_column(spark, sample_dir, plan_of):
    plan = plan_of(gold.count_per_type(spark, sample_dir))
    assert "ReadSchema: struct<brewery_type:string>" in plan


def test_latest_batch_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(batch_no," in plan_of(
        get_latest_batch(load(spark, sample_dir, "raw_listings"))
    )


def test_review_sample_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "20, Partial" in plan_of(directory.review_sample(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        landed_files.landing_manifest,
        landed_files.silver_provenance,
        landed_files.schema_drift_report,
        landed_files.damaged_page_salvage,
    ],
)
def test_each_line_is_parsed_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count("from_json") == 1


def test_checkpoint_split_outputs_are_not_checkpointed_again(spark):
    numbers_df = spark.range(3)
    low_df, high_df = checkpoint_split(numbers_df, numbers_df.id < 1)
    assert_rows_equal(low_df, [(0,)])
    assert_rows_equal(high_df, [(1,), (2,)])
    assert checkpoint(low_df) is low_df and checkpoint(high_df) is high_df


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR):
        new_scratch_folder(cluster_session, "job")
    cluster_session.conf[CHECKPOINT_DIR] = "hdfs://shared/scratch"
    assert new_scratch_folder(cluster_session, "job").startswith(
        "hdfs://shared/scratch/job-"
    )


def test_query_can_be_run_by_name(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    runner.main(["top_cities", awkward_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), directory.TOP_CITIES_SQL, awkward_dir
    )

"""Tests for streaming jobs with out-of-order data, duplicate deliveries and crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapledger.plans.gold import read_reports, run_gold
from tapledger.queries import streams
from tapledger.sources import landing
from tapledger.sources.datasets import SCHEMAS, load
from tapledger.sources.versioned import AppendLog
from tapledger.streaming.listings import (
    ChangeAlerts,
    GoldCounts,
    IncrementalMedallionRefresh,
    LandingToSilver,
    NewListings,
)
from tapledger.streaming.requests import FailureBursts, RequestWindows, RunCompletion
from tests.comparison import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.tables import (
    make_arrow_table,
    at,
    make_df_from_columns,
    make_df,
    make_raw_record,
    read_rows,
)


class StreamInputFolders:
    """Manage one streaming source directory per table."""

    def __init__(self, spark, folder, *tables):
        self.spark = spark
        self.folders = {table: folder / table for table in tables}
        for source_dir in self.folders.values():
            source_dir.mkdir()

    def add(self, table, rows):
        folder = self.folders[table]
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def run(self, job):
        input_streams = (
            self.spark.readStream.schema(SCHEMAS[table]).parquet(str(folder))
            for table, folder in self.folders.items()
        )
        job.start(*input_streams).awaitTermination()
        return job


def inject_crash_before_commit(job):
    """Make the job fail after writing a micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_no):
        original_store(batch_df, batch_no)
        raise RuntimeError("crashed on purpose")

    job.store = store_and_crash
    return job


@pytest.mark.parametrize(
    ("job_class", "tables", "sql"),
    [
        (LandingToSilver, ["landed_lines"], streams.LAST_LANDED_LISTINGS_SQL),
        (GoldCounts, ["raw_listings"], streams.LATEST_REPORTS_SQL),
        (ChangeAlerts, ["raw_listings"], streams.CONTRADICTIONS_SQL),
        (RequestWindows, ["request_log"], streams.SLIDING_FAILURE_RATES_SQL),
        (FailureBursts, ["request_log"], streams.FAILURE_BURSTS_SQL),
        (RunCompletion, ["fetch_runs", "request_log"], streams.RUN_PROGRESS_SQL),
    ],
    ids=["silver", "gold", "alerts", "windows", "bursts", "runs"],
)
def test_result_is_unaffected_by_out_of_order_data_duplicates_and_crash(
    spark, tmp_path, awkward_dir, job_class, tables, sql
):
    def make_job():
        extra_args = (
            [load(spark, awkward_dir, "listings")] if job_class is ChangeAlerts else []
        )
        return job_class(spark, str(tmp_path / "job"), *extra_args)

    def add_shards(*shard_indices):
        for table in tables:
            for shard_index in shard_indices:
                inputs.add(table, read_rows(awkward_dir, table)[shard_index::3])

    inputs = StreamInputFolders(spark, tmp_path, *tables)
    add_shards(2)
    inputs.run(make_job())
    add_shards(1)
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        inputs.run(inject_crash_before_commit(make_job()))
    add_shards(0, 2)
    assert_matches_sql(inputs.run(make_job()).read(), sql, awkward_dir)


def test_silver_upserts_new_files_from_landing_folder(spark, settings):
    job = LandingToSilver(spark, settings.silver("live").location)
    deliveries = [
        ['{"id":"a","name":"first"}', '{"id":"b","name":"first"}'],
        ['{"id":"a","name":"second"}', "", '[{"id":" a","name":"last"}]'],
    ]
    for lines in deliveries:
        landing.write_delivery(
            make_df_from_columns(spark, line=lines).coalesce(1), settings.landing
        )
        job.start(
            landing.stream_lines(spark, settings.landing, max_bytes=1000)
        ).awaitTermination()
    assert_rows_equal(job.read().select("id", "name"), [("a", "last"), ("b", "first")])


@pytest.mark.parametrize(
    "max_bytes", [None, 1], ids=["one increment", "one for each file"]
)
def test_record_order_within_delivery_ignores_file_mtime(spark, settings, max_bytes):
    lines_df = spark.range(0, 2, numPartitions=2).selectExpr(
        "to_json(named_struct('id', 'a', 'name', string(id))) AS line"
    )
    landing.write_delivery(lines_df, settings.landing)
    (first_file,) = Path(settings.landing).rglob("part-00000-*")
    os.utime(first_file, (0, first_file.stat().st_mtime + 60))

    job = LandingToSilver(spark, settings.silver("live").location)
    job.start(
        landing.stream_lines(spark, settings.landing, max_bytes)
    ).awaitTermination()
    assert_rows_equal(job.read().select("id", "name"), [("a", "1")])


def test_new_id_is_emitted_by_first_micro_batch_containing_it(spark, tmp_path):
    def make_job():
        return NewListings(
            spark, str(tmp_path / "job"), make_df(spark, "listings", [{"id": "old"}])
        )

    inputs = StreamInputFolders(spark, tmp_path, "raw_listings")
    ignored_records = [
        make_raw_record(1, " old"),
        make_raw_record(2, " "),
        make_raw_record(3, None),
    ]
    inputs.add(
        "raw_listings", [*ignored_records, make_raw_record(5, "a ", name=" first")]
    )
    with pytest.raises(StreamingQueryException):
        inputs.run(inject_crash_before_commit(make_job()))
    inputs.add(
        "raw_listings",
        [make_raw_record(4, "a"), make_raw_record(6, "a"), make_raw_record(7, "OLD")],
    )

    assert_rows_equal(
        inputs.run(make_job()).read(), [("a", 5, "first", None), ("OLD", 7, None, None)]
    )


def test_each_new_id_in_sample_data_is_emitted_exactly_once(spark, sample_dir):
    def trim_field(row, field):
        return row[field] and row[field].strip(" ")

    records = {
        (
            trim_field(row, "id"),
            row["record_no"],
            trim_field(row, "name"),
            trim_field(row, "country"),
        )
        for row in read_rows(sample_dir, "raw_listings")
    }
    excluded_ids = {None, "", *(row["id"] for row in read_rows(sample_dir, "listings"))}
    emitted_rows = to_sorted_rows(streams.stream_new_listings(spark, sample_dir))
    assert set(emitted_rows) <= records
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {record[0] for record in records} - excluded_ids
    )


def failures(*seconds):
    return [
        {"request_id": s, "run_id": 1, "requested_at": at(s), "status": 429}
        for s in seconds
    ]


def test_late_failure_merges_two_reported_bursts(spark, tmp_path):
    job = FailureBursts(spark, str(tmp_path / "job"))
    inputs = StreamInputFolders(spark, tmp_path, "request_log")
    inputs.add("request_log", failures(0, 1, 2, 12, 13, 14))
    assert_rows_equal(
        inputs.run(job).read(), [(1, at(0), at(2), 3, 3), (1, at(12), at(14), 3, 3)]
    )
    inputs.add("request_log", failures(7, -5))
    assert_rows_equal(inputs.run(job).read(), [(1, at(-5), at(14), 8, 8)])


def test_rows_older_than_watermark_are_dropped(spark, tmp_path):
    job = RequestWindows(
        spark, str(tmp_path / "job"), "1 minute", "1 minute", lateness="1 hour"
    )
    inputs = StreamInputFolders(spark, tmp_path, "request_log")
    inputs.add("request_log", failures(0, 36_000))
    inputs.run(job)
    inputs.add("request_log", failures(1, 36_001))
    windows_df = inputs.run(job).read().select("window_start", "requests")
    assert_rows_equal(windows_df, [(at(0), 1), (at(36_000), 2)])


def test_silver_and_gold_catalog_tables_are_updated_after_each_micro_batch(
    spark, settings
):
    def write_and_run(job, line):
        landing.write_delivery(
            make_df_from_columns(spark, line=[line]), settings.landing
        )
        job.start(landing.stream_lines(spark, settings.landing)).awaitTermination()

    def read_catalog_tables():
        silver_df = spark.table(settings.silver().qualified_name).select(
            "id", "brewery_type"
        )
        return to_sorted_rows(silver_df), to_sorted_rows(
            spark.table(settings.gold("per_type").qualified_name)
        )

    listings_df = make_df(
        spark, "listings", [{"id": "a", "brewery_type": "old"}, {"id": None}]
    )
    IncrementalMedallionRefresh(spark, settings).start_from(listings_df)
    assert read_catalog_tables() == ([("a", "old")], [("old", 1)])
    write_and_run(
        IncrementalMedallionRefresh(spark, settings),
        '[{"id":" a","brewery_type":"new"},{"id":"b"},{}]',
    )
    assert read_catalog_tables() == (
        [("a", "new"), ("b", None)],
        [("new", 1), (None, 1)],
    )

    second_line = '{"id":"b","brewery_type":"new"}'
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        write_and_run(
            inject_crash_before_commit(IncrementalMedallionRefresh(spark, settings)),
            second_line,
        )
    write_and_run(IncrementalMedallionRefresh(spark, settings), second_line)
    assert read_catalog_tables() == ([("a", "new"), ("b", "new")], [("new", 2)])
    incremental_reports = to_sorted_rows(read_reports(spark, settings))
    run_gold(spark, settings)
    assert to_sorted_rows(read_reports(spark, settings)) == incremental_reports


@pytest.mark.parametrize("job_class", [NewListings, ChangeAlerts])
def test_listings_and_emitted_rows_are_semi_joined_before_shuffle(
    spark, tmp_path, sample_dir, capsys, job_class
):
    job = job_class(spark, str(tmp_path), load(spark, sample_dir, "listings"))
    batch_df = job.transform(make_df(spark, "raw_listings", [make_raw_record(1, "a")]))
    job.store(batch_df, 0)
    job.unsent(batch_df, 1).explain()
    *plan_sections_above_scans, _ = capsys.readouterr().out.split("FileScan")
    assert len(plan_sections_above_scans) == 2
    for section in plan_sections_above_scans:
        assert (
            "LeftSemi, BuildRight" in section.rpartition("Exchange hashpartitioning")[2]
        )


def test_append_log_compacts_many_appends_into_few_versions(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    versions = [*range(12), 11, *range(14, 32)]
    for version in versions:
        log.append(version, spark.range(version, version + 1, numPartitions=1))
        assert len(log.versions()) <= 5
    assert_rows_equal(log.read(), [(version,) for version in set(versions)])
    assert_rows_equal(log.read(before=3), [(0,), (1,), (2,)])

"""Tests for incrementally updated tables: merges, incremental counts and pre-silver validation."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapledger.errors import TapledgerError
from tapledger.plans.live_counts import IncrementalCounts
from tapledger.plans.upsert import SilverUpsertTable
from tapledger.plans.validation import validate_batch_volumes, validate_records
from tapledger.sources.versioned import DELETED_COLUMN, KeyedTable
from tests.comparison import assert_rows_equal, read_data_files
from tests.tables import (
    make_df_from_columns,
    with_read_counter,
    make_df,
    make_raw_record,
)


def make_raw_listings_df(spark, *records):
    return make_df(spark, "raw_listings", list(records))


def test_keyed_table_matches_dict_model_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value bigint", ["key"], max_changes=2
    )
    rng, expected = random.Random(2), {}
    assert_rows_equal(table.read(), [])
    for version in range(6):
        keys = rng.sample([None, "", "a", "b", "c", "d"], 4)
        delete_flags = [rng.random() < 0.3 for _ in keys]
        previous_state = dict(expected)
        changes_df = make_df_from_columns(
            spark, key=keys, value=[version] * 4, **{DELETED_COLUMN: delete_flags}
        )
        table.merge(version, changes_df)
        expected |= dict.fromkeys(keys, version)
        for key in (
            key
            for key, is_deleted in zip(keys, delete_flags, strict=True)
            if is_deleted
        ):
            del expected[key]
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before=5), previous_state.items())

    superseded = [
        Path(path).relative_to(tmp_path).as_posix() for path in table.superseded_paths()
    ]
    assert superseded == [
        "snapshots/table_version=0",
        "changes/table_version=1",
        "changes/table_version=2",
    ]


@pytest.mark.parametrize("large_bytes", [0, 2**30], ids=["large table", "small table"])
def test_with_stored_joins_stored_values_by_key(spark, tmp_path, large_bytes):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], 8, large_bytes
    )
    table.merge(0, make_df_from_columns(spark, key=[None, "a", "b", "c"], n=[0] * 4))
    table.merge(
        1,
        make_df_from_columns(
            spark, key=["a", "b"], n=[1, 1], **{DELETED_COLUMN: [False, True]}
        ),
    )
    joined_df = table.with_stored(
        make_df_from_columns(spark, key=[None, "a", "b", "d"]), ["n"], before=2
    )
    assert_rows_equal(
        joined_df.select("key", "stored.n"),
        [(None, 0), ("a", 1), ("b", None), ("d", None)],
    )


def test_large_table_is_filtered_by_partial_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "run bigint, n bigint", ["run", "n"], large_bytes=0
    )
    table.merge(0, make_df_from_columns(spark, run=[1, 1, 2], n=[1, 2, 1]))
    table.merge(1, make_df_from_columns(spark, run=[1, 2], n=[3, 2]))
    assert_rows_equal(
        table.read_around(make_df_from_columns(spark, run=[1, 1])),
        [(1, 1), (1, 2), (1, 3)],
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.merge(0, spark.range(2).withColumn("value", F.lit("old")))
    failing_df = spark.range(2).selectExpr(
        "id", "string(raise_error('executor trouble')) AS value"
    )
    with pytest.raises(Exception, match="executor trouble"):
        table.merge(1, failing_df)
    assert_rows_equal(table.read(), [(0, "old"), (1, "old")])
    table.merge(1, spark.range(1).withColumn("value", F.lit("new")))
    assert_rows_equal(table.read(), [(0, "new"), (1, "old")])


def test_upsert_ignores_stale_record_in_later_merge(spark, tmp_path):
    silver = SilverUpsertTable(spark, str(tmp_path))
    silver.start_from(
        make_df(spark, "listings", [{"id": "a", "city": "Ash"}, {"id": "b"}])
    )
    null_id_record = make_raw_record(3, None, name="nobody")
    silver.upsert(
        make_raw_listings_df(
            spark, make_raw_record(1, " a", fetched=9, name="new"), null_id_record
        )
    )
    files_before = read_data_files(tmp_path)

    reopened = SilverUpsertTable(spark, str(tmp_path))
    reopened.start_from(make_df(spark, "listings", [{"id": "ignored"}]))
    reopened.upsert(
        make_raw_listings_df(
            spark,
            make_raw_record(2, "a", name="old"),
            make_raw_record(4, "c"),
            null_id_record,
        )
    )

    assert files_before.items() < read_data_files(tmp_path).items()
    assert_rows_equal(
        reopened.read().select("id", "name", "city"),
        [("a", "new", None), ("b", None, None), ("c", None, None)],
    )
    assert_rows_equal(reopened.set_aside().select("record_no", "name"), [(3, "nobody")])


def test_upsert_reads_each_record_once(spark, tmp_path):
    records_df, read_counter = with_read_counter(
        make_raw_listings_df(spark, make_raw_record(1, "a"), make_raw_record(2, None))
    )
    silver = SilverUpsertTable(spark, str(tmp_path))
    silver.start_from(make_df(spark, "listings", [{"id": "a"}]))
    silver.upsert(records_df)
    assert read_counter.value == 2


def test_upsert_distinguishes_null_blank_and_duplicate_ids(spark, tmp_path):
    silver = SilverUpsertTable(spark, str(tmp_path))
    silver.start_from(
        make_df(spark, "listings", [{"name": "kept"}, *[{"id": "a"}, {"id": "b"}] * 2])
    )
    records = [
        make_raw_record(1, None, name=" one"),
        make_raw_record(1, None, name="one"),
        make_raw_record(2, None, name="one", longitude="1e1"),
        make_raw_record(3, None) | {"fetched_at": None},
        make_raw_record(4, " ", name="blank"),
        make_raw_record(5, "", name="empty"),
        make_raw_record(6, "a ", fetched=9),
        make_raw_record(7, "a", name="older"),
    ]
    for batch in (records * 2, []):
        silver.upsert(make_raw_listings_df(spark, *batch))
        assert_rows_equal(
            silver.read().select("id", "name"),
            [(None, "kept"), ("", "empty"), ("a", None), ("b", None), ("b", None)],
        )
        assert_rows_equal(
            silver.set_aside().select("record_no", "name", "longitude"),
            [(1, "one", None), (1, "one", None), (2, "one", 10.0), (3, None, None)],
        )


def test_apply_batches_is_idempotent_and_drops_empty_groups(spark, tmp_path):
    counts = IncrementalCounts(spark, str(tmp_path))
    counts.start_from(
        make_df(spark, "listings", [{"id": "a", "brewery_type": "planning"}])
    )
    first = make_raw_record(1, "a", fetched=9, batch_no=2, brewery_type="micro")
    second = make_raw_record(2, "a", fetched=0, batch_no=5, brewery_type="closed")

    assert counts.apply_batches(make_raw_listings_df(spark, first)) == [2]
    assert counts.apply_batches(make_raw_listings_df(spark, first, second)) == [5]
    assert counts.apply_batches(make_raw_listings_df(spark, first, second)) == []
    assert_rows_equal(
        counts.reports(), [("per_type", "closed", 1), ("per_country", None, 1)]
    )
    with pytest.raises(
        TapledgerError, match="batch 3 cannot follow the work on batch 5"
    ):
        counts.apply_batches(
            make_raw_listings_df(spark, make_raw_record(3, "b", batch_no=3))
        )


def test_interrupted_batch_is_reprocessed_before_later_batches(spark, tmp_path):
    counts = IncrementalCounts(spark, str(tmp_path))
    first = make_raw_record(1, "a", batch_no=1)
    second = make_raw_record(2, "a", batch_no=2)
    counts.apply_batches(make_raw_listings_df(spark, first))
    (tmp_path / "reports" / "table_version=1" / "_SUCCESS").unlink()

    with pytest.raises(
        TapledgerError, match="batch 2 cannot follow the work on batch 1"
    ):
        counts.apply_batches(make_raw_listings_df(spark, second))
    assert counts.apply_batches(make_raw_listings_df(spark, first, second)) == [1, 2]
    assert_rows_equal(
        counts.reports(), [("per_type", None, 1), ("per_country", None, 1)]
    )


def test_accepted_records_are_cleaned_and_quarantined_records_stay_raw(spark, settings):
    common_fields = {"brewery_type": "micro", "country": "Aland", "latitude": "2"}
    valid = make_raw_record(1, " a", name="Mill", longitude="1e1", **common_fields)
    invalid = make_raw_record(2, " b", name=" ", longitude="1d", **common_fields)
    accepted = settings.silver("accepted")
    quarantine = settings.silver("quarantine")
    validate_records(
        make_raw_listings_df(spark, valid, valid, invalid, invalid),
        accepted,
        quarantine,
    )

    assert_rows_equal(accepted.read(spark).select("id", "longitude"), [("a", 10.0)])
    assert_rows_equal(
        quarantine.read(spark).select("id", "longitude", "broken_rules"),
        [(" b", "1d", ["no_name", "bad_coordinates"])],
    )


def test_silver_contains_last_batch_that_passed_volume_check(spark, settings):
    batch_sizes = {1: 10, 2: 9, 3: 8}
    records = [
        make_raw_record(
            100 * batch_no + n, f" {n}", batch_no=batch_no, name=f"batch {batch_no} "
        )
        for batch_no, size in batch_sizes.items()
        for n in range(size)
    ]
    validate_batch_volumes(
        make_raw_listings_df(spark, *records),
        settings.silver(),
        settings.silver("audit"),
    )
    silver_df = settings.silver().read(spark)
    assert_rows_equal(
        silver_df.select("id", "name"), [(str(n), "batch 2") for n in range(9)]
    )

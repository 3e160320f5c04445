"""Tests that estimates stay within error bounds, even when cardinality exceeds sketch capacity."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tapledger.analytics import sketches
from tapledger.queries import sketches as queries
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.tables import read_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_trimmed_records(data_dir):
    return [
        {
            name: value.strip(" ") if isinstance(value, str) else value
            for name, value in row.items()
        }
        for row in read_rows(data_dir, "raw_listings")
    ]


def test_small_groups_are_counted_exactly(spark, data_dir):
    ids_by_group = defaultdict(set)
    for record in read_trimmed_records(data_dir):
        if record["id"] is not None:
            ids_by_group["per_type", record["brewery_type"]].add(record["id"])
            ids_by_group["per_country", record["country"]].add(record["id"])
    expected = [(*group, len(ids)) for group, ids in ids_by_group.items()]
    assert_rows_equal(queries.approx_ids_per_group(spark, data_dir), expected)


def test_rolling_counts_cover_every_day(spark, data_dir):
    records = read_trimmed_records(data_dir)
    date_id_pairs = {
        (r["fetched_at"].date(), r["id"]) for r in records if r["id"] is not None
    }
    expected = []
    for offset in range(
        (max(date_id_pairs)[0] - min(date_id_pairs)[0]).days + 1 if date_id_pairs else 0
    ):
        day = min(date_id_pairs)[0] + timedelta(offset)
        window_ids = {
            key
            for fetch_date, key in date_id_pairs
            if 0 <= (day - fetch_date).days < 14
        }
        expected.append(
            (
                day,
                len(window_ids),
                len({key for fetch_date, key in date_id_pairs if fetch_date <= day}),
            )
        )
    assert_rows_equal(queries.approx_rolling_ids(spark, data_dir), expected)


def test_large_counts_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    raw_df = spark.range(200_000).selectExpr(
        "string(id) AS id",
        "timestamp_seconds(if(id < 150000, 0, 20 * 86400)) AS fetched_at",
    )
    daily_estimates = to_sorted_rows(
        sketches.estimate_rolling_distinct_ids(sketches.daily_id_sketches(raw_df))
    )
    shuffled_df = raw_df.union(raw_df).repartition(3)
    assert daily_estimates == to_sorted_rows(
        sketches.estimate_rolling_distinct_ids(sketches.daily_id_sketches(shuffled_df))
    )

    _, rolling_counts, cumulative_counts = zip(*sorted(daily_estimates), strict=True)
    assert rolling_counts == pytest.approx(
        [150_000] * 14 + [0] * 6 + [50_000], rel=0.03
    )
    assert cumulative_counts == pytest.approx([150_000] * 20 + [200_000], rel=0.03)


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies_by_status = defaultdict(dict)
    for row in read_rows(data_dir, "request_log"):
        if row["elapsed_ms"] is not None:
            latencies_by_status[row["status"]][row["request_id"]] = row["elapsed_ms"]

    rows = to_sorted_rows(queries.approx_latency_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        status: len(latencies) for status, latencies in latencies_by_status.items()
    }
    for status, count, *estimates in rows:
        ranked = list(enumerate(sorted(latencies_by_status[status].values()), 1))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            rank_error = min(
                abs(rank - quantile * count)
                for rank, value in ranked
                if value == estimate
            )
            assert rank_error <= 0.002 * count + 1


def test_finds_all_frequent_values(spark, data_dir):
    records = read_trimmed_records(data_dir)
    exact_counts = Counter(
        (f, r[f]) for r in records for f in sketches.HEAVY_HITTER_FIELDS if r[f]
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_rows(queries.approx_frequent_values(spark, data_dir))
    }

    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(records)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.0025 * len(records)
            >= abs(estimate - exact_counts[key])
        )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    phone_expr = "CASE WHEN id % 200 = 0 THEN 'stuck' WHEN id % 401 = 1 THEN 'rare' ELSE string(id) END"
    raw_df = spark.range(400_000).selectExpr(f"{phone_expr} AS phone")
    frequent_df = sketches.find_frequent_values(raw_df, ["phone"])
    assert to_sorted_rows(frequent_df) == [
        ("phone", "stuck", pytest.approx(2000, abs=200))
    ]

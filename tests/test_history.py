"""Tests for listing version history: the shuffle plan, and identical results under key skew."""

import pytest

from tapledger.analytics.history import versions
from tapledger.operators.skew import GROUP_ROWS_SETTING
from tapledger.session import session_conf
from tests.comparison import assert_rows_equal
from tests.tables import at, make_df, make_raw_record


def test_unskewed_ids_are_shuffled_and_sorted_once(spark, capsys):
    records = [make_raw_record(n, f"id{n % 3}", fetched=n) for n in range(9)]
    versions(make_df(spark, "raw_listings", records)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "group_rows", [100_000, 1_000, 5], ids=["ordinary", "busy", "sliced"]
)
def test_versions_are_independent_of_hot_key_partitioning(spark, group_rows):
    hot_key_records = [
        make_raw_record(
            100 + n,
            " " * (n % 2) + "hot",
            n // 2,
            name="ABA"[n // 10] if n % 2 else "lost",
        )
        for n in range(30)
    ]
    edge_case_records = [
        make_raw_record(1, None, name="nobody"),
        make_raw_record(2, " "),
        make_raw_record(3, "", fetched=1),
        *[make_raw_record(4, "a", name="Mill ", latitude="NaN", longitude="n/a")] * 2,
        make_raw_record(5, " a", fetched=1, name="Mill", latitude="NaN"),
        make_raw_record(6, "a", fetched=2, name="lost"),
        make_raw_record(7, "a", fetched=2),
        make_raw_record(8, "a", fetched=3, name=""),
    ]
    with session_conf(spark, {GROUP_ROWS_SETTING: str(group_rows)}):
        versions_df = versions(
            make_df(spark, "raw_listings", hot_key_records + edge_case_records)
        )
    assert_rows_equal(
        versions_df.select("id", "version", "valid_from", "valid_to", "name"),
        [
            ("", 1, at(0), None, None),
            ("a", 1, at(0), at(2), "Mill"),
            ("a", 2, at(2), at(3), None),
            ("a", 3, at(3), None, ""),
            ("hot", 1, at(0), at(5), "A"),
            ("hot", 2, at(5), at(10), "B"),
            ("hot", 3, at(10), None, "A"),
        ],
    )


def test_empty_input_produces_no_versions(spark):
    assert_rows_equal(versions(make_df(spark, "raw_listings", [])), [])

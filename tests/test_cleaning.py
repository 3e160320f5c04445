"""Tests for trimming, casting, deduplication and counting."""

import math

from hypothesis import given
from hypothesis import strategies as st

from tapledger.operators.cleaning import clean_records, try_cast_columns, trim_strings
from tapledger.operators.ranking import latest_per_key
from tapledger.operators.reports import explode_by_report, count_by
from tapledger.plans.silver import get_latest_listings
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.tables import make_df_from_columns, make_df, make_raw_record

_TEXT = st.none() | st.text(" \t\u00a0aA1.e-", max_size=4)
_RECORDS = st.lists(
    st.fixed_dictionaries(
        dict.fromkeys(["id", "brewery_type", "country", "latitude"], _TEXT)
    ),
    min_size=30,
)


def test_trim_removes_only_leading_and_trailing_spaces(spark):
    texts = [" a  b ", "\ta\n", "\u00a0a", "   ", None]
    df = make_df_from_columns(spark, **{"odd.`name": texts, "number": range(5)})
    assert_rows_equal(
        trim_strings(df),
        [("a  b", 0), ("\ta\n", 1), ("\u00a0a", 2), ("", 3), (None, 4)],
    )


def test_try_cast_nulls_invalid_values_without_dropping_rows(spark):
    cases = {
        "invalid": None,
        "": None,
        "1,5": None,
        "1_000": None,
        None: None,
        " 1.5 ": 1.5,
        "\t2\n": 2.0,
        "1e3": 1000.0,
        "+.5": 0.5,
        "nAn": math.nan,
        "inf": math.inf,
        "-Infinity": -math.inf,
    }
    df = make_df_from_columns(spark, text=cases, number=cases)
    assert_rows_equal(try_cast_columns(df, ["number"]), cases.items())


def test_records_are_cleaned_and_deduplicated_by_trimmed_id(spark):
    first = {"name": " Copper Kettle ", "longitude": "10.123", "latitude": "20.456"}
    second = {"name": "Mill Tap", "longitude": "invalid", "latitude": "30.789"}
    records = [
        make_raw_record(1, "1", **first),
        make_raw_record(2, "2", **second),
        make_raw_record(3, " 1", **first),
    ]
    listings_df = get_latest_listings(make_df(spark, "raw_listings", records))
    assert_rows_equal(
        listings_df.select("id", "name", "longitude", "latitude"),
        [("1", "Copper Kettle", 10.123, 20.456), ("2", "Mill Tap", None, 30.789)],
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df_from_columns(
        spark,
        key=["a", "a", None, None],
        time=[1, 2, 2, 1],
        value=["x", None, "y", "z"],
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["time"]), [("a", 2, None), (None, 2, "y")]
    )


def test_deduplication_without_ordering_is_independent_of_partitioning(spark):
    df = spark.range(100).selectExpr("id div 10 AS key", "hash(id) AS value")
    assert to_sorted_rows(latest_per_key(df, ["key"])) == to_sorted_rows(
        latest_per_key(df.repartition(7), ["key"])
    )


@given(_RECORDS)
def test_cleaning_is_idempotent_and_report_totals_match_distinct_ids(spark, records):
    raw_df = make_df(
        spark,
        "raw_listings",
        [make_raw_record(n, None) | r for n, r in enumerate(records)],
    )
    cleaned_df = clean_records(raw_df)
    assert to_sorted_rows(clean_records(cleaned_df)) == to_sorted_rows(cleaned_df)

    ids = {record["id"] and record["id"].strip(" ") for record in records}
    listings_df = get_latest_listings(raw_df)
    assert_rows_equal(listings_df.select("id"), [(listing_id,) for listing_id in ids])
    totals_df = count_by(explode_by_report(listings_df), "report")
    assert_rows_equal(totals_df, [("per_type", len(ids)), ("per_country", len(ids))])

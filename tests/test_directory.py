"""Tests for address standardization and stratified sampling. All addresses are synthetic."""

from collections import Counter

import pytest

from tapledger.analytics.directory import sample_per_country, standardize_addresses
from tapledger.analytics.typed_addresses import (
    build_address_candidates,
    standardize_entered_addresses,
)
from tapledger.queries.directory import (
    address_standardization,
    review_sample,
    typed_address_candidates,
    typed_address_parts,
)
from tapledger.sources.datasets import load
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.tables import make_df, read_rows

_ADDRESS_CASES = {
    ("12 Mill Rd", None): ("12", "MILL ROAD", None),
    (" 12\u00a0 MILL\tROAD ", "Ste. 4b"): ("12", "MILL ROAD", "SUITE 4B"),
    ("7 Bråe Qy", "Arch 59"): ("7", "BRAE QUAY", "ARCH 59"),
    ("7 Bra\u030ae Quay", "Old Yard"): ("7", "BRAE QUAY", None),
    ("3-5 St. Johns St., Apt #2", None): ("3-5", "ST JOHNS STREET", "APARTMENT 2"),
    ("Unit C, 221b N Main St SW", None): (
        "221B",
        "NORTH MAIN STREET SOUTHWEST",
        "UNIT C",
    ),
    ("10 1/2 E St #3", None): ("10 1/2", "E STREET", "UNIT 3"),
    ("Mühlenweg 14a", None): ("14A", "MUHLENWEG", None),
    ("5th Ave", None): (None, "5TH AVENUE", None),
    ("Highway 61", None): (None, "HIGHWAY 61", None),
    ("9 Arch Lane", None): ("9", "ARCH LANE", None),
    ("", "Unit 1"): (None, None, "UNIT 1"),
    (None, None): (None, None, None),
}


def test_addresses_are_parsed_and_standardized(spark):
    listings = [
        {"id": str(n), "address_1": line_1, "address_2": line_2}
        for n, (line_1, line_2) in enumerate(_ADDRESS_CASES)
    ]
    listings.append({"id": "fallback", "address_1": " ", "street": "1 Dock Ln"})
    expected = [(str(n), *parts) for n, parts in enumerate(_ADDRESS_CASES.values())]
    assert_rows_equal(
        standardize_addresses(make_df(spark, "listings", listings)).drop(
            "standard_address"
        ),
        [*expected, ("fallback", "1", "DOCK LANE", None)],
    )


def test_address_standardization_is_idempotent(spark, sample_dir):
    rows = address_standardization(spark, sample_dir).collect()
    standardized_df = make_df(
        spark, "listings", [{"id": r.id, "address_1": r.standard_address} for r in rows]
    )
    assert_rows_equal(standardize_addresses(standardized_df), rows)
    assert sum(bool(row.house_number and row.street) for row in rows) > 0.9 * len(rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_stratified_sample_has_exact_sizes_and_weights(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    listings = read_rows(data_dir, "listings")
    country_by_id = {
        row["id"]: row["country"] for row in listings if row["id"] is not None
    }
    country_sizes = Counter(country_by_id.values())

    sample = review_sample(spark, data_dir).collect()

    assert len({row.id for row in sample}) == len(sample)
    assert Counter(row.country for row in sample) == {
        c: min(n, 20) for c, n in country_sizes.items()
    }
    for row in sample:
        size = country_sizes[country_by_id[row.id]]
        assert row[1:] == (country_by_id[row.id], size, size / min(size, 20))


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    listings_df = load(spark, sample_dir, "listings")
    sample = to_sorted_rows(sample_per_country(listings_df, seed=1))
    assert sample == to_sorted_rows(
        sample_per_country(listings_df.orderBy("name").repartition(5), seed=1)
    )
    assert sample != to_sorted_rows(sample_per_country(listings_df, seed=2))


def test_entered_addresses_are_standardized_using_word_lookup(spark, sample_dir):
    quay_parts = ("1086", "2ND QY", "BLDG 3 FL A-229")
    cases = {
        ("Fl\u00a0A-229, 1086 2nd Quay", "Building 3"): quay_parts,
        ("Second Qy., 1086", "Bldg #3,Floor A-229"): quay_parts,
        ("12/3 South-East Saint Årne Str. #4", None): (
            "12/3",
            "SE ST ARNE ST",
            "UNIT 4",
        ),
        ("9b Arch Highway 44", "n/a"): ("9B", "ARCH HWY 44", None),
        ("N/A", None): (None, None, None),
        (None, "Suite C"): (None, None, "STE C"),
    }
    rows = [
        {"id": "a", "address_1": line_1, "address_2": line_2}
        for line_1, line_2 in cases
    ]
    lines_df = make_df(spark, "address_lines", rows)
    words_df = load(spark, sample_dir, "address_words")
    parts_df = standardize_entered_addresses(lines_df, words_df).drop(
        "address_id", "id", "standard_address"
    )
    assert_rows_equal(
        parts_df, [(*entered, *expected) for entered, expected in cases.items()]
    )

    candidates_df = build_address_candidates(
        lines_df.union(lines_df), words_df, make_df(spark, "listings", rows[:1])
    )
    assert candidates_df.count() == 4
    assert_rows_equal(
        candidates_df.filter("is_published"), [("a", " ".join(quay_parts), 4, 2, True)]
    )


def test_entered_address_queries_on_sample_and_empty_tables(
    spark, sample_dir, empty_dir
):
    parts = typed_address_parts(spark, sample_dir).collect()
    assert len(parts) == len(read_rows(sample_dir, "address_lines"))
    assert sum(bool(row.house_number and row.street) for row in parts) > 0.8 * len(
        parts
    )
    assert typed_address_candidates(spark, empty_dir).isEmpty()

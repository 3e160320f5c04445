"""Query tests on small inputs with ties, nulls and boundary values, against hand-computed results.

All rows, including the malformed lines, are synthetic.
"""

import math
from datetime import date

import pytest

from tapledger.analytics.history import daily_counts, versions
from tapledger.queries import (
    directory,
    duplicates,
    fetching,
    history,
    landed_files,
    places,
    quality,
)
from tapledger.queries.sandbox import published
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.tables import at, make_df, landed_lines, make_raw_record, write_tables

# Offsets in seconds from the test tables' base timestamp to the next two UTC midnights.
FEB_16, FEB_17 = 120, 120 + 86_400
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving all other tables empty."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_rows_with_ids(columns: str, *rows: tuple) -> list[dict]:
    return [{"id": str(n), **row} for n, row in enumerate(table(columns, *rows))]


def requests(columns: str, *rows: tuple) -> list[dict]:
    """Build a request log that includes a duplicate of its first row."""
    defaults = {"run_id": 1, "worker": 0, "page": 1, "requested_at": at(0)}
    log = [
        {"request_id": n, **defaults, **row}
        for n, row in enumerate(table(columns, *rows))
    ]
    return [*log, log[0]]


CHANGING_RECORDS = [
    make_raw_record(1, "a", 0, brewery_type="micro", latitude="NaN"),
    make_raw_record(2, " a", 1, brewery_type="micro ", latitude="NaN"),
    make_raw_record(3, "a", 2, brewery_type="loses the tie"),
    make_raw_record(4, "a", 2, brewery_type="nano"),
    make_raw_record(5, "a", 3, brewery_type="micro", latitude="NaN"),
    make_raw_record(6, "a", 4, brewery_type=""),
    make_raw_record(7, "a", 5, brewery_type="nano"),
    make_raw_record(8, None, 0, brewery_type="micro"),
]


def test_silver_history(run):
    result_df = run(history.silver_history, raw_listings=CHANGING_RECORDS * 2)
    assert_rows_equal(
        result_df.select("id", "version", "valid_from", "valid_to", "brewery_type"),
        [
            ("a", 1, at(0), at(2), "micro"),
            ("a", 2, at(2), at(3), "nano"),
            ("a", 3, at(3), at(4), "micro"),
            ("a", 4, at(4), at(5), ""),
            ("a", 5, at(5), None, "nano"),
        ],
    )


def test_type_transitions(run):
    result_df = run(history.type_transitions, raw_listings=CHANGING_RECORDS * 2)
    assert_rows_equal(result_df, [("micro", "nano", 2, 1), ("nano", "micro", 1, 1)])


@pytest.mark.parametrize("report", [versions, daily_counts])
def test_publishing_history_reports_is_idempotent(spark, settings, report):
    raw_df = make_df(spark, "raw_listings", CHANGING_RECORDS)
    target = settings.gold("report")
    first_run_rows = to_sorted_rows(published(report(raw_df), target))
    assert (
        first_run_rows
        and to_sorted_rows(published(report(raw_df), target)) == first_run_rows
    )


def test_silver_as_of(run):
    raw = [
        make_raw_record(1, "late", 0),
        make_raw_record(2, "late", 1, landed_at=at(FEB_17)),
        make_raw_record(3, None, FEB_17 - 1),
        make_raw_record(4, None, FEB_17 - 1),
        make_raw_record(5, None, FEB_17),
        make_raw_record(6, "never known", 0, landed_at=at(FEB_17)),
    ]
    result_df = run(history.silver_as_of, raw_listings=raw).select(
        "record_no", "id", "revised"
    )
    assert_rows_equal(result_df, [(1, "late", True), (4, None, False)])


def test_snapshot_diff(run):
    old_snapshot = [
        {"id": "same", "latitude": math.nan},
        {"id": "new text"},
        {"id": "gone"},
        {"id": None},
    ]
    raw = [
        make_raw_record(1, "same ", latitude="NaN"),
        make_raw_record(2, "new text", name=" ", city="Ash"),
        make_raw_record(3, "gone", batch_no=0),
        make_raw_record(4, "Same"),
    ]
    assert_rows_equal(
        run(history.snapshot_diff, listings=old_snapshot, raw_listings=raw),
        [
            ("new text", "changed", ["name", "city"]),
            ("gone", "removed", []),
            ("Same", "added", []),
        ],
    )


def test_listing_presence(run):
    id_batch_pairs = [
        ("a", 1),
        (" a", 9),
        ("b", 1),
        ("b", 7),
        ("b", 7),
        ("c", 1),
        ("", 4),
    ]
    raw = [
        make_raw_record(n, key, batch_no=batch)
        for n, (key, batch) in enumerate(id_batch_pairs)
    ]
    assert_rows_equal(
        run(history.listing_presence, raw_listings=raw),
        [
            ("a", 1, 9, 2, 2, "listed"),
            ("b", 1, 7, 2, 1, "missed"),
            ("c", 1, 1, 1, 0, "delisted"),
        ],
    )


def test_golden_record(run):
    raw = [
        make_raw_record(
            1, "a", name="old", city="Ash", longitude="180", latitude="-90"
        ),
        make_raw_record(
            2, "a", name="new", city=" ", phone="", longitude="1", latitude="90.1"
        ),
        make_raw_record(3, " ", name="nameless"),
    ]
    result_df = run(history.golden_record, raw_listings=raw)
    result_df = result_df.select("id", "name", "city", "phone", "longitude", "latitude")
    assert_rows_equal(result_df, [("a", "new", "Ash", None, 180.0, -90.0)])


def test_gold_backfill_daily(run):
    raw = [
        make_raw_record(1, "a", FEB_16 - 1, country="X"),
        make_raw_record(2, "a", FEB_17),
        make_raw_record(3, None, FEB_17),
    ]
    result_df = run(history.gold_backfill_daily, raw_listings=raw).filter(
        "report = 'per_country'"
    )
    days = [date(2025, 2, day) for day in (15, 16, 17)]
    assert_rows_equal(
        result_df.drop("report"),
        [(days[0], "X", 1), (days[1], "X", 1), (days[2], None, 2)],
    )


def test_column_profile(run):
    names = [None, "  ", "b", " b", "B", "B", "\U0001f37a" * 3]
    raw = [make_raw_record(n, None, name=name) for n, name in enumerate(names)]
    assert_rows_equal(
        run(quality.column_profile, raw_listings=raw).filter("field IN ('id', 'name')"),
        [("name", 7, 1, 1, 2, 3, 3, "B", 2), ("id", 7, 7, 0, 0, 0, None, None, 0)],
    )


def test_coordinate_cast_audit(run):
    latitudes = [None, " ", "nan", "-INF", "\t9e1\n", "-90", "90.01", "12,5"]
    raw = [
        make_raw_record(n, None, latitude=latitude)
        for n, latitude in enumerate(latitudes)
    ]
    result_df = run(quality.coordinate_cast_audit, raw_listings=raw * 2).filter(
        "field = 'latitude'"
    )
    single_counts = dict.fromkeys(["missing", "empty", "out_of_range", "unparsable"], 1)
    assert_rows_equal(
        result_df.select("outcome", "records"),
        (single_counts | {"not_finite": 2, "ok": 2}).items(),
    )


def test_key_conflicts(run):
    raw = [
        make_raw_record(1, "padded", name="x", latitude="1.0"),
        make_raw_record(2, "padded", name=" x", latitude="1"),
        make_raw_record(3, "", name="x"),
        make_raw_record(4, " ", name="X", city=""),
        make_raw_record(5, "", name="x"),
        make_raw_record(6, "", name="other batch", batch_no=2),
    ]
    result_df = run(quality.key_conflicts, raw_listings=raw * 2)
    assert_rows_equal(result_df, [(1, "", 3, 2, ["name", "city"])])


def test_late_arrival_report(run):
    raw = [
        make_raw_record(1, "a", 0, landed_at=at(86_400.5)),
        make_raw_record(2, " a", 1),
        make_raw_record(3, None, 0, landed_at=at(86_400)),
        make_raw_record(4, None, 1),
        make_raw_record(5, "together", 0, landed_at=at(1)),
        make_raw_record(6, "together", 1),
    ]
    assert_rows_equal(
        run(quality.late_arrival_report, raw_listings=raw * 2), [(1, 6, 1, 1, 86_400)]
    )


def test_country_volume_anomalies(run):
    batch_id_pairs = [
        (batch, n) for batch, size in [(1, 30), (2, 15)] for n in range(size)
    ]
    raw = [
        make_raw_record(100 * b + n, str(n), batch_no=b, country="X")
        for b, n in batch_id_pairs
    ]
    raw.append(make_raw_record(999, None, batch_no=3, country="X"))
    assert_rows_equal(
        run(quality.country_volume_anomalies, raw_listings=raw),
        [(1, "X", 30, None, False), (2, "X", 15, 30.0, False), (3, "X", 0, 22.5, True)],
    )


def test_grid_density(run):
    points = [
        (-0.5, 180.0, "b"),
        (-1.0, 180.0, "B"),
        (-0.5, -180.0, None),
        (0.0, 0.0, "b"),
    ]
    result_df = run(
        places.grid_density,
        listings=make_rows_with_ids("latitude longitude brewery_type", *points),
    )
    assert_rows_equal(
        result_df.filter("cells_per_degree = 1"),
        [(1, -1, 180, 2, "B"), (1, -1, -180, 1, None)],
    )


SCATTERED_LISTINGS = make_rows_with_ids(
    "city latitude longitude",
    *(("Ash", latitude, 20.0) for latitude in (-10.0, 9.5, 10.0, 10.5, 10.8, 11.0)),
    *(("Small", latitude, 20.0) for latitude in (1.0, 1.0, 1.0, 50.0)),
)


def test_coordinate_outliers(run):
    assert_rows_equal(
        run(places.coordinate_outliers, listings=SCATTERED_LISTINGS),
        [("0", 10.0, 20.0, 20 * KM_PER_DEGREE), ("5", 10.0, 20.0, KM_PER_DEGREE)],
    )


def test_coordinate_repair(run):
    result_df = run(places.coordinate_repair, listings=SCATTERED_LISTINGS)
    assert_rows_equal(result_df.drop("mix_up"), [("0", 10.0, 20.0, 0.0)])


def test_coordinate_backfill(run):
    listings = make_rows_with_ids(
        "state_province postal_code latitude longitude",
        *[("N", "1", 4.0, 5.0), ("N", "1", 3.0, 6.0), ("N", "", 9.0, 9.0)],
        *[("N", "1", 0.0, 0.0), ("N", "", None, 1.0), (None, "2", 91.0, 1.0)],
    )
    listings = [{"country": "X", "city": "Ash", **listing} for listing in listings]
    assert_rows_equal(
        run(places.coordinate_backfill, listings=listings).filter("source != 'own'"),
        [
            ("3", 3.0, 5.0, "postal_code"),
            ("4", 4.0, 6.0, "city"),
            ("5", None, None, "none"),
        ],
    )


def test_entity_clusters(run):
    listings = make_rows_with_ids(
        "phone address_1",
        *[("123-4567", ""), ("(123) 4567", "1 Mill"), (None, "1 MILL")],
        *[("1111111", ""), ("1111111", None), ("123456", None), ("123456", None)],
    )
    listings = [{"country": "X", "city": "Ash", **listing} for listing in listings]
    expected = [*((key, "0", 3) for key in "012"), *((key, key, 1) for key in "3456")]
    assert_rows_equal(run(duplicates.entity_clusters, listings=listings), expected)


def test_location_type_rollup(run):
    result_df = run(
        directory.location_type_rollup,
        listings=make_rows_with_ids("country", (None,), ("",)),
    )
    groups = [
        (level, name, 1)
        for level in ("country", "state", "city")
        for name in (None, "")
    ]
    assert_rows_equal(
        result_df,
        [
            (level, country, None, None, all_types, None, count)
            for level, country, count in [("world", None, 2), *groups]
            for all_types in (True, False)
        ],
    )


def test_type_mix_by_country(run):
    listings = make_rows_with_ids(
        "country brewery_type", ("X", "a"), ("X", None), (None, "a"), (None, "a")
    )
    assert_rows_equal(
        run(directory.type_mix_by_country, listings=listings),
        [
            ("X", "a", 1, 0.5, 2 / 3),
            ("X", None, 1, 0.5, 2.0),
            (None, "a", 2, 1.0, 4 / 3),
        ],
    )


def test_top_cities(run):
    cities = [
        ("N", "z"),
        (None, "A"),
        ("N", "A"),
        *((None, name) for name in "abcdefgh"),
    ]
    rows = [("X", *city) for city in [*cities, cities[0], ("N", "")]]
    ranked = enumerate(zip(cities[:10], [2] + [1] * 9, strict=True), 1)
    assert_rows_equal(
        run(
            directory.top_cities,
            listings=make_rows_with_ids("country state_province city", *rows),
        ),
        [("X", rank, *city, count, count / 12) for rank, (city, count) in ranked],
    )


def test_standard_country_counts(run):
    listings = make_rows_with_ids(
        "country", ("ÖST ",), ("\töst",), ("Ost",), (" ",), (None,)
    )
    country_names = table("spelling country", ("öst", "Östland"))
    assert_rows_equal(
        run(
            directory.standard_country_counts,
            listings=listings,
            country_names=country_names,
        ),
        [(True, "Östland", 2, 2), (False, "ost", 1, 1), (False, None, 2, 1)],
    )


def test_country_spelling_suggestions(run):
    locations = [
        ("b", "Ash"),
        ("a", "Ash"),
        ("XX", "Ash"),
        ("xx", "Elm"),
        ("yy", "Elm"),
    ]
    listings = [
        {"state_province": "N", **row}
        for row in make_rows_with_ids("country city", *locations)
    ]
    country_names = table("spelling country", ("a", "A"), ("b", "B"))
    assert_rows_equal(
        run(
            directory.country_spelling_suggestions,
            listings=listings,
            country_names=country_names,
        ),
        [("xx", "A", 2, 1), ("yy", None, 1, 0)],
    )


def test_contact_normalization(run):
    listings = make_rows_with_ids(
        "phone website_url postal_code",
        ("+0 (12) 34-56", " HTTPS://WWW.www.A.example:8/x", "0ab é-1"),
        ("1234567890123456", "http://www.example", "é"),
    )
    assert_rows_equal(
        run(directory.contact_normalization, listings=listings),
        [("0", "0123456", "www.a.example", "0AB1"), ("1", None, None, None)],
    )


def test_website_chains(run):
    listings = make_rows_with_ids(
        "website_url country city",
        *[("a.example", None, "Ash"), ("http://www.A.example/", "X", "Ash")],
        *[("a.example?q", "X", None), ("alone.example", "X", "Ash")],
    )
    assert_rows_equal(
        run(directory.website_chains, listings=listings), [("a.example", 3, 1, 2)]
    )


def test_completeness_by_country(run):
    rows = [("\t", "1", "w", 0.0, 180.0), (" ", "1", None, 0.0, 0.0)]
    listings = make_rows_with_ids(
        "address_1 phone website_url latitude longitude", *rows
    )
    result_df = run(directory.completeness_by_country, listings=listings)
    assert_rows_equal(result_df, [(None, 2, 0.5, 1.0, 0.5, 0.5, 0.5)])


def test_source_total_check(run):
    bodies = ['{"total":"3"}', '{"total":201}', '{"total":0}', '{"total":-1}']
    feeds = [
        {"feed_id": n, "status": 200, "body": body} for n, body in enumerate(bodies)
    ]
    pages = table(
        "feed_id page attempt status body",
        (0, 1, 1, 200, '[{"id":"a"},{"id":" a"},{}]'),
        (0, 2, 1, 200, '[{"id":"past the total"}]'),
        (1, 1, 1, 200, "[{},7]"),
        (1, 2, 2, 200, "[{}]"),
    )
    assert_rows_equal(
        run(fetching.source_total_check, api_feeds=feeds, api_pages=pages),
        [
            (0, 3, 1, 1, 3, 1, True),
            (1, 201, 2, 1, 0, 0, False),
            (2, 0, 0, 0, 0, 0, True),
            (3, None, 0, 0, 0, 0, False),
        ],
    )


def test_retry_yield(run):
    statuses_by_page = [[429, 200], [429, 500, 200], [429], [None, 500], [200, 500]]
    pages = [
        {"feed_id": 1, "page": page, "attempt": attempt, "status": status, "body": "[]"}
        for page, statuses in enumerate(statuses_by_page)
        for attempt, status in enumerate(statuses, 1)
    ]
    assert_rows_equal(
        run(fetching.retry_yield, api_pages=pages),
        [(429, 3, 2, 1, 1), (None, 1, 1, 0, 0)],
    )


def test_run_outcomes(run):
    totals = enumerate([0, 200, 201, None])
    runs = [{"run_id": n, "started_at": at(0), "total": total} for n, total in totals]
    log = requests(
        "run_id page status", (1, 1, 200), (1, 9, None), (2, 2, 200), (2, 3, 200)
    )
    assert_rows_equal(
        run(fetching.run_outcomes, fetch_runs=runs, request_log=log),
        [
            (0, 0, 0, 0, "complete"),
            (1, 1, 1, 0, "discarded"),
            (2, 2, 1, 1, "incomplete"),
            (3, 0, 0, 0, "aborted"),
        ],
    )


def test_source_health_daily(run):
    log = requests(
        "requested_at status elapsed_ms",
        *[(at(0), 200, 30), (at(0), 429, 10), (at(FEB_16 - 1), None, None)],
        (at(FEB_16), 200, None),
    )
    assert_rows_equal(
        run(fetching.source_health_daily, request_log=log),
        [
            (date(2025, 2, 15), 3, 2, 1, 1, 10, 30),
            (date(2025, 2, 16), 1, 0, 0, 0, None, None),
        ],
    )


def test_peak_requests_in_flight(run):
    spanning_midnight = [(at(FEB_16 - 1), 9000)] * 10
    next_day = [(at(FEB_16), 0), (at(FEB_16 + 1), 1000), (at(FEB_16 + 2), 1000)]
    log = requests("requested_at elapsed_ms", *spanning_midnight, *next_day)
    assert_rows_equal(
        run(fetching.peak_requests_in_flight, request_log=log),
        [
            (date(2025, 2, 15), 10, at(FEB_16 - 1), False),
            (date(2025, 2, 16), 11, at(FEB_16 + 1), True),
        ],
    )


DUPLICATE_ID_PAGE = '[{"id":"é"},{"id":"é "}]'
LANDED_FILE_LINES = [
    *landed_lines(DUPLICATE_ID_PAGE, " [] ", file_name="B.txt"),
    *landed_lines("\t", DUPLICATE_ID_PAGE, "<html>", file_name="a.txt"),
    *landed_lines("", file_name="c.txt"),
]


def test_landing_manifest(run):
    assert_rows_equal(
        run(landed_files.landing_manifest, landed_lines=LANDED_FILE_LINES).drop(
            "landed_at"
        ),
        [
            ("B.txt", 2, 32, 0, 0, 2, 1),
            ("a.txt", 3, 36, 1, 1, 2, 1),
            ("c.txt", 1, 1, 1, 0, 0, 0),
        ],
    )


def test_landing_compaction(run):
    assert_rows_equal(
        run(landed_files.landing_compaction, landed_lines=LANDED_FILE_LINES).drop(
            "landed_at"
        ),
        [
            ("a.txt", 1, "\t", 1),
            ("a.txt", 2, DUPLICATE_ID_PAGE, 2),
            ("a.txt", 3, "<html>", 1),
        ],
    )


def test_landing_retention(run):
    assert_rows_equal(
        run(landed_files.landing_retention, landed_lines=LANDED_FILE_LINES),
        [("B.txt", 2, 0, True), ("a.txt", 3, 2, False), ("c.txt", 0, 0, True)],
    )


def test_silver_provenance(run):
    assert_rows_equal(
        run(landed_files.silver_provenance, landed_lines=LANDED_FILE_LINES),
        [("é", "a.txt", 2, 2, at(0), 4, 2), (None, "a.txt", 3, 1, at(0), 1, 1)],
    )

"""Tests for listing purges and silver schema evolution. The malformed lines are synthetic."""

import json
from dataclasses import replace

import pytest
from tapledger.plans.gold import read_reports, run_gold
from tapledger.plans.purge import purge_listings
from tapledger.plans.silver import publish_silver
from tapledger.plans.upsert import SilverUpsertTable
from tapledger.queries import upkeep
from tapledger.schema import FIELDS
from tapledger.session import checkpoint, session_conf
from tapledger.sources import landing
from tests.comparison import assert_rows_equal
from tests.conftest import SMALL_TASK_CONF
from tests.plain_python import parse_json_objects
from tests.tables import (
    make_df_from_columns,
    make_df,
    landed_lines,
    make_raw_record,
    read_rows,
    write_tables,
)


def test_purge_handles_valid_and_malformed_lines(spark, tmp_path):
    retained_json = '{"id":"X","n":1.10,"o":{"id":"x"}}'
    cases = [
        (f'[{{"id":" x "}}, {retained_json}]', f"[{retained_json}]", 1, 1),
        ('{"id":"x"}', "[]", 0, 1),
        (
            '[{"id":7},{"ID":"x"},{"id":""},{"id":null}]',
            '[{"ID":"x"},{"id":""},{"id":null}]',
            3,
            1,
        ),
        ('[ {"id": "open", "name": "x"} ]', None, 1, 0),
        ('[{"id":"open"},{"id":" x"', "", 0, 0),
        ('[{"id":"x"}] trailing', "", 0, 0),
        ('[{"id":"xx"', None, 0, 0),
        ("", None, 0, 0),
    ]
    lines = landed_lines(*(case[0] for case in cases), file_name="odd name/%.txt")
    lines = [line | {"line_no": 3 * line["line_no"]} for line in lines]
    listings = [{"id": key, "brewery_type": "closed"} for key in ("x", "7", "", None)]
    tables = {"landed_lines": lines, "listings": [*listings, {"id": "open"}]}
    assert_rows_equal(
        upkeep.listing_purge_job(spark, write_tables(tmp_path, tables)),
        [
            (
                "odd name/%.txt",
                3 * case_no,
                old if new is None else new,
                new is not None,
                *counts,
            )
            for case_no, (old, new, *counts) in enumerate(cases, 1)
        ],
    )


def test_purge_removes_only_closed_listings_from_sample(spark, sample_dir):
    listings = read_rows(sample_dir, "listings")
    closed_ids = {
        row["id"] for row in listings if row["brewery_type"] == "closed" and row["id"]
    }
    lines = read_rows(sample_dir, "landed_lines")
    original_lines = {(row["file_name"], row["line_no"]): row["line"] for row in lines}
    result_rows = upkeep.listing_purge_job(spark, sample_dir).collect()
    assert len(result_rows) == len(original_lines) and any(
        row.purged_records for row in result_rows
    )
    for row in result_rows:
        line = original_lines[row.file_name, row.line_no]
        assert row.changed == (row.line != line)
        if (records := parse_json_objects(line)) is not None:
            expected = [
                record
                for record in records
                if str(record.get("id")).strip(" ") not in closed_ids
            ]
            assert parse_json_objects(row.line) == expected


@pytest.mark.parametrize("conf", [{}, SMALL_TASK_CONF], ids=["broadcast", "shuffled"])
def test_purge_handles_null_and_duplicate_ids(spark, settings, conf):
    lines = landed_lines(
        '[{"id":"a"},{"id":null},{"id":"a"}]', '{"id":"b"}', '{"id":"b"}', ""
    )
    landing.replace_lines(make_df(spark, "landed_lines", lines), settings.landing)
    listings = [{"id": key} for key in (*["a"] * 9, "b", "b", None, None, "")]
    publish_silver(make_df(spark, "listings", listings), settings.silver())
    with session_conf(spark, conf):
        result_df = purge_listings(
            spark, settings, make_df_from_columns(spark, id=["a", "a", None])
        )

    assert_rows_equal(
        result_df.drop("file_name"),
        [(1, True, 1, 2), (2, False, 1, 0), (3, False, 1, 0), (4, False, 0, 0)],
    )
    assert_rows_equal(
        landing.read_numbered_lines(spark, settings.landing).select("line_no", "line"),
        [(1, '[{"id":null}]'), (2, '{"id":"b"}'), (3, '{"id":"b"}'), (4, "")],
    )
    silver_df = settings.silver().read(spark)
    assert silver_df.columns == list(FIELDS)
    assert_rows_equal(silver_df.select("id"), [("b",), ("b",), (None,), (None,), ("",)])
    assert_rows_equal(
        read_reports(spark, settings), [("per_type", None, 5), ("per_country", None, 5)]
    )


def test_schema_evolution_sets_mistyped_values_to_null(spark, tmp_path):
    hours = {"open": 9, "name": "5"}
    valid_fields = {
        "opened_year": 1999,
        "verified": True,
        "tags": ["a", ""],
        "hours": hours,
    }
    mistyped_fields = {
        "opened_year": "1999",
        "verified": "true",
        "tags": ["a", 1],
        "hours": {"open": 9.0},
    }
    lines = landed_lines(
        json.dumps(
            [
                {"id": key, **valid_fields}
                for key in (" full ", "superseded", "unlisted", 7)
            ]
        )
        + " x",
        json.dumps([{"id": "wrong", **mistyped_fields}, {"id": "superseded"}]),
        '{"id":"edge","opened_year":2147483648,"verified":0,"tags":[],"hours":"{\\"open\\":1}"}',
        '{"id":"holes","opened_year":1e3,"tags":["a",null],"hours":{"open":-3,"name":4}}',
    )
    ids = ("full", "superseded", "7", "wrong", "edge", "holes", "absent", None)
    tables = {"landed_lines": lines, "listings": [{"id": key} for key in ids]}
    assert_rows_equal(
        upkeep.silver_schema_evolution(spark, write_tables(tmp_path, tables)).drop(
            *FIELDS[1:]
        ),
        [
            ("full", 1999, True, ["a", ""], 9, "5"),
            ("edge", None, None, [], None, None),
            ("holes", None, None, None, -3, None),
            *((key, *[None] * 5) for key in ("superseded", "7", "wrong", "absent")),
        ],
    )


def test_gold_runs_on_upserted_silver_table(spark, settings):
    silver_table = SilverUpsertTable(
        spark, settings.silver("merged").location, table=settings.silver()
    )
    silver_table.start_from(make_df(spark, "listings", [{"id": "a", "country": "X"}]))
    silver_table.upsert(
        make_df(spark, "raw_listings", [make_raw_record(1, "b", country="X")])
    )
    run_gold(spark, settings)
    assert_rows_equal(
        read_reports(spark, settings), [("per_type", None, 2), ("per_country", "X", 2)]
    )


@pytest.mark.parametrize(
    "query", [upkeep.listing_purge_job, upkeep.silver_schema_evolution]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

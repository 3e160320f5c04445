"""Tests for parsing, scanning and salvaging JSON page bodies. The corrupt lines are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapledger.analytics.landed_files import unknown_fields
from tapledger.functions.json_pages import is_json
from tapledger.operators.pages import (
    extract_page_records,
    parse_pages,
    build_string_schema,
)
from tapledger.operators.salvage import salvage_records
from tapledger.queries import bronze, gold, landed_files, silver, streams
from tapledger.queries.landed_files import damaged_page_salvage
from tapledger.session import session_conf
from tapledger.sources import landing
from tapledger.sources.datasets import load
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.plain_python import parse_json_objects, extract_raw_fields
from tests.tables import (
    DUPLICATE_NESTED_KEY_PAGE,
    NUMBER_LITERALS_PAGE,
    TRAILING_TEXT_PAGES,
    make_df_from_columns,
    landed_lines,
    read_rows,
    write_tables,
)

_FRAGMENTS = [*'[]{},: "\\', '"id"', "7", "null", '{"id":"a"}', "[{}]"]


def classify(spark, lines):
    parsed_df = parse_pages(
        make_df_from_columns(spark, line=lines), build_string_schema(["id"])
    )
    return parsed_df.select("line", F.array_size("records"), "blank", "corrupt")


def expected_class(line):
    objects = parse_json_objects(line)
    is_blank = not line.strip(" \t")
    return (
        line,
        None if objects is None else len(objects),
        is_blank,
        objects is None and not is_blank,
    )


def test_strict_parsing_flags_malformed_pages_as_corrupt(spark):
    lines = [
        '[{"id":"a"}] trailing',
        '[{"id":"a"}]]',
        '[{"id":"a"}],[{"id":"b"}]',
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}]}',
        '[{"id":"a"},]',
        "{'id':'a'}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":01.5}',
        '{"id":1.}',
        '{"id":1.2.3}',
        '{"id":0.5,1.5:2}',
        '[{"other":"a\tb"},{"id":"c"}]',
        '[{"other":[1,}]',
        '[{"id":"a"},""]',
        "\u00a0",
    ]
    assert_rows_equal(
        classify(spark, lines), [(line, None, False, True) for line in lines]
    )


@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=7).map("".join), min_size=200
    )
)
def test_classification_matches_reference_parser(spark, lines):
    assert_rows_equal(classify(spark, lines), map(expected_class, lines))


def test_is_json_accepts_any_json_value_type(spark):
    expected = {
        "7": True,
        "null": True,
        '"x"': True,
        "[1,{}]": True,
        "7,8": False,
        "[1": False,
    }
    lines_df = make_df_from_columns(spark, line=expected)
    assert_rows_equal(lines_df.select("line", is_json("line")), expected.items())


def test_scan_preserves_raw_values_and_tolerates_corrupt_lines(spark, tmp_path):
    page = (
        '[{"id":"1","lon":-97.50,"z":1},{"id":2,"lon":{"a": 1}},{"ID":"3","lon":true}]'
    )
    (tmp_path / "000-a.txt").write_text(
        f'{page}\n{{"id":"5"}}\n[]\n\n[{{"id":"6"}},7]\n'
    )
    (tmp_path / "001-empty.txt").write_text("")
    assert_rows_equal(
        landing.scan_records(spark, str(tmp_path), build_string_schema(["id", "lon"])),
        [("1", "-97.50"), ("2", '{"a": 1}'), (None, "true"), ("5", None), (None, None)],
    )


def test_column_parser_and_file_scan_return_same_records(spark, awkward_dir, settings):
    lines_df = load(spark, awkward_dir, "landed_lines").select("line")
    landing.write_delivery(lines_df, settings.landing)
    scanned_df = landing.scan_records(spark, settings.landing)
    assert to_sorted_rows(
        extract_page_records(lines_df).drop("position")
    ) == to_sorted_rows(scanned_df)


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "a.txt": [f"line {n}" if n % 7 else "" for n in range(200)],
        "b.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        numbered_df = landing.read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(
        numbered_df.drop("landed_at"),
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_unknown_fields_preserve_number_literals(spark):
    values = {
        "price": "4.50",
        "precise": "0.12345678901234567890123",
        "nested": '{"z":[1e3,-2E-400,7,"1.50"],"a":true}',
    }
    fields = "".join(f', "{name}": {value}' for name, value in values.items())
    padding = '{"name": "a \\"long\\" page", "phone": 1},' * 5000
    line = f'[{padding}{{"id": " 1.0", "quote": "say \\"1.50\\""{fields}}}]'
    rescued_df = unknown_fields(
        make_df_from_columns(spark, file_name=["a"], line_no=[1], line=[line])
    )
    assert_rows_equal(
        rescued_df.select("id", "field", "field_value"),
        [("1.0", "quote", 'say "1.50"'), *(("1.0", *item) for item in values.items())],
    )


def test_salvage_recovers_complete_records_at_every_truncation_offset(spark):
    elements = [
        '{"id":"a","name":"]},{\\""}',
        "7",
        '{"id":"b","name":{"id":"in"}}',
        '{"id":"c"}',
    ]
    full_page = " [ " + " , ".join(elements) + "]"
    offsets = range(len(full_page) + 1)
    lines_df = make_df_from_columns(
        spark, cut=offsets, line=[full_page[:offset] for offset in offsets]
    )
    assert_rows_equal(
        salvage_records(lines_df).select("cut", "position", "id"),
        [
            (offset, position, json.loads(element)["id"])
            for offset in offsets
            for position, element in enumerate(elements, 1)
            if element != "7" and full_page.index(element) + len(element) <= offset
        ],
    )


def test_salvage_stops_at_syntax_error_and_preserves_number_literals(spark):
    lines = [
        '[{"id":"sound"}]',
        '{"id":"not an array"',
        '[{"id":"a"} {"id":"after a missing comma"}]',
        '[NaN,{"id":"after a bare word"}]',
        '[[{"id":"nested"}],null,{"id":" b ","name":[1.50,"é",null],"city":1e-05}]',
        '[{"id":"half \\ud83c"},',
    ]
    assert_rows_equal(
        salvage_records(make_df_from_columns(spark, line=lines)).select(
            "position", "id", "name", "city"
        ),
        [
            (1, "a", None, None),
            (3, " b ", '[1.50,"é",null]', "1e-05"),
            (1, "half ?", None, None),
        ],
    )


def test_salvage_of_sample_data_matches_longest_valid_prefix(
    spark, sample_dir, empty_dir
):
    def parse_longest_prefix(line):
        for end in range(len(line), 0, -1):
            if line[end - 1] == "}":
                try:
                    return json.loads(line[:end] + "]")
                except ValueError:
                    continue
        return []

    expected = [
        (row["file_name"], row["line_no"], position, *extract_raw_fields(element))
        for row in read_rows(sample_dir, "landed_lines")
        if row["line"].startswith("[") and parse_json_objects(row["line"]) is None
        for position, element in enumerate(parse_longest_prefix(row["line"]), 1)
        if isinstance(element, dict)
    ]
    assert expected
    assert_rows_equal(damaged_page_salvage(spark, sample_dir), expected)
    assert damaged_page_salvage(spark, empty_dir).isEmpty()


def test_trailing_text_marks_line_corrupt_unless_job_is_lenient(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"landed_lines": landed_lines(*TRAILING_TEXT_PAGES)}
    )
    for lenient_job in (bronze.json_page_scan, streams.incremental_refresh_job):
        assert_rows_equal(lenient_job(spark, data_dir).select("id"), [("a",), ("b",)])
    for strict_job in (
        silver.silver_job,
        gold.full_append_job,
        streams.stream_landing_to_silver,
    ):
        assert_rows_equal(strict_job(spark, data_dir).select("id"), [(None,)])
    assert_rows_equal(
        landed_files.layer_reconciliation(spark, data_dir), [(3, 3, 3, 3, 2, 1, 1, 1)]
    )
    assert landed_files.landing_manifest(spark, data_dir).first().corrupt_lines == 3


def test_jobs_preserve_number_literals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"landed_lines": landed_lines(NUMBER_LITERALS_PAGE)}
    )
    expected = [("1.10", None), ("1.1", None), ("-0", "[1E2,0.50]")]
    for job in (silver.silver_job, streams.stream_landing_to_silver):
        assert_rows_equal(job(spark, data_dir).select("id", "name"), expected)
    ids_df = landed_files.silver_provenance(spark, data_dir).select("id")
    assert_rows_equal(ids_df, [listing[:1] for listing in expected])
    assert landed_files.landing_manifest(spark, data_dir).first().distinct_ids == 3


def test_ignore_trailing_still_rejects_other_malformed_pages(spark):
    lines = [
        f'{NUMBER_LITERALS_PAGE} 1.2.3 "',
        ' {"id":"d"}}',
        '[{"id":"e"},7] x',
        "{'id':'f'} x",
        "7 x",
    ]
    records_df = extract_page_records(
        make_df_from_columns(spark, line=lines), ["id"], ignore_trailing=True
    )
    assert_rows_equal(
        records_df.select("id"), [("1.10",), ("1.1",), ("-0",), ("d",), *[(None,)] * 3]
    )


def test_schema_drift_handles_all_json_types_and_duplicate_nested_keys(spark, tmp_path):
    mixed_types_line = '{"id" : "5", "x":5, "y":"true", "z":true, "w":null, "v":["a"], "a\\":b":1e999, "u":""}'
    lines = landed_lines(
        DUPLICATE_NESTED_KEY_PAGE, mixed_types_line, *TRAILING_TEXT_PAGES
    )
    drift_df = landed_files.schema_drift_report(
        spark, write_tables(tmp_path, {"landed_lines": lines})
    )
    fields_seen_once = [
        "x object",
        "x number",
        "y string",
        "z boolean",
        "w null",
        "v array",
        "u string",
    ]
    assert_rows_equal(
        drift_df.select("field", "json_type", "known", "records"),
        [
            ("id", "string", True, 3),
            *((*f.split(), False, 1) for f in (*fields_seen_once, 'a":b number')),
        ],
    )

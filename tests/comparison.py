"""Compare DataFrames with DuckDB query results over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapledger.sources.datasets import SCHEMAS, dataset_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as comparable tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (map(_to_comparable, column.to_pylist()) for column in table.columns)
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so floating-point error cannot reorder rows that differ in them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    _assert_sorted_rows_equal(
        to_sorted_rows(actual),
        sort_rows(tuple(map(_to_comparable, row)) for row in expected),
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    _assert_sorted_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def read_data_files(folder: str | Path) -> dict[Path, bytes]:
    """Return the contents of every data file under ``folder``, keyed by path."""
    files = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {path: path.read_bytes() for path in files}


def _assert_sorted_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_comparable(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted

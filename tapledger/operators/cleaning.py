"""Row-level cleaning transformations. None of them drops rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tapledger.functions.text import quoted
from tapledger.schema import COORDINATES, FIELDS


def trim_strings(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces from ``columns`` (default: all string columns).

    Only U+0020 is removed; tabs, line breaks and no-break spaces are preserved. A value
    containing only spaces becomes an empty string, not null.
    """
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return _transform_columns(
        df,
        string_columns if columns is None else string_columns.intersection(columns),
        "trim({})",
    )


def try_cast_columns(
    df: DataFrame, columns: Collection[str], data_type: str = "double"
) -> DataFrame:
    """Cast ``columns`` to ``data_type``. Invalid values become null, even in ANSI mode."""
    return _transform_columns(df, columns, f"try_cast({{}} AS {data_type})")


def clean_records(records: DataFrame) -> DataFrame:
    """Trim the record fields that are present and cast the coordinates to double."""
    return try_cast_columns(trim_strings(records, FIELDS), COORDINATES)


def _transform_columns(
    df: DataFrame, columns: Collection[str], sql_template: str
) -> DataFrame:
    def projection_sql(name: str) -> str:
        column = quoted(name)
        return (
            f"{sql_template.format(column)} AS {column}" if name in columns else column
        )

    return df.selectExpr(*map(projection_sql, df.columns))

"""Recover intact records from pages that are truncated or contain a non-object element.

Spark's JSON parser rejects such a page entirely, so it is only used to identify the corrupt lines.
Those few lines are then parsed with Python's decoder, which can read one element at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapledger.functions.json_pages import starts_with_bracket
from tapledger.operators.pages import parse_pages, build_string_schema
from tapledger.schema import FIELDS, RAW_SCHEMA

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def salvage_records(lines_df: DataFrame) -> DataFrame:
    """Extract the complete objects from corrupt JSON arrays, up to each line's first syntax error.

    Returns the input columns other than ``line``, ``position`` (1-based, counting non-object
    elements) and the raw record fields. Valid lines produce no rows.
    """
    arrays_df = lines_df.filter(starts_with_bracket("line", "["))
    corrupt_df = (
        parse_pages(arrays_df, build_string_schema(["id"]))
        .filter("corrupt")
        .select(*lines_df.columns)
    )
    lineage_schema = StructType(lines_df.drop("line").schema.fields).add(
        "position", "integer"
    )
    return corrupt_df.mapInArrow(
        _salvage_batches, StructType(lineage_schema.fields + RAW_SCHEMA.fields)
    )


def _salvage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices = []
        positions = []
        field_values = {field: [] for field in FIELDS}
        for row_index, line in enumerate(batch["line"]):
            for position, element in _parse_leading_elements(line.as_py()):
                if isinstance(element, dict):
                    row_indices.append(row_index)
                    positions.append(position)
                    for field, values in field_values.items():
                        values.append(_encode_field(element.get(field)))

        records = batch.drop_columns(["line"]).take(pa.array(row_indices, pa.int32()))
        records = records.append_column("position", pa.array(positions, pa.int32()))
        for field, values in field_values.items():
            records = records.append_column(field, pa.array(values, pa.string()))
        yield records


def _parse_leading_elements(line: str) -> Iterator[tuple[int, object]]:
    decoder = json.JSONDecoder(
        parse_int=_RawJsonNumber,
        parse_float=_RawJsonNumber,
        parse_constant=_reject_json_constant,
    )
    delimiter = _ARRAY_START.match(line)
    for position in count(1):
        if delimiter is None:
            return
        try:
            element, end = decoder.raw_decode(line, delimiter.end())
        except (ValueError, RecursionError):
            return
        yield position, element
        delimiter = _SEPARATOR.match(line, end)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _encode_field(value: object) -> bytes | None:
    """Encode a value to match the landing scan, replacing unpaired surrogates with ``?``."""
    if value is None:
        return None
    return (value if isinstance(value, str) else _to_json(value)).encode(
        errors="replace"
    )


def _to_json(value: object) -> str:
    if isinstance(value, _RawJsonNumber):
        return value
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)

"""Strict JSON parsing of page bodies stored in a string column.

A body is *valid* if it is one JSON object or an array of only objects, *blank* if it contains only
whitespace, and *corrupt* otherwise.

``from_json`` alone cannot distinguish these: it stops after the first value and ignores trailing
content. Each body is therefore parsed inside an envelope whose last field is only reached when the
body is exactly one value. ``from_json`` would also reformat ``1.10`` as ``1.1``, so such numbers
are quoted as sentinel-delimited strings during parsing. Non-string values are returned as compact
JSON, with every number in its original format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import let
from tapledger.functions.text import as_column

# Spark's JSON parser accepts 'single quotes' and bare NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_MARKER_FIELD = "reached the end of the envelope"
_CORRUPT_RECORD_FIELD = "unreadable"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
# Skips punctuation, strings and plain integers to match the next remaining number. Matching stops
# at the first malformed or misplaced number, so an invalid body stays invalid.
_NEXT_FRACTION = rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN}|(?!-0)-?[0-9]++(?![.eE]))*+)({_NUMBER})(?=\s*+[,\]}}])'
_ANY_FRACTION = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
# Matches the next string value, skipping object keys.
_NEXT_STRING_VALUE = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?=\s*+:))*+")({_STRING_TAIL_PATTERN})'
)
# A Unicode noncharacter, reserved for internal uses such as sentinels.
_NUMBER_SENTINEL = "﷐"
_STRING_TAG = "s"
# Maps the first character of a tagged value to its JSON type. Anything else is a number.
_JSON_TYPES = {
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_blank(body: Column | str) -> Column:
    """Return true if the body is empty or contains only whitespace."""
    return _strip_leading_whitespace(body) == ""


def starts_with_bracket(body: Column | str, bracket: str) -> Column:
    """Return true if the first non-whitespace character is ``bracket``."""
    return _strip_leading_whitespace(body).startswith(bracket)


def parse_records(body: Column | str, record_type: DataType) -> Column:
    """Parse a valid body into an array of ``record_type``; return null for any other body.

    ``record_type`` is a struct or map of strings, or a string type to get each record as JSON.
    """

    def parse(text: Column) -> Column:
        def extract_records(envelope: Column) -> Column:
            single = envelope["single"]
            many = envelope["many"]
            page = F.get(many, 0)
            is_object_array = (F.size(many) == 1) & ~F.exists(page, F.isnull)
            records = F.when(F.size(single) == 1, single).when(is_object_array, page)
            return F.when(_is_fully_parsed(envelope), records)

        def restore_numbers(records: Column) -> Column:
            restored = F.transform(
                records, lambda record: _restore_fractional_numbers(record, record_type)
            )
            return F.when(text.contains(_NUMBER_SENTINEL), restored).otherwise(records)

        envelope_field = F.when(starts_with_bracket(text, "{"), "single").otherwise(
            "many"
        )
        return let(
            let(_parse_envelope(text, envelope_field, record_type), extract_records),
            restore_numbers,
        )

    return let(let(as_column(body), _quote_fractional_numbers), parse)


def is_json(body: Column | str) -> Column:
    """Return true if the body is exactly one JSON value of any type."""
    return let(
        _parse_envelope(as_column(body), F.lit("single"), StringType()),
        lambda envelope: _is_fully_parsed(envelope) & (F.size(envelope["single"]) == 1),
    )


def extract_leading_json(body: Column | str) -> Column:
    """Extract the complete leading array or object, dropping trailing content; null if none."""

    def extract_first_value(text: Column) -> Column:
        as_array = F.from_json(text, ArrayType(StringType()), STRICT_JSON)
        as_object = F.from_json(text, MapType(StringType(), StringType()), STRICT_JSON)
        return F.when(
            as_array.isNotNull() | as_object.isNotNull(), F.get_json_object(text, "$")
        )

    return _restore_fractional_numbers(
        let(let(as_column(body), _quote_fractional_numbers), extract_first_value),
        StringType(),
    )


def tag_strings(body: Column | str) -> Column:
    """Prefix each string value with a tag, so that ``"5"`` and ``5`` differ after parsing."""
    return F.regexp_replace(body, _NEXT_STRING_VALUE, f"$1{_STRING_TAG}$2")


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value parsed from the output of :func:`tag_strings`."""
    type_cases = (
        F.when(tagged_value.startswith(prefix), name)
        for prefix, name in _JSON_TYPES.items()
    )
    return F.coalesce(
        F.when(tagged_value.isNull(), "null"), *type_cases, F.lit("number")
    )


def parse_typed_value(tagged_value: Column, target_type: DataType) -> Column:
    """Parse a tagged value as ``target_type``, or return null if its JSON type does not match.

    No type coercion is applied: an integer must have no quotes, fraction or exponent, and every
    array element must match the element type. Struct fields are validated independently.
    """
    source_type = json_type(tagged_value)
    if isinstance(target_type, StringType):
        return F.when(
            source_type == "string", F.substr(tagged_value, F.lit(len(_STRING_TAG) + 1))
        )
    if isinstance(target_type, BooleanType):
        return F.when(source_type == "boolean", tagged_value == "true")
    if isinstance(target_type, IntegralType):
        return F.when(
            tagged_value.rlike(r"\A-?[0-9]+\z"), tagged_value.try_cast(target_type)
        )
    if isinstance(target_type, FractionalType):
        return F.when(source_type == "number", tagged_value.try_cast(target_type))
    if isinstance(target_type, ArrayType):
        elements = F.when(
            source_type == "array", F.from_json(tagged_value, ArrayType(StringType()))
        )
        typed_elements = F.transform(
            elements,
            lambda element: parse_typed_value(element, target_type.elementType),
        )
        return let(
            typed_elements, lambda values: F.when(~F.exists(values, F.isnull), values)
        )
    if isinstance(target_type, StructType):
        string_schema = StructType(
            [StructField(name, StringType()) for name in target_type.names]
        )

        def parse_fields(record: Column) -> Column:
            return F.struct(
                *(
                    parse_typed_value(record[f.name], f.dataType).alias(f.name)
                    for f in target_type
                )
            )

        return let(
            F.when(source_type == "object", F.from_json(tagged_value, string_schema)),
            parse_fields,
        )
    raise ConfigurationError(
        f"JSON has no values of the type {target_type.simpleString()}"
    )


def _quote_fractional_numbers(body: Column) -> Column:
    quoted_body = F.regexp_replace(
        body, _NEXT_FRACTION, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    return F.when(body.rlike(_ANY_FRACTION), quoted_body).otherwise(body)


def _restore_fractional_numbers(value: Column, value_type: DataType) -> Column:
    """Undo :func:`_quote_fractional_numbers` in a parsed number or in JSON that contains one."""
    if isinstance(value_type, StructType):
        return F.struct(
            *(
                _restore_fractional_numbers(value[f.name], f.dataType).alias(f.name)
                for f in value_type
            )
        )
    if isinstance(value_type, MapType):
        return F.transform_values(
            value, lambda _, v: _restore_fractional_numbers(v, value_type.valueType)
        )
    return F.regexp_replace(
        value, f'"?{_NUMBER_SENTINEL}([-+.0-9eE]+){_NUMBER_SENTINEL}"?', "$1"
    )


def _strip_leading_whitespace(body: Column | str) -> Column:
    return F.ltrim(body, F.lit(" \t\r\n"))


def _parse_envelope(
    body: Column, envelope_field: Column, value_type: DataType
) -> Column:
    schema = (
        StructType()
        .add("single", ArrayType(value_type))
        .add("many", ArrayType(ArrayType(value_type)))
        .add(_END_MARKER_FIELD, BooleanType())
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    envelope_json = F.concat(
        F.lit('{"'),
        envelope_field,
        F.lit('":['),
        body,
        F.lit(f'],"{_END_MARKER_FIELD}":true}}'),
    )
    return F.from_json(
        envelope_json,
        schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def _is_fully_parsed(envelope: Column) -> Column:
    return F.isnotnull(envelope[_END_MARKER_FIELD]) & F.isnull(
        envelope[_CORRUPT_RECORD_FIELD]
    )

"""Parse JSON page bodies and explode them into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tapledger.functions.json_pages import is_blank, extract_leading_json, parse_records
from tapledger.schema import FIELDS


def build_string_schema(fields: Sequence[str]) -> StructType:
    """Build a schema of nullable string fields. Fewer fields make parsing cheaper."""
    return StructType([StructField(field, StringType()) for field in fields])


def parse_pages(
    pages: DataFrame,
    record_schema: DataType,
    body: str = "line",
    *,
    ignore_trailing: bool = False,
) -> DataFrame:
    """Add ``records`` (null unless the body is valid) and the flags ``blank`` and ``corrupt``.

    With ``ignore_trailing``, any text after the body's leading JSON value is ignored.
    """
    records = parse_records(body, record_schema)
    if ignore_trailing:
        records = F.coalesce(
            records, parse_records(extract_leading_json(body), record_schema)
        )
    # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
    parsed_pages = pages.withColumn("records", F.explode(F.array(records)))
    blank = is_blank(body)
    return parsed_pages.withColumns(
        {"blank": blank, "corrupt": F.isnull("records") & ~blank}
    )


def explode_records(
    parsed_pages: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode ``records`` into ``passthrough_columns``, a 1-based ``position`` and ``record``."""
    exploded = parsed_pages.select(
        *passthrough_columns, F.posexplode("records").alias("position", "record")
    )
    return exploded.withColumn("position", F.expr("position + 1"))


def extract_page_records(
    pages: DataFrame,
    fields: Sequence[str] = FIELDS,
    body: str = "line",
    *,
    ignore_trailing: bool = False,
) -> DataFrame:
    """Return one row per record, preserving its lineage.

    A corrupt body yields one all-null record. The result has the page's other columns,
    ``position`` and ``fields``.
    """
    passthrough_columns = [column for column in pages.columns if column != body]
    parsed_pages = parse_pages(
        pages, build_string_schema(fields), body, ignore_trailing=ignore_trailing
    )
    padded_pages = parsed_pages.withColumn(
        "records", F.expr("if(corrupt, array(null), records)")
    )
    return explode_records(padded_pages, passthrough_columns).select(
        *passthrough_columns, "position", "record.*"
    )

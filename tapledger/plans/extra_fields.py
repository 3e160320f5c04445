"""Schema evolution: add typed silver columns for source fields beyond the sixteen fixed ones."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tapledger.errors import ConfigurationError
from tapledger.functions.json_pages import tag_strings, parse_typed_value
from tapledger.functions.text import quoted
from tapledger.operators.pages import explode_records, parse_pages, build_string_schema
from tapledger.operators.ranking import latest_per_key
from tapledger.schema import FIELDS
from tapledger.settings import Settings
from tapledger.sources import landing


def backfill_extra_fields(spark: SparkSession, settings: Settings) -> None:
    """Add the ``settings.extra_fields`` columns to silver and backfill them from the raw files.

    No rows are added or removed, and other columns are unchanged. Rerunning adds no new columns.
    """
    silver = settings.silver()
    enriched_df = with_extra_fields(silver.read(spark), settings)
    silver.add_columns(spark, enriched_df.schema)
    silver.publish(enriched_df, sort_by=["country"])


def with_extra_fields(listings_df: DataFrame, settings: Settings) -> DataFrame:
    """Enrich ``listings_df`` with the extra fields from the latest landed record for each id.

    Values whose JSON type does not match the declared type become null. Nested objects are
    flattened into columns named ``<object>_<field>``.
    """
    if not settings.extra_fields:
        return listings_df
    extra_schema = StructType.fromDDL(settings.extra_fields)
    extra_cols = dict(
        column
        for field in extra_schema
        for column in _flatten_field(
            field.name, _extract_typed_field(field.name, field.dataType), field.dataType
        )
    )
    if conflicts := sorted(
        {*extra_schema.names, *map(str.lower, extra_cols)}.intersection(FIELDS)
    ):
        raise ConfigurationError(
            f"{conflicts} are fixed fields and cannot be extra ones"
        )

    lines_df = landing.read_lines_in_order(listings_df.sparkSession, settings.landing)
    tagged_df = lines_df.withColumn("line", tag_strings("line"))
    parsed_df = parse_pages(
        tagged_df,
        build_string_schema(["id", *extra_schema.names]),
        ignore_trailing=True,
    )
    records_df = explode_records(parsed_df, landing.SCAN_ORDER)
    keyed_df = records_df.withColumn(
        "id", F.trim(_extract_typed_field("id", StringType()))
    )
    latest_df = latest_per_key(keyed_df, ["id"], (*landing.SCAN_ORDER, "position"))
    extras_df = latest_df.select(
        "id", *(value.alias(name) for name, value in extra_cols.items())
    )
    base_cols = (quoted(name) for name in listings_df.columns if name not in extra_cols)
    return listings_df.select(*base_cols).join(extras_df, "id", "left")


def _extract_typed_field(field: str, data_type: DataType) -> Column:
    return parse_typed_value(F.col("record")[field], data_type)


def _flatten_field(
    name: str, value: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield name, value
        return
    for field in data_type:
        yield from _flatten_field(
            f"{name}_{field.name}", value[field.name], field.dataType
        )

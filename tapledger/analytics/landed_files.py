"""Audits of raw files. ``lines`` has ``file_name``, ``line_no``, ``landed_at`` and ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tapledger.functions.json_pages import json_type, tag_strings
from tapledger.operators.cleaning import trim_strings
from tapledger.operators.pages import (
    explode_records,
    extract_page_records,
    parse_pages,
    build_string_schema,
)
from tapledger.operators.ranking import latest_per_key
from tapledger.schema import FIELDS, LANDING_ORDER
from tapledger.session import checkpoint

_GENERIC_RECORD_TYPE = MapType(StringType(), StringType())


def manifest(lines: DataFrame) -> DataFrame:
    """Count the lines, bytes, blank and corrupt lines, records and distinct ids in each file."""
    # Explode to one row per record (one for a line with none). Count each line on its first row.
    rows = parse_pages(lines, build_string_schema(["id"])).select(
        "file_name",
        "landed_at",
        "blank",
        "corrupt",
        F.expr("octet_length(line) + 1L AS line_bytes"),
        F.col("records.id").alias("ids"),
    )
    rows = rows.select("*", F.posexplode_outer("ids").alias("position", "id"))
    return (
        rows.withColumn("is_first", F.expr("coalesce(position, 0) = 0"))
        .groupBy("file_name")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count_if("is_first").alias("lines"),
            F.expr("sum(if(is_first, line_bytes, 0)) AS size_bytes"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if("corrupt").alias("corrupt_lines"),
            F.count("position").alias("records"),
            F.count_distinct(F.trim("id")).alias("distinct_ids"),
        )
    )


def assess_file_retention(lines: DataFrame) -> DataFrame:
    """Count each file's total and live records, and flag files with no live records for removal.

    A record is live if it is the latest for its id. The result is advisory: deleting files is left
    to the storage owner.
    """
    id_file_counts = checkpoint(
        _extract_ids(lines)
        .groupBy("id", "file_name")
        .agg(F.count("*").alias("records"), F.max("landed_at").alias("landed_at"))
    )
    live_records = latest_per_key(
        id_file_counts.drop("records"), ["id"], ["landed_at", "file_name"]
    )
    partial_counts = (
        lines.selectExpr("file_name", "0L AS records", "0L AS live_records")
        .union(id_file_counts.selectExpr("file_name", "records", "0L"))
        .union(live_records.selectExpr("file_name", "0L", "1L"))
    )
    return (
        partial_counts.groupBy("file_name")
        .agg(
            F.sum("records").alias("records"),
            F.sum("live_records").alias("live_records"),
        )
        .withColumn("retire", F.expr("live_records = 0"))
    )


def trace_provenance(lines: DataFrame) -> DataFrame:
    """Return the source location of each id's latest record, and its record and file counts."""
    provenance_columns = ("file_name", "line_no", "position", "landed_at")
    return (
        _extract_ids(lines)
        .groupBy("id")
        .agg(
            F.max(F.struct(*LANDING_ORDER)).alias("newest"),
            F.count("*").alias("records"),
            F.count_distinct("file_name").alias("files"),
        )
        .select(
            "id",
            *(f"newest.{column}" for column in provenance_columns),
            "records",
            "files",
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count records per top-level field and JSON type, with first and last landing times.

    Only well-formed lines are included.
    """
    parsed = parse_pages(
        lines.withColumn("line", tag_strings("line")), _GENERIC_RECORD_TYPE
    )
    return (
        explode_records(parsed, ["landed_at"])
        .selectExpr("landed_at", "explode(record) AS (field, value)")
        .groupBy(
            "field",
            json_type(F.col("value")).alias("json_type"),
            F.col("field").isin(*FIELDS).alias("known"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Return the values dropped by the fixed schema, with each record's location and trimmed id.

    ``field_value`` is the text of a string, null for JSON null, and otherwise compact JSON with
    numbers preserved exactly as received.
    """
    location_columns = ("file_name", "line_no", "position")
    return (
        explode_records(
            parse_pages(lines, _GENERIC_RECORD_TYPE), ["file_name", "line_no"]
        )
        .withColumn("id", F.expr("trim(record['id'])"))
        .selectExpr(*location_columns, "id", "explode(record) AS (field, field_value)")
        .filter(f"field NOT IN {FIELDS}")
        .select(*location_columns, "field", "id", "field_value")
    )


def _extract_ids(lines: DataFrame) -> DataFrame:
    return trim_strings(extract_page_records(lines, ["id"]), ["id"])

"""Landing maintenance: compact lines, quarantine corrupt ones and rescue unknown fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.analytics.landed_files import unknown_fields
from tapledger.functions.json_pages import is_json
from tapledger.operators.pages import explode_records, parse_pages, build_string_schema
from tapledger.schema import LINE_ORDER, RAW_SCHEMA
from tapledger.sources import folders
from tapledger.sources.catalog import Table


def compact_lines(lines_df: DataFrame, target_path: str) -> DataFrame:
    """Deduplicate lines, write them to ``target_path`` and return the written data.

    Empty lines and empty pages are dropped. Each output row has the lineage of the line's latest
    occurrence and its occurrence count in ``copies``. The input is not modified, and
    ``target_path`` must not exist.
    """
    compacted_df = (
        lines_df.filter("trim(line) NOT IN ('', '[]')")
        # Pages share a common prefix, so a leading hash key avoids long string comparisons in the sort.
        .groupBy(F.xxhash64("line"), "line")
        .agg(F.max(F.struct(*LINE_ORDER)).alias("newest"), F.count("*").alias("copies"))
        .select(
            "newest.file_name", "newest.line_no", "newest.landed_at", "line", "copies"
        )
    )
    folders.page_writer(compacted_df).parquet(target_path)
    return lines_df.sparkSession.read.schema(compacted_df.schema).parquet(target_path)


def quarantine_corrupt_lines(
    lines_df: DataFrame, records_table: Table, quarantine_table: Table
) -> None:
    """Publish the records from valid lines, and quarantine corrupt lines unmodified.

    A corrupt line's ``reason`` is ``not_records`` if it is valid JSON and ``not_json`` otherwise.
    Blank lines are written to neither table. Both tables are overwritten, so reruns are idempotent.
    """
    lineage_cols = ["file_name", "line_no", "landed_at"]
    valid_df = explode_records(parse_pages(lines_df, RAW_SCHEMA), lineage_cols)
    records_table.publish(valid_df.select(*lineage_cols, "position", "record.*"))

    corrupt_df = parse_pages(lines_df, build_string_schema(["id"])).filter("corrupt")
    reason = F.when(is_json("line"), "not_records").otherwise("not_json")
    quarantine_table.publish(
        corrupt_df.select("file_name", "line_no", "line", reason.alias("reason"))
    )


def rescue_unknown_fields(lines_df: DataFrame, table: Table) -> None:
    """Publish the values of fields outside the fixed schema to a silver side table."""
    table.publish(unknown_fields(lines_df))

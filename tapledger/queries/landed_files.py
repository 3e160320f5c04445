"""Queries that profile, compact and repair the raw files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import landed_files
from tapledger.operators.salvage import salvage_records
from tapledger.plans import landing_upkeep
from tapledger.plans.reconciliation import reconcile
from tapledger.plans.refresh import refresh
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.schema import FIELDS
from tapledger.sources import landing
from tapledger.sources.datasets import load

_PARSED_LINES_CTE = sql.parsed("landed_lines")

FILE_MANIFEST_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       sum(strlen(line) + 1)::BIGINT AS size_bytes, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (corrupt) AS corrupt_lines,
       coalesce(sum(len(objects)), 0)::BIGINT AS records,
       (SELECT count(DISTINCT trim(id, ' ')) FROM records r WHERE r.file_name = p.file_name)
           AS distinct_ids
FROM parsed p GROUP BY file_name
"""


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw file with its size and its record, distinct id and corrupt line counts."""
    return landed_files.manifest(_load_landed_lines(spark, data_dir))


DISTINCT_LINES_SQL = """
SELECT file_name, line_no, landed_at, line, count(*) OVER (PARTITION BY line) AS copies
FROM landed_lines WHERE trim(line, ' ') NOT IN ('', '[]')
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
"""


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw lines into a few files, dropping duplicate and empty pages."""
    output_path = f"{sandbox(spark).landing}_compacted"
    return landing_upkeep.compact_lines(
        _load_landed_lines(spark, data_dir), output_path
    )


LIVE_RECORDS_PER_FILE_SQL = f"""
WITH {_PARSED_LINES_CTE},
flagged AS (
    SELECT file_name,
           row_number() OVER (PARTITION BY trim(id, ' ') ORDER BY {sql.LATEST_LANDED_FIRST}) = 1
               AS live
    FROM records
)
SELECT file_name, count(live) AS records, count(*) FILTER (live) AS live_records,
       live_records = 0 AS retire
FROM (SELECT DISTINCT file_name FROM landed_lines) LEFT JOIN flagged USING (file_name)
GROUP BY file_name
"""


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw files that can be expired because newer files supersede all their records."""
    return landed_files.assess_file_retention(_load_landed_lines(spark, data_dir))


CORRUPT_LINES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, line, if(json_valid(line), 'not_records', 'not_json') AS reason
FROM parsed WHERE corrupt
"""


def corrupt_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt lines and return them with their rejection reasons."""
    settings = sandbox(spark)
    records_table = settings.silver("raw_records")
    quarantine_table = settings.silver("corrupt_lines")
    landing_upkeep.quarantine_corrupt_lines(
        _load_landed_lines(spark, data_dir), records_table, quarantine_table
    )
    return quarantine_table.read(spark)


def damaged_page_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact records from pages that are truncated or contain an invalid element."""
    return salvage_records(_load_landed_lines(spark, data_dir).drop("landed_at"))


FIELD_TYPES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT entry.key AS field,
       CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       entry.key IN {FIELDS} AS known, count(*) AS records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM records, json_each(record) AS entry
GROUP BY ALL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types the API sends, with first and last landing times."""
    return landed_files.detect_schema_drift(_load_landed_lines(spark, data_dir))


UNKNOWN_FIELDS_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, position, entry.key AS field, trim(records.id, ' ') AS id,
       entry.value ->> '$' AS field_value
FROM records, json_each(record) AS entry
WHERE entry.key NOT IN {FIELDS}
"""


def unknown_field_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fields that are not in the fixed schema to a rescued-data table and return it."""
    table = sandbox(spark).silver("unknown_fields")
    landing_upkeep.rescue_unknown_fields(_load_landed_lines(spark, data_dir), table)
    return table.read(spark)


RECORD_ORIGINS_SQL = f"""
WITH {_PARSED_LINES_CTE},
trimmed AS (SELECT trim(id, ' ') AS id, file_name, line_no, position, landed_at FROM records)
SELECT *, count(*) OVER (PARTITION BY id) AS records,
       count(DISTINCT file_name) OVER (PARTITION BY id) AS files
FROM trimmed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_LANDED_FIRST}) = 1
"""


def silver_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each silver row to its source file, line and position."""
    return landed_files.trace_provenance(_load_landed_lines(spark, data_dir))


LAYER_FIGURES_SQL = f"""
WITH {_PARSED_LINES_CTE},
ids AS (SELECT count(*) AS n FROM (SELECT DISTINCT trim(id, ' ') FROM records))
SELECT (SELECT count(*) FROM landed_lines) AS lines, count(*) FILTER (corrupt) AS corrupt_lines,
       count(*) AS records, count(*) FILTER (id IS NULL) AS null_id_records,
       count(*) - (FROM ids) AS dropped_repeats, (FROM ids) AS silver_rows,
       (FROM ids) AS per_type_total, (FROM ids) AS per_country_total
FROM records
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the landed lines and reconcile row counts across all layers."""
    settings = sandbox(spark)
    landing.write_delivery(_load_landed_lines(spark, data_dir), settings.landing)
    refresh(spark, settings, ["silver", "gold"])
    return reconcile(spark, settings)


def _load_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "landed_lines")

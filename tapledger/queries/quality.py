"""Data quality queries that validate and profile raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import profiling
from tapledger.plans.validation import validate_batch_volumes, validate_records
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import sandbox
from tapledger.schema import ATTRIBUTES, FIELDS
from tapledger.sources.datasets import load

_DECIMAL_PATTERN = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

RULE_VIOLATIONS_SQL = f"""
SELECT record_no,
       list_filter([
           if(coalesce(trim(id, ' '), '') = '', 'no_id', NULL),
           if(coalesce(trim(name, ' '), '') = '', 'no_name', NULL),
           if(coalesce(trim(brewery_type, ' '), '') = '', 'no_type', NULL),
           if(coalesce(trim(country, ' '), '') = '', 'no_country', NULL),
           CASE WHEN trim(concat(longitude, latitude), ' ') = '' THEN NULL
                WHEN regexp_full_match(longitude, {_DECIMAL_PATTERN})
                     AND regexp_full_match(latitude, {_DECIMAL_PATTERN})
                     AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180
                     AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90 THEN NULL
                ELSE 'bad_coordinates' END
       ], lambda rule: rule IS NOT NULL) AS broken_rules,
       len(broken_rules) = 0 AS accepted
FROM (SELECT DISTINCT * FROM raw_listings)
"""


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result, read from the accepted and quarantine tables."""
    settings = sandbox(spark)
    accepted_table = settings.silver("accepted")
    quarantine_table = settings.silver("quarantine")
    validate_records(
        _load_raw_listings(spark, data_dir), accepted_table, quarantine_table
    )
    rejected_df = quarantine_table.read(spark).selectExpr(
        "record_no", "broken_rules", "false AS accepted"
    )
    return rejected_df.union(
        accepted_table.read(spark).selectExpr("record_no", "array()", "true")
    )


BATCH_DECISIONS_SQL = """
WITH RECURSIVE sizes AS (
    SELECT batch_no, count(DISTINCT record_no) AS records,
           count(DISTINCT nullif(trim(id, ' '), '')) AS ids,
           row_number() OVER (ORDER BY batch_no) AS turn
    FROM raw_listings GROUP BY batch_no
),
standing(turn, live_ids, live_batch_no) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::INT
    UNION ALL
    SELECT turn, if(passed, ids, live_ids), if(passed, batch_no, live_batch_no)
    FROM (SELECT s.*, live_ids, live_batch_no,
                 ids > 0 AND ids * 10 >= coalesce(live_ids, 0) * 9 AS passed
          FROM standing JOIN sizes s ON s.turn = standing.turn + 1)
)
SELECT batch_no, records, ids, earlier.live_ids AS baseline_ids,
       later.live_batch_no IS NOT DISTINCT FROM batch_no AS passed, later.live_batch_no
FROM sizes s
JOIN standing earlier ON earlier.turn = s.turn - 1
JOIN standing later ON later.turn = s.turn
"""


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume check that blocks undersized batches from silver and return its audit table."""
    settings = sandbox(spark)
    audit_table = settings.silver("gate_decisions")
    validate_batch_volumes(
        _load_raw_listings(spark, data_dir), settings.silver(), audit_table
    )
    return audit_table.read(spark)


FIELD_PROFILES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{field}' AS field, count(*) AS row_count, count(*) - count({field}) AS null_count,
       count(*) FILTER (trim({field}, ' ') = '') AS empty_count,
       count(*) FILTER (trim({field}, ' ') <> {field}) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length({field}))::INT AS max_chars,
       first(value ORDER BY copies DESC, value) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM (SELECT {field}, nullif(trim({field}, ' '), '') AS value,
             count(value) OVER (PARTITION BY value) AS copies
      FROM raw_listings)""" for field in FIELDS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, max length and mode."""
    return profiling.profile_columns(_load_raw_listings(spark, data_dir))


COORDINATE_OUTCOMES_SQL = rf"""
SELECT batch_no, field,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN trim(text, ' ') = '' THEN 'empty'
            WHEN regexp_full_match(lower(text), '\s*(nan|[+-]?inf(inity)?)\s*') THEN 'not_finite'
            WHEN NOT regexp_full_match(text, {_DECIMAL_PATTERN}) THEN 'unparsable'
            WHEN abs(TRY_CAST(text AS DOUBLE)) <= bound THEN 'ok'
            ELSE 'out_of_range' END AS outcome,
       count(DISTINCT record_no) AS records
FROM (SELECT record_no, batch_no, 'longitude' AS field, longitude AS text, 180 AS bound
      FROM raw_listings
      UNION ALL SELECT record_no, batch_no, 'latitude', latitude, 90 FROM raw_listings)
GROUP BY ALL
"""


def coordinate_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coordinate cast outcomes per batch, including failed casts and out-of-range values."""
    return profiling.audit_coordinate_casts(_load_raw_listings(spark, data_dir))


_CONFLICTING_FIELDS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in ATTRIBUTES
)
CONFLICTING_KEYS_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT batch_no, id, count(*) AS records, count(DISTINCT ({sql.ATTRIBUTE_LIST})) AS variants,
       list_filter([{_CONFLICTING_FIELDS_SQL}], lambda field: field IS NOT NULL) AS differing_fields
FROM cleaned WHERE id IS NOT NULL
GROUP BY batch_no, id HAVING variants > 1
"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that have conflicting records within a single batch."""
    return profiling.find_conflicting_keys(_load_raw_listings(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
WITH {sql.CLEANED_CTE},
judged AS (
    SELECT batch_no, epoch_us(landed_at) - epoch_us(fetched_at) AS delay,
           EXISTS (SELECT 1 FROM cleaned other WHERE other.id = c.id
                   AND other.fetched_at > c.fetched_at AND other.landed_at < c.landed_at) AS stale
    FROM cleaned c
)
SELECT batch_no, count(*) AS records, count(*) FILTER (delay > 86400000000) AS late_records,
       count(*) FILTER (stale) AS stale_records,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM judged GROUP BY batch_no
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per batch and count records already superseded on arrival."""
    return profiling.summarize_late_arrivals(_load_raw_listings(spark, data_dir))


COUNTRY_VOLUMES_SQL = f"""
WITH {sql.CLEANED_CTE},
sizes AS (
    SELECT b.batch_no, c.country,
           (SELECT count(DISTINCT id) FROM cleaned r
            WHERE r.batch_no = b.batch_no AND r.country IS NOT DISTINCT FROM c.country) AS ids
    FROM (SELECT DISTINCT batch_no FROM cleaned) b, (SELECT DISTINCT country FROM cleaned) c
)
SELECT *,
       median(ids::DOUBLE) OVER (PARTITION BY country ORDER BY batch_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(baseline >= 20 AND (ids < baseline / 2 OR ids > baseline * 2), false) AS anomaly
FROM sizes
"""


def country_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries whose listing count in a batch is under half or over twice their baseline."""
    return profiling.detect_volume_anomalies(_load_raw_listings(spark, data_dir))


def _load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings")

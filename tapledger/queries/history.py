"""Queries for upserts, incremental aggregates and listing history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import history
from tapledger.plans.live_counts import IncrementalCounts
from tapledger.plans.silver import get_latest_listings, get_latest_batch
from tapledger.plans.upsert import SilverUpsertTable
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import published, sandbox
from tapledger.schema import ATTRIBUTES, COORDINATES
from tapledger.sources.datasets import load

DEFAULT_CUTOFF = datetime(2025, 2, 17, tzinfo=UTC)

MERGED_LISTINGS_SQL = f"""
WITH {sql.CLEANED_CTE},
latest AS (
    SELECT {sql.FIELD_LIST} FROM cleaned WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) = 1
),
old AS (SELECT {sql.FIELD_LIST} FROM listings WHERE id IS NOT NULL)
SELECT *, 'inserted' AS action FROM latest ANTI JOIN old USING (id)
UNION ALL SELECT *, 'untouched' FROM old ANTI JOIN latest USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM old)
UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM old) SEMI JOIN old USING (id)
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw records into silver twice and return each listing with its merge action."""
    listings = load(spark, data_dir, "listings")
    settings = sandbox(spark)
    silver = SilverUpsertTable(
        spark, settings.silver("merged").location, table=settings.silver()
    )
    silver.start_from(listings)
    for _ in range(2):
        silver.upsert(_load_raw_listings(spark, data_dir))
    return silver.compared_with(listings)


LISTING_VERSIONS_SQL = f"""
WITH {sql.CLEANED_CTE},
sightings AS (
    SELECT *, ({sql.ATTRIBUTE_LIST}) AS fields FROM cleaned WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_no DESC) = 1
),
starts AS (
    SELECT * FROM sightings
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, row_number() OVER timeline AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER timeline AS valid_to, {sql.ATTRIBUTE_LIST}
FROM starts WINDOW timeline AS (PARTITION BY id ORDER BY fetched_at)
"""


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table: every listing version with its validity interval."""
    return published(
        history.versions(_load_raw_listings(spark, data_dir)),
        sandbox(spark).silver("history"),
    )


KNOWN_LISTINGS_SQL = f"""
WITH {sql.CLEANED_CTE},
fetched AS (
    SELECT *, first(record_no) OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) AS actual
    FROM cleaned WHERE fetched_at < TIMESTAMPTZ '{DEFAULT_CUTOFF}'
)
SELECT record_no, {sql.FIELD_LIST}, record_no <> actual AS revised
FROM fetched WHERE landed_at < TIMESTAMPTZ '{DEFAULT_CUTOFF}'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FETCH_FIRST}) = 1
"""


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the silver snapshot as of ``cutoff``, flagging rows revised by late-arriving data."""
    return history.get_snapshot_as_of(_load_raw_listings(spark, data_dir), cutoff)


_CHANGED_FIELDS_SQL = ", ".join(
    f"if(o.{f} IS DISTINCT FROM n.{f}, '{f}', NULL)" for f in ATTRIBUTES
)
REFRESH_CHANGES_SQL = f"""
WITH {sql.LATEST_BATCH_CTE},
compared AS (
    SELECT coalesce(o.id, n.id) AS id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           if(o.id = n.id, list_filter([{_CHANGED_FIELDS_SQL}], lambda field: field IS NOT NULL), [])
               AS changed_fields
    FROM listings o FULL JOIN newest_load n ON o.id = n.id
)
SELECT * FROM compared WHERE id IS NOT NULL AND (change <> 'changed' OR len(changed_fields) > 0)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings the latest batch would add, remove or change in the published table."""
    latest_listings = get_latest_listings(
        get_latest_batch(_load_raw_listings(spark, data_dir))
    )
    return history.diff_snapshots(load(spark, data_dir, "listings"), latest_listings)


BATCH_PRESENCE_SQL = """
WITH batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no DESC) AS age
    FROM (SELECT DISTINCT batch_no FROM raw_listings)
),
seen AS (
    SELECT *, age - lag(age) OVER (PARTITION BY id ORDER BY age) - 1 AS gap
    FROM (SELECT DISTINCT trim(id, ' ') AS id, batch_no FROM raw_listings)
    JOIN batches USING (batch_no) WHERE id <> ''
)
SELECT id, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
       count(*)::INT AS batches_present, coalesce(max(gap), 0)::INT AS longest_gap,
       CASE min(age) WHEN 1 THEN 'listed' WHEN 2 THEN 'missed' ELSE 'delisted' END AS state
FROM seen GROUP BY id
"""


def listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's presence across batches to distinguish delistings from one-off gaps."""
    return history.track_batch_presence(_load_raw_listings(spark, data_dir))


_VALID_COORDINATES_SQL = (
    "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
)
_LATEST_VALUES_SQL = ", ".join(
    f"first({field} ORDER BY {sql.LATEST_FETCH_FIRST}) "
    + (
        f"FILTER ({_VALID_COORDINATES_SQL})"
        if field in COORDINATES
        else f"FILTER ({field} <> '')"
    )
    + f" AS {field}"
    for field in ATTRIBUTES
)
GOLDEN_RECORDS_SQL = f"""
WITH {sql.CLEANED_CTE} SELECT id, {_LATEST_VALUES_SQL} FROM cleaned WHERE id <> '' GROUP BY id
"""


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per id, filling the latest record's missing values from older ones."""
    return history.build_golden_records(_load_raw_listings(spark, data_dir))


TYPE_TRANSITIONS_SQL = f"""
WITH {sql.CLEANED_CTE},
sightings AS (
    SELECT * FROM cleaned WHERE id <> '' AND brewery_type <> ''
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY record_no DESC) = 1
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS ids
FROM (SELECT id, lag(brewery_type) OVER (PARTITION BY id ORDER BY fetched_at) AS from_type,
             brewery_type AS to_type
      FROM sightings)
WHERE from_type <> to_type GROUP BY ALL
"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between brewery types across listing history."""
    return history.count_type_transitions(_load_raw_listings(spark, data_dir))


COUNTS_PER_BATCH_SQL = f"""
WITH {sql.CLEANED_CTE},
facts AS (
    SELECT id, brewery_type, country, batch_no AS since, fetched_at, record_no FROM cleaned
    UNION ALL SELECT id, brewery_type, country, NULL, NULL, NULL FROM listings
),
states AS (
    SELECT batch_no, sign, brewery_type, country
    FROM (SELECT DISTINCT batch_no, unnest([1, -1]) AS sign FROM raw_listings)
    JOIN facts ON id IS NOT NULL
        AND (since IS NULL OR since < batch_no OR (since = batch_no AND sign = 1))
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, sign, id
        ORDER BY since DESC NULLS LAST, {sql.LATEST_FETCH_FIRST}) = 1
)
SELECT batch_no, report, group_key, count(*) FILTER (sign = 1) AS count,
       sum(sign)::BIGINT AS change
FROM (SELECT batch_no, sign, unnest(['per_type', 'per_country']) AS report,
             unnest([brewery_type, country]) AS group_key FROM states)
GROUP BY ALL
"""


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold reports incrementally and return their counts after each batch."""
    settings = sandbox(spark)
    counts = IncrementalCounts(spark, settings.gold("live").location, settings)
    counts.start_from(load(spark, data_dir, "listings"))
    counts.apply_batches(_load_raw_listings(spark, data_dir))
    return counts.history()


COUNTS_PER_DAY_SQL = f"""
WITH {sql.CLEANED_CTE},
dated AS (SELECT *, {sql.utc_day("fetched_at")} AS since FROM cleaned),
days AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS day FROM dated
),
states AS (
    SELECT day, arg_max([brewery_type, country], (fetched_at, record_no)) AS groups
    FROM days JOIN dated ON since <= day GROUP BY day, id
)
SELECT day, report, group_key, count(*) AS count
FROM (SELECT day, unnest(['per_type', 'per_country']) AS report, unnest(groups) AS group_key
      FROM states)
GROUP BY ALL
"""


def gold_backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-day snapshots of the per-type and per-country counts."""
    return published(
        history.daily_counts(_load_raw_listings(spark, data_dir)),
        sandbox(spark).gold("daily"),
    )


def _load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_listings")

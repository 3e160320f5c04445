"""Common table expressions and snippets shared by the ``*_SQL`` constants (DuckDB dialect)."""

from tapledger.schema import ATTRIBUTES, COORDINATES, FIELDS

FIELD_LIST = ", ".join(FIELDS)
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)

CLEANED_FIELDS = ", ".join(
    (
        f"TRY_CAST(trim({field}, ' ') AS DOUBLE) AS {field}"
        if field in COORDINATES
        else f"trim({field}, ' ') AS {field}"
    )
    for field in FIELDS
)
_EXTRACTED_FIELDS = ", ".join(f"record ->> '{field}' AS {field}" for field in FIELDS)

LATEST_FETCH_FIRST = "fetched_at DESC, record_no DESC"
LATEST_LANDED_FIRST = "landed_at DESC, file_name DESC, line_no DESC, position DESC"

# feeds: each feed's total, if valid. results: one row per planned page, with its landed line.
SERVICE_CTE = """
feeds AS (
    SELECT feed_id, total, coalesce((total + 199) // 200, 0) AS planned_pages
    FROM (
        SELECT feed_id,
               CASE WHEN status = 200 AND json_valid(body)
                    THEN TRY_CAST(regexp_extract(body ->> 'total', '^[0-9]+$') AS BIGINT)
               END AS total
        FROM api_feeds)
),
results AS (
    SELECT *, replace(replace(body, chr(13), ' '), chr(10), ' ') AS line
    FROM (
        SELECT feed_id, page::INT AS page, status,
               coalesce(status = 200 AND body IS NOT NULL, false) AS succeeded,
               CASE WHEN status = 200 THEN body END AS body, error
        FROM (SELECT feed_id, unnest(generate_series(1, planned_pages)) AS page FROM feeds)
        LEFT JOIN (SELECT * FROM api_pages WHERE attempt = 1) USING (feed_id, page))
)"""

# cleaned: raw_listings with exact duplicates removed, strings trimmed and coordinates cast.
CLEANED_CTE = f"""
cleaned AS (
    SELECT record_no, batch_no, fetched_at, landed_at, {CLEANED_FIELDS}
    FROM (SELECT DISTINCT * FROM raw_listings)
)"""

# newest_load: the latest cleaned record per id in the latest batch.
LATEST_BATCH_CTE = f"""{CLEANED_CTE},
newest_load AS (
    SELECT {FIELD_LIST} FROM cleaned
    WHERE batch_no = (SELECT max(batch_no) FROM cleaned)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FETCH_FIRST}) = 1
)"""

# requests: request_log with exact duplicates removed.
REQUESTS_CTE = """
requests AS (SELECT DISTINCT *, coalesce(status = 200, false) AS ok FROM request_log)"""

HAS_COORDINATES = """coalesce(
    latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0), false)"""

GEOCODED_CTE = (
    f"located AS (SELECT * FROM listings WHERE id IS NOT NULL AND {HAS_COORDINATES})"
)

_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
PHONE_DIGITS = f"""CASE WHEN length({_DIGITS}) BETWEEN 7 AND 15
    AND replace({_DIGITS}, left({_DIGITS}, 1), '') <> '' THEN {_DIGITS} END"""


def parsed(source: str) -> str:
    """Return CTEs that parse ``source`` as JSON: ``parsed`` (per line), ``records`` (per record)."""
    return f"""
parsed AS (
    SELECT *, trim(line, ' ' || chr(9)) = '' AS blank,
           objects IS NULL AND trim(line, ' ' || chr(9)) <> '' AS corrupt
    FROM (
        SELECT * EXCLUDE (elements),
               CASE WHEN len(list_filter(elements, lambda e: NOT coalesce(json_type(e) = 'OBJECT',
                                                                          false))) = 0
                    THEN elements END AS objects
        FROM (
            SELECT *, CASE WHEN NOT json_valid(line) THEN NULL
                           WHEN json_type(line) = 'OBJECT' THEN [line::JSON]
                           WHEN json_type(line) = 'ARRAY' THEN json_extract(line, '$[*]')
                      END AS elements
            FROM {source}))
),
records AS (
    SELECT *, {_EXTRACTED_FIELDS}
    FROM (
        SELECT * EXCLUDE (line, objects, padded), unnest(padded) AS record,
               generate_subscripts(padded, 1)::INT AS position
        FROM (SELECT *, CASE WHEN corrupt THEN [NULL::JSON] ELSE objects END AS padded FROM parsed))
)"""


def report_counts_sql(source: str) -> str:
    """Return a query that counts the rows of ``source`` per type and per country."""
    return f"""
SELECT 'per_type' AS report, brewery_type AS group_key, count(*) AS count FROM {source} GROUP BY 2
UNION ALL
SELECT 'per_country', country, count(*) FROM {source} GROUP BY 2"""


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance in km between table aliases ``a`` and ``b``."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""

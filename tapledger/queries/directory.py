"""Reports on the published listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import directory, typed_addresses
from tapledger.queries import sql_parts as sql
from tapledger.queries.sandbox import published, sandbox
from tapledger.sources.datasets import load

_HOSTS_CTE = r"""
hosts AS (
    SELECT *, CASE WHEN regexp_full_match(host, '[a-z0-9-]+(\.[a-z0-9-]+)+') THEN host END
                  AS website_host
    FROM (
        SELECT *, regexp_replace(lower(trim(website_url, ' ')), '^https?://', '') AS bare,
               regexp_replace(regexp_extract(bare, '^[^/?#:]*'), '^www\.', '') AS host
        FROM listings)
)"""

LOCATION_ROLLUP_SQL = """
SELECT CASE grouping(country, state_province, city)
            WHEN 7 THEN 'world' WHEN 3 THEN 'country' WHEN 1 THEN 'state' ELSE 'city' END AS level,
       country, state_province, city, grouping(brewery_type) = 1 AS all_types, brewery_type,
       count(*) AS count
FROM listings
GROUP BY ROLLUP (country, state_province, city), ROLLUP (brewery_type)
HAVING count(*) > 0
"""


def location_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return listing counts by type at the world, country, state and city levels."""
    rollup = directory.rollup_by_location(_listings(spark, data_dir))
    return published(rollup, sandbox(spark).gold("per_location"))


TYPE_MIX_SQL = """
SELECT *, count / sum(count) OVER (PARTITION BY country) AS share,
       share / (sum(count) OVER (PARTITION BY brewery_type) / sum(count) OVER ()) AS lift
FROM (SELECT country, brewery_type, count(*) AS count FROM listings GROUP BY ALL)
"""


def type_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's brewery type distribution with the global distribution."""
    return directory.compute_type_distribution(_listings(spark, data_dir))


TOP_CITIES_SQL = """
SELECT country,
       row_number() OVER (PARTITION BY country
                          ORDER BY count DESC, city, state_province NULLS FIRST)::INT AS place,
       state_province, city, count, count / sum(count) OVER (PARTITION BY country) AS share
FROM (SELECT country, state_province, city, count(*) AS count
      FROM listings WHERE country <> '' AND city <> '' GROUP BY ALL)
QUALIFY place <= 10
"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities in each country by listing count."""
    return directory.top_cities(_listings(spark, data_dir))


_NORMALIZED_COUNTRY_SQL = "nullif(lower(trim(country, ' ' || chr(9) || chr(160))), '')"
STANDARD_COUNTRIES_SQL = f"""
SELECT n.country IS NOT NULL AS matched, coalesce(n.country, folded) AS country,
       count(*) AS count, count(DISTINCT stored) AS spellings
FROM (SELECT country AS stored, {_NORMALIZED_COUNTRY_SQL} AS folded FROM listings)
LEFT JOIN country_names n ON n.spelling = folded
GROUP BY 1, 2
"""


def standard_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per standardized country, reporting unmatched spellings separately."""
    country_names = load(spark, data_dir, "country_names")
    return directory.count_by_standard_country(
        _listings(spark, data_dir), country_names
    )


SUGGESTED_COUNTRIES_SQL = f"""
WITH spelt AS (SELECT {_NORMALIZED_COUNTRY_SQL} AS spelling, state_province, city FROM listings),
homes AS (
    SELECT state_province, city, country FROM spelt JOIN country_names USING (spelling)
    WHERE state_province <> '' AND city <> '' GROUP BY state_province, city, country
    QUALIFY row_number() OVER (
        PARTITION BY state_province, city ORDER BY count(*) DESC, country) = 1
)
SELECT spelling, country AS suggested_country,
       sum(count(*)) OVER (PARTITION BY spelling)::BIGINT AS listings, count(country) AS agreeing
FROM spelt LEFT JOIN homes USING (state_province, city)
WHERE spelling IS NOT NULL AND spelling NOT IN (SELECT spelling FROM country_names)
GROUP BY spelling, country
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY agreeing DESC, country) = 1
"""


def country_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a standard country for each unmatched spelling, based on its listings' cities."""
    country_names = load(spark, data_dir, "country_names")
    return directory.suggest_countries(_listings(spark, data_dir), country_names)


NORMALIZED_CONTACTS_SQL = f"""
WITH {_HOSTS_CTE}
SELECT id, {sql.PHONE_DIGITS} AS phone_digits, website_host,
       nullif(upper(regexp_replace(postal_code, '[^A-Za-z0-9]', '', 'g')), '') AS postal_key
FROM hosts WHERE id IS NOT NULL
"""


def contact_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's phone number, website host and postal code for matching."""
    return directory.normalize_contacts(_listings(spark, data_dir))


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's address into a standardized house number, street and unit."""
    return directory.standardize_addresses(_listings(spark, data_dir))


def typed_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manually entered address into a standardized house number, street and units."""
    lines = load(spark, data_dir, "address_lines")
    words = load(spark, data_dir, "address_words")
    return typed_addresses.standardize_entered_addresses(lines, words).drop(
        "address_1", "address_2"
    )


def typed_address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses entered for each listing, flagging the published one."""
    lines = load(spark, data_dir, "address_lines")
    words = load(spark, data_dir, "address_words")
    return typed_addresses.build_address_candidates(
        lines, words, _listings(spark, data_dir)
    )


SHARED_WEBSITES_SQL = f"""
WITH {_HOSTS_CTE}
SELECT website_host, count(*) AS listings, count(DISTINCT country) AS countries,
       count(DISTINCT (country, state_province, city)) FILTER (city IS NOT NULL) AS cities
FROM hosts WHERE website_host IS NOT NULL
GROUP BY website_host HAVING count(*) >= 2
"""


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find website hosts used by multiple listings, such as chains and shared platforms."""
    return directory.find_shared_websites(_listings(spark, data_dir))


COMPLETENESS_SQL = f"""
SELECT country, count(*) AS listings, count(*) FILTER (a) / count(*) AS address_share,
       count(*) FILTER (p) / count(*) AS phone_share,
       count(*) FILTER (w) / count(*) AS website_share,
       count(*) FILTER (c) / count(*) AS coordinates_share,
       count(*) FILTER (a AND p AND w AND c) / count(*) AS complete_share
FROM (SELECT country, coalesce(trim(address_1, ' '), '') <> '' AS a,
             coalesce(trim(phone, ' '), '') <> '' AS p,
             coalesce(trim(website_url, ' '), '') <> '' AS w, {sql.HAS_COORDINATES} AS c
      FROM listings)
GROUP BY country
"""


def completeness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country fill rates for address, phone, website and valid coordinates."""
    return directory.compute_completeness(_listings(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of twenty listings per country for manual review."""
    return directory.sample_per_country(_listings(spark, data_dir), seed=seed)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listings")

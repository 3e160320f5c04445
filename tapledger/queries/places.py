"""Geospatial queries on the published listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import places
from tapledger.operators import density
from tapledger.operators.neighbours import find_nearest_neighbours
from tapledger.operators.regions import cluster_into_regions
from tapledger.queries import sql_parts as sql
from tapledger.sources.datasets import load

_MEDIAN_COORDINATES_SQL = """list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
           list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude"""

GRID_CELLS_SQL = f"""
WITH {sql.GEOCODED_CTE}
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS count,
       first(brewery_type ORDER BY n DESC, brewery_type) FILTER (brewery_type IS NOT NULL)
           AS top_type
FROM (SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
             floor(longitude * cells_per_degree)::INT AS cell_x, brewery_type, count(*) AS n
      FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM located) GROUP BY ALL)
GROUP BY ALL
"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per grid cell at three resolutions, with each cell's most frequent type."""
    return places.compute_grid_density(load(spark, data_dir, "listings"))


NEAREST_NEIGHBOURS_SQL = f"""
WITH {sql.GEOCODED_CTE},
pairs AS (
    SELECT a.id, b.id AS neighbour_id, {sql.distance_km("a", "b")} AS distance_km
    FROM located a
    JOIN located b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05 AND a.id <> b.id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id)::INT AS place,
       neighbour_id, distance_km
FROM pairs WHERE distance_km <= 5 QUALIFY place <= 3
"""


def nearest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's three nearest neighbours within 5 km."""
    return find_nearest_neighbours(
        _load_geocoded_listings(spark, data_dir), count=3, within_km=5.0
    )


FAR_FROM_CITY_SQL = f"""
WITH {sql.GEOCODED_CTE},
centres AS (
    SELECT unnest(list(id)) AS id, {_MEDIAN_COORDINATES_SQL}
    FROM located WHERE city <> '' GROUP BY country, state_province, city HAVING count(*) >= 5
)
SELECT id, c.latitude AS centre_latitude, c.longitude AS centre_longitude,
       {sql.distance_km("l", "c")} AS distance_km
FROM located l JOIN centres c USING (id) WHERE distance_km > 100
"""


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings over 100 km from their city's median, e.g. swapped or negated coordinates."""
    return places.find_location_outliers(load(spark, data_dir, "listings"))


REPAIRED_COORDINATES_SQL = f"""
WITH {sql.GEOCODED_CTE},
centres AS (
    SELECT [country, state_province, city] AS place, {_MEDIAN_COORDINATES_SQL}
    FROM located WHERE city <> '' GROUP BY place HAVING count(*) >= 5
),
well_placed AS (
    SELECT id FROM located l JOIN centres c ON place = [country, state_province, city]
    WHERE {sql.distance_km("l", "c")} <= 100
),
readings AS (
    SELECT id, [country, state_province, city] AS place,
           unnest(['swapped', 'latitude_negated', 'longitude_negated', 'both_negated']) AS mix_up,
           unnest([l.longitude, -l.latitude, l.latitude, -l.latitude]) AS latitude,
           unnest([l.latitude, l.longitude, -l.longitude, -l.longitude]) AS longitude
    FROM listings l ANTI JOIN well_placed USING (id) WHERE id IS NOT NULL
)
SELECT id, mix_up, r.latitude, r.longitude, {sql.distance_km("r", "c")} AS distance_km
FROM (SELECT * FROM readings WHERE {sql.HAS_COORDINATES}) r JOIN centres c USING (place)
WHERE distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, mix_up) = 1
"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected coordinates for listings whose coordinates were swapped or negated."""
    return places.repair_coordinates(load(spark, data_dir, "listings"))


FILLED_COORDINATES_SQL = f"""
WITH {sql.GEOCODED_CTE},
donors AS (SELECT * FROM located WHERE country <> '' AND city <> ''),
postal_areas AS (
    SELECT country, city, postal_code, {_MEDIAN_COORDINATES_SQL}
    FROM donors WHERE postal_code <> '' GROUP BY 1, 2, 3
),
cities AS (
    SELECT country, state_province, city, {_MEDIAN_COORDINATES_SQL}
    FROM donors WHERE state_province <> '' GROUP BY 1, 2, 3
)
SELECT id, latitude, longitude, 'own' AS source FROM located
UNION ALL
SELECT id, coalesce(p.latitude, c.latitude), coalesce(p.longitude, c.longitude),
       CASE WHEN p.latitude IS NOT NULL THEN 'postal_code'
            WHEN c.latitude IS NOT NULL THEN 'city' ELSE 'none' END
FROM (SELECT * FROM listings WHERE id IS NOT NULL AND NOT {sql.HAS_COORDINATES})
LEFT JOIN postal_areas p USING (country, city, postal_code)
LEFT JOIN cities c USING (country, state_province, city)
"""


def coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's coordinates, imputing missing ones with the postal code or city median."""
    return places.backfill_coordinates(load(spark, data_dir, "listings"))


DISTRICTS_SQL = f"""
WITH RECURSIVE {sql.GEOCODED_CTE},
near AS (
    SELECT a.id, b.id AS other
    FROM located a
    JOIN located b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005 AND a.id <> b.id
    WHERE {sql.distance_km("a", "b")} <= 0.5
),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 3),
reach(id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT other, origin FROM reach JOIN near USING (id)
    WHERE origin < other AND other IN (FROM cores)
),
clusters AS (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id),
borders AS (
    SELECT other AS id, min(cluster_id) AS cluster_id FROM near JOIN clusters USING (id) GROUP BY 1
)
SELECT id,
       CASE WHEN c.cluster_id IS NOT NULL THEN 'core' WHEN b.cluster_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS role,
       coalesce(c.cluster_id, b.cluster_id) AS cluster_id
FROM located LEFT JOIN clusters c USING (id) LEFT JOIN borders b USING (id)
"""


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings with DBSCAN, where core points have at least three neighbours within 500 m."""
    return density.find_density_clusters(
        _load_geocoded_listings(spark, data_dir), radius_km=0.5, min_others=3
    )


def compact_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into 32 compact geographic regions, regardless of their country field."""
    return cluster_into_regions(_load_geocoded_listings(spark, data_dir), regions=32)


def _load_geocoded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.located(load(spark, data_dir, "listings"))

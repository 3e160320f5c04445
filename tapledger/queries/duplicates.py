"""Entity resolution queries that find businesses listed under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.analytics import duplicates
from tapledger.queries import sql_parts as sql
from tapledger.sources.datasets import load


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: names within an edit distance of two in the same postal area."""
    return duplicates.find_similar_names(load(spark, data_dir, "listings"))


LINKED_LISTINGS_SQL = f"""
WITH RECURSIVE keys AS (
    SELECT id, [digits] AS key
    FROM (SELECT id, {sql.PHONE_DIGITS} AS digits FROM listings) WHERE digits IS NOT NULL
    UNION ALL
    SELECT id, [lower(country), lower(city), lower(address_1)]
    FROM listings WHERE country <> '' AND city <> '' AND address_1 <> ''
),
links AS (SELECT a.id, b.id AS other FROM keys a JOIN keys b ON a.key = b.key AND a.id <> b.id),
reach(id, origin) AS (
    SELECT id, id FROM listings WHERE id IS NOT NULL
    UNION SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id)
"""


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into businesses by shared phone number or address."""
    return duplicates.cluster_entities(load(spark, data_dir, "listings"))

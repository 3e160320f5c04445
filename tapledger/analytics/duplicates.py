"""Entity resolution for businesses listed under multiple ids, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.contacts import phone_digits
from tapledger.operators.components import connected_components
from tapledger.operators.edit_join import find_similar_pairs
from tapledger.operators.skew import lookup_join
from tapledger.session import checkpoint


def find_similar_names(listings: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find listing pairs in the same postal area with lowercased names within ``max_edits``."""
    candidates = listings.filter(
        "id IS NOT NULL AND name != '' AND country != '' AND postal_code != ''"
    )
    normalized = candidates.withColumn("name", F.lower("name"))
    return find_similar_pairs(normalized, ["country", "postal_code"], "name", max_edits)


def cluster_entities(listings: DataFrame) -> DataFrame:
    """Cluster listings that are transitively connected by shared phone numbers or addresses.

    Returns ``id``, ``cluster_id`` (the cluster's smallest id) and ``cluster_size``.
    """
    listings = listings.dropna(subset="id")
    address_key = F.expr(
        "if(country != '' AND city != '' AND address_1 != '',"
        " to_json(array(lower(country), lower(city), lower(address_1))), null)"
    )
    match_keys = listings.select(
        "id", F.explode(F.array(phone_digits("phone"), address_key)).alias("key")
    )
    match_keys = checkpoint(match_keys.dropna(subset="key"))

    # Link each listing to the smallest id with the same key, so each needs only one edge per key.
    key_stats = match_keys.groupBy("key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("holders")
    )
    edges = lookup_join(match_keys, key_stats.filter("holders > 1"), ["key"]).select(
        "id", "first_id"
    )
    members = connected_components(edges).toDF("id", "component")

    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(members, clusters, ["component"])
    return (
        listings.select("id")
        .join(assignments, "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )

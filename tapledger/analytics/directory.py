"""Reports on published listings. Values are compared exactly as stored unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions import addresses
from tapledger.functions.contacts import phone_digits, postal_key, website_host
from tapledger.functions.geo import has_position
from tapledger.functions.text import empty_to_null, is_filled
from tapledger.operators.ranking import top_per_group
from tapledger.operators.reports import count_by
from tapledger.operators.skew import lookup_join
from tapledger.schema import CITY_KEY
from tapledger.session import checkpoint

# Location hierarchy. Each level groups by one more CITY_KEY column than the previous one.
LOCATION_LEVELS = ("world", "country", "state", "city")


def rollup_by_location(listings: DataFrame) -> DataFrame:
    """Count listings per type, and across ``all_types``, at each of the :data:`LOCATION_LEVELS`."""
    # Pre-aggregate, because grouping sets replicate their input once per set.
    base_counts = count_by(listings, *CITY_KEY, "brewery_type")
    grouping_sets = [
        [*CITY_KEY[:depth], *type_columns]
        for depth in range(len(LOCATION_LEVELS))
        for type_columns in ([], ["brewery_type"])
    ]
    depth = len(CITY_KEY) - sum(F.grouping(column).cast("int") for column in CITY_KEY)
    return (
        base_counts.groupingSets(grouping_sets, *CITY_KEY, "brewery_type")
        .agg(
            F.get(F.lit(list(LOCATION_LEVELS)), depth).alias("level"),
            (F.grouping("brewery_type") == 1).alias("all_types"),
            F.sum("count").alias("count"),
        )
        .select("level", *CITY_KEY, "all_types", "brewery_type", "count")
    )


def compute_type_distribution(listings: DataFrame) -> DataFrame:
    """Compute each type's ``share`` per country and its ``lift`` over the type's global share."""
    counts = checkpoint(count_by(listings, "country", "brewery_type"))
    with_totals = counts.withColumn("all_rows", counts.agg(F.sum("count")).scalar())
    for key in ("country", "brewery_type"):
        totals = counts.groupBy(F.col(key).alias("key")).agg(
            F.sum("count").alias(f"{key}_rows")
        )
        with_totals = with_totals.join(totals, F.expr(f"{key} <=> key")).drop("key")
    return with_totals.selectExpr(
        *counts.columns,
        "count / country_rows AS share",
        "(count / country_rows) / (brewery_type_rows / all_rows) AS lift",
    )


def top_cities(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return each country's top cities by listing count, with their share of its city listings."""
    cities = checkpoint(
        count_by(listings.filter("country != '' AND city != ''"), *CITY_KEY)
    )
    totals = cities.groupBy("country").agg(F.sum("count").alias("total"))
    top = top_per_group(
        cities, ["country"], [F.desc("count"), "city", "state_province"], limit
    )
    return top.join(totals, "country").selectExpr(
        "country", "place", "state_province", "city", "count", "count / total AS share"
    )


def count_by_standard_country(
    listings: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Count listings per standard country, or per normalized spelling if not in ``country_names``.

    Normalization trims spaces, tabs and non-breaking spaces, and lowercases the value. Listings are
    aggregated first, so each distinct spelling is normalized and looked up only once.
    """
    return (
        count_by(listings, "country")
        .select(F.col("country").alias("as_stored"), _normalized_country(), "count")
        .join(country_names, "spelling", "left")
        .groupBy(
            F.isnotnull("country").alias("matched"),
            F.coalesce("country", "spelling").alias("country"),
        )
        .agg(F.sum("count").alias("count"), F.count("as_stored").alias("spellings"))
    )


def suggest_countries(listings: DataFrame, country_names: DataFrame) -> DataFrame:
    """Suggest the most likely standard country for each spelling missing from ``country_names``.

    Each unmatched listing votes for the most common country among matched listings with the same
    state and city. Unlike edit distance, this also resolves codes and nicknames. ``agreeing`` is
    the number of the spelling's ``listings`` that voted for ``suggested_country``, which is null
    if there are no votes.
    """
    city_columns = ["state_province", "city"]
    counts = count_by(
        listings.select(_normalized_country(), *city_columns), "spelling", *city_columns
    )
    counts = checkpoint(lookup_join(counts, country_names, ["spelling"], "left"))

    matched = counts.filter(
        "country IS NOT NULL AND state_province != '' AND city != ''"
    )
    votes = matched.groupBy(*city_columns, "country").agg(F.sum("count").alias("votes"))
    country_by_city = top_per_group(
        votes, city_columns, [F.desc("votes"), "country"], 1
    ).select(*city_columns, "country")

    unmatched = counts.filter("country IS NULL AND spelling IS NOT NULL").drop(
        "country"
    )
    suggestion_sql = "min(if(country IS NULL, null, struct(-count, country))).country AS suggested_country"
    return (
        lookup_join(unmatched, country_by_city, city_columns, "left")
        .groupBy("spelling", "country")
        .agg(F.sum("count").alias("count"))
        .groupBy("spelling")
        .agg(
            F.expr(suggestion_sql),
            F.sum("count").alias("listings"),
            F.expr("max(if(country IS NULL, 0, count)) AS agreeing"),
        )
    )


def normalize_contacts(listings: DataFrame) -> DataFrame:
    """Normalize each listing's phone, website and postal code for matching."""
    return listings.dropna(subset="id").select(
        "id",
        phone_digits("phone").alias("phone_digits"),
        website_host("website_url").alias("website_host"),
        postal_key("postal_code").alias("postal_key"),
    )


def standardize_addresses(listings: DataFrame) -> DataFrame:
    """Parse each address into ``house_number``, ``street`` and ``unit``, plus a combined line.

    The standard form is upper case, without accents, punctuation or abbreviations, so equivalent
    addresses compare equal. The street comes from ``address_1``, or from ``street`` if that is
    blank; the unit may be in any address line.
    """
    first_line = F.coalesce(empty_to_null(F.trim("address_1")), "street")
    other_lines = empty_to_null(F.concat_ws(" ", "address_2", "address_3"))
    lines = listings.dropna(subset="id").select(
        "id",
        addresses.normalize_address_line(first_line).alias("first"),
        addresses.normalize_address_line(other_lines).alias("others"),
    )
    units = lines.select(
        "id",
        F.coalesce(addresses.unit("first"), addresses.unit("others")).alias("unit"),
        addresses.remove_units("first").alias("line"),
    )
    parts = units.withColumn("words", addresses.extract_street_words("line")).select(
        "id",
        F.upper(addresses.house_number("line")).alias("house_number"),
        F.upper(addresses.street(F.col("words"))).alias("street"),
        F.upper("unit").alias("unit"),
    )
    street_address = empty_to_null(F.concat_ws(" ", "house_number", "street"))
    return parts.withColumn(
        "standard_address", empty_to_null(F.concat_ws(", ", street_address, "unit"))
    )


def find_shared_websites(listings: DataFrame) -> DataFrame:
    """Find website hosts shared by multiple listings, and count their countries and cities."""
    host_locations = listings.select(
        website_host("website_url").alias("website_host"), *CITY_KEY
    )
    return (
        count_by(host_locations, "website_host", *CITY_KEY)
        .groupBy("website_host")
        .agg(
            F.sum("count").alias("listings"),
            F.count_distinct("country").alias("countries"),
            F.count("city").alias("cities"),
        )
        .filter("listings >= 2 AND website_host IS NOT NULL")
    )


def compute_completeness(listings: DataFrame) -> DataFrame:
    """Compute per-country fill rates for address, phone, website, coordinates and all four."""
    checks = {
        "address": is_filled(F.trim("address_1")),
        "phone": is_filled(F.trim("phone")),
        "website": is_filled(F.trim("website_url")),
        "coordinates": has_position(),
    }
    checks["complete"] = F.least(*checks.values())
    row_count = F.count("*")
    return listings.groupBy("country").agg(
        row_count.alias("listings"),
        *(
            (F.count_if(check) / row_count).alias(f"{name}_share")
            for name, check in checks.items()
        ),
    )


def sample_per_country(listings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Take a stratified sample of ``size`` listings per country, with a sampling ``weight``.

    Rows are selected by a seeded hash of the id, so the sample does not depend on row order or
    file layout.
    """
    candidates = listings.dropna(subset="id").select("id", "country")
    id_hash = F.xxhash64(F.lit(seed).cast("bigint"), "id")
    stratum_sizes = count_by(candidates, "country").toDF("stratum", "country_listings")
    return (
        top_per_group(candidates, ["country"], [id_hash, "id"], size)
        .join(stratum_sizes, F.expr("country <=> stratum"))
        .selectExpr(
            "id",
            "country",
            "country_listings",
            f"country_listings / least(country_listings, {size}) AS weight",
        )
    )


def _normalized_country() -> Column:
    return empty_to_null(F.lower(F.btrim("country", F.lit(" \t\u00a0")))).alias(
        "spelling"
    )

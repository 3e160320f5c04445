"""Geospatial reports on published listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.geo import distance_km, has_position
from tapledger.functions.text import is_filled
from tapledger.operators.quantiles import exact_percentiles
from tapledger.operators.ranking import top_per_group
from tapledger.operators.reports import count_by
from tapledger.operators.skew import lookup_join
from tapledger.schema import CITY_KEY, COORDINATES
from tapledger.session import checkpoint

# Areas used to backfill missing coordinates, in priority order, mapped to their key columns.
BACKFILL_AREAS = {"postal_code": ("country", "city", "postal_code"), "city": CITY_KEY}

# Common coordinate entry errors, mapped to SQL for the corrected (latitude, longitude).
COORDINATE_CORRECTIONS = {
    "swapped": ("longitude", "latitude"),
    "latitude_negated": ("-latitude", "longitude"),
    "longitude_negated": ("latitude", "-longitude"),
    "both_negated": ("-latitude", "-longitude"),
}


def located(listings: DataFrame) -> DataFrame:
    """Return the listings that have an id and valid coordinates."""
    return listings.filter(F.isnotnull("id") & has_position())


def compute_grid_density(
    listings: DataFrame, resolutions: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return each grid cell's listing count and top type, at ``resolutions`` cells per degree."""
    cell_key = ["cells_per_degree", "cell_y", "cell_x"]
    binned = (
        located(listings)
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .selectExpr(
            "cells_per_degree",
            "int(floor(latitude * cells_per_degree)) AS cell_y",
            "int(floor(longitude * cells_per_degree)) AS cell_x",
            "brewery_type",
        )
    )
    top_type_sql = (
        "min(if(brewery_type IS NULL, null, struct(-count, brewery_type))).brewery_type"
    )
    return (
        count_by(binned, *cell_key, "brewery_type")
        .groupBy(*cell_key)
        .agg(F.sum("count").alias("count"), F.expr(top_type_sql).alias("top_type"))
    )


def compute_area_centres(points: DataFrame) -> DataFrame:
    """Compute each ``area``'s point ``count`` and lower median per axis as ``centre_<axis>``."""
    unpivoted = points.unpivot("area", list(COORDINATES), "axis", "degrees")
    medians = exact_percentiles(
        checkpoint(count_by(unpivoted, "area", "axis", "degrees")),
        ["area", "axis"],
        "degrees",
        {"median": 50},
    )
    centre_exprs = (
        f"max(if(axis = '{axis}', median, null)) AS centre_{axis}"
        for axis in COORDINATES
    )
    return medians.groupBy("area").agg(
        F.max("count").alias("count"), *map(F.expr, centre_exprs)
    )


def find_location_outliers(
    listings: DataFrame, threshold_km: float = 100, min_listings: int = 5
) -> DataFrame:
    """Find listings more than ``threshold_km`` from their city's median position.

    Only cities with at least ``min_listings`` valid positions are checked.
    """
    return (
        _with_city_centre(located(listings), min_listings)
        .select(
            "id",
            "centre_latitude",
            "centre_longitude",
            _km_from_centre().alias("distance_km"),
        )
        .filter(F.col("distance_km") > threshold_km)
    )


def repair_coordinates(
    listings: DataFrame, threshold_km: float = 100, min_listings: int = 5
) -> DataFrame:
    """Propose corrected coordinates for misplaced listings using :data:`COORDINATE_CORRECTIONS`.

    A listing qualifies if its position is invalid or more than ``threshold_km`` from its city's
    median, and a correction brings it within that distance. The nearest candidate is returned.
    """
    misplaced = _with_city_centre(listings.dropna(subset="id"), min_listings).filter(
        ~has_position() | (_km_from_centre() > threshold_km)
    )
    corrections_sql = ", ".join(
        f"'{name}', {lat}, {lon}" for name, (lat, lon) in COORDINATE_CORRECTIONS.items()
    )
    candidates = misplaced.selectExpr(
        "id",
        "centre_latitude",
        "centre_longitude",
        f"stack({len(COORDINATE_CORRECTIONS)}, {corrections_sql}) AS (mix_up, latitude, longitude)",
    )
    valid_candidates = (
        candidates.filter(has_position())
        .select(
            "id",
            "mix_up",
            "latitude",
            "longitude",
            _km_from_centre().alias("distance_km"),
        )
        .filter(F.col("distance_km") <= threshold_km)
    )
    return top_per_group(valid_candidates, ["id"], ["distance_km", "mix_up"], 1).drop(
        "place"
    )


def backfill_coordinates(listings: DataFrame) -> DataFrame:
    """Backfill missing or invalid coordinates from the first :data:`BACKFILL_AREAS` with a median.

    ``source`` is ``own`` (original coordinates), the area's name or ``none``. Backfilled
    coordinates are never used to backfill other listings.
    """
    area_structs = (
        F.struct(
            F.lit(priority).alias("choice"),
            F.lit(source).alias("source"),
            F.when(F.least(*map(is_filled, fields)), _area_join_key(fields)).alias(
                "area"
            ),
        )
        for priority, (source, fields) in enumerate(BACKFILL_AREAS.items())
    )
    listing_areas = listings.dropna(subset="id").select(
        "id", *COORDINATES, F.inline(F.array(*area_structs))
    )
    centres = compute_area_centres(
        listing_areas.filter(has_position() & F.isnotnull("area"))
    )

    candidate_sql = "struct(choice, centre_latitude, centre_longitude, source)"
    backfilled = (
        lookup_join(listing_areas.filter(~has_position()), centres, ["area"], "left")
        .groupBy("id")
        .agg(F.expr(f"min(if(centre_latitude IS NULL, null, {candidate_sql})) AS best"))
        .selectExpr(
            "id",
            "best.centre_latitude",
            "best.centre_longitude",
            "coalesce(best.source, 'none')",
        )
    )
    existing = located(listings).selectExpr(
        "id", "latitude", "longitude", "'own' AS source"
    )
    return existing.union(backfilled)


def _with_city_centre(listings: DataFrame, min_listings: int) -> DataFrame:
    """Join listings to their city's centre, for cities with at least ``min_listings`` positions."""
    city_listings = listings.filter("city != ''")
    points = city_listings.select(
        "id", _area_join_key(CITY_KEY).alias("area"), *COORDINATES
    )
    centres = compute_area_centres(points.filter(has_position())).filter(
        F.col("count") >= min_listings
    )
    return lookup_join(points, centres, ["area"])


def _km_from_centre() -> Column:
    return distance_km("latitude", "longitude", "centre_latitude", "centre_longitude")


def _area_join_key(fields: Sequence[str]) -> Column:
    """Hash the field names and values into a join key that sorts much faster than the fields."""
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(fields)})), 224))")

"""Coordinates and distances on a spherical Earth. Arguments are column names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Maximum absolute value of each coordinate, in degrees.
COORDINATE_LIMITS = {"longitude": 180, "latitude": 90}

# Patterns for plain decimal numbers, and for NaN or infinity literals.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
NOT_FINITE_PATTERN = r"(?i)\A\s*+(?:nan|[+-]?+inf(?:inity)?+)\s*+\z"

AXES = ("x", "y", "z")


def is_valid_coordinate(coordinate: str) -> Column:
    """Return true if ``longitude`` or ``latitude`` (string or numeric) is in range; never null."""
    limit = COORDINATE_LIMITS[coordinate]
    return F.expr(f"coalesce(abs(try_cast({coordinate} AS double)) <= {limit}, false)")


def has_position(prefix: str = "") -> Column:
    """Return true if both coordinates are in range and not the (0, 0) placeholder; never null."""
    range_checks = (
        f"abs({prefix}{name}) <= {limit}" for name, limit in COORDINATE_LIMITS.items()
    )
    not_origin = " OR ".join(f"{prefix}{name} != 0" for name in COORDINATE_LIMITS)
    return F.expr(f"coalesce({' AND '.join(range_checks)} AND ({not_origin}), false)")


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the haversine great-circle distance, which is numerically stable for nearby points."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2) "
        f"+ cos(radians({latitude})) * cos(radians({other_latitude})) "
        f"* pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin(least(sqrt({haversine}), 1))")


def canonical_longitude() -> Column:
    """Normalize ``longitude`` to -180 on the antimeridian and to 0 at the poles."""
    return F.expr("if(abs(latitude) = 90, 0D, if(longitude = 180, -180D, longitude))")


def to_cartesian(radius: float = EARTH_RADIUS_KM) -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to x, y, z to avoid antimeridian and pole edge cases."""
    parallel_radius = f"{radius}D * cos(radians(latitude))"
    return {
        "x": F.expr(f"{parallel_radius} * cos(radians(longitude))"),
        "y": F.expr(f"{parallel_radius} * sin(radians(longitude))"),
        "z": F.expr(f"{radius}D * sin(radians(latitude))"),
    }


def squared_distance_sql(a: str, b: str) -> str:
    """Build SQL for the squared Euclidean distance between two structs of x, y and z."""
    deltas = (f"double({a}.{axis} - {b}.{axis})" for axis in AXES)
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def chord_km(arc_km: float) -> float:
    """Return the chord length between two points that are ``arc_km`` apart on the surface."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )

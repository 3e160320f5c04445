"""Exact k-nearest-neighbour search on the sphere, for points with highly skewed density.

No single grid resolution suits both urban and rural areas: cells would hold either thousands of
points or none. Each point therefore first derives an upper bound on its search radius from the
adjacent points on a Z-order curve. It then searches only that radius, in a grid with a matching
cell size, so it is compared with a few dozen candidates regardless of local density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    canonical_longitude,
    to_cartesian,
    distance_km,
    squared_distance_sql,
)
from tapledger.operators.ranking import top_per_group
from tapledger.operators.skew import lookup_join, salted_join
from tapledger.session import checkpoint

_COORDINATE_COLUMNS = ["latitude", "longitude"]

# Candidate search uses integer millimetres; the tolerance covers the rounding error.
_MM_PER_KM = 1_000_000
_TOLERANCE_MM = 8
_Z_ORDER_WORD_BITS = 17


def find_nearest_neighbours(
    points: DataFrame, count: int, within_km: float
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours within ``within_km``, breaking ties by id.

    ``points`` must have a unique ``id`` and a valid ``latitude`` and ``longitude``. The result has
    ``id``, ``place`` (the 1-based rank), ``neighbour_id`` and ``distance_km``.
    """
    points = points.select("id", "latitude", canonical_longitude().alias("longitude"))
    # Among points with identical coordinates, only the first count + 1 by id can be neighbours.
    eligible_points = top_per_group(points, _COORDINATE_COLUMNS, ["id"], count + 1)
    search_points = checkpoint(_with_search_radius(eligible_points, count, within_km))

    distance = distance_km(
        "latitude", "longitude", "neighbour_latitude", "neighbour_longitude"
    )
    candidates = _find_candidates(search_points, within_km).select(
        "id", "neighbour_id", distance.alias("distance_km")
    )
    candidates = candidates.filter(F.col("distance_km") <= within_km)
    nearest = top_per_group(candidates, ["id"], ["distance_km", "neighbour_id"], count)
    neighbours = nearest.unionByName(
        _find_colocated_neighbours(points, search_points, count)
    )
    return neighbours.select("id", "place", "neighbour_id", "distance_km")


def _with_search_radius(points: DataFrame, count: int, within_km: float) -> DataFrame:
    """Add the position ``at`` and a ``radius`` covering the ``count`` nearest points, in millimetres."""
    coordinates = to_cartesian(EARTH_RADIUS_KM * _MM_PER_KM)
    cartesian_points = points.withColumn(
        "at", F.struct(*(F.floor(coordinates[a]).alias(a) for a in AXES))
    )
    sort_keys = ["curve_high", "curve_low", "id"]
    # Any `count` other points give a valid upper bound, so the curve can be partitioned anywhere.
    sorted_points = (
        cartesian_points.withColumns(
            {"curve_high": _z_order(word=1), "curve_low": _z_order(word=0)}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("stretch", F.shiftright(F.monotonically_increasing_id(), 12))
    )
    window = Window.partitionBy("stretch").orderBy(*sort_keys)
    offsets = [offset for offset in range(-count, count + 1) if offset]
    adjacent_columns = {
        f"beside_{n}": F.lag("at", offset).over(window)
        for n, offset in enumerate(offsets)
    }
    squared_distances = ", ".join(
        f"coalesce({squared_distance_sql('at', name)}, double('inf'))"
        for name in adjacent_columns
    )
    upper_bound = f"least(sqrt(sort_array(array({squared_distances}))[{count - 1}]), {within_km * _MM_PER_KM})"
    return sorted_points.withColumns(adjacent_columns).selectExpr(
        *points.columns, "at", f"ceil({upper_bound}) + {_TOLERANCE_MM} AS radius"
    )


def _z_order(word: int) -> Column:
    """Return one word of the Z-order (Morton) code by interleaving bits of x, y and z.

    Parsing a binary string as octal spaces its digits three bits apart.
    """
    offset = 2 ** (2 * _Z_ORDER_WORD_BITS - 1)
    mask = 2**_Z_ORDER_WORD_BITS - 1
    bits = (
        f"shiftright(at.{a} + {offset}, {word * _Z_ORDER_WORD_BITS}) & {mask}"
        for a in AXES
    )
    spread_bits = (
        f"bigint(conv(bin({axis_bits}), 8, 10)) * {2**n}"
        for n, axis_bits in enumerate(bits)
    )
    return F.expr(" + ".join(spread_bits))


def _find_candidates(search_points: DataFrame, within_km: float) -> DataFrame:
    """Pair each point with every other point inside its search radius.

    Cells at grid ``level`` are ``2 ** level`` wide, and only even levels are used. Each point probes
    the finest grid whose cells are at least as wide as its search diameter, so at most eight cells.
    Points are indexed only at the levels probed within their ``district`` (coarsest-level cell).
    """
    coarsest_level = _grid_level_sql(
        f"ceil({within_km * _MM_PER_KM}) + {_TOLERANCE_MM}"
    )

    probes = search_points.withColumn("level", F.expr(_grid_level_sql("radius")))
    for axis in AXES:
        first, last = (f"shiftright(at.{axis} {sign} radius, level)" for sign in "-+")
        probes = probes.withColumn(axis, F.expr(f"explode(sequence({first}, {last}))"))
    probes = probes.withColumns(
        {
            "cell": _cell_key("", "0", "level"),
            "district": _cell_key("", f"{coarsest_level} - level", "0"),
        }
    )

    candidates = search_points.selectExpr(
        *(
            f"{column} AS neighbour_{column}"
            for column in ("id", *_COORDINATE_COLUMNS, "at")
        )
    ).withColumn("district", _cell_key("neighbour_at.", coarsest_level, "0"))
    indexed_candidates = lookup_join(
        candidates, probes.select("district", "level").distinct(), ["district"]
    )
    indexed_candidates = indexed_candidates.withColumn(
        "cell", _cell_key("neighbour_at.", "level", "level")
    )
    pairs = salted_join(
        indexed_candidates.drop("district", "level"),
        probes.select("cell", "id", *_COORDINATE_COLUMNS, "at", "radius"),
        ["cell"],
    )
    within_radius = (
        f"{squared_distance_sql('at', 'neighbour_at')} <= double(radius) * radius"
    )
    return pairs.filter(f"{within_radius} AND id != neighbour_id")


def _grid_level_sql(radius: str) -> str:
    """Build SQL for the smallest even level whose cells are wider than twice ``radius``."""
    return f"(int(ceil(log2(2 * ({radius}) + 1) / 2)) * 2)"


def _cell_key(prefix: str, shift: str, level: str) -> Column:
    """Hash ``level`` and ``<prefix>x``, y and z, right-shifted by ``shift`` bits, into a cell key."""
    indices = ", ".join(f"shiftright({prefix}{axis}, {shift})" for axis in AXES)
    return F.expr(f"xxhash64({level}, {indices})")


def _find_colocated_neighbours(
    points: DataFrame, search_points: DataFrame, count: int
) -> DataFrame:
    """Pair each point excluded from the search with the first ``count`` points at its coordinates."""
    colocated_neighbours = (
        search_points.filter(f"place = {count + 1}")
        .select(*_COORDINATE_COLUMNS, F.col("id").alias("last_leading_id"))
        .join(
            search_points.filter(f"place <= {count}").select(
                *_COORDINATE_COLUMNS, "place", "id"
            ),
            _COORDINATE_COLUMNS,
        )
        .withColumnRenamed("id", "neighbour_id")
    )
    pairs = lookup_join(points, colocated_neighbours, _COORDINATE_COLUMNS).filter(
        "id > last_leading_id"
    )
    return pairs.selectExpr("id", "place", "neighbour_id", "0D AS distance_km")

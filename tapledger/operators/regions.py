"""Spherical k-means: cluster points into compact regions with centres on the sphere.

MLlib's k-means guarantees neither non-empty clusters nor a result close to convergence, so the
iterations are implemented here. Each is a single aggregation that returns one row per region.
Initial centres are fitted to a coarse grid summary, which usually leaves one or two iterations.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.geo import AXES, canonical_longitude, to_cartesian
from tapledger.session import checkpoint

# Grid cells per unit length. At this resolution the unit sphere intersects under 20,000 cells.
_SUMMARY_GRID_RESOLUTION = 32
_NUM_INITIALIZATIONS = 4
_INIT_ITERATIONS = 25
# Squared distance per point below which double precision cannot improve a centre any further.
_EPSILON = 1e-28


def cluster_into_regions(
    points_df: DataFrame, regions: int, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Return each point's ``id``, 0-based ``region``, ``centre_latitude`` and ``centre_longitude``.

    Every point is assigned to its nearest centre, and no region is empty. The result has fewer
    than ``regions`` regions only if there are fewer distinct points.

    Args:
        tolerance: Convergence threshold. Stop once moving every centre to its cluster mean would
            reduce the sum of squared distances by no more than this fraction.
    """
    points_df = points_df.withColumn("longitude", canonical_longitude())
    vectors_df = checkpoint(
        points_df.withColumns(to_cartesian(radius=1.0)).select("id", *AXES)
    )
    centres = _initialize_centres(vectors_df, regions, np.random.default_rng(seed))
    if len(centres):
        centres = _run_kmeans(vectors_df, centres, regions, tolerance)

    x, y, z = centres.T
    degrees = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    latitudes, longitudes = (
        F.get(_double_array(map(_double_literal, values)), "region")
        for values in degrees
    )
    return _assign_regions(vectors_df, centres).select(
        "id",
        "region",
        latitudes.alias("centre_latitude"),
        longitudes.alias("centre_longitude"),
    )


def _run_kmeans(
    vectors_df: DataFrame, centres: np.ndarray, regions: int, tolerance: float
) -> np.ndarray:
    """Run Lloyd iterations until convergence, splitting regions while there are too few."""
    while True:
        assigned_df = _assign_regions(vectors_df, centres)
        region_stats_df = assigned_df.groupBy("region").agg(
            F.count("*").alias("size"),
            F.sum("cost").alias("cost"),
            F.array(*map(F.sum, AXES)).alias("vector_sum"),
        )
        region_stats = sorted(region_stats_df.collect())

        num_missing = regions - len(region_stats)
        split_seeds = _find_split_seeds(assigned_df, num_missing) if num_missing else {}
        retained_centres = centres[
            [row.region for row in region_stats if row.region not in split_seeds]
        ]
        if split_seeds:
            centres = np.vstack([retained_centres, *split_seeds.values()])
            continue

        sums = np.array([row.vector_sum for row in region_stats])
        means = _normalize_vectors(sums, retained_centres)
        cost_reduction = np.linalg.norm(sums, axis=1) @ np.square(
            means - retained_centres
        ).sum(axis=1)
        if cost_reduction <= sum(
            tolerance * row.cost + _EPSILON * row.size for row in region_stats
        ):
            return retained_centres
        centres = means


def _assign_regions(vectors_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest ``region`` and the squared distance to its centre as ``cost``."""

    def squared_distance_sql(centre: np.ndarray) -> str:
        diffs = (
            f"({axis} - {_double_literal(value)})"
            for axis, value in zip(AXES, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return vectors_df.withColumn(
        "costs", _double_array(map(squared_distance_sql, centres))
    ).selectExpr(
        *vectors_df.columns,
        "array_min(costs) AS cost",
        "int(array_position(costs, array_min(costs))) - 1 AS region",
    )


def _find_split_seeds(assigned_df: DataFrame, max_splits: int) -> dict[int, np.ndarray]:
    """Return two distinct seed points for each of the highest-cost regions that can be split."""
    point = F.struct(*AXES)
    bounds_df = assigned_df.groupBy("region").agg(
        F.min(point).alias("low"),
        F.max(point).alias("high"),
        F.sum("cost").alias("cost"),
    )
    regions_to_split = (
        bounds_df.filter("low != high")
        .orderBy(F.desc("cost"), "region")
        .take(max_splits)
    )
    return {row.region: np.array([row.low, row.high]) for row in regions_to_split}


def _initialize_centres(
    vectors_df: DataFrame, regions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the best of several k-means++ fits to the vector sums of the grid cells."""
    cell_keys = [F.floor(F.col(axis) * _SUMMARY_GRID_RESOLUTION) for axis in AXES]
    summary = vectors_df.groupBy(*cell_keys).agg(*map(F.sum, AXES)).collect()
    if not summary:
        return np.empty((0, len(AXES)))
    sums = np.array(sorted(summary))[:, len(cell_keys) :]
    fits = [
        _fit_grid_summary(sums, min(regions, len(sums)), rng)
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    return max(fits, key=lambda centres: (sums @ centres.T).max(axis=1).sum())


def _fit_grid_summary(
    sums: np.ndarray, regions: int, rng: np.random.Generator
) -> np.ndarray:
    weights = np.linalg.norm(sums, axis=1)
    cells = sums / weights[:, None]
    seeds, sq_distances = [], np.full(len(cells), 4.0)
    while len(seeds) < regions and sq_distances.any():
        seeds.append(
            cells[
                rng.choice(
                    len(cells), p=weights * sq_distances / (weights @ sq_distances)
                )
            ]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(cells - seeds[-1]).sum(axis=1)
        )

    centres = np.array(seeds)
    for _ in range(_INIT_ITERATIONS):
        cluster_sums = np.zeros_like(centres)
        np.add.at(cluster_sums, (cells @ centres.T).argmax(axis=1), sums)
        centres = _normalize_vectors(cluster_sums, centres)
    return centres


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _double_array(elements: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(elements)}) AS array<double>)")

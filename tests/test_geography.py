"""Tests for nearest neighbours, density clusters and regions against brute-force references."""

import random

import numpy as np
import pytest

from tapledger.operators.density import find_density_clusters
from tapledger.operators.neighbours import find_nearest_neighbours
from tapledger.operators.regions import cluster_into_regions
from tapledger.queries.places import compact_regions
from tests.comparison import assert_rows_equal
from tests.plain_python import distance_km, find_connected_components
from tests.tables import make_df_from_columns, read_rows

_DEGREES_PER_KM = 1 / 111.19492664


def make_points_df(spark, points):
    latitudes, longitudes = zip(*points.values(), strict=True)
    return make_df_from_columns(
        spark, id=points, latitude=latitudes, longitude=longitudes
    )


def assign_point_ids(coords):
    shuffled_ids = random.Random(0).sample(range(len(coords)), len(coords))
    return {
        f"p{n:04}": tuple(map(float, coord))
        for n, coord in zip(shuffled_ids, coords, strict=True)
    }


def make_skewed_coordinates():
    """Generate clusters centimetres to kilometres wide, plus date-line, polar and duplicate points."""
    rng = random.Random(5)
    coords = [(45, 7)] * 12 + [(-30, 100)] * 3 + [(60, -60), (60.04, -60), (60.09, -60)]
    for stddev in (1e-7, 1e-4, 3e-3, 0.02, 0.1):
        coords += [(rng.gauss(45, stddev), rng.gauss(7, stddev)) for _ in range(90)]
    coords += [(rng.gauss(0, 0.01), rng.gauss(0, 0.01) % 360 - 180) for _ in range(80)]
    return coords + [
        (rng.random() / 40 - 90, rng.uniform(-180, 180)) for _ in range(80)
    ]


@pytest.mark.parametrize(("count", "within_km"), [(3, 5.0), (1, 20_000.0)])
def test_nearest_neighbours(spark, small_tasks, count, within_km):
    points = assign_point_ids(make_skewed_coordinates())
    expected = []
    for key, coord in points.items():
        others = points.keys() - {key}
        ranked = sorted((distance_km(coord, points[other]), other) for other in others)
        expected += [
            (key, rank, other, distance)
            for rank, (distance, other) in enumerate(ranked[:count], 1)
            if distance <= within_km
        ]
    assert_rows_equal(
        find_nearest_neighbours(make_points_df(spark, points), count, within_km),
        expected,
    )


def test_equivalent_pole_and_date_line_coordinates_have_zero_distance(spark):
    points = {
        "a": (90.0, 10.0),
        "b": (90.0, -170.0),
        "c": (5.0, 180.0),
        "d": (5.0, -180.0),
    }
    assert_rows_equal(
        find_nearest_neighbours(make_points_df(spark, points), 3, 5.0),
        [
            ("a", 1, "b", 0.0),
            ("b", 1, "a", 0.0),
            ("c", 1, "d", 0.0),
            ("d", 1, "c", 0.0),
        ],
    )


def make_adjacent_clusters(longitude, gap_km):
    """Generate two dense clusters whose closest pair is ``gap_km`` apart.

    All other cross-cluster pairs are at least 2 m farther apart, so only that pair can link them.
    """
    rng = random.Random(longitude)
    offsets = [0, gap_km]
    offsets += [-rng.uniform(0.002, 0.02) for _ in range(150)]
    offsets += [gap_km + rng.uniform(0.002, 0.02) for _ in range(150)]
    return [(20 + offset * _DEGREES_PER_KM, longitude) for offset in offsets]


def test_density_clusters(spark, small_tasks):
    points = assign_point_ids(
        make_skewed_coordinates()
        + make_adjacent_clusters(30, 0.4999)
        + make_adjacent_clusters(31, 0.5001)
    )
    neighbours = {
        key: [
            other
            for other in points.keys() - {key}
            if distance_km(coord, points[other]) <= 0.5
        ]
        for key, coord in points.items()
    }
    core_ids = {key for key in points if len(neighbours[key]) >= 3}
    labels = find_connected_components(
        [(a, b) for a in core_ids for b in [a, *neighbours[a]] if b in core_ids]
    )
    expected = [(key, "core", labels[key]) for key in core_ids]
    for key in points.keys() - core_ids:
        cluster_id = min(
            (labels[other] for other in neighbours[key] if other in core_ids),
            default=None,
        )
        expected.append((key, "border" if cluster_id else "noise", cluster_id))

    assert (
        len({labels[key] for key, coord in points.items() if coord[1] in (30, 31)}) == 3
    )
    assert_rows_equal(
        find_density_clusters(make_points_df(spark, points), 0.5, 3), expected
    )


def to_unit_vectors(coords):
    latitude, longitude = np.radians(coords).T
    x, y = np.cos(latitude) * [np.cos(longitude), np.sin(longitude)]
    return np.stack([x, y, np.sin(latitude)], axis=1)


def assert_compact(result_df, points, num_regions):
    rows = result_df.collect()
    assert sorted(row.id for row in rows) == sorted(points)
    region_centres = sorted(
        {(row.region, row.centre_latitude, row.centre_longitude) for row in rows}
    )
    assert [region for region, *_ in region_centres] == list(range(num_regions))

    centres = to_unit_vectors([centre for _, *centre in region_centres])
    vectors = to_unit_vectors([points[row.id] for row in rows])
    labels = np.array([row.region for row in rows])
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    assert (
        distances[np.arange(len(rows)), labels] <= distances.min(axis=1) + 1e-9
    ).all()

    means = np.array(
        [vectors[labels == region].sum(axis=0) for region in range(num_regions)]
    )
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    cost, best_cost = (
        np.square(vectors - centroids[labels]).sum() for centroids in (centres, means)
    )
    assert best_cost >= 0.99 * cost - 1e-24


def test_compact_regions_on_sample_and_empty_tables(spark, sample_dir, empty_dir):
    points = {
        row["id"]: (row["latitude"], row["longitude"])
        for row in read_rows(sample_dir, "listings")
        if None not in (row["id"], row["latitude"], row["longitude"])
    }
    valid_points = {
        k: p
        for k, p in points.items()
        if abs(p[0]) <= 90 and abs(p[1]) <= 180 and any(p)
    }
    assert_compact(compact_regions(spark, sample_dir), valid_points, 32)
    assert compact_regions(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("places", "regions"),
    [
        (
            [(45 + n % 10 / 1000, 7 + n // 10 / 700) for n in range(100)]
            + [(-45, -173)],
            8,
        ),
        ([(1, 1)] * 20 + [(1, 1.0000001), (-1, -179), (50, 50)], 4),
        ([(90, 0), (90, 77), (3, 180), (3, -180)], 2),
    ],
    ids=["one town and its antipode", "few distinct points", "two spellings per place"],
)
def test_no_region_is_empty(spark, places, regions):
    points = assign_point_ids(places)
    assert_compact(
        cluster_into_regions(make_points_df(spark, points), 8), points, regions
    )

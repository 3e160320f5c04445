"""Exact density-based clustering (DBSCAN) on the sphere, without enumerating all neighbour pairs.

Space is partitioned into cubic cells small enough that all points in a cell are neighbours (Gan
and Tao, SIGMOD 2015). A cell with enough points is *dense*: they are all core points of one cluster
and need no neighbour search. Neighbours are counted only for the few points in each sparse cell.
Clusters are the connected components of cells; one neighbour pair suffices to link two dense cells.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.errors import TapledgerError
from tapledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    to_cartesian,
    chord_km,
    squared_distance_sql,
)
from tapledger.operators.components import connected_components
from tapledger.operators.ranking import top_per_group
from tapledger.operators.skew import lookup_join, salted_join
from tapledger.session import checkpoint, shuffle_partitions

_INDEX_BITS = 21
_SAMPLE_POINTS_PER_BOX = 16
_SUBDIVISION_FACTOR = 4
# After this many subdivisions, a box is narrower than the precision of its coordinates.
_MAX_SUBDIVISION_DEPTH = 20


def find_density_clusters(
    points: DataFrame, radius_km: float, min_others: int
) -> DataFrame:
    """Return ``id``, ``role`` and ``cluster_id`` for each point.

    ``points`` must have a unique ``id`` and valid coordinates.

    A ``core`` point has at least ``min_others`` other points within ``radius_km``. Transitively
    connected core points form a cluster, identified by its smallest core id. A ``border`` point
    neighbours at least one core point and takes the smallest of their cluster ids. All other
    points are ``noise``.
    """
    grid = _Grid(radius_km)
    cartesian_points = points.withColumns(to_cartesian()).select(
        "id", F.struct(*AXES).alias("at")
    )
    cartesian_points = cartesian_points.withColumn("cell", grid.cell("at"))
    cells = cartesian_points.groupBy("cell").agg(
        F.expr(f"count(*) > {min_others} AS dense")
    )
    grid_points = checkpoint(
        lookup_join(cartesian_points, cells.filter("dense"), ["cell"], "left").fillna(
            False
        )
    )

    neighbours = checkpoint(_find_sparse_neighbours(grid_points, grid))
    core_flags = neighbours.groupBy("id").agg(
        F.expr(f"sum(count) >= {min_others} AS crowded")
    )
    grid_points = checkpoint(
        grid_points.join(core_flags.filter("crowded"), "id", "left").selectExpr(
            "id", "at", "cell", "dense", "dense OR crowded IS NOT NULL AS core"
        )
    )
    core_points = grid_points.filter("core")
    nearby_core_cells = checkpoint(_find_nearby_core_cells(neighbours, core_points))

    sparse_edges = nearby_core_cells.join(
        core_points.select("id", "cell"), "id"
    ).select("cell", "other_cell")
    components = connected_components(
        sparse_edges.union(_link_dense_cells(grid_points.filter("dense"), grid))
    )
    clusters = checkpoint(_assign_cluster_ids(core_points, components))

    border_clusters = (
        nearby_core_cells.join(
            clusters.withColumnRenamed("cell", "other_cell"), "other_cell"
        )
        .groupBy("id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_core_points = (
        grid_points.filter("NOT core").select("id").join(border_clusters, "id", "left")
    )
    return (
        lookup_join(core_points.select("id", "cell"), clusters, ["cell"])
        .selectExpr("id", "'core' AS role", "cluster_id")
        .union(
            non_core_points.selectExpr(
                "id", "if(cluster_id IS NULL, 'noise', 'border')", "cluster_id"
            )
        )
    )


class _Grid:
    """A grid of cubic cells whose diagonal is the radius, grouped into 4 x 4 x 4 blocks.

    A point's neighbours are at most two cells away on each axis, so they span at most eight blocks.
    """

    def __init__(self, radius_km: float) -> None:
        self.side = chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
        self.squared_reach = f"{chord_km(radius_km) ** 2!r}D"
        if EARTH_RADIUS_KM >= self.side * 2 ** (_INDEX_BITS - 1):
            raise ValueError(
                f"a radius of {radius_km} km is too small to number the cells"
            )

    def index(self, point_col: str, axis: str, zoom: int = 0) -> str:
        return f"floor({point_col}.{axis} / {self.side / _SUBDIVISION_FACTOR**zoom!r}D)"

    def cell(self, point_col: str) -> Column:
        shifted_indices = (
            f"{self.index(point_col, a)} * {2 ** (n * _INDEX_BITS)}"
            for n, a in enumerate(AXES)
        )
        return F.expr(" + ".join(shifted_indices))

    def box(self, point_col: str, zoom: int) -> Column:
        """Return the key of the box containing a point after subdividing its cell ``zoom`` times."""
        return F.expr(
            f"struct({', '.join(f'{self.index(point_col, a, zoom)} AS {a}' for a in AXES)})"
        )

    def block(self, point_col: str) -> Column:
        return F.expr(
            f"xxhash64({', '.join(f'shiftright({self.index(point_col, a)}, 2)' for a in AXES)})"
        )

    def with_near_blocks(self, df: DataFrame, point_col: str) -> DataFrame:
        """Explode each row into one row per ``block`` that may contain a point near its cell."""
        for axis in AXES:
            first, last = (
                f"shiftright({self.index(point_col, axis)} {sign} 2, 2)"
                for sign in "-+"
            )
            df = df.withColumn(axis, F.expr(f"explode(sequence({first}, {last}))"))
        return df.withColumn("block", F.xxhash64(*AXES)).drop(*AXES)


def _find_sparse_neighbours(grid_points: DataFrame, grid: _Grid) -> DataFrame:
    """Find the neighbours of points in sparse cells, aggregating each dense cell to a count."""
    query_points = grid.with_near_blocks(
        grid_points.filter("NOT dense").select("id", "at"), "at"
    )
    candidates = grid_points.selectExpr(
        *(f"{name} AS other_{name}" for name in grid_points.columns)
    )
    return (
        salted_join(
            candidates.withColumn("block", grid.block("other_at")),
            query_points,
            ["block"],
        )
        .filter(
            f"{squared_distance_sql('at', 'other_at')} <= {grid.squared_reach} AND id != other_id"
        )
        .groupBy(
            "id", "other_cell", F.expr("if(other_dense, null, other_id) AS other_id")
        )
        .count()
    )


def _find_nearby_core_cells(neighbours: DataFrame, core_points: DataFrame) -> DataFrame:
    sparse_core_ids = core_points.filter("NOT dense").selectExpr("id AS other_id")
    sparse_neighbours = neighbours.join(sparse_core_ids, "other_id", "left_semi")
    dense_neighbours = neighbours.filter("other_id IS NULL")
    return dense_neighbours.unionByName(sparse_neighbours).select("id", "other_cell")


def _link_dense_cells(dense_points: DataFrame, grid: _Grid) -> DataFrame:
    """Return ``cell`` and ``other_cell`` for pairs of dense cells that contain neighbouring points.

    Boxes are compared using their bounds and a small sample of their points. A sampled pair within
    the radius links the two cells, and boxes whose bounds are farther apart than the radius are
    pruned. Only the unresolved pairs are subdivided and compared again.
    """
    boxes = checkpoint(_build_bounding_boxes(dense_points, grid, zoom=0))
    left = grid.with_near_blocks(boxes.selectExpr("struct(*) AS a"), "a.low")
    right = boxes.selectExpr("struct(*) AS b").withColumn("block", grid.block("b.low"))
    pairs = left.join(right, "block").filter("a.cell < b.cell")

    edge_dfs = []
    for zoom in range(1, _MAX_SUBDIVISION_DEPTH + 1):
        evaluated_pairs = checkpoint(_evaluate_box_pairs(pairs, grid))
        edge_dfs.append(evaluated_pairs.filter("linked").select("cell", "other_cell"))
        unresolved_pairs = evaluated_pairs.filter("NOT linked").join(
            edge_dfs[-1], ["cell", "other_cell"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        boxes_to_split = unresolved_pairs.selectExpr(
            "explode(array(box, other_box)) AS parent"
        ).distinct()
        points_with_parent = dense_points.withColumn("parent", grid.box("at", zoom - 1))
        dense_points = checkpoint(
            lookup_join(points_with_parent, boxes_to_split, ["parent"], "left_semi")
        )
        pairs = _expand_to_child_pairs(
            unresolved_pairs,
            _build_bounding_boxes(dense_points, grid, zoom),
            grid.box("low", zoom - 1),
        )
    raise TapledgerError(
        "some points lie too close to the radius to tell on which side they are"
    )


def _expand_to_child_pairs(
    unresolved_pairs: DataFrame, child_boxes: DataFrame, parent_key: Column
) -> DataFrame:
    """Expand each unresolved pair of boxes into the (small) cross product of their child boxes."""
    children_by_parent = child_boxes.select(parent_key, F.struct("*"))
    return (
        unresolved_pairs.join(children_by_parent.toDF("box", "a"), "box")
        .repartition(shuffle_partitions(child_boxes.sparkSession), "other_box")
        .join(children_by_parent.toDF("other_box", "b").hint("merge"), "other_box")
    )


def _build_bounding_boxes(grid_points: DataFrame, grid: _Grid, zoom: int) -> DataFrame:
    """Return each box's ``cell``, ``size``, bounds (``low``, ``high``) and sample (``witnesses``)."""
    group_keys = ["cell", "box"]
    box_points = grid_points.select("cell", grid.box("at", zoom).alias("box"), "at")
    low, high = (
        ", ".join(f"{agg_func}(at.{a}) AS {a}" for a in AXES)
        for agg_func in ("min", "max")
    )
    bounds = box_points.groupBy(*group_keys).agg(
        F.count("*").alias("size"),
        F.expr(f"struct({low}) AS low"),
        F.expr(f"struct({high}) AS high"),
    )
    samples = top_per_group(
        box_points, group_keys, [F.xxhash64("at")], _SAMPLE_POINTS_PER_BOX
    )
    return bounds.join(
        samples.groupBy(*group_keys).agg(F.collect_list("at").alias("witnesses")),
        group_keys,
    )


def _evaluate_box_pairs(pairs: DataFrame, grid: _Grid) -> DataFrame:
    """Return the pairs of boxes ``a`` and ``b`` that are ``linked`` or still unresolved."""
    axis_gaps = (
        f"greatest(0, a.low.{x} - b.high.{x}, b.low.{x} - a.high.{x})" for x in AXES
    )
    bounds_within_radius = (
        f"{' + '.join(f'{gap} * {gap}' for gap in axis_gaps)} <= {grid.squared_reach}"
    )
    # If all points in a box coincide, any sampled point represents the whole box.
    has_unsampled_points = (
        f"{box}.size > {_SAMPLE_POINTS_PER_BOX} AND {box}.low != {box}.high"
        for box in "ab"
    )
    points_within_radius = f"{squared_distance_sql('p', 'q')} <= {grid.squared_reach}"
    return (
        pairs.filter(bounds_within_radius)
        .selectExpr(
            "a.cell AS cell",
            "b.cell AS other_cell",
            "a.box AS box",
            "b.box AS other_box",
            f"exists(a.witnesses, p -> exists(b.witnesses, q -> {points_within_radius})) AS linked",
            f"{' OR '.join(has_unsampled_points)} AS has_more",
        )
        .filter("has_more OR linked")
    )


def _assign_cluster_ids(core_points: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``cell`` and ``cluster_id`` for each cell that contains a core point."""
    cells = (
        core_points.groupBy("cell")
        .agg(F.min("id").alias("first_id"))
        .join(components.toDF("cell", "component"), "cell", "left")
        .withColumn("component", F.coalesce("component", "cell"))
    )
    cells = checkpoint(cells)
    cluster_ids = cells.groupBy("component").agg(F.min("first_id").alias("cluster_id"))
    return lookup_join(cells, cluster_ids, ["component"]).select("cell", "cluster_id")

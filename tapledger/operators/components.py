"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the lowest-ranked of itself and its neighbours under some ordering,
until no edges remain. A new random ordering removes a constant fraction of the nodes regardless of
graph topology, so even a long chain needs only a logarithmic number of passes. Each ordering is
reused for a few passes, because a star graph fully contracts when the same one is applied twice.

Skew from high-degree nodes is handled: the minimum is aggregated map-side, and the joins are
between materialised tables, so adaptive query execution can split their hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.scratch import ScratchWorkspace, store

_PASSES_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    ``edges`` must have two non-null columns of the same type. Edge direction and duplicates are
    ignored. Each component is labelled by one of its nodes.
    """
    with ScratchWorkspace(edges.sparkSession, "components") as workspace:
        edges = workspace.store(_normalize_edges(edges))
        pass_mappings = []
        while not edges.isEmpty():
            representatives = workspace.store(
                _choose_representatives(
                    edges, len(pass_mappings) // _PASSES_PER_ORDERING
                )
            )
            edges = workspace.store(
                _normalize_edges(_contract_edges(edges, representatives))
            )
            pass_mappings.append(representatives)

        labels = (pass_mappings.pop() if pass_mappings else edges).toDF(
            "node", "component"
        )
        for representatives in reversed(pass_mappings):
            joined = representatives.join(
                labels.toDF("leader", "component"), "leader", "left"
            )
            labels = joined.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return store(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        # Edges often point to a cluster's smallest node, so seed 0 uses the natural ordering.
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", sort_key("candidate")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            representatives.toDF(endpoint, f"leader_of_{endpoint}"), endpoint
        )
    return edges.select("leader_of_a", "leader_of_b")

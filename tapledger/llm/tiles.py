"""Find connected components within groups without materialising pairs or collecting large groups.

Each group is split into blocks of bounded weight, and a task compares the members of one tile: a
single block or a pair of blocks. It returns only a spanning forest, so at most one edge per member.

1. Each block is processed independently, together with a few anchors replicated to every block of
   the group. In a group dominated by near-duplicates, almost every member connects to the same
   anchor. The component with the largest total weight is the core.
2. In multi-block groups only, non-core members are compared with each other and with the core.
   No connectivity is lost, because the skipped pairs are already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.batches import align_batches_to_groups
from tapledger.scratch import ScratchWorkspace
from tapledger.session import shuffle_partitions

# Takes a row index and candidate indices within a tile; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
Comparator = Callable[[pa.RecordBatch], LinkPredicate]

_NUM_ANCHORS = 8
_TILE_KEY = ["group", "row_block", "column_block"]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparator: Comparator,
    block_weight: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return ``node``, ``root`` edges with the same connectivity as all within-group links.

    Args:
        members: Materialised table of distinct ``group``, ``node`` longs and the node's ``weight``.
        payloads: Materialised table with one row per ``node`` and the columns ``comparator`` needs.
        comparator: Builds a link predicate from a tile's rows, which include the payload columns.
        block_weight: Approximate maximum total weight of a block.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _blocks(F.sum("weight"), block_weight).alias("blocks"),
    )
    sized_members = members.join(
        workspace.store(group_sizes.filter("blocks > 1")), "group", "left"
    )
    first_pass = workspace.store(
        _link_tiles(_assign_anchored_blocks(sized_members), payloads, comparator)
    )
    edges = first_pass.select("node", "root")

    multi_block_edges = first_pass.filter("is_divided")
    if not multi_block_edges.isEmpty():
        tiles = _build_non_core_tiles(multi_block_edges, block_weight, workspace)
        edges = edges.union(
            _link_tiles(tiles, payloads, comparator).select("node", "root")
        )
    return edges.filter("node != root")


def find_component_roots(
    num_items: int, num_rows: int, first_column: int, is_linked: LinkPredicate
) -> np.ndarray:
    """Return the smallest index in the connected component of each of ``num_items`` items.

    Each of the first ``num_rows`` items is compared with later items from ``first_column`` onward,
    skipping those already in the same component.
    """
    roots = np.arange(num_items)
    for row in range(num_rows):
        start = max(row + 1, first_column)
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := candidates[is_linked(row, candidates)]):
            merge_mask = np.zeros(num_items, bool)
            merge_mask[roots[matches]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
            if not roots.any():
                break
    return roots


def _assign_anchored_blocks(sized_members: DataFrame) -> DataFrame:
    is_divided = F.col("blocks").isNotNull()
    # Cap the anchor count so that it at most doubles a block, even one with very few members.
    num_anchors = F.least(F.lit(_NUM_ANCHORS), F.col("size") / F.col("blocks"))
    # Sample by node hash so that overlapping groups pick similar anchors and their edges coincide.
    uniform_hash = F.shiftrightunsigned(F.xxhash64("node"), 1) / 2.0**63
    is_anchor = is_divided & (uniform_hash < num_anchors / F.col("size"))
    hashed_block = F.array(_hash_block_id(F.coalesce("blocks", F.lit(1))))
    block_ids = F.when(is_anchor, _all_block_ids(F.col("blocks"))).otherwise(
        hashed_block
    )
    return sized_members.select(
        "group",
        "node",
        "weight",
        is_divided.alias("is_divided"),
        (~is_anchor).alias("comes_later"),
        F.explode(block_ids).alias("row_block"),
    ).withColumn("column_block", F.col("row_block"))


def _build_non_core_tiles(
    edges: DataFrame, block_weight: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Build the tiles that include a non-core block. Non-core blocks are numbered first."""
    node_roots = edges.groupBy("group", "node", "weight").agg(
        F.min("root").alias("root")
    )
    nodes = workspace.store(node_roots)
    core_weight = F.max("weight")
    cores = (
        nodes.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("root", "weight").alias("core"),
            _blocks(core_weight, block_weight).alias("core_blocks"),
            _blocks(F.sum("weight") - core_weight, block_weight).alias("rest_blocks"),
        )
        .filter("rest_blocks > 0")
    )
    in_core = F.col("root") == F.col("core")
    num_core = F.col("core_blocks")
    num_non_core = F.col("rest_blocks")
    block_pairs = nodes.join(workspace.store(cores), "group").select(
        "*",
        F.when(in_core, num_non_core + _hash_block_id(num_core))
        .otherwise(_hash_block_id(num_non_core))
        .alias("own"),
        F.explode(
            _all_block_ids(
                F.when(in_core, num_non_core).otherwise(num_non_core + num_core)
            )
        ).alias("other"),
    )
    return block_pairs.select(
        "group",
        "node",
        "weight",
        F.lit(True).alias("is_divided"),
        (F.col("own") > F.col("other")).alias("comes_later"),
        F.least("own", "other").alias("row_block"),
        F.greatest("own", "other").alias("column_block"),
    )


def _link_tiles(
    tiles: DataFrame, payloads: DataFrame, comparator: Comparator
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, _TILE_KEY):
            is_cross_block = (
                batch["row_block"].to_numpy() != batch["column_block"].to_numpy()
            )
            in_row_block = ~batch["comes_later"].to_numpy(zero_copy_only=False)
            roots = np.empty(len(batch), np.int64)
            for start, end in pairwise(offsets):
                num_rows, first_column = end - start - 1, 0
                if is_cross_block[start]:
                    num_rows = first_column = int(in_row_block[start:end].sum())
                is_linked = comparator(batch[start:end])
                roots[start:end] = start + find_component_roots(
                    end - start, num_rows, first_column, is_linked
                )
            output_batch = batch.select(["group", "node", "weight", "is_divided"])
            yield output_batch.append_column("root", batch["node"].take(roots))

    return (
        tiles.join(payloads, "node")
        .repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "comes_later", "node")
        .mapInArrow(
            link_partition,
            "group long, node long, weight long, is_divided boolean, root long",
        )
    )


def _blocks(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_blocks - 1)

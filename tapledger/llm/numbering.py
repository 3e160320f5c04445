"""Assign consecutive row indices in sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.scratch import ScratchWorkspace

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str, workspace: ScratchWorkspace
) -> DataFrame:
    """Add a 0-based row index ``index_col`` ordered by ``order_by``, which must be a unique key."""
    sorted_df = df.orderBy(*order_by).withColumn(
        index_col, F.monotonically_increasing_id()
    )
    sorted_df = workspace.store(sorted_df).withColumn(
        "part", F.shiftright(index_col, _ROW_BITS)
    )
    # There is one row per sort partition, so both the global window and the broadcast stay small.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        sorted_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("rows_before"))
    )
    return (
        sorted_df.join(F.broadcast(workspace.store(offsets)), "part")
        .withColumn(index_col, F.col("rows_before") + F.col(index_col) % 2**_ROW_BITS)
        .drop("part", "rows_before")
    )

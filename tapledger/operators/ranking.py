"""Deduplication and top-N per group. Both operators reduce groups map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.text import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Null is a valid key.

    The remaining columns break ties, so the result is deterministic across partitionings and
    task retries. Each map task emits at most one row per key, regardless of skew.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    if not order_by and not tiebreakers:
        return df.distinct()
    struct_fields = ", ".join(map(quoted, (*order_by, *tiebreakers)))
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({struct_fields})) AS _winner")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in every map task first, so a skewed group is never shuffled to one task in full.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= limit)

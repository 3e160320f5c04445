"""Exact quantiles computed without collecting a large group's values into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.text import quoted
from tapledger.operators.ordered import OrderedGroups, group_sum, running_sum


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method.

    Percentile p is the smallest value that at least p percent of the values do not exceed, so 50
    is the lower median. The result also has the ``count`` of the group's values. Nulls are
    ignored, and groups with no non-null values are omitted.

    Args:
        histogram: One row per group and distinct value of ``value_col``, with its ``count``.
        keys: Grouping columns, which must be non-null.
        percentiles: Maps each output column name to its percentile (0-100).
    """
    non_null_df = histogram.select(*keys, value_col, "count").filter(
        F.isnotnull(value_col)
    )
    cumulative_df = OrderedGroups(non_null_df, keys, [value_col]).annotate(
        non_null_df, _reached=running_sum("count"), _total=group_sum("count")
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.expr(
                f"min(if(_reached * 100 >= _total * {percentile}, {quoted(value_col)}, null)) {name}"
            )
            for name, percentile in percentiles.items()
        ),
    )

"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, a skewed group is range-partitioned into
slices of bounded size. One window runs within each slice, a second runs over one summary row per
slice, and combining the two gives exactly the same result as the standard window. Groups that are
not skewed use the standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapledger.functions.text import as_column
from tapledger.operators.skew import find_heavy_keys, max_group_rows
from tapledger.session import checkpoint

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    Attributes:
        value: The input column.
        within: The window function applied to the rows of one slice.
        summarise: Aggregates a slice, given its value column and sort key.
        across: A window function over the summaries that computes the other slices' contribution.
        combine: Merges the results of ``within`` and ``across``.
    """

    value: Column
    within: _WindowFunction
    summarise: Callable[[Column, Column], Column]
    across: _WindowFunction
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value. It must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(as_column(value), _lag, F.max_by, _lag, F.coalesce)


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value. It must be non-null."""
    return SlicedWindowFunction(as_column(value), _lead, F.min_by, _lead, F.coalesce)


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, or null for the first row."""
    return SlicedWindowFunction(
        as_column(value), _max_before, lambda v, _: F.max(v), _max_before, F.greatest
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum, including the current row. The value must be non-null."""
    return _windowed_sum(value, last_row=Window.currentRow)


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the whole group. The value must be non-null."""
    return _windowed_sum(value, last_row=Window.unboundedFollowing)


class OrderedGroups:
    """Applies window functions to ordered groups, splitting skewed groups into slices.

    Args:
        sizing_df: Used to detect skewed keys. Any DataFrame with at least as many rows per key
            works, so pass the cheapest one, or ``None`` if the keys are known not to be skewed.
        keys: The partition columns. They must be non-null; wrap nullable keys in a struct.
        order_by: Columns that sort each group without ties.
    """

    def __init__(
        self, sizing_df: DataFrame | None, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._is_heavy = None if sizing_df is None else find_heavy_keys(sizing_df, keys)

    @property
    def is_split(self) -> bool:
        """Whether any group is skewed and needs to be sliced."""
        return self._is_heavy is not None

    def annotate(
        self, df: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if not self.is_split:
            return self._within(df, self._keys, window_funcs)

        df = checkpoint(df)
        slice_keys = [*self._keys, "_slice"]
        sliced_df = self.slices(df.filter(self._is_heavy))
        carry_df = self._across_slices(sliced_df, window_funcs)
        joined_df = self._within(sliced_df, slice_keys, window_funcs).join(
            carry_df, slice_keys, "left"
        )
        combined_columns = (
            func.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, func in window_funcs.items()
        )
        non_skewed_df = self._within(
            df.filter(~self._is_heavy), self._keys, window_funcs
        )
        return non_skewed_df.union(joined_df.select(*df.columns, *combined_columns))

    def slices(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` number that increases with each group's sort order.

        Range partitioning places the boundaries at quantiles of the sort key, however skewed its
        values are, and no slice has more than ``spark.tapledger.maxGroupRows`` rows.
        """
        slice_id = F.expr(
            f"monotonically_increasing_id() div {max_group_rows(df.sparkSession)}"
        )
        return checkpoint(
            df.orderBy(*self._keys, *self._order).withColumn("_slice", slice_id)
        )

    def _within(
        self,
        df: DataFrame,
        keys: list[str],
        window_funcs: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        result_columns = {
            name: func.within(func.value, window) for name, func in window_funcs.items()
        }
        return df.withColumns(result_columns)

    def _across_slices(
        self, sliced_df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = sliced_df.groupBy(*self._keys, "_slice").agg(
            *(
                func.summarise(func.value, sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_columns = (
            func.across(F.col(name), window).alias(f"_carried_{name}")
            for name, func in window_funcs.items()
        )
        return summaries.select(*self._keys, "_slice", *carry_columns)


def _lag(values: Column, window: WindowSpec) -> Column:
    return F.lag(values).over(window)


def _lead(values: Column, window: WindowSpec) -> Column:
    return F.lead(values).over(window)


def _max_before(values: Column, window: WindowSpec) -> Column:
    return F.max(values).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _windowed_sum(value: Column | str, last_row: int) -> SlicedWindowFunction:
    def sum_over_window(values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        )

    return SlicedWindowFunction(
        as_column(value),
        sum_over_window,
        summarise=lambda values, _: F.sum(values),
        across=lambda slice_sums, window: sum_over_window(slice_sums, window)
        - slice_sums,
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )

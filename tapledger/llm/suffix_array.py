"""Distributed suffix array construction and repeat detection over many sequences of ids.

Prefix doubling (Manber and Myers, 1993) ranks the first 2, 4, 8... ids of every suffix by globally
sorting the distinct pairs of ranks from the previous pass. A suffix is finished once its rank covers
its full length, so later passes process only the long sequences. Equal suffixes share one array
entry and sorts are range-partitioned, so a very frequent id or run never lands in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tapledger.llm.numbering import with_row_index
from tapledger.scratch import ScratchWorkspace

_ROWS_PER_BATCH = 10_000


def compute_longest_previous_factors(
    items: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the ``length`` of the longest repeat at each position where an earlier run recurs.

    ``items`` has one row per ``sequence`` (an orderable key) and ``position``, with the ``id`` at
    that position and ``to_end``, the number of items left in its contiguous segment, including
    itself. Occurrences are ordered by sequence, then position, and may overlap. The result has
    ``sequence``, ``position`` and ``length``, and is backed by tables in ``workspace``.
    """
    suffixes = rank_suffixes(items, workspace)
    suffix_array = build_suffix_array(suffixes, workspace)
    entries = suffix_array.join(_compute_lcp(suffix_array, suffixes, workspace), "slot")

    # Later occurrences of a suffix match in full. LCP intervals resolve the first occurrences.
    duplicates = suffixes.join(suffix_array, "names").where(_place() != F.col("first"))
    full_matches = duplicates.select(
        "sequence", "position", F.col("to_end").alias("length")
    )
    return full_matches.union(
        _resolve_lcp_intervals(entries, workspace).select("first.*", "length")
    )


def rank_suffixes(items: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Compute ``names``, the ranks of each suffix's first 1, 2, 4... ids, up to its full length.

    Comparing these rank arrays is equivalent to comparing the suffixes.
    """
    segment_window = Window.partitionBy(
        "sequence", F.col("position") + F.col("to_end")
    ).orderBy("position")
    ranked = items.select(
        "sequence", "position", "to_end", F.array("id").alias("names")
    )
    finished, prefix_length = [], 1
    while True:
        is_active = F.first("to_end").over(segment_window) > prefix_length
        rank_pair = F.array_prepend(
            F.lead("names", prefix_length).over(segment_window),
            F.element_at("names", -1),
        )
        paired = workspace.store(
            ranked.withColumns({"pair": rank_pair, "is_live": is_active})
        )
        finished.append(paired.where("NOT is_live").select(ranked.columns))
        active = paired.where("is_live")
        if active.isEmpty():
            return workspace.store(reduce(DataFrame.union, finished))

        ordered_pairs = (
            active.where("pair IS NOT NULL").select("pair").distinct().orderBy("pair")
        )
        new_ranks = ordered_pairs.withColumn("name", F.monotonically_increasing_id())
        extended = active.join(new_ranks, "pair").withColumn(
            "names", F.expr("names || array(name)")
        )
        # Keep fully ranked suffixes, as they are still the second halves of longer ones.
        ranked = extended.select(ranked.columns).union(
            active.where("pair IS NULL").select(ranked.columns)
        )
        prefix_length *= 2


def build_suffix_array(suffixes: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Return each distinct suffix's ``names``, ``first`` occurrence and 0-based index ``slot``."""
    distinct_suffixes = suffixes.groupBy("names").agg(F.min(_place()).alias("first"))
    return with_row_index(distinct_suffixes, ["names"], "slot", workspace)


def _compute_lcp(
    suffix_array: DataFrame, suffixes: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Compute ``lcp``, the length of each entry's longest common prefix with the previous entry.

    Only entries that share their first id with a neighbour are returned. Each pair of suffixes
    advances by the largest power of two at which their ranks match, until no rank matches.
    """
    previous = suffix_array.selectExpr(
        "slot + 1 AS slot", "names AS names_a", "first AS a"
    )
    pairs = suffix_array.selectExpr("slot", "names AS names_b", "first AS b").join(
        previous, "slot"
    )
    pairs = pairs.where("names_a[0] = names_b[0]").withColumn("lcp", F.lit(0))

    rank_matches = F.filter(
        F.zip_with("names_a", "names_b", lambda a, b: a == b), lambda is_equal: is_equal
    )
    step = F.coalesce(
        F.floor(F.pow(F.lit(2), F.array_size(rank_matches) - 1)).cast("int"), F.lit(0)
    )
    finished = []
    while True:
        advanced = pairs.withColumn("step", step).withColumn(
            "lcp", F.col("lcp") + F.col("step")
        )
        advanced = workspace.store(advanced.select("slot", "a", "b", "step", "lcp"))
        # Step sizes strictly decrease, so a step of one is always the last.
        finished.append(advanced.where("step <= 1").select("slot", "lcp"))
        pairs = advanced.where("step > 1")
        if pairs.isEmpty():
            break
        for side in ("a", "b"):
            ranks = suffixes.select(
                "sequence", "position", F.col("names").alias(f"names_{side}")
            )
            join_keys = {
                "sequence": F.col(side).sequence,
                "position": F.expr(f"{side}.position + lcp"),
            }
            pairs = pairs.withColumns(join_keys).join(ranks, list(join_keys), "left")

    both_slots_expr = (
        "inline(array(struct(slot, lcp), struct(slot - 1 AS slot, 0 AS lcp)))"
    )
    lcp_values = reduce(DataFrame.union, finished).selectExpr(both_slots_expr)
    return lcp_values.groupBy("slot").agg(F.max("lcp").alias("lcp"))


def _resolve_lcp_intervals(
    entries: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Compute the longest match ``length`` of each ``first`` occurrence with an earlier position.

    Each range partition of the array is reduced independently. For each first id, that leaves at
    most two entries per partition and distinct ``lcp``, which a second pass resolves.
    """
    entries = entries.selectExpr(
        "slot", "names[0] AS id", "first", "lcp", "0 AS length"
    )
    entries = workspace.store(entries)
    schema = to_arrow_schema(entries.schema)

    def run_merge_pass(df: DataFrame, is_last: bool) -> DataFrame:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _merge_siblings(
                (row for b in batches for row in b.to_pylist()), is_last
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        return df.sortWithinPartitions("slot").mapInArrow(
            merge_partition, entries.schema
        )

    within_ranges = workspace.store(
        run_merge_pass(entries.repartitionByRange("slot"), is_last=False)
    )
    across_ranges = run_merge_pass(
        within_ranges.where("length = 0").repartition("id"), is_last=True
    )
    return within_ranges.union(across_ranges).where("length > 0")


def _merge_siblings(entries: Iterable[dict], is_last: bool) -> Iterator[dict]:
    """Traverse the LCP intervals bottom-up, merging sibling entries.

    Two adjacent entries are siblings in an interval if their LCP is at least their LCP with either
    outer neighbour. The later occurrence gets the interval's depth as its ``length``, and the
    earlier one represents both in further merges. Unresolved entries are yielded with length 0.
    """
    stack: list[dict] = []

    def close_intervals(next_lcp: float) -> Iterator[dict]:
        while len(stack) > 1 and stack[-1]["lcp"] >= max(stack[-2]["lcp"], next_lcp):
            right, left = stack.pop(), stack[-1]
            left["first"], later = sorted(
                (left["first"], right["first"]), key=_to_sort_key
            )
            yield right | {"first": later, "length": right["lcp"]}

    for entry in entries:
        yield from close_intervals(entry["lcp"])
        if entry["lcp"] == 0:
            yield from stack if stack and stack[0]["lcp"] else ()
            stack.clear()
        stack.append(entry)
    yield from close_intervals(0 if is_last else math.inf)
    yield from stack


def _to_sort_key(value: object) -> object:
    return (
        tuple(map(_to_sort_key, value.values())) if isinstance(value, dict) else value
    )


def _place() -> Column:
    return F.struct("sequence", "position")

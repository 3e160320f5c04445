"""Edit-distance similarity join that avoids comparing all pairs of strings.

If the shorter string of a matching pair is split into ``max_edits + 1`` segments, one segment must
occur unchanged at nearly the same offset in the longer one (Li, Deng, Wang and Feng, VLDB 2011).
Strings therefore only need to be compared within the *bucket* of a segment that they share.

Strings are first bucketed by blocking key and length. Removing a shared segment preserves a pair's
edit distance, so oversized buckets can be split recursively until they are small. Segment bounds
are placed where the bucket's strings differ, so a common suffix such as "brewing company" never
forms a segment by itself. No matches are lost, and each string is compared with a bounded number
of others per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.operators.ranking import top_per_group
from tapledger.operators.skew import lookup_join, salted_join
from tapledger.session import checkpoint

# A group of matching strings yields a quadratic number of pairs, so salt it from this size up.
_HIGH_MATCH_THRESHOLD = 500
# Number of strings sampled from an oversized bucket to choose its segment bounds.
_SAMPLE_SIZE = 16


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text: str,
    max_edits: int = 2,
    bucket_size: int = 64,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``edits`` for same-block rows within ``max_edits``.

    Each pair appears once, with the smaller id on the left. Edits are counted in code points.

    Args:
        df: Rows with a unique ``id``, the ``blocking_keys`` columns and ``text``, all non-null.
        bucket_size: A bucket is oversized if both join sides have more strings than this.
    """
    records = df.select(
        "id", F.struct(*blocking_keys).alias("block"), F.col(text).alias("text")
    )
    text_counts = checkpoint(records.groupBy("block", "text").count())
    exact_matches = text_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS other", "0 AS edits"
    )
    text_matches = exact_matches.union(
        _find_similar_texts(text_counts, max_edits, bucket_size)
    )

    join_keys = ["text", "block"]
    matched_records = lookup_join(records, text_matches, join_keys)
    matched_records = matched_records.selectExpr(
        "block", "other AS text", "id AS other_id", "edits"
    )
    pairs = salted_join(
        checkpoint(matched_records), records, join_keys, threshold=_HIGH_MATCH_THRESHOLD
    )
    return pairs.filter("edits > 0 OR id < other_id").selectExpr(
        "least(id, other_id) AS left_id", "greatest(id, other_id) AS right_id", "edits"
    )


def _find_similar_texts(
    texts: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return ``block``, ``text``, ``other`` and ``edits`` for each pair of distinct, similar strings."""
    # Emit each string once as the shorter side (null surplus), and once as the longer side for
    # each possible length difference.
    exploded_texts = texts.selectExpr(
        "block",
        "text",
        f"explode(array_append(sequence(0, {max_edits}), null)) AS surplus",
    )
    entries = exploded_texts.selectExpr(
        "xxhash64(block, length(text) - coalesce(surplus, 0)) AS bucket",
        "*",
        "text AS rest",
    )

    finalized_dfs = []
    while (
        segment_bounds := _plan_segment_bounds(entries, max_edits, bucket_size)
    ) is not None:
        entries_with_bounds = checkpoint(
            lookup_join(entries, segment_bounds, ["bucket"], "left")
        )
        finalized_dfs.append(
            entries_with_bounds.filter("bounds IS NULL").drop("bounds")
        )
        entries = _split_buckets(
            entries_with_bounds.filter("bounds IS NOT NULL"), max_edits
        )
    entries = reduce(DataFrame.unionByName, finalized_dfs, entries)

    shorter = entries.filter("surplus IS NULL").select("bucket", "block", "text")
    longer = entries.filter("surplus IS NOT NULL").selectExpr(
        "bucket", "block AS other_block", "text AS other", "surplus"
    )
    # The generator blocks predicate pushdown, which would compute the distance a second time.
    edit_distance = f"explode(array(levenshtein(text, other, {max_edits}))) AS edits"
    return (
        salted_join(shorter, longer, ["bucket"], threshold=_HIGH_MATCH_THRESHOLD)
        .filter("surplus > 0 OR text < other")
        .selectExpr("*", edit_distance)
        .filter("edits > 0 AND block = other_block")
        .select("block", "text", "other", "edits")
        .distinct()
    )


def _plan_segment_bounds(
    entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame | None:
    """Return the segment ``bounds`` of each ``bucket`` worth splitting, or ``None`` if none is.

    The choice of bounds does not affect the result. They are chosen to spread the differences
    between sampled strings evenly across the segments. If the samples barely differ, most pairs
    match and splitting does not help.
    """
    smaller_side_count = F.expr(
        "least(count_if(surplus IS NULL), count(surplus)) AS smaller_side"
    )
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(smaller_side_count)
        .filter(f"smaller_side > {bucket_size}")
    )
    oversized_buckets = checkpoint(oversized_buckets.select("bucket"))
    if oversized_buckets.isEmpty():
        return None

    shorter = entries.filter("surplus IS NULL").selectExpr(
        "bucket", "rest", "xxhash64(text) AS lot"
    )
    oversized_entries = lookup_join(shorter, oversized_buckets, ["bucket"], "left_semi")
    samples = top_per_group(
        oversized_entries, ["bucket"], ["lot"], _SAMPLE_SIZE
    ).withColumn(
        "other", F.lag("rest").over(Window.partitionBy("bucket").orderBy("lot"))
    )
    mismatch_flags = "zip_with(split(rest, ''), split(other, ''), (a, b) -> a != b)"
    differences = samples.selectExpr(
        "bucket",
        "place",
        "length(rest) AS size",
        f"posexplode({mismatch_flags}) AS (at, differs)",
    ).filter("differs")

    num_segments = max_edits + 1
    bounds = ["0"]
    for n in range(1, num_segments):
        target_bound = f"int(percentile(at, {n / num_segments})) + 1"
        bounds.append(
            f"least(greatest({target_bound}, {bounds[-1]} + 1), max(size) - {num_segments - n})"
        )
    segment_bounds = differences.groupBy("bucket").agg(
        F.expr(f"array({', '.join(bounds)}, max(size)) AS bounds"),
        F.expr("count(*) / (max(place) - 1) AS differences_per_pair"),
    )
    segment_bounds = checkpoint(
        segment_bounds.filter(f"differences_per_pair > {max_edits}").select(
            "bucket", "bounds"
        )
    )
    return None if segment_bounds.isEmpty() else segment_bounds


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket each entry by every segment it may share, removing that segment from ``rest``."""
    when_clauses = " ".join(
        f"WHEN {length_diff} THEN {_segments_sql(max_edits, length_diff)}"
        for length_diff in range(max_edits + 1)
    )
    return (
        entries.selectExpr(
            "*",
            f"inline(CASE surplus {when_clauses} ELSE {_segments_sql(max_edits)} END)",
        )
        .selectExpr(
            "*",
            "bounds[segment] + shift AS head",
            "bounds[segment + 1] + shift AS tail",
        )
        .selectExpr(
            "xxhash64(bucket, segment, substr(rest, head + 1, tail - head)) AS bucket",
            "block",
            "text",
            "surplus",
            "left(rest, head) || substr(rest, tail + 1) AS rest",
        )
    )


def _segments_sql(max_edits: int, length_diff: int | None = None) -> str:
    """Build SQL for the segments to extract from a string and their possible shifts.

    There is always an unchanged segment with no more edits before it than segments before it,
    and likewise after it. Each edit shifts the segment by at most one position.
    """
    segment_structs = [
        f"named_struct('segment', {segment}, 'shift', {shift})"
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if (
            shift == 0
            if length_diff is None
            else abs(length_diff - shift) <= max_edits - segment
        )
    ]
    return f"array({', '.join(segment_structs)})"

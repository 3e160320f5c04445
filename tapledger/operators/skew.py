"""Skew-tolerant joins that keep hot keys from overloading a single task.

Spark's built-in handling falls short in two ways. Adaptive query execution (AQE) splits a skewed
join only when both sides come directly from a shuffle, which rules out joining a DataFrame to its
own aggregate, so heavy keys are detected and salted explicitly. Spark's broadcast size estimate
also ignores compression and exploded rows, so a side is measured before it is broadcast.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tapledger.functions.text import quoted, unique_column_name
from tapledger.session import checkpoint

GROUP_ROWS_SETTING = "spark.tapledger.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
BROADCAST_BYTES_SETTING = "spark.tapledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# At most this many keys are salted. Any key beyond the cap holds under 1/10,000 of the rows.
_MAX_HEAVY_KEYS = 10_000
# Several salt buckets may hash to one task, so each is sized to a fraction of a task's capacity.
_PARTS_PER_TASK = 16
_MAX_SALT_BUCKETS = 65_536


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> Column | None:
    """Return a predicate matching keys with over ``threshold`` rows, or ``None`` if none exist."""
    num_buckets = _salt_buckets_per_key(rows, keys, threshold)
    return None if num_buckets is None else num_buckets > 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits within ``spark.tapledger.maxBroadcastBytes``. Triggers a job."""
    max_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        rows.selectExpr(f"coalesce(sum({_row_size_sql(rows.schema)}), 0)").first()[0]
        <= max_bytes
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that is usually, but not always, small.

    ``lookup`` is checkpointed and measured. If it fits, it is broadcast and ``rows`` is not
    shuffled. Otherwise this falls back to :func:`salted_join`.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def measured_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, for ``rows`` that are too expensive to compute twice.

    Above the broadcast limit, key frequencies are not counted up front. Both sides are
    reshuffled for a sort-merge join, which lets AQE split the skewed partitions.
    """
    lookup = checkpoint(lookup)
    return rows.join(
        lookup.hint("broadcast" if fits_broadcast(lookup) else "merge"), [*keys], how
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` if they fit in a broadcast; otherwise return all ``rows``."""
    distinct_keys_df = checkpoint(keys.distinct())
    if not fits_broadcast(distinct_keys_df):
        return rows
    return rows.join(F.broadcast(distinct_keys_df), keys.columns, "left_semi").select(
        rows.columns
    )


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    threshold: int | None = None,
) -> DataFrame:
    """Join two large DataFrames, salting the join keys that are skewed on the left side.

    Rows with a heavy key are distributed across tasks by a hash of their values, and only the
    matching rows of ``right_df`` are replicated per salt bucket. Always uses a sort-merge join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched right rows, as {how!r} would"
        )
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != right_df.schema[key].dataType.simpleString()
        ):
            raise ValueError(f"the key {key!r} must have the same type on both sides")

    num_buckets = _salt_buckets_per_key(rows, keys, threshold)
    if num_buckets is None:
        return rows.join(right_df.hint("merge"), list(keys), how)
    # Hash the partition id too, since exact duplicate rows may themselves be the source of skew.
    hashable_cols = (
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, F.pmod(row_hash, num_buckets).cast("int"))
    replicated_df = right_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    terms = [f"{8 * len(schema) + 16}L"]
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType, ArrayType, MapType)):
            terms.append(f"coalesce(octet_length(string({name})), 0)")
    return " + ".join(terms)


def _salt_buckets_per_key(
    rows: DataFrame, keys: Sequence[str], threshold: int | None
) -> Column | None:
    """Return the number of salt buckets for each key, or ``None`` if no key needs salting.

    Runs one job over the key columns. The bucket count only affects how work is distributed,
    never the result, so keys are compared by hash and collisions are harmless.
    """
    threshold = max_group_rows(rows.sparkSession) if threshold is None else threshold
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    key_counts_df = (
        rows.selectExpr(f"{key_hash_sql} AS key_hash").groupBy("key_hash").count()
    )
    heavy_keys = (
        key_counts_df.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .take(_MAX_HEAVY_KEYS)
    )
    if not heavy_keys:
        return None

    # Round up to powers of two so the expression needs few set lookups even with many heavy keys.
    tiers = defaultdict(list)
    for key_hash, row_count in heavy_keys:
        num_buckets = 2 ** math.ceil(
            math.log2(_PARTS_PER_TASK * row_count / max(threshold, 1))
        )
        tiers[min(num_buckets, _MAX_SALT_BUCKETS)].append(f"{key_hash}L")
    cases = (
        f"WHEN {key_hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in tiers.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

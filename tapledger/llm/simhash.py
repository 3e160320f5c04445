"""Sliding-window SimHash fingerprints and multi-index hashing, using built-in Spark expressions.

Bit ``b`` of a fingerprint is the majority vote of bit ``b`` over the window's feature hashes. The
64 counters are bit-sliced: column ``count_i`` holds bit ``i`` of every counter. Adding a feature
therefore costs a few bitwise operations, and a longer window reuses the counts of a shorter one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import let
from tapledger.functions.text import quoted

# Split long texts into overlapping chunks to bound the size of the row each window is read from.
_WINDOWS_PER_CHUNK = 64


def compute_window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Return one row per window with its ``start``, ``size_no``, ``size`` and ``fingerprint``.

    ``features`` must be an array of 64-bit hashes; all other columns are passed through. Windows
    start at every multiple of ``stride``. ``sizes`` must be odd so the majority vote cannot tie.
    """
    key_cols = [name for name in df.columns if name != "features"]
    windows = _explode_windows(df, key_cols, min(sizes), max(sizes), stride)
    passthrough_sql = ", ".join([*map(quoted, key_cols), "start", "hashes", "at"])

    def feature_sql(offset: int) -> str:
        return f"coalesce(get(hashes, at + {offset}), 0L)"

    # Nest one subquery per two features. Building SQL text lets Spark analyse them in one call.
    query, counts, fingerprints = "{windows}", [feature_sql(0)], {}
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            counts = _add_to_bit_counts(
                counts, feature_sql(size - 2), feature_sql(size - 1)
            )[: size.bit_length()]
        if size in sizes:
            fingerprints[f"fingerprint_{size}"] = _threshold_bit_mask(
                counts, (size + 1) // 2
            )
        projections = {
            f"count_{digit}": count for digit, count in enumerate(counts)
        } | fingerprints
        select_list = ", ".join(
            f"{value} AS {name}" for name, value in projections.items()
        )
        query = f"(SELECT {passthrough_sql}, {select_list} FROM {query})"
        counts, fingerprints = list(projections)[: len(counts)], {
            name: name for name in fingerprints
        }

    when_clauses = " ".join(f"WHEN {size} THEN fingerprint_{size}" for size in sizes)
    return (
        df.sparkSession.sql(query, windows=windows)
        .select("*", F.posexplode(F.lit(list(sizes))).alias("size_no", "size"))
        .filter("at + size <= size(hashes)")
        .withColumn("fingerprint", F.expr(f"CASE size {when_clauses} ELSE 0L END"))
        .select(*key_cols, "start", "size_no", "size", "fingerprint")
    )


@dataclass(frozen=True)
class HammingBlocks:
    """Multi-index hashing scheme that splits a fingerprint into ``blocks`` bit ranges.

    Two fingerprints within ``radius`` have at least one block differing in at most ``errors`` bits.
    """

    blocks: int = 5
    errors: int = 1

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 32 or self.errors < 0:
            raise ConfigurationError(
                f"{self} needs 2 to 32 blocks and errors from 0 up"
            )

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which fingerprints are guaranteed to share a ``bucket``."""
        return self.blocks * (self.errors + 1) - 1

    def probes(self, windows: DataFrame) -> DataFrame:
        """Return one row per window and block, with that block's ``bucket``."""
        blocks = windows.withColumn("block", F.explode(F.lit(list(range(self.blocks)))))
        return blocks.withColumn("bucket", self._bucket()).drop("block")

    def entries(self, windows: DataFrame) -> DataFrame:
        """Index each window under every ``bucket`` within ``errors`` bit flips of its blocks."""
        bits = [1 << bit for bit in range(self._block_bits)]
        flip_masks = [
            sum(flipped)
            for n in range(self.errors + 1)
            for flipped in combinations(bits, n)
        ]
        variants = self.probes(windows).withColumn("flip", F.explode(F.lit(flip_masks)))
        return variants.withColumn("bucket", F.expr("bucket ^ flip")).drop("flip")

    def exact_entries(self, windows: DataFrame) -> DataFrame:
        """Index each window under a single ``bucket``, which is sufficient for exact matches."""
        first_block = windows.withColumn("block", F.lit(0))
        return first_block.withColumn("bucket", self._bucket()).drop("block")

    @property
    def _block_bits(self) -> int:
        return math.ceil(64 / self.blocks)

    def _bucket(self) -> Column:
        """Build a dense integer join key, so that Spark's hash join can use a plain array."""
        width = self._block_bits
        num_values = 2**self._block_bits
        block_value = (
            f"shiftrightunsigned(fingerprint, block * {width}) & {num_values - 1}L"
        )
        return F.expr(
            f"(size_no * {self.blocks} + block) * {num_values}L + ({block_value})"
        )


def _explode_windows(
    df: DataFrame, key_cols: list[str], min_size: int, max_size: int, stride: int
) -> DataFrame:
    """Return each window's ``start``, its chunk's ``hashes`` and its offset ``at`` in the chunk."""
    chunk_stride = _WINDOWS_PER_CHUNK * stride

    def split_into_chunks(hashes: Column) -> Column:
        def build_chunk(base: Column) -> Column:
            chunk_hashes = F.slice(hashes, base + 1, chunk_stride + max_size - 1)
            return F.struct(base.alias("base"), chunk_hashes.alias("hashes"))

        max_start = F.size(hashes) - min_size
        return F.when(
            max_start >= 0,
            F.transform(
                F.sequence(F.lit(0), max_start, F.lit(chunk_stride)), build_chunk
            ),
        )

    max_offset = F.least(F.size("hashes") - min_size, F.lit(chunk_stride - 1))
    return (
        df.select(*key_cols, F.inline(let(F.col("features"), split_into_chunks)))
        .withColumn("at", F.explode(F.sequence(F.lit(0), max_offset, F.lit(stride))))
        .withColumn("start", F.col("base") + F.col("at"))
    )


def _add_to_bit_counts(counts: list[str], first: str, second: str) -> list[str]:
    """Add two features to the bit-sliced counters, widening them by one digit.

    Uses a full adder on the least significant digit and half adders on the rest.
    """
    partial_sum = f"({first} ^ {second})"
    digits = [f"({counts[0]} ^ {partial_sum})"]
    carry = f"(({first} & {second}) | ({counts[0]} & {partial_sum}))"
    for digit in counts[1:]:
        digits.append(f"({digit} ^ {carry})")
        carry = f"({digit} & {carry})"
    return [*digits, carry]


def _threshold_bit_mask(counts: list[str], threshold: int) -> str:
    """Build the mask of bits counted at least ``threshold`` times, comparing low digits first."""
    mask = "-1L"
    for position, digit in enumerate(counts):
        mask = f"({digit} {'&' if threshold >> position & 1 else '|'} {mask})"
    return mask

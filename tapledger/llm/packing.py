"""Pack tokenised documents into training sequences by Karmarkar-Karp differencing.

A single shuffle hash-partitions the documents into groups of a few thousand, which also mixes the
sources. Each task tokenises a group, immediately emits the full-length sequences of long documents,
and bin-packs the remaining segments into as few sequences as it can. Token ids are never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapledger.errors import ConfigurationError
from tapledger.llm.batches import split_batches
from tapledger.llm.columns import sanitize_text
from tapledger.llm.tokens import TOKEN_ID_DTYPE, BroadcastEncoder, TextEncoder
from tapledger.operators.skew import find_heavy_keys
from tapledger.session import shuffle_partitions

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64()))),
    }
)
_TOKENS_PER_BATCH = 2**20


class _Segment(NamedTuple):
    group: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    filler_tokens: int = 64,
    group_docs: int = 4096,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, one row per sequence.

    Each token appears in exactly one sequence. A document is encoded as its token ids followed by
    ``end_id``, so a null or empty text yields only that id. Every row is packed, including rows
    with a null or duplicate ``doc_id``. Other columns are dropped.

    Args:
        filler_tokens: A document that fits in one sequence is never split. A longer one must be
            split anyway, so its tail is repeatedly halved down to this length, giving short
            segments that balance the bins. Pass ``capacity`` for fewer splits and about one
            percent more padding.
        group_docs: Target number of documents packed together. A task buffers fewer than
            ``capacity`` tokens per document.

    Returns:
        ``sequence_id`` (unique, with gaps), ``ids`` (little-endian uint32, without padding) and
        ``pieces``, which lists each segment's ``doc_id``, ``start`` in its document, ``length``,
        ``doc_tokens`` and ``offset`` in the sequence.
    """
    if min(capacity, filler_tokens, group_docs) < 1:
        raise ConfigurationError(
            "capacity, filler_tokens and group_docs must be positive"
        )
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _split_documents(batches, encoder.get(), capacity, filler_tokens)
        for group, group_segments in groupby(
            segments, key=lambda segment: segment.group
        ):
            sequences = enumerate(
                _pack_sequences(group_segments, capacity), group << 32
            )
            while chunk := list(
                islice(sequences, math.ceil(_TOKENS_PER_BATCH / capacity))
            ):
                yield pa.RecordBatch.from_pylist(
                    [_build_sequence_row(*seq) for seq in chunk], _SEQUENCE_SCHEMA
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    num_groups = max(1, math.ceil(texts.count() / group_docs))
    return (
        texts.withColumn(
            "group",
            F.pmod(_salted_group_hash(texts, group_docs), F.lit(num_groups)).cast(
                "int"
            ),
        )
        .repartitionById(
            min(num_groups, shuffle_partitions(docs.sparkSession)), "group"
        )
        # Sort deterministically so that a retried task assigns the same sequence ids.
        .sortWithinPartitions("group", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_documents` into one row per segment.

    Each row has the segment's fields, its ``sequence_id`` and its slice of ``ids``.
    """
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    segment_ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", segment_ids
    )


def pack_balanced_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indexes of ``lengths`` into balanced bins whose load is at most ``capacity``.

    Starts from the lower bound on the number of bins and retries with more after each overflow.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("a piece is longer than a window")
    num_bins = math.ceil(sum(lengths) / capacity)
    while True:
        bins = karmarkar_karp_partition(lengths, max(num_bins, 1))
        overflow = sum(max(0, load - capacity) for load, _ in bins)
        if not overflow:
            return sorted(sorted(members) for _, members in bins)
        num_bins += math.ceil(overflow / capacity)


def karmarkar_karp_partition(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Return ``(load, indexes)`` for up to ``num_bins`` bins, by the largest differencing method.

    Each item starts as a partial partition. The two partitions with the largest difference between
    their maximum and minimum load are merged, pairing the heaviest bins of one with the lightest of
    the other, until one remains. Empty bins are implicit, so the cost of a merge is proportional to
    the size of the smaller partition.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_break, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        merged = smaller[: num_bins - len(larger)]
        for load, members in smaller[len(merged) :]:
            lightest_load, lightest_members = heapq.heappop(larger)
            merged.append((load + lightest_load, members + lightest_members))
        for merged_bin in merged:
            heapq.heappush(larger, merged_bin)
        max_load = max(max_load, other_max_load, max(merged)[0])
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(partitions, (min_load - max_load, tie_break, max_load, larger))
    return partitions[0][3] if partitions else []


def _salted_group_hash(texts: DataFrame, group_docs: int) -> Column:
    """Hash ``doc_id``, using a per-row salt instead for ids with too many rows for one group."""
    group_hash = F.xxhash64("doc_id")
    is_heavy_key = find_heavy_keys(texts, ["doc_id"], group_docs)
    if is_heavy_key is not None:
        group_hash = F.when(
            is_heavy_key, F.xxhash64(F.monotonically_increasing_id())
        ).otherwise(group_hash)
    return group_hash


def _split_documents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    capacity: int,
    filler_tokens: int,
) -> Iterator[_Segment]:
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        groups = batch["group"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for group, doc_id, tokens in zip(
            groups, doc_ids, np.split(ids, offsets[1:-1]), strict=True
        ):
            for start, end in pairwise(
                _compute_split_offsets(len(tokens), capacity, filler_tokens)
            ):
                yield _Segment(
                    group, doc_id, start, len(tokens), tokens[start:end].copy()
                )


def _compute_split_offsets(
    num_tokens: int, capacity: int, filler_tokens: int
) -> list[int]:
    offsets = list(range(0, num_tokens, capacity))
    tail_length = num_tokens % capacity if num_tokens > capacity else 0
    while tail_length > filler_tokens:
        tail_length //= 2
        offsets.append(num_tokens - tail_length)
    return [*offsets, num_tokens]


def _pack_sequences(
    segments: Iterable[_Segment], capacity: int
) -> Iterator[list[_Segment]]:
    short_segments = []
    for segment in segments:
        if len(segment.ids) == capacity:
            yield [segment]
        else:
            short_segments.append(segment)
    for bin_indexes in pack_balanced_bins(
        [len(segment.ids) for segment in short_segments], capacity
    ):
        yield [short_segments[index] for index in bin_indexes]


def _build_sequence_row(sequence_id: int, segments: list[_Segment]) -> dict:
    metadata, offset = [], 0
    for segment in segments:
        metadata.append(
            (
                segment.doc_id,
                segment.start,
                len(segment.ids),
                segment.doc_tokens,
                offset,
            )
        )
        offset += len(segment.ids)
    ids = b"".join(segment.ids.tobytes() for segment in segments)
    return {"sequence_id": sequence_id, "ids": ids, "pieces": metadata}

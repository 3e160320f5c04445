"""Vectorised operations on the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 * 2**20
# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class WordSpans(NamedTuple):
    """The words of several texts, stored as byte ranges of ``data``.

    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        # The first and last eight bytes cover nearly all words, avoiding a Python call per word.
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefixes = uint64_view[self.starts] << excess_bits
        suffixes = uint64_view[np.maximum(self.ends - 8, self.starts)] << excess_bits
        hashes = combine(combine(lengths.astype(np.uint64), prefixes), suffixes)
        for index in np.flatnonzero(lengths > 16).tolist():
            word = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word)
        return hashes


def split_words(texts: pa.Array) -> WordSpans:
    """Split on ASCII whitespace (space and U+0009 to U+000D). ``texts`` must not contain nulls."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _HASH_MULTIPLIER + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def sliding_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each window of ``width`` values with ``merge``, in log(width) overlapping steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices with a total weight of about ``budget`` each.

    Only the last item of a slice can push it over the budget.
    """
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts that bound task memory regardless of Spark's batch size."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_texts` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches that end on group boundaries, each with its group offsets.

    A group is a run of consecutive rows with equal integer ``keys``. The caller must limit the
    group size.
    """
    pending = []
    for incoming in filter(len, batches):
        batch = pa.concat_batches([*pending, incoming])
        key_values = np.column_stack([batch[name].to_numpy() for name in keys])
        offsets = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        pending = [batch[offsets[-1] :]]
    for batch in pending:
        yield batch, [0, len(batch)]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``values``, split at the given element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

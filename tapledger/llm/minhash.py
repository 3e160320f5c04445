"""Word shingling, b-bit MinHash signatures, and Hamming and Jaccard comparators."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapledger.llm.batches import (
    lengths_to_offsets,
    combine,
    get_bytes_and_offsets,
    sliding_reduce,
    split_words,
    slice_by_weight,
)
from tapledger.llm.tiles import Comparator, LinkPredicate

# Sized so that a chunk stays in the CPU cache while all permutations are applied to it.
_SHINGLES_PER_CHUNK = 2**16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text as 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = sliding_reduce(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            text_hash = sliding_reduce(word_hashes[start:end], end - start)
            shingle_sets.append(
                combine(text_hash, np.full_like(text_hash, end - start))
            )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], num_perm: int, bits: int
) -> np.ndarray:
    """Compute a b-bit MinHash signature of ``num_perm`` bytes for each shingle set.

    Each byte holds ``bits`` bits of one MinHash value. Empty sets get an all-zero signature.
    """
    seeds = np.arange(num_perm, dtype=np.uint64)
    multipliers = combine(seeds, ~seeds).astype(np.uint32) | 1
    sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((num_perm, len(non_empty)), np.uint32)
    for chunk in slice_by_weight(sizes[non_empty], _SHINGLES_PER_CHUNK):
        shingles = (
            np.concatenate([shingle_sets[index] for index in non_empty[chunk]]).astype(
                np.uint32
            )
            | 1
        )
        starts = lengths_to_offsets(sizes[non_empty[chunk]])[:-1]
        permuted = np.empty_like(shingles)
        for multiplier, row in zip(multipliers, min_hashes, strict=True):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), starts, out=row[chunk]
            )
    signatures = np.zeros((len(shingle_sets), num_perm), np.uint8)
    signatures[non_empty] = combine(min_hashes.T.astype(np.uint64), seeds) & (
        2**bits - 1
    )
    return signatures


def hamming_comparator(radius: int) -> Comparator:
    """Return a comparator linking rows whose ``signature`` is within Hamming distance ``radius``."""

    def build_predicate(tile: pa.RecordBatch) -> LinkPredicate:
        signatures = get_bytes_and_offsets(tile["signature"])[0].reshape(len(tile), -1)
        return (
            lambda row, others: (signatures[others] != signatures[row]).sum(
                1, np.uint16
            )
            <= radius
        )

    return build_predicate


def jaccard_comparator(
    radius: int, shingle_words: int, similarity_percent: int
) -> Comparator:
    """Return a comparator linking rows by the Jaccard similarity of their ``text`` shingles.

    Rows must be within Hamming distance ``radius`` and at least ``similarity_percent`` similar.
    """

    def build_predicate(tile: pa.RecordBatch) -> LinkPredicate:
        is_within_radius = hamming_comparator(radius)(tile)
        shingle_sets = build_shingle_sets(tile["text"], shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
        shingle_ids = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        # A shingle that occurs in only one row of the tile cannot contribute to any intersection.
        doc_freq = np.bincount(shingle_ids)
        shared_ids = [
            ids[doc_freq[ids] > 1]
            for ids in np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
        ]
        shared_sizes = np.fromiter(map(len, shared_ids), np.int64, len(shared_ids))
        in_row = np.zeros(len(doc_freq), bool)

        def meets_threshold(
            overlap: np.ndarray, row: int, others: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= similarity_percent * (
                sizes[row] + sizes[others] - overlap
            )

        def is_linked(row: int, others: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(shared_sizes[row], shared_sizes[others]), row, others
            )
            is_match[is_match] = is_within_radius(row, others[is_match])
            if len(candidates := others[is_match]):
                in_row[shared_ids[row]] = True
                hits = in_row[
                    np.concatenate([shared_ids[other] for other in candidates.tolist()])
                ]
                in_row[shared_ids[row]] = False
                overlap = np.add.reduceat(
                    hits, lengths_to_offsets(shared_sizes[candidates])[:-1], dtype=int
                )
                is_match[is_match] = meets_threshold(overlap, row, candidates)
            return is_match

        return is_linked

    return build_predicate

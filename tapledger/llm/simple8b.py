"""Vectorised Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids.

The top four bits of a 64-bit word select how the other sixty are divided into slots. A slot stores
its id plus one. A zero slot is an escape: the id is read from a separate list, so a rare large id
does not widen neighbouring slots. No word spans two blocks, so blocks decode independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tapledger.llm.batches import lengths_to_offsets
from tapledger.llm.tokens import TOKEN_ID_DTYPE

CODE_WORD = np.dtype("<u8")
BLOCK_IDS = 1024
ESCAPE_THRESHOLD = 2**15 - 1

# Slots per word for each selector. The first two use zero bits per slot and encode runs of ones.
_SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoded words and escaped ids, with the count of each per block."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def encode(ids: np.ndarray, escape_from: int = ESCAPE_THRESHOLD) -> EncodedBlocks:
    """Encode ``ids`` in blocks of :data:`BLOCK_IDS`, escaping those at or above ``escape_from``."""
    is_escape = ids >= min(escape_from, np.iinfo(TOKEN_ID_DTYPE).max)
    slots = np.where(is_escape, 0, ids + 1).astype(TOKEN_ID_DTYPE)
    selectors = _find_densest_selectors(slots)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    # Word boundaries are chosen sequentially within a block, so vectorise across blocks.
    is_word_start = np.zeros(len(ids), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + _SLOTS_PER_SELECTOR[selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    word_starts = np.flatnonzero(is_word_start)

    selectors = selectors[word_starts]
    words = selectors.astype(CODE_WORD) << _PAYLOAD_BITS
    for word_indexes, num_slots, bit_width in _group_by_selector(selectors):
        payload = np.zeros(len(word_indexes), CODE_WORD)
        first_slots = word_starts[word_indexes]
        for slot in range(num_slots if bit_width else 0):
            payload |= slots[first_slots + slot].astype(CODE_WORD) << (slot * bit_width)
        words[word_indexes] |= payload

    escape_indexes = np.flatnonzero(is_escape)
    counts = (
        np.diff(np.searchsorted(indexes, block_offsets))
        for indexes in (word_starts, escape_indexes)
    )
    return EncodedBlocks(words, ids[escape_indexes], *counts)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode any number of consecutive blocks into token ids."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_SLOTS_PER_SELECTOR[selectors])
    slots = np.ones(offsets[-1], TOKEN_ID_DTYPE)
    for word_indexes, num_slots, bit_width in _group_by_selector(selectors):
        payload = words[word_indexes]
        first_slots = offsets[word_indexes]
        for slot in range(num_slots if bit_width else 0):
            slots[first_slots + slot] = (payload >> (slot * bit_width)) & (
                2**bit_width - 1
            )

    escape_indexes = np.flatnonzero(slots == 0)
    if len(escape_indexes) != len(escapes):
        raise ValueError(
            f"the words call for {len(escape_indexes)} escapes, not {len(escapes)}"
        )
    slots -= 1
    slots[escape_indexes] = escapes
    return slots


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return ``(word indexes, slots per word, bits per slot)`` for each selector in use."""
    used = np.flatnonzero(np.bincount(selectors)).tolist()
    counts = _SLOTS_PER_SELECTOR.tolist()
    return [
        (np.flatnonzero(selectors == s), counts[s], _PAYLOAD_BITS // counts[s])
        for s in used
    ]


def _find_densest_selectors(slots: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most slots within the block."""
    max_bits = np.full(-(-len(slots) // BLOCK_IDS) * BLOCK_IDS, 255, np.uint8)
    max_bits[: len(slots)] = np.where(slots > 1, np.frexp(slots)[1], slots == 0)
    max_bits = max_bits.reshape(-1, BLOCK_IDS)
    # If a selector fits, all sparser ones do too, so counting those that fit gives the densest.
    selectors = np.full(max_bits.shape, len(_SLOTS_PER_SELECTOR) - 1, np.uint8)
    window_size = 1
    for num_slots in _SLOTS_PER_SELECTOR[-2::-1].tolist():
        max_bits = np.maximum(
            max_bits[:, : window_size - num_slots],
            max_bits[:, num_slots - window_size :],
        )
        selectors[:, : max_bits.shape[1]] -= max_bits <= _PAYLOAD_BITS // num_slots
        window_size = num_slots
    return selectors.ravel()

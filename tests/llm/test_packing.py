"""Tests for tokenization and Karmarkar-Karp (largest differencing) sequence packing."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapledger.llm import queries
from tapledger.llm.packing import (
    pack_balanced_bins,
    karmarkar_karp_partition,
    pack_documents,
    unpack_segments,
)
from tapledger.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "a",
    "é",
    "'s",
    "7",
    "😀",
    "<|endoftext|>",
]
FRAGMENTS += ["'", "l", "Z", ".", "!", "×", "\t", "\r"]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer, file_name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json, end_id=1)
    reference = tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [1] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


def test_karmarkar_karp_matches_known_results():
    assert sorted(load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_bin_count_increases_on_overflow():
    assert len(pack_balanced_bins([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_balanced_bins([8, 7, 6, 5, 4], 15)) == 3
    assert pack_balanced_bins([], 16) == []


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20)))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = pack_balanced_bins(lengths, 20)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(lengths))
    )
    assert all(
        0 < sum(lengths[index] for index in bin_items) <= 20 for bin_items in bins
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer):
    rows = make_edge_case_rows() + [(7, "flood")] * 40
    segments_df = unpack_segments(
        pack_documents(documents(spark, rows), capacity=128, group_docs=8)
    )
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.offset):
        indexed_tokens = enumerate(
            np.frombuffer(segment.ids, TOKEN_ID_DTYPE).tolist(), segment.start
        )
        actual.update(
            (segment.doc_id, segment.doc_tokens, position, token)
            for position, token in indexed_tokens
        )
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert actual == expected
    assert max(sequence_lengths.values()) == 128


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rows = [(doc_id, prose(doc_id, 5 + doc_id)) for doc_id in range(60)]
    baseline, reordered = (
        pack_documents(
            documents(spark, input_rows, num_partitions), capacity=64, group_docs=16
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert to_sorted_tuples(baseline) == to_sorted_tuples(reordered)


def test_empty_table_produces_no_sequences(spark):
    assert unpack_segments(pack_documents(documents(spark, []))).collect() == []


def test_sample_packs_with_little_padding(spark, sample_dir, sample_table, tokenizer):
    texts = dict(sample_table("documents", "doc_id", "text"))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array(e.ids + [1], TOKEN_ID_DTYPE)
        for doc_id, e in zip(texts, encodings, strict=True)
    }
    segments = queries.packed_pieces(spark, sample_dir).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.doc_id][segment.start :][: segment.length]
        )
        assert segment.doc_tokens > 2048 or segment.length == segment.doc_tokens
    total_tokens = sum(map(len, ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        total_tokens / (2048 * len({segment.sequence_id for segment in segments}))
        > 0.985
    )

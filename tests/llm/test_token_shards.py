"""Tests for Simple-8b encoding and token shard files."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapledger.errors import ConfigurationError, MissingTableError
from tapledger.llm import queries, simple8b
from tapledger.llm.batches import lengths_to_offsets
from tapledger.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from tapledger.llm.tokens import TOKEN_ID_DTYPE
from tapledger.session import session_conf
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows, prose

ANY_BIT_WIDTH_INTS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


def test_encoded_words_match_published_bit_layout():
    blocks = simple8b.encode(
        np.array([0] * 240 + [4, 32766, 40000, 6, 9], TOKEN_ID_DTYPE)
    )
    four_slot_word = 12 << 60 | 5 | 32767 << 15 | 0 << 30 | 7 << 45
    assert blocks.words.tolist() == [0, four_slot_word, 15 << 60 | 10]
    assert blocks.escapes.tolist() == [40000]


def test_round_trip_covers_all_selectors():
    ids = np.repeat(
        [0, *(2**bits - 2 for bits in range(2, 33)), 2**32 - 1], simple8b.BLOCK_IDS
    )
    ids = np.append(ids, [0] * 120).astype(TOKEN_ID_DTYPE)
    blocks = simple8b.encode(ids, escape_from=2**32)
    assert set((blocks.words >> 60).tolist()) == set(range(16))
    assert simple8b.decode(blocks.words, blocks.escapes).tolist() == ids.tolist()


@settings(max_examples=100)
@given(
    st.lists(st.tuples(ANY_BIT_WIDTH_INTS, st.integers(1, 400))),
    st.sampled_from([0, 300, 2**15, 2**32]),
)
def test_each_block_decodes_independently(runs, escape_from):
    ids = np.array(
        [token for token, run_length in runs for _ in range(run_length)], TOKEN_ID_DTYPE
    )
    blocks = simple8b.encode(ids, escape_from)
    words = np.split(blocks.words, lengths_to_offsets(blocks.word_counts)[1:-1])
    escapes = np.split(blocks.escapes, lengths_to_offsets(blocks.escape_counts)[1:-1])
    for block_index, block in enumerate(zip(words, escapes, strict=True)):
        expected = ids[block_index * simple8b.BLOCK_IDS :][: simple8b.BLOCK_IDS]
        assert simple8b.decode(*block).tolist() == expected.tolist()


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer, many_partitions
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    assert write_token_shards(documents(spark, rows), output_dir).count() > 1
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "with space" / "part-00000000-000000-lost.s8b").write_bytes(
        b"unfinished"
    )

    stored_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    expected = (
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0])
        for i, t in rows
    )
    actual = (
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in stored_rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [row.start for row in stored_rows] == lengths_to_offsets(
        [r.n_tokens for r in stored_rows]
    )[:-1].tolist()
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        i for i, _ in rows if i
    )


def test_shards_roll_over_and_allow_random_access(spark, tmp_path, tokenizer):
    text = prose("rolled", 400) * 1200
    rows = [(1, text), (2, text), (3, "end")]
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        manifest_df = write_token_shards(
            documents(spark, rows), str(tmp_path), shard_tokens=1000
        )
    file_names = sorted(row.file for row in manifest_df.collect())
    assert len(file_names) == 3
    expected = tokenizer.encode(text[:20_000], add_special_tokens=False).ids[1000:3100]
    with pa.OSFile(str(tmp_path / file_names[1])) as source:
        assert TokenShard(source).ids(1000, 3100).tolist() == expected
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader((tmp_path / file_names[2]).read_bytes()[:-1]))


def test_handles_empty_table_and_rejects_missing_input_or_existing_output(
    spark, tmp_path
):
    with pytest.raises(MissingTableError):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(documents(spark, []), str(tmp_path))
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(ConfigurationError):
        write_token_shards(documents(spark, []), str(tmp_path))


def test_sample_round_trip(spark, sample_dir, sample_table, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(sample_table("documents", "doc_id", "text")):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], TOKEN_ID_DTYPE
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_shard_contents(spark, sample_dir).collect()))
        == expected
    )

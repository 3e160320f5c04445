"""Tests for MinHash signatures, multi-index bucketing and near-duplicate connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tapledger.llm import minhash, queries
from tapledger.llm.near_duplicates import HammingIndex, find_near_duplicate_components
from tapledger.llm.tiles import find_component_roots
from tapledger.operators.skew import BROADCAST_BYTES_SETTING
from tapledger.scratch import ScratchWorkspace
from tapledger.session import session_conf
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_signature_distance_is_binomial_at_the_threshold():
    word_lists = [prose(seed, 90, 10**9).split() for seed in range(4000)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words[:81], words[9:])]
    )
    signatures = minhash.compute_signatures(
        minhash.build_shingle_sets(texts, 1), 192, 8
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(192 * 0.2, abs=0.5)
    assert distances.std() == pytest.approx((192 * 0.2 * 0.8) ** 0.5, abs=0.3)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_bucket_collision_is_guaranteed_only_within_hamming_radius(spark, errors):
    index = HammingIndex(chunks=4, chunk_length=5, errors=errors)
    rng = random.Random(errors)

    def make_signature(changed_positions) -> bytes:
        return bytes(
            255 if position in changed_positions else 7
            for position in range(index.length)
        )

    within_radius = [
        make_signature(rng.sample(range(index.length), index.radius))
        for _ in range(200)
    ]
    outside_radius = make_signature(
        [position for position in range(index.length) if position % 5 <= errors]
    )
    rows = list(enumerate([make_signature([]), *within_radius, outside_radius]))
    entries = index.file(
        spark.createDataFrame(rows, "node long, signature binary")
    ).collect()
    buckets = {row.bucket for row in entries if row.node == 0}
    assert {row.node for row in entries if row.bucket in buckets} == set(range(201))


def test_large_duplicate_group_needs_one_comparison_per_duplicate():
    compared = []

    def match_all(row, candidates):
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert not find_component_roots(1000, 999, 0, match_all).any()
    assert len(compared) == 999


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = prose("edge", 102, 10**9).split()
    boundary_rows = [
        (1, " ".join(words[:101])),
        (2, " ".join(words[:81])),
        (3, " ".join(words[21:])),
    ]
    rows = make_edge_case_rows() + boundary_rows
    actual = find_near_duplicate_components(documents(spark, rows), shingle_words=2)
    actual = actual.select(*RESULT_COLUMNS, "digest").collect()
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(
        brute_force.components(rows, 2)
    )
    assert {(2, 80, 1, False, "extra"), (3, 80, 3, True, "extra")} <= set(
        map(tuple, actual)
    )


def test_splitting_groups_into_blocks_preserves_components(spark, many_partitions):
    base_text = prose("base", 150)
    edit_chain = [prose("chain", 150)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    texts = [
        replace_random_words(base_text, seed % 7, seed) for seed in range(70)
    ] + edit_chain
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicate_components(
        documents(spark, rows), block_rows=12, block_shingles=1500
    )
    assert sorted(
        map(tuple, result_df.select(*RESULT_COLUMNS).collect())
    ) == brute_force.components(rows, 5)


def test_bucket_keys_are_shuffled_once_when_broadcast_is_disabled(
    spark, monkeypatch, capsys
):
    original_store = ScratchWorkspace.store

    def explain_and_store(workspace, df):
        df.explain()
        return original_store(workspace, df)

    monkeypatch.setattr(ScratchWorkspace, "store", explain_and_store)
    rows = [(n, replace_random_words(prose(n // 2, 150), n % 2, n)) for n in range(11)]
    with session_conf(spark, {BROADCAST_BYTES_SETTING: "0"}):
        actual = (
            find_near_duplicate_components(documents(spark, rows))
            .select(*RESULT_COLUMNS)
            .collect()
        )
    assert sorted(map(tuple, actual)) == brute_force.components(rows, 5)
    assert capsys.readouterr().out.count("Exchange hashpartitioning(bucket") == 1


def test_handles_empty_table(spark):
    assert (
        find_near_duplicate_components(documents(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_table):
    expected = brute_force.components(sample_table("documents", "doc_id", "text"), 2)
    actual = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

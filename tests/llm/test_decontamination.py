"""Tests for SimHash window fingerprints, multi-index lookup and benchmark contamination detection."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tapledger.llm import queries
from tapledger.llm.decontamination import WINDOW_SIZES, find_contamination
from tapledger.llm.simhash import HammingBlocks, compute_window_fingerprints
from tapledger.session import session_conf
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    uses_python_worker,
)

ITEMS_SCHEMA = "item_id long, text string"


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def extract_similarities(rows) -> dict[tuple, float]:
    return {(row.doc_id, m.item_id): m.similarity for row in rows for m in row.matches}


def test_fingerprints_equal_bitwise_majority_vote(spark):
    rng = random.Random(0)
    rows = [
        (n, [signed(rng.getrandbits(64)) for _ in range(n)]) for n in (0, 2, 63, 330)
    ]
    features_df = spark.createDataFrame(rows, "id int, features array<long>")
    expected = set()
    for row_id, hashes in rows:
        for size in WINDOW_SIZES:
            for start, window in list(enumerate(brute_force.windows(hashes, size)))[
                ::4
            ]:
                votes = (sum(h >> bit & 1 for h in window) for bit in range(64))
                bits = sum(
                    1 << bit for bit, ones in enumerate(votes) if 2 * ones > size
                )
                expected.add((row_id, start, size, signed(bits)))
    windows_df = compute_window_fingerprints(features_df, WINDOW_SIZES, 4)
    assert not uses_python_worker(windows_df)
    assert sorted(map(tuple, windows_df.drop("size_no").collect())) == sorted(expected)


@pytest.mark.parametrize(
    "index", [HammingBlocks(), HammingBlocks(4, 2), HammingBlocks(8, 0)]
)
def test_index_matches_all_fingerprints_within_hamming_radius(spark, index):
    rng = random.Random(0)
    schema = "size_no int, fingerprint long"
    target = rng.getrandbits(64)
    flip_masks = {
        sum(1 << bit for bit in rng.sample(range(64), index.radius)) for _ in range(500)
    }
    neighbors = {signed(target ^ mask) for mask in flip_masks}
    probe_rows = [(7, fingerprint) for fingerprint in {*neighbors, signed(~target)}]
    probes_df = index.probes(spark.createDataFrame(probe_rows, schema))
    entries_df = index.entries(spark.createDataFrame([(7, signed(target))], schema))
    assert {
        row.fingerprint
        for row in probes_df.join(entries_df, "bucket", "semi").collect()
    } == neighbors


def test_detects_all_verbatim_copies_and_most_edited_copies(spark):
    items = [(n, prose(("item", n), n, 10**6)) for n in (*range(12, 70), 100, 300)]
    rows = []
    for n, item in items:
        words = item.split()
        copies = (
            item.upper().replace(" ", ",\n"),
            replace_random_words(item, 1, n),
            " ".join(words[n // 8 :]),
        )
        for variant, copy in enumerate(
            (*copies, replace_random_words(item, n // 4, n))
        ):
            rows.append(
                (
                    1000 * variant + n,
                    f"{prose(n, n % 9)} {copy} {prose(variant, 30 * variant)}",
                )
            )
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    actual = extract_similarities(result_df.collect())
    expected = {
        k: s
        for k, s in brute_force.compute_best_similarities(rows, items).items()
        if s >= 0.8
    }
    assert all(actual[n, n] == 1 for n, _ in items)
    assert all(
        0.8 <= similarity <= expected[key] + 1e-9 for key, similarity in actual.items()
    )
    assert (len(actual) - len(items)) / (len(expected) - len(items)) >= 0.9


def test_detects_excerpts_of_at_least_thirteen_words_at_every_alignment(spark):
    items = [(n, prose(("item", n), n, 10**6)) for n in (48, 59, 300)]
    rows, expected = [], {}
    for (n, item), length, offset in product(items, (12, 13, 30), range(4)):
        for start in (0, 7, n - length):
            excerpt = " ".join(item.split()[start : start + length])
            expected[len(rows)] = (
                (True, [(n, offset, length)]) if length >= 13 else (False, [])
            )
            rows.append(
                (
                    len(rows),
                    f"{prose('lead', offset)} {excerpt} {prose('tail', 20 * offset)}",
                )
            )
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert {
        row.doc_id: (row.contaminated, row.excerpts) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("sizes", [(8, 10, 11), (13, 14, 16, 24, 35, 47, 59)])
def test_detects_all_truncated_or_edited_copies_meeting_similarity_threshold(
    spark, sizes
):
    items = [(n, prose(("item", n), n, 10**6)) for n in sizes]
    texts = []
    for n, item in items:
        words = item.split()
        for n_trimmed in range(1, n // 3):
            for copy in (
                " ".join(words[n_trimmed:]),
                " ".join(words[:-n_trimmed]),
                replace_random_words(item, 2, n_trimmed),
            ):
                texts += [
                    copy,
                    f"{prose('lead', n_trimmed)} {copy} {prose('tail', 30)}",
                ]
    rows = list(enumerate(texts))
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = {
        k: s
        for k, s in brute_force.compute_best_similarities(rows, items).items()
        if s >= 0.8
    }
    assert extract_similarities(result_df.collect()) == pytest.approx(expected)


def test_handles_edge_case_rows_short_items_and_shared_instructions(
    spark, many_partitions
):
    instruction = prose("instruction", 40)
    short_item = prose("short", 5)
    items = [(n, f"{instruction} {prose(n, 8)}") for n in range(10, 30)]
    items += [
        (1, prose("y", 20)),
        (1, prose("y", 20)),
        (None, short_item),
        (2, short_item),
    ]
    items += [(3, None), (4, ""), (5, "one")]
    rows = make_edge_case_rows() + [
        (1, f"so {short_item}"),
        (2, f"{instruction} {prose('own', 8)}"),
        items[0],
    ]
    result = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    result = result.collect()
    assert len(result) == len(rows)
    assert all(
        row.contaminated == bool(row.matches) and row.digest == "extra"
        for row in result
    )
    expected_pairs = [(9007, 1), (9008, 1), (None, 1), (1, None), (1, 2), (10, 10)]
    assert extract_similarities(result) == dict.fromkeys(expected_pairs, 1.0)
    assert {m.start for row in result if row.doc_id == 9007 for m in row.matches} == {
        20
    }


def test_handles_empty_tables(spark):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    single_item_df = spark.createDataFrame([(1, prose(1, 20))], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), single_item_df).collect() == []
    assert (
        find_contamination(documents(spark, [(1, "text")]), empty_df).first().matches
        == []
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_table):
    rows = sample_table("documents", "doc_id", "text")
    similarities = brute_force.compute_best_similarities(
        rows, sample_table("benchmark", "item_id", "text")
    )
    actual = extract_similarities(
        queries.benchmark_contamination(spark, sample_dir).collect()
    )
    assert actual and actual == pytest.approx(
        {key: s for key, s in similarities.items() if s >= 0.8}
    )


def test_codegen_for_largest_windows_stays_below_jit_method_size_limit(spark, capsys):
    features_df = spark.range(9).selectExpr("id", "sequence(0, id) AS features")
    index = HammingBlocks()
    probes_df = index.probes(compute_window_fingerprints(features_df, WINDOW_SIZES, 4))
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        probes_df.join(spark.range(9).toDF("bucket"), "bucket").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 7800

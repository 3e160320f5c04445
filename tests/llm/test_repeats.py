"""Tests for passage-level and line-level deduplication."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from tapledger.llm import queries, substring_dedup
from tapledger.llm.line_dedup import remove_repeated_lines
from tapledger.llm.substring_dedup import remove_repeated_passages
from tapledger.llm.suffix_array import (
    compute_longest_previous_factors,
    rank_suffixes,
    build_suffix_array,
)
from tapledger.scratch import ScratchWorkspace
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)

PASSAGE_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")
LINE_COLUMNS = ("doc_id", "text", "n_removed_lines")


def test_passage_dedup_handles_edge_case_rows_and_window_length_boundary(spark):
    words = prose("passage", 120).split()
    rows = make_edge_case_rows() + [
        (1, " ".join(words)),
        (2, "before " + "\n".join(words[10:60]) + " after"),
        (3, "ahead " + " ".join(words[10:59]) + " then"),
        (4, replace_random_words(" ".join(words), 1, "once")),
        (5, f"{prose('twice', 60)} {prose('twice', 60)}"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select(*PASSAGE_COLUMNS, "removed")
        .collect()
    )
    expected = brute_force.without_passages(rows, 50)
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(expected)
    removed_spans = {row.doc_id: list(map(tuple, row.removed)) for row in actual}
    assert (removed_spans[2], removed_spans[3], removed_spans[5]) == ([(1, 51)], [], [])


@pytest.mark.parametrize("window", [1, 7])
def test_passage_dedup_handles_graph_with_branches_and_cycles(
    spark, many_partitions, window
):
    rows = [(n // 2, prose(n, n % 40, vocabulary=2)) for n in range(80)]
    rows += [(50, "x y " * 20), (51, "y x " * 30), (52, "w " * 9), (53, "w " * 30)]
    result_df = remove_repeated_passages(documents(spark, rows), window=window).select(
        *PASSAGE_COLUMNS
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force.without_passages(rows, window)
    )


def test_span_is_not_removed_on_digest_mismatch():
    digest = substring_dedup._span_digest([b"a", b"b"], 0, 2)
    spans = pa.array([[{"position": 0, "n_words": 2, "seal": digest}]] * 2)
    result = substring_dedup._remove_spans(pa.array(["a b c", "a x c"]), spans)
    assert result.field("kept_text").to_pylist() == ["c", "a x c"]


def test_suffix_array_and_longest_previous_factors_match_brute_force(
    spark, many_partitions
):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 14))] for _ in range(40)
    ]
    sequences += [[0] * 16, [0] * 15 + [1], [0, 1] * 7]
    suffixes = [
        ((s, p), ids[p:]) for s, ids in enumerate(sequences) for p in range(len(ids))
    ]
    expected = {}
    for index, (location, ids) in enumerate(suffixes):
        for length in range(1, len(ids) + 1):
            if any(
                previous[:length] == ids[:length] for _, previous in suffixes[:index]
            ):
                expected[location] = length

    rows = [(*location, ids[0], len(ids)) for location, ids in suffixes]
    items_df = spark.createDataFrame(
        rows, "sequence int, position int, id long, to_end int"
    )
    with ScratchWorkspace(spark, "test") as workspace:
        suffix_array = (
            build_suffix_array(rank_suffixes(items_df, workspace), workspace)
            .orderBy("slot")
            .collect()
        )
        factors = compute_longest_previous_factors(items_df, workspace).collect()
    sorted_suffixes = [
        tuple(dict(suffixes)[tuple(entry.first)]) for entry in suffix_array
    ]
    assert sorted_suffixes == sorted({tuple(ids) for _, ids in suffixes})
    assert [entry.slot for entry in suffix_array] == list(range(len(suffix_array)))
    assert sorted(map(tuple, factors)) == [
        (*location, n) for location, n in expected.items()
    ]


def test_line_dedup_handles_edge_case_rows_and_reports_maximal_runs(spark):
    a, b, c = (prose(seed, 12) for seed in "abc")
    rows = make_edge_case_rows() + [
        (1, f"{a}\n}}\n\n{b}"),
        (2, f"{b}\n{c}"),
        (3, f"new\n{a}\n}}\n\n{b}\n{c}\nnew too"),
        (4, "other\n}\n\nlines"),
        (5, f"{c} again\n{c} again\n{c} again"),
    ]
    actual = (
        remove_repeated_lines(documents(spark, rows))
        .select(*LINE_COLUMNS, "removed_runs")
        .collect()
    )
    expected = brute_force.without_lines(rows, 1, 0)
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(expected)
    removed_runs = {row.doc_id: list(map(tuple, row.removed_runs)) for row in actual}
    assert (removed_runs[3], removed_runs[4], removed_runs[5]) == (
        [(1, 4), (4, 2)],
        [],
        [(1, 2)],
    )


def test_removes_short_repeated_lines_only_if_they_contain_a_word(spark):
    removable = ["All rights reserved.", "Home", "首页", "7", "=" * 50]
    preserved = ["", "  ", "}", "* *"]
    lines = 2 * (removable + preserved)
    rows = [(n, f"above {n}\n{line}\nbelow {n}") for n, line in enumerate(lines)]
    duplicate_ids = [
        n for n, line in enumerate(lines) if line in removable and line in lines[:n]
    ]
    actual = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert dict(actual) == dict(rows) | {
        n: f"above {n}\nbelow {n}" for n in duplicate_ids
    }


def test_line_dedup_respects_min_lines_and_min_chars(spark):
    rows = [
        (n, prose(n, 1 + n % 8, vocabulary=3).replace(" ", "\n")) for n in range(60)
    ]
    rows = [(n, text.replace("a", "long")) for n, text in rows]
    result_df = remove_repeated_lines(
        documents(spark, rows), min_lines=3, min_chars=7
    ).select(*LINE_COLUMNS)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force.without_lines(rows, 3, 7)
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_lines])
def test_handles_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir, sample_table):
    rows = sample_table("documents", "doc_id", "text")
    deduplicated_rows = brute_force.without_passages(rows, 50)
    expected = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in deduplicated_rows
    )
    actual = queries.repeated_passage_removal(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    actual = (
        queries.repeated_line_removal(spark, sample_dir).select(*LINE_COLUMNS).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.without_lines(rows, 1, 0)
    )

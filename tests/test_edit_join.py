"""Tests for the edit-distance similarity join against a brute-force reference."""

import random
from itertools import combinations

import pytest

from tapledger.operators.edit_join import find_similar_pairs
from tapledger.queries.duplicates import similar_name_pairs
from tests.comparison import assert_rows_equal
from tests.plain_python import edit_distance
from tests.tables import make_df_from_columns, read_rows


def brute_force_similar_pairs(rows, max_edits):
    return [
        (left_id, right_id, edits)
        for (left_id, left_block, a), (right_id, right_block, b) in combinations(
            sorted(rows), 2
        )
        if left_block == right_block and abs(len(a) - len(b)) <= max_edits
        if (edits := 0 if a == b else edit_distance(a, b)) <= max_edits
    ]


def run_similar_pairs(spark, rows, **options):
    ids, blocks, texts = zip(*rows, strict=True)
    df = make_df_from_columns(spark, id=ids, area=blocks, name=texts)
    return find_similar_pairs(df, ["area"], "name", **options)


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        replacement = rng.choice(["", "a", "b", "\U0001f37a"])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text or "a"


@pytest.mark.parametrize("max_edits", [1, 2])
def test_repeated_bucket_splitting_finds_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    base_names = [
        "ab",
        "aaaaaaaaa",
        "ababababab",
        "mill brewing",
        "hill brewing",
        "brewing mill",
    ]
    rows = [
        (
            f"{n:03}",
            rng.choice("xxxy"),
            add_typos(rng, rng.choice(base_names), rng.randint(0, 4)),
        )
        for n in range(400)
    ]
    pairs_df = run_similar_pairs(spark, rows, max_edits=max_edits, bucket_size=3)
    assert_rows_equal(pairs_df, brute_force_similar_pairs(rows, max_edits))


def test_long_strings_with_common_suffix_are_compared_in_full(spark):
    rng = random.Random(3)
    suffix = "".join(rng.choices("abcdefgh ", k=700))
    prefix_rows = [
        (f"{n:03}", "x", "".join(rng.choices("abcd", k=6))) for n in range(150)
    ]
    rows = [(key, block, prefix + suffix) for key, block, prefix in prefix_rows]
    rows.append(("end", "x", rows[0][2][:-3] + "XYZ"))
    assert_rows_equal(
        run_similar_pairs(spark, rows, bucket_size=8),
        brute_force_similar_pairs(prefix_rows, 2),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_name_pairs_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = [
        (row["id"], (row["country"], row["postal_code"]), row["name"].lower())
        for row in read_rows(data_dir, "listings")
        if row["id"] is not None
        and row["name"]
        and row["country"]
        and row["postal_code"]
    ]
    assert_rows_equal(
        similar_name_pairs(spark, data_dir), brute_force_similar_pairs(rows, 2)
    )

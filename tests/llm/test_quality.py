"""Tests for the compression classifier and the divergence rules."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapledger.llm import queries
from tapledger.llm.compression_classifier import Calibration, fit_compression_classifier
from tapledger.llm.divergence_rules import (
    jensen_shannon_distance,
    apply_divergence_rules,
    build_language_references,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
    uses_python_worker,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def noise(seed: object, n_words: int) -> str:
    """Generate synthetic low-quality text with a high symbol ratio."""
    return prose(seed, n_words).replace(" ", "$$$ ")


def generate_prose(seed: object, n_words: int) -> str:
    """Generate synthetic text in which every other word is an English stop word."""
    rng = random.Random(str(seed))
    stop_words = ["the", "the", "of", "and", "to"]
    return " ".join(
        f"{rng.choice(stop_words)} {word}" for word in prose(seed, n_words // 2).split()
    )


def test_calibration_pools_adjacent_violators_and_never_predicts_zero_or_one():
    calibration = Calibration.fit([0, 1, 2, 3], [0, 1, 0, 1])
    assert calibration == Calibration((0, 1.5, 3), (0.25, 0.5, 0.75))
    assert calibration.chance(np.array([-9, 0.75, 9])).tolist() == [0.25, 0.375, 0.75]
    assert Calibration.fit([1, 1], [0, 1]).chances == (0.5,)


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir, sample_table):
    labels = dict(sample_table("labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out = [
        (row, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.95
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.04


def test_classifier_scores_edge_case_rows_and_uses_full_text(spark):
    training_rows = [(n, prose(n, 200) if n % 2 else noise(n, 200)) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (777, 0),
        (5, 9),
    ]
    noisy_suffix_row = (100, prose("start", 1000) + noise("rest", 9000))
    docs_df = documents(
        spark, [*training_rows, *make_edge_case_rows(), noisy_suffix_row]
    )
    model = fit_compression_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=50
    )
    scored_rows = model.score(docs_df).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 < row.score < 1 and row.score == scores[row.text] for row in scored_rows
    )
    assert {row.value for row in scored_rows} == {"extra"}
    assert scores[None] == scores[""]
    assert scores[noisy_suffix_row[1]] < 0.3 < 0.8 < scores[prose("long", 40_000)]


def test_classifier_without_labels_or_documents(spark):
    model = fit_compression_classifier(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "text")])).first().score == 0.5


def test_jensen_shannon_distance(spark):
    cases = [
        ([1, 1], [5, 5]),
        ([3, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    pairs_df = spark.createDataFrame(cases, "p array<long>, q array<long>")
    actual = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(pairs_df.p, pairs_df.q)
        ).collect()
    ]
    assert actual[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert actual[3:] == [None, None]


def test_base_counts_match_brute_force(spark, small_tasks):
    repetitive_rows = [
        (n, prose(n, 7 + n, vocabulary=2).replace("e e e", "e\n")) for n in range(60)
    ]
    rows = [*make_edge_case_rows(), *repetitive_rows, (70, "a " * 8), (71, "a " * 9)]
    rows.append((72, "<x>\n \n<x>\n \n#*$%&|"))
    rows += [
        (73 + n, f"a{space}b \n" * 9) for n, space in enumerate("\t\v\f\r\x1c\xa0")
    ]
    # "plumless" and "buckeroo" have the same CRC-32, so two distinct windows have a hash collision.
    rows.append((80, "plumless a b c d e f g buckeroo a b c d e f g"))
    result_df = apply_divergence_rules(
        documents(spark, rows).withColumn("lang", F.lit(None))
    )
    assert not uses_python_worker(result_df)
    actual = result_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect()
    expected = [
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in rows
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_histogram_rules_reject_outliers_unless_text_is_short_or_language_unknown(
    spark,
):
    trusted_df = documents(spark, [(n, generate_prose(n, 300)) for n in range(20)])
    references_df = build_language_references(
        trusted_df.withColumn("lang", F.lit("en"))
    )
    cases = {
        "prose": ("en", generate_prose("new", 300), True),
        "shouting": ("en", generate_prose("new", 300).upper(), False),
        "keywords": ("en", prose("new", 300), False),
        "too few keywords to judge": ("en", prose("new", 40), True),
        "keywords of an unknown language": ("xx", prose("new", 300), True),
    }
    rows = [(name, lang, text) for name, (lang, text, _) in cases.items()]
    docs_df = spark.createDataFrame(rows, "name string, lang string, text string")
    actual = dict(
        apply_divergence_rules(docs_df, references_df).select("name", "kept").collect()
    )
    assert actual == {name: is_kept for name, (_, _, is_kept) in cases.items()}


def test_references_contain_most_frequent_words_of_any_length(spark):
    vocabularies = {
        "short": [a + b for a in "abcde" for b in "xyz"] + ["lengthy", "wordier"],
        "mixed": [
            "nevertheless",
            "a",
            "потому",
            "Of",
            "of",
            "12",
            "however",
            *"bcdefghijk",
        ],
        "long": [f"{letter}longword" for letter in "abcdefghijklm"],
    }
    rng = random.Random(3)
    rows = [
        (
            lang,
            " ".join(
                rng.choices(words, [1 / (n + 1) for n in range(len(words))], k=700)
            ),
        )
        for lang, words in vocabularies.items()
        for _ in range(4)
    ]
    references_df = build_language_references(
        spark.createDataFrame(rows, "lang string, text string")
    )
    actual = {row.lang: row for row in references_df.collect()}
    for lang in vocabularies:
        counts = Counter(
            " ".join(text for row_lang, text in rows if row_lang == lang)
            .lower()
            .split()
        )
        top_words = sorted(
            filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
        )[:10]
        expected = [counts[word] for word in top_words]
        assert actual[lang].words == top_words
        assert actual[lang].word_counts == [*expected, counts.total() - sum(expected)]


def test_rules_handle_empty_table(spark):
    assert (
        apply_divergence_rules(
            documents(spark, []).withColumn("lang", F.lit("en"))
        ).collect()
        == []
    )


def test_rules_agree_with_the_sample_labels(spark, sample_dir, sample_table):
    labels = dict(sample_table("labels", "doc_id", "quality"))
    texts = dict(sample_table("documents", "doc_id", "text"))
    result = queries.divergence_verdicts(spark, sample_dir).collect()
    assert all(
        row[1:6] == brute_force.compute_base_counts(texts[row.doc_id]) for row in result
    )
    high_quality_kept = [
        row.kept
        for row in result
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in result if labels.get(row.doc_id) == 0]
    assert np.mean(high_quality_kept) > 0.99
    assert np.mean(low_quality_kept) < 0.1

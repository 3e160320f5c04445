"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapledger.scratch import store
from tests.llm.corpus import documents, replace_random_words, make_edge_case_rows, prose


def write_tables(spark, data_dir, rows, labels, items):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs_df,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input and each stage's output, keyed by name. The low-quality text is synthetic."""
    data_dir = tmp_path_factory.mktemp("corpus")
    item = prose("item", 30)
    footer = prose("foot", 15)
    rows = [
        (n, prose(n, 200).replace(" ", " " if n % 4 else "### ")) for n in range(80)
    ]
    rows += [
        (100, f"{prose(100, 200)}\n{footer}"),
        (101, f"{prose(101, 200)}\n{footer}"),
        (102, prose(1, 200)),
        (103, replace_random_words(prose(2, 200), 1, "near")),
        (104, f"{prose(104, 100)} {item} {prose(-104, 100)}"),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)]
    write_tables(spark, data_dir, rows + make_edge_case_rows(), labels, [(0, item)])
    outputs = {
        "input": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = store(stage(spark, docs_df, str(data_dir)))
    return outputs


def test_each_stage_drops_only_expected_documents(results):
    ids_by_stage = [
        {r.doc_id for r in df.collect()} & set(range(200)) for df in results.values()
    ]
    dropped_ids = [
        before - after
        for before, after in zip(ids_by_stage, ids_by_stage[1:], strict=False)
    ]
    assert dropped_ids == [set(range(0, 80, 4)), {102}, {103}, {104}, set()]


def test_stages_preserve_schema_and_update_changed_texts(results):
    *document_dfs, packed_df = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in document_dfs)
    final_rows = document_dfs[-1].collect()
    assert {(row.kept, row.score, row.row) for row in final_rows} == {("extra",) * 3}
    assert all(
        row.n_chars == len(row.text) for row in final_rows if row.text is not None
    )
    assert [row.text for row in final_rows if row.doc_id == 101] == [prose(101, 200)]
    assert packed_df.filter("start = 0").count() == len(final_rows)


def test_detects_contamination_after_line_dedup_removes_middle_line(spark, tmp_path):
    first_line = prose("first", 24)
    middle_line = prose("inner", 16)
    last_line = prose("last", 8)
    item = f"{first_line}\n{middle_line}\n{last_line}"
    rows = [(n, f"{prose(n, 50)} {item} {prose(-n, 50)}") for n in (1, 2)] + [
        (3, prose(3, 90))
    ]
    write_tables(spark, tmp_path, [], [], [(0, item)])
    docs_df = store(
        corpus_pipeline.drop_repeated_lines(
            spark, documents(spark, rows), str(tmp_path)
        )
    )
    assert {row.doc_id: middle_line in row.text for row in docs_df.collect()} == {
        1: 1,
        2: 0,
        3: 0,
    }
    decontaminated_df = corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path))
    assert [row.doc_id for row in decontaminated_df.collect()] == [3]


def test_downstream_stages_keep_null_and_blank_texts(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [(0, prose("item", 30))])
    docs_df = documents(spark, [(1, None), (2, ""), (2, ""), (None, " "), (None, None)])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.count() == 5


def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, tmp_path):
    text_a = prose("one", 200)
    text_b = prose("other", 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, f"{text_a} more"),
        (1, "apart"),
        (None, text_b),
        (None, text_b),
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert sorted(row.text for row in deduplicated_df.collect()) == sorted(
        [text_a, "apart", text_b]
    )


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

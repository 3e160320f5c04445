"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
schema. Rows with null or duplicate ids are processed normally, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm.columns import WORD_PATTERN
from tapledger.llm.compression_classifier import (
    KEEP_SCORE_THRESHOLD,
    fit_compression_classifier,
)
from tapledger.llm.decontamination import find_contamination
from tapledger.llm.line_dedup import remove_repeated_lines
from tapledger.llm.near_duplicates import find_near_duplicate_components
from tapledger.llm.packing import pack_documents, unpack_segments
from tapledger.llm.queries import is_held_out, load
from tapledger.operators.ranking import top_per_group
from tapledger.scratch import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects.

    Null or empty text is scored like a typical labelled document. If there are no labels, all
    documents are kept.
    """
    labels = load(spark, sf_dir, "labels").filter(~is_held_out())
    scored = fit_compression_classifier(docs, labels).score(_wrap_input_rows(docs))
    return scored.filter(F.col("score") >= KEEP_SCORE_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed when the text changes. Documents whose text was already null or empty
    pass through unchanged.
    """
    cleaned = remove_repeated_lines(_wrap_input_rows(docs))
    is_changed = F.col("n_removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    return (
        cleaned.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
        .select(F.when(is_changed, updated_row).otherwise(F.col("row")).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents sharing 80% of their five-word shingles.

    Ties on id, including all-null ids, are broken by the smallest text. Documents with no words
    are not clustered and are always kept.
    """
    retained = find_near_duplicate_components(_wrap_input_rows(docs)).filter("kept")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained.select("row.*")
    deduplicated = top_per_group(
        retained.filter("n_shingles > 0"), ["component_key"], ["text"], 1
    )
    return deduplicated.select("row.*").union(
        retained.filter("n_shingles = 0").select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or excerpt. Null and empty texts are kept."""
    flagged = find_contamination(
        _wrap_input_rows(docs), load(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its ids and position in a 2,048-token sequence."""
    return unpack_segments(pack_documents(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a ``row`` struct, so outputs cannot overwrite any column."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))

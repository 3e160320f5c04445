"""Queries that run each operator with its production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.llm import warc
from tapledger.llm.compression_classifier import (
    KEEP_SCORE_THRESHOLD,
    fit_compression_classifier,
)
from tapledger.llm.decontamination import find_contamination
from tapledger.llm.divergence_rules import apply_divergence_rules
from tapledger.llm.line_dedup import remove_repeated_lines
from tapledger.llm.near_duplicates import find_near_duplicate_components
from tapledger.llm.packing import pack_documents, unpack_segments
from tapledger.llm.substring_dedup import remove_repeated_passages
from tapledger.llm.token_shards import read_token_shards, write_token_shards
from tapledger.scratch import ScratchWorkspace
from tapledger.session import new_scratch_folder
from tapledger.sources.datasets import dataset_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(dataset_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out for classifier evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    segments = unpack_segments(pack_documents(load(spark, data_dir, "documents")))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read back each document's offset and checksum."""
    shard_dir = new_scratch_folder(spark, "token-shards")
    write_token_shards(load(spark, data_dir, "documents"), shard_dir)
    stored = read_token_shards(spark, shard_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout."""
    docs = load(spark, data_dir, "documents")
    training_labels = load(spark, data_dir, "labels").filter(~is_held_out())
    scored = fit_compression_classifier(docs, training_labels).score(docs)
    predicted = (F.col("score") >= KEEP_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "margin"
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's profile and filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_divergence_rules(load(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts that share 80% of word bigrams."""
    components = find_near_duplicate_components(
        load(spark, data_dir, "documents"), shingle_words=2
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


REMOVED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
marked AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_later
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(load(spark, data_dir, "documents"))
    checksum = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", checksum)


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) largest
      FROM pages)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and read each record back by its offset."""
    archive_dir = new_scratch_folder(spark, "warc")
    with ScratchWorkspace(spark, "warc-streams") as workspace:
        streams = warc.write_archives(
            load(spark, data_dir, "pages"), workspace.new_folder()
        )
        warc.normalise_archives(streams, archive_dir)
    has_payload = F.col("record_type") == "response"
    size = F.when(has_payload, F.length("payload")).otherwise(F.col("declared_bytes"))
    sha1 = F.when(has_payload, F.sha1("payload")).otherwise(F.col("declared_sha1"))
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        size.alias("payload_bytes"),
        sha1.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, returning the cleaned text and the removed runs."""
    cleaned = remove_repeated_lines(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "removed_runs", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item or excerpt, with the details of each match."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark)
    n_matches = F.size("matches").alias("n_matches")
    return contamination.select(
        "doc_id", "contaminated", n_matches, "matches", "excerpts"
    )

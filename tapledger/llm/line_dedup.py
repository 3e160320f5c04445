"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so it only splits its document into segments of repeated
lines. The suffix array is built over those segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import let
from tapledger.llm.columns import (
    join_as_struct,
    digest,
    document_key,
    select_keyed_texts,
    sanitize_text,
)
from tapledger.llm.suffix_array import compute_longest_previous_factors
from tapledger.scratch import ScratchWorkspace, store


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = 0,
    min_wordless_chars: int = 50,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_removed_lines`` and ``removed_runs``.

    Lines are split on line feeds and compared exactly. A run of consecutive lines is removed if the
    same run starts earlier, either in the same document or in one with a smaller ``doc_id``, and it
    has at least ``min_lines`` lines and ``min_chars`` characters (always true with the defaults).
    A run with no letters or digits must also have at least ``min_wordless_chars`` characters, so a
    blank line or closing brace is removed only as part of a longer repeat. The first occurrence of
    each line is kept.

    ``removed_runs`` holds the 0-based ``start`` and the ``length`` of each maximal removed run;
    runs with different sources may overlap. Text with no removed lines is unchanged, even if null,
    and text with all lines removed becomes empty. Duplicate rows count as one document, different
    texts with the same id are ordered by hash, and rows with a null id are neither modified nor
    matched against.
    """
    if min_lines < 1 or min(min_chars, min_wordless_chars) < 0:
        raise ConfigurationError(
            "min_lines must be positive and character counts not negative"
        )
    with ScratchWorkspace(docs.sparkSession, "lines") as workspace:
        lines = workspace.store(
            _find_repeated_lines(select_keyed_texts(docs), workspace)
        )
        repeats = compute_longest_previous_factors(lines, workspace)
        runs = store(
            _find_maximal_runs(lines, repeats, min_lines, min_chars, min_wordless_chars)
        )

    joined, match_col = join_as_struct(docs, runs, document_key())
    doc_runs = F.coalesce(F.col(match_col).runs, F.array())
    removed_positions = F.flatten(
        F.transform(doc_runs, lambda r: F.sequence(r.start, r.start + r.length - 1))
    )
    return joined.withColumns(
        {
            "text": F.when(
                F.size(doc_runs) > 0, _remove_lines(removed_positions)
            ).otherwise(F.col("text")),
            "n_removed_lines": F.size(F.array_distinct(removed_positions)).cast("long"),
            "removed_runs": doc_runs,
        }
    ).drop(match_col)


def _find_repeated_lines(texts: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Return repeated lines as suffix array input, with ``chars`` and ``has_word`` columns."""
    lines = texts.select(
        F.struct("doc_id", "variant").alias("sequence"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    line_columns = {
        "digest": digest(F.col("line")),
        "chars": F.length("line"),
        "has_word": F.col("line").rlike(r"[\p{L}\p{N}]"),
    }
    lines = workspace.store(lines.withColumns(line_columns).drop("line"))
    duplicate_digests = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("digest")
    )
    line_ids = workspace.store(
        duplicate_digests.select("digest", F.monotonically_increasing_id().alias("id"))
    )

    desc_window = Window.partitionBy("sequence").orderBy(F.desc("position"))
    position = F.col("position")
    is_segment_end = ~F.lag(position).over(desc_window).eqNullSafe(position + 1)
    return (
        lines.join(line_ids, "digest")
        .drop("digest")
        .distinct()
        .withColumn("end", F.when(is_segment_end, position + 1))
        .withColumn("to_end", F.min("end").over(desc_window) - position)
        .drop("end")
    )


def _find_maximal_runs(
    lines: DataFrame,
    repeats: DataFrame,
    min_lines: int,
    min_chars: int,
    min_wordless_chars: int,
) -> DataFrame:
    """Return each document's repeats that meet the size thresholds and are not a suffix of a longer one."""
    line_struct = F.struct(
        "position", "chars", "has_word", F.coalesce("length", F.lit(0)).alias("length")
    )
    lines_by_doc = (
        lines.join(repeats, ["sequence", "position"], "left")
        .groupBy("sequence")
        .agg(F.sort_array(F.collect_list(line_struct)).alias("lines"))
    )

    def extract_runs(doc_lines: Column) -> Column:
        def is_run_start(line: Column, index: Column) -> Column:
            is_maximal = F.coalesce(
                F.get(doc_lines, index - 1).length <= line.length, F.lit(True)
            )
            run = F.slice(doc_lines, index + 1, line.length)
            n_chars = F.aggregate(
                run.chars, F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            has_content = F.array_contains(run.has_word, True) | (
                n_chars >= min_wordless_chars
            )
            return (
                (line.length >= min_lines)
                & is_maximal
                & (n_chars >= min_chars)
                & has_content
            )

        def to_run(line: Column) -> Column:
            return F.struct(line.position.alias("start"), line.length.alias("length"))

        return F.transform(F.filter(doc_lines, is_run_start), to_run)

    runs_by_doc = lines_by_doc.select(
        "sequence.*", let(F.col("lines"), extract_runs).alias("runs")
    )
    return runs_by_doc.filter(F.size("runs") > 0)


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(sanitize_text(), "\n"), join_remaining_lines)

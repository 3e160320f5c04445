"""Deduplicate passages across documents by compacting a De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. A passage shared
between documents is a path of repeated edges.

1. Minimizers, about one per thirteen words, identify candidate regions. Equal windows have equal
   minimizers, so there are no false negatives, and edges outside these regions are never shuffled.
2. Each repeated edge is assigned the coordinate of its first occurrence, called its source.
3. A self-join of each edge with the one preceding its source finds the nonbranching paths. These
   are compacted into unitigs, which occur wherever their first edge does.
4. Each later occurrence is verified against the SHA-256 of the words at the unitig's source, so a
   collision of the 64-bit edge hashes can never remove a word.

Edges are aggregated map-side and all joins are between materialised tables, so adaptive query
execution can handle the skew from a passage shared by very many documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tapledger.errors import ConfigurationError
from tapledger.llm.batches import (
    expand_ranges,
    sliding_reduce,
    split_batches,
    split_words,
)
from tapledger.llm.columns import (
    join_as_struct,
    document_key,
    select_keyed_texts,
    sanitize_text,
    with_derived_columns,
)
from tapledger.llm.numbering import with_row_index
from tapledger.operators.skew import measured_join
from tapledger.scratch import ScratchWorkspace, store

_DOCUMENT_KEY = ["doc_id", "variant"]
# A coordinate packs the candidate document's index (high bits) and the word position (low bits).
_POSITION_BITS = 27
_DOC_NO_EXPR = f"shiftright(coordinate, {_POSITION_BITS}) AS doc_no"
_POSITION_EXPR = f"int(coordinate % {2**_POSITION_BITS}) AS position"
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Deduplicate passages, adding ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word is removed if it lies in ``window`` consecutive words that also occur in a document with
    a smaller ``doc_id``. Windows are matched against the original input, and repeats within a
    single document are kept. ``removed`` lists the ``start`` and exclusive ``end`` of each removed
    span as word offsets. ``kept_text`` is the remaining words joined by single spaces, and is empty
    for a null text.

    Rows with the same id are not deduplicated against each other. A row with a null id has no
    order relative to other rows, so it is left intact and causes no removals elsewhere.
    """
    if window < 1:
        raise ConfigurationError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    with ScratchWorkspace(docs.sparkSession, "passages") as workspace:
        candidates = workspace.store(_find_candidate_regions(texts, window, workspace))
        occurrences = workspace.store(_extract_edge_occurrences(candidates, window))
        unitigs = workspace.store(
            _compact_unitigs(workspace.store(_find_repeated_edges(occurrences)))
        )
        unitig_digests = workspace.store(
            _with_source_digest(unitigs, candidates, window)
        )
        spans = store(_find_duplicate_spans(occurrences, unitig_digests, candidates))

    joined, match_col = join_as_struct(docs, spans, document_key())
    remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))
    result = remove_spans_udf(sanitize_text(), F.col(match_col).spans)
    cleaned = with_derived_columns(
        joined, result, lambda struct: {key: struct[key] for key in _RESULT_TYPE.names}
    )
    return cleaned.drop(match_col)


def _find_candidate_regions(
    texts: DataFrame, window: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return documents that share a minimizer, with their text and the matching window ranges."""
    seed_words = (window + 1) // 2

    def find_minimizer_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            seed_hashes = sliding_reduce(words.hashes(), seed_words)
            min_hashes = sliding_reduce(
                seed_hashes, window - seed_words + 1, np.minimum
            )
            window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
            starts = expand_ranges(words.bounds[:-1], window_counts)
            rows, minimizers = (
                np.repeat(np.arange(len(batch)), window_counts),
                min_hashes[starts],
            )
            is_run_start = np.ones(len(starts), bool)
            is_run_start[1:] = (minimizers[1:] != minimizers[:-1]) | (
                rows[1:] != rows[:-1]
            )
            rows = rows[is_run_start]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                    "position": (starts[is_run_start] - words.bounds[rows]).astype(
                        np.int32
                    ),
                    "minimizer": minimizers[is_run_start].view(np.int64),
                    "windows": np.diff(
                        np.flatnonzero(is_run_start), append=len(starts)
                    ).astype(np.int32),
                }
            )

    schema = "doc_id long, variant long, position int, minimizer long, windows int"
    runs = workspace.store(texts.mapInArrow(find_minimizer_runs, schema))
    minimizer_flags = runs.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    regions = (
        measured_join(
            runs,
            minimizer_flags.where("is_shared").select("minimizer"),
            ["minimizer"],
            "left_semi",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("position", "windows")).alias("regions"))
    )
    regions = with_row_index(regions, _DOCUMENT_KEY, "doc_no", workspace)
    return texts.join(regions, _DOCUMENT_KEY).dropDuplicates(_DOCUMENT_KEY)


def _extract_edge_occurrences(candidates: DataFrame, window: int) -> DataFrame:
    """Return the ``edge`` hash and ``coordinate`` of each candidate window.

    ``before`` is the hash of the preceding word, or 0 at the start of a document.
    """

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            hashes = words.hashes()
            region_starts, window_counts = (
                field.to_numpy() for field in batch["regions"].flatten().flatten()
            )
            rows = np.repeat(
                np.arange(len(batch)), batch["regions"].value_lengths().to_numpy()
            )
            if np.diff(words.bounds).max() >= 2**_POSITION_BITS:
                raise ValueError(f"a document has {2**_POSITION_BITS} words or more")
            positions = expand_ranges(region_starts, window_counts)
            rows = np.repeat(rows, window_counts)
            starts = words.bounds[rows] + positions
            yield pa.record_batch(
                {
                    "edge": sliding_reduce(hashes, window)[starts].view(np.int64),
                    "coordinate": (batch["doc_no"].to_numpy()[rows] << _POSITION_BITS)
                    + positions,
                    "before": np.where(
                        positions > 0, hashes[starts - 1].astype(np.int32) | 1, 0
                    ),
                }
            )

    return candidates.mapInArrow(
        extract_edges, "edge long, coordinate long, before int"
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated edge with its first ``coordinate`` and occurrence count.

    ``has_one_way_in`` is true when every occurrence is preceded by the same word.
    """
    return (
        occurrences.groupBy("edge")
        .agg(
            F.min("coordinate").alias("coordinate"),
            F.count("*").alias("copies"),
            (F.min("before") == F.max("before")).alias("has_one_way_in"),
        )
        .where("copies > 1")
    )


def _compact_unitigs(edges: DataFrame) -> DataFrame:
    """Return the first ``edge``, source and ``n_edges`` of each maximal nonbranching path.

    An edge extends a path if all its occurrences follow the same edge, and that edge occurs nowhere
    else. The sources of a path's edges are then consecutive, so a running count of head edges
    gives the path id.
    """
    predecessors = edges.selectExpr(
        "coordinate + 1 AS coordinate", "copies AS copies_before"
    )
    extends_path = F.col("has_one_way_in") & F.col("copies").eqNullSafe(
        F.col("copies_before")
    )
    source_window = Window.partitionBy("doc_no").orderBy("position")
    return (
        edges.join(predecessors, "coordinate", "left")
        .select(
            F.expr(_DOC_NO_EXPR),
            F.expr(_POSITION_EXPR),
            F.when(~extends_path, F.col("edge")).alias("head"),
        )
        .withColumn("path", F.count("head").over(source_window))
        .groupBy("doc_no", "path")
        .agg(
            F.max("head").alias("edge"),
            F.min("position").alias("position"),
            F.count("*").alias("n_edges"),
        )
    )


def _with_source_digest(
    unitigs: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each unitig's first ``edge``, ``source_id``, ``n_words`` and digest (``seal``)."""

    @F.arrow_udf("array<binary>")
    def compute_digests(texts: pa.Array, paths: pa.Array) -> pa.Array:
        digests = []
        for text, doc_paths in zip(texts, paths, strict=True):
            words = _words(text)
            digests.append(
                [
                    _span_digest(words, span["position"], span["n_words"])
                    for span in doc_paths.as_py()
                ]
            )
        return pa.array(digests, pa.list_(pa.binary()))

    n_words = (F.col("n_edges") + window - 1).cast("int").alias("n_words")
    paths_by_source = unitigs.groupBy("doc_no").agg(
        F.collect_list(F.struct("edge", "position", n_words)).alias("path")
    )
    return (
        candidates.join(paths_by_source, "doc_no")
        .select("doc_id", "path", compute_digests("text", "path").alias("seal"))
        .select(
            F.col("doc_id").alias("source_id"), F.inline(F.arrays_zip("path", "seal"))
        )
        .select("path.edge", "source_id", "path.n_words", "seal")
    )


def _find_duplicate_spans(
    occurrences: DataFrame, unitig_digests: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each document's ``spans`` that match a unitig from a document with a smaller id."""
    span = F.struct(F.expr(_POSITION_EXPR), "n_words", "seal", "source_id")
    matches_by_doc = occurrences.join(unitig_digests, "edge").groupBy(
        F.expr(_DOC_NO_EXPR)
    )
    return (
        candidates.join(
            matches_by_doc.agg(F.collect_list(span).alias("spans")), "doc_no"
        )
        .selectExpr(
            *_DOCUMENT_KEY, "filter(spans, span -> span.source_id < doc_id) AS spans"
        )
        .where("size(spans) > 0")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    get_span_fields = itemgetter("position", "n_words", "seal")
    for text, doc_spans in zip(texts, spans, strict=True):
        words = _words(text)
        removed: list[list[int]] = []
        for start, length, digest in sorted(
            map(get_span_fields, doc_spans.as_py() or ())
        ):
            if _span_digest(words, start, length) != digest:
                continue
            if removed and start <= removed[-1][1]:
                removed[-1][1] = max(removed[-1][1], start + length)
            else:
                removed.append([start, start + length])
        boundaries = [0, *chain.from_iterable(removed), len(words)]
        kept_spans = (
            words[a:b] for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        kept_text = b" ".join(chain.from_iterable(kept_spans))
        n_removed = sum(end - start for start, end in removed)
        results.append((len(words), n_removed, list(map(tuple, removed)), kept_text))
    return pa.array(results, _RESULT_TYPE)


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split()


def _span_digest(words: list[bytes], start: int, length: int) -> bytes:
    return hashlib.sha256(b" ".join(words[start : start + length])).digest()[:16]

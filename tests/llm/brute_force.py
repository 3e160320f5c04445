"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeated = {
        i + k
        for i, w in enumerate(windows(tokens, 8))
        if ngram_counts[w] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    result = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min(
            (rows[m][0] for m in group if rows[m][0] is not None), default=None
        )
        result.append((doc_id, len(shingles), component_id, doc_id == component_id))
    return result


def without_passages(rows: list[tuple], width: int) -> list[tuple]:
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in rows:
        for window in windows(words(text), width) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        indexed_windows = (
            enumerate(windows(tokens, width)) if doc_id is not None else ()
        )
        removed = {
            i + k
            for i, window in indexed_windows
            if min_doc_ids[window] < doc_id
            for k in range(width)
        }
        kept_text = " ".join(word for i, word in enumerate(tokens) if i not in removed)
        result.append((doc_id, len(tokens), len(removed), kept_text))
    return result


def without_lines(
    rows: list[tuple], min_lines: int, min_chars: int, min_wordless_chars: int = 50
) -> list[tuple]:
    """Remove repeated runs of lines, keeping the first occurrence.

    Different texts with the same ID must not share lines, as their order is not modelled.
    """
    seen_runs: set[tuple] = set()
    cleaned = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if (
                    run in seen_runs
                    and len(run) >= min_lines
                    and len("".join(run)) >= min_chars
                ):
                    joined = "".join(run)
                    if (
                        any(map(str.isalnum, joined))
                        or len(joined) >= min_wordless_chars
                    ):
                        removed.update(range(start, end))
                seen_runs.add(run)
        kept_text = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        cleaned[doc_id, text] = (doc_id, kept_text, len(removed))
    return [cleaned.get(row, (*row, 0)) for row in rows]


def compute_best_similarities(
    rows: list[tuple], items: list[tuple], width: int = 5
) -> dict[tuple, float]:
    """Return the highest span similarity for each (document, item) pair that shares a shingle."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_texts = {tuple(tokenize(text)) for _, text in items}
    item_frequencies = Counter(
        shingle for text in item_texts for shingle in set(windows(list(text), width))
    )
    weights = {
        shingle: 1 / (1 + math.log(n)) for shingle, n in item_frequencies.items()
    }
    similarities = {}
    for doc_id, text in rows:
        tokens = tokenize(text)
        shared = weights.keys() & windows(tokens, width)
        for item_id, item in items if shared else ():
            item_shingles = set(windows(tokenize(item), width))
            for span in (
                windows(tokens, min(len(tokenize(item)), len(tokens)))
                if item_shingles & shared
                else ()
            ):
                span_shingles = set(windows(list(span), width))
                overlap = sum(
                    weights[shingle] for shingle in item_shingles & span_shingles
                )
                total = (
                    sum(weights[shingle] for shingle in item_shingles)
                    + overlap
                    + len(span_shingles - item_shingles)
                )
                similarities[doc_id, item_id] = max(
                    2 * overlap / total, similarities.get((doc_id, item_id), 0)
                )
    return similarities

"""Quality rules that compare each document's histograms with a per-language reference.

Prose in a given language has a stable distribution of letters, spaces and punctuation, and stable
frequencies for its most common words. Tables, all-caps text, keyword lists and symbol noise do not.
The reference histograms are partially aggregated to a few thousand rows per task before the
shuffle, and scoring documents needs no shuffle. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.expressions import evaluate_once, let
from tapledger.llm.columns import join_as_struct, sanitize_text, with_derived_columns
from tapledger.operators.skew import lookup_join, measured_join
from tapledger.scratch import ScratchWorkspace, store

# Lowercase and caseless letters, whitespace, uppercase letters, digits and prose punctuation.
# All remaining characters form one additional class.
CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# In Java regexes, whitespace is U+0020 and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"
_LETTERS_ONLY_PATTERN = r"\A[\p{L}\p{M}]+\z"
# Terms up to this length are counted individually; longer terms are first counted by hash bucket.
# Both constants affect only the cost of finding the top terms, not the result.
_SHORT_TERM_LENGTH = 4
_TERM_BUCKETS = 2048


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated eight-word windows allowed by
            the base rules.
        max_character_distance: Maximum Jensen-Shannon distance (0 to 1) between a long document's
            character class histogram and the reference.
        max_word_distance: The equivalent limit for the common word histogram.
        min_characters: The character histogram check is skipped below this many characters.
        min_terms: The word histogram check is skipped below this many words.
        noise_allowance: Extra tolerance for sampling noise in short texts, as a multiple of the
            expected divergence of a sample with the same word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.14
    max_word_distance: float = 0.22
    min_characters: int = 100
    min_terms: int = 50
    noise_allowance: float = 2.0


def build_language_references(
    docs: DataFrame, *, common_words: int = 10, min_reference_words: int = 2000
) -> DataFrame:
    """Build reference histograms for each ``lang`` from all of ``docs``.

    Returns ``lang``, ``characters`` (a count per class), ``words`` (the most common letters-only
    words, lowercased) and ``word_counts`` (their counts, followed by the total for all other
    words). The null language and languages with fewer than ``min_reference_words`` words fall back
    to the corpus-wide character histogram and have no word histogram.
    """
    texts = docs.select(_language().alias("lang"), sanitize_text().alias("text"))
    with ScratchWorkspace(docs.sparkSession, "references") as workspace:
        term_counts = workspace.store(_count_terms_and_buckets(texts))
        language_totals = _aggregate_language_totals(texts, term_counts)
        candidate_terms = _count_candidate_terms(
            texts, term_counts, common_words, workspace
        )
        top_terms = _select_top_terms(candidate_terms, common_words)
        language_stats = workspace.store(
            language_totals.join(top_terms, "lang", "left")
        )
        corpus_counts = language_stats.agg(_sum_class_counts()).first()[0]

        has_reference = (F.col("lang") != "") & (F.col("terms") >= min_reference_words)
        word_counts = _append_remainder(F.col("common.count"), F.col("terms"))
        return store(
            language_stats.select(
                "lang",
                F.when(has_reference, F.col("characters"))
                .otherwise(F.lit(corpus_counts))
                .alias("characters"),
                F.when(has_reference, F.col("common.term")).alias("words"),
                F.when(has_reference, word_counts).alias("word_counts"),
            )
        )


def apply_divergence_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules | None = None,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to ``docs``, which must include a ``lang`` column.

    ``references`` come from :func:`build_language_references`. By default they are built from all
    ``docs`` whose characters are at most 1% symbols; build them from trusted text if other kinds of
    low-quality content may dominate a language. The added columns are:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in eight-word windows that occur more than once in the text;
    * ``character_distance`` and ``word_distance``: null if the text is too short for that
      histogram or there is no reference, in which case the check passes;
    * ``base_failed``, which is true for null or empty text, and ``kept``.
    """
    rules = rules or DivergenceRules()
    if references is None:
        is_prose = let(
            sanitize_text(), lambda text: 100 * _count_symbols(text) <= F.length(text)
        )
        references = build_language_references(docs.filter(is_prose))
    joined, ref_col = join_as_struct(
        docs, references, {"lang": _language()}, lookup_join
    )
    metrics = let(
        sanitize_text(), lambda text: _compute_text_metrics(text, F.col(ref_col).words)
    )
    scored = with_derived_columns(
        joined, metrics, lambda m: _build_verdict_columns(m, F.col(ref_col), rules)
    )
    return scored.drop(ref_col)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance (0 to 1) between two count arrays, or null if either is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).when(p == 0, 0.0)

    terms = F.zip_with(
        _to_proportions(counts),
        _to_proportions(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_total(terms, "double") / 2))


def _compute_text_metrics(text: Column, common_words: Column) -> Column:
    def build_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _count_symbols(text).alias("n_symbols"),
            _count_duplicates(lines).alias("n_dup_lines"),
            _count_words_in_repeats(words).alias("n_repeat_words"),
            _count_character_classes(text).alias("characters"),
            _count_common_words(words, common_words).alias("word_counts"),
        )

    return let(_words(text), build_metrics)


def _build_verdict_columns(
    metrics: Column, reference: Column, rules: DivergenceRules
) -> dict[str, Column]:
    def check_histogram(
        histogram: str, min_count: int, max_distance: float
    ) -> tuple[Column, Column]:
        counts = metrics[histogram]
        is_long_enough = _total(counts) >= min_count
        distance = F.when(
            is_long_enough, jensen_shannon_distance(counts, reference[histogram])
        )
        sampling_noise = F.try_divide(
            F.size(counts) - 1, 8 * math.log(2) * metrics.n_words
        )
        threshold = F.sqrt(max_distance**2 + rules.noise_allowance * sampling_noise)
        return distance, F.coalesce(distance <= threshold, F.lit(True))

    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_metrics = {name: metrics[name].cast("long") for name in metric_names}
    too_repetitive = (
        100 * base_metrics["n_repeat_words"]
        > rules.max_repeat_percent * base_metrics["n_words"]
    )
    base_failed = (base_metrics["n_words"] < rules.min_words) | too_repetitive
    char_distance, chars_passed = check_histogram(
        "characters", rules.min_characters, rules.max_character_distance
    )
    word_distance, words_passed = check_histogram(
        "word_counts", rules.min_terms, rules.max_word_distance
    )
    return base_metrics | {
        "character_distance": char_distance,
        "word_distance": word_distance,
        "base_failed": base_failed,
        "kept": ~base_failed & chars_passed & words_passed,
    }


def _count_words_in_repeats(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return _total(F.transform(starts, count_newly_covered))

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            window = F.concat(F.substring_index(entry, " ", REPEAT_WINDOW), F.lit(" "))
            return let(
                window,
                lambda prefix: prev_entry.startswith(prefix)
                | next_entry.startswith(prefix),
            )

        duplicates = F.filter(sorted_entries, is_duplicate)
        return F.sort_array(
            F.transform(duplicates, lambda e: F.substring_index(e, " ", -1).cast("int"))
        )

    # Encode each candidate window as its text plus its start, so sorting makes duplicates adjacent.
    entries = F.transform(
        _candidate_repeat_starts(words),
        lambda start: F.concat_ws(
            " ", F.slice(words, start, REPEAT_WINDOW), start.cast("string")
        ),
    )
    n_repeat_words = let(
        let(F.sort_array(entries), find_repeat_starts), count_covered_words
    )
    return F.coalesce(F.when(F.size(words) > REPEAT_WINDOW, n_repeat_words), F.lit(0))


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the 1-based starts of windows with a duplicate hash, or null if there are none."""

    def double_window(hashes: Column, width: int) -> Column:
        def combine_pairs(values: Column) -> Column:
            shifted = F.slice(values, width + 1, F.size(values) - width)
            return F.zip_with(
                values, shifted, lambda a, b: a.bitwiseXOR(F.shiftleft(b, width))
            )

        return let(hashes, combine_pairs)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate_hash(entry: Column, index: Column) -> Column:
            prev_xor, next_xor = (
                entry.bitwiseXOR(F.get(sorted_entries, index + step))
                for step in (-1, 1)
            )
            return (F.shiftright(prev_xor, 31) == 0) | (F.shiftright(next_xor, 31) == 0)

        duplicates = F.filter(sorted_entries, has_duplicate_hash)
        return F.transform(
            duplicates, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int") + 1
        )

    def find_candidates(hashes: Column) -> Column:
        # Pack the hash into the high bits and the position into the low bits.
        packed = F.transform(
            hashes, lambda value, index: F.shiftleft(value, 31).bitwiseOR(index)
        )
        return F.when(
            _count_duplicates(hashes) > 0,
            let(F.sort_array(packed), find_duplicate_starts),
        )

    hashes = reduce(
        double_window, (1, 2, 4), F.transform(words, lambda word: F.crc32(word))
    )
    return let(F.slice(hashes, 1, F.size(words) - REPEAT_WINDOW + 1), find_candidates)


def _count_character_classes(text: Column) -> Column:
    """Count characters per class, handling spaces and a-z first because they make up most text."""

    def count_by_class(remaining: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(remaining))

        def prepend_class_count(stripped: Column) -> Column:
            return F.array_prepend(
                count_by_class(stripped, classes[1:]),
                F.length(remaining) - F.length(stripped),
            )

        return let(
            F.regexp_replace(remaining, f"[{classes[0]}]+", ""), prepend_class_count
        )

    def build_histogram(remaining: Column) -> Column:
        n_spaces = _count_occurrences(text, F.lit(" ")).cast("int")
        ascii_counts = let(
            n_spaces,
            lambda n: F.array(F.octet_length(text) - F.octet_length(remaining) - n, n),
        )
        other_counts = count_by_class(remaining, CHARACTER_CLASSES)
        return F.zip_with(
            other_counts,
            ascii_counts,
            lambda count, extra: count + F.coalesce(extra, F.lit(0)),
        )

    return let(F.regexp_replace(text, "[a-z ]+", ""), build_histogram)


def _count_common_words(words: Column, common_words: Column) -> Column:
    max_length = F.array_max(F.transform(common_words, F.length))
    candidates = let(
        max_length, lambda limit: F.filter(words, lambda word: F.length(word) <= limit)
    )
    # Join with two spaces so that matches for adjacent space-padded words do not overlap.
    search_text = F.lower(F.concat_ws("  ", F.lit(""), candidates, F.lit("")))
    padded_words = F.transform(
        common_words, lambda word: F.concat(F.lit(" "), word, F.lit(" "))
    )
    counts = let(
        search_text,
        lambda text: F.transform(
            padded_words, lambda word: _count_occurrences(text, word)
        ),
    )
    return let(counts, lambda values: _append_remainder(values, F.size(words)))


def _aggregate_language_totals(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
    class_counts = texts.select(
        "lang", evaluate_once(characters=let(F.col("text"), _count_character_classes))
    )
    term_totals = term_counts.groupBy("lang").agg(F.sum("count").alias("terms"))
    return (
        class_counts.groupBy("lang")
        .agg(_sum_class_counts())
        .join(term_totals, "lang", "left")
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Return one row per word with its lowercase ``term``, ``lang`` and ``bucket`` (-1 if short)."""
    words = let(F.lower("text"), _words)
    bucket = F.when(
        F.length("term") > _SHORT_TERM_LENGTH, F.pmod(F.hash("term"), _TERM_BUCKETS)
    )
    terms = texts.select("lang", F.explode(words).alias("term"))
    return terms.withColumn("bucket", bucket.otherwise(-1))


def _count_terms_and_buckets(texts: DataFrame) -> DataFrame:
    """Count each short ``term`` and each hash ``bucket`` of longer terms, per ``lang``."""
    short_term = F.when(F.col("bucket") < 0, F.col("term")).otherwise("")
    return (
        _explode_terms(texts)
        .groupBy("lang", "bucket", short_term.alias("term"))
        .count()
    )


def _count_candidate_terms(
    texts: DataFrame, term_counts: DataFrame, top_k: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return the exact ``count`` of every ``term`` that could be in the top k for its ``lang``.

    A bucket's count is an upper bound for each of its terms. Only buckets that reach the count of
    the k-th most frequent short term are recounted per term, so the long tail of the vocabulary is
    never shuffled.
    """
    short_terms = term_counts.filter("bucket < 0").drop("bucket")
    min_count = F.coalesce(F.get("common", top_k - 1)["count"], F.lit(0))
    buckets = term_counts.filter("bucket >= 0").join(
        _select_top_terms(short_terms, top_k), "lang", "left"
    )
    heavy_buckets = workspace.store(
        buckets.filter(F.col("count") >= min_count).select("lang", "bucket")
    )
    if heavy_buckets.isEmpty():
        return short_terms
    texts_to_recount = measured_join(
        texts, heavy_buckets.select("lang").distinct(), ["lang"], "left_semi"
    )
    long_terms = measured_join(
        _explode_terms(texts_to_recount), heavy_buckets, ["lang", "bucket"], "left_semi"
    )
    return short_terms.unionByName(long_terms.groupBy("lang", "term").count())


def _select_top_terms(counts: DataFrame, top_k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "term")
    )
    return (
        counts.filter(F.col("term").rlike(_LETTERS_ONLY_PATTERN))
        # Spark also applies this limit before the shuffle, so no task gets a language's full vocabulary.
        .withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term", "count"))).alias(
                "common"
            )
        )
    )


def _sum_class_counts() -> Column:
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    sums = (F.coalesce(F.sum(F.col("characters")[i]), F.lit(0)) for i in class_indices)
    return F.array(*sums).alias("characters")


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _words(text: Column) -> Column:
    """Split on whitespace, skipping the regex in the common case of only spaces and line feeds."""
    has_other_whitespace = reduce(operator.or_, map(text.contains, "\t\v\f\r"))
    simple_split = F.array_remove(
        F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), ""
    )
    return F.when(
        has_other_whitespace, F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    ).otherwise(simple_split)


def _count_symbols(text: Column) -> Column:
    counts = (
        F.when(text.contains(symbol), _count_occurrences(text, F.lit(symbol)))
        for symbol in SYMBOLS
    )
    return reduce(operator.add, (count.otherwise(0) for count in counts))


def _count_occurrences(text: Column, substring: Column) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, substring))
    return F.call_function("div", removed_bytes, F.octet_length(substring))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda items: F.size(items) - F.size(F.array_distinct(items)))


def _append_remainder(counts: Column, total: Column) -> Column:
    return F.array_append(counts, total - _total(counts))


def _to_proportions(counts: Column) -> Column:
    return let(
        _total(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _total(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)

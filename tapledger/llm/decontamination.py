"""Detect benchmark contamination in a corpus using SimHash over item-sized windows.

Items are grouped into size classes, and the corpus is fingerprinted with each class's window size
at a stride of four words. An item is indexed under all its windows of that size, so a verbatim copy
always matches one exactly and an edited copy differs by only a few bits. The multi-index returns
every fingerprint within its Hamming radius. An item is also indexed under its anchors: smaller
windows that must match exactly and detect texts containing only part of the item. Each candidate
is then verified against the actual words. Only built-in expressions are used, and the corpus is not
shuffled as long as the measured index size is small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.functions.expressions import evaluate_once, let
from tapledger.llm.columns import join_as_struct, digest, sanitize_text
from tapledger.llm.simhash import HammingBlocks, compute_window_fingerprints
from tapledger.operators.skew import fits_broadcast, measured_join
from tapledger.scratch import ScratchWorkspace, store

# Word bigrams per window. Items longer than the largest size are covered by all their windows of
# that size. Much longer windows would generate a method that is too large for the JVM to compile.
WINDOW_SIZES = (1, 3, 5, 9, 15, 23, 31, 43, 55)

_STRIDE = 4
# The index also returns most fingerprints just outside its radius, and those are worth verifying.
_EXTRA_BITS = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    excerpt_words: int = 13,
    index: HammingBlocks | None = None,
) -> DataFrame:
    """Add ``contaminated``, ``matches`` and ``excerpts`` columns for ``benchmark`` (item_id, text).

    Words are lowercased runs of letters and digits. A match is a span with the item's word count
    whose shingles reach ``min_similarity`` with the item's. Similarity is the weighted Dice
    coefficient: twice the shared weight divided by the sum of both weights. Shingles that occur in
    more item texts are down-weighted, so a shared instruction alone does not cause a match. For
    each item, ``matches`` holds the ``item_id``, ``similarity`` and ``start`` (in words) of the
    best span found, with ties broken by earliest start.

    An excerpt is a run of at least ``excerpt_words`` consecutive words from an item, regardless of
    item length. A shingle that occurs in several item texts is credited evenly among them, so a run
    of shared wording must be proportionally longer. For each item not in ``matches``, ``excerpts``
    holds the ``item_id``, ``start`` and ``length`` of the longest run, with ties broken by earliest
    start. A text with a match or an excerpt is contaminated.

    Null or empty texts never match, nor do items shorter than one shingle. Ids may be null or
    duplicated on either side, since only the texts are compared.
    """
    if shingle_words < 2 or not 0 < min_similarity <= 1:
        raise ConfigurationError(
            "shingles need two words, and the similarity must lie in (0, 1]"
        )
    if excerpt_words < shingle_words:
        raise ConfigurationError("an excerpt cannot be shorter than a shingle")
    texts = docs.select(
        digest(sanitize_text()).alias("digest"), sanitize_text().alias("text")
    )
    with ScratchWorkspace(docs.sparkSession, "contamination") as workspace:
        items = workspace.store(_deduplicate_items(benchmark, shingle_words))
        items = workspace.store(_with_shingle_weights(items, shingle_words, workspace))
        min_run = F.least(
            F.lit(excerpt_words), _min_shared_run_length(shingle_words, min_similarity)
        )
        query_items = items.select("item", "words", min_run.alias("least_run"))
        hits = _find_candidate_windows(
            texts, query_items, index or HammingBlocks(), shingle_words, workspace
        )
        metrics = evaluate_once(
            similarity=_weighted_similarity(shingle_words),
            excerpt=_longest_excerpt(shingle_words, excerpt_words),
        )
        scored = measured_join(
            _extract_candidate_spans(texts, hits), items, ["item"]
        ).select("digest", "item", "start", metrics)
        matches = store(_select_best_matches(scored, benchmark, min_similarity))

    joined, match_col = join_as_struct(
        docs, matches, {"digest": digest(sanitize_text())}, measured_join
    )
    result_cols = {
        name: F.coalesce(F.col(match_col)[name], F.array())
        for name in ("matches", "excerpts")
    }
    return joined.withColumns(
        {"contaminated": F.col(match_col).isNotNull(), **result_cols}
    ).drop(match_col)


def _deduplicate_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    items = benchmark.select(_item_key(), _words(sanitize_text()).alias("words"))
    return items.filter(F.size("words") >= shingle_words).distinct()


def _min_shared_run_length(width: int, min_similarity: float) -> Column:
    """Compute how many consecutive words a text must share with an item to match it.

    The item's weight comes from ``bands``. A single run must supply all of the required weight.
    Each gap between runs adds ``width - 1`` unmatched shingles, which the two adjacent runs must
    outweigh.
    """
    item_weight = F.aggregate(
        "bands", F.lit(0.0), lambda acc, b: acc + b.weight * F.size(b.shingles)
    )
    min_shingles = F.greatest(
        F.floor(item_weight * min_similarity / (2 - min_similarity)), F.lit(1)
    )
    if min_similarity < 1:
        shingles_per_gap = (width - 1) * min_similarity / (2 * (1 - min_similarity))
        min_shingles = F.least(
            min_shingles, F.lit(math.floor(shingles_per_gap / 2) + 1)
        )
    return min_shingles + width - 1


def _find_candidate_windows(
    texts: DataFrame,
    items: DataFrame,
    index: HammingBlocks,
    width: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return candidate ``hits`` per ``digest``, as structs of ``item``, ``n_words`` and ``start``.

    A text containing ``least_run`` consecutive words of an item always has a hit at that position.
    """
    n_words = F.size("words")
    min_run = F.least("least_run", F.size("words"))
    shortest_item, shortest_run = (
        n or 1 for n in items.agg(F.min(n_words), F.min(min_run)).first()
    )
    # Very short items need a smaller stride, or their windows would be too short to be selective.
    stride = max(1, min(_STRIDE, shortest_item - 7, shortest_run - 5))

    def max_window_size(word_count: Column) -> Column:
        return F.array_max(
            F.filter(
                F.lit(list(WINDOW_SIZES)), lambda size: size <= word_count - stride
            )
        )

    size_classes = {
        "class": max_window_size(n_words),
        "anchor": max_window_size(min_run),
    }
    sized_items = items.withColumns({"n_words": n_words, **size_classes}).drop(
        "least_run"
    )
    used_sizes = sized_items.agg(
        F.array_union(*map(F.collect_set, size_classes))
    ).first()[0]
    sizes = sorted(used_sizes) or [WINDOW_SIZES[0]]

    item_features = sized_items.withColumn(
        "features", _word_bigrams(F.col("words"))
    ).drop("words")
    item_windows = workspace.store(
        compute_window_fingerprints(item_features, sizes, 1).filter(
            "size IN (class, anchor)"
        )
    )
    fuzzy_entries = index.entries(item_windows.filter("size = class"))
    exact_entries = index.exact_entries(item_windows.filter("size != class"))
    tolerance = f"IF(size = class, {index.radius + _EXTRA_BITS}, 0) AS tolerance"
    entries = fuzzy_entries.unionByName(exact_entries).selectExpr(
        "bucket",
        "item",
        "n_words",
        "start AS offset",
        "fingerprint AS wanted",
        tolerance,
    )
    entries = workspace.store(entries)
    if fits_broadcast(entries):
        entries = F.broadcast(entries)
    else:
        texts = workspace.store(_filter_by_shared_shingle(texts, items, width))
    corpus = texts.select(
        "digest", _word_bigrams(_words(F.col("text"))).alias("features")
    )
    probes = index.probes(compute_window_fingerprints(corpus, sizes, stride))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted")))
    hit = F.struct("item", "n_words", (F.col("start") - F.col("offset")).alias("start"))
    return (
        probes.join(entries, "bucket")
        .filter(distance <= F.col("tolerance"))
        .groupBy("digest")
        .agg(F.collect_set(hit).alias("hits"))
    )


def _filter_by_shared_shingle(
    texts: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Keep the texts that share at least one shingle with an item.

    No other text can match, so only their probes need to be shuffled to join a large index.
    """

    def hash_shingles(df: DataFrame, words: Column, *keep_cols: str) -> DataFrame:
        shingles = df.select(
            *keep_cols, F.explode(_distinct_shingles(words, width)).alias("shingle")
        )
        return shingles.withColumn("shingle", F.xxhash64("shingle"))

    item_shingles = hash_shingles(items, F.col("words")).distinct()
    text_shingles = hash_shingles(texts, _words(F.col("text")), "digest")
    digests = (
        measured_join(text_shingles, item_shingles, ["shingle"], "left_semi")
        .select("digest")
        .distinct()
    )
    return measured_join(texts, digests, ["digest"], "left_semi").distinct()


def _extract_candidate_spans(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the span of words at each hit into ``stretch``.

    A span that extends past either end of the text is moved inwards by ``shift`` words.
    """

    def extract_spans(words: Column) -> Column:
        def extract_span(hit: Column) -> Column:
            start = F.greatest(
                F.least(hit.start, F.size(words) - hit.n_words), F.lit(0)
            )
            span = F.slice(words, start + 1, hit.n_words)
            position_cols = start.alias("start"), (start - hit.start).alias("shift")
            return F.struct(
                hit["item"].alias("item"), *position_cols, span.alias("stretch")
            )

        return F.transform("hits", extract_span)

    candidates = measured_join(texts, hits, ["digest"])
    return candidates.select(
        "digest", F.inline(let(_words(F.col("text")), extract_spans))
    )


def _with_shingle_weights(
    items: DataFrame, width: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Add the ``bands`` and ``holders`` columns to ``items``.

    ``bands`` groups the item's distinct ``shingles`` by ``weight``. ``holders`` lists each
    shingle's document frequency (the number of items containing it) in position order.
    """
    exploded = F.posexplode(_ordered_shingles(F.col("words"), width)).alias(
        "place", "shingle"
    )
    shingles = items.select("item", exploded)
    counts = shingles.groupBy("shingle").agg(F.count_distinct("item").alias("n"))
    return (
        shingles.join(workspace.store(counts), "shingle")
        .groupBy("item", (1 / (1 + F.log("n"))).alias("weight"))
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.collect_list(F.struct("place", "n")).alias("places"),
        )
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias("bands"),
            F.sort_array(F.flatten(F.collect_list("places"))).n.alias("holders"),
        )
        .join(items, "item")
    )


def _weighted_similarity(width: int) -> Column:
    """Compute the weighted Dice coefficient between ``stretch`` and the item's ``bands``.

    Shingles that are not in the item have a weight of 1.
    """

    def sum_over_bands(term: Callable[[Column], Column]) -> Column:
        return F.aggregate("bands", F.lit(0.0), lambda acc, band: acc + term(band))

    def dice_coefficient(span_shingles: Column) -> Column:
        def count_shared(band: Column) -> Column:
            return F.size(F.array_intersect(band.shingles, span_shingles))

        item_weight = sum_over_bands(lambda band: band.weight * F.size(band.shingles))
        n_unmatched = F.size(span_shingles) - sum_over_bands(count_shared)
        shared_weight = sum_over_bands(lambda band: band.weight * count_shared(band))
        return let(
            shared_weight,
            lambda shared: 2 * shared / (item_weight + shared + n_unmatched),
        )

    return let(_distinct_shingles(F.col("stretch"), width), dice_coefficient)


def _longest_excerpt(width: int, min_words: int) -> Column:
    """Find the longest excerpt of ``words`` in ``stretch``, as ``(length, start)`` or null."""
    # The epsilon keeps rounding error in sums of fractions, such as thirds, from failing the check.
    min_share = min_words - width + 1 - 1e-9

    def build_state(*values: Column) -> Column:
        fields = zip(values, ("run", "share", "length", "start"), strict=True)
        return F.struct(*(value.alias(name) for value, name in fields))

    def update_state(acc: Column, item_pos: Column) -> Column:
        span_pos = item_pos - F.col("shift")
        run = F.when(
            F.get("stretch", span_pos) == F.get("words", item_pos), acc.run + 1
        ).otherwise(0)
        shingle_share = 1 / F.get("holders", item_pos - width + 1)
        share = F.when(run >= width, acc.share + shingle_share).otherwise(0.0)
        new_best = build_state(run, share, run, F.col("start") + span_pos - acc.run)
        same_best = build_state(run, share, acc.length, acc.start)
        return F.when((run > acc.length) & (share >= min_share), new_best).otherwise(
            same_best
        )

    def finish(acc: Column) -> Column:
        excerpt = F.struct(acc.length.alias("length"), acc.start.alias("start"))
        return F.when(acc.length > 0, excerpt)

    positions = F.sequence(F.lit(0), F.size("words") - 1)
    return F.aggregate(
        positions, build_state(*map(F.lit, (0, 0.0, 0, 0))), update_state, finish
    )


def _select_best_matches(
    scored: DataFrame, benchmark: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``matches`` and ``excerpts`` for each ``digest`` that has either."""
    is_match = F.col("similarity") >= min_similarity
    is_excerpt = F.col("excerpt").isNotNull()
    match_sort_key = F.struct("similarity", (-F.col("start")).alias("earliness"))
    excerpt_sort_key = F.struct(
        "excerpt.length", (-F.col("excerpt.start")).alias("earliness")
    )
    confirmed = scored.filter(is_match | is_excerpt)
    per_item = confirmed.groupBy("digest", "item").agg(
        F.max(F.when(is_match, match_sort_key)).alias("best"),
        F.max(F.when(is_excerpt, excerpt_sort_key)).alias("longest"),
    )
    match = F.struct(
        "item_id", "best.similarity", (-F.col("best.earliness")).alias("start")
    )
    excerpt = F.struct(
        "item_id", (-F.col("longest.earliness")).alias("start"), "longest.length"
    )
    with_item_ids = per_item.join(
        benchmark.select("item_id", _item_key()).distinct(), "item"
    )
    return with_item_ids.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.when(F.col("best").isNotNull(), match))).alias(
            "matches"
        ),
        F.sort_array(F.collect_list(F.when(F.col("best").isNull(), excerpt))).alias(
            "excerpts"
        ),
    )


def _item_key() -> Column:
    return F.xxhash64(_words(sanitize_text())).alias("item")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def _word_bigrams(words: Column) -> Column:
    """Hash word bigrams. With unigram features, a few common words would decide most bits."""

    def hash_bigrams(tokens: Column) -> Column:
        return F.transform(
            tokens, lambda word, i: F.xxhash64(word, F.get(tokens, i + 1))
        )

    return let(words, hash_bigrams)


def _distinct_shingles(words: Column, width: int) -> Column:
    return F.array_distinct(_ordered_shingles(words, width))


def _ordered_shingles(words: Column, width: int) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(tokens, start, width))
        )

    return let(words, build_shingles)

"""Find near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in
fewer than ``chunks * (errors + 1)`` positions differ in at most ``errors`` positions of some chunk
(Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per combination of masked
positions, so every pair within that distance shares a bucket.

Texts connected by similar signatures form a candidate group. Only these texts are shuffled, by
group, so that links can be verified against the full shingle sets. :mod:`tapledger.llm.tiles`
handles buckets and groups of any size without capping them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.errors import ConfigurationError
from tapledger.llm import minhash
from tapledger.llm.batches import build_binary_array, slice_texts
from tapledger.llm.columns import join_as_struct, digest, sanitize_text
from tapledger.llm.tiles import link_within_groups
from tapledger.operators.components import connected_components
from tapledger.operators.skew import find_heavy_keys, max_group_rows, measured_join
from tapledger.scratch import ScratchWorkspace, store
from tapledger.session import shuffle_partitions

_KEYS_PER_TASK = 1_000_000
# Approximate minimum number of rows sampled from a bucket that is too large for one task.
_SAMPLED_MEMBERS = 500


@dataclass(frozen=True)
class HammingIndex:
    """Parameters for the MinHash signatures and their index.

    The defaults give 192 MinHash values and a radius of 63. About 1 in 100,000 pairs with Jaccard
    similarity 0.8 falls outside that radius, and the miss rate is far lower for more similar pairs.
    """

    chunks: int = 32
    chunk_length: int = 6
    errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.chunks
            and 0 <= self.errors < self.chunk_length < 8
            and 0 < self.bits < 9
        ):
            raise ConfigurationError(
                f"{self} needs errors < chunk_length <= 7 and 1 to 8 bits"
            )

    @property
    def length(self) -> int:
        """Number of MinHash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        """Number of bucket keys generated for each signature."""
        return self.chunks * math.comb(self.chunk_length, self.errors)

    def file(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one (``node``, ``bucket``) row per bucket key."""
        full_mask = 256**self.chunk_length - 1
        error_positions = combinations(range(self.chunk_length), self.errors)
        masks = [
            full_mask - sum(255 << 8 * pos for pos in positions)
            for positions in error_positions
        ]
        chunk_starts = F.lit(list(range(1, self.length + 1, self.chunk_length)))
        chunk = F.conv(
            F.hex(F.substring("signature", F.col("start"), self.chunk_length)), 16, 10
        )
        return (
            signatures.select(
                "node", "signature", F.explode(chunk_starts).alias("start")
            )
            .select("node", "start", chunk.cast("long").alias("chunk"))
            .withColumn(
                "mask",
                F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))),
            )
            .selectExpr("node", "xxhash64(start, mask, chunk & mask) AS bucket")
        )


def find_near_duplicate_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    index: HammingIndex | None = None,
    block_rows: int = 1024,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and ``component_key`` to ``docs``.

    Two documents are linked when the Jaccard similarity of their ASCII-lowercased word shingles is
    at least ``similarity_percent``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and ``kept`` flags the rows with that id.

    Null texts and texts without words have no shingles and no links. A row with a null id is linked
    normally, but is kept only if every id in its component is null. Duplicate rows count as one
    document and get the same result. ``component_key`` is an opaque key that distinguishes
    components even when ids are duplicated or null; it is null for texts without words.

    Args:
        index: The default suits similarities of 80% or more; lower thresholds need shorter chunks.
        block_rows: Signatures per block when a task compares two blocks of a bucket.
        block_shingles: Shingles per block when a task compares two blocks of a candidate group.
    """
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise ConfigurationError(
            "shingles need a word, and the similarity must be 1 to 100"
        )
    index = index or HammingIndex()
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    with ScratchWorkspace(docs.sparkSession, "near-duplicates") as workspace:
        nodes = workspace.store(_deduplicate_texts(texts, shingle_words, index))
        candidate_groups = connected_components(
            _find_candidate_edges(nodes, index, block_rows, workspace)
        )
        candidates = workspace.store(
            _with_texts(nodes.join(candidate_groups, "node"), texts)
        )
        verified_edges = link_within_groups(
            candidates.selectExpr("component AS group", "node", "n_shingles AS weight"),
            candidates.select("node", "signature", "text"),
            minhash.jaccard_comparator(index.radius, shingle_words, similarity_percent),
            block_shingles,
            workspace,
        )
        assignments = store(
            _assign_component_ids(
                nodes, connected_components(verified_edges), workspace
            )
        )

    joined, assignment_col = join_as_struct(
        docs, assignments, {"digest": digest(sanitize_text())}
    )
    assignment = F.col(assignment_col)
    doc_id = F.col("doc_id").cast("long")
    component_id = F.when(assignment.n_shingles > 0, assignment.component_id).otherwise(
        doc_id
    )
    output_columns = {
        "n_shingles": assignment.n_shingles,
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
        "component_key": F.when(assignment.n_shingles > 0, assignment.component),
    }
    return joined.withColumns(output_columns).drop(assignment_col)


def _deduplicate_texts(
    texts: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    """Compute signatures and collapse exact duplicates into one ``node`` before the shuffle."""

    @F.arrow_udf("n_shingles long, signature binary")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        shingle_counts, signature_parts = [], []
        for batch_slice in slice_texts(batch):
            shingle_sets = minhash.build_shingle_sets(batch[batch_slice], shingle_words)
            shingle_counts += map(len, shingle_sets)
            signature_parts.append(
                minhash.compute_signatures(
                    shingle_sets, index.length, index.bits
                ).ravel()
            )
        signatures = build_binary_array(
            np.concatenate(signature_parts), np.arange(len(batch) + 1) * index.length
        )
        fields = [pa.array(shingle_counts, pa.int64()), signatures.cast(pa.binary())]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "signature"])

    return (
        texts.select("doc_id", "digest", compute_minhash("text").alias("signed"))
        .groupBy("digest", "signed.n_shingles", "signed.signature")
        .agg(F.min("doc_id").alias("first_id"))
        .sortWithinPartitions("digest")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_edges(
    nodes: DataFrame, index: HammingIndex, block_rows: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return edges that connect every pair of nodes within the index's Hamming radius."""
    signatures = nodes.filter("n_shingles > 0").select("node", "signature")
    # Similar texts share many buckets. Merging buckets with the same minimum node loses no pairs,
    # and shuffles each signature to a few groups instead of to every one of its buckets.
    members = _find_shared_buckets(signatures, index)
    members = workspace.store(
        members.selectExpr("group", "node", "1L AS weight").distinct()
    )
    comparator = minhash.hamming_comparator(index.radius)
    return link_within_groups(members, signatures, comparator, block_rows, workspace)


def _find_shared_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return each ``node`` of every multi-node bucket, with the bucket's minimum node as ``group``.

    The bucket keys are larger than the texts, so they are shuffled once and never joined back to
    their counts. Skewed buckets too large for one task skip that shuffle; their minimum nodes are
    broadcast instead. Sampling only selects the strategy for a bucket, and both strategies return
    all of its members.
    """
    spark = signatures.sparkSession
    num_keys = signatures.count() * index.keys_per_signature
    num_partitions = max(
        math.ceil(num_keys / _KEYS_PER_TASK), shuffle_partitions(spark)
    )
    bucketed = index.file(signatures.repartition(num_partitions))

    def assign_groups(df: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy("bucket")
        bucket_stats = {
            "group": F.min("node").over(bucket_window),
            "size": F.count("*").over(bucket_window),
        }
        with_stats = df.repartition(num_partitions, "bucket").withColumns(bucket_stats)
        return with_stats.filter("size > 1").select("group", "node")

    sample_interval = max(max_group_rows(spark) // _SAMPLED_MEMBERS, 1)
    sample = index.file(signatures.filter(F.xxhash64("node") % sample_interval == 0))
    is_heavy = find_heavy_keys(
        sample, ["bucket"], max_group_rows(spark) // sample_interval
    )
    if is_heavy is None:
        return assign_groups(bucketed)
    heavy_rows = bucketed.filter(is_heavy)
    min_nodes = heavy_rows.groupBy("bucket").agg(F.min("node").alias("group"))
    heavy_members = measured_join(heavy_rows, min_nodes, ["bucket"]).select(
        "group", "node"
    )
    return assign_groups(bucketed.filter(~is_heavy)).union(heavy_members)


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts = measured_join(
        texts, candidates.select("digest", "first_id"), ["digest"]
    )
    distinct_texts = (
        candidate_texts.filter("doc_id <=> first_id")
        .select("digest", "text")
        .distinct()
    )
    return candidates.join(distinct_texts, "digest")


def _assign_component_ids(
    nodes: DataFrame, components: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    labelled_nodes = nodes.join(components, "node")
    min_doc_ids = workspace.store(
        labelled_nodes.groupBy("component").agg(F.min("first_id").alias("least"))
    )
    return nodes.join(components.join(min_doc_ids, "component"), "node", "left").select(
        "digest",
        "n_shingles",
        F.coalesce("least", "first_id").alias("component_id"),
        F.coalesce("component", "node").alias("component"),
    )

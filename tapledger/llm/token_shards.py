"""Read and write a tokenised corpus as Simple-8b shard files, in ascending ``doc_id`` order.

Documents never span shards. Each shard has the following sections, all little-endian:

==========  ===========================================================================
words       uint64 code words of all blocks
escapes     escaped token ids, as uint16 or uint32
blocks      two int64 per block, plus an end entry: word offset and escape offset
documents   three int64 per document: ``doc_id``, its null flag, token count
footer      magic; word, escape, block and document counts; escape width in bytes
==========  ===========================================================================
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.llm import files, simple8b
from tapledger.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    split_batches,
    slice_by_weight,
)
from tapledger.llm.columns import sanitize_text
from tapledger.llm.simple8b import BLOCK_IDS, CODE_WORD
from tapledger.llm.tokens import TOKEN_ID_DTYPE, BroadcastEncoder, TextEncoder
from tapledger.session import shuffle_partitions
from tapledger.sources.folders import join_path, qualify_path

_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_MAGIC = b"S8BTOK01"
_FOOTER_FORMAT = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_INT64_DTYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 2**20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 0,
    shard_tokens: int = 2**26,
    escape_from: int = simple8b.ESCAPE_THRESHOLD,
) -> DataFrame:
    """Tokenise ``docs`` into shards of about ``shard_tokens`` tokens and return the manifest.

    Each document is stored as its token ids followed by ``end_id``, so a null or empty text yields
    only ``end_id``. Every row is written. Null ``doc_id`` values sort first, and ties are broken by
    a hash of the text. Empty input produces an empty manifest. ``folder`` must not already contain
    a dataset.
    """
    spark = docs.sparkSession
    folder = files.create_dataset_folder(spark, folder)
    encoder = BroadcastEncoder(spark, tokenizer_file, end_id)
    escape_bytes = 2 if encoder.get().largest_id() < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_batches = split_batches(batches)
        for shard_index, first_batch in enumerate(remaining_batches):
            file_name = files.new_file_name(shard_index, ".s8b")
            with files.create(folder, file_name) as sink:
                writer = _ShardWriter(sink, escape_from, escape_bytes)
                writer.fill(
                    itertools.chain([first_batch], remaining_batches),
                    encoder.get(),
                    shard_tokens,
                )
                manifest_entry = {"file": file_name, **writer.finish()}
            yield pa.RecordBatch.from_pylist([manifest_entry])

    sort_keys = ["doc_id", "variant", "copy"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        # Duplicate rows are interchangeable, so salt with the source partition id to reduce skew.
        .withColumns({"variant": F.xxhash64("text"), "copy": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return files.commit_manifest(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, corpus offset ``start``, ``n_tokens`` and uint32 ``ids`` per document."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with files.open_file(join_path(folder, entry["file"])) as source:
                yield from TokenShard(source).documents(entry["start"])

    # An unpartitioned window is safe here: the manifest has one small row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    return (
        files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
        .select("file", (cumulative_tokens - F.col("n_tokens")).alias("start"))
        .repartition(shuffle_partitions(spark))
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


class TokenShard:
    """Random-access reader for an open shard file. Only the requested blocks are read."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer = source.read_at(_FOOTER_BYTES, max(0, source.size() - _FOOTER_BYTES))
        if len(footer) < _FOOTER_BYTES or not footer.startswith(_MAGIC):
            raise ValueError("not a complete token shard")
        _, num_words, num_escapes, num_blocks, num_docs, escape_bytes = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._escape_type = np.dtype(f"<u{escape_bytes}")
        self._escapes_at = num_words * CODE_WORD.itemsize
        tables_offset = self._escapes_at + num_escapes * escape_bytes
        block_table_len = 2 * (num_blocks + 1)
        tables = self._read(
            tables_offset, _INT64_DTYPE, 0, block_table_len + 3 * num_docs
        )
        self._blocks = tables[:block_table_len].reshape(-1, 2)
        doc_ids, is_null, self._lengths = tables[block_table_len:].reshape(-1, 3).T
        self._doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range ``[start, end)``."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        word_range, escape_range = self._blocks[[start_block, end_block]].T.tolist()
        words = self._read(0, CODE_WORD, *word_range)
        escapes = self._read(self._escapes_at, self._escape_type, *escape_range)
        return simple8b.decode(words, escapes)[
            start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS
        ]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of roughly ``_TOKENS_PER_BATCH`` tokens."""
        doc_offsets = lengths_to_offsets(self._lengths)
        for doc_slice in slice_by_weight(self._lengths, _TOKENS_PER_BATCH):
            offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
            ids = build_binary_array(
                self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids[doc_slice],
                    "start": token_offset + offsets[:-1],
                    "n_tokens": self._lengths[doc_slice],
                    "ids": ids.cast(pa.binary()),
                }
            )

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, end: int
    ) -> np.ndarray:
        item_size = dtype.itemsize
        data = self._source.read_at(
            (end - start) * item_size, section_offset + start * item_size
        )
        return np.frombuffer(data, dtype)


class _ShardWriter:
    """Streams code words to a file, buffering only the small trailing sections in memory."""

    def __init__(
        self, sink: pa.NativeFile, escape_from: int, escape_bytes: int
    ) -> None:
        self._sink = sink
        self._escape_from = escape_from
        self._escape_bytes = escape_bytes
        self._escapes = []
        self._block_sizes = []
        self._documents = []

    def fill(
        self, batches: Iterable[pa.RecordBatch], encoder: TextEncoder, token_budget: int
    ) -> None:
        """Encode and write batches until ``token_budget`` is reached or the input is exhausted."""
        pending_ids = np.zeros(0, TOKEN_ID_DTYPE)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            doc_ids = batch["doc_id"]
            doc_metadata = [
                doc_ids.fill_null(0),
                doc_ids.is_null().cast(pa.int64()),
                np.diff(offsets),
            ]
            self._documents.append(np.column_stack(doc_metadata))
            pending_ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                pending_ids, [len(pending_ids) // BLOCK_IDS * BLOCK_IDS]
            )
            self._write_blocks(full_blocks)
            if (token_budget := token_budget - len(ids)) <= 0:
                break
        self._write_blocks(pending_ids)

    def finish(self) -> dict[str, int]:
        """Write the trailing sections and return the shard's document, token and byte counts."""
        block_table = np.cumsum(np.concatenate([[[0, 0]], *self._block_sizes]), axis=0)
        doc_table = np.concatenate(self._documents)
        for section in (
            *self._escapes,
            block_table.astype(_INT64_DTYPE),
            doc_table.astype(_INT64_DTYPE),
        ):
            self._sink.write(section.tobytes())
        counts = (*block_table[-1].tolist(), len(block_table) - 1, len(doc_table))
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, _MAGIC, *counts, self._escape_bytes)
        )
        num_tokens = int(doc_table[:, 2].sum())
        return {
            "n_docs": len(doc_table),
            "n_tokens": num_tokens,
            "n_bytes": self._sink.tell(),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        blocks = simple8b.encode(ids, self._escape_from)
        self._sink.write(blocks.words.tobytes())
        self._escapes.append(blocks.escapes.astype(f"<u{self._escape_bytes}"))
        self._block_sizes.append(
            np.column_stack([blocks.word_counts, blocks.escape_counts])
        )

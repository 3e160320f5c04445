"""Write pages as WARC archives, make archives seekable, and read them through an offset index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` decompresses it once and rewrites each record as a separate gzip member,
with a sidecar index of offsets. Any number of tasks can then read the archive in parallel, and
fetching a record takes a single seek.
"""

from __future__ import annotations

import base64
import gzip
import io
import itertools
import json
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapledger.llm import files
from tapledger.llm.batches import slice_texts
from tapledger.llm.columns import sanitize_text
from tapledger.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    format_record,
    decompress_gzip_member,
    parse_header_fields,
    read_records,
    write_gzip_member,
)
from tapledger.operators.skew import measured_join
from tapledger.scratch import ScratchWorkspace
from tapledger.session import shuffle_partitions
from tapledger.sources.folders import join_path, qualify_path

INDEX_SUFFIX = ".idx.jsonl"

_MANIFEST_SCHEMA = "file string, source string, n_records long, n_bytes long"
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "declared_bytes": pa.int64(),
        "declared_sha1": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_READ_BYTES = 64 * 2**20
_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), without a shuffle.

    Each archive is a single gzip stream of about ``archive_bytes`` uncompressed. Returns the
    ``path`` of each archive. The payload is the UTF-8 encoded HTML, or empty if that is null.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the row with the largest
    ``page_id`` becomes the response record, and all others, including those with a null id, become
    revisit records. Rows that tie for the largest id are all responses, as are duplicates whose ids
    are all null. A null URL becomes ``about:blank``; other columns are dropped.
    """
    folder = files.create_dataset_folder(pages.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["payload"])
        )
        records = (
            _format_page_record(page, warc_date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            file_name = files.new_file_name(file_index, ".warc.gz")
            with files.create(folder, file_name) as sink:
                write_gzip_member(
                    sink,
                    _take_up_to_budget(
                        itertools.chain([first_record], records), archive_bytes
                    ),
                    level,
                )
            yield pa.record_batch({"path": [join_path(folder, file_name)]})

    payloads = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    originals = (
        payloads.where(F.length("payload") >= revisit_from)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    pages_with_original = measured_join(payloads, originals, ["sha1"], "left")
    return files.commit_manifest(
        pages_with_original.mapInArrow(write_partition, "path string"), folder
    )


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 6
) -> DataFrame:
    """Rewrite each archive in the ``path`` column of ``archives`` with one gzip member per record.

    An input may be a single gzip stream, have arbitrary member boundaries, or be uncompressed.
    Records are streamed unchanged, so neither an archive nor a record has to fit in memory. Each
    output gets a sidecar index with one JSON line per record. Null and duplicate paths are skipped,
    and a corrupt archive fails the job with its path. Returns the manifest of ``folder``.
    """
    spark = archives.sparkSession
    folder = files.create_dataset_folder(spark, folder)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source_paths = (path for batch in batches for path in batch["path"].to_pylist())
        for file_index, source_path in enumerate(source_paths):
            file_name = files.new_file_name(file_index, ".warc.gz")
            try:
                manifest_entry = _rewrite_archive(source_path, folder, file_name, level)
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise CorruptArchiveError(f"{source_path}: {error}") from error
            yield pa.RecordBatch.from_pylist([manifest_entry])

    with ScratchWorkspace(spark, "archives") as workspace:
        paths = workspace.store(archives.select("path").dropna().distinct())
        partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
        return files.commit_manifest(
            partitioned_paths.mapInArrow(rewrite_partition, _MANIFEST_SCHEMA), folder
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of committed archives.

    Columns are ``file``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    manifest = files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.join(manifest, "file", "left_semi")


def read_archives(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read records from normalised archives, optionally filtering index entries with ``where``.

    ``payload`` is the content block without its HTTP header, so it is empty for revisit records.
    ``declared_bytes`` and ``declared_sha1`` (hex) are the header values for the full payload.
    ``page_id`` and ``refers_to`` are null unless :func:`write_archives` wrote the record.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, file_entries in itertools.groupby(
            entries, key=lambda entry: entry["file"]
        ):
            with files.open_file(join_path(folder, file_name)) as source:
                archive = io.BufferedReader(source, _BATCH_BYTES)
                rows = (_read_record(archive, entry) for entry in file_entries)
                while batch_rows := list(
                    _take_up_to_budget(
                        rows, _BATCH_BYTES, lambda r: len(r["payload"]) + 1024
                    )
                ):
                    yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    index = read_index(spark, folder)
    total_bytes = (
        files.read_manifest(spark, folder, _MANIFEST_SCHEMA)
        .agg(F.sum("n_bytes"))
        .first()[0]
        or 0
    )
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(total_bytes / _READ_BYTES)
    )
    return (
        (index if where is None else index.where(where))
        .select("file", "offset", "length")
        .repartitionByRange(num_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARACTERS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, page["sha1"])
        fields["Refers-To-Page-ID"] = original_id
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1.hex()}').urn}>"


def _rewrite_archive(source_path: str, folder: str, file_name: str, level: int) -> dict:
    num_records = 0
    with (
        files.open_file(source_path) as source,
        files.create(folder, file_name) as sink,
        files.create(folder, file_name + INDEX_SUFFIX) as sidecar,
    ):
        stream = io.BufferedReader(source, _BATCH_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        for record in read_records(stream):
            offset = sink.tell()
            write_gzip_member(
                sink, itertools.chain([record.head], record.block, [RECORD_END]), level
            )
            index_entry = {
                "file": file_name,
                "offset": offset,
                "length": sink.tell() - offset,
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            sidecar.write(f"{json.dumps(index_entry)}\n".encode())
            num_records += 1
        return {
            "file": file_name,
            "source": source_path,
            "n_records": num_records,
            "n_bytes": sink.tell(),
        }


def _read_record(archive: io.BufferedReader, entry: dict) -> dict:
    archive.seek(entry["offset"])
    record = next(
        read_records(io.BytesIO(decompress_gzip_member(archive.read(entry["length"]))))
    )
    fields = record.fields
    payload = b"".join(record.block)
    content_length = fields["content-length"]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
        content_length = parse_header_fields(http_header).get("content-length")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload": payload,
        "declared_bytes": _parse_int64(content_length),
        "declared_sha1": _sha1_hex(fields.get("warc-payload-digest", "")),
        "fields": fields,
        "file": entry["file"],
        "offset": entry["offset"],
    }


def _parse_int64(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _sha1_hex(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed digest to hex. Archives use Base32 or, less often, hex."""
    match = re.fullmatch(r"SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", digest.upper())
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )


def _take_up_to_budget(
    items: Iterable, budget: int, size_fn: Callable = len
) -> Iterator:
    """Yield items until their total size reaches ``budget``, leaving the rest unconsumed."""
    for item in items:
        yield item
        if (budget := budget - size_fn(item)) <= 0:
            return

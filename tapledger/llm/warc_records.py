"""Read and write WARC records (ISO 28500) as streams of bounded-size chunks."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 16 * 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


@dataclass(frozen=True)
class Record:
    """A WARC record: raw header, fields keyed by lower-case name, and lazily read content block."""

    head: bytes
    fields: Mapping[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting ``None`` fields and adding ``Content-Length``."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, joining folded lines."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive.

    Records are delimited by ``Content-Length``, so a content block may contain arbitrary bytes.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        header = bytearray(line)
        while line.strip(b"\r\n"):
            line = stream.readline(_MAX_HEADER_BYTES)
            header += line
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's head does not end")
        fields = parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        block = _read_chunks(stream, int(fields["content-length"]))
        yield Record(bytes(header), fields, block)
        for _ in block:
            pass


def write_gzip_member(sink: BinaryIO, chunks: Iterable[bytes], level: int) -> None:
    """Write ``chunks`` as one gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    for chunk in chunks:
        sink.write(compressor.compress(chunk))
    sink.write(compressor.flush())


def decompress_gzip_member(member: bytes) -> bytes:
    """Decompress one gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("the archive ends inside a record")
        length -= len(chunk)
        yield chunk

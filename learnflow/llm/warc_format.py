"""Streaming I/O for WARC 1.1 records (ISO 28500) on any filesystem supported by Arrow."""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 1024 * 1024
_MAX_HEADER_BYTES = 16 * _CHUNK_BYTES
_GZIP_WBITS = zlib.MAX_WBITS + 16


class StreamedRecord(NamedTuple):
    """A record whose ``chunks``, header included, must be consumed before the next record."""

    fields: dict[str, str]
    chunks: Iterator[bytes]


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields and body, lower-casing field names and joining folded lines."""
    raw_header, *body = re.split(rb"\n\r?\n", message, maxsplit=1)
    fields, name = {}, ""
    for raw_line in raw_header.splitlines()[1:]:
        line = raw_line.decode(errors="replace")
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip(" \t")
        elif line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields, b"".join(body)


def iter_records(stream: BinaryIO) -> Iterator[StreamedRecord]:
    """Yield records from a decompressed stream, using only Content-Length to find their ends.

    Raises:
        ValueError: If a record is malformed or truncated.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        raw_header = bytearray(line)
        while line.rstrip(b"\r\n"):
            raw_header += (line := stream.readline(_MAX_HEADER_BYTES))
            if not line or len(raw_header) > _MAX_HEADER_BYTES:
                raise ValueError("a WARC header does not end")
        fields, _ = split_header(bytes(raw_header))
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no length")
        yield StreamedRecord(
            fields,
            _iter_record_chunks(
                bytes(raw_header), stream, int(fields["content-length"])
            ),
        )


def write_member(
    target: NativeFile, chunks: Iterable[bytes], compression_level: int
) -> int:
    """Write one gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    size = sum(target.write(compressor.compress(chunk)) for chunk in chunks)
    return size + target.write(compressor.flush())


def read_member(source: NativeFile, offset: int, size: int) -> bytes:
    """Decompress the gzip member at ``offset``, verifying its checksum."""
    return zlib.decompress(source.read_at(size, offset), _GZIP_WBITS)


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temp file and rename on success, so failed tasks expose no partial output."""
    filesystem, path = FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as target:
        yield target
    filesystem.move(temp_path, path)


def _iter_record_chunks(
    raw_header: bytes, stream: BinaryIO, remaining_bytes: int
) -> Iterator[bytes]:
    yield raw_header
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise ValueError("a WARC record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
    yield BLANK_LINE

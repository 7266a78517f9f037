"""Write pages to WARC archives, make whole-file gzip archives seekable, and read them.

An archive compressed as a single stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with
a sidecar index of offsets. Spark can then read arbitrary records in parallel across any number of
tasks.

Tasks write the files directly, and the list of output files is materialised before it is returned.
A retried task overwrites its files, and downstream actions do not trigger the writes again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import math
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, sha2, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from learnflow.llm.documents import skew_aware_left_join, null_to_empty
from learnflow.llm.warc_format import (
    BLANK_LINE,
    header,
    new_file,
    open_file,
    read_member,
    iter_records,
    split_header,
    write_member,
)
from learnflow.operators.reuse import computed_once
from learnflow.session import pickle_module_by_value
from learnflow.storage.workspace import materialised

pickle_module_by_value(__name__)

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 1

# The standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BYTES_PER_READER = 64 * 1024 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write each partition of ``pages`` as one gzip stream and return the ``archive`` paths.

    A record's payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: every row with the smallest ``page_id`` (nulls last)
    stores the payload, and the rest become revisit records. Whitespace and non-ASCII characters in
    a ``url`` are percent-encoded, and a null id or url is omitted from the header.
    """
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        computed_once(digest=sha2(payload, 256)),
    )
    warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialise_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if (first_record := next(records, None)) is not None:
            archive = (
                f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
            )
            with new_file(archive) as target:
                write_member(target, chain([first_record], records), COMPRESSION_LEVEL)
            yield pa.record_batch({"archive": [archive]})

    pages_with_originals = _with_first_occurrence(hashed_pages, min_revisit_bytes)
    return materialised(
        pages_with_originals.mapInArrow(write_partition, "archive string")
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each ``archive`` to ``output_dir`` with one gzip member per record, content unchanged.

    Returns each new ``archive`` with its ``index``, ``n_records`` and ``n_bytes``. The index has one
    JSON line per record: ``offset``, ``size``, ``type``, ``id`` and ``uri``. Data is streamed, so
    neither records nor files need to fit in memory. Inputs may have any number of gzip members.
    Null paths are skipped and duplicate paths are processed once; a corrupt archive fails the job.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(source, output_dir, compression_level)]
                )

    sources = archives.select("archive").dropna().distinct()
    partitioned_sources = sources.repartitionByRange(max(1, sources.count()), "archive")
    schema = "archive string, index string, n_records long, n_bytes long"
    return materialised(partitioned_sources.mapInArrow(normalise_partition, schema))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read records from normalised archives by offset, split evenly across tasks.

    ``payload`` is the record content after any HTTP header, and is empty for a revisit record.
    ``stated_bytes`` and ``stated_digest`` describe the full payload, and ``refers_to`` is the page
    that stores it. Missing header fields are null.
    """
    n_files, n_bytes = archives.agg(count("*"), F.sum("n_bytes")).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil((n_bytes or 0) / _BYTES_PER_READER))
    return (
        archives.repartition(max(1, n_files))
        .mapInArrow(_read_index_entries, "archive string, offset long, size long")
        .repartitionByRange(n_partitions, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_read_members, from_arrow_schema(_RECORD_SCHEMA))
    )


def _with_first_occurrence(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``first_id`` and ``first_url`` to rows sharing a payload of at least ``min_bytes``."""
    sort_key = struct(isnull("page_id").alias("no_id"), "page_id", "url")
    duplicates = materialised(
        pages.groupBy("digest", length("payload").alias("n_bytes"))
        .agg(F.min(sort_key).alias("first"), count("*").alias("count"))
        .where("count > 1")
    )
    originals = duplicates.where(col("n_bytes") >= min_bytes).selectExpr(
        "digest", "first.page_id AS first_id", "first.url AS first_url"
    )
    return skew_aware_left_join(
        pages,
        originals,
        counts=duplicates.select("digest", "count"),
        salt=xxhash64("page_id", "url"),
        extra_bytes="octet_length(concat_ws('', digest, first_url))",
    )


def _serialise_record(page: dict, warc_date: str) -> bytes:
    is_revisit = page["first_id"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _make_record_id(
                page["first_id"], page["digest"], warc_date
            ),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Target-URI": _encode_uri(page["first_url"]),
            "WARC-Refers-To-Page-ID": page["first_id"],
        }
    return header("WARC/1.1", fields) + block + BLANK_LINE


def _make_record_id(page_id: int | None, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {warc_date}').urn}>"


def _encode_uri(url: str | None) -> str | None:
    return url and quote(url, safe=punctuation)


def _normalise_archive(
    source: str, output_dir: str, compression_level: int
) -> dict[str, object]:
    # Hash the full path, since archives in different directories may have the same name.
    path_hash = hashlib.sha256(source.encode()).hexdigest()[:16]
    archive = f"{output_dir}/{posixpath.basename(source).removesuffix('.warc.gz')}-{path_hash}.warc.gz"
    index_path = f"{archive}.idx"
    offset = 0
    n_records = 0
    with (
        open_file(source) as compressed,
        gzip.GzipFile(fileobj=compressed) as decompressed,
        new_file(index_path) as sidecar,
        new_file(archive) as target,
    ):
        for fields, chunks in iter_records(decompressed):
            entry = {
                "offset": offset,
                "size": write_member(target, chunks, compression_level),
                "type": fields.get("warc-type"),
                "id": fields.get("warc-record-id"),
                "uri": fields.get("warc-target-uri"),
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
            offset += entry["size"]
            n_records += 1
    return {
        "archive": archive,
        "index": index_path,
        "n_records": n_records,
        "n_bytes": offset,
    }


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(open_file(file["index"])) as sidecar:
            while entries := list(map(json.loads, sidecar.readlines(_BYTES_PER_BATCH))):
                byte_ranges = {
                    name: [entry[name] for entry in entries]
                    for name in ("offset", "size")
                }
                yield pa.record_batch(
                    {"archive": [file["archive"]] * len(entries), **byte_ranges}
                )


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, buffered_bytes = [], 0
    for archive, members in groupby(entries, itemgetter("archive")):
        with open_file(archive) as source:
            for member in members:
                record = read_member(source, member["offset"], member["size"])
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict[str, object]:
    fields, body = split_header(record)
    http_headers = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_header(payload)
    return {
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
        "stated_bytes": _parse_int64(http_headers.get("content-length")),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }


def _parse_int64(text: str | None) -> int | None:
    is_number = (
        text is not None and text.removeprefix("-").isdecimal() and len(text) <= 20
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None

import gzip
import hashlib
import io
import json
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from learnflow.llm.warc import normalise_archives, read_archives, write_archives
from learnflow.llm.warc_format import iter_records
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2024, 3, 1, tzinfo=UTC)


def round_trip(spark, output_dir, rows):
    archives = write_archives(
        documents(spark, rows, PAGES_SCHEMA), f"{output_dir}/whole", FETCHED_AT
    )
    return archives, read_archives(
        normalise_archives(archives, f"{output_dir}/members")
    )


def make_warc_record(block, extra_headers=b""):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n\r\n" % (
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    # Synthetic pages: one payload mimics a record boundary and one URL attempts header injection.
    duplicate_html = "é" * 50
    small_html = "x" * 99
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    responses = [
        (2, "u", duplicate_html),
        (2, "u", duplicate_html),
        (4, "u", small_html),
        (5, None, small_html),
        (6, "u", None),
    ]
    responses += [
        (7, "u\r\nWARC-Type: revisit", fake_boundary),
        (-8, "u", generate_text(1, 400_000)),
        (9, "", ""),
    ]
    revisits = [
        (3, "u", duplicate_html),
        (None, "u", duplicate_html),
        (2**63 - 1, "u", duplicate_html),
    ]
    _, records = round_trip(spark, tmp_path, responses + revisits)

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        payload_metadata = len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}"
        record_type, stored_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return page_id, record_type, refers_to, *payload_metadata, stored_payload

    assert collect_sorted_rows(records.drop("url")) == sort_rows(
        [make_expected_row(n, html, None) for n, _, html in responses]
        + [make_expected_row(n, html, 2) for n, _, html in revisits]
    )


def test_archive_is_written_as_single_gzip_stream(spark, tmp_path):
    pages = documents(spark, [(1, "u", "a"), (2, "u", "b")], PAGES_SCHEMA).coalesce(1)
    (row,) = write_archives(pages, str(tmp_path), FETCHED_AT).collect()
    assert (
        zlib.decompress(Path(row.archive).read_bytes(), 31).count(b"WARC/1.1\r\n") == 2
    )


def test_indexed_gzip_members_decompress_independently(spark, tmp_path):
    records = [
        make_warc_record(b"one"),
        make_warc_record(b"", b"WARC-Target-URI: a\r\n b\r\n"),
        make_warc_record(bytes(3 << 20)),
    ]
    source = tmp_path / "foreign archive.warc.gz"
    source.write_bytes(gzip.compress(b"".join(records[:2])) + gzip.compress(records[2]))
    paths = spark.createDataFrame(
        [(str(source),), (str(source),), (None,)], "archive string"
    )
    (result,) = normalise_archives(paths, f"{tmp_path}/out").collect()
    data = Path(result.archive).read_bytes()
    index = [*map(json.loads, Path(result["index"]).read_text().splitlines())]
    assert [gzip.decompress(data[e["offset"] :][: e["size"]]) for e in index] == records
    assert (result.n_records, result.n_bytes, index[1]["uri"]) == (3, len(data), "a b")


@pytest.mark.parametrize(
    "damaged", [make_warc_record(b"cut off")[:-8], b"WARC/1.0\r\nA: b", b"<html>\n"]
)
def test_corrupt_record_raises(damaged):
    with pytest.raises(ValueError, match="WARC"):
        for _, chunks in iter_records(io.BytesIO(damaged)):
            list(chunks)


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives, records = round_trip(spark, tmp_path, [])
    assert archives.collect() == records.collect() == []

"""Tests for WARC archives: lossless round trips and the byte-level record format."""

from __future__ import annotations

import gzip
import hashlib
import re
import tracemalloc
from base64 import b32encode
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from onefold.llm import queries, warc
from onefold.session import create_small_df
from tests.llm.texts import collect_by_id, generate_text, load_shared_table
from tests.support import assert_same_rows, data_folder

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
# Synthetic pages, including a payload and a URL that mimic WARC syntax.
PAGES = [
    (-1, "http://example.com/é x", None),
    (2, None, ""),
    (9, "http://example.com/a", "<p>twice</p>"),
    (10, "http://example.com/b", "<p>twice</p>"),
    (
        11,
        "http://example.com/\r\nContent-Length: 0",
        "\r\n\r\nWARC/1.1\r\n\x00😀\r\n\r\n",
    ),
    (12, "", generate_text(1, 60_000)),
]


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def read_file(path, chunk_bytes=1 << 16):
    return warc._read_files([pa.record_batch({"path": [str(path)]})], chunk_bytes)


def test_shared_dataset_round_trips(spark):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in load_shared_table("pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (page_id, len(data), digest(data))
        + (
            ("response", None)
            if canonical_ids[data] == page_id
            else ("revisit", canonical_ids[data])
        )
        for page_id, data in payloads.items()
    ]
    result_df = queries.warc_round_trip(spark, data_folder("sf0.01"))
    assert_same_rows(result_df.where("intact").drop("intact"), expected)


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 500)
    rows = [*PAGES, PAGES[2], (10, "http://example.com/older", "<a>"), (None, "x", "y")]
    pages_df = make_pages_df(spark, rows).selectExpr(
        "*", "1 AS record_id", "2 AS payload"
    )
    archives_df = warc.archive_pages(
        pages_df, f"{tmp_path}/a b", NOON, chunk_bytes=7_000
    )
    assert archives_df.count() > 1
    chunks_df = warc.read_archives(archives_df, chunk_bytes=5_000)

    payloads = defaultdict(bytes)
    for chunk in chunks_df.orderBy("chunk_no").collect():
        payloads[chunk.record_id] += chunk.data
        assert len(chunk.data) <= 5_000
        assert chunk.digest_so_far == digest(payloads[chunk.record_id])
    records = collect_by_id(warc.list_records(chunks_df), "record_id")
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        record = records[f"{warc.PAGE_URN}{page_id}"]
        payload = (html or "").encode()
        assert record["refers_to"] == {
            -1: f"{warc.PAGE_URN}2",
            9: f"{warc.PAGE_URN}10",
        }.get(page_id)
        assert payloads[record["refers_to"] or record["record_id"]] == payload
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == digest(payload)


def test_records_are_well_formed_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    warc.archive_pages(
        make_pages_df(spark, PAGES[:4]), str(tmp_path), NOON, min_revisit_bytes=1
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    record_types = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([ -~]+)", header.decode("ascii")))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Date"] == "2026-03-01T12:00:00Z"
        )
        remaining = remaining[int(fields["Content-Length"]) :]
        assert remaining.startswith(b"\r\n\r\n")
        remaining = remaining[4:]
        record_types = [*record_types, fields["WARC-Type"]]
    assert sorted(record_types) == ["response"] * 3 + ["revisit"]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    size, path = 100 << 20, tmp_path / "huge.warc.gz"
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {size}\r\n\r\n"
    path.write_bytes(
        gzip.compress(header.encode()) + gzip.compress(bytes(1 << 20)) * 100
    )
    tracemalloc.start()
    bytes_read = sum(len(chunk["data"]) for chunk in read_file(path))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 20


@pytest.mark.parametrize(
    "content",
    # Intentionally malformed archives.
    [
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort",
        b"WARC/1.1\r\nA: b\r\n\r\n",
        b"<html>\n",
    ],
)
def test_malformed_archive_raises_error(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(warc.MalformedArchiveError):
        list(read_file(tmp_path / "bad.warc"))


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = warc.archive_pages(make_pages_df(spark, []), str(tmp_path), NOON)
    assert warc.list_records(warc.read_archives(archives_df)).count() == 0

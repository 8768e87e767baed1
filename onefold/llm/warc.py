"""Read and write WARC 1.1 archives using a DataFrame of payload chunks.

A *chunk table* has the columns ``record_id``, ``chunk_no`` (zero-based), ``data``, ``is_last``,
``bytes_so_far`` and ``digest_so_far``. The last two are the payload's cumulative size and Base32
SHA-1 digest through the end of the chunk. Every record has at least one chunk. The reader and
writer stream each record chunk by chunk, so a payload can exceed a task's memory.

Tasks open archives directly, on any filesystem that ``pyarrow.fs`` can resolve from a URI.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from onefold.functions.shipping import register_pickle_by_value
from onefold.llm.arrays import Batches, RaggedArray, slice_batches
from onefold.llm.corpus import deduplicate_by_key
from onefold.operators.joins import join_summary
from onefold.scratch import materialize_as_table
from onefold.sources.files import qualify_path

register_pickle_by_value(__name__)

CHUNK_BYTES = 1 << 16
# Roll over to a new archive at this size, after finishing the current record.
ARCHIVE_BYTES = 1 << 28
PAGE_URN = "urn:onefold:page:"

_GZIP_LEVEL = 1
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_MAX_LINE_BYTES = 16 << 20
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_FIELDS = {
    "record_id": pa.string(),
    "chunk_no": pa.int64(),
    "data": pa.binary(),
    "is_last": pa.bool_(),
    "bytes_so_far": pa.int64(),
    "digest_so_far": pa.string(),
}
_HEADER_FIELDS = {
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "refers_to": pa.string(),
    "stated_bytes": pa.int64(),
    "stated_digest": pa.string(),
}


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build a chunk table from ``record_id`` and ``payload`` (text as UTF-8, null as empty)."""
    payloads = records.selectExpr(
        "record_id", "ifnull(binary(payload), X'') AS payload"
    )
    return _map_rows(
        payloads, partial(_split_payloads, chunk_bytes=chunk_bytes), _CHUNK_FIELDS
    )


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Write records to a new folder and return the ``path`` and ``n_records`` of each archive.

    ``records`` must have ``record_id`` (a unique URI), ``target_uri`` and ``precedence``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the highest
    precedence, then ID, is written as the response and the rest as revisit records. A null target
    URI defaults to the record ID, and invalid URI characters are percent-encoded.

    Archives are published only once complete, under deterministic names, so retries are idempotent.
    """
    payload_key = ["bytes_so_far", "digest_so_far"]
    record_metadata = materialize_as_table(
        chunks.where("is_last")
        .select("record_id", *payload_key)
        .join(records.select("record_id", "target_uri", "precedence"), "record_id")
        .withColumn("content_type", lit(content_type))
    )
    originals = (
        record_metadata.where(col("bytes_so_far") >= min_revisit_bytes)
        .groupBy(*payload_key)
        .agg(expr("max(struct(precedence, record_id)).record_id AS original"))
    )
    headers = join_summary(record_metadata, originals, payload_key, "left").selectExpr(
        "record_id",
        "-1L AS chunk_no",
        "X'' AS data",
        """struct(target_uri, content_type, bytes_so_far AS bytes, digest_so_far AS digest,
                  nullif(original, record_id) AS refers_to) AS header""",
    )
    parts = headers.unionByName(chunks.select("record_id", "chunk_no", "data"), True)
    write_partition = partial(
        _write_partition,
        folder=qualify_path(records.sparkSession, folder),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    sorted_parts = parts.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return materialize_as_table(
        _map_rows(
            sorted_parts,
            write_partition,
            {"path": pa.string(), "n_records": pa.int64()},
        )
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the uncompressed or gzipped archive at each ``path`` into a chunk table.

    Each chunk also includes ``record_type``, ``target_uri`` and ``refers_to``, plus the payload's
    ``stated_bytes`` and ``stated_digest`` from the headers. A revisit record has one empty chunk.
    A corrupt archive raises :class:`MalformedArchiveError`.
    """
    paths = archives.select("path").repartition(max(archives.count(), 1))
    return _map_rows(
        paths,
        partial(_read_files, chunk_bytes=chunk_bytes),
        _CHUNK_FIELDS | _HEADER_FIELDS,
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its ``payload_bytes`` and ``payload_digest``.

    Both are computed from the data, except for revisit records, whose headers describe the original
    payload. ``intact`` is false when the computed digest differs from the one in the header.
    """
    is_revisit = "record_type = 'revisit'"
    return chunks.where("is_last").selectExpr(
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        f"if({is_revisit}, stated_bytes, bytes_so_far) AS payload_bytes",
        f"if({is_revisit}, stated_digest, digest_so_far) AS payload_digest",
        f"({is_revisit} OR stated_digest = digest_so_far) IS NOT FALSE AS intact",
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` using :func:`write_archives`.

    The record ID is :data:`PAGE_URN` followed by the page ID, and the highest page ID takes
    precedence. Null HTML becomes an empty payload. Rows without an ID are dropped, and rows sharing
    an ID are deduplicated by keeping the maximum ``html`` value.
    """
    records = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        f"concat('{PAGE_URN}', page_id) AS record_id",
        "url AS target_uri",
        "page_id AS precedence",
        "html AS payload",
    )
    chunks = chunk_payloads(records, chunk_bytes)
    return write_archives(records, chunks, folder, captured_at, min_revisit_bytes)


def _map_rows(
    df: DataFrame, make_rows: partial, columns: dict[str, pa.DataType]
) -> DataFrame:
    """Apply ``make_rows`` to each partition, emitting the rows in size-limited Arrow batches."""
    schema = pa.schema(columns)

    def generate_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for row in make_rows(batches):
            rows.append(row)
            batch_bytes += len(row.get("data", b"")) + _ROW_BYTES
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(generate_batches, from_arrow_schema(schema))


def _stream_chunks(
    source: BinaryIO, length: int, chunk_bytes: int, fields: dict
) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = source.read(end - start)
        if len(data) < end - start:
            raise MalformedArchiveError(f"record {fields['record_id']} is cut short")
        digest.update(data)
        yield fields | {
            "chunk_no": chunk_no,
            "data": data,
            "is_last": end == length,
            "bytes_so_far": end,
            "digest_so_far": b32encode(digest.digest()).decode(),
        }


def _split_payloads(batches: Batches, chunk_bytes: int) -> Iterator[dict]:
    for batch in batches:
        payloads = RaggedArray.unpack(batch["payload"])
        for row_index, record_id in enumerate(batch["record_id"].to_pylist()):
            source = pa.BufferReader(payloads[row_index])
            yield from _stream_chunks(
                source, source.size(), chunk_bytes, {"record_id": record_id}
            )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop location, which is not percent-encoded and uses ``s3a`` for S3."""
    uri = re.sub("^s3a:", "s3:", quote(location, ":/@"))
    return FileSystem.from_uri(location if location.startswith("/") else uri)


def _write_partition(batches: Batches, folder: str, date: str) -> Iterator[dict]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, column="data")
    )
    records = (parts for _, parts in groupby(rows, itemgetter("record_id")))
    fs, root = _resolve_filesystem(folder)
    for archive_no, first_record in enumerate(records):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{archive_no:04d}.warc.gz"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        record_count = 0
        fs.create_dir(root)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for parts in chain([first_record], records):
                compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
                for data in _serialize_record(next(parts), parts, date):
                    archive.write(compressor.compress(data))
                archive.write(compressor.flush())
                record_count += 1
                if archive.tell() >= ARCHIVE_BYTES:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        yield {"path": f"{folder}/{filename}", "n_records": record_count}


def _serialize_record(
    header_row: dict, chunks: Iterable[dict], date: str
) -> Iterator[bytes]:
    header = header_row["header"]
    is_revisit = header["refers_to"] is not None
    http_fields = {
        "Content-Type": header["content_type"],
        "Content-Length": header["bytes"],
    }
    http_headers = _serialize_headers("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{header_row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            header["target_uri"] or header_row["record_id"], _URI_PUNCTUATION
        ),
        "WARC-Payload-Digest": f"sha1:{header['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if is_revisit else header["bytes"]),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{header['refers_to']}>",
        }
    yield _serialize_headers("WARC/1.1", fields) + http_headers
    if not is_revisit:
        yield from (chunk["data"] for chunk in chunks)
    yield b"\r\n\r\n"


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_files(batches: Batches, chunk_bytes: int) -> Iterator[dict]:
    for location in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(location)
        with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as archive:
            while line := archive.readline(_MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(archive, chunk_bytes)
                elif line.strip():
                    raise MalformedArchiveError(
                        f"{location} holds {line[:40]!r} between its records"
                    )


def _read_record(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    warc_headers, _ = _read_headers(archive, _MAX_LINE_BYTES)
    if not warc_headers.get("content-length", "").isdecimal():
        raise MalformedArchiveError(
            f"record {warc_headers.get('warc-record-id')} states no length"
        )
    length = int(warc_headers["content-length"])
    stated_bytes = warc_headers["content-length"]
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, bytes_read = _read_headers(archive, min(length, _MAX_LINE_BYTES))
        length = length - bytes_read
        stated_bytes = http_headers.get("content-length", "")
    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    fields = {
        "record_id": warc_headers.get("warc-record-id", "").strip("<>"),
        "record_type": warc_headers.get("warc-type"),
        "target_uri": warc_headers.get("warc-target-uri", "").strip("<>") or None,
        "refers_to": warc_headers.get("warc-refers-to", "").strip("<>") or None,
        "stated_bytes": int(stated_bytes) if stated_bytes.isdecimal() else None,
        "stated_digest": digest if algorithm == "sha1" else None,
    }
    return _stream_chunks(archive, length, chunk_bytes, fields)


def _read_headers(archive: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line and return the headers by lowercase name, plus the byte count."""
    fields, bytes_read = {}, 0
    while (line := archive.readline(limit - bytes_read)).strip():
        bytes_read += len(line)
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read + len(line)

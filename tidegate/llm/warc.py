"""Read and write WARC archives as tables of record chunks.

On both read and write, payloads are split into rows keyed by record ID and chunk number. Files are
processed one chunk at a time, so the reader supports records that exceed both available memory and
Spark's row size limit. Tasks stream files through ``pyarrow.fs``.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.batches import RecordBatches, split_batches_by_bytes, map_batches
from tidegate.llm.rows import add_surrogate_key
from tidegate.llm.salting import salted_lookup
from tidegate.llm.staging import Workspace, spread, stage
from tidegate.operators.frames import with_columns, union_by_name, aggregate_by
from tidegate.sinks import folders

CHUNK_BYTES = 1 << 20

# Values defined by the WARC 1.1 standard.
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_ID_FIELD = "Source-Page-ID"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_BYTES_PER_BATCH = 4 << 20
_CHUNKS_DDL = """file string, record_id string, record_type string, headers map<string, string>,
    chunk_no int, offset bigint, data binary, digest string, is_last boolean"""


class WarcError(ValueError):
    """Raised when an archive is truncated or is not in WARC format."""


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _batch_rows(rows: Iterable[dict]) -> Iterator[dict]:
    """Group rows with a ``data`` column into column-oriented dicts of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["data"]) + 1024
        if buffer_bytes >= _BYTES_PER_BATCH:
            yield {name: [row[name] for row in buffer] for name in buffer[0]}
            buffer, buffer_bytes = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}


def _split_payloads(batches: RecordBatches, chunk_bytes: int) -> Iterator[dict]:
    return _batch_rows(
        {
            "key": key,
            "chunk_no": chunk_no,
            "data": bytes(payload[start : start + chunk_bytes]),
        }
        for batch in batches
        for key, value in zip(batch["key"].to_pylist(), batch["payload"])
        for payload in [memoryview(value.as_buffer())]
        for chunk_no, start in enumerate(range(0, len(payload), chunk_bytes))
    )


def _make_record_id(archive_id: uuid.UUID, key: int) -> str:
    return f"<{uuid.uuid5(archive_id, str(key)).urn}>"


def _build_record_headers(
    key: int, record: dict, archive_id: uuid.UUID, date: str
) -> bytes:
    """Build the WARC and HTTP headers for a response record, or a revisit if ``original`` is set."""
    is_revisit = record["original"] is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['size']}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(archive_id, key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["url"] or b"about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{_encode_base32(record['sha1'])}",
        "WARC-Refers-To": (
            _make_record_id(archive_id, record["original"]) if is_revisit else None
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        _PAGE_ID_FIELD: record["page_id"],
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(http_headers) + (0 if is_revisit else record["size"]),
    }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{_WARC_VERSION}\r\n{''.join(lines)}\r\n{http_headers}".encode()


def _write_archive(batches: RecordBatches, location: str, date: str) -> Iterator[dict]:
    """Write a sorted partition to one file, with one gzip member per record.

    Output goes to a hidden temporary file that is renamed on completion. Task retries are
    idempotent: they write the same content under the same file name.
    """
    rows = (
        row
        for batch in split_batches_by_bytes(batches, "data", _BYTES_PER_BATCH)
        for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_system, directory = _resolve_file_system(location)
    archive_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{location} {date}")
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as output:
        for key, record_rows in groupby(chain([first_row], rows), itemgetter("key")):
            record = next(record_rows)["record"]
            with gzip.GzipFile("", "wb", _GZIP_LEVEL, output, mtime=0) as member:
                member.write(_build_record_headers(key, record, archive_id, date))
                if record["original"] is None:
                    member.writelines(chunk["data"] for chunk in record_rows)
                member.write(b"\r\n\r\n")
            n_records += 1
    file_system.move(temp_path, f"{directory}/{file_name}")
    yield {"file": [f"{location}/{file_name}"], "n_records": [n_records]}


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, and return the files written.

    ``location`` must be new or empty, and receives one ``.warc.gz`` per shuffle partition. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a
    response record and the rest become revisit records that refer to it. A duplicate row is treated
    as a later page. Null IDs sort last and are omitted from the header.

    Null HTML becomes an empty payload, and large payloads are written in chunks. A null URL becomes
    ``about:blank``, and unsafe URL characters are percent-encoded. Other columns are ignored. Empty
    input produces an empty directory.
    """
    spark = pages.sparkSession
    if folders.children(spark, location):
        raise FileExistsError(f"{location} is not empty")
    location = folders.create(spark, location)
    keyed_pages = with_columns(
        add_surrogate_key(pages, "page_id", "html"),
        payload="binary(coalesce(row_html, ''))",
    )
    with Workspace(spark) as workspace:
        records = keyed_pages.selectExpr(
            "key",
            "row_page_id AS page_id",
            "binary(row_url) AS url",
            "octet_length(payload) AS size",
            "unhex(sha1(payload)) AS sha1",
            # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
            "unhex(sha2(payload, 256)) AS content",
        )
        records = workspace.keep(records)
        dedup_candidates = records.where(f"size >= {min_revisit_bytes}")
        duplicates = aggregate_by(
            dedup_candidates, ["content"], first="min(key)", n="count(*)"
        ).where("n > 1")
        headers = salted_lookup(records, duplicates, ["content"]).selectExpr(
            "key",
            "-1 AS chunk_no",
            "struct(page_id, url, size, sha1, nullif(first, key) AS original) AS record",
        )
        chunks = map_batches(
            keyed_pages.select("key", "payload"),
            "key bigint, chunk_no int, data binary",
            _split_payloads,
            chunk_bytes,
        )
        sorted_df = spread(union_by_name(headers, chunks), "key").sortWithinPartitions(
            "key", "chunk_no"
        )
        date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        return stage(
            map_batches(
                sorted_df,
                "file string, n_records bigint",
                _write_archive,
                location,
                date,
            )
        )


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's header fields with lowercased names, or return None at EOF."""
    while (line := stream.readline(CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record, found {line[:20]!r}")
    fields, name = {}, ""
    while (line := stream.readline(CHUNK_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise WarcError("a record header is incomplete")
    return fields


def _read_payload_chunks(
    stream: BinaryIO, fields: dict, chunk_bytes: int
) -> Iterator[dict]:
    size = int(fields["content-length"])
    if fields.get("content-type", "").lower().startswith("application/http"):
        while (line := stream.readline(min(size, CHUNK_BYTES))).strip():
            size -= len(line)
        size -= len(line)
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, size - offset)
        if len(data := stream.read(expected_bytes)) < expected_bytes:
            raise WarcError("a record is cut short")
        digest.update(data)
        is_last = offset + expected_bytes == size
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "headers": fields if is_last else None,
            "chunk_no": chunk_no,
            "offset": offset,
            "data": data,
            "digest": _encode_base32(digest.digest()),
            "is_last": is_last,
        }


def _read_archive_chunks(file_uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = _resolve_file_system(file_uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), CHUNK_BYTES
    ) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader)
            if reader.peek(2)[:2] == _GZIP_MAGIC
            else reader
        )
        try:
            while fields := _read_header_fields(stream):
                for chunk in _read_payload_chunks(stream, fields, chunk_bytes):
                    yield {"file": file_uri, **chunk}
        except (WarcError, EOFError, gzip.BadGzipFile) as exc:
            raise WarcError(f"{file_uri}: {exc}") from exc


def _read_archives(batches: RecordBatches, chunk_bytes: int) -> Iterator[dict]:
    file_uris = (uri for batch in batches for uri in batch["path"].to_pylist())
    return _batch_rows(
        chunk for uri in file_uris for chunk in _read_archive_chunks(uri, chunk_bytes)
    )


def read_warc(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all plain or gzipped archives at ``location`` into a DataFrame of payload chunks.

    Each row has ``file``, ``record_id``, ``record_type``, ``chunk_no``, ``offset``, up to
    ``chunk_bytes`` of ``data``, and ``digest``, the running base32 SHA-1 of the payload. The row
    with ``is_last`` set holds the digest of the full payload and the record's ``headers``. An empty
    payload produces one empty chunk. HTTP headers are skipped, and bodies are not decoded. A corrupt
    archive raises ``WarcError`` with the file name. If there are no files, the result is empty.
    """
    paths = spark.read.format("binaryFile").load(location).select("path")
    return map_batches(paths, _CHUNKS_DDL, _read_archives, chunk_bytes)


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed on read.

    Revisit records take both values from the referenced response, whose ``page_id`` is in
    ``refers_to``. All three are null if that response is missing. ``is_intact`` indicates whether
    the computed digest matches the one declared in the header.
    """
    records = chunks.where("is_last").selectExpr(
        "record_id",
        "record_type",
        f"try_cast(headers['{_PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-payload-digest'] AS declared",
        "IF(record_type = 'revisit', headers['warc-refers-to'], record_id) AS holder",
        "offset + length(data) AS size",
        "digest",
    )
    records = stage(records)
    payloads = aggregate_by(
        records.where("record_type IS DISTINCT FROM 'revisit' AND holder IS NOT NULL"),
        ["holder"],
        payload="min(struct(size, digest, page_id))",
    )
    return salted_lookup(
        records, payloads, ["holder"], identity="record_id"
    ).selectExpr(
        "page_id",
        "payload.size AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', payload.page_id, NULL) AS refers_to",
        "declared = 'sha1:' || payload.digest AS is_intact",
        "record_id",
        "url",
    )

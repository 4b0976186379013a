"""Tests for writing and reading WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.support import create_df_with_extra_columns
from tests.support.rows import create_df, collect_rows
from tidegate.llm import warc
from tidegate.llm.warc import index_records, read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_chunked_round_trip_preserves_payloads(spark, tmp_path):
    htmls = [
        "<p>é</p>",
        None,
        "",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\x00",
        "x" * 1000,
        "ü" * 9001,
    ]
    rows = [
        (i, "http://a.test/\r\nWARC-Type: é" if i else None, h)
        for i, h in enumerate(htmls)
    ]
    output_dir = tmp_path / "an archive 100%"
    files_df = write_warc(
        create_df_with_extra_columns(spark, PAGES_SCHEMA, rows, "payload"),
        str(output_dir),
        NOON,
        chunk_bytes=700,
    )
    assert sum(row["n_records"] for row in collect_rows(files_df)) == len(htmls)

    chunks_df = read_warc(spark, str(output_dir), chunk_bytes=500)
    payloads = {}
    for chunk in collect_rows(chunks_df.orderBy("chunk_no")):
        prefix = payloads.get(chunk["record_id"], b"")
        payloads[chunk["record_id"]] = prefix + chunk["data"]
        assert chunk["offset"] == len(prefix) == 500 * chunk["chunk_no"]
        assert chunk["digest"] == sha1(prefix + chunk["data"])

    index_rows = collect_rows(index_records(chunks_df).orderBy("page_id"))
    assert [row["refers_to"] for row in index_rows] == [
        None,
        None,
        1,
        0,
        None,
        None,
        None,
    ]
    assert index_rows[0]["url"] == "about:blank"
    assert index_rows[1]["url"] == "http://a.test/%0D%0AWARC-Type:%20%C3%A9"
    for row, html in zip(index_rows, htmls):
        payload = (html or "").encode()
        is_revisit = row["refers_to"] is not None
        assert row["record_type"] == ("revisit" if is_revisit else "response")
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            sha1(payload),
        )
        assert payloads[row["record_id"]] == (b"" if is_revisit else payload)
        assert row["is_intact"]

    first_member = zlib.decompressobj(wbits=31).decompress(
        next(output_dir.glob("*.gz")).read_bytes()
    )
    header, _, block = first_member.partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-01-31T12:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, PAGES_SCHEMA, rows), str(output_dir), NOON)


def test_revisit_records_with_duplicate_rows_null_ids_and_small_payloads(
    spark, tmp_path
):
    rows = [
        (None, "", "large"),
        *[(5, "", "large")] * 2,
        (6, "", "tiny"),
        (7, "", "tiny"),
    ]
    write_warc(
        create_df(spark, PAGES_SCHEMA, rows), str(tmp_path), NOON, min_revisit_bytes=5
    )
    index_df = index_records(read_warc(spark, str(tmp_path))).select(
        "page_id", "refers_to"
    )
    expected = [(None, 5), (5, None), (5, 5), (6, None), (7, None)]
    assert index_df.orderBy("page_id", "refers_to").collect() == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    assert not collect_rows(
        write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    )
    assert not collect_rows(index_records(read_warc(spark, str(tmp_path))))


def test_reads_oversized_record_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "large.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(
            b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % (1 << 27)
        )
        archive.writelines([bytes(1 << 20)] * 128)
    tracemalloc.start()
    chunks = warc._read_archive_chunks(
        f"file://{tmp_path}/large.warc.gz", warc.CHUNK_BYTES
    )
    n_bytes = sum(len(chunk["data"]) for chunk in chunks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 1 << 27 and peak < 1 << 23


def test_reads_uncompressed_archives_and_rejects_truncated_records(spark, tmp_path):
    record = b"WARC/1.0\nwarc-type: resource\nNote: one\n two\nContent-Length: 3\n\nabc"
    (tmp_path / "whole.warc").write_bytes(record)
    (tmp_path / "cut.warc").write_bytes(record[:-1])
    chunk = read_warc(spark, str(tmp_path / "whole.warc")).first()
    assert (chunk.record_type, chunk.data, chunk.headers["note"]) == (
        "resource",
        b"abc",
        "one two",
    )
    with pytest.raises(PythonException, match="cut.warc: a record is cut short"):
        read_warc(spark, str(tmp_path)).collect()

"""Tests for WARC round trips and conformance to the standard format."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from bidwright.errors import MissingInputError
from bidwright.llm import warc
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import make_df, values

LARGE_PAYLOAD = random.Random(0).randbytes(300_000).hex()
# Synthetic inputs: a page that mimics a record boundary and a URL that attempts header injection.
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
TRICKY_URL = "http://a.example/é\r\nX: 1"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows).repartition(
        3
    )


def extract_payloads(chunks_df) -> dict[str, bytes]:
    payloads = {}
    for chunk in chunks_df.orderBy("record_id", "chunk_no").collect():
        prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            digest(prefix),
        )
    return payloads


def test_pages_round_trip_with_duplicates_as_revisit_records(any_spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, LARGE_PAYLOAD, TRICKY, LARGE_PAYLOAD, "one", "one"]
    rows = [
        (page_id, [None, TRICKY_URL][page_id % 2], html)
        for page_id, html in enumerate(htmls)
    ]
    edge_case_rows = [rows[3], (3, None, "a lesser text"), (None, None, "no id")]
    pages_df = with_conflicting_columns(
        pages(any_spark, rows + edge_case_rows), "payload", "response_id"
    )
    path = f"{tmp_path}/with space"
    warc.write_records(
        warc.build_page_records(pages_df), path, chunk_bytes=70_000, file_bytes=1000
    )

    chunks_df = warc.read_chunks(any_spark, path, chunk_bytes=50_000)
    stored_payloads = extract_payloads(chunks_df)
    last_chunks = collect_by_id(chunks_df.filter("is_last"), "record_id")
    payloads = [(html or "").encode() for html in htmls]
    assert (
        len(last_chunks) == len(payloads)
        and max(chunk.chunk_no for chunk in last_chunks.values()) == 11
    )
    for page_id, payload in enumerate(payloads):
        chunk = last_chunks[f"urn:page:{page_id}"]
        response_id = max(
            i for i, candidate in enumerate(payloads) if candidate == payload
        )
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(payload),
            digest(payload),
        )
        assert (
            chunk.record_type,
            chunk.refers_to,
            stored_payloads[chunk.record_id],
        ) == (
            ("response", None, payload)
            if response_id == page_id
            else ("revisit", f"urn:page:{response_id}", b"")
        )
    assert last_chunks["urn:page:1"].target_uri == "http://a.example/%C3%A9%0D%0AX:%201"


def test_write_chunks_accepts_any_order_but_rejects_missing_chunks(spark, tmp_path):
    records_df = warc.build_page_records(
        pages(spark, [(1, "u", LARGE_PAYLOAD), (2, "v", "short")])
    )
    chunks_df = warc.chunk_records(records_df, chunk_bytes=40_000)
    warc.write_chunks(chunks_df.union(chunks_df).orderBy("data"), f"{tmp_path}/whole")
    assert extract_payloads(warc.read_chunks(spark, f"{tmp_path}/whole")) == {
        "urn:page:1": LARGE_PAYLOAD.encode(),
        "urn:page:2": b"short",
    }
    with pytest.raises(Exception, match="do not add up"):
        warc.write_chunks(chunks_df.filter("chunk_no != 3"), f"{tmp_path}/gap")
    with pytest.raises(MissingInputError, match="did not finish"):
        warc.read_chunks(spark, f"{tmp_path}/gap")


def test_output_conforms_to_warc_format(spark, tmp_path):
    records_df = warc.build_page_records(pages(spark, [(7, "http://a.example/", "hi")]))
    warc.write_records(records_df, str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    header, _, block = (
        gzip.decompress(archive.read_bytes()).decode().partition("\r\n\r\n")
    )
    assert header.split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: http://a.example/",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block) - 4}",
    ]
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\nhi\r\n\r\n"
    )


def test_reads_third_party_files_unless_truncated(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "whole file.warc.gz").write_bytes(gzip.compress(record * 2))
    assert (
        values(warc.read_chunks(spark, str(tmp_path)), "record_type", "data")
        == [("resource", b"hello")] * 3
    )
    # Deliberately truncate the record.
    (tmp_path / "plain.warc").write_bytes(record[:-6])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_reads_large_record_with_bounded_memory(tmp_path):
    size = 64 << 20
    with gzip.open(tmp_path / "huge.warc.gz", "wb", compresslevel=1) as archive:
        archive.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size))
    tracemalloc.start()
    chunks = warc._read_file(f"{tmp_path}/huge.warc.gz", warc.CHUNK_BYTES)
    n_bytes = sum(len(chunk["data"]) for chunk in chunks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == size and peak_bytes < size / 32


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_records(warc.build_page_records(pages(spark, [])), str(tmp_path))
    assert warc.read_chunks(spark, str(tmp_path)).count() == 0

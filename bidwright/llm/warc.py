"""Read and write WARC archives as chunk tables.

A chunk table has one row per payload chunk, keyed by `record_id` and `chunk_no` (zero-based), with
the record's header columns repeated on every row. A record with no payload has one empty chunk.
The reader and writer buffer only a few chunks at a time, so a record may be larger than memory.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.errors import MissingInputError
from bidwright.llm import task_files
from bidwright.llm.arrays import split_batches_by_bytes
from bidwright.llm.runtime import (
    MEGABYTE,
    Columns,
    map_batches,
    deduplicate_by_id,
    workspace,
)
from bidwright.sources import files
from bidwright.sources.scratch import materialize

CHUNK_BYTES = 64 * 1024
PAGE_ID_PREFIX = "urn:page:"

_HEADER_TYPES = {
    "record_id": "string",
    "record_type": "string",
    "target_uri": "string",
    "date": "string",
    "refers_to": "string",
    "content_type": "string",
    "http_head": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
}
_CHUNK_TYPES = {**_HEADER_TYPES, "chunk_no": "bigint", "data": "binary"}
_CHUNK_SCHEMA = ", ".join(map(" ".join, _CHUNK_TYPES.items()))
_READ_SCHEMA = (
    f"{_CHUNK_SCHEMA}, bytes_so_far bigint, digest_so_far string, is_last boolean"
)

# Constants defined by the WARC 1.1 specification.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEAD_BYTES = MEGABYTE
_BATCH_BYTES, _BATCH_ROWS = 4 * MEGABYTE, 4096


class CorruptArchiveError(ValueError):
    """An archive or chunk table is malformed or does not match its record headers."""


def build_page_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one WARC record, including its `payload`, per page (`page_id`, `url`, `html`).

    Among pages with identical payloads, the one with the largest ID becomes a response record and
    the rest become revisit records, which store the payload's length and digest but not its bytes.
    Null html becomes an empty payload, and a null url defaults to the record ID. Pages with a null
    ID are dropped, duplicate IDs keep the greatest html, and other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = deduplicate_by_id(pages, "page_id", "html", "url")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    with workspace(pages.sparkSession) as persist:
        # Deduplicate on SHA-256: the SHA-1 digest stored in the archive has known collisions.
        content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
        hashes = materialize(pages.select("page_id", content_hash))
        responses = hashes.groupBy("content").agg(F.max("page_id").alias("response_id"))
        # Spark can split a skewed join key only if neither side was just grouped by that key.
        revisits = hashes.join(materialize(responses), "content").filter(
            "page_id != response_id"
        )
        revisits = persist(revisits.drop("content"))

    record_id = F.concat(F.lit(PAGE_ID_PREFIX), F.col("page_id").cast("string"))
    is_revisit = F.col("response_id").isNotNull()
    payload_size = F.octet_length("payload").cast("bigint")
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_size,
    )
    return pages.join(revisits, "page_id", "left").select(
        record_id.alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.coalesce("url", record_id).alias("target_uri"),
        F.lit(date).alias("date"),
        F.concat(F.lit(PAGE_ID_PREFIX), F.col("response_id").cast("string")).alias(
            "refers_to"
        ),
        F.lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        http_head.cast("binary").alias("http_head"),
        "payload",
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with the `build_page_records` schema into a chunk table."""
    return map_batches(
        records,
        lambda batches: _batch_chunks(_split_payloads(batches, chunk_bytes)),
        _CHUNK_SCHEMA,
    )


def write_records(
    records: DataFrame,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 256 * MEGABYTE,
) -> None:
    """Chunk records and write them as WARC archives.

    Equivalent to `chunk_records` followed by `write_chunks`, but avoids the shuffle because the
    chunks are generated in order.
    """
    _write(records, partial(_split_payloads, chunk_bytes=chunk_bytes), path, file_bytes)


def write_chunks(
    chunks: DataFrame, path: str, file_bytes: int = 256 * MEGABYTE
) -> None:
    """Write a chunk table, in any row order, as WARC archives in the new directory `path`.

    Each record is one gzip member, and files roll over once they reach `file_bytes`. The manifest
    is committed last, so readers never see files from failed or duplicate task attempts. Chunks
    are deduplicated; a missing chunk raises `CorruptArchiveError`.
    """
    sorted_chunks = chunks.select(*_CHUNK_TYPES).repartition("record_id")
    sorted_chunks = sorted_chunks.sortWithinPartitions("record_id", "chunk_no")
    _write(sorted_chunks, partial(_rows, sized_by="data"), path, file_bytes)


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read this module's output, or any `.warc` and `.warc.gz` files, into a chunk table.

    `payload_bytes` and `payload_digest` come from the headers and describe the full payload, even
    for revisit records. `bytes_so_far` and `digest_so_far` (base32 SHA-1) are computed cumulatively
    over the stored payload, so they cover all of it on the row where `is_last` is true.
    A truncated record raises `CorruptArchiveError`.
    """
    files.require_input(spark, path, "the archives")
    if files.exists(spark, f"{path}/contents/_SUCCESS"):
        manifest = spark.read.schema("name string").parquet(f"{path}/contents")
        paths = manifest.select(
            F.concat(F.lit(task_files.qualify_path(spark, path) + "/"), "name")
        )
    elif files.exists(spark, f"{path}/contents"):
        raise MissingInputError(f"The write of the archives at {path} did not finish")
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        paths = reader.format("binaryFile").load(path).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        names = (name for batch in batches for name in batch.column(0).to_pylist())
        return _batch_chunks(
            chain.from_iterable(_read_file(name, chunk_bytes) for name in names)
        )

    return map_batches(
        paths.repartition(max(1, paths.count())), read_partition, _READ_SCHEMA
    )


def _rows(batches: Iterable[pa.RecordBatch], sized_by: str) -> Iterator[dict]:
    for batch in split_batches_by_bytes(batches, sized_by, _BATCH_BYTES):
        yield from batch.to_pylist()


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk.values())
        buffered_bytes += len(chunk["data"]) + len(chunk["http_head"] or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _split_payloads(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[dict]:
    """Split payloads into chunks, copying only one chunk at a time out of the Arrow buffer."""
    for batch in batches:
        for record, scalar in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            payload = memoryview(scalar.as_buffer() or b"")
            record["payload_bytes"] = len(payload)
            record["payload_digest"] = _encode_base32(hashlib.sha1(payload).digest())
            header = {name: record.get(name) for name in _HEADER_TYPES}
            stored = payload[:0] if record["record_type"] == "revisit" else payload
            for chunk_no, start in enumerate(range(0, len(stored) or 1, chunk_bytes)):
                yield {
                    **header,
                    "chunk_no": chunk_no,
                    "data": bytes(stored[start:][:chunk_bytes]),
                }


def _write(df: DataFrame, to_chunks, path: str, file_bytes: int) -> None:
    output_dir = task_files.qualify_path(df.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            chunks for _, chunks in groupby(to_chunks(batches), itemgetter("record_id"))
        )
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with task_files.create(f"{output_dir}/{file_name}") as sink:
                for chunks in chain([first_record], records):
                    _write_record(sink, chunks)
                    if sink.tell() >= file_bytes:
                        break
            yield [[file_name]]

    map_batches(df, write_partition, "name string").write.parquet(f"{path}/contents")


def _write_record(sink: pa.NativeFile, chunks: Iterator[dict]) -> None:
    record = next(chunks)
    is_revisit = record["record_type"] == "revisit"
    http_head = record["http_head"] or b""
    remaining_bytes = 0 if is_revisit else record["payload_bytes"] or 0
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["target_uri"] or "", safe=punctuation),
        "WARC-Profile": is_revisit and _REVISIT_PROFILE,
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "Content-Type": record["content_type"],
        "Content-Length": str(len(http_head) + remaining_bytes),
    }
    lines = [
        f"{name}: {' '.join(value.split())}" for name, value in fields.items() if value
    ]
    compressor = zlib.compressobj(level=1, wbits=31)
    sink.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )
    for _, duplicates in groupby(chain([record], chunks), itemgetter("chunk_no")):
        data = next(duplicates)["data"] or b""
        sink.write(compressor.compress(data))
        remaining_bytes -= len(data)
    if remaining_bytes:
        raise CorruptArchiveError(
            f"The chunks of {record['record_id']} do not add up to its size"
        )
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with task_files.stream(path) as source:
        decompressed = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
        stream = io.BufferedReader(decompressed)
        try:
            while line := stream.readline(_MAX_HEAD_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise CorruptArchiveError(f"Cannot read {path}: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _fields(_read_head(stream, _MAX_HEAD_BYTES))
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    stored_bytes = int(fields["content-length"])
    http_head = None
    if fields.get("content-type", "").startswith("application/http"):
        http_head = _read_head(stream, min(stored_bytes, _MAX_HEAD_BYTES))
        stored_bytes -= len(http_head)
    payload_bytes = stored_bytes
    if fields.get("warc-type") == "revisit":
        declared_length = _fields(http_head or b"").get("content-length", "")
        payload_bytes = int(declared_length) if declared_length.isdecimal() else None
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    header = {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "content_type": fields.get("content-type"),
        "http_head": http_head,
        "payload_bytes": payload_bytes,
        "payload_digest": declared_digest if algorithm.lower() == "sha1" else None,
    }
    digest, offset = hashlib.sha1(), 0
    for index in count():
        data = stream.read(min(stored_bytes - offset, chunk_bytes))
        if not data and offset < stored_bytes:
            raise EOFError(f"the record {header['record_id']} is cut short")
        digest.update(data)
        offset += len(data)
        stats = {
            "bytes_so_far": offset,
            "digest_so_far": _encode_base32(digest.digest()),
        }
        yield {
            **header,
            "chunk_no": index,
            "data": data,
            **stats,
            "is_last": offset == stored_bytes,
        }
        if offset == stored_bytes:
            return


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    pairs = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()

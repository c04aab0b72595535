"""WARC archives written and read as tables of chunks.

A payload is cut into chunk rows (page, chunk number, bytes) before it reaches
the writer, which streams them into one compressed archive per task.  The reader
streams an archive back into chunk rows, each with the digest of its record's
payload so far.  So neither side holds a whole record, and the digest of the last
chunk is that of the payload.

A payload that another page holds too is written once.  The other pages get
revisit records, which name the first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quiver.llm.texts import stored
from quiver.runtime import ship_package
from quiver.sources.collections import fresh_path

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20  # chunks that are handed back together
LEAST_SHARED = 100  # smaller payloads are always written out
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "page_id bigint, url string, record_type string, refers_to bigint, chunk int, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record_head(row: dict) -> bytes:
    """The record's header and the HTTP header that comes before the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(row['page_id'])}", f"WARC-Date: {DATE}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http;msgtype=response"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns one row (``file``, ``records``) per archive.

    A null html is an empty payload.  Of payloads that are equal and have at least
    100 bytes, that of the smallest page id is written and the others refer to it.
    Each attempt of a task writes a file of its own, and only the files of
    attempts that succeeded are returned.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    told = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.octet_length(html).cast("bigint").alias("bytes"), F.sha2(html, 256).alias("digest"))
    shared = told.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    records = told.join(shared.where("n > 1").drop("n"), "digest", "left").withColumn("refers_to", refers_to)
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(chunk_bytes))
    whole = F.transform(starts, lambda at: F.substring("payload", (at + 1).cast("int"), F.lit(chunk_bytes)))
    data = F.when(F.col("refers_to").isNull(), whole).otherwise(F.array(F.lit(b"")))
    chunks = records.select("page_id", "url", "bytes", "digest", "refers_to", F.posexplode(data).alias("chunk", "data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        file, records, out, record = f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz", 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, path = _store(file)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                if row["chunk"] == 0:
                    if record:
                        record.write(b"\r\n\r\n")
                        record.close()
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)  # each record is a member of its own
                    record.write(record_head(row))
                    records += 1
                record.write(row["data"])
        if out is not None:
            record.write(b"\r\n\r\n")
            record.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([records], pa.int64())], names=["file", "records"])

    return stored(chunks.mapInArrow(write, "file string, records bigint"), "archives")


def read_fields(stream) -> tuple[dict[str, str], int]:
    """The header lines up to the next empty line, names in lower case, and their bytes."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _page(name: str | None) -> int | None:
    found = re.search(r"(-?\d+)>$", name or "")
    return int(found[1]) if found else None


def read_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of all records of an uncompressed stream."""
    while fields := read_fields(stream)[0]:
        http, size = read_fields(stream)
        row = {
            "page_id": _page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": _page(fields.get("warc-refers-to")),
        }
        stated = fields["warc-payload-digest"].rpartition(":")[2]
        left, done, digest = int(fields["content-length"]) - size, 0, hashlib.sha256()
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "payload_bytes": int(http["content-length"]), "payload_digest": stated, "last": True}
        else:
            for chunk in range(max(1, -(-left // chunk_bytes))):
                data = stream.read(min(left, chunk_bytes))
                if len(data) < min(left, chunk_bytes):
                    raise EOFError(f"the record of page {row['page_id']} ends early")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                now = digest.hexdigest()
                yield row | {"chunk": chunk, "data": data, "payload_bytes": done, "payload_digest": now, "last": not left}
            if now != stated:
                raise ValueError(f"the payload of page {row['page_id']} does not match its digest")
        stream.read(4)  # the empty lines after a record


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """Chunk rows of all records of the archives named in column ``file``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) cover the payload up
    to and with the chunk, on the ``last`` chunk all of it.  A revisit record has
    one chunk without data, with the size and digest of the payload it refers to.
    With ``payload=False`` the bytes are read and digested but not returned.
    """
    ship_package(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = _store(file)
                with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    held, size = [], 0
                    for row in read_chunks(stream, chunk_bytes):
                        held.append(row if payload else row | {"data": None})
                        size += len(row["data"]) + 200
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    # a task for each archive, few bytes though the table of their names has
    return archives.select("file").repartitionByRange(max(1, archives.count()), "file").mapInArrow(read, CHUNKS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared folder."""
    return fresh_path(spark, "warc")

"""WARC archives written and read as a stream of chunk rows.

A payload is a run of rows ``(record, chunk)`` of bounded size, so neither writing nor reading
ever holds a whole record in a Python task. Reading carries the digest and byte count of each
payload from chunk to chunk. Repeated payloads are stored once; later records revisit the first.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.components import attach
from skein.session import materialize, new_workspace

CHUNK_BYTES = 1 << 20
REVISIT_FROM = 100  # bytes; smaller payloads are always stored
RECORD_URI = "urn:x-record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = pa.schema([("record", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                         ("stated_digest", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()),
                         ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("data", pa.binary())])


def _open(path: str, mode: str) -> BinaryIO:
    """A stream on any store that Arrow can reach: a shared folder, HDFS, or an object store."""
    store, place = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return store.open_output_stream(place) if mode == "w" else store.open_input_stream(place)


def payload_chunks(pages: DataFrame, key: str, payload: str, uri: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut payloads into rows and decide which record stores each: the table that ``write_archives`` takes.

    Columns: ``record, uri, size, digest, refers_to, chunk, data``. Of equal payloads of at least
    ``REVISIT_FROM`` bytes, the smallest key is stored and the others refer to it, without data. Text is
    encoded as UTF-8; a null payload is an empty one. Keys must be unique.
    """
    rows = pages.select(F.col(key).alias("record"), (F.col(uri) if uri else F.lit(None)).cast("string").alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    # Which record revisits which is decided without the payloads, so that copies of a popular page do not meet in one task.
    digests, _ = materialize(rows.where(F.col("size") >= REVISIT_FROM).select("record", "digest"), "payload-digests")
    repeated, _ = materialize(digests.groupBy("digest").agg(F.min("record").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    revisits = attach(digests, repeated, "digest", "n").where("first != record").select("record", "digest", F.col("first").alias("refers_to")).distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.col("size"), F.lit(1)), F.lit(chunk_bytes))
    return rows.join(revisits, ["record", "digest"], "left") \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))) \
        .select("record", "uri", "size", "digest", "refers_to", "payload",
                F.posexplode(F.when(F.col("refers_to").isNull(), starts).otherwise(F.array(F.lit(1).cast("long")))).alias("chunk", "start")) \
        .select("record", "uri", "size", "digest", "refers_to", "chunk",
                F.substring(F.col("payload"), F.col("start").cast("int"), F.lit(chunk_bytes)).alias("data"))


def _head(record: str, uri: str | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """The WARC header and the HTTP header that stands before the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{RECORD_URI}{quote(record)}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~') if uri else RECORD_URI + quote(record)}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if refers_to else size)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{RECORD_URI}{quote(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one compressed archive per task and return the list of archives: ``file, records``.

    The chunks of a record must follow each other within a partition, as ``payload_chunks`` leaves them. Every
    attempt of a task writes a file of its own; the list names those of the attempts that counted, so lost
    executors leave at most files that nothing refers to. An empty table gives no archive.
    """
    spark = chunks.sparkSession
    folder = folder or new_workspace(spark, "archives")
    if "://" not in folder and not folder.startswith("/"):
        folder = folder.replace("file:", "file://", 1)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, member, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for record, uri, size, digest, refers_to, chunk, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chunk == 0:
                    if member:
                        member.write(b"\r\n\r\n")
                        member.close()
                    if stream is None:
                        store, place = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
                        store.create_dir(place, recursive=True)
                        stream = _open(path, "w")
                    member = gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=5, mtime=0)
                    member.write(_head(record, uri, size, digest, refers_to, date))
                    records += 1
                member.write(data)
        if member:
            member.write(b"\r\n\r\n")
            member.close()
            stream.close()
            yield pa.record_batch([pa.array([path]), pa.array([records], pa.int64())], ["file", "records"])

    text = {c: F.col(c).cast("string") for c in ("record", "refers_to")}
    return materialize(chunks.withColumns(text).mapInArrow(write, "file string, records long"), "archive-list")[0]


def _records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of every record of one archive, in the order of ``READ_SCHEMA``."""
    with gzip.GzipFile(fileobj=stream) as text:
        while line := text.readline():
            if not line.strip():
                continue
            head = {}
            while (line := text.readline().strip()):
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            left = int(head["content-length"])
            while True:  # the HTTP header ends at its blank line
                line = text.readline()
                left -= len(line)
                if not line.strip():
                    break
            own = lambda name: unquote(head[name].strip("<>").removeprefix(RECORD_URI)) if name in head else None
            digest, seen, chunk = hashlib.sha256(), 0, 0
            while True:
                data = text.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"the archive ends within record {head['warc-record-id']}")
                left -= len(data)
                seen += len(data)
                digest.update(data)
                yield (own("warc-record-id"), head["warc-type"], head.get("warc-target-uri"), own("warc-refers-to"),
                       head.get("warc-payload-digest", "").removeprefix("sha256:"), chunk, left == 0, seen, digest.hexdigest(), data)
                chunk += 1
                if left == 0:
                    break


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read archives back as chunk rows, each with the bytes and the digest of its payload so far.

    ``archives`` has a column ``file``. A revisit has one empty chunk.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in _records(_open(path, "r"), chunk_bytes):
                    rows.append(row)
                    held += len(row[-1])
                    if held >= 4 * chunk_bytes or len(rows) >= 4096:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), READ_SCHEMA.types, strict=True)], schema=READ_SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), READ_SCHEMA.types, strict=True)], schema=READ_SCHEMA)

    files = archives.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "record string, record_type string, uri string, refers_to string, stated_digest string, chunk int, last boolean, "
              "bytes_so_far long, digest_so_far string, data binary")


def payload_index(chunks: DataFrame) -> DataFrame:
    """One row per record read: size and digest of its full payload, followed to the stored record for revisits."""
    ends = chunks.where("last").select("record", "record_type", "uri", "refers_to", "bytes_so_far", "digest_so_far")
    ends, _ = materialize(ends, "archive-index")
    columns = ["record", "record_type", "uri", "refers_to", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest")]
    stored = ends.where("record_type = 'response'").select(columns)
    revisits = ends.where("record_type = 'revisit'").select("record", "record_type", "uri", "refers_to")
    named = revisits.groupBy("refers_to").agg(F.count("*").alias("n"))
    originals, _ = materialize(named.join(stored.select(F.col("record").alias("refers_to"), "payload_bytes", "payload_digest"), "refers_to"), "revisited-records")
    return stored.unionByName(attach(revisits, originals, "refers_to", "n"))

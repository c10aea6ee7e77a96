"""WARC archives written and read as a table of payload chunks.

A page can be too large to hold in one piece.  Payloads therefore travel as
rows of (record, chunk number, bytes): Spark cuts them, tasks append them to
gzip-compressed WARC files one chunk at a time, and reading yields chunk rows
again, each with the SHA-1 of the payload up to its end.  The digest on a
record's last chunk is that of the whole payload and must equal the header's.

Pages with equal payloads are stored once: the page with the largest id is
the response, the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import materialize, run_dir

CHUNK_BYTES = 1 << 20
RECORD = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id bigint, chunk_no int, is_last boolean, chunk binary, payload_bytes bigint, "
          "payload_digest string, record_type string, refers_to bigint")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder such as ``file:/...``, ``hdfs://...`` or ``s3://...``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, least_bytes: int = 0) -> DataFrame:
    """Rows (page_id, url, sha1, payload_bytes, response_id, chunk_no, chunk) of all pages.

    A null html is an empty payload.  Payloads under ``least_bytes`` are
    never shared.  Revisits have one empty chunk.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"sha1": F.sha1("body"), "payload_bytes": F.octet_length("body").cast("bigint")})
    responses = rows.groupBy("sha1", "payload_bytes").agg(F.max("page_id").alias("response_id"))
    shared = F.col("payload_bytes") >= least_bytes
    rows = rows.join(responses, ["sha1", "payload_bytes"]).withColumn(
        "response_id", F.when(shared, F.col("response_id")).otherwise(F.col("page_id")))
    stored = F.col("page_id").eqNullSafe(F.col("response_id"))
    last = F.when(stored, F.greatest(F.col("payload_bytes") - 1, F.lit(0)) / chunk_bytes).otherwise(0)
    return rows.select(
        "page_id", "url", "sha1", "payload_bytes", "response_id",
        F.when(stored, F.col("body")).otherwise(F.lit(b"")).alias("body"),
        F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk_no"),
    ).withColumn("chunk", F.expr(f"substring(body, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")).drop("body")


def record_header(row: dict, written_at: str) -> bytes:
    """WARC and HTTP headers of a page's record."""
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    page, response = ("" if i is None else i for i in (row["page_id"], row["response_id"]))
    fields = [("WARC-Type", "response" if page == response else "revisit"),
              ("WARC-Record-ID", f"<{RECORD}{page}>"), ("WARC-Date", written_at),
              ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", len(http) + (row["payload_bytes"] if page == response else 0))]
    if page != response:
        fields += [("WARC-Refers-To", f"<{RECORD}{response}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Append chunk rows to one archive per task; returns (path, records).

    Every attempt of a task writes a file of its own, so only the files in
    the returned table count.
    """
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        path, out, member, records = f"{base}/pages-{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                if row["chunk_no"] == 0:
                    if member:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(record_header(row, written_at)))
                    records += 1
                out.write(member.compress(row["chunk"]))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    return chunks.mapInArrow(write, "path string, records bigint")


def archive_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The payload chunks of all records in one archive, with running size and digest."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
            fields = _fields(archive)
            archive.readline()  # HTTP status
            http = _fields(archive)
            number = fields["WARC-Record-ID"][len(RECORD) + 1:-1]
            refers = fields.get("WARC-Refers-To")
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            row = {"page_id": int(number) if number else None, "record_type": fields["WARC-Type"],
                   "refers_to": int(refers[len(RECORD) + 1:-1]) if refers else None}
            left = total = int(http["Content-Length"])
            if refers:
                yield row | {"chunk_no": 0, "is_last": True, "chunk": b"", "payload_bytes": total,
                             "payload_digest": digest}
            else:
                sha1, chunk_no = hashlib.sha1(), 0
                while chunk_no == 0 or left:
                    chunk = archive.read(min(left, chunk_bytes))
                    if len(chunk) < min(left, chunk_bytes):
                        raise ValueError(f"record {number} is cut off")
                    sha1.update(chunk)
                    left -= len(chunk)
                    running = base64.b32encode(sha1.digest()).decode()
                    if not left and running != digest:
                        raise ValueError(f"record {number} doesn't match its digest")
                    yield row | {"chunk_no": chunk_no, "is_last": not left, "chunk": chunk,
                                 "payload_bytes": total - left, "payload_digest": running}
                    chunk_no += 1
            archive.read(4)


def _fields(archive) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while (line := archive.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name] = value.strip()
    return found


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The chunk table of archives written by ``write_archives``."""
    schema = CHUNKS if with_payload else CHUNKS.replace("chunk binary, ", "")
    names = [f.split()[0] for f in schema.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        types = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(),
                 "string": pa.string()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], types[f.split()[1]])
             for n, f in zip(names, schema.split(", "), strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for row in archive_chunks(stream):
                        size += len(row["chunk"]) if with_payload else 0
                        rows.append(row if with_payload else row | {"chunk": None})
                        if len(rows) >= 1000 or size >= 4 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold for each page."""
    folder = run_dir(spark, "warc")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = materialize(write_archives(payload_chunks(pages), f"{folder}/archives"), f"{folder}/list")
    return read_archives(archives, f"{folder}/archives", with_payload=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

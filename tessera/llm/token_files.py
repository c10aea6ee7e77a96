"""Write a corpus as compressed files of token ids, in ascending doc_id order.

The corpus is range-partitioned by doc_id and each task writes one file of
independent blocks (see ``range_coder``).  A block holds whole documents and
starts with their ids and lengths, so any block can be read on its own.
Where a document starts in the whole id stream follows from the files' totals.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.range_coder import HEADER, decode_block, encode_block
from tessera.llm.text import read_documents, utf8
from tessera.llm.tokens import tokenizer_path, word_encoder
from tessera.llm.warc import open_folder
from tessera.sources.storage import materialize, run_dir

BLOCK_IDS = 1 << 21
DIRECTORY = struct.Struct("<II")  # documents, compressed bytes
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def block_of(held: list[tuple[int | None, bytes]]) -> bytes:
    """Directory and ids of whole documents."""
    known = np.array([doc_id is not None for doc_id, _ in held])
    numbers = np.array([[doc_id or 0, len(ids) // 4] for doc_id, ids in held], "<i8")
    directory = zlib.compress(known.tobytes() + numbers.tobytes(), 1)
    return (DIRECTORY.pack(len(held), len(directory)) + directory
            + encode_block(np.frombuffer(b"".join(ids for _, ids in held), "<u4")))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One file per range of doc_id; returns (path, first_id, ids).

    A document without doc_id sorts first.  Every attempt of a task writes a
    file of its own, so only the files in the returned table count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = word_encoder(tokenizer)
        system, base = open_folder(folder)
        path, out, total, first = f"{base}/ids-{uuid.uuid4().hex}.bin", None, 0, None
        held: list[tuple[int | None, bytes]] = []
        size = 0

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(utf8(batch.column(1))), strict=True):
                if out is None:
                    system.create_dir(base, recursive=True)
                    out, first = system.open_output_stream(path, compression=None), doc_id
                held.append((doc_id, ids))
                size += len(ids) // 4
                total += len(ids) // 4
                if size >= block_ids:
                    out.write(block_of(held))
                    held, size = [], 0
        if out is not None:
            if held:
                out.write(block_of(held))
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([first], pa.int64()),
                                              "ids": pa.array([total], pa.int64())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id").mapInArrow(write, "path string, first_id bigint, ids bigint")


def file_documents(stream, start: int) -> Iterator[dict]:
    """The documents of one file, whose first id is number ``start`` of the whole stream."""
    while head := stream.read(DIRECTORY.size):
        documents, size = DIRECTORY.unpack(head)
        directory = zlib.decompress(stream.read(size))
        known = np.frombuffer(directory, bool, documents)
        numbers = np.frombuffer(directory, "<i8", offset=documents).reshape(-1, 2)
        ids = decode_block(stream.read(HEADER.size), stream.read).astype("<u4").tobytes()
        at = 0
        for is_known, (doc_id, n) in zip(known.tolist(), numbers.tolist(), strict=True):
            yield {"doc_id": doc_id if is_known else None, "start": start, "n_tokens": n, "ids": ids[at:at + 4 * n]}
            start += n
            at += 4 * n


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents in the files."""
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("ids", pa.binary())])
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for row in file_documents(stream, start):
                        rows.append(row)
                        if len(rows) == 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return placed.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold for each document."""
    folder = run_dir(spark, "token-files")
    files = materialize(write_token_files(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"),
                                          f"{folder}/files"), f"{folder}/list")
    return read_token_files(files, f"{folder}/files").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

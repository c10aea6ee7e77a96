"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut a text at byte offsets.  Where both cut, a group ends, and
every token of the one is linked with every token of the other in its group.
The two sorted lists of ends are merged in independent pieces of equal work,
which binary searches along the diagonals of their merge path cut out.  Each
piece reports the ends that the lists share; strung together, they give the
groups, also those that reach over several pieces.

How often a pair of tokens is linked needs the whole corpus.  Each chunk of
documents therefore asks once for each pair it holds, whatever number of its
documents hold it, and gets the answers back in one row.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.repeated_passages import as_list
from tessera.llm.text import per_worker, read_documents, text_groups, utf8
from tessera.llm.tokens import byte_encoder, tokenizer_path
from tessera.sources.storage import materialize, run_dir

#: A pair of ids is one number, a * PAIR + b.
PAIR = 1 << 20


class Vocabulary:
    """The bytes of each token id, and ids of texts."""

    def __init__(self, pieces: list[bytes], encode):
        self.pieces, self.encode = pieces, encode
        self.sizes = np.array([len(p) for p in pieces], np.int64)


def byte_vocabulary(ranks_file: str) -> Vocabulary:
    """Byte-level BPE from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    encoder = byte_encoder(ranks_file, special=False)
    return Vocabulary([ranks.get(i, b"") for i in range(max(ranks) + 1)],
                      lambda texts: [np.frombuffer(ids, np.uint32)[:-1].astype(np.int64)
                                     for ids in encoder([b" " + t for t in texts])])


def piece_vocabulary(model_file: str) -> Vocabulary:
    """A sentencepiece model, which puts a space before the text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Vocabulary(pieces, lambda texts: [np.array(ids, np.int64) for ids in
                                             model.encode([t.decode() for t in texts], num_threads=1)])


def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists without repeats, so that each pair of slices merges ``size`` values.

    Values between two cuts of one list lie between those of the other; equal
    values are never parted.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        search = np.flatnonzero(low < high)
        middle = (low[search] + high[search]) // 2
        before = a[middle] <= b[diagonal[search] - middle - 1]
        low[search[before]] = middle[before] + 1
        high[search[~before]] = middle[~before]
    in_b = diagonal - low
    inner = np.flatnonzero((low > 0) & (in_b < len(b)))
    in_b[inner] += a[low[inner] - 1] == b[in_b[inner]]
    return low, in_b


def shared_ends(a: np.ndarray, b: np.ndarray, size: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold."""
    cuts_a, cuts_b = merge_path(a, b, size)
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for (a0, a1), (b0, b1) in zip(pairwise(cuts_a.tolist()), pairwise(cuts_b.tolist()), strict=True):
        one, other = a[a0:a1], b[b0:b1]
        if len(one) and len(other):
            at = np.searchsorted(other, one)
            same = np.flatnonzero(other[np.minimum(at, len(other) - 1)] == one)
            found_a.append(same + a0)
            found_b.append(at[same] + b0)
    return np.concatenate(found_a), np.concatenate(found_b)


class Alignment:
    """Tokens of several texts, groups and links; ``a`` and ``b`` are the ids of all texts in a row."""

    def __init__(self, texts: list[bytes], one: Vocabulary, other: Vocabulary):
        empty = np.empty(0, np.int64)
        a, b = [empty] * len(texts), [empty] * len(texts)
        filled = [i for i, t in enumerate(texts) if t]
        some = [texts[i] for i in filled]
        for i, text, ids_a, ids_b in zip(filled, some, one.encode(some), other.encode(some), strict=True):
            if all(b"".join(map(v.pieces.__getitem__, ids.tolist())) == b" " + text
                   for v, ids in ((one, ids_a), (other, ids_b))):
                a[i], b[i] = ids_a, ids_b
        self.n_a, self.n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
        self.a, self.b = np.concatenate([empty, *a]), np.concatenate([empty, *b])
        last_a, last_b = shared_ends(np.cumsum(one.sizes[self.a]), np.cumsum(other.sizes[self.b]))
        self.end_a, self.end_b = last_a + 1, last_b + 1
        self.size_a, self.size_b = np.diff(self.end_a, prepend=0), np.diff(self.end_b, prepend=0)
        self.text = np.searchsorted(np.cumsum(self.n_a), last_a, side="right")  # of each group
        self.n_groups = np.bincount(self.text, minlength=len(texts))

    def links(self, dense: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct links per text: number of the text, both ids as a * ``PAIR`` + b, and how often.

        Groups with more than ``dense`` links count their ids before they pair them.
        """
        count = self.size_a * self.size_b
        small = np.flatnonzero(count <= dense)
        parts = [(np.empty(0, np.int64),) * 3]
        begins = np.searchsorted(np.cumsum(count[small]), np.arange(0, count[small].sum() + 1, 1 << 21))
        for some in np.split(small, np.unique(begins)):
            number = np.repeat(some, count[some])
            inner = np.arange(len(number)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
            of_a, of_b = np.divmod(inner, self.size_b[number])
            pair = (self.a[self.end_a[number] - self.size_a[number] + of_a] * PAIR
                    + self.b[self.end_b[number] - self.size_b[number] + of_b])
            parts.append((self.text[number], pair, np.ones(len(pair), np.int64)))
        for i in np.flatnonzero(count > dense):
            a, times_a = np.unique(self.a[self.end_a[i] - self.size_a[i]:self.end_a[i]], return_counts=True)
            b, times_b = np.unique(self.b[self.end_b[i] - self.size_b[i]:self.end_b[i]], return_counts=True)
            pair = np.add.outer(a * PAIR, b).ravel()
            parts.append((np.full(len(pair), self.text[i]), pair, np.outer(times_a, times_b).ravel()))
        text, pair, times = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pair) != 0))[:len(text)])
        return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times

    def groups(self, written: list[bytes]) -> list[bytes]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``; ``written`` holds "i," "i|" and "i;" of each id i."""
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        last = np.zeros(len(self.a), np.int64)
        last[self.end_a - 1] = 1
        codes[np.arange(len(self.a)) + np.repeat(self.end_b - self.size_b, self.size_a)] = self.a * 3 + last
        last = np.zeros(len(self.b), np.int64)
        last[self.end_b - 1] = 2
        codes[np.arange(len(self.b)) + np.repeat(self.end_a, self.size_b)] = self.b * 3 + last
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return [b"".join(map(written.__getitem__, codes[begin:end].tolist()))[:-1]
                for begin, end in pairwise([0, *ends])]


def vocabularies(ranks_file: str, model_file: str) -> tuple[Vocabulary, Vocabulary, list[bytes]]:
    """Both vocabularies and their written ids, loaded once per Python worker."""
    def load():
        one, other = byte_vocabulary(ranks_file), piece_vocabulary(model_file)
        ids = range(max(len(one.pieces), len(other.pieces)))
        return one, other, [f"{i}{mark}".encode() for i in ids for mark in ",|;"]

    return per_worker("alignment", crc32(f"{ranks_file} {model_file}".encode()), load)


def token_groups(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """doc_id and ``groups`` of each row, ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, written = vocabularies(ranks_file, model_file)
        for batch in batches:
            groups = [g.decode() for some in text_groups(utf8(batch.column("text")))
                      for g in Alignment(some, one, other).groups(written)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(groups, pa.string())],
                                             ["doc_id", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, groups string")


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK = (", ".join(f"{c} array<bigint>" for c in COUNTS) + ", groups_sha256 array<string>, n_pairs array<bigint>, "
         "packed binary, pair array<bigint>, holders array<bigint>")


def read_chunks(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Documents in rows of several MB, with their counts, their links and the distinct pairs among these."""
    from hashlib import sha256

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, written = vocabularies(ranks_file, model_file)
        for batch in batches:
            at = 0
            for chunk in text_groups(utf8(batch.column("text")), 12_000_000):
                ids = batch.column("doc_id").slice(at, len(chunk))
                at += len(chunk)
                counts, digests, links = [], [], []
                for texts in text_groups(chunk, 1_000_000):
                    aligned = Alignment(texts, one, other)
                    text, pair, times = aligned.links()
                    n_links = np.bincount(aligned.text, aligned.size_a * aligned.size_b, len(texts)).astype(np.int64)
                    counts.append((aligned.n_a, aligned.n_b, aligned.n_groups, n_links,
                                   np.bincount(text, minlength=len(texts))))
                    digests += [sha256(g).hexdigest() if g else "" for g in aligned.groups(written)]
                    links.append((pair, times))
                pair, times = map(np.concatenate, zip(*links, strict=True))
                distinct, number, holders = np.unique(pair, return_inverse=True, return_counts=True)
                packed = pa.compress(np.concatenate((number, times)).astype(np.uint32).tobytes(), "zstd", asbytes=True)
                *columns, n_pairs = map(np.concatenate, zip(*counts, strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *map(as_list, columns),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(digests, pa.string())),
                    as_list(n_pairs), pa.array([packed], pa.binary()), as_list(distinct), as_list(holders),
                ], ["doc_ids", *[c.split()[0] for c in CHUNK.split(", ")]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(align, f"doc_ids array<{kind}>, {CHUNK}")
    return materialize(rows.withColumn("chunk", F.monotonically_increasing_id()),
                       run_dir(docs.sparkSession, "alignment-chunks"))


def align_tokenizers(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Token alignment of every row of ``docs`` and how usual its links are in the corpus.

    A pair's count is the number of rows that hold it linked.  Returns doc_id,
    the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose count is the highest of their first token, ties included),
    ``count_sum`` over the links, and the SHA-256 of the written groups.  Texts
    that are null or empty, or that a tokenizer does not give back byte for
    byte, have no tokens: zeros and ''.  Repeated rows, also with a repeated or
    null doc_id, count each; other columns play no role, and an empty table
    gives an empty result.
    """
    chunks = read_chunks(docs, ranks_file, model_file)
    spark = docs.sparkSession
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pair", "holders"))).select(
        "chunk", F.col("pos").alias("number"), "col.*")
    totals = materialize(asked.groupBy("pair").agg(F.sum("holders").alias("count")), run_dir(spark, "alignment-pairs"))
    token = F.expr(f"pair div {PAIR}")
    best = totals.groupBy(token.alias("token")).agg(F.max("count").alias("best"))
    known = totals.withColumn("token", token).join(best, "token").select(
        "pair", F.expr("if(count = best, count, -count)").alias("count"))  # the sign tells whether it is the highest
    answers = asked.join(known, "pair").groupBy("chunk").agg(
        F.collect_list("number").alias("number"), F.collect_list("count").alias("count"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                number, count, n_pairs = (
                    np.empty(0, np.int64) if one[n].values is None else
                    one[n].values.to_numpy(zero_copy_only=False).astype(np.int64) for n in ("number", "count", "n_pairs"))
                size = int(n_pairs.sum())
                pair, times = np.frombuffer(pa.decompress(one["packed"].as_py(), 8 * size, "zstd", asbytes=True),
                                            np.uint32).reshape(2, size).astype(np.int64)
                of = np.zeros(len(number), np.int64)
                of[number] = count
                count = of[pair]
                ends = np.append(0, np.cumsum(n_pairs))
                sums = [np.diff(np.append(0, np.cumsum(v))[ends]) for v in (times * (count > 0), times * abs(count))]
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, *[one[c].values for c in COUNTS], *map(pa.array, sums),
                     one["groups_sha256"].values], ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.drop("pair", "holders").join(answers, "chunk", "left").mapInArrow(
        add_up, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in (*COUNTS, "n_best", "count_sum"))
        + ", groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer over the corpus."""
    return align_tokenizers(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"),
                            tokenizer_path("piece_bpe_32k.model"))

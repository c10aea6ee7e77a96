"""Removal of passages that occur more than once in a corpus, to the byte.

A byte goes when it lies in a string of ``length`` bytes that also starts at
another place, in the same or another document.  Most text is unique, so the
search narrows down before it compares anything:

1. Every window of ``length`` bytes picks the 32-byte gram with the smallest
   hash inside it.  Equal windows pick the same gram, and neighbouring windows
   mostly share theirs: they form a *run*, and windows of runs with different
   grams cannot be equal.
2. Runs with equal text are repeated as a whole.  A gram that only one text
   has is dropped.  One copy of every other text is compared.
3. The texts of one gram lie in one block.  A Burrows-Wheeler transform of the
   block is searched backwards, breadth first: intervals of strings of 0, 1,
   2, ... bytes give the common prefixes of neighbouring suffixes by rising
   length, and the search stops at ``length``.  What has no common prefix by
   then shares at least ``length`` bytes with its neighbour.

Grams with more text than a block, such as those at the edges of a passage
that a third of all documents quote, are split by the place of the gram in the
window and by all the bytes that such windows have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import mix
from tessera.llm.text import read_documents, text_groups, utf8
from tessera.sources.storage import materialize, run_dir

GRAM = 32
#: Bytes that UTF-8 never holds: behind each text, and at the end of a block.
BETWEEN, LAST = b"\xff", b"\xfe"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_HIGH, _LOW = np.uint64(0xFFFFFFFF << 32), np.uint64(0xFFFFFFFF)
SPANS = "array<struct<start:bigint,end:bigint>>"


def powers(base: np.uint64, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hashes:
    """Hashes of any substring of a text, from prefix sums."""

    def __init__(self, chars: np.ndarray):
        self.inverse = powers(_INVERSE, len(chars) + 1)
        self.sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars + np.uint64(1)) * powers(_BASE, len(chars)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)))
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], before[width - 1:len(values)])


def find_runs(text: bytes, length: int, step: int = 1 << 20) -> dict[str, np.ndarray]:
    """Runs of windows that pick the same gram; no window holds a ``BETWEEN``.

    ``start`` and ``last`` are the first and last window, ``anchor`` the place
    of the gram, ``key`` its hash and ``content`` the hash of the run's text.
    """
    found = []
    for begin in range(0, max(1, len(text) - length + 1), step):
        chars = np.frombuffer(text, np.uint8)[begin:begin + step + length - 1]
        if len(chars) < length:
            break
        hashes = Hashes(chars)
        at = np.arange(len(chars) - GRAM + 1)
        grams = hashes.of(at, at + GRAM)
        anchor = sliding_minimum((grams & _HIGH) | at.astype(np.uint64), length - GRAM + 1) & _LOW
        stops = np.cumsum(np.concatenate(([0], chars == BETWEEN[0])))
        windows = np.flatnonzero(stops[length:] == stops[:-length])
        if not len(windows):
            continue
        anchor = anchor[windows].astype(np.int64)
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(windows, prepend=-9) != 1))
        start, last = windows[new], windows[np.append(new[1:], len(windows)) - 1]
        found.append((start + begin, last + begin, anchor[new] + begin, grams[anchor[new]].astype(np.int64),
                      hashes.of(start, last + length).astype(np.int64)))
    columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 5
    return dict(zip(("start", "last", "anchor", "key", "content"), map(np.concatenate, columns), strict=True))


CHUNK = ("n_bytes array<bigint>, packed binary, size bigint, start array<bigint>, last array<bigint>, "
         "anchor array<bigint>, which array<bigint>, key array<bigint>, content array<bigint>, times array<bigint>")


def as_list(values: np.ndarray) -> pa.Array:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()))


def read_chunks(docs: DataFrame, length: int) -> DataFrame:
    """The documents in rows of several MB: ids, compressed texts, their runs and the runs' distinct contents."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(utf8(batch.column("text")), 8_000_000):
                ids = batch.column("doc_id").slice(at, len(group))
                at += len(group)
                text = BETWEEN.join(group) + BETWEEN
                runs = find_runs(text, length)
                distinct, first, which, times = np.unique(
                    np.stack([runs["key"], runs["content"]], axis=1), axis=0,
                    return_index=True, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    as_list(np.array([len(t) for t in group])),
                    pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary()), pa.array([len(text)]),
                    as_list(runs["start"]), as_list(runs["last"]), as_list(runs["anchor"]),
                    as_list(which.ravel()), as_list(distinct[:, 0]), as_list(distinct[:, 1]), as_list(times),
                ], ["doc_ids", *[c.split()[0] for c in CHUNK.split(", ")]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(chunks, f"doc_ids array<{kind}>, {CHUNK}")
    return materialize(rows.withColumn("chunk", F.monotonically_increasing_id()),
                       run_dir(docs.sparkSession, "passage-chunks"))


def judge_runs(chunks: DataFrame) -> DataFrame:
    """Per chunk the numbers of its distinct runs that are ``repeated`` as a whole, and those ``to_compare``.

    Each chunk asks once for each text it holds, so a passage that many
    documents quote costs a row per chunk.
    """
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("key", "content", "times"))).select(
        "chunk", F.col("pos").cast("int").alias("number"), "col.*")
    texts = asked.groupBy("key", "content").agg(
        F.sum("times").alias("times"), F.min(F.struct("chunk", "number")).alias("holder"))
    shared = texts.groupBy("key").agg(F.count("*").alias("texts"), F.sum("times").alias("runs")).where("runs > 1")
    known = materialize(texts.join(shared.select("key", "texts"), "key"),
                        run_dir(chunks.sparkSession, "passage-runs"))
    repeated = asked.drop("times").join(known.where("times > 1").select("key", "content"), ["key", "content"]).select(
        "chunk", F.col("number").alias("repeated"), F.lit(None).cast("int").alias("to_compare"))
    compared = known.where("texts > 1").select(
        "holder.chunk", F.lit(None).cast("int").alias("repeated"), F.col("holder.number").alias("to_compare"))
    return materialize(repeated.unionByName(compared).groupBy("chunk").agg(
        F.collect_list("repeated").alias("repeated"), F.collect_list("to_compare").alias("to_compare")),
        run_dir(chunks.sparkSession, "passage-verdicts"))


SNIPPET = "key bigint, chunk bigint, start bigint, ahead bigint, content bigint, snippet binary"


def snippets(chunks: DataFrame, verdicts: DataFrame, length: int) -> DataFrame:
    """The texts to compare: where each starts in its chunk, and how far ``ahead`` its gram is."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                lists = {n: one[n].values.to_numpy(zero_copy_only=False)
                         for n in ("start", "last", "anchor", "which", "key", "content", "to_compare")}
                text = pa.decompress(one["packed"].as_py(), one["size"].as_py(), "zstd", asbytes=True)
                first = np.zeros(len(lists["key"]), np.int64)
                first[lists["which"][::-1]] = np.arange(len(lists["which"]))[::-1]
                number = lists["to_compare"]
                run = first[number]
                start, end = lists["start"][run], lists["last"][run] + length
                yield pa.RecordBatch.from_arrays([
                    pa.array(lists["key"][number]), pa.array(np.full(len(run), one["chunk"].as_py())),
                    pa.array(start), pa.array(lists["anchor"][run] - start), pa.array(lists["content"][number]),
                    pa.array([text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()),
                ], [c.split()[0] for c in SNIPPET.split(", ")])

    asked = verdicts.where(F.size("to_compare") > 0).select("chunk", "to_compare")
    return chunks.select("chunk", "packed", "size", "start", "last", "anchor", "which", "key", "content").join(
        asked, "chunk").mapInArrow(cut, SNIPPET)


def split_by_place(rows: DataFrame, length: int, width: int) -> DataFrame:
    """Snippets cut so that the gram lies in one of equal ranges of ``width`` places in the window.

    All windows of such a range have ``length - width + 1`` bytes in common;
    they make the new key.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, ahead = row["snippet"], row["ahead"]
                hashes = Hashes(np.frombuffer(text, np.uint8))
                nearest = ahead - (len(text) - length)
                for cell in range(nearest // width, ahead // width + 1):
                    first = ahead - min(ahead, (cell + 1) * width - 1)
                    end = ahead - max(nearest, cell * width) + length
                    common = np.array([ahead - cell * width]), np.array([ahead - (cell + 1) * width + 1 + length])
                    content = hashes.of(np.array([first]), np.array([end]))
                    key = mix(hashes.of(*common) + np.uint64(cell))
                    out.append((key.astype(np.int64)[0], row["chunk"], row["start"] + first, ahead - first,
                                content.astype(np.int64)[0], text[first:end]))
            names = [c.split()[0] for c in SNIPPET.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=batch.schema)

    return rows.select("key", "chunk", "start", "ahead", "content", "snippet").mapInArrow(split, SNIPPET)


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rotations in the order of their first ``length`` symbols or more, by doubling.

    Also returns how many of the first 8 symbols each shares with the one before it.
    """
    n = len(text)
    bits = np.uint64(n.bit_length())
    if 3 * n.bit_length() > 64:
        raise ValueError("a block holds less than 2 MB")
    wide = np.concatenate((text, text[:8])).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | wide[i:n + i]
    order = np.argsort(key)
    key = key[order]
    differs = key[1:] ^ key[:-1]
    common = np.zeros(n, np.uint8)
    for i in range(8):
        common[1:] += differs < np.uint64(1 << (8 * i)) if i else differs == 0
    new = common < 8
    rank, known = np.empty(n, np.uint64), 8
    while True:
        heads = np.flatnonzero(new)
        rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if known >= length or not len(tied):
            return order, common
        places = order[tied]
        behind = places + known
        behind[behind >= n] -= n
        pair = (((rank[places] << bits) | rank[behind]) << bits) | places.astype(np.uint64)
        pair.sort()
        order[tied] = pair & ((np.uint64(1) << bits) - np.uint64(1))
        pair >>= bits
        new[tied] = np.append(True, pair[1:] != pair[:-1])
        known *= 2


def long_prefixes(text: np.ndarray, order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` symbols or more with the one before it in the order.

    The interval of a string holds the suffixes that begin with it.  Extended
    to the left by a symbol, it becomes an interval that ends where a common
    prefix of the string's length ends, unless a shorter one was found there.
    The search starts from the strings of 8 symbols, whose intervals follow
    from the ``common`` first symbols.
    """
    n = len(text)
    transform = text[order - 1]
    by_symbol = np.argsort(transform, kind="stable").astype(np.int32)
    place = np.empty(n, np.int32)
    place[by_symbol] = np.arange(n, dtype=np.int32)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    earlier, later = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    later[by_symbol[:-1][same]] = by_symbol[1:][same]

    open_ = np.append(common == 8, False)
    edges = np.append(np.flatnonzero(common < 8), n).astype(np.int32)
    latest = np.flatnonzero(common[edges[1:-1]] == 7)
    low, high = edges[latest], edges[latest + 1]
    for _ in range(8, length):
        single = high - low == 1
        alone = place[low[single]]
        low, high = low[~single], high[~single]
        sizes = high - low
        ends = np.cumsum(sizes, dtype=np.int32)
        rows = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(low - ends + sizes, sizes)
        begins = place[rows[earlier[rows] < np.repeat(low, sizes)]]
        ends = place[rows[later[rows] >= np.repeat(high, sizes)]]
        begins.sort()
        ends.sort()
        low, high = np.concatenate((alone, begins)), np.concatenate((alone, ends)) + 1
        new = open_[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        open_[high] = False
    return open_[:n]


def repeated_windows(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(number of the text, first window, last window) of windows that occur at least twice in the texts."""
    joined = np.frombuffer(BETWEEN.join(texts) + LAST, np.uint8)
    order, common = suffix_order(joined, length)
    long = np.flatnonzero(long_prefixes(joined, order, common, length))
    repeated = np.zeros(len(joined), bool)
    repeated[order[long]] = repeated[order[long - 1]] = True
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = []
    for number, (begin, end) in enumerate(pairwise(begins.tolist())):
        inside = repeated[begin:max(begin, end - length)]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).tolist()
        found += [(number, a, b - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return found


def compare(rows: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Places in the chunks, as (chunk, start, end), of strings that several snippets of a key share."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            block, group, size, key = [], [], 0, None
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("key", "chunk", "start", "snippet")), strict=True):
                    if row[0] != key:
                        block, group, key = block + group, [], row[0]
                        if size > block_bytes:
                            yield block
                            block, size = [], 0
                    group.append(row)
                    size += len(row[3])
            yield block + group

        for block in blocks():
            if block:
                found = [(block[i][1], block[i][2] + a, block[i][2] + b + length)
                         for i, a, b in repeated_windows([r[3] for r in block], length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["chunk", "start", "end"])

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "chunk bigint, start bigint, end bigint")


def shared_spans(rows: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """As ``compare``, for keys of any size.

    Keys with more than ``block_bytes`` of text are split until they fit or
    their windows have all bytes in common.
    """
    spark = rows.sparkSession
    found, width = [], length - GRAM + 1
    while True:
        sizes = rows.groupBy("key").agg(F.sum(F.length("snippet")).alias("bytes"))
        large = materialize(sizes.where(F.col("bytes") > block_bytes).select("key"), run_dir(spark, "passage-keys"))
        if large.isEmpty():
            found.append(compare(rows, length, block_bytes))
            break
        found.append(compare(rows.join(large, "key", "left_anti"), length, block_bytes))
        width = (width + 1) // 2
        parts = materialize(split_by_place(rows.join(large, "key", "left_semi"), length, width),
                            run_dir(spark, "passage-parts"))
        texts = parts.groupBy("key", "content").agg(
            F.count("*").alias("times"), F.min(F.struct("chunk", "start")).alias("holder"))
        keys = texts.groupBy("key").agg(F.count("*").alias("texts"))
        known = materialize(texts.join(keys, "key").where("times > 1 or texts > 1"), run_dir(spark, "passage-runs"))
        found.append(parts.join(known.where("times > 1").select("key", "content"), ["key", "content"]).select(
            "chunk", "start", (F.col("start") + F.length("snippet")).alias("end")))
        rows = materialize(
            parts.join(known.where("texts > 1").select("holder.*", "key", "content"),
                       ["chunk", "start", "key", "content"]).select(parts.columns), run_dir(spark, "passage-rest"))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Maximal runs covered by the given ones, as rows of start and end."""
    if not len(start):
        return np.empty((0, 2), np.int64)
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    return np.stack([start[new], reach[np.append(np.flatnonzero(new)[1:], len(start)) - 1]], axis=1)


def remove_repeated(docs: DataFrame, length: int = 400, block_bytes: int = 1 << 18) -> DataFrame:
    """Every row of ``docs`` without the passages that occur more than once.

    Returns doc_id, ``n_bytes`` of the text, the removed ``spans`` (maximal
    runs of byte positions) and the ``kept`` bytes.  Strings are judged on the
    texts as given, whatever else is removed; a repeated row, also one with a
    repeated or null doc_id, is another place.  A null text counts as empty,
    texts under ``length`` bytes stay whole, other columns play no role, and
    an empty table gives an empty result.  ``length`` is at least 64.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    chunks = read_chunks(docs, length)
    verdicts = judge_runs(chunks)
    rows = materialize(snippets(chunks, verdicts, length), run_dir(spark, "passage-snippets"))
    shared = shared_spans(rows, length, block_bytes).groupBy("chunk").agg(
        F.collect_list("start").alias("from"), F.collect_list("end").alias("to"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                lists = {n: np.empty(0, np.int64) if one[n].values is None else
                         one[n].values.to_numpy(zero_copy_only=False)
                         for n in ("n_bytes", "start", "last", "which", "repeated", "from", "to")}
                text = pa.decompress(one["packed"].as_py(), one["size"].as_py(), "zstd", asbytes=True)
                whole = np.isin(lists["which"], lists["repeated"])
                spans = merged(np.append(lists["start"][whole], lists["from"]),
                               np.append(lists["last"][whole] + length, lists["to"]))
                ends = np.cumsum(lists["n_bytes"] + 1) - 1
                begins = ends - lists["n_bytes"]
                first = np.searchsorted(spans[:, 0], begins).tolist() + [len(spans)]
                removed, kept = [], []
                for (a, b), begin, end in zip(pairwise(first), begins.tolist(), ends.tolist(), strict=True):
                    own = spans[a:b].tolist()
                    edges = [begin, *[x for span in own for x in span], end]
                    removed.append([{"start": s - begin, "end": e - begin} for s, e in own])
                    kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(lists["n_bytes"], pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (chunks.select("chunk", "doc_ids", "n_bytes", "packed", "size", "start", "last", "which")
            .join(verdicts.select("chunk", "repeated"), "chunk", "left").join(shared, "chunk", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, spans {SPANS}, kept binary"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

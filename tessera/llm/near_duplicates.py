"""Join documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Documents with equal sets are one class, and only one of each class takes
part.  The rest is a candidate search with an exact check:

* Band keys of min-hashes bring similar sets together.  A pair at exactly 0.8
  misses all of its 40 keys with a probability of about 1e-7.
* First every set is compared with a few others that share a key, which ties
  large groups of copies together without forming their pairs.
* What still shares a key across groups goes through a count-vector R-tree:
  shingles are hashed into 64 groups, and a set is the point of its group
  counts.  Two sets share at most the sum of the smaller counts, so boxes and
  points that cannot reach the threshold are passed over.  Finer groups, more
  of them for longer texts, then tell apart texts with a common template.
  Bands with many sets are searched block against block in separate tasks.
* Surviving pairs are checked on the whole sets, and links are joined into
  components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shingles import mix, shingle_sets
from tessera.llm.text import read_documents, utf8, with_row_keys
from tessera.sources.storage import materialize, run_dir

BANDS, ROWS = 40, 5
GROUPS = 64
LEAF = 32
BLOCK = 20_000
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_BAND = mix(np.arange(1000, 1000 + ROWS, dtype=np.uint64)) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash band keys, one row per set; the sets must not be empty."""
    starts = np.cumsum([0] + [len(s) for s in sets])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((len(sets), len(_FACTORS)), np.uint64)
    for column, factor in enumerate(_FACTORS):
        smallest[:, column] = np.minimum.reduceat(values * factor, starts)
    bands = (smallest.reshape(len(sets), BANDS, ROWS) * _BAND).sum(axis=2, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, signature, bands, counts, bits) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = batch.column(0), []
            sizes, signatures, bands, counts, bits = [], [], [], [], []

            def finish():
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(full) if full else [])
                bands.extend(next(keys) if len(s) else [] for s in sets)
                sets.clear()

            held = 0
            for s in shingle_sets(utf8(batch.column(1))):
                sizes.append(len(s))
                signatures.append(int(mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)))
                counts.append(np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                              .astype(np.int32).tobytes())
                bits.append(presence_bits(s))
                sets.append(s)
                held += len(s)
                if held > 100_000:
                    finish()
                    held = 0
            finish()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(counts, pa.binary()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "signature", "bands", "counts", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        compute, "doc_id bigint, n_shingles bigint, signature bigint, bands array<bigint>, counts binary, bits binary")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``, by bitmaps of 32,768 ids each.

    A bitmap takes up to 64 times less room than the ids, so Spark can send
    the list to the texts instead of shuffling the texts to the list.
    """
    bits = ids.groupBy(F.bitmap_bucket_number("doc_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bits"))
    bits = materialize(bits, run_dir(docs.sparkSession, "wanted-ids"))
    place = F.bitmap_bit_position("doc_id")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("bucket", F.bitmap_bucket_number("doc_id")).join(bits, "bucket").where(
        F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).drop("bucket", "bits")


def linked_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(utf8(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            place = np.searchsorted(a, b)
            place[place == len(a)] = 0
            shared = int((a[place] == b).sum())
            found.append(100 * shared >= 80 * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    sets = with_ids(docs.select(F.col("doc_id").cast("bigint"), "text"), wanted).dropDuplicates(
        ["doc_id"]).mapInArrow(sets_of, "id bigint, shingles binary")
    sets = materialize(sets, run_dir(docs.sparkSession, "shingle-sets"))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return both.where(F.arrow_udf(similar, "boolean")("left", "right")).select("a", "b")


def components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """(id, component) of every linked id; the component is its smallest id.

    Alternates two steps that keep the components and shorten all paths:
    every id's larger neighbours move to its smallest neighbour, then its
    smaller ones.  Ends when each component is a star.
    """
    links = materialize(links.select("a", "b").distinct(), run_dir(spark, "links"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
        links = materialize(small.where("a <> b").distinct(), run_dir(spark, "links"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.unionByName(links.select(F.col("b").alias("a"), "b")).distinct().toDF("id", "component")


class CountTree:
    """R-tree over count vectors: leaves of 32 points under boxes of 32 leaves."""

    def __init__(self, points: np.ndarray):
        self.sizes = points.sum(axis=1)
        self.order = np.lexsort((points[:, 0], self.sizes))
        self.levels = [(points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            tops, least = self.levels[-1]
            cuts = np.arange(0, len(tops), LEAF)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, point: np.ndarray) -> np.ndarray:
        """Numbers of the points that may share enough with ``point``."""
        size, at = point.sum(), np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[level]
            # similarity of 0.8 needs 4/9 of both sizes in common
            at = at[9 * np.minimum(tops[at], point).sum(axis=1) >= 4 * (size + least[at])]
            if level:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


class Presence:
    """Which hash groups each set occupies, with at least four groups to a shingle.

    A group that only one of two sets occupies holds a shingle that they do
    not share.  That passes over long texts whose group counts look alike.
    """

    def __init__(self, bits: list[bytes], sizes: np.ndarray):
        self.sizes = sizes
        self.width = np.array([len(b) // 8 for b in bits])
        self.place = np.empty(len(bits), np.int64)
        self.rows = {}
        for width in np.unique(self.width):
            same = np.flatnonzero(self.width == width)
            self.place[same] = np.arange(len(same))
            self.rows[width] = np.frombuffer(b"".join(bits[i] for i in same), np.uint64).reshape(-1, width)

    def near(self, bits: bytes, size: int, among: np.ndarray) -> np.ndarray:
        """Those numbers of ``among`` whose sets may be similar enough to a set."""
        own, kept = np.frombuffer(bits, np.uint64)[None], [among[:0]]
        for width in np.unique(self.width[among]):
            some = among[self.width[among] == width]
            a, b = own, self.rows[width][self.place[some]]
            while a.shape[1] != b.shape[1]:
                a, b = (halved(a), b) if a.shape[1] > b.shape[1] else (a, halved(b))
            shared = np.minimum(size - np.bitwise_count(a & ~b).sum(axis=1, dtype=np.int64),
                                self.sizes[some] - np.bitwise_count(b & ~a).sum(axis=1, dtype=np.int64))
            kept.append(some[9 * shared >= 4 * (size + self.sizes[some])])
        return np.concatenate(kept)


def halved(bits: np.ndarray) -> np.ndarray:
    """Presence bits for half as many groups."""
    middle = bits.shape[1] // 2
    return bits[:, :middle] | bits[:, middle:]


def presence_bits(shingles: np.ndarray) -> bytes:
    """One bit for each hash group, in a power of two of at least 64 groups."""
    groups = 1 << max(6, (4 * len(shingles) - 1).bit_length())
    held = np.zeros(groups, bool)
    held[(shingles & np.uint64(groups - 1)).astype(np.int64)] = True
    return np.packbits(held, bitorder="little").tobytes()


def search_cells(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal the rows of each band to cells of about ``block`` points and ``block`` seekers.

    ``rows`` has (band, n, n_seekers, largest, id, component, ...).  All rows
    are points; those outside the band's largest component also seek.  Every
    seeker meets every point of its band in exactly one cell.
    """
    point_blocks, seeker_blocks = (F.ceil(F.col(c) / block).cast("int") for c in ("n", "n_seekers"))
    turn = F.xxhash64("id", "band")
    as_point = F.transform(F.sequence(F.lit(0), seeker_blocks - 1), lambda q: F.struct(
        F.pmod(turn, point_blocks).cast("int").alias("p"), q.alias("q"), F.lit(False).alias("seeks")))
    as_seeker = F.transform(F.sequence(F.lit(0), point_blocks - 1), lambda p: F.struct(
        p.alias("p"), F.pmod(turn, seeker_blocks).cast("int").alias("q"), F.lit(True).alias("seeks")))
    cells = F.when(F.col("component") == F.col("largest"), as_point).otherwise(F.concat(as_point, as_seeker))
    return rows.withColumn("cell", F.explode(cells)).select("*", "cell.*").drop("cell")


def tree_candidates(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs from different components that share a band key and pass the count bounds.

    ``rows`` is as for ``search_cells``, with counts, bits and bands.  Each
    cell builds a tree of its points, and its seekers then search it one by
    one.  A pair that shares several bands comes from the first of them.
    """
    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, points, tree, found = None, [], None, []

        def batch_of() -> pa.RecordBatch:
            pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

        held = 0
        for batch in batches:
            for band, p, q, seeks, largest, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (band, p, q) != cell:
                    cell, points, tree = (band, p, q), [], None
                if not seeks:
                    points.append((*row[:4], np.array(row[4], np.int64)))
                    continue
                if not points:
                    continue
                if tree is None:
                    ids, labels = (np.array([x[i] for x in points], np.int64) for i in (0, 1))
                    counts = np.stack([np.frombuffer(x[2], np.int32) for x in points])
                    tree, bands = CountTree(counts), np.stack([x[4] for x in points])
                    presence = Presence([x[3] for x in points], tree.sizes)
                own, label, count, bits, keys = row
                count = np.frombuffer(count, np.int32)
                near = tree.near(count)
                near = near[(labels[near] == largest) | (labels[near] < label)]
                near = presence.near(bits, int(count.sum()), near)
                keys = np.array(keys, np.int64)
                near = near[keys[(bands[near] == keys).argmax(axis=1)] == band]
                if len(near):
                    found.append(np.stack([np.full(len(near), own, np.int64), ids[near]], axis=1))
                    held += len(near)
                if held >= 100_000:
                    yield batch_of()
                    held = 0
        yield batch_of()

    return search_cells(rows, block).select(
        "band", "p", "q", "seeks", "largest", "id", "component", "counts", "bits", "bands").repartition(
        "band", "p", "q").sortWithinPartitions("band", "p", "q", "seeks").mapInArrow(
        pairs_of, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document with (doc_id, text).

    The component is the smallest doc_id that links reach.  Documents without
    words link with nothing; rows without doc_id have no component.
    """
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs), run_dir(spark, "fingerprints"))
    usable = prints.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("n_shingles", "signature").agg(
        F.min_by(F.struct("doc_id", "bands", "counts", "bits"), "doc_id").alias("first")).select(
        "n_shingles", "signature", F.col("first.doc_id").alias("id"), "first.bands", "first.counts", "first.bits")
    classes = materialize(classes, run_dir(spark, "classes"))
    keyed = classes.select("id", F.explode("bands").alias("band"))

    # a different member of each band is its centre, so that sets get several partners
    band = Window.partitionBy("band")
    turn = F.struct(F.xxhash64("id", F.pmod("band", F.lit(4))), "id")
    shared = keyed.withColumns({"centre": F.min(turn).over(band)["id"], "n": F.count("*").over(band)}).where("n > 1")
    shared = materialize(shared, run_dir(spark, "shared-bands"))
    first = shared.where("id <> centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    first = materialize(first, run_dir(spark, "pairs"))
    links = materialize(linked_pairs(docs, first), run_dir(spark, "links"))
    groups = components(links, spark)

    # bands whose members are still apart
    labelled = shared.select("band", "id").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    parts = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("n_seekers")).where("n_seekers > 0 and n > 2")
    rest = labelled.join(split, "band").join(classes.select("id", "counts", "bits", "bands"), "id")
    more = tree_candidates(rest).join(first, ["a", "b"], "left_anti")
    more = materialize(more, run_dir(spark, "pairs"))
    found = materialize(linked_pairs(docs, more), run_dir(spark, "links"))
    if not found.isEmpty():
        groups = components(links.unionByName(found), spark)

    named = classes.select("n_shingles", "signature", "id").join(groups, "id", "left").select(
        "n_shingles", "signature", F.coalesce("component", "id").alias("component_id"))
    return prints.select("doc_id", "n_shingles", "signature").join(
        named, ["n_shingles", "signature"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(
            F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every corpus document."""
    return near_duplicates(read_documents(spark, data_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group.

    Groups depend on the texts alone: different texts stay under a repeated
    doc_id, and copies go also among rows without one.
    """
    keyed = with_row_keys(docs)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "document.text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        keyed.select("_row", "document.doc_id"), "_row")
    groups = materialize(groups, run_dir(docs.sparkSession, "groups"))
    first = groups.groupBy("component_id").agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"),
        F.count("*").alias("n")).where("n > 1")
    others = groups.join(first, "component_id").where("_row <> first").select("_row")
    return keyed.join(others, "_row", "left_anti").select("document.*")

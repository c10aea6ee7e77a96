"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in segments, as search engines do: a segment holds some
thousand documents and, for every indexed term, the sorted word positions at
which it occurs.  A phrase is answered inside each segment by starting from
the positions of its rarest term, shifting them to where the phrase would
begin, and intersecting with the shifted positions of the next rarest term
until none or only true occurrences are left.  Segments are independent, so
frequent terms and passages spread over all of them and nothing is shuffled.

For a known set of phrases only their words are indexed, and only where
enough of them stand in a row for the shortest phrase to fit.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import letter_words, read_documents, utf8, with_row_keys
from tessera.sources.storage import materialize, run_dir

WINDOW = 10
#: Text of the benchmark that is sent to the tasks at once.
BLOCK_BYTES = 8_000_000

SEGMENT = ("doc_ids array<bigint>, doc_starts array<int>, doc_words array<int>, "
           "terms array<int>, term_starts array<int>, positions binary")
MATCHES = ("doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, "
           "spans array<struct<start:int,stop:int>>")


@dataclass
class Phrases:
    """The phrases of a benchmark, as places in its words.

    The words of all items stand one after another in ``terms``, as numbers.
    Phrase n has ``sizes[n]`` words from ``starts[n]`` on and belongs to item
    ``owners[n]``.  Overlapping phrases so share their words, and a benchmark
    takes about as much memory as its text.
    """

    vocabulary: dict[bytes, int]
    terms: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    items: list[str]

    @property
    def shortest(self) -> int:
        return int(self.sizes.min()) if len(self.sizes) else 1

    @classmethod
    def of(cls, items: Iterable[tuple[object, str | None]], window: int = WINDOW) -> Phrases:
        """All runs of ``window`` words of each item; shorter items are one phrase."""
        vocabulary: dict[bytes, int] = {}
        terms, starts, sizes, owners, names = array("i"), array("i"), array("i"), array("i"), []
        for item, text in items:
            begin = len(terms)
            terms.extend(vocabulary.setdefault(w, len(vocabulary)) for w in letter_words((text or "").encode()))
            if words := len(terms) - begin:
                phrases = max(1, words - window + 1)
                starts.extend(range(begin, begin + phrases))
                sizes.extend(repeat(min(words, window), phrases))
                owners.extend(repeat(len(names), phrases))
                names.append("" if item is None else str(item))
        return cls(vocabulary, *(np.array(a, np.int32) for a in (terms, starts, sizes, owners)), names)

    def within(self, held: np.ndarray) -> np.ndarray:
        """Numbers of the phrases whose words are all marked in ``held``."""
        before = np.concatenate(([0], np.cumsum(held[self.terms], dtype=np.int32)))
        return np.flatnonzero(before[self.starts + self.sizes] - before[self.starts] == self.sizes)


def index_segment(batch: pa.RecordBatch, vocabulary: dict[bytes, int], shortest: int) -> pa.RecordBatch:
    """The index of one batch of (doc_id, text), as one row of ``SEGMENT``."""
    lengths, found = [], []
    for text in utf8(batch.column(1)):
        words = letter_words(text)
        lengths.append(len(words))
        found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words)))
        found.append(np.array([-1], np.int32))  # texts never touch
    terms = np.concatenate(found) if found else np.empty(0, np.int32)
    words_of = np.array(lengths, np.int64)
    starts = np.cumsum(words_of + 1) - words_of - 1
    # runs of indexed words: [first, last) pairs from the changes of "is indexed"
    edges = np.flatnonzero(np.diff(np.concatenate(([0], terms >= 0, [0])).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    long = last - first >= shortest
    first, size = first[long], (last - first)[long]
    at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    at = at[np.argsort(terms[at], kind="stable")]
    distinct, begins = np.unique(terms[at], return_index=True)
    return pa.RecordBatch.from_arrays([
        pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
        pa.array([starts], pa.list_(pa.int32())), pa.array([words_of], pa.list_(pa.int32())),
        pa.array([distinct], pa.list_(pa.int32())), pa.array([begins], pa.list_(pa.int32())),
        pa.array([at.astype(np.int32).tobytes()], pa.binary()),
    ], [f.split()[0] for f in SEGMENT.split(", ")])


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], shortest: int = 1) -> DataFrame:
    """Index the words of ``vocabulary`` in every text of (doc_id, text).

    ``shortest`` leaves out positions that no run of so many indexed words
    covers; keep 1 for proximity searches.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield index_segment(batch, vocabulary, shortest)

    return docs.select("doc_id", "text").mapInArrow(segments, SEGMENT)


def occurrences(phrase: Sequence[int], postings: dict[int, np.ndarray], slop: int = 0) -> np.ndarray:
    """Start positions of a phrase, from its rarest term on.

    With ``slop``, every other term may stand up to so many words away from
    its exact place.
    """
    order = sorted(range(len(phrase)), key=lambda i: len(postings[phrase[i]]))
    starts = postings[phrase[order[0]]] - order[0]
    for offset in order[1:]:
        if not len(starts):
            break
        there = postings[phrase[offset]]
        nearest = np.searchsorted(there, starts + offset - slop)
        inside = nearest < len(there)
        inside[inside] = there[nearest[inside]] <= starts[inside] + offset + slop
        starts = starts[inside]
    return starts


def answer_segment(row: dict, wanted: Phrases, slop: int = 0) -> pa.RecordBatch:
    """``MATCHES`` of one segment's documents, in the order in which it holds them."""
    positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
    postings = dict(zip(row["terms"], np.split(positions, row["term_starts"][1:]), strict=False))
    starts, words = np.array(row["doc_starts"], np.int64), np.array(row["doc_words"], np.int64)
    held = np.zeros(len(wanted.vocabulary), bool)
    held[row["terms"]] = True
    items: list[set[str]] = [set() for _ in words]
    change = np.zeros(int((words + 1).sum()) + 1, np.int32)
    places: dict[bytes, np.ndarray] = {}  # of phrases that items share
    for number in wanted.within(held):
        phrase = wanted.terms[wanted.starts[number]:wanted.starts[number] + wanted.sizes[number]]
        begins = places.get(key := phrase.tobytes())
        if begins is None:
            begins = places[key] = occurrences(phrase.tolist(), postings, slop)
        if len(begins):
            owner = np.searchsorted(starts, begins, "right") - 1
            inside = ((owner >= 0) & (begins >= starts[owner])
                      & (begins + len(phrase) <= starts[owner] + words[owner]))
            for doc in np.unique(owner[inside]):
                items[doc].add(wanted.items[wanted.owners[number]])
            np.add.at(change, begins[inside], 1)
            np.add.at(change, begins[inside] + len(phrase), -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0, [0])).astype(np.int8)))
    spans: list[list[dict]] = [[] for _ in words]
    hits = np.zeros(len(words), np.int64)
    for start, stop in zip(edges[::2], edges[1::2], strict=True):
        doc = np.searchsorted(starts, start, "right") - 1
        spans[doc].append({"start": int(start - starts[doc]), "stop": int(stop - starts[doc])})
        hits[doc] += stop - start
    return pa.RecordBatch.from_arrays([
        pa.array(row["doc_ids"], pa.int64()), pa.array(words), pa.array(hits),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ], ["doc_id", "n_words", "n_hit", "item_ids", "spans"])


def search(index: DataFrame, wanted: Phrases, slop: int = 0) -> DataFrame:
    """Per document: its words, the words inside any match, the matching items and spans."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield answer_segment(row, wanted, slop)

    return index.mapInArrow(answer, MATCHES)


def merge_blocks(results: list[DataFrame]) -> DataFrame:
    """One result from searches of the same documents for different blocks of phrases.

    Every document needs a doc_id of its own.
    """
    if len(results) == 1:
        return results[0]
    both = results[0]
    for other in results[1:]:
        both = both.unionByName(other)
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["stop"] - F.greatest(s["start"], done["stop"]), F.lit(0))).alias("n"),
            F.greatest(done["stop"], s["stop"]).alias("stop")))["n"].cast("bigint")
    return both.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
    ).select("doc_id", "n_words", covered.alias("n_hit"), "item_ids", "spans")


def count_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """In how many blocks a benchmark is sent to the tasks."""
    return 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes


def phrase_blocks(benchmark: DataFrame, window: int, blocks: int) -> Iterator[Phrases]:
    """The phrases of a benchmark, one block of its items after another."""
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Phrases.of([(r[0], r[1]) for r in part.select("item_id", "text").collect()], window)


def search_blocks(docs: DataFrame, benchmark: DataFrame, window: int, blocks: int) -> DataFrame:
    """Search documents for all windows of a benchmark, one pass for each block of it."""
    results = []
    for wanted in phrase_blocks(benchmark, window, blocks):
        index = materialize(build_index(docs, wanted.vocabulary, wanted.shortest),
                            run_dir(docs.sparkSession, "phrase-index"))
        results.append(search(index, wanted))
    return merge_blocks(results)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Search every document for all windows of all benchmark items.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of
    text; each block costs one pass over the corpus.  Every row has a result
    of its own, also where doc_id is null or repeated.  Null texts have no
    words, and an empty benchmark matches nothing.
    """
    blocks = count_blocks(benchmark, block_bytes)
    if blocks == 1:
        return search_blocks(docs, benchmark, window, blocks)
    keyed = with_row_keys(docs.select("doc_id", "text"))
    found = search_blocks(keyed.select(F.col("_row").alias("doc_id"), "document.text"), benchmark, window, blocks)
    return keyed.select("document.doc_id", "_row").join(
        found.withColumnRenamed("doc_id", "_row"), "_row").drop("_row")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every corpus document repeats benchmark items."""
    found = contamination(read_documents(spark, data_dir),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, each judged by its own text.

    Each batch of documents is indexed, searched and filtered where it is
    read, so no document is shuffled or written on the way.  Null texts stay,
    and an empty benchmark removes nothing.
    """
    for wanted in phrase_blocks(benchmark, WINDOW, count_blocks(benchmark)):
        docs = docs.mapInArrow(clean_rows(wanted, docs.columns.index("text")), docs.schema)
    return docs


def clean_rows(wanted: Phrases, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A filter of batches that leaves the rows whose column number ``text`` holds no phrase."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([pa.array(range(len(batch)), pa.int64()), batch.column(text)],
                                              ["doc_id", "text"])
            segment = index_segment(rows, wanted.vocabulary, wanted.shortest).to_pylist()[0]
            yield batch.filter(pc.equal(answer_segment(segment, wanted).column("n_hit"), 0))

    return keep

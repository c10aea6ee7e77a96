"""Pack documents into as few training sequences as possible.

Only piece lengths matter for packing, and there are at most ``CAPACITY``
different ones.  So the plan is made on the counts per length: take the
longest piece left, enumerate the fillings of the rest of its sequence that
no other filling dominates, and use the chosen one as often as the counts
allow (bin completion).  The best-fit plan comes first; every better plan
takes its place, and the search backs up when the space wasted so far rules
out a plan with fewer sequences.

The plan is then dealt out by rank: the pieces of one length are numbered
over the whole corpus from counts per partition, and ranges of numbers map to
ranges of sequences.  No piece visits the driver, and a length that most
documents share needs no task of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import read_documents, utf8
from tessera.llm.tokens import byte_encoder, tokenizer_path
from tessera.sources.storage import materialize, run_dir

CAPACITY = 1024
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "task int, number bigint")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode texts and cut those over ``capacity``; the first piece takes the remainder.

    ``number`` counts the pieces of equal length within the task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, seen, task = byte_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(utf8(batch.column(1))), strict=True):
                size = len(ids) // 4
                first = size % capacity or capacity
                bounds = [0, *range(first, size + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, crc32(ids[4 * start:4 * stop]), task, seen[length]))
                    seen[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def fillings(room: int, counts: list[int], present: int, most: int
             ) -> tuple[list[tuple[int, ...]], int, bool]:
    """Undominated ways to fill ``room``, the steps taken, and whether these are all there are.

    A filling is left out if a piece that remains would still fit.  Least
    waste comes first; among equals, those whose shortest piece is longest,
    which saves the short pieces for later gaps.  ``present`` has bit n set if
    there is a piece of length n.  The search ends early after about ``most``
    fillings, longest pieces first.
    """
    found: dict[tuple[int, ...], int] = {}
    steps, least = 0, room

    def longest(below: int, chosen: tuple[int, ...]) -> int:
        """The longest piece of at most ``below`` that is not yet used up, or 0."""
        size = (present & ((1 << (below + 1)) - 1)).bit_length() - 1
        while size > 0 and counts[size] <= chosen.count(size):
            size = (present & ((1 << size) - 1)).bit_length() - 1
        return max(size, 0)

    def grow(room: int, top: int, chosen: tuple[int, ...]) -> bool:
        """Add pieces of at most ``top``; false if the search ended early."""
        nonlocal steps, least
        size = longest(min(room, top), chosen)
        if not size and not longest(room, chosen):
            found[chosen] = room
            least = min(least, room)
        while size:
            steps += 1
            if steps > 32 * most or len(found) >= most and least == 0:
                return False
            if not grow(room - size, size, (*chosen, size)):
                return False
            size = longest(size - 1, chosen)
        return True

    whole = grow(room, room, ())
    return sorted(found, key=lambda f: (found[f], -min(f, default=0), f)), steps + 1, whole


def least_sequences(pieces: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    For every length k: pieces that leave less than k stand alone as far as
    pieces of k and more go, so the gaps beside them take none of those.
    """
    sizes = sorted(pieces)
    least = -(-sum(size * n for size, n in pieces.items()) // capacity)
    for k in (size for size in sizes if 2 * size <= capacity):
        alone = sum(pieces[size] for size in sizes if size > capacity - k)
        halves = sum(pieces[size] for size in sizes if capacity < 2 * size <= 2 * (capacity - k))
        volume = sum(size * pieces[size] for size in sizes if k <= size <= capacity - k)
        least = max(least, alone + max(halves, -(-volume // capacity)))
    return max(least, sum(n for size, n in pieces.items() if 2 * size > capacity))


def complete_bins(pieces: dict[int, int], capacity: int, spare: float, width: int, steps: float
                  ) -> tuple[list[tuple[tuple[int, ...], int]] | None, float, bool]:
    """A plan that wastes at most ``spare``, the steps left, and whether the search was exhaustive.

    The longest piece left gets the best filling of its sequence, as often as
    counts and waste allow.  When no filling stays within the waste, the last
    choice is undone and the next one tried, among them the same filling once.
    """
    counts = [pieces.get(size, 0) for size in range(capacity + 1)]
    present = sum(1 << size for size in range(1, capacity + 1) if counts[size])
    plan: list[tuple[tuple[int, ...], int]] = []
    untried: list[list[tuple[tuple[int, ...], int]]] = []
    exhaustive = True
    while present:
        top = present.bit_length() - 1
        counts[top] -= 1
        found, taken, whole = fillings(capacity - top, counts, present, width)
        counts[top] += 1
        steps -= taken
        exhaustive &= whole
        often, once = [], []
        for rest in found:
            lengths = (top, *rest)
            waste = capacity - sum(lengths)
            times = min(counts[size] // n for size, n in Counter(lengths).items())
            if waste:
                times = int(min(times, spare // waste))
            if times:
                often.append((lengths, times))
            if times > 1:
                once.append((lengths, 1))
        options = (often + once)[::-1]
        while not options:
            if not plan:
                return None, steps, exhaustive
            lengths, times = plan.pop()
            spare += (capacity - sum(lengths)) * times
            for size in lengths:
                counts[size] += times
                present |= 1 << size
            options = untried.pop()
        if steps < 0:
            return None, steps, False
        lengths, times = options.pop()
        spare -= (capacity - sum(lengths)) * times
        for size in lengths:
            counts[size] -= times
            if not counts[size]:
                present &= ~(1 << size)
        plan.append((lengths, times))
        untried.append(options)
    return plan, steps, exhaustive


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY, steps: int = 500_000
                   ) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) for counts of piece lengths.

    The best-fit plan is the first incumbent.  The search then asks for a plan
    of one sequence less, again and again, and looks at more fillings whenever
    it finds none.  It ends when the plan is proven to be the shortest, or
    after about ``steps`` steps, as packing has no fast exact method.
    """
    def length(plan: list[tuple[tuple[int, ...], int]]) -> int:
        return sum(times for _, times in plan)

    total = sum(size * n for size, n in pieces.items())
    least = least_sequences(pieces, capacity)
    best, _, _ = complete_bins(pieces, capacity, float("inf"), 30, float("inf"))
    width = 30
    while length(best) > least and steps > 0:
        granted = min(steps, 10_000 * width)
        better, left, exhaustive = complete_bins(pieces, capacity, (length(best) - 1) * capacity - total, width, granted)
        steps -= granted - left
        if better is not None:
            best = better
        elif exhaustive:
            break
        else:
            width *= 4
    return best


def deal_out(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of ``token_pieces`` its sequence_id and offset."""
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
                         run_dir(pieces.sparkSession, "length-counts"))
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}  # one row per length
    slots: dict[int, list[tuple[int, int, int, int]]] = {size: [] for size in totals}
    used: Counter = Counter()
    sequence = 0
    for lengths, times in plan_sequences(totals, capacity):
        offset = 0
        for size in lengths:
            slots[size].append((used[size], sequence, offset, times))
            used[size] += times
            offset += size
        sequence += times
    table = {size: np.array(rows, np.int64).T for size, rows in slots.items()}

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        sequences, offsets = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for size in np.unique(length):
            rows = length == size
            first, start, offset, _ = table[int(size)]
            slot = np.searchsorted(first, rank[rows], "right") - 1
            sequences[rows] = start[slot] + rank[rows] - first[slot]
            offsets[rows] = offset[slot]
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(offsets)], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "struct<sequence_id:bigint, offset:bigint>")
    return pieces.join(counts.select("task", "length", "before"), ["task", "length"]).withColumn(
        "place", placed("length", F.col("number") + F.col("before")))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: which ids it holds and where it stands.

    A null text is empty and still has its end id.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity), run_dir(docs.sparkSession, "pieces"))
    return deal_out(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into sequences of at most 1024 tokens."""
    return pack(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"))

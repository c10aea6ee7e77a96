"""Compress token ids with an adaptive context-mixing range coder.

A block of ids is cut into up to 16384 lanes that are coded side by side, one
id of every lane per step, so that NumPy does the arithmetic.  All lanes
share one model, which starts empty in every block and learns after each step:

* order 2 and order 1: the id that last followed the same two ids, or the
  same one, with a count of how often it was right;
* order 0: how often each id has occurred.

The confidence of both predictions selects a learned mix of "order 2 is
right", "order 1 is right" and "neither"; in the last case the id is coded by
its order-0 frequency.  The decoder repeats the same steps.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

LANES, STEPS = 16384, 64
MAGIC = b"TIDS"
HEADER = struct.Struct("<4sIIIII")  # magic, ids, id range, lanes, words, checksum of the ids
TABLE = 1 << 18
MIX = 1 << 16
U = np.uint64
_TOP = U(1) << U(32)


class Model:
    """Predictions and frequencies shared by the lanes of a block.

    A table entry is the predicted id times 8 plus its confidence, 0 to 7.
    """

    def __init__(self, id_range: int, lanes: int):
        self.id_range = id_range
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.tables = [np.zeros(TABLE, np.int64), np.zeros(TABLE, np.int64)]
        self.mix = np.ones((64, 3), np.int64)
        self.counts = np.ones(id_range, np.int64)
        self.sums = np.zeros(id_range + 1, np.uint32)  # the coder's words bound them

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Order-2 and order-1 guesses of every lane.

        Also sets where each kind of each context lies in a range of 2**16
        (``starts`` and ``sizes``), and the cumulated order-0 counts (``sums``).
        """
        self.slots = (((self.before * 0x2F0B4C47 + self.last * 0x9E3779B1) >> 7) & (TABLE - 1),
                      self.last & (TABLE - 1))
        self.entries = [t.take(s) for t, s in zip(self.tables, self.slots, strict=True)]
        self.sure = [e & 7 for e in self.entries]
        self.context = (self.sure[0] * 8 + self.sure[1]) * 3
        sizes = 1 + self.mix * (MIX - 3) // self.mix.sum(axis=1, keepdims=True)
        sizes[:, 2] = MIX - sizes[:, 0] - sizes[:, 1]
        self.sizes, self.starts = sizes.ravel().astype(U), (np.cumsum(sizes, axis=1) - sizes).ravel().astype(U)
        np.cumsum(self.counts, out=self.sums[1:], dtype=np.uint32)
        return self.entries[0] >> 3, self.entries[1] >> 3

    def learn(self, ids: np.ndarray, chosen: np.ndarray, right: tuple[np.ndarray, np.ndarray]) -> None:
        """Every lane's id updates the tables; of lanes in the same context the last one counts.

        ``chosen`` is each lane's context plus kind, ``right`` tells which
        guesses were.
        """
        self.mix += 24 * np.bincount(chosen, minlength=192).reshape(64, 3)
        crowded = self.mix.sum(axis=1) > 1 << 20
        self.mix[crowded] = (self.mix[crowded] >> 1) + 1
        fresh = ids << 3
        for table, slot, entry, sure, hit in zip(self.tables, self.slots, self.entries, self.sure, right, strict=True):
            table[slot] = np.where(hit, entry + (sure < 7), np.where(sure > 1, entry - 2, fresh))
        self.counts += 8 * np.bincount(ids, minlength=self.id_range)
        self.before, self.last = self.last, ids


class Writer:
    """Range coder state of all lanes; full 32-bit words go to each lane's output."""

    def __init__(self, lanes: int, steps: int):
        self.low, self.range = np.zeros(lanes, U), np.full(lanes, ~U(0))
        self.words = np.zeros((lanes, 2 * steps + 3), np.uint32)
        self.used = np.ones(lanes, np.int64)  # the first word takes a carry
        self.lane = np.arange(lanes)

    def put(self, start, size, total) -> None:
        unit = self.range // total  # fast, as all lanes share the total
        add = unit * start
        self.low += add
        over, back = self.lane[self.low < add], 1
        while len(over):  # carry into the words already written
            self.words[over, self.used[over] - back] += np.uint32(1)
            over = over[self.words[over, self.used[over] - back] == 0]
            back += 1
        self.range = unit * size
        full = np.flatnonzero(self.range < _TOP)
        self._write(full)
        self.range[full] <<= U(32)

    def _write(self, lanes) -> None:
        self.words[lanes, self.used[lanes]] = self.low[lanes] >> U(32)
        self.used[lanes] += 1
        self.low[lanes] <<= U(32)

    def finish(self) -> bytes:
        self._write(self.lane)
        self._write(self.lane)
        inside = np.arange(self.words.shape[1]) < self.used[:, None]
        return self.used.astype("<u4").tobytes() + self.words[inside].astype("<u4").tobytes()


class Reader:
    """The decoder's side of ``Writer``."""

    def __init__(self, data: bytes, lanes: int):
        used = np.frombuffer(data, "<u4", lanes).astype(np.int64)
        self.words = np.append(np.frombuffer(data, "<u4", offset=4 * lanes), np.uint32(0)).astype(U)
        self.at = np.cumsum(used) - used + 3
        self.code = self.words[self.at - 2] << U(32) | self.words[self.at - 1]
        self.range = np.full(lanes, ~U(0))

    def place(self, total, lanes=slice(None)) -> np.ndarray:
        self.unit = self.range // total
        return np.minimum(self.code[lanes] // self.unit[lanes], total - U(1))

    def take(self, start, size) -> None:
        self.code -= self.unit * start
        self.range = self.unit * size
        full = np.flatnonzero(self.range < _TOP)
        self.code[full] = self.code[full] << U(32) | self.words[self.at[full]]
        self.range[full] <<= U(32)
        self.at[full] += 1


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // STEPS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One independent block of ids, with its length and checksum."""
    n = len(ids)
    if not n:
        return HEADER.pack(MAGIC, 0, 0, 0, 0, 0)
    lanes, steps = _lanes(n)
    id_range = int(ids.max()) + 1
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    model, out = Model(id_range, lanes), Writer(lanes, steps)
    for now in np.ascontiguousarray(table.reshape(lanes, steps).T):
        two, one = model.predict()
        right = two == now, one == now
        kinds = np.where(right[0], 0, 2 - right[1])
        chosen = model.context + kinds
        out.put(model.starts.take(chosen), model.sizes.take(chosen), U(MIX))
        rare, total = kinds == 2, U(model.sums[-1])
        start, size = model.sums.take(now).astype(U), model.counts.take(now).astype(U)
        out.put(start * rare, np.where(rare, size, total), total)
        model.learn(now, chosen, right)
    data = out.finish()
    return HEADER.pack(MAGIC, n, id_range, lanes, len(data) // 4, crc32(ids.astype("<u4").tobytes())) + data


def decode_block(header: bytes, read) -> np.ndarray:
    """The ids of the block that starts with ``header``; ``read`` returns the next bytes."""
    magic, n, id_range, lanes, words, checksum = HEADER.unpack(header)
    if magic != MAGIC:
        raise ValueError("not the start of a block of ids")
    if not n:
        return np.empty(0, np.uint32)
    steps = -(-n // lanes)
    model, source = Model(id_range, lanes), Reader(read(4 * words), lanes)
    table = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        two, one = model.predict()
        place = source.place(U(MIX))
        kinds = ((place >= model.starts.take(model.context + 1)).astype(np.int64)
                 + (place >= model.starts.take(model.context + 2)))
        chosen = model.context + kinds
        source.take(model.starts.take(chosen), model.sizes.take(chosen))
        rare, total = np.flatnonzero(kinds == 2), U(model.sums[-1])
        found = np.searchsorted(model.sums, source.place(total, rare).astype(np.uint32), "right") - 1
        start, size = np.zeros(lanes, U), np.full(lanes, total)
        start[rare], size[rare] = model.sums.take(found), model.counts.take(found)
        source.take(start, size)
        now = np.where(kinds == 0, two, one)
        now[rare] = found
        table[step] = now
        model.learn(now, chosen, (two == now, one == now))
    ids = np.ascontiguousarray(table.T).ravel()[:n]
    if crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of ids doesn't match its checksum")
    return ids

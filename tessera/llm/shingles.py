"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.llm.text import LOWER, WHITE_SPACE, text_groups

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: int, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        _powers[which] = np.cumprod(factors, dtype=np.uint64)
    return _powers[which][:size]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every run of non-space bytes, from prefix sums."""
    chars = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[chars], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _power(0, _BASE, len(chars)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power(1, _INVERSE, len(chars) + 1)[starts])


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its five-word shingles.

    Words are split at ASCII white space with A-Z lower-cased.  A text of
    fewer words has one shingle of all of them, one without words none.
    """
    for group in text_groups(texts):
        joined = b" ".join(group).translate(LOWER)
        begins = np.cumsum([0] + [len(t) + 1 for t in group])
        starts, words = word_hashes(joined)
        bounds = np.searchsorted(starts, begins)
        rolling = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for i in range(WIDTH):
            rolling += words[i:i + len(rolling)] * np.uint64(2 * i + 3)
        rolling = mix(rolling)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= WIDTH:
                yield np.unique(rolling[first:last - WIDTH + 1])
            else:
                few = words[first:last] * np.arange(3, 2 * (last - first) + 3, 2, dtype=np.uint64)
                yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first))[:last - first]

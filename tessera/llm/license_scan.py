"""Find licence statements in a corpus by an exact set-similarity join.

A text matches a licence template when some 64 words in a row, wherever its
lines break, hold at least ``CONTAINMENT`` of the template's words; long
templates get more room.  The text is searched in overlapping blocks, and
comparing every block with every template is avoided by the usual exact
filters of set-similarity joins: words are ordered from globally rare to
common, a block must share a word with the rare prefix of the template
(prefix filter), must be long enough (length filter) and must still have
enough words after the shared position (positional filter).  The templates
are a short fixed list, so the corpus itself is never shuffled.

Some licences differ by a word or a number, so that one statement fits several
templates.  The one that fits it most tightly gets it.

Fixed licence phrases are counted besides, word by word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import letter_words, read_documents, utf8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-2.0": "this work is licensed under the gnu general public license version 2",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software and associated documentation files",
    "cc-by-4.0": "licensed under cc by 4 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-nc-nd-4.0": "licensed under cc by nc nd 4 0",
    "cc-by-nc-sa-4.0": "licensed under cc by nc sa 4 0",
    "cc-by-nd-4.0": "licensed under cc by nd 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "all-rights-reserved": "copyright all rights reserved",
}

CONTAINMENT = 0.9
SPAN_WORDS = 64


class TemplateIndex:
    """Templates as word sets in global order, with an index on their prefixes."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int],
                 containment: float = CONTAINMENT):
        words = {w for t in templates.values() for w in letter_words(t.encode())}
        ordered = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        self.order = {w: i for i, w in enumerate(ordered)}
        self.sets: list[tuple[str, list[int], int]] = []
        self.prefix: dict[int, list[tuple[int, int]]] = {}
        for label, text in sorted(templates.items()):
            ranks = sorted({self.order[w] for w in letter_words(text.encode())})
            need = max(1, math.ceil(containment * len(ranks) - 1e-9))
            for position in range(len(ranks) - need + 1):
                self.prefix.setdefault(ranks[position], []).append((len(self.sets), position))
            self.sets.append((label, ranks, need))
        self.rare = frozenset(ordered[r] for r in self.prefix)
        self.wanted = {label: (frozenset(ordered[r] for r in ranks), need) for label, ranks, need in self.sets}
        #: templates of which one fits the other's own text
        self.rivals = {a: [b for b, (other, least) in self.wanted.items()
                           if a != b and len(own & other) >= min(need, least)]
                       for a, (own, need) in self.wanted.items()}
        #: words in a row that a statement may take up
        self.span = max(SPAN_WORDS, 2 * max((len(letter_words(t.encode())) for t in templates.values()), default=0))

    def matches(self, block: list[bytes]) -> dict[str, float]:
        """Template label -> containment, for templates that ``block`` holds."""
        ranks = sorted({self.order[w] for w in block if w in self.order})
        present, found, seen = set(ranks), {}, set()
        for at, rank in enumerate(ranks):
            for template, position in self.prefix.get(rank, ()):
                label, wanted, need = self.sets[template]
                if template in seen or len(ranks) < need:
                    continue
                seen.add(template)  # the first shared word: all others come after it
                if min(len(ranks) - at, len(wanted) - position) >= need:
                    shared = sum(r in present for r in wanted)
                    if shared >= need:
                        found[label] = shared / len(wanted)
        return found

    def statements(self, words: list[bytes]) -> dict[str, float]:
        """Template label -> best containment within ``span`` words in a row of a text.

        Where rival templates fit overlapping words, the statement belongs to
        the one with the fewest missing and foreign words, then the longest.
        """
        places = set()
        for first, block in text_blocks(words, self.span):
            if not self.rare.isdisjoint(block):
                for label in self.matches(block):
                    wanted, need = self.wanted[label]
                    for odd, start, stop, held in tight_places(block, wanted, need, self.span):
                        places.add((odd, -len(wanted), label, first + start, first + stop, held / len(wanted)))
        found: dict[str, float] = {}
        taken: dict[str, bytearray] = {}
        for _, _, label, start, stop, held in sorted(places):
            if any(rival in taken and 1 in taken[rival][start:stop] for rival in self.rivals[label]):
                continue
            found[label] = max(held, found.get(label, 0.0))
            taken.setdefault(label, bytearray(len(words)))[start:stop] = b"\1" * (stop - start)
        return found


def text_blocks(words: list[bytes], span: int) -> Iterator[tuple[int, list[bytes]]]:
    """Half-overlapping blocks of a text with their starts; any ``span`` words in a row are inside one."""
    for start in range(0, max(1, len(words) - span), span):
        yield start, words[start:start + 2 * span]


def tight_places(words: list[bytes], wanted: frozenset[bytes], need: int, span: int
                 ) -> Iterator[tuple[int, int, int, int]]:
    """Where ``need`` different words of ``wanted`` stand within ``span`` words in a row.

    For each end: (missing and foreign words, start, stop) of the tightest
    place, and how many wanted words the whole span before the end holds.
    """
    last: dict[bytes, int] = {}
    for at, word in enumerate(words):
        if word in wanted:
            last[word] = at
            if len(last) >= need:
                starts = sorted((place for place in last.values() if at - place < span), reverse=True)
                if len(starts) >= need:
                    odd, start = min((at - starts[k - 1] + 1 + len(wanted) - 2 * k, starts[k - 1])
                                     for k in range(need, len(starts) + 1))
                    yield odd, start, at + 1, len(starts)


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Word positions at which the phrase's words stand one after the other."""
    starts, at = [], -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            starts.append(at)
    return starts


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of a small vocabulary occurs.

    Tasks send one row per word and batch, so the result is bounded by the
    vocabulary.
    """
    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for t in utf8(batch.column(0)):
                total.update(vocabulary.intersection(letter_words(t)))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    rows = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in rows.collect()}


RESULT = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels string, labels string, score double")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Add a struct ``licenses`` to every document.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the phrases
    (null positions if there are none); ``labels`` joins phrase and template
    labels; ``score`` is 1 for a phrase, else the best containment, else 0.
    A null or empty text has no words and no labels.
    """
    phrases = {tuple(letter_words(p.encode())): label for p, label in (phrases or PHRASES).items()}
    templates = TEMPLATES if templates is None else templates
    vocabulary = {w for t in templates.values() for w in letter_words(t.encode())}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text))
    openers = {p[0] for p in phrases}

    def scan(text: bytes) -> tuple:
        words = letter_words(text)
        starts: list[int] = []
        base = set()
        if not openers.isdisjoint(words):
            for phrase, label in phrases.items():
                if places := phrase_starts(words, list(phrase)):
                    starts += places
                    base.add(label)
        found = {} if index.rare.isdisjoint(words) else index.statements(words)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | set(found))),
                1.0 if base else max(found.values(), default=0.0))

    names = [f.split()[0] for f in RESULT.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def licenses(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(scan, utf8(texts)), strict=True)) or [[]] * len(names)
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    fields = ", ".join(f.replace(" ", ": ") for f in RESULT.split(", "))
    return docs.withColumn("licenses", F.arrow_udf(licenses, f"struct<{fields}>")(F.col(text)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document of the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.*")

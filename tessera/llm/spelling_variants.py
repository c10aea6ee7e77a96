"""Words of a corpus grouped with the spelling they most likely vary.

The vocabulary, the one-edit transducer and the vocabulary again are composed
as finite automata; every path through the composition is a pair of words that
differ by one inserted, deleted or replaced character.  The work is dealt out
by the state in which the edit begins: one edit in the first half of a word
leaves the second half as it is, and the other way round, so the words that
share one half meet in a task with what they do not share.  There the middles
form a minimal acceptor, whose composition is searched.  Halves that too many
words share are halved again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize, run_dir

#: Latin letters in lower case, as single bytes; everything else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def latin_words(text: str) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_letters: int = 6, held_words: int = 300_000) -> DataFrame:
    """Occurrences ``n`` of every word of at least ``min_letters`` letters in whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts]),
                                               pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in latin_words(text.as_py() or "") if len(w) >= min_letters])
                if len(counts) >= held_words:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


GROUP = ("length", "first", "end", "head", "tail")


def halved(rows: DataFrame) -> DataFrame:
    """Rows whose edit lies in [first, end) as two rows each, for either half of that range.

    ``middle`` holds the letters of the range: all of them, or one less in
    words that lack the letter which the longer word of a pair has.
    """
    half = F.expr("cast(first + div(end - first, 2) as int)")
    lacks = F.expr("end - first - length(middle)")
    cut = F.col("half") - F.col("first")
    front = F.struct("length", "first", F.col("half").alias("end"), "head",
                     F.concat(F.col("middle").substr(cut - F.col("lacks") + 1, F.length("middle")), "tail").alias("tail"),
                     F.col("middle").substr(F.lit(1), cut - F.col("lacks")).alias("middle"))
    back = F.struct("length", F.col("half").alias("first"), "end",
                    F.concat("head", F.col("middle").substr(F.lit(1), cut)).alias("head"), "tail",
                    F.col("middle").substr(cut + 1, F.length("middle")).alias("middle"))
    return rows.withColumns({"half": half, "lacks": lacks}).select(F.inline(F.array(front, back)))


class Acceptor:
    """The smallest automaton that accepts the given words; a state is its number in ``moves``."""

    def __init__(self, words: list[str]):
        self.moves: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.start = self.state(sorted(words), 0)

    def state(self, words: list[str], at: int) -> int:
        """The state that accepts what follows position ``at`` in the sorted words, which agree before it."""
        final, moves, begin = len(words[0]) == at, {}, 0
        begin += final
        while begin < len(words):
            letter, end = words[begin][at], begin + 1
            while end < len(words) and words[end][at] == letter:
                end += 1
            moves[letter] = self.state(words[begin:end], at + 1)
            begin = end
        key = (final, *moves.items())
        if key not in self.known:
            self.known[key] = len(self.moves)
            self.moves.append(moves)
            self.final.append(final)
        return self.known[key]


def one_edit_pairs(words: list[str], length: int, tail: str = "") -> list[tuple[str, str]]:
    """Pairs accepted by acceptor, one-edit transducer and acceptor: words of ``length``, with one less or replaced letter.

    Before the edit both acceptors are in the same state.  After it they must
    read the same rest.  ``tail`` follows every word; an edit that could as
    well lie further on counts there, so that each pair has one place.
    """
    acceptor = Acceptor(words)
    moves, final = acceptor.moves, acceptor.final

    @cache
    def rests(one: int, other: int) -> list[str]:
        """What both states accept."""
        found = [""] if final[one] and final[other] else []
        for letter in moves[one].keys() & moves[other].keys():
            found += [letter + rest for rest in rests(*sorted((moves[one][letter], moves[other][letter])))]
        return found

    pairs, paths = [], [("", acceptor.start)]
    while paths:
        read, state = paths.pop()
        steps = sorted(moves[state].items())
        for i, (letter, after) in enumerate(steps):
            paths.append((read + letter, after))
            pairs += [(read + letter + rest, read + rest) for rest in rests(*sorted((after, state)))
                      if len(read) + 1 + len(rest) == length and (rest + tail)[:1] != letter]
            for other, after_other in steps[i + 1:]:
                pairs += [(read + letter + rest, read + other + rest) for rest in rests(*sorted((after, after_other)))
                          if len(read) + 1 + len(rest) == length]
    return pairs


def near_words(words: DataFrame, max_group: int = 2000) -> DataFrame:
    """Every pair (word, other) of distinct words one edit apart, each pair once.

    Halves that more than ``max_group`` words share are halved again, down to
    one letter, which at most the letters of the alphabet can fill.
    """
    spark = words.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups():
            key, middles = None, []
            for batch in batches:
                for *new, middle in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if new != key:
                        if len(middles) > 1:
                            yield key, middles
                        key, middles = new, []
                    middles.append(middle)
            if len(middles) > 1:
                yield key, middles

        found = []
        for (_, first, end, head, tail), middles in groups():
            found += [(head + a + tail, head + b + tail) for a, b in one_edit_pairs(middles, end - first, tail)]
            if len(found) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "other"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["word", "other"])

    # the longer word of a pair has ``length`` letters, the other as many or one less
    size = F.length("word")
    rows = halved(words.select(F.explode(F.array(size, size + 1)).alias("length"), F.col("word").alias("middle")).select(
        "length", F.lit(0).alias("first"), F.col("length").alias("end"), F.lit("").alias("head"), F.lit("").alias("tail"),
        "middle"))
    pairs = None
    while True:
        sizes = materialize(rows.groupBy(*GROUP).count().where("count > 1"), run_dir(spark, "spelling-groups"))
        large = (F.col("count") > max_group) & (F.col("end") - F.col("first") > 1)
        some = rows.join(sizes.where(~large).drop("count"), list(GROUP), "left_semi").select(*GROUP, "middle")
        found = some.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(search, "word string, other string")
        pairs = found if pairs is None else pairs.unionByName(found)
        if sizes.where(large).isEmpty():
            return pairs
        rows = materialize(halved(rows.join(sizes.where(large).drop("count"), list(GROUP), "left_semi")),
                           run_dir(spark, "spelling-halves"))


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The corpus's words with the spelling that each seems to vary.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences
    ``n``.  ``n_near`` counts the words one edit away.  The most frequent of
    them (ties: the first in code-point order) is the word's ``form`` if it
    occurs at least ``times`` as often, which ``form_n`` tells; else both are
    null.  ``root`` is where following forms ends, the word itself without a
    form.  Null and empty texts have no words, repeated rows count each time,
    other columns play no role, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    words = materialize(count_words(docs, min_letters).where(F.col("n") >= min_count), run_dir(spark, "spelling-words"))
    pairs = materialize(near_words(words.select("word")), run_dir(spark, "spelling-pairs"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))
    best = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best"))
    table = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "best.other",
        F.when(-F.col("best.col1") >= times * F.col("n"), -F.col("best.col1")).alias("form_n")).select(
        "word", "n", "n_near", F.expr("if(form_n is null, null, other)").alias("form"), "form_n"),
        run_dir(spark, "spelling-forms"))

    # each step doubles how many forms have been followed
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            run_dir(spark, "spelling-roots"))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return table.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Byte-level text helpers shared by the corpus operators.

Texts reach Python as UTF-8 bytes.  Every byte of a non-ASCII character is
above 0x7F, so splitting and folding ASCII bytes gives the same words as
working on characters, at the speed of ``bytes.translate`` and ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import materialize, run_dir

WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))

#: A-Z becomes a-z, every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As LOWER, and ASCII bytes that are neither digits nor letters become spaces.
WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORDS).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, as written."""
    return text.split()


def crc32_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def read_documents(spark, data_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row of the documents as ``document``, with a key in ``_row``, as doc_id may be null or repeated.

    They are written to shared storage, so that a repeated task finds the same keys.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("document")),
                       run_dir(docs.sparkSession, "keyed-rows"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> list[tuple]:
    """About ``max_rows`` labelled documents as (text, label), chosen by a hash of the id.

    All labelled documents are used when there are fewer.  Rows without a
    label are left out; a null text counts as empty.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
    rows = known.count()
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows // rows)
    found = docs.select("doc_id", "text").join(known, "doc_id").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("_label").cast("int"),
        F.xxhash64("doc_id").alias("h"))
    return [(bytes(r[0]), r[1]) for r in sorted(found.collect(), key=lambda r: (r[2], r[0]))]


_kept: dict[tuple[str, int], object] = {}


def per_worker(kind: str, version: int, make):
    """An object that a Python worker keeps from task to task, such as a cache of word scores.

    Only the latest is kept, so a job's later steps do not carry the memory of earlier ones.
    """
    if (kind, version) not in _kept:
        _kept.clear()
        made = make()
        _kept.clear()  # of what ``make`` itself asked for
        _kept[kind, version] = made
    return _kept[kind, version]


class WordValues:
    """Values of distinct words, computed in batches and remembered.

    ``compute`` maps a list of words to their values.  Beyond about
    ``max_bytes`` the memory starts afresh, which costs time but changes no result.
    """

    def __init__(self, compute, max_bytes: int = 60_000_000):
        self.compute, self.max_bytes = compute, max_bytes
        self.values: dict[bytes, object] = {}
        self.size = 0

    def of(self, word_lists: list[list[bytes]]) -> dict[bytes, object]:
        """A dictionary that has the values of all words in ``word_lists``."""
        words = set().union(*word_lists)
        new = words.difference(self.values)
        if self.size > self.max_bytes:
            self.values, self.size, new = {}, 0, words
        if new:
            new = list(new)
            self.size += sum(map(len, new)) + 120 * len(new)  # with the entry, the number and their headers
            self.values.update(zip(new, self.compute(new), strict=True))
        return self.values


def text_groups(texts: list[bytes], size: int = 2_000_000) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``size`` bytes, to bound what is split at once."""
    group, total = [], 0
    for text in texts:
        group.append(text)
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group

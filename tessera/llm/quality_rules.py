"""Quality rules whose cutoffs follow the data.

Fixed cutoffs that suit one language or site reject good text of another.
Here every document gets a few signals (symbols, capitals, repeated lines and
repeated wording); a mergeable KLL quantile sketch of each signal is kept per
(language, source), and a document is rejected when a signal lies far above
the usual range of its own group.  Sketches merge upwards: a source's range is
blended with that of its language and of the whole corpus, which counts for
less the more documents the source has.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import CONTINUATION, WHITE_SPACE, read_documents, spaced_words, utf8
from tessera.sources.storage import materialize, run_dir

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_lines")

#: Signal -> (expression over the counts, distance above the median that is never unusual, for
#: groups whose texts are all alike).
SIGNALS = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", 0.25),
    "capital_share": ("n_capitals / greatest(word_chars, 1)", 0.05),
    "repeated_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.5),
    "repeated_word_share": ("n_repeat_words / greatest(n_words, 1)", 0.3),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = spaced_words(text)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
        len(lines),
    )


def _counts(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(text_counts, utf8(texts)), strict=True)) or [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``text_counts``; a null text counts as empty."""
    counts = F.arrow_udf(_counts, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    return docs.withColumn("text_counts", counts(F.col(text)))


def fails_base_rules(counts: str = "text_counts") -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (F.col(f"{counts}.n_words") < 50) | (
        100 * F.col(f"{counts}.n_repeat_words") > 50 * F.col(f"{counts}.n_words"))


def group_cutoffs(counted: DataFrame, spread: float = 20.0, upper: float = 0.9, weight: int = 1000,
                  sketch_size: int = 400) -> DataFrame:
    """Cutoffs per (lang, source) from merged quantile sketches.

    The cutoff of a signal is its median plus ``spread`` times the distance
    from median to ``upper`` quantile; where nearly all texts are alike, it is
    the signal's own distance above the median.  A source's quantiles are
    averaged with those of its language, which count like ``weight``
    documents, and a language's likewise with the corpus's.  Documents that
    fail the base rules are left out.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"group_{c}")
            for c in ("lang", "source")]
    signals = counted.where(~fails_base_rules()).select(*keys, "text_counts.*").select(
        "group_lang", "group_source",
        *[F.expr(f"cast({e} as double)").alias(s) for s, (e, _) in SIGNALS.items()])
    by_source = signals.groupBy("group_lang", "group_source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(s, F.lit(sketch_size)).alias(s) for s in SIGNALS])
    by_source = materialize(by_source, run_dir(counted.sparkSession, "quality-sketches"))

    merge = [F.kll_merge_agg_double(s).alias(s) for s in SIGNALS]
    by_lang = by_source.groupBy("group_lang").agg(F.sum("n").alias("lang_n"), *merge).withColumnsRenamed(
        {s: f"lang_{s}" for s in SIGNALS})

    def quantile(sketch: str, q: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(q))

    corpus = None if by_source.isEmpty() else by_source.agg(*merge).select(
        *[quantile(s, q).alias(f"{s}_{q}") for s in SIGNALS for q in (0.5, upper)]).first()  # one row of numbers

    def blended(signal: str, q: float) -> Column:
        def average(own: Column, n: Column, wider: Column) -> Column:
            return (n * own + weight * wider) / (n + weight)

        whole = F.lit(corpus[f"{signal}_{q}"] if corpus else None).cast("double")
        return average(quantile(signal, q), F.col("n"), average(quantile(f"lang_{signal}", q), F.col("lang_n"), whole))

    def cutoff(signal: str, least: float) -> Column:
        median = blended(signal, 0.5)
        return (median + F.greatest(spread * (blended(signal, upper) - median), F.lit(least))).alias(f"max_{signal}")

    return by_source.join(by_lang, "group_lang").select(
        "group_lang", "group_source", *[cutoff(s, least) for s, (_, least) in SIGNALS.items()])


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with ``text_counts``.

    Documents that pass the base rules are kept unless a signal exceeds their
    group's cutoff.
    """
    c = "text_counts"
    failed = fails_base_rules(c)
    unusual = F.lit(False)
    for signal, (expression, _) in SIGNALS.items():
        for count in COUNTS:
            expression = expression.replace(count, f"{c}.{count}")
        unusual = unusual | F.coalesce(F.expr(expression) > F.col(f"max_{signal}"), F.lit(False))
    return (counted
            .withColumn("group_lang", F.coalesce(F.col("lang").cast("string"), F.lit("")))
            .withColumn("group_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
            .join(cutoffs, ["group_lang", "group_source"], "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~unusual)
            .drop("group_lang", "group_source", *[f"max_{s}" for s in SIGNALS]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    counted = materialize(with_counts(docs).drop("text"), run_dir(spark, "quality-counts"))
    return judge(counted, group_cutoffs(counted)).select(
        "doc_id", "text_counts.n_words", "text_counts.word_chars", "text_counts.n_symbols",
        "text_counts.n_dup_lines", "text_counts.n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    They are written once with their counts, so each text is read by Python
    once and cutoffs and verdicts follow from the written counts.
    """
    rows = with_counts(docs.select(F.struct("*").alias("document")), "document.text")
    counted = materialize(rows, run_dir(docs.sparkSession, "quality-documents")).withColumns(
        {"lang": F.col("document.lang"), "source": F.col("document.source")})
    return judge(counted, group_cutoffs(counted)).where("kept").select("document.*")

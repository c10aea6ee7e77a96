"""Quality classifier on learned subword embeddings.

Every word is the mean of learned vectors for the hashed word itself and its
hashed character n-grams; a document is the mean of its words; a softmax
layer turns that into a probability.  Vectors and softmax are trained
together by stochastic gradient descent in NumPy on a bounded sample of
labelled documents.

The softmax reads a mean linearly, so for scoring each hashed vector is first
multiplied with the output weights.  A task then needs one number per hash
bucket and looks up each distinct word once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import (WordValues, crc32_remainder, labelled_sample, per_worker,
                              read_documents, spaced_words, text_groups, utf8)

BUCKETS = 1 << 18
NGRAMS = (3, 4)
#: Stands for a word that repeats the one before it.
AGAIN = b"\x00again"


def word_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and its character n-grams, one row per character.

    Row i, column n holds the n-gram that starts at character i of the words
    written one after the other as ``<word>``; ``BUCKETS`` where it would
    leave its word.  The last column holds the whole word's bucket at its
    first character.  Also returns where each word starts.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(lengths.sum())
    chars = np.frombuffer(b"<" + b"><".join(words) + b">" + b"\0" * max(NGRAMS), np.uint8).astype(np.uint32)
    columns = []
    for n in NGRAMS:
        gram = np.full(len(left), n, np.uint32)
        for i in range(n):
            gram = gram * np.uint32(16777619) ^ chars[i:i + len(left)]
        gram = (gram * np.uint32(2654435761)) >> np.uint32(14)
        columns.append(np.where(left >= n, gram, BUCKETS))
    whole = np.full(len(left), BUCKETS, np.int64)
    whole[starts] = np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS
    return np.stack([*columns, whole], axis=1), starts


def read_words(text: bytes) -> list[bytes]:
    """The words of a text, and a mark for each that repeats its predecessor."""
    words = spaced_words(text)
    return words + [AGAIN] * sum(map(eq, words, words[1:]))


@dataclass
class QualityModel:
    """``weights``: per bucket its vector times the output layer; ``bias``: of the output layer."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> list[float]:
        buckets, starts = word_buckets(words)
        table = np.append(self.weights, np.float32(0))
        sizes = np.add.reduceat((buckets < BUCKETS).sum(axis=1), starts)
        return (np.add.reduceat(table[buckets].sum(axis=1), starts) / sizes).tolist()

    def scores(self, texts: list[bytes], known: WordValues) -> list[float]:
        """Probability of the good class; an empty text has only the bias."""
        totals = []
        for group in text_groups(texts):
            lists = [read_words(t) for t in group]
            values = known.of(lists).__getitem__
            totals += [sum(map(values, words)) / max(1, len(words)) for words in lists]
        return (1 / (1 + np.exp(-np.clip(np.array(totals) + self.bias, -30, 30)))).tolist()


def train(examples: list[tuple[bytes, int]], dimensions: int = 8, epochs: int = 4, rate: float = 0.1,
          seed: int = 7) -> QualityModel:
    """Learn vectors and softmax from (text, 0 or 1); without examples the score is 0.5."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    steps = np.full(BUCKETS, 1e-8, np.float32)  # sums of squared gradients scale the steps
    output, bias = random.normal(0, 0.5, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    output_steps, bias_steps = np.full_like(output, 1e-4), np.full_like(bias, 1e-4)
    counts = [Counter(read_words(text)) for text, _ in examples]
    place = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
    if not place:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    buckets, starts = word_buckets(list(place))
    ends = np.append(starts[1:], len(buckets))
    inputs = []
    for words, (_, label) in zip(counts, examples, strict=True):
        at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        n = np.fromiter(words.values(), np.float64, len(words)) / max(1, sum(words.values()))
        size = ends[at] - starts[at]
        rows = buckets[np.repeat(starts[at] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        grams = (len(NGRAMS) * size - sum(NGRAMS) + len(NGRAMS) + 1).clip(1)
        weight = np.bincount(rows.ravel(), np.repeat(n / grams, size * rows.shape[1]), BUCKETS + 1)
        distinct = np.flatnonzero(weight[:BUCKETS])
        inputs.append((distinct, weight[distinct].astype(np.float32), label))
    for _ in range(epochs):
        for number in random.permutation(len(inputs)):
            used, weight, label = inputs[number]
            rows = vectors[used]
            mean = weight @ rows
            logits = mean @ output + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = output @ wrong
            output_gradient = np.outer(mean, wrong)
            output_steps += output_gradient ** 2
            output -= rate * output_gradient / np.sqrt(output_steps)
            bias_steps += wrong ** 2
            bias -= rate * wrong / np.sqrt(bias_steps)
            steps[used] += weight ** 2 * (back @ back)
            vectors[used] = rows - np.outer(rate * weight / np.sqrt(steps[used]), back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null counts as empty."""
    version = crc32(model.weights.tobytes())

    def score(texts: pa.Array) -> pa.Array:
        known = per_worker("quality", version, lambda: WordValues(model.word_scores))
        return pa.array(model.scores(utf8(texts), known), pa.float64())

    return F.arrow_udf(score, "double")(text)


def scored_documents(spark: SparkSession, data_dir: str, max_training_rows: int = 2000) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out third.

    Rows whose crc32 of the id leaves 1 when divided by 3 are held out.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = crc32_remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = train(labelled_sample(docs, labels, "quality", max_training_rows))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

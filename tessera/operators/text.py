"""Headline text operators: tokens, vocabulary, word vectors and pooling.

Word vectors are tables ``(word, vector array<double>)``, whether learned by
MLlib's Word2Vec or defined by a formula, so lookup and pooling run the same
distributed plan for both.  A lookup gives each token occurrence its vector.
Pooling would have to regroup those rows, which are far larger than the text,
so it brings the vectors to groups of lines instead: each group gets the
vector of each of its distinct words once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import tokenize, word_formula_vector, zeros

FORMULA_DIM = 8
#: A group of lines that is pooled at a time has about so many lines and tokens together.
GROUP_SIZE = 500_000


def tokenize_lines(lines: DataFrame, text: str = "value", key: str = "line_no") -> DataFrame:
    """``(key, tokens)``: split at single spaces, trailing empty tokens dropped."""
    return lines.select(key, tokenize(F.col(text)).alias("tokens"))


def explode_tokens(tokens: DataFrame, key: str = "line_no") -> DataFrame:
    """``(key, pos, token)``: one row per token occurrence, empty tokens included."""
    return tokens.select(key, F.posexplode("tokens").alias("pos", "token")).select(
        key, F.col("pos").cast("int"), "token")


def vocabulary(occurrences: DataFrame, min_count: int = 5) -> DataFrame:
    """``(word, occurrences)`` for tokens seen at least ``min_count`` times."""
    return (occurrences.groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= min_count))


def frequent_tokens(occurrences: DataFrame, share: float = 0.001) -> DataFrame:
    """``(token, count_estimate)`` for tokens making up at least ``share`` of all tokens.

    The counts are exact (so within any error bound) and combined on the map
    side, so a very common token costs one row per task.  The total is the
    sum of the per-token counts, a scalar subquery over the same aggregation,
    whose shuffle Spark reuses: the tokens are read once.
    """
    counts = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.filter(F.col("count_estimate") >= total * F.lit(share))


def formula_vectors(vocab: DataFrame, dim: int = FORMULA_DIM) -> DataFrame:
    """Stand-in word vectors: base-11 digits of the md5 of ``'w2v:' || word``."""
    return vocab.select("word", word_formula_vector(F.col("word"), dim).alias("vector"))


def lookup_word_vectors(occurrences: DataFrame, vectors: DataFrame, dim: int,
                        key: str = "line_no") -> DataFrame:
    """Each token occurrence with its vector, zeros when the word is unknown."""
    joined = occurrences.join(vectors.withColumnRenamed("word", "token"), "token", "left")
    return joined.select(key, "pos", "token",
                         F.coalesce(F.col("vector"), zeros(dim)).alias("vector"))


def _pool_kernel(key: str, dim: int, rows: int = 4096):
    """Mean vectors of a group of lines, given the vectors of the words it knows."""
    def pool(lines: pa.Table, words: pa.Table) -> pa.Table:
        tokens = lines["tokens"].combine_chunks()
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        vectors, known = np.zeros((1, dim)), np.zeros(len(tokens.flatten()), np.int64)
        if words.num_rows:
            found = words["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
            vectors = np.vstack([vectors, found])  # the first is that of unknown words
            places = pc.index_in(tokens.flatten(), words["word"].combine_chunks())
            known = pc.fill_null(places, -1).to_numpy(zero_copy_only=False) + 1
        sums = np.zeros((len(sizes), dim))
        for first in range(0, len(sizes), rows):
            left, place = first + np.flatnonzero(sizes[first:first + rows]), 0
            while len(left):  # in token order, so equal lines always sum in the same order
                sums[left] += vectors[known[starts[left] + place]]
                place += 1
                left = left[sizes[left] > place]
        keys = lines[key].combine_chunks().dictionary_encode()
        if keys.null_count or len(keys.dictionary) < len(keys):  # lines that share a key share their mean
            code = pc.fill_null(keys.indices, len(keys.dictionary)).to_numpy(zero_copy_only=False)
            total = np.zeros((len(keys.dictionary) + 1, dim))
            np.add.at(total, code, sums)
            total[-1] = 0  # a line without key has none
            sums, sizes = total[code], np.bincount(code, sizes)[code]
        means = sums / np.maximum(sizes, 1)[:, None]
        ends = pa.array(np.arange(len(means) + 1, dtype=np.int32) * dim)
        return pa.table({key: lines[key],
                         "vector": pa.ListArray.from_arrays(ends, means.reshape(-1), mask=tokens.is_null())})

    return pool


def mean_pool(tokens: DataFrame, vectors: DataFrame, dim: int,
              key: str = "line_no") -> DataFrame:
    """``(key, vector)``: sum of token vectors over the number of tokens.

    Unknown words, empty tokens and repeats count in the divisor; a line with
    no tokens gets zeros; a null token array gives a null vector.

    Lines are dealt into groups of about ``GROUP_SIZE``.  What is shuffled is
    the text and, for each group, one vector for each distinct word in it.
    """
    size = F.coalesce(F.greatest(F.size("tokens"), F.lit(0)), F.lit(0)) + 1
    groups = tokens.agg(F.coalesce(F.ceil(F.sum(size) / GROUP_SIZE), F.lit(1))).scalar()
    grouped = tokens.select(key, "tokens", F.pmod(F.xxhash64(key), groups).alias("_group"))
    words = grouped.select(F.col("_group").alias("_words_of"), F.explode("tokens").alias("word")).distinct().join(
        vectors.select("word", "vector"), "word")
    key_type = tokens.schema[key].dataType.simpleString()
    return grouped.groupBy("_group").cogroup(words.groupBy("_words_of")).applyInArrow(
        _pool_kernel(key, dim), f"{key} {key_type}, vector array<double>")


def fit_word2vec(tokens: DataFrame, dim: int = 100, window: int = 5, min_count: int = 5,
                 max_iter: int = 1, step: float = 0.025, seed: int = 42,
                 partitions: int = 1, max_sentence_length: int = 1 << 20) -> Word2VecModel:
    """Skip-gram word vectors; each token array is one sentence.

    MLlib trains ``partitions`` model replicas and averages them; more
    partitions scale out at some cost in quality.  The vocabulary lives in
    driver memory, as in MLlib.  Sentences are not cut short: the maximum
    sentence length is far above any headline.
    """
    w2v = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, maxIter=max_iter,
                   stepSize=step, seed=seed, numPartitions=partitions,
                   maxSentenceLength=max_sentence_length, inputCol="tokens",
                   outputCol="_w2v")
    return w2v.fit(tokens.select("tokens").filter(F.col("tokens").isNotNull()))


def word_vector_table(model: Word2VecModel) -> DataFrame:
    """``(word, vector array<double>)`` of a trained model."""
    return model.getVectors().select("word", vector_to_array(F.col("vector")).alias("vector"))

"""Toxicity scores from a subsequence string kernel.

Two words are alike when they share character triples in order, even with
other characters in between; each triple counts less the wider it is spread
(weight ``DECAY`` to the power of its span, up to ``SPAN``).  So an insult
with inserted or doubled letters stays close to the plain one.  A support
vector machine on top is kept small by the Nyström method: words are
described by their kernel values with a set of landmark words.

Training takes labelled documents apart into sentences.  All sentences of a
clean document are clean; of a toxic one, the sentence with the most
suspicious word is toxic.  A sentence is judged by its worst word, and
training alternates between picking those words and refitting the machine,
each time with the clean words that came closest to being flagged.

The kernel is a dot product over character triples, so the fitted machine
folds into one weight per triple, and the landmarks are not needed to score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import (WordValues, crc32_remainder, labelled_sample, per_worker,
                              read_documents, text_groups, utf8)

DECAY, SPAN = 0.5, 7
LETTERS = 64
#: Span patterns of a triple: distances of its second and third character from the first.
PATTERNS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def _letter(byte: int) -> int:
    """Letters fold to one case; the last byte of a non-ASCII character stands for it."""
    if chr(byte).isascii() and chr(byte).isalpha():
        return byte | 0x20
    if 48 <= byte <= 57:
        return 0x3B
    return 0x40 + (byte & 31) if 0x80 <= byte < 0xC0 else byte


FOLD = bytes(map(_letter, range(256)))
#: Punctuation and the first bytes of non-ASCII characters are dropped.
DROPPED = bytes(b for b in range(256)
                if b >= 0xC0 or b < 0x80 and not chr(b).isalnum() and b not in b" \t\n\r\x0b\x0c")
SENTENCE_ENDS = b".!?\n"
SENTENCES = bytes(10 if b in SENTENCE_ENDS else b for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Words without punctuation; letters written one by one are joined into a word."""
    words = text.translate(FOLD, DROPPED).split()
    singles, joined = [], []
    if sum(map((1).__eq__, map(len, words))) < 3:
        return words
    for word in [*words, b"  "]:
        if len(word) == 1:
            singles.append(word)
        else:
            if len(singles) >= 3:
                joined.append(b"".join(singles))
            singles = []
    return words + joined


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triple numbers (a row per character, a column per pattern), their weights, word starts.

    Words count with a mark at either end.  Weights are 0 where a triple would leave its word, and scaled so that
    long and short words compare.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(lengths.sum())
    chars = np.frombuffer(b"=" + b"==".join(words) + b"=" * (SPAN + 1), np.uint8).astype(np.int32) & (LETTERS - 1)
    n = len(left) if words else 0
    numbers = np.empty((n, len(PATTERNS)), np.int32)
    weights = np.empty((n, len(PATTERNS)), np.float32)
    for column, (a, b) in enumerate(PATTERNS):
        numbers[:, column] = (chars[:n] * LETTERS + chars[a:a + n]) * LETTERS + chars[b:b + n]
        weights[:, column] = np.where(left > b, DECAY ** (b + 1), 0)
    if n:
        norms = np.sqrt(np.add.reduceat((weights ** 2).sum(axis=1), starts))
        weights /= np.repeat(np.maximum(norms, 1e-9), lengths)[:, None]
    return numbers, weights, starts


@dataclass
class ToxicityModel:
    """One weight per character triple, and the logistic curve from margins to probabilities."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = -20.0

    def margins(self, words: list[bytes]) -> np.ndarray:
        result = [np.empty(0)]
        for at in range(0, len(words), 10_000):
            numbers, weights, starts = triples(words[at:at + 10_000])
            result.append(np.add.reduceat((self.weights[numbers] * weights).sum(axis=1), starts))
        return np.concatenate(result)

    def worst(self, texts: list[bytes], known: WordValues) -> list[float]:
        """The margin of each text's worst word; a text without words has a very low one."""
        found: list[float] = []
        for group in text_groups(texts):
            lists = [folded_words(t) for t in group]
            values = known.of(lists).__getitem__
            found += [max(map(values, words), default=-9.0) for words in lists]
        return found

    def scores(self, texts: list[bytes], known: WordValues) -> list[float]:
        """Probability of toxicity."""
        worst = np.array(self.worst(texts, known))
        return (1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))).tolist()


def support_vectors(points: np.ndarray, target: np.ndarray, weight: np.ndarray,
                    penalty: float = 1e-6) -> np.ndarray:
    """Weights of a linear machine (last one: bias) that minimise the squared hinge loss."""
    points = np.hstack([points, np.ones((len(points), 1))])
    w = np.zeros(points.shape[1])
    weight = weight / weight.sum()
    for _ in range(25):  # Newton steps on the points inside the margin
        slack = 1 - target * (points @ w)
        inside = slack > 0
        p, t, c = points[inside], target[inside], weight[inside]
        hessian = (p * c[:, None]).T @ p + penalty * np.eye(len(w))
        new = np.linalg.solve(hessian, (p * c[:, None]).T @ t)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class Landmarks:
    """Nyström map: words as points whose dot products approximate the kernel."""

    def __init__(self, words: list[bytes]):
        numbers, weights, starts = triples(words)
        self.used = np.unique(numbers[weights > 0])
        self.column = np.full(LETTERS ** 3, len(self.used), np.int32)
        self.column[self.used] = np.arange(len(self.used))
        self.features = self._spread(numbers, weights, starts)
        values, vectors = np.linalg.eigh(self.features @ self.features.T)
        good = values > 1e-5 * values.max()
        self.map = self.features.T @ (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)

    def _spread(self, numbers, weights, starts) -> np.ndarray:
        """Triple weights as a matrix of words by the landmarks' triples."""
        width = len(self.used) + 1
        word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(numbers))))
        cell = word[:, None] * width + self.column[numbers]
        return np.bincount(cell.ravel(), weights.ravel(), len(starts) * width).reshape(
            -1, width)[:, :-1].astype(np.float32)

    def points(self, words: list[bytes]) -> np.ndarray:
        return np.concatenate([self._spread(*triples(words[at:at + 200])) @ self.map
                               for at in range(0, len(words), 200)])

    def fold(self, w: np.ndarray) -> np.ndarray:
        """One weight per character triple for a linear function of the points."""
        weights = np.zeros(LETTERS ** 3, np.float32)
        weights[self.used] = self.map @ w
        return weights


def train(examples: list[tuple[bytes, int]], landmarks: int = 400, rounds: int = 4) -> ToxicityModel:
    """Fit on (text, 0 or 1); without examples of both classes every score is near the majority's."""
    number: dict[bytes, int] = {}

    def numbered(text: bytes) -> np.ndarray:
        """The distinct words of a text, each as a number."""
        return np.array(sorted({number.setdefault(w, len(number)) for w in folded_words(text) if len(w) > 2}),
                        np.int64)

    documents = [numbered(text) for text, _ in examples]
    toxic_sentences = [[numbered(s) for s in (*text.translate(SENTENCES).split(b"\n"), text)]
                       for text, label in examples if label]
    labels = np.array([y for _, y in examples], int)
    words = list(number)
    toxic, clean = Counter(), Counter()
    for document, label in zip(documents, labels, strict=True):
        (toxic if label else clean).update(words[i] for i in document)
    if not toxic or not clean:
        share = 20.0 if toxic else -20.0
        return ToxicityModel(np.zeros(LETTERS ** 3, np.float32), 1.0, share)
    share = labels.mean()
    # how far a word leans to toxic documents, in standard deviations of its chance count
    lean = {w: (n - share * (n + clean[w])) / np.sqrt(share * (n + clean[w]) + 1) for w, n in toxic.items()}
    usual = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
    hard = usual[:landmarks // 2]

    opinion = np.array([lean.get(w, -1.0) for w in words])
    negatives = set(usual[:1000]) | set(usual[::max(1, len(usual) // 3000)])
    model = ToxicityModel(np.zeros(LETTERS ** 3, np.float32))
    worst: Counter = Counter()
    for near in [0.8] + [1.0] * (rounds - 1):  # at first, all words nearly as suspicious as the worst
        for document in toxic_sentences:
            sentence = max((s for s in document if len(s)), key=lambda s: opinion[s].max(), default=None)
            if sentence is not None:
                worst.update(words[i] for i in sentence
                             if opinion[i] >= near * max(0.0, opinion[sentence].max()))
        often = {w for w, n in worst.items() if n > 1} or set(worst)  # one document may hold any rare word
        positives = sorted(w for w in often if clean[w] <= worst[w])
        if not positives:
            break
        points = positives + sorted(negatives - set(positives))
        space = Landmarks([w for w, _ in worst.most_common(landmarks // 2)] + hard)
        target = np.where(np.arange(len(points)) < len(positives), 1.0, -1.0)
        weight = np.where(target > 0, 0.3 / len(positives), 0.7 / max(1, len(points) - len(positives)))
        w = support_vectors(space.points(points), target, weight)
        model = ToxicityModel(space.fold(w[:-1]))
        opinion = model.margins(words)
        close = [words[i] for i in np.argsort(-opinion, kind="stable")[:6000] if clean[words[i]]]
        hard = close[:landmarks // 2]
        negatives |= set(close)
    best = np.array([opinion[d].max(initial=-9.0) for d in documents])
    slope, offset = logistic(best, labels)
    return ToxicityModel(model.weights, slope, offset)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, slightly penalised."""
    points, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        hessian = (points * (p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(hessian, points.T @ (p - y) + 1e-3 * w)
    return float(w[0]), float(w[1])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    version = crc32(model.weights.tobytes())

    def score(texts: pa.Array) -> pa.Array:
        known = per_worker("toxicity", version,
                           lambda: WordValues(lambda words: model.margins(words).tolist()))
        return pa.array(model.scores(utf8(texts), known), pa.float64())

    return F.arrow_udf(score, "double")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = 4000) -> ToxicityModel:
    """Train on the labelled documents outside the held-out fifth.

    Rows whose crc32 of the id can be divided by 5 are held out.
    """
    known = labels.where(crc32_remainder(F.col("doc_id"), 5) != 0)
    return train(labelled_sample(docs, known, "toxic", max_training_rows))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", (crc32_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                       toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their own columns."""
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_score(model, F.col("text")) < limit)

"""k-means clustering of headline vectors, topic labels and assignment.

Centres are model parameters: at most k of them (k = 100 by default), held
on the driver by MLlib anyway.  Assigning points to centres therefore never
joins points with a centre table (that would fan every point out into k
rows): the centres travel with the task, either inlined into a SQL
expression (a few small centres) or captured by an Arrow-batched NumPy
kernel that scores a block of points against all centres at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Squared distances this close, relative to the squared sizes of point and
# centres, count as a tie (smaller cluster id wins), so that a tie in exact
# arithmetic is not decided by floating-point rounding.
TIE = 1e-14
# Similarities equal to this many decimals are ranked by word.
SIMILARITY_DECIMALS = 12


def first_nearest(d2: np.ndarray, points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Column of the smallest squared distance in each row; the first of tied ones."""
    size = np.einsum("nd,nd->n", points, points) + np.einsum("kd,kd->k", centers, centers).max()
    return np.argmax(d2 <= (d2.min(axis=1) + TIE * size)[:, None], axis=1)


def formula_centers(k: int = 20, dim: int = 8) -> list[list[float]]:
    """Stand-in centres: component j of centre c is (((c+1)(j+5) + 2j) mod 23 - 11) / 8."""
    return [[(((c + 1) * (j + 5) + 2 * j) % 23 - 11) / 8.0 for j in range(dim)]
            for c in range(k)]


def _assign_kernel(centers: np.ndarray, key: str, vec: str, chunk: int = 2048):
    import pyarrow as pa

    def run(batches):
        for b in batches:
            n = b.num_rows
            cid = np.zeros(n, dtype=np.int32)
            dist = np.zeros(n)
            col = b.column(vec)
            present = ~col.is_null().to_numpy(zero_copy_only=False)
            if present.any():
                xs = col.filter(pa.array(present)).flatten().to_numpy(zero_copy_only=False)
                x = xs.reshape(-1, centers.shape[1])
                best_i = np.empty(x.shape[0], dtype=np.int32)
                best_d = np.empty(x.shape[0])
                for s in range(0, x.shape[0], chunk):
                    diff = x[s:s + chunk, None, :] - centers[None, :, :]
                    d2 = np.einsum("nkd,nkd->nk", diff, diff)
                    i = first_nearest(d2, x[s:s + chunk], centers)
                    best_i[s:s + chunk] = i
                    best_d[s:s + chunk] = d2[np.arange(len(i)), i]
                cid[present] = best_i
                dist[present] = best_d
            mask = ~present
            yield pa.RecordBatch.from_arrays(
                [b.column(key), pa.array(cid, pa.int32(), mask=mask),
                 pa.array(dist, pa.float64(), mask=mask)],
                names=[key, "cluster_id", "distance_sq"])

    return run


def assign_clusters(points: DataFrame, centers: Sequence[Sequence[float]],
                    key: str = "line_no", vec: str = "vector") -> DataFrame:
    """``(key, cluster_id, distance_sq)``: nearest centre, smaller id on a tie.

    A null vector gets a null cluster.  No shuffle: each task scores its own
    points against the centres it carries.
    """
    c = np.asarray(centers, dtype=float)
    key_type = points.schema[key].dataType.simpleString()
    return points.select(key, vec).mapInArrow(
        _assign_kernel(c, key, vec), f"{key} {key_type}, cluster_id int, distance_sq double")


def clustering_cost(assignments: DataFrame) -> DataFrame:
    """One row ``(points, cost)``: the sum of squared distances to the nearest centre."""
    return assignments.agg(F.count(F.lit(1)).alias("points"),
                           F.coalesce(F.sum("distance_sq"), F.lit(0.0)).alias("cost"))


def _nearest_words_kernel(centers: np.ndarray, k: int):
    import pyarrow as pa

    c_norm = np.linalg.norm(centers, axis=1)

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            words = np.array(b.column("word").to_pylist(), dtype=object)
            w = b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(
                -1, centers.shape[1])
            w_norm = np.linalg.norm(w, axis=1)
            denom = np.outer(w_norm, c_norm)
            sims = np.divide(w @ centers.T, denom, out=np.zeros_like(denom), where=denom > 0)
            order_words = np.argsort(words, kind="stable")
            rank_of_word = np.empty(len(words), dtype=np.int64)
            rank_of_word[order_words] = np.arange(len(words))
            out_c, out_w, out_s = [], [], []
            for ci in range(centers.shape[0]):
                top = np.lexsort((rank_of_word, -np.round(sims[:, ci], SIMILARITY_DECIMALS)))[:k]
                out_c += [ci] * len(top)
                out_w += list(words[top])
                out_s += list(sims[top, ci])
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_c, pa.int32()), pa.array(out_w, pa.string()),
                 pa.array(out_s, pa.float64())], names=["cluster_id", "word", "similarity"])

    return run


def nearest_words(vectors: DataFrame, centers: Sequence[Sequence[float]],
                  k: int = 5) -> DataFrame:
    """``(cluster_id, rank, word, similarity)``: the k most cosine-similar words per centre.

    Each task keeps its own top k per centre (NumPy over a block of words),
    so the shuffle carries at most k rows per centre per task; the final
    ``row_number() <= k`` breaks ties by word in code-point order.
    """
    c = np.asarray(centers, dtype=float)
    partial = vectors.select("word", "vector").mapInArrow(
        _nearest_words_kernel(c, k), "cluster_id int, word string, similarity double")
    w = Window.partitionBy("cluster_id").orderBy(
        F.round("similarity", SIMILARITY_DECIMALS).desc(), F.asc("word"))
    return (partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("cluster_id", F.col("rank").cast("int"), "word", "similarity"))


def topic_labels(nearest: DataFrame, centers: int | None = None) -> DataFrame:
    """``(cluster_id, topic)``: the ranked words of each centre joined by spaces.

    With ``centers``, there is a row for each of so many centres, with an
    empty topic where there are no words.
    """
    if centers is not None:
        every = nearest.sparkSession.range(centers).select(F.col("id").cast("int").alias("cluster_id"))
        return every.join(topic_labels(nearest), "cluster_id", "left").select(
            "cluster_id", F.coalesce("topic", F.lit("")).alias("topic"))
    ranked = nearest.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("_w"))
    return ranked.select("cluster_id",
                         F.array_join(F.transform("_w", lambda s: s["word"]), " ").alias("topic"))


def cluster_members(assignments: DataFrame, titles: DataFrame, n: int = 25,
                    key: str = "line_no") -> DataFrame:
    """Up to ``n`` members per cluster, those with the smallest keys, ranked from 1."""
    w = Window.partitionBy("cluster_id").orderBy(key)
    top = (assignments.filter(F.col("cluster_id").isNotNull())
           .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n))
    return top.join(titles, key, "inner").select(
        "cluster_id", F.col("rank").cast("int"), key, "title")


def attach_topics(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the topic label of each assigned cluster (null stays null)."""
    return assignments.join(topics, "cluster_id", "left")


# ---------------------------------------------------------------- training

def fit_kmeans(points: DataFrame, k: int = 100, max_iter: int = 25, seed: int = 42,
               vec: str = "vector") -> KMeansModel:
    """MLlib k-means (k-means|| start) on an ``array<double>`` column."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_features",
                distanceMeasure="euclidean")
    return km.fit(points.select(array_to_vector(F.col(vec)).alias("_features")))


def center_table(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """``(cluster_id, center)`` numbered from 0; at most k rows."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>")


def _lloyd_kernel(now: np.ndarray, before: np.ndarray | None, vec: str, chunk: int = 2048):
    import pyarrow as pa

    k, d = now.shape

    def _nearest(x, centers):
        out = np.empty(x.shape[0], dtype=np.int64)
        for s in range(0, x.shape[0], chunk):
            diff = x[s:s + chunk, None, :] - centers[None, :, :]
            d2 = np.einsum("nkd,nkd->nk", diff, diff)
            out[s:s + chunk] = first_nearest(d2, x[s:s + chunk], centers)
        return out

    def run(batches):
        sums = np.zeros((k, d))
        counts = np.zeros(k, dtype=np.int64)
        changed = 0
        for b in batches:
            if b.num_rows == 0:
                continue
            x = b.column(vec).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            a = _nearest(x, now)
            if before is None:
                changed += len(a)
            else:
                changed += int((a != _nearest(x, before)).sum())
            np.add.at(sums, a, x)
            counts += np.bincount(a, minlength=k)
        ids = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.astype(np.int32)), pa.array(counts[ids]),
             pa.array([list(sums[i]) for i in ids], pa.list_(pa.float64())),
             pa.array([changed] + [0] * (len(ids) - 1) if len(ids) else [], pa.int64())],
            names=["cluster_id", "n", "s", "changed"])

    return run


def lloyd_from(points: DataFrame, centers: Sequence[Sequence[float]], max_iter: int = 25,
               vec: str = "vector"):
    """Lloyd iterations from fixed centres; returns ``(centers, members)``.

    Each iteration is one pass: every task assigns its points under the
    current centres and, to detect convergence, under the previous ones, and
    emits per-centre partial sums and counts (k rows per task).  A grouped
    sum combines them and only k rows reach the driver.  A centre with no
    points stays where it is.  Stops after ``max_iter`` iterations or when no
    assignment changes.  Null vectors are skipped.
    """
    current = np.asarray(centers, dtype=float)
    previous = None
    members: dict[int, int] = {}
    pts = points.select(vec).filter(F.col(vec).isNotNull())
    for _ in range(max_iter):
        partial = pts.mapInArrow(_lloyd_kernel(current, previous, vec),
                                 "cluster_id int, n long, s array<double>, changed long")
        stats = partial.groupBy("cluster_id").agg(
            F.sum("n").alias("n"), F.sum("changed").alias("changed"),
            vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s")).collect()
        changed = sum(r["changed"] for r in stats)
        members = {r["cluster_id"]: r["n"] for r in stats}
        if previous is not None and changed == 0:
            break
        previous = current
        current = current.copy()
        for r in stats:
            current[r["cluster_id"]] = np.asarray(r["s"]) / r["n"]
    return current.tolist(), members

"""Trained models on planted data, fixed-start ALS against NumPy, and stream restarts."""

import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import als as als_ops
from tessera.operators import linalg
from tessera.operators import ratings as rt
from tessera.operators import text as tx
from tessera.sources import ingest
from tessera.sources.tables import MATRIX_ROWS, RATING_LINES
from tessera.streaming import jobs
from tessera.streaming import ridge as ridge_stream


def planted_ratings(spark):
    rows = []
    n = 0
    for u in range(200):
        for i in range(60):
            r = 3 + math.sin(u) * math.cos(i) + math.cos(2 * u) * math.sin(3 * i)
            ts = (u * 7919 + i * 104729) % 1000003
            rows.append((n, u, i, float(r), ts))
            n += 1
    return spark.createDataFrame(rows, "line_no long, user_id int, item_id int, rating double, ts long")


def test_als_beats_mean_baseline_on_planted_ratings(spark):
    s = rt.split_by_timestamp(planted_ratings(spark)).cache()
    model = als_ops.fit_als(s.filter("split = 'train'"), rank=8, reg_param=0.1, max_iter=10)
    factors = als_ops.factor_table(model)
    val = rt.rmse_by_split(s, factors, ("validation",)).first()
    base = rt.mean_baseline(s).first()
    assert val.rmse < base.baseline_rmse


def test_fixed_start_sweeps_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(i), float(rng.integers(1, 6)))
            for u in range(12) for i in range(9) if rng.random() < 0.6]
    rows += rows[:5]  # repeated lines count again
    lines = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    rank, lam = 3, 0.1
    start_np = {i: rng.normal(size=rank) for i in range(9)}
    start = spark.createDataFrame([(i, v.tolist()) for i, v in start_np.items()],
                                  "item_id int, factors array<double>")
    got = {(r.side, r.id): np.array(r.factors)
           for r in als_ops.als_sweeps(lines, start, rank, lam, 3,
                                       checkpoint=lambda df, _n: df.cache()).collect()}
    items = dict(start_np)
    users = {}
    for _ in range(3):
        for u in {r[0] for r in rows}:
            mine = [(items[i], r) for uu, i, r in rows if uu == u]
            a = sum(np.outer(v, v) for v, _ in mine) + lam * len(mine) * np.eye(rank)
            users[u] = np.linalg.solve(a, sum(r * v for v, r in mine))
        for i in {r[1] for r in rows}:
            mine = [(users[u], r) for u, ii, r in rows if ii == i]
            a = sum(np.outer(v, v) for v, _ in mine) + lam * len(mine) * np.eye(rank)
            items[i] = np.linalg.solve(a, sum(r * v for v, r in mine))
    for u, v in users.items():
        assert np.allclose(got[("user", u)], v)
    for i, v in items.items():
        assert np.allclose(got[("item", i)], v)


def test_word2vec_separates_disjoint_vocabularies(spark):
    rng = np.random.default_rng(11)
    vocab = [[f"w{g}x{j}" for j in range(10)] for g in range(4)]
    titles = [(n, " ".join(rng.choice(vocab[n % 4], 8))) for n in range(2000)]
    lines = spark.createDataFrame(titles, "line_no long, value string")
    toks = tx.tokenize_lines(lines)
    model = tx.fit_word2vec(toks, dim=20, min_count=5, seed=1)
    vecs = {r.word: np.array(r.vector) for r in tx.word_vector_table(model).collect()}
    assert set(vecs) == {w for g in vocab for w in g}
    probe = vecs["w0x0"]
    sims = sorted(((float(probe @ v / np.linalg.norm(probe) / np.linalg.norm(v)), w)
                   for w, v in vecs.items() if w != "w0x0"), reverse=True)[:5]
    assert sum(w.startswith("w0x") for _, w in sims) >= 3


def _rating_files(spark, folder, n_files=3):
    """Write small made-up rating landing files, one per arrival day."""
    rows = []
    for f in range(n_files):
        for k in range(20):
            n = f * 20 + k
            rows.append((n, f"ratings-{f}.dat", None, f"{n % 7}::{n % 5}::{1 + n % 5}::{1700000000 + n * 86400 * 3}"))
    paths = []
    for f in range(n_files):
        part = spark.createDataFrame([r for r in rows if r[1] == f"ratings-{f}.dat"], RATING_LINES)
        path = f"{folder}/landing_{f}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    staged = _rating_files(spark, f"{scratch}/staged")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for p in staged[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(f"{p}/{f}", f"{landing}/{os.path.basename(p)}_{f}")
    out, ck = f"{scratch}/ratings", f"{scratch}/ck"
    totals_out, totals_ck = f"{scratch}/totals", f"{scratch}/totals_ck"

    def run_all():
        src = jobs.read_stream(spark, landing, RATING_LINES, max_files_per_trigger=1)
        jobs.run(jobs.ingest_ratings(src, out, ck))
        src = jobs.read_stream(spark, landing, RATING_LINES, max_files_per_trigger=1)
        jobs.run(jobs.item_rating_totals(src, totals_out, totals_ck))

    run_all()
    for f in os.listdir(staged[2]):
        if f.endswith(".parquet"):
            shutil.copy(f"{staged[2]}/{f}", f"{landing}/{os.path.basename(staged[2])}_{f}")
    run_all()
    run_all()
    batch = ingest.parse_ratings(spark.read.parquet(*staged))
    streamed = spark.read.parquet(out)
    assert streamed.count() == 60
    assert sorted(streamed.collect()) == sorted(batch.collect())
    expected = {r.item_id: (r.n, r.m) for r in batch.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).collect()}
    got = {r.item_id: (r.ratings, r.mean_rating)
           for r in jobs.read_item_rating_totals(spark, totals_out).collect()}
    assert got.keys() == expected.keys()
    for k, (n, m) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(m)


def test_streamed_ridge_equals_batch_fit(spark, scratch):
    rng = np.random.default_rng(2)
    landing = f"{scratch}/rows"
    all_rows = []
    for f in range(3):
        x = rng.uniform(-1, 1, size=(30, 16))
        y = x @ np.arange(16) + 1.0
        rows = [(f * 30 + i, r.tolist(), float(t)) for i, (r, t) in enumerate(zip(x, y))]
        all_rows += rows
        spark.createDataFrame(rows, MATRIX_ROWS).coalesce(1).write.parquet(f"{landing}/part{f}")
    src = jobs.read_stream(spark, f"{landing}/*", MATRIX_ROWS, max_files_per_trigger=1)
    jobs.run(ridge_stream.ridge_fit(src, f"{scratch}/coef", f"{scratch}/ck"))
    got = [r.coefficient for r in ridge_stream.read_latest(spark, f"{scratch}/coef").orderBy("term").collect()]
    batch = linalg.fit_ridge(spark.createDataFrame(all_rows, MATRIX_ROWS))
    assert np.allclose(got, batch)


def test_table_pooling_equals_word2vec_transform(spark):
    rng = np.random.default_rng(4)
    words = [f"t{j}" for j in range(12)]
    titles = [(n, " ".join(rng.choice(words, 6)) + (" unseen" if n % 5 == 0 else ""))
              for n in range(400)]
    toks = tx.tokenize_lines(spark.createDataFrame(titles, "line_no long, value string"))
    model = tx.fit_word2vec(toks, dim=10, min_count=5, seed=3)
    ours = {r.line_no: np.array(r.vector)
            for r in tx.mean_pool(toks, tx.word_vector_table(model), 10).collect()}
    theirs = {r.line_no: r._w2v.toArray() for r in model.transform(toks).collect()}
    for k, v in theirs.items():
        assert np.allclose(ours[k], v, atol=1e-6)


def test_daily_counts_take_late_lines_across_restarts(spark, scratch):
    """Made-up rating files; the third resends lines of earlier days, one from 1969."""
    days = [1_700_000_000 + d * 86400 for d in range(3)]
    files = [
        [(0, "a.dat", None, f"1::1::4::{days[0]}"), (1, "a.dat", None, f"2::1::3::{days[0] + 5}")],
        [(2, "b.dat", None, f"1::2::5::{days[1]}"), (3, "b.dat", None, f"1::3::2::{days[1] + 9}")],
        [(4, "c.dat", None, f"3::1::1::{days[0] + 60}"), (5, "c.dat", None, "4::2::2::-5"),
         (6, "c.dat", None, f"1::1::4::{days[0]}")],
    ]
    landing = f"{scratch}/landing"
    out, ck = f"{scratch}/counts", f"{scratch}/ck"
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, RATING_LINES).coalesce(1).write.parquet(f"{landing}/f{n}")
        src = jobs.read_stream(spark, f"{landing}/*", RATING_LINES, max_files_per_trigger=1)
        jobs.run(jobs.daily_rating_counts(src, out, ck))
    got = {str(r.day): (r.ratings, r.users) for r in jobs.read_daily_rating_counts(spark, out).collect()}
    assert got == {"2023-11-14": (4, 3), "2023-11-15": (2, 1), "1969-12-31": (1, 1)}


def test_streamed_topic_labels_each_query_once_across_restarts(spark, data_dir, scratch):
    from tessera.plans import topics
    from tessera.sources.tables import NEW_HEADLINES

    root = f"{data_dir}/sf0.001"
    queries = spark.read.parquet(f"{root}/new_headlines.parquet")
    vectors = topics.stand_in_vectors(spark, root).cache()
    labels = topics.topic_labels_formula(spark, root).cache()

    def label(batch):
        return topics.infer_with(tx.tokenize_lines(batch, "text", "query_id"), vectors,
                                 tx.FORMULA_DIM, topics.STAND_IN_CENTERS, labels)

    landing, out, ck = f"{scratch}/q", f"{scratch}/labels", f"{scratch}/ck"
    halves = [queries.filter("query_id % 2 = 0"), queries.filter("query_id % 2 = 1")]
    for n, part in enumerate(halves):
        part.coalesce(1).write.parquet(f"{landing}/part{n}")
        src = jobs.read_stream(spark, f"{landing}/*", NEW_HEADLINES, max_files_per_trigger=1)
        jobs.run(jobs.per_batch(src, label, out, ck))
    streamed = spark.read.parquet(out).select("query_id", "cluster_id", "topic")
    assert streamed.count() == queries.count()
    assert sorted(streamed.collect()) == sorted(label(queries).collect())

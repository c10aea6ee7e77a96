"""Whole jobs without expected-result SQL, checked against exact counts, brute force and laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import delay, matrix, recommendation, topics


def test_raters_estimate_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r.item_id: r.raters_estimate
           for r in recommendation.approx_item_raters(spark, root).collect()}
    exact = {r.item_id: r.n for r in recommendation.ratings(spark, root).groupBy("item_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.1 * n for k, n in exact.items())


def test_recommendations_match_genre_and_train(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    recs = recommendation.recommend_top5(spark, root, out_dir=scratch)
    rows = recs.collect()
    assert rows
    per_request = {}
    for r in rows:
        per_request.setdefault(r.request_id, []).append(r)
    assert all(sorted(x.rank for x in v) == list(range(1, len(v) + 1)) and len(v) <= 5
               for v in per_request.values())
    assert all(all(a.prediction >= b.prediction for a, b in zip(
        sorted(v, key=lambda x: x.rank), sorted(v, key=lambda x: x.rank)[1:]))
        for v in per_request.values())
    genres = {r.item_id: r.genres.lower() for r in recommendation.catalog(spark, root).collect()}
    asked = {r.request_id: r.genre.lower()
             for r in recommendation.requests(spark, root).collect()}
    train_items = {r.item_id for r in spark.read.parquet(f"{scratch}/splits")
                   .filter("split = 'train'").select("item_id").distinct().collect()}
    assert all(asked[r.request_id] in genres[r.item_id] and r.item_id in train_items
               for r in rows)


def test_saved_recommender_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    path = f"{scratch}/model"
    saved = recommendation.save_best_recommender(spark, root, path)
    assert saved.filter("side = 'user'").count() > 0
    with pytest.raises(FileExistsError):
        recommendation.save_best_recommender(spark, root, path)


def test_tree_beats_minority_share_on_larger_data(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    pred = delay.predict_delay(spark, root, out_dir=scratch)
    row = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("label") != F.col("prediction")).alias("wrong"),
                   F.avg("label").alias("delayed")).first()
    minority = min(row.delayed, 1 - row.delayed)
    assert row.wrong / row.n < minority
    equal = pred.join(spark.read.parquet(f"{scratch}/split"), "line_no").groupBy(
        F.col("features").cast("string")).agg(F.count_distinct("prediction").alias("p"))
    assert equal.filter("p > 1").count() == 0


def test_topic_job_is_consistent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = topics.headline_topics_run(spark, root, out_dir=scratch)
    # An empty line (tokens ['']) and a line of spaces (tokens []) share the
    # empty title but pool to different vectors when the empty token is a
    # vocabulary word, so the law is checked on the other titles.
    by_title = out.filter("title <> ''").groupBy("title").agg(
        F.count_distinct("cluster_id").alias("c"), F.count_distinct("topic").alias("t"))
    assert by_title.filter("c > 1 OR t > 1").count() == 0
    assert out.count() == spark.read.parquet(f"{data_dir}/sf0.01/headline_lines.parquet").count()
    points = np.array([r.vector for r in spark.read.parquet(f"{scratch}/headline_vectors")
                       .orderBy("line_no").collect()])
    centers = np.array([r.center for r in spark.read.parquet(f"{scratch}/centers")
                        .orderBy("cluster_id").collect()])
    brute = ((points[:, None, :] - centers[None]) ** 2).sum(-1).min(1).sum()
    cost = spark.read.parquet(f"{scratch}/cost").first()
    assert cost.points == len(points) and cost.cost == pytest.approx(brute, rel=1e-9)
    members = spark.read.parquet(f"{scratch}/members")
    assert members.groupBy("cluster_id").count().filter("count > 25").count() == 0
    labels = spark.read.parquet(f"{scratch}/topics").collect()
    assert all(len(r.topic.split(" ")) <= 5 for r in labels)


def test_least_squares_residuals_match_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{root}/matrix_rows.parquet").filter("y IS NOT NULL").collect()
    b = np.array([[1.0] + list(r.x) for r in rows])
    y = np.array([r.y for r in rows])
    beta = np.linalg.lstsq(b, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in matrix.ridge_regression_run(spark, root).collect()}
    assert np.allclose([got[i] for i in range(17)], beta, rtol=1e-6, atol=1e-8)
    rmse = matrix.ridge_residual_rmse(spark, root).first()
    assert rmse.rows == len(rows)
    assert rmse.rmse == pytest.approx(np.sqrt(np.mean((b @ beta - y) ** 2)), rel=1e-6)


def test_unseen_headline_identical_to_training_gets_its_cluster(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    points, centers, vectors, labels = topics.train_topics(spark, root, scratch)
    lines = spark.read.parquet(f"{root}/headline_lines.parquet").limit(50)
    queries = lines.select(F.col("line_no").alias("query_id"), F.col("value").alias("text"))
    from tessera.operators import text as tx
    got = topics.infer_with(tx.tokenize_lines(queries, "text", "query_id"), vectors,
                            topics.DIM, centers, labels)
    from tessera.operators import clustering as cl
    trained = cl.assign_clusters(points, centers).select(
        F.col("line_no").alias("query_id"), F.col("cluster_id").alias("trained_cluster"))
    pairs = got.join(trained, "query_id").select("cluster_id", "trained_cluster").collect()
    assert len(pairs) == 50 and all(a == b for a, b in pairs)

"""Edge values: strict line formats, large means, ties, empty tables and restarts."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import als, clustering, flights, linalg, ratings
from tessera.plans import delay, streams
from tessera.sources import ingest
from tessera.sources.tables import FLIGHT_LINES
from tessera.streaming import jobs, ridge


def test_lines_with_a_carriage_return_are_malformed(spark):
    lines = spark.createDataFrame([(1, "7::8::4.0::100\r")], "line_no long, value string")
    with pytest.raises(PySparkException):
        ingest.parse_ratings(lines).collect()
    flight = "1,2,AA,N1,10,1,JFK,2,LAX,900,905,5.00,1200,1210,10.00,180,2475"
    rows = spark.createDataFrame([(1, "f", flight), (2, "f", flight + "\r"), (3, "f", flight + "\n")], FLIGHT_LINES)
    assert [r.line_no for r in ingest.parse_flights(rows).collect()] == [1]


def test_an_empty_flight_table_has_no_valid_rows(spark, scratch):
    spark.createDataFrame([], FLIGHT_LINES).write.parquet(f"{scratch}/flight_lines.parquet")
    assert delay.ingest_flights(spark, scratch).count() == 0


def test_equal_ratings_have_no_baseline_error(spark):
    rows = [(s, 4.1) for s in ("train", "validation", "test") for _ in range(37)]
    row = ratings.mean_baseline(spark.createDataFrame(rows, "split string, rating double")).first()
    assert row.baseline_rmse == 0 and row.mean_rating == pytest.approx(4.1)


@pytest.mark.parametrize("lam", [0.0, 0.5])
@pytest.mark.parametrize("mean", [0.0, 1e6, 1e7])
def test_slope_is_exact_whatever_the_mean(spark, mean, lam):
    x = mean + np.arange(400) % 23
    rows = spark.createDataFrame([(i, [float(v)], 2.0 * float(v)) for i, v in enumerate(x)],
                                 "row_id long, x array<double>, y double").repartition(3)
    slope = linalg.fit_ridge(rows, lam, 1)[1]
    if mean or not lam:
        assert slope == pytest.approx(2, abs=1e-6)
    else:
        b = np.stack([np.ones(400), x], axis=1)
        assert slope == pytest.approx(np.linalg.solve(b.T @ b + lam * np.eye(2), b.T @ (2 * x))[1])


def test_a_row_of_another_width_fails_the_sums(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1.0), (2, [1.0, 2.0, 3.0], 1.0)],
                                 "row_id long, x array<double>, y double")
    for job in (linalg.gram_matrix, linalg.cross_moments):
        with pytest.raises(PySparkException, match="must have 2 features"):
            job(rows, 2).collect()


def test_stream_fit_waits_for_enough_rows_and_equals_the_batch_fit(spark, scratch):
    random = np.random.default_rng(1)
    x = random.normal(1e5, 1, (60, 6))
    rows = [(i, v.tolist(), float(v.sum() + i % 3)) for i, v in enumerate(x)]
    schema = "row_id long, x array<double>, y double"
    for name, part in (("a", rows[:4]), ("b", rows[4:40]), ("c", rows[40:])):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        jobs.run(ridge.ridge_fit(source, f"{scratch}/fit", f"{scratch}/ck", width=6))
        if name == "a":
            with pytest.raises(linalg.SingularSystem):
                ridge.read_latest(spark, f"{scratch}/fit")
    got = [r.coefficient for r in ridge.read_latest(spark, f"{scratch}/fit").orderBy("term").collect()]
    assert got == pytest.approx(linalg.fit_ridge(spark.createDataFrame(rows, schema), width=6), rel=1e-5)


def test_topic_stream_can_run_again_on_its_folder(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = streams.stream_infer_topics_formula(spark, root, out_dir=f"{scratch}/s").count()
    assert streams.stream_infer_topics_formula(spark, root, out_dir=f"{scratch}/s").count() == first > 0


def test_parallel_word_vectors_rank_by_word(spark):
    words = [(chr(97 + i), [0.1 * (i + 1), 0.3 * (i + 1)]) for i in range(20)]
    vectors = spark.createDataFrame(words[::-1], "word string, vector array<double>").repartition(3)
    got = clustering.nearest_words(vectors, [[0.7, 2.1]], 5).orderBy("rank").collect()
    assert [r.word for r in got] == list("abcde")
    labels = clustering.topic_labels(clustering.nearest_words(vectors.limit(0), [[1.0, 2.0]], 5), 3).collect()
    assert sorted((r.cluster_id, r.topic) for r in labels) == [(0, ""), (1, ""), (2, "")]


def test_scaling_changes_no_nearest_centre(spark):
    random = np.random.default_rng(2)
    points, centers = random.normal(size=(200, 3)), random.normal(size=(9, 3))
    points[0] = (centers[3] + centers[5]) / 2
    found = []
    for scale in (1.0, 1e-6, 1e6):
        df = spark.createDataFrame([(i, (p * scale).tolist()) for i, p in enumerate(points)],
                                   "line_no long, vector array<double>")
        found.append([r.cluster_id for r in clustering.assign_clusters(df, centers * scale).orderBy("line_no").collect()])
    assert found[0] == found[1] == found[2]


def test_factors_do_not_depend_on_the_cluster(spark, monkeypatch):
    rows = spark.createDataFrame([(u, i, float((u * i) % 5)) for u in range(30) for i in range(20) if (u + i) % 3],
                                 "user_id int, item_id int, rating double").coalesce(1)
    tables = []
    for parallelism in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        table = als.factor_table(als.fit_als(rows, 3, max_iter=3)).orderBy("side", "id").collect()
        tables.append(np.array([r.factors for r in table]))
    assert np.abs(tables[0] - tables[1]).max() < 1e-6


def test_tree_with_more_categories_than_rows_or_bins(spark):
    few = spark.createDataFrame([(i, float(i % 2), [float(i % 40), float(i % 2)]) for i in range(30)],
                                "line_no long, label double, features array<double>")
    model = flights.fit_tree(few, {0: 600}, max_depth=2)
    scored = flights.predict(model, few, {0: 600})
    assert scored.where(F.col("label") != F.col("prediction")).count() == 0

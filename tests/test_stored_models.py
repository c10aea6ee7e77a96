"""Stored models, text files, wide matrices, chosen columns, similar items and the backtest."""

import math
from collections import defaultdict
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import linalg, text
from tessera.operators.recommend import _paired, most_similar_items
from tessera.plans import delay, recommendation, topics
from tessera.sources.text_files import load_text_files
from tests.compare import duck, rows_match, shuffled


@pytest.mark.parametrize("tile", [4, 64])
def test_wide_gram_matrix_equals_numpy(spark, tile):
    rows = np.random.default_rng(1).normal(size=(50, 10))
    df = spark.createDataFrame([(r.tolist(),) for r in rows], "x array<double>").repartition(5)
    got = {(r.i, r.j): r.value for r in linalg.wide_gram_matrix(df, 10, tile=tile).collect()}
    expected = rows.T @ rows
    assert len(got) == 100 and all(math.isclose(v, expected[i, j], abs_tol=1e-9) for (i, j), v in got.items())
    empty = linalg.wide_gram_matrix(df.limit(0), 10, tile=tile).collect()
    assert len(empty) == 100 and {r.value for r in empty} == {0.0}


def test_regression_on_chosen_columns(spark):
    pick = np.random.default_rng(2)
    x = pick.normal(size=(200, 2)) + [1e5, 0]
    y = 3 + 2 * x[:, 0] - 5 * x[:, 1]
    rows = [(float(a), float(b), float(c), None) for (a, b), c in zip(x, y, strict=True)]
    rows += [(None, 1.0, 1.0, "x"), (1.0, math.nan, 1.0, "x"), (1.0, 1.0, math.inf, "x")]
    df = spark.createDataFrame(rows, "a double, b double, y double, other string").repartition(7)
    fit = linalg.fit_columns(df, "y", ["a", "b"])
    assert (fit.terms, fit.used_rows, fit.omitted_rows) == (["intercept", "a", "b"], 200, 3)
    assert fit.coefficients == pytest.approx([3, 2, -5], rel=1e-6)
    b = np.column_stack([np.ones(200), x - [1e5, 0]])
    near = linalg.fit_columns(df.withColumn("a", F.col("a") - 1e5), "y", ["a", "b"], lam=10.0)
    assert near.coefficients == pytest.approx(np.linalg.solve(b.T @ b + 10 * np.eye(3), b.T @ y), rel=1e-6)
    for few in (df.limit(0), df.where("y is null")):
        with pytest.raises(linalg.SingularSystem):
            linalg.fit_columns(few, "y", ["a", "b"])


def test_lines_have_the_same_numbers_for_any_split(spark, scratch):
    files = {"a.txt": "one\n\n  two \r\nthree\rfour\n" * 40, "b +b%20.txt": "last line without end", "c.txt": ""}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text)
    expected = [("a.txt", i, v) for i, v in enumerate(["one", "", "  two ", "three", "four"] * 40)]
    expected.append(("b +b%20.txt", 0, "last line without end"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("1m", "97b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = load_text_files(spark, scratch).select("source_file", "line_in_file", "value").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(map(tuple, got)) == expected


def test_jobs_start_from_text_files(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{root}/flight_lines.parquet").orderBy("line_no").select("value").coalesce(1).write.text(
        f"{scratch}/flights")
    spark.read.parquet(f"{root}/rating_lines.parquet").select("value").write.text(f"{scratch}/ratings")
    landing = {"flight_lines": f"{scratch}/flights", "rating_lines": f"{scratch}/ratings"}
    for job in (delay.flight_ingest_report, recommendation.split_counts):
        assert sorted(job(spark, landing).collect()) == sorted(job(spark, root).collect())
    assert recommendation.ratings(spark, landing).select("line_no").distinct().count() == spark.read.parquet(
        f"{root}/rating_lines.parquet").count()


@pytest.mark.parametrize("basket", [2, 128])
def test_similar_items_equal_brute_force(spark, basket):
    pick = np.random.default_rng(3)
    rows = {(int(u), int(i)) for u, i in zip(pick.integers(0, 9, 90), pick.integers(0, 14, 90), strict=True)}
    rows |= {(99, i) for i in range(20)} | {(100, 50)}
    raters = defaultdict(set)
    for user, item in rows:
        raters[item].add(user)
    expected = []
    for a, users in raters.items():
        near = [(-len(users & o) / len(users | o), -len(users & o), b) for b, o in raters.items() if b != a and users & o]
        expected += [(a, r, b, -c, pytest.approx(-s)) for r, (s, c, b) in enumerate(sorted(near)[:5], 1)]
    df = spark.createDataFrame([*rows, *list(rows)[:9]], "user_id int, item_id int")
    got = most_similar_items(df, basket=basket).collect()
    assert sorted(map(tuple, got)) == sorted(expected, key=lambda r: r[:2])


def test_pairs_of_items_are_not_shuffled(spark):
    everything = spark.range(3000).selectExpr("1 user_id", "int(id) item_id")
    rows, _ = shuffled(most_similar_items(everything))
    assert rows < 30 * 3000  # there are 4.5 million pairs


def test_small_blocks_are_scored_by_all_tasks(spark):
    users = spark.range(40).selectExpr("id % 8 _user", "id % 5 _item", "array(id) _users")
    pairs = _paired(users, users.withColumnRenamed("_users", "_items"), ["_user", "_item"])
    assert pairs.count() == 40
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_pooling_does_not_shuffle_a_vector_per_token(spark):
    pick = np.random.default_rng(4)
    vectors = {f"w{i}": pick.normal(size=100) for i in range(30)}
    lines = [(n, [f"w{i}" for i in pick.integers(0, 40, 10)]) for n in range(2000)]
    pooled = text.mean_pool(spark.createDataFrame(lines, "line_no long, tokens array<string>"), spark.createDataFrame(
        [(w, v.tolist()) for w, v in vectors.items()], "word string, vector array<double>"), 100)
    _, size = shuffled(pooled)
    assert size < 2_000_000  # the vectors of all tokens have 12 million bytes
    got = {r.line_no: r.vector for r in pooled.collect()}
    assert len(got) == 2000
    for n, tokens in lines:
        assert np.allclose(got[n], sum(vectors.get(w, np.zeros(100)) for w in tokens) / 10)


def test_pooling_of_repeated_and_missing_keys(spark):
    rows = [(1, ["a"]), (1, ["b", "?"]), (1, None), (2, []), (None, ["a"]), (3, ["?"])]
    vectors = spark.createDataFrame([("a", [3.0, 0.0]), ("b", [0.0, 6.0])], "word string, vector array<double>")
    lines = spark.createDataFrame(rows, "line_no long, tokens array<string>")
    got = sorted((tuple(r) for r in text.mean_pool(lines, vectors, 2).collect()), key=repr)
    zero = [0.0, 0.0]
    assert got == sorted([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, None), (2, zero), (None, zero), (3, zero)], key=repr)


def test_similar_items_on_the_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ok, why = rows_match(recommendation.similar_items(spark, root), duck(root), recommendation.SIMILAR_ITEMS_SQL)
    assert ok, why


def test_backtest_counts_and_baseline(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lines = [(r.received_at.replace(tzinfo=timezone.utc), *r.value.split("::")) for r in
             spark.read.parquet(f"{root}/rating_lines.parquet").select(
                 F.to_timestamp_ntz(F.date_format("received_at", "yyyy-MM-dd HH:mm:ss")).alias("received_at"),
                 "value").collect()]
    days = (date(2025, 11, 30), date(1990, 1, 1))
    ends = (date(2026, 2, 28), date(1990, 4, 1))
    assert tuple(map(recommendation.three_months_after, days)) == ends
    got = {r.cutoff: r for r in recommendation.recommender_backtest(
        spark, root, days, rank=2, max_iter=2, out_dir=f"{scratch}/out").collect()}
    start, end = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (days[0], ends[0]))
    train, test = [r for r in lines if r[0] < start], [r for r in lines if start <= r[0] < end]
    users, items = {r[1] for r in train}, {r[2] for r in train}
    mean = sum(float(r[3]) for r in train) / len(train)
    row = got[days[0]]
    assert (row.train_rows, row.test_rows, row.scored_rows) == (
        len(train), len(test), sum(r[1] in users and r[2] in items for r in test))
    assert row.baseline_rmse == pytest.approx(math.sqrt(sum((float(r[3]) - mean) ** 2 for r in test) / len(test)))
    assert tuple(got[days[1]])[1:] == (0, 0, 0, None, None, None)


def test_stored_tree_scores_every_later_flight(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    delay.store_delay_model(spark, root, f"{scratch}/tree", 10)
    later = delay.valid(spark, root).where("day_of_month > 10").withColumn(
        "carrier", F.when(F.col("line_no") % 7 == 0, "never seen").otherwise(F.col("carrier")))
    got = {r.line_no: r for r in delay.score_flights(spark, f"{scratch}/tree", later).collect()}
    seen = defaultdict(set)
    for r in delay.valid(spark, root).where("day_of_month <= 10").collect():
        for c in ("carrier", "origin", "dest"):
            seen[c].add(r[c])
    rows = later.collect()
    assert len(got) == len(rows) > 0
    for r in rows:
        known = all(r[c] in seen[c] for c in seen)
        assert (got[r.line_no].known, got[r.line_no].label) == (known, float(r.dep_delay > 40))
        assert got[r.line_no].prediction in ((0.0, 1.0) if known else (None,))


def test_stored_topic_model_counts_known_words(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    topics.headline_topics_run(spark, root, f"{scratch}/topics", k=5, max_iter=2, dim=8)
    new = topics.new_tokens(spark, root)
    vocabulary = {r.word for r in topics.headline_vocabulary(spark, root).collect()}
    tokens = {r.query_id: r.tokens for r in new.collect()}
    got = topics.label_headlines(spark, f"{scratch}/topics", new).collect()
    assert {r.query_id: (r.words, r.known_words) for r in got} == {
        q: (None, None) if t is None else (len(t), sum(w in vocabulary for w in t)) for q, t in tokens.items()}
    assert len({r.cluster_id for r in got if r.known_words == 0}) <= 1
    assert all((r.cluster_id is None) == (r.words is None) for r in got)


def test_stored_recommender_answers_as_before(spark, data_dir, scratch):
    from tessera.operators import als
    from tessera.operators import recommend as rec

    root = f"{data_dir}/sf0.001"
    train = recommendation.splits(spark, root).where("split = 'train'")
    model = als.fit_als(train, 4, 0.1, 3)
    model.write().save(f"{scratch}/model")
    items, wanted = recommendation.catalog(spark, root), recommendation.requests(spark, root)
    before = rec.recommend_top_k(wanted, items, als.factor_table(model), 5, 4).collect()
    after = recommendation.recommend_from_model(spark, f"{scratch}/model", items, wanted).collect()
    assert len(after) > 0 and sorted(map(tuple, after)) == sorted(map(tuple, before))
    with pytest.raises(FileExistsError):
        recommendation.recommend_from_saved_model(spark, root, f"{scratch}/model")

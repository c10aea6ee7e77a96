"""Hand-worked cases for the operators, on small rows built here (odd ones included)."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import clustering as cl
from tessera.operators import flights as fl
from tessera.operators import linalg
from tessera.operators import ratings as rt
from tessera.operators import recommend as rec
from tessera.operators import text as tx
from tessera.sources import ingest


def lines(spark, values, with_file=False):
    rows = [(i, "f.dat", v) if with_file else (i, v) for i, v in enumerate(values)]
    schema = ("line_no long, source_file string, value string" if with_file
              else "line_no long, value string")
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- parsing

def test_tokenize_keeps_leading_and_inner_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), ("a\tb ",), (None,)], "v string")
    got = [r[0] for r in df.select(C.tokenize(F.col("v"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["a\tb"], None]


def test_catalog_third_field_keeps_separators(spark):
    out = ingest.parse_catalog(lines(spark, ['1::"Q" x::A::B', "2::T::"])).collect()
    assert sorted((r.item_id, r.title, r.genres) for r in out) == [
        (1, '"Q" x', "A::B"), (2, "T", "")]


# Catalogue, rating and flight lines below are made up for the tests, some
# corrupted on purpose.
@pytest.mark.parametrize("bad", ["1::only", "x::T::G"])
def test_catalog_bad_line_fails(spark, bad):
    with pytest.raises(Exception):
        ingest.parse_catalog(lines(spark, ["1::T::G", bad])).collect()


def test_catalog_repeated_id_fails(spark):
    with pytest.raises(Exception):
        ingest.parse_catalog(lines(spark, ["1::T::G", "1::U::H"])).collect()


@pytest.mark.parametrize("bad", ["1::2::3", "1::2::x::5", "a::2::3::5", "1::2::NaN::5"])
def test_rating_bad_line_fails(spark, bad):
    with pytest.raises(Exception):
        ingest.parse_ratings(lines(spark, ["7::42::4::978300123", bad])).collect()


BASE = "6,1,ZZ,N100ZZ,12,101,AAA,202,BBB,0900,0941,41,1130,1205,35,150,800"


def _variant(i, value):
    parts = BASE.split(",")
    parts[i] = value
    return ",".join(parts)


def test_flight_validity_cases(spark):
    cases = {
        BASE: True,
        _variant(11, "40"): True,
        _variant(3, ""): True,
        BASE + ",": True,
        "day_month,day_week,carrier": False,
        "": False,
        ",".join(BASE.split(",")[:16]): False,
        _variant(10, ""): False,
        _variant(16, "800.0"): False,
        _variant(0, "x"): False,
        _variant(0, "32"): False,
        _variant(11, "NaN"): False,
        _variant(4, " 12"): False,
    }
    flagged = ingest.flag_flights(lines(spark, list(cases), with_file=True))
    got = {r.value: r.is_valid for r in flagged.collect()}
    assert got == cases
    labels = fl.delay_label(ingest.valid_flights(flagged)).collect()
    by_line = {r.line_no: r.label for r in labels}
    assert by_line[0] == 1.0 and by_line[1] == 0.0


def test_empty_report_has_null_share(spark):
    empty = spark.createDataFrame([], "line_no long, source_file string, value string")
    row = fl.ingest_report(ingest.flag_flights(empty)).first()
    assert (row.total_lines, row.valid_lines, row.bad_lines, row.bad_pct) == (0, 0, 0, None)
    err = fl.error_rate(spark.createDataFrame([], "line_no long, label double, prediction double"))
    assert err.first().error_rate is None


# ---------------------------------------------------------------- ratings

def test_split_digits_and_counts(spark):
    df = spark.createDataFrame([(i, 1, 1, 4.0, ts) for i, ts in enumerate([15, 16, 17, 18, -11])],
                               "line_no long, user_id int, item_id int, rating double, ts long")
    s = rt.split_by_timestamp(df)
    assert [r.split for r in s.orderBy("line_no").collect()] == [
        "train", "validation", "validation", "test", "train"]
    counts = {r.split: r.rows for r in rt.split_counts(s.filter("ts > 100")).collect()}
    assert counts == {"train": 0, "validation": 0, "test": 0}


def test_rmse_example_and_unknown_user(spark):
    splits = spark.createDataFrame(
        [(0, 1, 1, 4.0, 8, "test"), (1, 1, 2, 2.0, 8, "test"), (2, 9, 1, 5.0, 8, "test")],
        "line_no long, user_id int, item_id int, rating double, ts long, split string")
    factors = spark.createDataFrame(
        [("user", 1, [1.0]), ("item", 1, [3.0]), ("item", 2, [4.0])],
        "side string, id int, factors array<double>")
    row = rt.rmse_by_split(splits, factors, ("test",)).first()
    assert (row.rows, row.scored_rows) == (3, 2)
    assert row.rmse == pytest.approx(1.581139, abs=1e-6)


def test_latest_per_pair_is_idempotent(spark):
    df = spark.createDataFrame(
        [(0, 1, 1, 3.0, 10), (1, 1, 1, 5.0, 20), (2, 1, 1, 1.0, 5), (3, 1, 1, 2.0, 20)],
        "line_no long, user_id int, item_id int, rating double, ts long")
    once = rt.latest_per_pair(df).collect()
    twice = rt.latest_per_pair(df.unionByName(df)).collect()
    assert once == twice and (once[0].rating, once[0].line_no) == (2.0, 3)


# ---------------------------------------------------------------- genres

def test_genre_matching_is_plain_substring(spark):
    catalog = spark.createDataFrame([(1, "A", "Comedy|Drama"), (2, "B", "Horror")],
                                    "item_id int, title string, genres string")
    reqs = spark.createDataFrame(
        [(0, 1, "COM"), (1, 1, ""), (2, 1, "%"), (3, 1, " Drama"), (4, 1, "y|d")],
        "request_id long, user_id int, genre string")
    got = {r.request_id: r.matches for r in rec.genre_match_counts(reqs, catalog).collect()}
    assert got == {0: 1, 1: 2, 2: 0, 3: 0, 4: 1}


def test_top_k_breaks_ties_by_item_id(spark):
    catalog = spark.createDataFrame([(i, f"t{i}", "G") for i in range(1, 8)],
                                    "item_id int, title string, genres string")
    factors = spark.createDataFrame(
        [("user", 1, [1.0])] + [("item", i, [1.0 if i % 2 else 2.0]) for i in range(1, 8)],
        "side string, id int, factors array<double>")
    reqs = spark.createDataFrame([(0, 1, "g"), (1, 2, "g")], "request_id long, user_id int, genre string")
    out = rec.recommend_top_k(reqs, catalog, factors, 5).orderBy("rank").collect()
    assert [r.item_id for r in out] == [2, 4, 6, 1, 3]


# ---------------------------------------------------------------- vectors and clusters

def test_formula_vectors_follow_the_hash(spark):
    word = "Ribrizen"
    h = int(hashlib.md5(("w2v:" + word).encode()).hexdigest()[:8], 16)
    expected = [((h // 11 ** j) % 11 - 5) / 4 for j in range(8)]
    got = spark.range(1).select(C.word_formula_vector(F.lit(word))).first()[0]
    assert got == expected
    hid = (4100 * 2654435761) % 2 ** 32
    expected_id = [((hid // 11 ** j) % 11 - 5) / 4 for j in range(8)]
    assert spark.range(1).select(C.id_factor_vector(F.lit(4100))).first()[0] == expected_id


def test_mean_pool_divisor_counts_unknown_words(spark):
    vectors = spark.createDataFrame([("a", [2.0, 0.0]), ("b", [0.0, 4.0])],
                                    "word string, vector array<double>")
    toks = spark.createDataFrame([(0, ["a", "b"]), (1, ["a", "zzz"]), (2, ["zzz"]), (3, [])],
                                 "line_no long, tokens array<string>")
    got = {r.line_no: r.vector for r in tx.mean_pool(toks, vectors, 2).collect()}
    assert got == {0: [1.0, 2.0], 1: [1.0, 0.0], 2: [0.0, 0.0], 3: [0.0, 0.0]}


def test_assignment_and_cost(spark):
    pts = spark.createDataFrame([(0, [1.0, 0.0])], "line_no long, vector array<double>")
    a = cl.assign_clusters(pts, [[0.0, 0.0], [2.0, 0.0]]).first()
    assert (a.cluster_id, a.distance_sq) == (0, 1.0)
    wide = [[0.0] * 40, [2.0] + [0.0] * 39]
    pts40 = spark.createDataFrame([(0, [1.0] + [0.0] * 39)], "line_no long, vector array<double>")
    b = cl.assign_clusters(pts40, wide).first()
    assert (b.cluster_id, b.distance_sq) == (0, 1.0)


def test_nearest_words_best_first(spark):
    vectors = spark.createDataFrame([("p", [1.0, 0.0]), ("q", [1.0, 1.0]), ("r", [0.0, 1.0])],
                                    "word string, vector array<double>")
    got = cl.nearest_words(vectors, [[1.0, 0.0]], 2).orderBy("rank").collect()
    assert [r.word for r in got] == ["p", "q"]
    assert cl.topic_labels(cl.nearest_words(vectors, [[1.0, 0.0]], 2)).first().topic == "p q"


def test_lloyd_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(m, 0.3, size=(40, 3)) for m in (0.0, 2.0, 4.0)])
    start = [[0.1, 0.0, 0.0], [1.0, 1.0, 1.0], [5.0, 5.0, 5.0], [9.0, 9.0, 9.0]]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)],
                               "line_no long, vector array<double>").repartition(3)
    centers, members = cl.lloyd_from(df, start, 25)
    c = np.array(start)
    prev = None
    for _ in range(25):
        a = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        if prev is not None and (a == prev).all():
            break
        prev = a
        c = np.array([pts[a == k].mean(0) if (a == k).any() else c[k] for k in range(len(c))])
    assert np.allclose(np.array(centers), c)
    assert members == {k: int((a == k).sum()) for k in range(len(c)) if (a == k).any()}


def test_kmeans_never_exceeds_distinct_points(spark):
    df = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(30)],
                               "line_no long, vector array<double>")
    model = cl.fit_kmeans(df, k=100, max_iter=25)
    assert len(model.clusterCenters()) == 3


# ---------------------------------------------------------------- least squares

def test_gram_and_small_ridge(spark):
    m = spark.createDataFrame([(0, [1.0, 2.0], 1.0), (1, [3.0, 4.0], None)],
                              "row_id long, x array<double>, y double")
    g = {(r.i, r.j): r.value for r in linalg.gram_matrix(m, 2).collect()}
    assert g == {(0, 0): 10.0, (0, 1): 14.0, (1, 0): 14.0, (1, 1): 20.0}
    d = spark.createDataFrame([(0, [-1.0], 1.0), (1, [1.0], 3.0)], "row_id long, x array<double>, y double")
    assert np.allclose(linalg.fit_ridge(d, 0.0, 1), [2.0, 1.0])
    assert np.allclose(linalg.fit_ridge(d, 2.0, 1), [1.0, 0.5])


def test_identical_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(-1, 1, 50)
    d = spark.createDataFrame([(i, [float(v), float(v)], float(2 * v + 1)) for i, v in enumerate(x)],
                              "row_id long, x array<double>, y double")
    with pytest.raises(ValueError):
        linalg.fit_ridge(d, 0.0, 2)
    beta = linalg.fit_ridge(d, 1.0, 2)
    assert beta[1] == pytest.approx(beta[2])


def test_planted_coefficients_and_shrinkage(spark):
    rng = np.random.default_rng(1234)
    x = rng.uniform(-1, 1, size=(250, 3))
    y = 3 + x @ np.array([25.0, 10.0, -4.0]) + rng.normal(0, 0.04, 250)
    d = spark.createDataFrame([(i, r.tolist(), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                              "row_id long, x array<double>, y double").repartition(2)
    beta = linalg.fit_ridge(d, 0.0, 3)
    assert np.abs(beta - [3, 25, 10, -4]).sum() < 0.1
    eq = linalg.normal_equations(d, 3)
    norms = [np.linalg.norm(b) for _, b in linalg.ridge_path(eq, [0, 0.1, 1, 10, 100, 1000])]
    assert all(a >= b for a, b in zip(norms, norms[1:]))


# ---------------------------------------------------------------- sampling and trees

def test_sampling_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("line_no"), F.lit(0.0).alias("label"))
    a = {r.line_no for r in fl.downsample_class(df.repartition(7)).collect()}
    b = {r.line_no for r in fl.downsample_class(df.repartition(2)).collect()}
    assert a == b and abs(len(a) / 5000 - 0.15) < 4 * (0.1275 / 5000) ** 0.5
    s = fl.train_test_split(df)
    assert s.filter("split = 'train'").count() + s.filter("split = 'test'").count() == 5000


def test_tree_learns_categorical_rule(spark):
    rows = [(i, 1.0 if i % 31 in (3, 17, 29) else 0.0,
             [float(i % 31), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(3100)]
    df = spark.createDataFrame(rows, "line_no long, label double, features array<double>")
    model = fl.fit_tree(df, {0: 31}, max_depth=1, max_bins=32)
    pred = fl.predict(model, df, {0: 31})
    assert pred.filter("label != prediction").count() == 0


def test_pair_rated_twice_gives_two_rows_not_four(spark):
    splits = spark.createDataFrame(
        [(0, 1, 1, 4.0, 8, "test"), (1, 1, 1, 2.0, 9, "test"), (2, 1, 1, 3.0, 1, "train")],
        "line_no long, user_id int, item_id int, rating double, ts long, split string")
    factors = rt.formula_factors(splits, 8)
    joined = rt.join_predictions(splits, factors, "test", 8)
    assert sorted(r.line_no for r in joined.collect()) == [0, 1]
    assert rt.score_pairs(splits.filter("split = 'test'"), factors, 8).count() == 1


def test_unseen_category_value_fails(spark):
    flights = spark.createDataFrame([(0, "AA", "X", "Y"), (1, "ZZ", "X", "Y")],
                                    "line_no long, carrier string, origin string, dest string")
    dictionary = fl.category_dictionary(flights.filter("carrier = 'AA'"))
    with pytest.raises(Exception):
        fl.encode_categories(flights, dictionary).collect()


def test_dictionary_keeps_values_exactly(spark):
    flights = spark.createDataFrame(
        [(0, "Q4", "K4R", ""), (1, "q4", "K4R ", "B"), (2, "Q4", "A", "B")],
        "line_no long, carrier string, origin string, dest string")
    got = {(r.feature, r.value): r.code for r in fl.category_dictionary(flights).collect()}
    assert got == {("carrier", "Q4"): 0, ("carrier", "q4"): 1, ("origin", "A"): 0,
                   ("origin", "K4R"): 1, ("origin", "K4R "): 2, ("dest", ""): 0,
                   ("dest", "B"): 1}


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    genres = ["Action|Drama", "drama", "Comedy", ""]
    items = [(i, f"t{i}", genres[i % 4]) for i in range(60)]
    catalog = spark.createDataFrame(items, "item_id int, title string, genres string")
    uf = {u: rng.integers(-4, 5, 3) / 4.0 for u in range(25)}
    vf = {i: rng.integers(-4, 5, 3) / 4.0 for i in range(60)}
    factors = spark.createDataFrame(
        [("user", u, v.tolist()) for u, v in uf.items()]
        + [("item", i, v.tolist()) for i, v in vf.items()],
        "side string, id int, factors array<double>")
    asks = ["drama", "", "com", "ACTION", "zzz"]
    reqs = [(n, int(rng.integers(0, 30)), asks[n % 5]) for n in range(40)]
    requests = spark.createDataFrame(reqs, "request_id long, user_id int, genre string")
    got = {}
    for r in rec.recommend_top_k(requests, catalog, factors, 5, items_per_block=7,
                                 users_per_block=4).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.item_id, r.prediction))
    for request_id, user, genre in reqs:
        if user not in uf:
            assert request_id not in got
            continue
        cands = [i for i, _, g in items if genre.lower() in g.lower()]
        ranked = sorted(cands, key=lambda i: (-float(uf[user] @ vf[i]), i))[:5]
        expected = [(n + 1, i, float(uf[user] @ vf[i])) for n, i in enumerate(ranked)]
        assert sorted(got.get(request_id, [])) == expected

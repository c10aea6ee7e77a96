"""Recommendation jobs over ``rating_lines``, ``catalog_lines`` and ``rec_requests``.

Every function takes the session and the folder holding the tables.  Jobs
that the workflow persists (typed ratings, catalogue, factor tables, tuning
table, best model) write under a new run folder in the shared checkpoint
folder, or under ``out_dir`` when given, and return what they wrote.

The ``*_SQL`` constants state the deterministic results in DuckDB SQL over
the raw tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import id_factor_vector
from tessera.operators import als as als_ops
from tessera.operators import ratings as rt
from tessera.operators import recommend as rec
from tessera.sources import ingest
from tessera.sources.storage import materialize, path_exists, run_dir, write_table
from tessera.sources.tables import read_table

RANK_FORMULA = 8
TOP_K = 5


# ---------------------------------------------------------------- inputs

def ratings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_ratings(read_table(spark, root, "rating_lines"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_catalog(read_table(spark, root, "catalog_lines"))


def splits(spark: SparkSession, root: str) -> DataFrame:
    return rt.split_by_timestamp(ratings(spark, root))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests")


def stand_in_factors(spark: SparkSession, root: str) -> DataFrame:
    return rt.formula_factors(splits(spark, root), RANK_FORMULA)


def typed_splits(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Parse the rating lines once into ``<out>/splits``; later branches read that.

    Jobs that use the ratings in several branches (factor ids, lines to score,
    baselines) would otherwise parse the raw text once per branch.
    """
    return materialize(splits(spark, root), f"{out}/splits")


# ---------------------------------------------------------------- ingestion

def ingest_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse rating lines (failing on any malformed line) and write the typed table."""
    out = out_dir or run_dir(spark, "ratings")
    write_table(ratings(spark, root), f"{out}/ratings")
    return spark.read.schema(ingest.RATINGS).parquet(f"{out}/ratings")


def ingest_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse catalogue lines (failing on a malformed line or repeated id) and write them."""
    out = out_dir or run_dir(spark, "catalog")
    write_table(catalog(spark, root), f"{out}/catalog")
    return spark.read.schema(ingest.CATALOG).parquet(f"{out}/catalog")


# ---------------------------------------------------------------- preparation

def split_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every rating line with its split: train, validation or test by ``ts % 10``."""
    return splits(spark, root)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines per split, all three splits listed."""
    return rt.split_counts(splits(spark, root))


def rating_matrix_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sizes, repeats, density and catalogue coverage of the rating matrix."""
    out = out_dir or run_dir(spark, "rating_matrix_stats")
    return rt.rating_matrix_stats(ratings(spark, root), catalog(spark, root),
                                  stage=lambda df: materialize(df, f"{out}/pairs"))


def rating_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines by days between rating time and landing, to size lateness allowances."""
    return rt.arrival_lag(read_table(spark, root, "rating_lines"), ratings(spark, root))


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of train plus validation and its RMSE on test."""
    return rt.mean_baseline(splits(spark, root))


def distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each genre name in the catalogue and the number of items carrying it."""
    return rec.distinct_genres(catalog(spark, root))


def genre_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of catalogue items each request's genre text matches."""
    return rec.genre_match_counts(requests(spark, root), catalog(spark, root))


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """All rating lines, with titles, of the users named in requests."""
    return rt.user_history(ratings(spark, root), catalog(spark, root), requests(spark, root))


def approx_item_raters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per item (HyperLogLog++, 1% standard error)."""
    return rt.approx_item_raters(ratings(spark, root))


# ---------------------------------------------------------------- stand-in model

def score_pairs_formula(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the formula model for distinct test pairs it knows."""
    s = typed_splits(spark, root, out_dir or run_dir(spark, "score_pairs_formula"))
    test_pairs = s.filter(F.col("split") == "test")
    return rt.score_pairs(test_pairs, rt.formula_factors(s, RANK_FORMULA), RANK_FORMULA)


def join_predictions_formula(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each scorable test line with the formula model's prediction."""
    s = typed_splits(spark, root, out_dir or run_dir(spark, "join_predictions_formula"))
    return rt.join_predictions(s, rt.formula_factors(s, RANK_FORMULA), "test", RANK_FORMULA)


def rmse_formula(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validation and test RMSE of the formula model over the lines it can score."""
    s = typed_splits(spark, root, out_dir or run_dir(spark, "rmse_formula"))
    return rt.rmse_by_split(s, rt.formula_factors(s, RANK_FORMULA), rank=RANK_FORMULA)


def baseline_improvement_formula(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Percent by which the formula model's test RMSE beats the mean baseline."""
    s = typed_splits(spark, root, out_dir or run_dir(spark, "baseline_improvement_formula"))
    out = rt.baseline_improvement(s, rt.formula_factors(s, RANK_FORMULA), RANK_FORMULA)
    return out.select("model_rmse", "baseline_rmse", "improvement_pct")


def _stage(spark: SparkSession, out: str | None, job: str):
    base = out or run_dir(spark, job)
    return lambda df: materialize(df, f"{base}/candidates")


def recommend_formula(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top 5 items of the requested genre per request, by the formula model."""
    out = out_dir or run_dir(spark, "recommend_formula")
    s = typed_splits(spark, root, out)
    return rec.recommend_top_k(requests(spark, root), catalog(spark, root),
                               rt.formula_factors(s, RANK_FORMULA), TOP_K, RANK_FORMULA,
                               stage=_stage(spark, out, "recommend_formula"))


def recommend_all_users_formula(spark: SparkSession, root: str,
                                out_dir: str | None = None) -> DataFrame:
    """Top 5 catalogue items of any genre for every user in train, by the formula model."""
    out = out_dir or run_dir(spark, "recommend_all_users_formula")
    s = typed_splits(spark, root, out)
    return rec.recommend_all_users(rt.formula_factors(s, RANK_FORMULA), catalog(spark, root),
                                   TOP_K, stage=_stage(spark, out, "recommend_all_users"))


def als_fixed_start(spark: SparkSession, root: str, rank: int = RANK_FORMULA,
                    lam: float = 0.1, sweeps: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """Ten ALS sweeps on the train split from the formula item factors."""
    out = out_dir or run_dir(spark, "als_fixed_start")
    train = materialize(
        splits(spark, root).filter(F.col("split") == "train")
        .select("user_id", "item_id", "rating"), f"{out}/train")
    start = train.select("item_id").distinct().select(
        "item_id", id_factor_vector(F.col("item_id"), rank).alias("factors"))

    def checkpoint(df, name):
        return materialize(df, f"{out}/{name}")

    return als_ops.als_sweeps(train, start, rank, lam, sweeps, checkpoint)


# ---------------------------------------------------------------- trained model

def _train_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the split ratings once; every fit and evaluation reads that table."""
    return typed_splits(spark, root, out)


def fit_als(spark: SparkSession, root: str, rank: int = 8, reg_param: float = 0.1,
            max_iter: int = 10, out_dir: str | None = None) -> DataFrame:
    """Train ALS on the train split and store the user and item factor tables."""
    out = out_dir or run_dir(spark, "fit_als")
    s = _train_table(spark, root, out)
    model = als_ops.fit_als(s.filter(F.col("split") == "train"), rank, reg_param, max_iter)
    factors = als_ops.factor_table(model)
    write_table(factors.filter(F.col("side") == "user"), f"{out}/factors/side=user")
    write_table(factors.filter(F.col("side") == "item"), f"{out}/factors/side=item")
    return spark.read.parquet(f"{out}/factors").select("side", "id", "factors")


def tune(spark: SparkSession, s: DataFrame, out: str, grid=als_ops.GRID, max_iter: int = 10,
         parallelism: int = 4):
    """Fit every grid point on train, score validation, write the tuning table.

    Grid points are independent Spark jobs on the same materialised input, so
    up to ``parallelism`` of them run at once.  Returns the tuning table, the
    best grid index (lowest validation RMSE, lower index on a tie) and the
    factor tables by index.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    train = s.filter(F.col("split") == "train")

    def fit_and_score(idx: int):
        rank, reg = grid[idx]
        model = als_ops.fit_als(train, rank, reg, max_iter)
        path = f"{out}/grid/{idx}/factors"
        write_table(als_ops.factor_table(model), path)
        factors = spark.read.parquet(path)
        score = rt.rmse_by_split(s, factors, ("validation",), rank).first()
        row = (idx, rank, float(reg), max_iter, score["rmse"], int(score["scored_rows"]))
        return row, (factors, model, rank)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        task = inheritable_thread_target(spark)(fit_and_score)
        results = list(pool.map(task, range(len(grid))))
    rows = [r for r, _ in results]
    tables = {r[0]: t for r, t in results}
    ranked = sorted(rows, key=lambda r: (r[4] is None, r[4] if r[4] is not None else 0.0, r[0]))
    best = ranked[0][0]
    table = spark.createDataFrame(
        [r + (r[0] == best,) for r in rows],
        "grid_index int, rank int, reg_param double, max_iter int, validation_rmse double, "
        "scored_rows long, is_best boolean")
    write_table(table.coalesce(1), f"{out}/tuning")
    return spark.read.parquet(f"{out}/tuning"), best, tables


def tune_als(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validation RMSE of every ALS grid point; the best one is marked."""
    out = out_dir or run_dir(spark, "tune_als")
    table, _, _ = tune(spark, _train_table(spark, root, out), out)
    return table


def recommend_top5(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top 5 items of the requested genre per request, by the best tuned ALS model."""
    out = out_dir or run_dir(spark, "recommend_top5")
    s = _train_table(spark, root, out)
    _, best, tables = tune(spark, s, out)
    factors, _, rank = tables[best]
    return rec.recommend_top_k(requests(spark, root), catalog(spark, root), factors,
                               TOP_K, rank, stage=_stage(spark, out, "recommend_top5"))


def save_best_recommender(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the best tuned model; an existing path is refused.

    Returns the stored model's factor tables read back through ``ALSModel.load``.
    """
    from pyspark.ml.recommendation import ALSModel

    out = run_dir(spark, "save_best_recommender")
    target = path or f"{out}/best_model"
    if path_exists(spark, target):
        raise FileExistsError(f"refusing to overwrite {target}")
    s = _train_table(spark, root, out)
    _, best, tables = tune(spark, s, out)
    _, model, _ = tables[best]
    model.write().save(target)
    return als_ops.factor_table(ALSModel.load(target))


def recommendation_run(spark: SparkSession, root: str, out_dir: str | None = None,
                       grid=als_ops.GRID, max_iter: int = 10, k: int = TOP_K) -> DataFrame:
    """The whole recommender job, returning its one-row summary.

    Parses catalogue and ratings (failing on malformed lines), splits by
    timestamp digit, fits and scores every grid point on a fixed validation
    split, tests the winner against the mean baseline and writes the
    top-``k`` recommendations per request to ``<out>/recommendations``.
    """
    out = out_dir or run_dir(spark, "recommendation_run")
    items = materialize(catalog(spark, root), f"{out}/catalog")
    s = _train_table(spark, root, out)
    tuning, best, tables = tune(spark, s, out, grid, max_iter)
    factors, _, rank = tables[best]
    recs = rec.recommend_top_k(requests(spark, root), items, factors, k, rank,
                               stage=_stage(spark, out, "recommendation_run"))
    write_table(recs, f"{out}/recommendations")
    summary = rt.baseline_improvement(s, factors, rank)
    best_row = tuning.filter(F.col("is_best")).select(
        F.col("rank").alias("best_rank"), F.col("reg_param").alias("best_reg_param"),
        F.col("max_iter").alias("best_max_iter"), "validation_rmse")
    fields = (("model_rmse", "test_rmse"), ("test_scored_rows", "test_scored_rows"),
              ("test_rows", "test_rows"), ("mean_rating", "mean_rating"),
              ("baseline_rmse", "baseline_rmse"), ("improvement_pct", "improvement_pct"))
    test = summary.select(F.struct(*[c for c, _ in fields])).scalar()
    row = best_row.select("*", *[test[c].alias(a) for c, a in fields])
    write_table(row.coalesce(1), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def recommend_from_model(spark: SparkSession, path: str, items: DataFrame, wanted: DataFrame, k: int = TOP_K,
                         out_dir: str | None = None) -> DataFrame:
    """Top ``k`` items per request by the model stored at ``path``, without ratings or training."""
    from pyspark.ml.recommendation import ALSModel

    out = out_dir or run_dir(spark, "recommend_from_model")
    model = ALSModel.load(path)
    factors = materialize(als_ops.factor_table(model), f"{out}/factors")
    return rec.recommend_top_k(wanted, items, factors, k, model.rank, stage=_stage(spark, out, "recommend_from_model"))


def recommend_from_saved_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the best tuned recommender, then answer the requests from the stored model alone."""
    path = path or f"{run_dir(spark, 'saved_recommender')}/model"
    save_best_recommender(spark, root, path)
    return recommend_from_model(spark, path, catalog(spark, root), requests(spark, root))


def similar_items(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """For every rated item the ``k`` items whose raters overlap most with its own, with titles."""
    out = out_dir or run_dir(spark, "similar_items")
    similar = rec.most_similar_items(ratings(spark, root), k, stage=lambda df: materialize(df, f"{out}/rated"))
    titles = catalog(spark, root).select(F.col("item_id").alias("similar_item_id"), F.col("title").alias("similar_title"))
    return similar.join(titles, "similar_item_id", "left").select(
        "item_id", "rank", "similar_item_id", "similar_title", "common", "similarity")


CUTOFFS = (date(2025, 7, 1), date(2025, 10, 1), date(2026, 1, 1), date(2026, 4, 1))


def recommender_backtest(spark: SparkSession, root: str, cutoffs: tuple[date, ...] = CUTOFFS, rank: int = 8,
                         reg_param: float = 0.1, max_iter: int = 10, out_dir: str | None = None) -> DataFrame:
    """The recommender at past dates: trained on what had landed, tested on the next three months' lines.

    The lines are parsed once for all ``cutoffs``, each at midnight UTC.
    """
    out = out_dir or run_dir(spark, "recommender_backtest")
    lines = materialize(ingest.parse_ratings(read_table(spark, root, "rating_lines"), ("received_at",)), f"{out}/ratings")
    result = None
    for day in cutoffs:
        start, end = (F.lit(f"{d} 00:00:00 UTC").cast("timestamp") for d in (day, three_months_after(day)))
        split = F.when(F.col("received_at") < start, "train").when(F.col("received_at") < end, "test")
        parts = lines.withColumn("split", split).where("split is not null")
        train = parts.where("split = 'train'")
        factors = spark.createDataFrame([], "side string, id int, factors array<double>")
        if not train.isEmpty():
            factors = materialize(als_ops.factor_table(als_ops.fit_als(train, rank, reg_param, max_iter)),
                                  f"{out}/factors/{day}")
        row = rt.baseline_improvement(parts, factors, rank).select(
            F.lit(day).alias("cutoff"), F.col("fit_rows").alias("train_rows"), "test_rows",
            F.col("test_scored_rows").alias("scored_rows"), "model_rmse", "baseline_rmse", "improvement_pct")
        result = row if result is None else result.unionByName(row)
    return materialize(result, f"{out}/summary")


def three_months_after(day: date) -> date:
    """The same day three calendar months later, or that month's last day if it has no such day."""
    year, month = day.year + (day.month + 2) // 12, (day.month + 2) % 12 + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


# ---------------------------------------------------------------- upsert

def upsert_latest_ratings(spark: SparkSession, root: str, out_dir: str | None = None,
                          files_per_merge: int | None = None,
                          compact_every: int = 16) -> DataFrame:
    """Keep one current rating per (user, item), merging landing files in arrival order.

    Layout under ``out``: ``state/<version>-<id>`` holds, for merge n, the
    latest line per pair among the files it merged (a delta), or the whole
    table when the merge was a compaction; ``merged_files`` records each
    merged file with its version, folder and whether that version is a full
    table.  The log row is written after its folder, so it is the commit
    record: a folder without one (a crash mid-merge) is ignored and never
    reused, and a rerun resumes at the first unmerged file, ordered by
    smallest line number.

    A merge therefore costs the size of the new files, not of the table.
    The current table is the latest line per pair over the last full version
    and the deltas after it; every ``compact_every`` merges it is written out
    as a new full version so reads stay short.  Merging a file again changes
    nothing: the latest line per pair is the same.
    """
    import uuid

    out = out_dir or run_dir(spark, "upsert_latest_ratings")
    lines = read_table(spark, root, "rating_lines")
    arrivals = (lines.groupBy("source_file").agg(F.min("line_no").alias("first_line_no"))
                .orderBy("first_line_no", "source_file").collect())
    log_path = f"{out}/merged_files"
    log_schema = "source_file string, version long, folder string, full boolean"
    done, committed = set(), {}
    if path_exists(spark, log_path):
        log = spark.read.schema(log_schema).parquet(log_path)
        for r in log.collect():
            done.add(r["source_file"])
            committed[r["version"]] = (r["folder"], r["full"])

    def current() -> DataFrame | None:
        if not committed:
            return None
        fulls = [v for v, (_, full) in committed.items() if full]
        base = max(fulls) if fulls else min(committed)
        paths = [committed[v][0] for v in sorted(committed) if v >= base]
        return rt.latest_per_pair(spark.read.schema(ingest.RATINGS).parquet(*paths))

    pending = [r["source_file"] for r in arrivals if r["source_file"] not in done]
    step = files_per_merge or max(1, len(pending))
    version = max(committed or [0])
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        version += 1
        if len(chunk) <= 1000:
            new_lines = lines.filter(F.col("source_file").isin(chunk))
        else:
            files = spark.createDataFrame([(f,) for f in chunk], "source_file string")
            new_lines = lines.join(F.broadcast(files), "source_file", "left_semi")
        delta = rt.latest_per_pair(ingest.parse_ratings(new_lines))
        full = version % compact_every == 0
        table = delta
        if full and committed:
            table = rt.latest_per_pair(current().unionByName(delta))
        folder = f"{out}/state/{version:06d}-{uuid.uuid4().hex[:8]}"
        write_table(table.select(*ingest.RATINGS.fieldNames()), folder)
        entries = spark.createDataFrame([(f, version, folder, full) for f in chunk], log_schema)
        write_table(entries.coalesce(1), log_path, mode="append")
        committed[version] = (folder, full)
    result = current()
    if result is None:
        return spark.createDataFrame([], "user_id int, item_id int, rating double, ts long, "
                                         "line_no long")
    return result.select("user_id", "item_id", "rating", "ts", "line_no")


# ---------------------------------------------------------------- expected results in SQL

RATINGS_CTE = """
ratings AS (
  SELECT line_no, CAST(p[1] AS INTEGER) AS user_id, CAST(p[2] AS INTEGER) AS item_id,
         CAST(p[3] AS DOUBLE) AS rating, CAST(array_to_string(p[4:], '::') AS BIGINT) AS ts
  FROM (SELECT line_no, string_split(value, '::') AS p FROM rating_lines)
),
splits AS (
  SELECT *, CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation'
                 ELSE 'test' END AS split
  FROM ratings
)"""

CATALOG_CTE = """
catalog AS (
  SELECT CAST(p[1] AS INTEGER) AS item_id, p[2] AS title, array_to_string(p[3:], '::') AS genres
  FROM (SELECT string_split(value, '::') AS p FROM catalog_lines)
)"""


def _duck_factor(col: str, j: int) -> str:
    return f"(((({col}::BIGINT * 2654435761) % 4294967296) // {11 ** j}) % 11 - 5) / 4.0"


def _duck_dot(u: str, v: str, rank: int = RANK_FORMULA) -> str:
    return " + ".join(f"{_duck_factor(u, j)} * {_duck_factor(v, j)}" for j in range(rank))


KNOWN_CTE = """
known_users AS (SELECT DISTINCT user_id FROM splits WHERE split = 'train'),
known_items AS (SELECT DISTINCT item_id FROM splits WHERE split = 'train')"""

SPLIT_BY_TIMESTAMP_SQL = f"WITH {RATINGS_CTE} SELECT line_no, user_id, item_id, rating, ts, split FROM splits"

INGEST_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT line_no, user_id, item_id, rating, ts FROM ratings"

INGEST_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT item_id, title, genres FROM catalog"

SPLIT_COUNTS_SQL = f"""WITH {RATINGS_CTE}
SELECT s.split, count(x.split) AS rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN splits x ON x.split = s.split
GROUP BY s.split"""

MEAN_BASELINE_SQL = f"""WITH {RATINGS_CTE},
m AS (SELECT count(*) AS fit_rows, avg(rating) AS mean_rating FROM splits
      WHERE split IN ('train', 'validation'))
SELECT m.fit_rows, m.mean_rating, count(t.rating) AS test_rows,
       sqrt(avg((m.mean_rating - t.rating) ^ 2)) AS baseline_rmse
FROM m LEFT JOIN (SELECT rating FROM splits WHERE split = 'test') t ON true
GROUP BY m.fit_rows, m.mean_rating"""

RATING_MATRIX_STATS_SQL = f"""WITH {RATINGS_CTE}, {CATALOG_CTE},
u AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id)
SELECT (SELECT count(*) FROM ratings) AS lines,
       (SELECT count(DISTINCT user_id) FROM ratings) AS users,
       (SELECT count(DISTINCT item_id) FROM ratings) AS items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS distinct_pairs,
       (SELECT count(*) FROM ratings)
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS repeated_pair_rows,
       (SELECT count(*) FROM ratings)
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)) AS duplicate_lines,
       (SELECT count(DISTINCT item_id) FROM ratings
         WHERE item_id NOT IN (SELECT item_id FROM catalog)) AS missing_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))::DOUBLE
         / ((SELECT count(DISTINCT user_id) FROM ratings)::DOUBLE
            * (SELECT count(DISTINCT item_id) FROM ratings)) AS density,
       (SELECT max(n) FROM u)::DOUBLE / (SELECT count(*) FROM ratings) AS hot_user_share"""

DISTINCT_GENRES_SQL = f"""WITH {CATALOG_CTE}
SELECT g AS genre, count(DISTINCT item_id) AS items
FROM (SELECT item_id, unnest(string_split(genres, '|')) AS g FROM catalog)
GROUP BY g"""

GENRE_MATCH_COUNTS_SQL = f"""WITH {CATALOG_CTE}
SELECT r.request_id, count(c.item_id) AS matches
FROM rec_requests r LEFT JOIN catalog c ON contains(lower(c.genres), lower(r.genre))
GROUP BY r.request_id"""

USER_HISTORY_SQL = f"""WITH {RATINGS_CTE}, {CATALOG_CTE}
SELECT r.user_id, r.line_no, r.item_id, c.title, r.rating
FROM ratings r LEFT JOIN catalog c ON c.item_id = r.item_id
WHERE r.user_id IN (SELECT user_id FROM rec_requests)"""

SCORE_PAIRS_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {KNOWN_CTE}
SELECT user_id, item_id, {_duck_dot('user_id', 'item_id')} AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM splits WHERE split = 'test')
WHERE user_id IN (SELECT user_id FROM known_users) AND item_id IN (SELECT item_id FROM known_items)"""

JOIN_PREDICTIONS_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {KNOWN_CTE}
SELECT line_no, user_id, item_id, rating, {_duck_dot('user_id', 'item_id')} AS prediction
FROM splits
WHERE split = 'test' AND user_id IN (SELECT user_id FROM known_users)
  AND item_id IN (SELECT item_id FROM known_items)"""

RMSE_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {KNOWN_CTE},
lines AS (
  SELECT split, rating,
         CASE WHEN user_id IN (SELECT user_id FROM known_users)
               AND item_id IN (SELECT item_id FROM known_items)
              THEN {_duck_dot('user_id', 'item_id')} END AS prediction
  FROM splits)
SELECT s.split, count(l.split) AS rows, count(l.prediction) AS scored_rows,
       sqrt(avg((l.prediction - l.rating) ^ 2)) AS rmse
FROM (VALUES ('validation'), ('test')) s(split) LEFT JOIN lines l ON l.split = s.split
GROUP BY s.split"""

BASELINE_IMPROVEMENT_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {KNOWN_CTE},
model AS (
  SELECT sqrt(avg(({_duck_dot('user_id', 'item_id')} - rating) ^ 2)) AS model_rmse
  FROM splits WHERE split = 'test' AND user_id IN (SELECT user_id FROM known_users)
    AND item_id IN (SELECT item_id FROM known_items)),
m AS (SELECT avg(rating) AS mean_rating FROM splits WHERE split IN ('train', 'validation')),
base AS (SELECT sqrt(avg((m.mean_rating - s.rating) ^ 2)) AS baseline_rmse
         FROM splits s, m WHERE s.split = 'test')
SELECT model_rmse, baseline_rmse,
       CASE WHEN baseline_rmse <> 0
            THEN (baseline_rmse - model_rmse) / baseline_rmse * 100 END AS improvement_pct
FROM model, base"""

RECOMMEND_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {CATALOG_CTE}, {KNOWN_CTE},
cand AS (
  SELECT r.request_id, c.item_id, c.title, {_duck_dot('r.user_id', 'c.item_id')} AS prediction
  FROM rec_requests r JOIN catalog c ON contains(lower(c.genres), lower(r.genre))
  WHERE r.user_id IN (SELECT user_id FROM known_users)
    AND c.item_id IN (SELECT item_id FROM known_items)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY prediction DESC, item_id) AS rank
  FROM cand)
SELECT request_id, CAST(rank AS INTEGER) AS rank, item_id, title, prediction
FROM ranked WHERE rank <= 5"""

UPSERT_LATEST_RATINGS_SQL = f"""WITH {RATINGS_CTE}
SELECT user_id, item_id, rating, ts, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, line_no DESC) AS rn
  FROM ratings) WHERE rn = 1"""

RATING_ARRIVAL_LAG_SQL = f"""WITH {RATINGS_CTE},
lagged AS (
  SELECT CAST(floor((epoch(l.received_at) - r.ts) / 86400) AS BIGINT) AS d
  FROM ratings r JOIN rating_lines l ON l.line_no = r.line_no)
SELECT CASE WHEN d < 0 THEN 'lands before its time' WHEN d = 0 THEN 'same day'
            WHEN d <= 2 THEN '1-2 days' WHEN d <= 7 THEN '3-7 days' WHEN d <= 30 THEN '8-30 days'
            WHEN d <= 60 THEN '31-60 days' ELSE 'over 60 days' END AS lag,
       count(*) AS lines, min(d) AS first_days, max(d) AS last_days
FROM lagged GROUP BY 1"""

RECOMMEND_ALL_USERS_FORMULA_SQL = f"""WITH {RATINGS_CTE}, {CATALOG_CTE}, {KNOWN_CTE},
cand AS (
  SELECT u.user_id, c.item_id, c.title, {_duck_dot('u.user_id', 'c.item_id')} AS prediction
  FROM known_users u CROSS JOIN catalog c
  WHERE c.item_id IN (SELECT item_id FROM known_items)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS rank
  FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, title, prediction
FROM ranked WHERE rank <= 5"""

SIMILAR_ITEMS_SQL = """
WITH rated AS (SELECT DISTINCT split_part(value, '::', 1)::INT AS u, split_part(value, '::', 2)::INT AS i FROM rating_lines),
raters AS (SELECT i, count(*) AS n FROM rated GROUP BY i),
common AS (SELECT a.i AS x, b.i AS y, count(*) AS c FROM rated a JOIN rated b ON a.u = b.u AND a.i <> b.i GROUP BY 1, 2),
ranked AS (
  SELECT x, y, c, c::DOUBLE / (p.n + q.n - c) AS s,
         row_number() OVER (PARTITION BY x ORDER BY c::DOUBLE / (p.n + q.n - c) DESC, c DESC, y) AS r
  FROM common JOIN raters p ON p.i = x JOIN raters q ON q.i = y
)
SELECT x AS item_id, CAST(r AS INT) AS rank, y AS similar_item_id, t.title AS similar_title, c AS common, s AS similarity
FROM ranked LEFT JOIN (
  SELECT split_part(value, '::', 1)::INT AS i, split_part(value, '::', 2) AS title FROM catalog_lines) t ON t.i = y
WHERE r <= 5
"""

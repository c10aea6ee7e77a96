"""Flight-delay jobs over the ``flight_lines`` table.

Each function takes the session and the folder holding the tables.  The
``*_SQL`` constants state the deterministic results in DuckDB SQL over the raw
table; the tests compare the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as fl
from tessera.operators import linalg
from tessera.sources import ingest
from tessera.sources.storage import materialize, run_dir, write_table
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

THRESHOLD = 40.0
KEEP_ON_TIME = 0.15
TRAIN_SHARE = 0.7


def flagged(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flag_flights(read_table(spark, root, "flight_lines"))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return ingest.valid_flights(flagged(spark, root))


def ingest_flights(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Type the valid flight lines and quarantine the rest, in one pass.

    Writes ``<out>/flights`` partitioned by ``status``: ``status=valid`` holds
    the typed flights, ``status=bad`` the quarantined raw lines.  Returns the
    typed flights.
    """
    out = out_dir or run_dir(spark, "ingest_flights")
    write_table(ingest.split_flights_for_write(flagged(spark, root)), f"{out}/flights",
                partition_by=["status"])
    good, _ = ingest.read_flight_outcomes(spark, f"{out}/flights")
    return good


def flight_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and bad flight lines and the bad share."""
    return fl.ingest_report(flagged(spark, root))


def flight_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and bad flight lines per landing file."""
    return fl.report_by_file(flagged(spark, root))


def flight_bad_line_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Bad flight lines counted by the first rule they break, to direct fixes upstream."""
    return fl.bad_line_reasons(flagged(spark, root))


def delay_label(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Each valid flight labelled delayed (1.0) when its delay exceeds the threshold."""
    return fl.delay_label(valid(spark, root), threshold).select("line_no", "dep_delay", "label")


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Codes of carrier, origin and destination values over all valid flights."""
    return fl.category_dictionary(valid(spark, root))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each valid flight's carrier, origin and destination codes."""
    flights = valid(spark, root)
    return fl.encode_categories(flights, fl.category_dictionary(flights)).select(
        "line_no", "carrier_code", "origin_code", "dest_code")


def categorical_arities(spark: SparkSession, root: str) -> DataFrame:
    """Which tree features are unordered and how many values each takes."""
    return fl.categorical_arities(fl.category_dictionary(valid(spark, root)))


def features(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    flights = valid(spark, root)
    return fl.flight_features(flights, fl.category_dictionary(flights), threshold)


def flight_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled eight-feature vectors of every valid flight."""
    return features(spark, root)


def downsample_on_time(spark: SparkSession, root: str) -> DataFrame:
    """Every delayed flight and a reproducible 15% of on-time ones."""
    return fl.downsample_class(features(spark, root), 0.0, KEEP_ON_TIME)


def train_test_split_flights(spark: SparkSession, root: str) -> DataFrame:
    """The rebalanced flights split 70/30 by a salted hash of the line key."""
    return fl.train_test_split(fl.downsample_class(features(spark, root), 0.0, KEEP_ON_TIME),
                               TRAIN_SHARE)


def prepared(spark: SparkSession, root: str, out: str):
    """Materialised split features and the arities; every later step reads these."""
    flights = valid(spark, root)
    dictionary = materialize(fl.category_dictionary(flights), f"{out}/dictionary")
    feats = fl.flight_features(flights, dictionary)
    split = materialize(fl.train_test_split(
        fl.downsample_class(feats, 0.0, KEEP_ON_TIME), TRAIN_SHARE), f"{out}/split")
    arities = fl.arities_from_table(fl.categorical_arities(dictionary))
    return dictionary, split, arities


def _fit(spark: SparkSession, root: str, out: str, impurity: str, depth: int, bins: int):
    dictionary, split, arities = prepared(spark, root, out)
    model = fl.fit_tree(split.filter(F.col("split") == "train"), arities, impurity, depth, bins)
    model.write().save(f"{out}/model")
    return model, split, arities, dictionary


def fit_delay_tree(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train the depth-3 gini tree, store it, and return its node table."""
    out = out_dir or run_dir(spark, "fit_delay_tree")
    _fit(spark, root, out, "gini", 3, 500)
    return fl.node_table(spark, f"{out}/model")


def fit_delay_tree_deep(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train the entropy, depth-9, 7000-bin variant and return its node table."""
    out = out_dir or run_dir(spark, "fit_delay_tree_deep")
    _fit(spark, root, out, "entropy", 9, 7000)
    return fl.node_table(spark, f"{out}/model")


def predict_delay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predicted class of each test flight by the stored tree."""
    out = out_dir or run_dir(spark, "predict_delay")
    model, split, arities, _ = _fit(spark, root, out, "gini", 3, 500)
    return fl.predict(model, split.filter(F.col("split") == "test"), arities)


def describe_tree(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The trained tree's splits and leaves as text lines with feature names."""
    out = out_dir or run_dir(spark, "describe_tree")
    model, _, _, _ = _fit(spark, root, out, "gini", 3, 500)
    return fl.describe_tree(spark, model)


def delay_error_rate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Share of test flights the tree misclassifies."""
    return fl.error_rate(predict_delay(spark, root, out_dir))


def rule_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Error rate of the fixed rule ``sched_dep > 1800.5`` over all valid flights."""
    return fl.error_rate(fl.rule_predictions(features(spark, root)), "rows")


def delay_tree_run(spark: SparkSession, root: str, out_dir: str | None = None,
                   impurity: str = "gini", max_depth: int = 3, max_bins: int = 500,
                   threshold: float = THRESHOLD, keep: float = KEEP_ON_TIME,
                   train_share: float = TRAIN_SHARE) -> DataFrame:
    """The whole delay job, returning its one-row summary.

    Ingests (typed table and quarantine in one pass), reports bad lines,
    builds the dictionaries over all valid rows, rebalances, splits, trains,
    writes the model and its printed form, and scores the test part.
    """
    out = out_dir or run_dir(spark, "delay_tree_run")
    lines = read_table(spark, root, "flight_lines")
    write_table(ingest.split_flights_for_write(ingest.flag_flights(lines)),
                f"{out}/flights", partition_by=["status"])
    flights, _ = ingest.read_flight_outcomes(spark, f"{out}/flights")
    both = spark.read.parquet(f"{out}/flights")
    report = both.agg(F.count(F.lit(1)).alias("total_lines"),
                      F.count_if(F.col("status") == "valid").alias("valid_lines"))
    report = fl.with_bad_share(report)
    dictionary = materialize(fl.category_dictionary(flights), f"{out}/dictionary")
    feats = fl.flight_features(flights, dictionary, threshold)
    split = materialize(fl.train_test_split(fl.downsample_class(feats, 0.0, keep), train_share),
                        f"{out}/split")
    arities = fl.arities_from_table(fl.categorical_arities(dictionary))
    model = fl.fit_tree(split.filter(F.col("split") == "train"), arities, impurity,
                        max_depth, max_bins)
    model.write().save(f"{out}/model")
    write_table(fl.describe_tree(spark, model).coalesce(1), f"{out}/tree_text")
    errors = fl.error_rate(fl.predict(model, split.filter(F.col("split") == "test"), arities))
    sizes = dictionary.agg(*[F.count_if(F.col("feature") == f).cast("int").alias(f)
                             for f in fl.CATEGORY_COLUMNS])
    n = sizes.select(F.struct(*fl.CATEGORY_COLUMNS)).scalar()
    e = errors.select(F.struct("test_rows", "wrong_rows", "error_rate")).scalar()
    row = report.select(
        "*", n["carrier"].alias("carriers"), n["origin"].alias("origins"),
        n["dest"].alias("dests"), e["test_rows"].alias("test_rows"),
        e["wrong_rows"].alias("wrong_rows"), e["error_rate"].alias("error_rate"))
    write_table(row.coalesce(1), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def store_delay_model(spark: SparkSession, root: str, path: str, last_day: int = 24) -> None:
    """Train on flights up to ``last_day`` of the month; store tree and dictionaries under ``path``."""
    flights = valid(spark, root).where(F.col("day_of_month") <= last_day)
    dictionary = materialize(fl.category_dictionary(flights), f"{path}/dictionary")
    rows = fl.downsample_class(fl.flight_features(flights, dictionary), 0.0, KEEP_ON_TIME)
    train = materialize(fl.train_test_split(rows, TRAIN_SHARE).where("split = 'train'"), f"{path}/train")
    model = fl.fit_tree(train, fl.arities_from_table(fl.categorical_arities(dictionary)))
    model.write().save(f"{path}/model")


def score_flights(spark: SparkSession, path: str, flights: DataFrame) -> DataFrame:
    """Predictions for ``flights`` by the tree stored under ``path``; trains nothing, drops no flight."""
    model = DecisionTreeClassificationModel.load(f"{path}/model")
    return fl.score_unseen(model, spark.read.parquet(f"{path}/dictionary"), flights)


def score_new_flights(spark: SparkSession, root: str, last_day: int = 24, out_dir: str | None = None) -> DataFrame:
    """Delay predictions for the rest of the month by a tree stored after ``last_day``."""
    path = out_dir or run_dir(spark, "score_new_flights")
    store_delay_model(spark, root, path, last_day)
    return score_flights(spark, path, valid(spark, root).where(F.col("day_of_month") > last_day))


def arrival_delay_regression(spark: SparkSession, root: str, lam: float = 0.0) -> DataFrame:
    """How departure delay, scheduled time and distance add up to the arrival delay."""
    fit = linalg.fit_columns(valid(spark, root), "arr_delay", ["dep_delay", "sched_elapsed", "distance"], lam)
    log.info("arrival delay: %d flights used, %d left out", fit.used_rows, fit.omitted_rows)
    return fit.frame(spark)


# ---------------------------------------------------------------- expected results in SQL

def _duck_int(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END)"


def _duck_dec(f: str) -> str:
    return (f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END)")


_DEC = {"sched_dep": 10, "actual_dep": 11, "dep_delay": 12, "sched_arr": 13, "actual_arr": 14,
        "arr_delay": 15, "sched_elapsed": 16}

FLIGHTS_CTE = f"""
typed AS (
  SELECT line_no, source_file, value, len(p) AS n,
         {_duck_int('p[1]')} AS day_of_month, {_duck_int('p[2]')} AS day_of_week,
         p[3] AS carrier, p[4] AS tail_number, {_duck_int('p[5]')} AS flight_number,
         p[6] AS origin_id, p[7] AS origin, p[8] AS dest_id, p[9] AS dest,
         {', '.join(f"{_duck_dec(f'p[{i}]')} AS {name}" for name, i in _DEC.items())},
         {_duck_int('p[17]')} AS distance
  FROM (SELECT line_no, source_file, value, string_split(value, ',') AS p FROM flight_lines)
),
flagged AS (
  SELECT *, coalesce(n >= 17 AND day_of_month BETWEEN 1 AND 31 AND day_of_week BETWEEN 1 AND 7
         AND flight_number IS NOT NULL AND distance IS NOT NULL
         AND {' AND '.join(f'{name} IS NOT NULL' for name in _DEC)}, false) AS is_valid
  FROM typed
),
flights AS (SELECT * FROM flagged WHERE is_valid),
dictionary AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'carrier' AS feature, carrier AS value FROM flights
        UNION SELECT DISTINCT 'origin', origin FROM flights
        UNION SELECT DISTINCT 'dest', dest FROM flights)
),
features AS (
  SELECT f.line_no, CASE WHEN f.dep_delay > 40 THEN 1.0 ELSE 0.0 END AS label,
         [f.day_of_month - 1.0, f.day_of_week - 1.0, f.sched_dep, f.sched_arr, c.code::DOUBLE,
          f.sched_elapsed, o.code::DOUBLE, d.code::DOUBLE] AS features
  FROM flights f
  JOIN dictionary c ON c.feature = 'carrier' AND c.value = f.carrier
  JOIN dictionary o ON o.feature = 'origin' AND o.value = f.origin
  JOIN dictionary d ON d.feature = 'dest' AND d.value = f.dest
)"""


def _duck_unit(salt: str, key: str) -> str:
    return f"(('0x' || substr(md5('{salt}:' || {key}::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"


FLIGHT_COLUMNS_SQL = ", ".join(ingest.FLIGHT_COLUMNS)

INGEST_FLIGHTS_SQL = f"WITH {FLIGHTS_CTE} SELECT {FLIGHT_COLUMNS_SQL} FROM flights"

FLIGHT_INGEST_REPORT_SQL = f"""WITH {FLIGHTS_CTE}
SELECT count(*) AS total_lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS bad_lines,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT is_valid) * 100.0 / count(*) END AS bad_pct
FROM flagged"""

FLIGHT_REPORT_BY_FILE_SQL = f"""WITH {FLIGHTS_CTE}
SELECT source_file, count(*) AS total_lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS bad_lines,
       count(*) FILTER (WHERE NOT is_valid) * 100.0 / count(*) AS bad_pct
FROM flagged GROUP BY source_file"""

DELAY_LABEL_SQL = f"""WITH {FLIGHTS_CTE}
SELECT line_no, dep_delay, CASE WHEN dep_delay > 40 THEN 1.0 ELSE 0.0 END AS label FROM flights"""

CATEGORY_DICTIONARY_SQL = f"WITH {FLIGHTS_CTE} SELECT feature, value, code FROM dictionary"

ENCODE_CATEGORIES_SQL = f"""WITH {FLIGHTS_CTE}
SELECT f.line_no, c.code AS carrier_code, o.code AS origin_code, d.code AS dest_code
FROM flights f
JOIN dictionary c ON c.feature = 'carrier' AND c.value = f.carrier
JOIN dictionary o ON o.feature = 'origin' AND o.value = f.origin
JOIN dictionary d ON d.feature = 'dest' AND d.value = f.dest"""

CATEGORICAL_ARITIES_SQL = f"""WITH {FLIGHTS_CTE}
SELECT 0 AS feature_index, 'day_of_month' AS feature, 31 AS arity
UNION ALL SELECT 1, 'day_of_week', 7
UNION ALL SELECT CASE feature WHEN 'carrier' THEN 4 WHEN 'origin' THEN 6 ELSE 7 END,
                 feature, CAST(count(*) AS INTEGER) FROM dictionary GROUP BY feature"""

FLIGHT_FEATURES_SQL = f"WITH {FLIGHTS_CTE} SELECT line_no, label, features FROM features"

DOWNSAMPLE_ON_TIME_SQL = f"""WITH {FLIGHTS_CTE}
SELECT line_no, label, features FROM features
WHERE label = 1.0 OR {_duck_unit('downsample', 'line_no')} < 0.15"""

TRAIN_TEST_SPLIT_FLIGHTS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT line_no, label, features,
       CASE WHEN {_duck_unit('split', 'line_no')} < 0.7 THEN 'train' ELSE 'test' END AS split
FROM features
WHERE label = 1.0 OR {_duck_unit('downsample', 'line_no')} < 0.15"""

RULE_ERROR_RATE_SQL = f"""WITH {FLIGHTS_CTE}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN features[3] > 1800.5 THEN 1.0 ELSE 0.0 END) <> label) AS wrong_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (
         WHERE (CASE WHEN features[3] > 1800.5 THEN 1.0 ELSE 0.0 END) <> label)::DOUBLE / count(*) END AS error_rate
FROM features"""

FLIGHT_BAD_LINE_REASONS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT CASE WHEN value = '' THEN 'empty line'
            WHEN n < 17 THEN 'fewer than 17 fields'
            WHEN day_of_month IS NULL OR NOT day_of_month BETWEEN 1 AND 31 THEN 'day of month'
            WHEN day_of_week IS NULL OR NOT day_of_week BETWEEN 1 AND 7 THEN 'day of week'
            WHEN flight_number IS NULL THEN 'flight number'
            WHEN sched_dep IS NULL THEN 'scheduled departure'
            WHEN actual_dep IS NULL THEN 'actual departure'
            WHEN dep_delay IS NULL THEN 'departure delay'
            WHEN sched_arr IS NULL THEN 'scheduled arrival'
            WHEN actual_arr IS NULL THEN 'actual arrival'
            WHEN arr_delay IS NULL THEN 'arrival delay'
            WHEN sched_elapsed IS NULL THEN 'scheduled elapsed time'
            ELSE 'distance' END AS reason,
       count(*) AS lines
FROM flagged WHERE NOT is_valid GROUP BY 1"""

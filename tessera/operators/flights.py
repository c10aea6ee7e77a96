"""Flight-delay classification operators.

Input is the typed flights table of :mod:`tessera.sources.ingest`.  The
workflow: label delays, number the categorical values, encode them, build an
eight-feature vector, keep every delayed flight and a reproducible 15% of
on-time ones, split 70/30 and train a decision tree.

Sampling and splitting hash the line key with a salt (md5), so a row's fate
depends on nothing but its key: not on partitioning, ordering or reruns, and
a retried task makes the same choice.  Counts are aggregates, never
accumulators, so retries cannot double count.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import fail_unless, hash_unit

CATEGORY_COLUMNS = ("carrier", "origin", "dest")
FEATURE_NAMES = ("day_of_month", "day_of_week", "sched_dep", "sched_arr", "carrier",
                 "sched_elapsed", "origin", "dest")
# Positions of the unordered (categorical) features and the fixed arities.
CATEGORICAL_POSITIONS = {0: "day_of_month", 1: "day_of_week", 4: "carrier", 6: "origin",
                         7: "dest"}
FIXED_ARITIES = {"day_of_month": 31, "day_of_week": 7}
DOWNSAMPLE_SALT = "downsample"
SPLIT_SALT = "split"


# ---------------------------------------------------------------- reports

def ingest_report(flagged: DataFrame) -> DataFrame:
    """One row: total, valid and bad lines and the bad share in percent."""
    agg = flagged.agg(F.count(F.lit(1)).alias("total_lines"),
                      F.count_if(F.col("is_valid")).alias("valid_lines"))
    return with_bad_share(agg)


def report_by_file(flagged: DataFrame) -> DataFrame:
    """Total, valid and bad lines per landing file."""
    agg = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"))
    return with_bad_share(agg, ("source_file",))


def bad_line_reasons(flagged: DataFrame) -> DataFrame:
    """``(reason, lines)``: bad flight lines by the first rule they break."""
    from tessera.sources.ingest import bad_line_reason

    return (bad_line_reason(flagged).filter(~F.col("is_valid"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


def with_bad_share(agg: DataFrame, keys=()) -> DataFrame:
    bad = F.col("total_lines") - F.col("valid_lines")
    pct = F.try_divide(bad.cast("double"), F.col("total_lines").cast("double")) * 100
    return agg.select(*keys, "total_lines", "valid_lines", bad.alias("bad_lines"),
                      pct.alias("bad_pct"))


# ---------------------------------------------------------------- labels and codes

def delay_label(flights: DataFrame, threshold: float = 40.0) -> DataFrame:
    """``label`` 1.0 when the departure delay is strictly above ``threshold``."""
    return flights.withColumn(
        "label", (F.col("dep_delay") > F.lit(float(threshold))).cast("double"))


def category_dictionary(flights: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """``(feature, value, code)``: distinct values numbered from 0 in code-point order.

    Values are compared exactly (case and spaces matter).  The distinct values
    are deduplicated on the map side first; the numbering window then sees one
    row per distinct value, which is the dictionary itself.
    """
    stacked = flights.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns
    ])).alias("e")).select("e.feature", "e.value")
    distinct = stacked.distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").asc())
    return distinct.select("feature", "value",
                           (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode_categories(flights: DataFrame, dictionary: DataFrame,
                      columns=CATEGORY_COLUMNS, strict: bool = True) -> DataFrame:
    """Add ``<column>_code`` for each categorical column by exact lookup.

    A value missing from the dictionary fails the job, or without ``strict``
    gets a null code.  The dictionary is
    small, so adaptive execution turns these lookups into broadcast joins
    once it has measured it.
    """
    out = flights
    for c in columns:
        codes = dictionary.filter(F.col("feature") == c).select(
            F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(codes, c, "left")
        if not strict:
            continue
        missing = F.concat(F.lit(f"{c} value not in the dictionary: "),
                           F.coalesce(F.col(c), F.lit("<null>")))
        out = out.filter(fail_unless(F.col(f"{c}_code").isNotNull(), missing))
    return out


def categorical_arities(dictionary: DataFrame) -> DataFrame:
    """``(feature_index, feature, arity)`` of the five unordered features."""
    sizes = dictionary.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("arity"))
    position = {v: k for k, v in CATEGORICAL_POSITIONS.items()}
    index = F.create_map(*[x for name, pos in position.items()
                           for x in (F.lit(name), F.lit(pos))])
    learned = sizes.select(index[F.col("feature")].cast("int").alias("feature_index"),
                           "feature", "arity")
    fixed = dictionary.sparkSession.createDataFrame(
        [(position[n], n, a) for n, a in FIXED_ARITIES.items()],
        "feature_index int, feature string, arity int")
    return fixed.unionByName(learned)


def flight_features(flights: DataFrame, dictionary: DataFrame,
                    threshold: float = 40.0) -> DataFrame:
    """``(line_no, label, features)`` with the eight features in model order."""
    encoded = encode_categories(delay_label(flights, threshold), dictionary)
    return encoded.select("line_no", "label", feature_array().alias("features"))


def feature_array() -> Column:
    """The eight features of an encoded flight in model order."""
    return F.array(
        (F.col("day_of_month") - 1).cast("double"),
        (F.col("day_of_week") - 1).cast("double"),
        F.col("sched_dep"), F.col("sched_arr"),
        F.col("carrier_code").cast("double"),
        F.col("sched_elapsed"),
        F.col("origin_code").cast("double"),
        F.col("dest_code").cast("double"),
    )


def score_unseen(model: DecisionTreeClassificationModel, dictionary: DataFrame, flights: DataFrame,
                 threshold: float = 40.0) -> DataFrame:
    """``(line_no, label, known, prediction)`` of flights that may have values the tree never saw.

    Those are not ``known`` and get no prediction.
    """
    codes = [f"{c}_code" for c in CATEGORY_COLUMNS]
    known = F.lit(True)
    for code in codes:
        known = known & F.col(code).isNotNull()
    encoded = encode_categories(delay_label(flights, threshold), dictionary, strict=False).withColumn("known", known)
    rows = encoded.fillna(0, codes).select("line_no", "label", "known", feature_array().alias("features"))
    arities = arities_from_table(categorical_arities(dictionary))
    return model.transform(with_vector(rows, arities)).select(
        "line_no", "label", "known", F.when(F.col("known"), F.col("prediction")).alias("prediction"))


# ---------------------------------------------------------------- sampling

def downsample_class(df: DataFrame, label_value: float = 0.0, keep: float = 0.15,
                     key: str = "line_no", salt: str = DOWNSAMPLE_SALT) -> DataFrame:
    """Keep every row whose label is not ``label_value`` and a hashed share of the rest."""
    chosen = hash_unit(salt, F.col(key)) < F.lit(float(keep))
    return df.filter((F.col("label") != F.lit(label_value)) | chosen)


def train_test_split(df: DataFrame, train_share: float = 0.7, key: str = "line_no",
                     salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a salted hash of the key."""
    return df.withColumn(
        "split", F.when(hash_unit(salt, F.col(key)) < F.lit(float(train_share)),
                        F.lit("train")).otherwise(F.lit("test")))


# ---------------------------------------------------------------- tree

def _feature_metadata(arities: dict[int, int]) -> dict:
    nominal = [{"idx": i, "name": FEATURE_NAMES[i], "num_vals": int(arities[i])}
               for i in sorted(arities)]
    numeric = [{"idx": i, "name": FEATURE_NAMES[i]}
               for i in range(len(FEATURE_NAMES)) if i not in arities]
    attrs = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(FEATURE_NAMES)}}


def with_vector(df: DataFrame, arities: dict[int, int]) -> DataFrame:
    """Replace the ``features`` array by an ML vector declaring the nominal features.

    Without this metadata MLlib would treat category codes as ordered numbers.
    """
    vec = array_to_vector(F.col("features")).alias(
        "features", metadata=_feature_metadata(arities))
    return df.select(*[c for c in df.columns if c != "features"], vec)


def arities_from_table(arity_table: DataFrame) -> dict[int, int]:
    """The small arity table as ``{feature_index: arity}`` (five rows)."""
    return {int(r["feature_index"]): int(r["arity"]) for r in arity_table.collect()}


def fit_tree(train: DataFrame, arities: dict[int, int], impurity: str = "gini",
             max_depth: int = 3, max_bins: int = 500,
             seed: int = 42) -> DecisionTreeClassificationModel:
    """Two-class decision tree on ``(label, features)`` with unordered categoricals.

    An unordered feature needs a bin for each of its values, and MLlib allows
    no more bins than training rows.  So the bins grow with the largest
    arity, and a small table is repeated as a whole: every row counts equally
    often, and leaves need as many more rows, which leaves the splits as they
    would be.
    """
    widest = max(arities.values()) if arities else 0
    rows = train.count()
    times = max(1, -(-widest // max(rows, 1)))
    if rows and times > 1:
        train = train.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("_copy")
    clf = DecisionTreeClassifier(labelCol="label", featuresCol="features",
                                 impurity=impurity, maxDepth=max_depth, maxBins=max(max_bins, widest),
                                 minInstancesPerNode=times, seed=seed)
    return clf.fit(with_vector(train, arities))


def predict(model: DecisionTreeClassificationModel, df: DataFrame,
            arities: dict[int, int]) -> DataFrame:
    """``(line_no, label, prediction)`` for every row of ``df``."""
    scored = model.transform(with_vector(df, arities))
    return scored.select("line_no", "label", F.col("prediction").cast("double"))


def error_rate(predictions: DataFrame, rows_name: str = "test_rows") -> DataFrame:
    """Rows, misclassified rows and their share (null when there are no rows)."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count_if(F.col("label") != F.col("prediction")).alias("wrong_rows"))
    return agg.select(rows_name, "wrong_rows",
                      F.try_divide(F.col("wrong_rows").cast("double"),
                                   F.col(rows_name).cast("double")).alias("error_rate"))


def rule_predictions(features: DataFrame, position: int = 2,
                     threshold: float = 1800.5) -> DataFrame:
    """A fixed one-split classifier: 1.0 when feature ``position`` exceeds ``threshold``."""
    return features.select(
        "line_no", "label",
        (F.get(F.col("features"), position) > F.lit(threshold)).cast("double").alias("prediction"))


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node of a stored tree: ids, parent, depth, split and prediction.

    Reads the node data MLlib writes with the model (pre-order ids, child
    ids, split feature and threshold or left categories).  A tree has at most
    2^(depth+1) nodes, so the parent and depth walk runs on the driver.
    """
    data = spark.read.parquet(f"{model_path}/data").collect()
    nodes = {r["id"]: r for r in data}
    parent, depth = {}, {}
    root = min(nodes)
    stack = [(root, None, 0)]
    while stack:
        nid, par, d = stack.pop()
        parent[nid], depth[nid] = par, d
        r = nodes[nid]
        if r["leftChild"] >= 0:
            stack.append((r["leftChild"], nid, d + 1))
            stack.append((r["rightChild"], nid, d + 1))
    rows = []
    for nid in sorted(nodes):
        r = nodes[nid]
        leaf = r["leftChild"] < 0
        split = r["split"]
        feature = threshold = left = None
        if not leaf:
            feature = int(split["featureIndex"])
            values = [float(v) for v in split["leftCategoriesOrThreshold"]]
            if split["numCategories"] < 0:
                threshold = values[0]
            else:
                left = sorted(values)
        rows.append((int(nid), parent[nid], depth[nid], leaf, feature, threshold, left,
                     float(r["prediction"])))
    return spark.createDataFrame(
        rows, "node_id int, parent_id int, depth int, is_leaf boolean, feature_index int, "
              "threshold double, left_categories array<double>, prediction double")


def describe_tree(spark: SparkSession, model: DecisionTreeClassificationModel,
                  names=FEATURE_NAMES) -> DataFrame:
    """The tree as readable text, one row per line, with feature names filled in."""
    import re

    text = model.toDebugString
    named = re.sub(r"feature (\d+)", lambda m: names[int(m.group(1))], text)
    lines = named.rstrip("\n").split("\n")
    return spark.createDataFrame(list(enumerate(lines)), "line int, text string")

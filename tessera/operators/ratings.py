"""Operators on typed ratings ``(line_no, user_id, item_id, rating, ts)``.

Models are tables here: a factor table ``(side, id, factors)`` holds one row
per user (``side = 'user'``) and per item (``side = 'item'``).  Scoring joins
ratings with the two sides and takes a dot product, so a trained ALS model and
a formula-defined stand-in go through exactly the same plan.

Skew: one user may hold a third of all lines.  Aggregations by user are
partially aggregated on the map side, so the hot user costs one row per task.
Joins of lines with the user side are lookups against a table with unique
keys; adaptive execution broadcasts that side when its measured size allows,
and otherwise splits the hot user's partition (skew join), so no task receives
all of the hot user's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import dot, dot_fixed, id_factor_vector

SPLITS = ("train", "validation", "test")


def split_by_timestamp(ratings: DataFrame) -> DataFrame:
    """Add ``split``: train when ``ts % 10 < 6``, validation for 6-7, test for 8-9.

    ``%`` is the truncated remainder, so negative timestamps give -9..0 and
    land in train.  The split depends on each line alone, never on order or
    partitioning; it is not chronological.
    """
    d = F.col("ts") % F.lit(10)
    split = (F.when(d < 6, F.lit("train"))
             .when(d < 8, F.lit("validation"))
             .otherwise(F.lit("test")))
    return ratings.withColumn("split", split)


def split_counts(splits: DataFrame) -> DataFrame:
    """``(split, rows)`` for all three splits, zero included; one global aggregate."""
    agg = splits.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    entries = ", ".join(f"'{s}', `{s}`" for s in SPLITS)
    return agg.selectExpr(f"stack({len(SPLITS)}, {entries}) AS (split, rows)")


def rating_matrix_stats(ratings: DataFrame, catalog: DataFrame, stage=None) -> DataFrame:
    """One row describing the user x item rating matrix before training.

    Plan: one shuffle by (user, item) produces per-pair line counts and
    distinct-tuple counts (both aggregations reuse that partitioning); the
    per-user and per-item rollups then run on the much smaller pair table.
    ``stage(df)``, when given, materialises that pair table (for example to
    the shared folder) so the three rollups read it instead of the lines.
    """
    keyed = ratings.repartition("user_id", "item_id")
    tuples = keyed.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = tuples.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("tuples"))
    if stage is not None:
        pairs = stage(pairs)
    totals = pairs.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.coalesce(F.sum("tuples"), F.lit(0)).cast("long").alias("distinct_tuples"))
    users = pairs.groupBy("user_id").agg(F.sum("lines").alias("lines")).agg(
        F.count(F.lit(1)).alias("users"), F.max("lines").alias("hot_user_lines"))
    known = catalog.select("item_id", F.lit(True).alias("_known"))
    items = (pairs.select("item_id").distinct().join(known, "item_id", "left")
             .agg(F.count(F.lit(1)).alias("items"),
                  F.count_if(F.col("_known").isNull()).alias("missing_items")))
    # The other one-row results ride along as one struct-valued scalar
    # subquery each; they share the (user, item) shuffle with the main query.
    u = users.select(F.struct("users", "hot_user_lines")).scalar()
    i = items.select(F.struct("items", "missing_items")).scalar()
    row = totals.select(
        "*", u["users"].alias("users"), u["hot_user_lines"].alias("hot_user_lines"),
        i["items"].alias("items"), i["missing_items"].alias("missing_items"))
    return row.select(
        "lines", "users", "items", "distinct_pairs",
        (F.col("lines") - F.col("distinct_pairs")).alias("repeated_pair_rows"),
        (F.col("lines") - F.col("distinct_tuples")).alias("duplicate_lines"),
        "missing_items",
        F.try_divide(F.col("distinct_pairs").cast("double"),
                     F.col("users").cast("double") * F.col("items").cast("double"))
        .alias("density"),
        F.try_divide(F.col("hot_user_lines").cast("double"), F.col("lines").cast("double"))
        .alias("hot_user_share"),
    )


# ---------------------------------------------------------------- factor tables

def formula_factors(splits: DataFrame, rank: int = 8) -> DataFrame:
    """Stand-in model: formula factors for every user and item seen in train."""
    train = splits.filter(F.col("split") == "train")
    users = train.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).distinct()
    items = train.select(F.lit("item").alias("side"), F.col("item_id").alias("id")).distinct()
    return users.unionByName(items).withColumn("factors", id_factor_vector(F.col("id"), rank))


def user_side(factors: DataFrame) -> DataFrame:
    return factors.filter(F.col("side") == "user").select(
        F.col("id").alias("user_id"), F.col("factors").alias("user_factors"))


def item_side(factors: DataFrame) -> DataFrame:
    return factors.filter(F.col("side") == "item").select(
        F.col("id").alias("item_id"), F.col("factors").alias("item_factors"))


def _dot(rank: int | None) -> Column:
    u, v = F.col("user_factors"), F.col("item_factors")
    return dot_fixed(u, v, rank) if rank else dot(u, v)


def attach_predictions(lines: DataFrame, factors: DataFrame, rank: int | None = None,
                       how: str = "inner") -> DataFrame:
    """Add ``prediction`` (dot product of the two factor rows) to every line.

    With ``how='inner'`` lines whose user or item is unknown are dropped; with
    ``how='left'`` they are kept with a null prediction.
    """
    joined = (lines.join(user_side(factors), "user_id", how)
              .join(item_side(factors), "item_id", how))
    return joined.withColumn("prediction", _dot(rank)).drop("user_factors", "item_factors")


def score_pairs(pairs: DataFrame, factors: DataFrame, rank: int | None = None) -> DataFrame:
    """``(user_id, item_id, prediction)`` for distinct pairs whose user and item are known."""
    distinct_pairs = pairs.select("user_id", "item_id").distinct()
    return attach_predictions(distinct_pairs, factors, rank).select(
        "user_id", "item_id", "prediction")


def join_predictions(splits: DataFrame, factors: DataFrame, split: str = "test",
                     rank: int | None = None) -> DataFrame:
    """Each line of ``split`` with its prediction, every line exactly once.

    Joining lines with the factor sides (unique keys) instead of joining lines
    with a table of pair predictions keeps a pair rated m times at m rows.
    """
    lines = splits.filter(F.col("split") == split).select(
        "line_no", "user_id", "item_id", "rating")
    return attach_predictions(lines, factors, rank).select(
        "line_no", "user_id", "item_id", "rating", "prediction")


def rmse_by_split(splits: DataFrame, factors: DataFrame,
                  names=("validation", "test"), rank: int | None = None) -> DataFrame:
    """``(split, rows, scored_rows, rmse)`` for each named split, one pass.

    ``rows`` counts all lines of the split, ``scored_rows`` those the model
    can score; ``rmse`` covers the scored lines and is null when none is.
    """
    lines = splits.filter(F.col("split").isin(*names)).select(
        "split", "user_id", "item_id", "rating")
    scored = attach_predictions(lines, factors, rank, how="left")
    err2 = F.pow(F.col("prediction") - F.col("rating"), 2)
    aggs = []
    for s in names:
        mine = F.col("split") == s
        aggs += [F.count_if(mine).alias(f"{s}__rows"),
                 F.count_if(mine & F.col("prediction").isNotNull()).alias(f"{s}__scored"),
                 F.sqrt(F.avg(F.when(mine, err2))).alias(f"{s}__rmse")]
    agg = scored.agg(*aggs)
    entries = ", ".join(f"'{s}', `{s}__rows`, `{s}__scored`, `{s}__rmse`" for s in names)
    return agg.selectExpr(
        f"stack({len(names)}, {entries}) AS (split, rows, scored_rows, rmse)")


def _baseline_aggs(rating: Column, split: Column) -> list[Column]:
    fit = split.isin("train", "validation")
    test = split == "test"
    return [
        F.count_if(fit).alias("fit_rows"),
        F.sum(F.when(fit, rating)).alias("_fit_sum"),
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(test, rating)).alias("_test_mean"),
        F.var_pop(F.when(test, rating)).alias("_test_variance"),
        F.var_pop(F.when(fit | test, rating)).alias("_variance"),
    ]


def _baseline_columns() -> list[Column]:
    mean = F.try_divide(F.col("_fit_sum"), F.col("fit_rows").cast("double"))
    # mean of (m - r)^2 over test; equal ratings give exactly 0, whatever m is rounded to
    spread = F.col("_test_variance") + F.pow(F.col("_test_mean") - mean, 2)
    rmse = F.sqrt(F.when((F.col("_variance") == 0) & spread.isNotNull(), F.lit(0.0)).otherwise(spread))
    return [mean.alias("mean_rating"), rmse.alias("baseline_rmse")]


def mean_baseline(splits: DataFrame) -> DataFrame:
    """Mean of train plus validation, and that constant's RMSE on test; one pass."""
    agg = splits.agg(*_baseline_aggs(F.col("rating"), F.col("split")))
    return agg.select("fit_rows", *_baseline_columns()[:1], "test_rows",
                      _baseline_columns()[1])


def baseline_improvement(splits: DataFrame, factors: DataFrame,
                         rank: int | None = None) -> DataFrame:
    """Model test RMSE (scored lines) against the mean baseline (all test lines).

    The baseline and the model error come out of the same aggregation over
    the lines, so the ratings are read once.
    """
    lines = splits.select("split", "user_id", "item_id", "rating")
    scored = attach_predictions(lines, factors, rank, how="left")
    test = F.col("split") == "test"
    err2 = F.pow(F.col("prediction") - F.col("rating"), 2)
    agg = scored.agg(*_baseline_aggs(F.col("rating"), F.col("split")),
                     F.sqrt(F.avg(F.when(test, err2))).alias("model_rmse"),
                     F.count_if(test & F.col("prediction").isNotNull()).alias("test_scored_rows"))
    base = _baseline_columns()
    out = agg.select("model_rmse", "test_scored_rows", "fit_rows", "test_rows", *base)
    return out.withColumn(
        "improvement_pct",
        F.when(F.col("baseline_rmse") != 0,
               (F.col("baseline_rmse") - F.col("model_rmse")) / F.col("baseline_rmse") * 100))


def user_history(ratings: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Every rating line, with title, of each user named in a request.

    The request users are deduplicated first, then used as a semi-join filter
    (the hot user appears once there however often it is requested).
    """
    users = requests.select("user_id").distinct()
    mine = ratings.join(users, "user_id", "left_semi")
    return mine.join(catalog.select("item_id", "title"), "item_id", "left").select(
        "user_id", "line_no", "item_id", "title", "rating")


def approx_item_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per item.

    Sketches are built per task and merged, so neither repeated lines nor a
    hot item inflate memory; ``rsd`` is the target relative standard error.
    """
    return ratings.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("raters_estimate"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): the line with the greatest ``ts``, then ``line_no``.

    A max over a struct ordered (ts, line_no, rating) picks the winner in one
    aggregation that combines on the map side; the result does not depend on
    the order lines arrive in, and merging the same lines again changes
    nothing.
    """
    best = F.max(F.struct("ts", "line_no", "rating")).alias("_b")
    return ratings.groupBy("user_id", "item_id").agg(best).select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.ts").alias("ts"),
        F.col("_b.line_no").alias("line_no"))


LAG_BUCKETS = ((None, -1, "lands before its time"), (0, 0, "same day"), (1, 2, "1-2 days"),
               (3, 7, "3-7 days"), (8, 30, "8-30 days"), (31, 60, "31-60 days"),
               (61, None, "over 60 days"))


def arrival_lag(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(lag, lines, first_days, last_days)``: rating lines by landing delay.

    The delay is the whole number of days from the rating time ``ts`` to the
    moment the line landed (``received_at``).  This is what decides how long
    a streaming job must keep a day open for late lines.
    """
    landed = lines.select("line_no", F.unix_seconds("received_at").alias("_landed"))
    days = F.floor((F.col("_landed") - F.col("ts")) / F.lit(86400)).cast("long")
    lagged = ratings.select("line_no", "ts").join(landed, "line_no").select(days.alias("d"))
    bucket = None
    for low, high, name in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("d") >= low)
        if high is not None:
            cond = cond & (F.col("d") <= high)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return lagged.groupBy(bucket.alias("lag")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("d").alias("first_days"),
        F.max("d").alias("last_days"))

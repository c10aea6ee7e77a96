"""Alternating least squares: MLlib training, tuning, and a fixed-start variant.

``fit_als`` and ``tune_als`` call MLlib's blocked ALS, which shuffles rating
blocks between user and item partitions each iteration and checkpoints to the
session's checkpoint folder.  Its regularisation scales lambda by each row's
rating count (``lambda * n_u * |u|^2``), the same objective as
``als_sweeps`` below.

``als_sweeps`` runs the same alternating solves from a given starting item
table, for a fully determined factorisation.  Each half-sweep is one join of
the ratings with the other side's factors and one aggregation per id of the
normal equations ``sum v v^T`` and ``sum r v`` (rank (rank + 1) / 2 + rank
sums, partially aggregated on the map side, so a hot user costs one row per
task), followed by a batched ``rank x rank`` solve per id in an Arrow-batched
pandas UDF.  User factors are written to the shared checkpoint folder after
each sweep, which cuts the lineage (every later step depends on one written
table) and lets a lost executor be replaced without recomputing earlier
sweeps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
BLOCKS = 10

GRID = ((8, 0.1), (8, 10.0), (12, 0.1), (12, 10.0))


def als_estimator(rank: int = 8, reg_param: float = 0.1, max_iter: int = 10,
                  seed: int = DEFAULT_SEED, blocks: int | None = None) -> ALS:
    """Explicit-feedback ALS on ``(user_id, item_id, rating)`` columns."""
    als = ALS(rank=rank, regParam=reg_param, maxIter=max_iter, seed=seed,
              userCol="user_id", itemCol="item_id", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop")
    if blocks:
        als = als.setNumBlocks(blocks)
    return als


def fit_als(train: DataFrame, rank: int = 8, reg_param: float = 0.1, max_iter: int = 10,
            seed: int = DEFAULT_SEED, blocks: int = BLOCKS) -> ALSModel:
    """Train ALS on explicit ratings; every line counts, repeats included.

    ``blocks`` is the number of user and of item blocks.  The start values
    depend on it, so it is a fixed number and not the cluster's size; raise it
    for a large cluster.
    """
    return als_estimator(rank, reg_param, max_iter, seed, blocks).fit(
        train.select("user_id", "item_id", "rating"))


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, factors array<double>)`` from a trained model."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("side"), F.col("id").cast("int").alias("id"),
                         F.col("features").cast("array<double>").alias("factors"))
    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "item"))


# ---------------------------------------------------------------- fixed start

def _pair_index(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def _solver(rank: int, lam: float):
    pairs = _pair_index(rank)
    iu = np.array([p[0] for p in pairs])
    ju = np.array([p[1] for p in pairs])

    @F.pandas_udf("array<double>")
    def solve(n: pd.Series, gram: pd.Series, rhs: pd.Series) -> pd.Series:
        m = len(n)
        if m == 0:
            return pd.Series([], dtype=object)
        g = np.stack(gram.to_numpy())
        a = np.zeros((m, rank, rank))
        a[:, iu, ju] = g
        a[:, ju, iu] = g
        counts = n.to_numpy(dtype=float)
        a += (lam * counts)[:, None, None] * np.eye(rank)[None, :, :]
        b = np.stack(rhs.to_numpy())
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve


def solve_side(lines: DataFrame, other: DataFrame, key: str, other_key: str,
               rank: int, lam: float) -> DataFrame:
    """New factors ``(key, factors)`` minimising the regularised squared error.

    ``other`` is ``(other_key, factors)``; ``lines`` hold ``key, other_key,
    rating``.  For each id: ``(sum v v^T + lam * n * I) u = sum r v``.
    """
    joined = lines.join(other, other_key, "inner")
    f = F.col("factors")
    v = [F.get(f, i) for i in range(rank)]
    sums = [F.sum(v[i] * v[j]) for i, j in _pair_index(rank)]
    rhs = [F.sum(F.col("rating") * v[i]) for i in range(rank)]
    agg = joined.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                  F.array(*sums).alias("_gram"),
                                  F.array(*rhs).alias("_rhs"))
    solve = _solver(rank, lam)
    return agg.select(F.col(key), solve("_n", "_gram", "_rhs").alias("factors"))


def als_sweeps(lines: DataFrame, start_items: DataFrame, rank: int = 8, lam: float = 0.1,
               sweeps: int = 10, checkpoint=None) -> DataFrame:
    """Alternate user and item solves from ``start_items`` (``item_id, factors``).

    ``checkpoint(df, name)`` materialises the user factors of each sweep; by
    default they are checkpointed to the session's checkpoint folder.
    Returns ``(side, id, factors)`` for every user and item of ``lines``.
    """
    if checkpoint is None:
        def checkpoint(df, _name):
            return df.checkpoint(eager=True)

    ratings = lines.select("user_id", "item_id", "rating")
    items = start_items.join(ratings.select("item_id").distinct(), "item_id", "left_semi")
    users = None
    for s in range(sweeps):
        # Only the user side is materialised: each item solve then hangs off
        # one written table, so lineage stays one step deep with half the writes.
        users = checkpoint(solve_side(ratings, items, "user_id", "item_id", rank, lam),
                           f"users_{s}")
        items = solve_side(ratings, users, "item_id", "user_id", rank, lam)
    out_users = users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                             "factors")
    out_items = items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"),
                             "factors")
    return out_users.unionByName(out_items)

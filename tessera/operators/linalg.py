"""Distributed least squares on a tall matrix of ``(row_id, x array<double>, y)``.

The design matrix ``B = [1, X]`` is never materialised or transposed.  The
normal equations ``B^T B`` and ``B^T y`` are sums of per-row products, so each
task folds its rows into p x p partial sums with NumPy over Arrow batches
(one BLAS call per batch) and emits a few hundred numbers; a grouped sum of
those is the only shuffle.  The (p+1) x (p+1) system is then solved on the
driver; its size depends on the number of features, never on the rows.

Writing the p(p+1)/2 products as separate SQL sums was measured to be several
times slower: the generated code for hundreds of aggregates is too large to
compile well, while one matrix product per batch stays in native code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_WIDTH = 16


class SingularSystem(ValueError):
    """The rows do not determine the coefficients."""


def _x(i: int, col: str = "x") -> Column:
    return F.get(F.col(col), i)


def matrix_with_bias(df: DataFrame, x: str = "x") -> DataFrame:
    """``(row_id, b, y)`` with ``b = [1.0] ++ x``: the design matrix with an intercept column."""
    return df.select("row_id", F.concat(F.array(F.lit(1.0)), F.col(x)).alias("b"), "y")


def to_matrix_table(df: DataFrame, cols: list[str], id_col: str = "row_id",
                    target: str | None = None) -> DataFrame:
    """Present numeric columns of a table as ``(row_id, x array<double>[, y])``."""
    out = [F.col(id_col).alias("row_id"),
           F.array(*[F.col(c).cast("double") for c in cols]).alias("x")]
    if target:
        out.append(F.col(target).cast("double").alias("y"))
    return df.select(*out)


def validate_matrix(df: DataFrame) -> DataFrame:
    """One row: ``rows, rows_with_target, min_width, max_width, complete``."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("y").alias("rows_with_target"),
        F.min(F.size("x")).cast("int").alias("min_width"),
        F.max(F.size("x")).cast("int").alias("max_width"),
    ).withColumn(
        "complete",
        F.coalesce((F.col("rows_with_target") == F.col("rows"))
                   & (F.col("min_width") == F.col("max_width")), F.lit(False)),
    )


MOMENTS_SCHEMA = "kind string, i int, j int, value double"


def partial_moments_kernel(width: int, x: str, y: str | None, kinds: tuple[str, ...],
                           shift: np.ndarray | None = None):
    """Per-partition partial sums, as long rows ``(kind, i, j, value)``.

    Runs once per Arrow batch stream of a task: the rows of the task are
    folded into p x p sums with NumPy (BLAS), so a task emits at most a few
    hundred numbers however many rows it reads.  ``shift`` is subtracted from
    the features first.  A row of another width is an error.
    """
    import numpy as np
    import pyarrow as pa

    p = width + 1

    def fold(batches):
        n = ny = 0
        wmin = wmax = None
        xx = np.zeros((width, width))
        bb = np.zeros((p, p))
        by = np.zeros(p)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            xs = batch.column(x)
            lengths = pa.compute.list_value_length(xs).to_numpy(zero_copy_only=False)
            n += batch.num_rows
            lo, hi = int(lengths.min()), int(lengths.max())
            wmin = lo if wmin is None else min(wmin, lo)
            wmax = hi if wmax is None else max(wmax, hi)
            if lo != width or hi != width:
                raise ValueError(f"every row must have {width} features; found {lo} to {hi}")
            if y is not None:
                ny += batch.num_rows - batch.column(y).null_count
            mat = xs.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            if shift is not None:
                mat = mat - shift
            if "xx" in kinds:
                xx += mat.T @ mat
            if y is not None and ("bb" in kinds or "by" in kinds):
                yv = batch.column(y)
                has_y = ~yv.is_null().to_numpy(zero_copy_only=False)
                m = mat[has_y]
                target = yv.to_numpy(zero_copy_only=False)[has_y].astype(float)
                b = np.hstack([np.ones((m.shape[0], 1)), m])
                if "bb" in kinds:
                    bb += b.T @ b
                if "by" in kinds:
                    by += b.T @ target
        kind, ii, jj, val = [], [], [], []

        def emit(k, i, j, v):
            kind.append(k)
            ii.append(int(i))
            jj.append(int(j))
            val.append(float(v))

        emit("rows", 0, 0, n)
        if y is not None:
            emit("rows_with_target", 0, 0, ny)
        if wmin is not None:
            emit("min_width", 0, 0, wmin)
            emit("max_width", 0, 0, wmax)
        if "xx" in kinds:
            for i, j in zip(*np.triu_indices(width)):
                emit("xx", i, j, xx[i, j])
        if "bb" in kinds:
            for i, j in zip(*np.triu_indices(p)):
                emit("bb", i, j, bb[i, j])
        if "by" in kinds:
            for i in range(p):
                emit("by", i, 0, by[i])
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind, pa.string()), pa.array(ii, pa.int32()),
             pa.array(jj, pa.int32()), pa.array(val, pa.float64())],
            names=["kind", "i", "j", "value"])

    return fold


def moments(df: DataFrame, width: int = DEFAULT_WIDTH, x: str = "x", y: str | None = "y",
            kinds: tuple[str, ...] = ("bb", "by"), shift: np.ndarray | None = None) -> DataFrame:
    """Sums needed for least squares as ``(kind, i, j, value)`` rows.

    kinds: ``xx`` is X^T X over all rows (upper triangle), ``bb`` is B^T B and
    ``by`` is B^T y over rows with a target, where B = [1, X].  The counts
    ``rows``, ``rows_with_target`` and the widths ``min_width``/``max_width``
    always come along.  A row whose width is not ``width`` fails the job.
    With ``shift``, the products are those of ``x - shift``.

    Plan: scan -> per-task partial products (Arrow batches, NumPy) -> a
    shuffle of a few hundred rows per task -> grouped sum.  Nothing scales
    with the row count after the first stage.
    """
    cols = [x] + ([y] if y is not None else [])
    partial = df.select(*cols).mapInArrow(partial_moments_kernel(width, x, y, kinds, shift),
                                        MOMENTS_SCHEMA)
    return partial.groupBy("kind", "i", "j").agg(
        F.sum("value").alias("_sum"), F.min("value").alias("_min"),
        F.max("value").alias("_max")).select(
        "kind", "i", "j",
        F.when(F.col("kind") == "min_width", F.col("_min"))
        .when(F.col("kind") == "max_width", F.col("_max"))
        .otherwise(F.col("_sum")).alias("value"))


def gram_matrix(df: DataFrame, width: int = DEFAULT_WIDTH, x: str = "x") -> DataFrame:
    """``X^T X`` as ``(i, j, value)`` over every row, neither centred nor scaled.

    Only the upper triangle is summed; the lower one is mirrored afterwards.
    """
    upper = moments(df, width, x, None, ("xx",)).filter(F.col("kind") == "xx")
    cells = F.array_distinct(F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                                     F.struct(F.col("j").alias("a"), F.col("i").alias("b"))))
    return upper.select(F.explode(cells).alias("c"), "value").select(
        F.col("c.a").cast("int").alias("i"), F.col("c.b").cast("int").alias("j"), "value")


def cross_moments(df: DataFrame, width: int = DEFAULT_WIDTH, x: str = "x",
                  y: str = "y") -> DataFrame:
    """``B^T y`` as ``(term, value)`` over rows with a target: term 0 is ``sum(y)``."""
    return (moments(df, width, x, y, ("by",)).filter(F.col("kind") == "by")
            .select(F.col("i").alias("term"), "value"))


@dataclass
class NormalEquations:
    """``B^T B`` and ``B^T y`` over rows with a target, plus the shape checks.

    ``B`` is ``[1, X - shift]``: sums around a point among the rows keep their
    precision when a feature's mean is large against its spread.
    """

    btb: np.ndarray
    bty: np.ndarray
    rows: int
    rows_with_target: int
    min_width: int | None
    max_width: int | None
    shift: np.ndarray | None = None

    @property
    def complete(self) -> bool:
        return self.rows_with_target == self.rows and self.min_width == self.max_width


def equations_from_rows(rows, width: int) -> NormalEquations:
    """Assemble the small system from collected ``moments`` rows."""
    p = width + 1
    btb = np.zeros((p, p))
    bty = np.zeros(p)
    scalars = {"rows": 0, "rows_with_target": 0, "min_width": None, "max_width": None}
    for kind, i, j, value in rows:
        if kind == "bb":
            btb[i, j] = value
            btb[j, i] = value
        elif kind == "by":
            bty[i] = value
        elif kind in scalars:
            scalars[kind] = value
    as_int = {k: (None if v is None else int(v)) for k, v in scalars.items()}
    return NormalEquations(btb, bty, as_int["rows"] or 0, as_int["rows_with_target"] or 0,
                           as_int["min_width"], as_int["max_width"])


def normal_equations(df: DataFrame, width: int = DEFAULT_WIDTH, x: str = "x",
                     y: str = "y") -> NormalEquations:
    """One distributed pass over the matrix; returns the small system on the driver."""
    shift = a_point(df, width, x)
    rows = moments(df, width, x, y, ("bb", "by"), shift).collect()
    found = equations_from_rows([(r.kind, r.i, r.j, r.value) for r in rows], width)
    found.shift = shift
    return found


def a_point(df: DataFrame, width: int = DEFAULT_WIDTH, x: str = "x") -> np.ndarray:
    """The features of any one row, to sum around; zeros for an empty table."""
    row = df.where(F.size(x) == width).select(x).first()
    return np.array(row[0], float) if row else np.zeros(width)


def check_shape(eq: NormalEquations, width: int) -> None:
    if eq.rows and (eq.min_width != width or eq.max_width != width):
        raise ValueError(
            f"every row must have {width} features; widths range from "
            f"{eq.min_width} to {eq.max_width}")


def solve_ridge(btb: np.ndarray, bty: np.ndarray, lam: float = 0.0,
                shift: np.ndarray | None = None) -> np.ndarray:
    """Solve ``(B^T B + lam I) beta = B^T y``; the intercept is penalised too.

    If the sums were taken around ``shift``, the system is solved there with
    the penalty carried along, and the result is for the features as given.

    A singular (rank-deficient) system raises ``ValueError``: a rank check is
    made first because an LU solve need not fail on a nearly singular matrix.
    """
    back = np.eye(btb.shape[0])  # from coefficients of x - shift to those of x
    if shift is not None:
        back[0, 1:] = -shift
    a = btb + lam * back.T @ back
    if not np.all(np.isfinite(a)) or not np.all(np.isfinite(bty)):
        raise ValueError("normal equations contain non-finite values")
    # Scale rows and columns to unit diagonal so the rank test is not fooled
    # by features of very different magnitudes.
    diag = np.sqrt(np.abs(np.diag(a)))
    if np.any(diag == 0):
        raise SingularSystem("singular system: a feature is zero on every row with a target")
    scaled = a / np.outer(diag, diag)
    if np.linalg.matrix_rank(scaled) < a.shape[0]:
        raise SingularSystem("singular system: features are linearly dependent")
    beta_scaled = np.linalg.solve(scaled, bty / diag)
    return back @ (beta_scaled / diag)


def coefficients_frame(spark: SparkSession, beta: np.ndarray) -> DataFrame:
    schema = T.StructType([T.StructField("term", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(beta)], schema)


def fit_ridge(df: DataFrame, lam: float = 0.0, width: int = DEFAULT_WIDTH,
              x: str = "x", y: str = "y") -> np.ndarray:
    """Ridge coefficients ``[intercept, b_1..b_p]`` from one pass over ``df``."""
    eq = normal_equations(df, width, x, y)
    check_shape(eq, width)
    return solve_ridge(eq.btb, eq.bty, lam, eq.shift)


def ridge_path(eq: NormalEquations, lambdas) -> list[tuple[float, np.ndarray]]:
    """Coefficients for several penalties from the same normal equations."""
    return [(float(lam), solve_ridge(eq.btb, eq.bty, float(lam), eq.shift)) for lam in lambdas]


def predict_linear(df: DataFrame, beta, x: str = "x", y: str = "y") -> DataFrame:
    """``(row_id, prediction, residual)``; the dot product is unrolled, so it is codegen'd."""
    pred = F.lit(float(beta[0]))
    for k, b in enumerate(beta[1:]):
        pred = pred + _x(k, x) * F.lit(float(b))
    return df.select("row_id", pred.alias("prediction"),
                     (F.col(y) - pred).alias("residual"))


def residual_rmse(predictions: DataFrame) -> DataFrame:
    """One row ``(rows, rmse)`` over rows with a non-null residual."""
    return predictions.agg(
        F.count("residual").alias("rows"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
    )


# ---------------------------------------------------------------- wide matrices

def wide_gram_matrix(df: DataFrame, width: int, x: str = "x", tile: int = 128) -> DataFrame:
    """``X^T X`` as ``(i, j, value)`` for hundreds of columns; a table without rows gives zeros.

    Each task folds its rows into one matrix and emits its upper triangle as
    binary tiles.  Tiles of the same place are added in two levels, first
    those of some tasks each, so no task adds up all of them and a row per
    cell exists only in the result.  A row of another width is an error.
    """
    import pyarrow as pa

    places = [(i, j) for i in range(0, width, tile) for j in range(i, width, tile)]
    schema = "i int, j int, part int, cells binary"

    def tiles(total: np.ndarray, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in places], pa.int32()), pa.array([j for _, j in places], pa.int32()),
            pa.array([part] * len(places), pa.int32()),
            pa.array([total[i:i + tile, j:j + tile].tobytes() for i, j in places], pa.binary())],
            ["i", "j", "part", "cells"])

    def fold(batches):
        from pyspark import TaskContext

        total = np.zeros((width, width))
        for batch in batches:
            lists = batch.column(0)
            if set(pa.compute.list_value_length(lists).unique().to_pylist()) - {width}:
                raise ValueError(f"every row must have {width} features")
            rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += rows.T @ rows
        yield tiles(total, TaskContext.get().partitionId() % 256)

    def add(batches):
        key = total = None
        for batch in batches:
            for *place, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place != key:
                    if key:
                        yield one_tile(key, total)
                    key, total = place, 0.0
                total = total + np.frombuffer(cells)
        if key:
            yield one_tile(key, total)

    def one_tile(place: list[int], total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array([p], pa.int32()) for p in place), pa.array([total.tobytes()], pa.binary())],
            ["i", "j", "part", "cells"])

    def spread(batches):
        for batch in batches:
            for i, j, _, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block = np.frombuffer(cells).reshape(min(tile, width - i), -1)
                rows, columns = np.indices(block.shape, np.int32)
                for a, b in ((rows + np.int32(i), columns + np.int32(j)), (columns + np.int32(j), rows + np.int32(i))):
                    yield pa.RecordBatch.from_arrays([pa.array(a.ravel()), pa.array(b.ravel()), pa.array(block.ravel())],
                                                     ["i", "j", "value"])
                    if i == j:
                        break

    def added(parts: DataFrame) -> DataFrame:
        return parts.repartition("i", "j", "part").sortWithinPartitions("i", "j", "part").mapInArrow(add, schema)

    none = df.sparkSession.range(0, 1, 1, 1).mapInArrow(lambda _: iter([tiles(np.zeros((width, width)), 0)]), schema)
    some = added(df.select(x).mapInArrow(fold, schema).unionByName(none))
    return added(some.withColumn("part", F.lit(0))).mapInArrow(spread, "i int, j int, value double")


# ---------------------------------------------------------------- chosen columns of a table

@dataclass
class ColumnFit:
    """Least-squares coefficients by term, and how many rows they rest on."""

    terms: list[str]
    coefficients: np.ndarray
    used_rows: int
    omitted_rows: int

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(t, float(c)) for t, c in zip(self.terms, self.coefficients, strict=True)],
                                     "term string, coefficient double")


def merge_moments(a: tuple, b: tuple) -> tuple:
    """Counts, means and centred products of two sets of rows as those of both together."""
    n = a[0] + b[0]
    if not a[0] or not b[0]:
        return (a if a[0] else b)[:3] + (a[3] + b[3],)
    apart = b[1] - a[1]
    return (n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n), a[3] + b[3])


def fit_columns(df: DataFrame, target: str, features: list[str], lam: float = 0.0) -> ColumnFit:
    """Coefficients of ``target`` on the intercept and ``features`` of any table.

    Rows with a null, NaN or infinite value in a chosen column are left out
    and counted.  Tasks reduce their rows to counts, means and centred
    products, which keep their precision whatever the columns' offsets and
    merge in any order.  ``lam`` is added to the intercept's entry too.  A
    singular system, also for want of rows, raises ``SingularSystem``.
    """
    import pyarrow as pa

    size = len(features) + 1
    schema = "part int, used bigint, omitted bigint, means array<double>, products array<double>"
    empty = (0, np.zeros(size), np.zeros((size, size)), 0)

    def packed(part: int, moments: tuple) -> pa.RecordBatch:
        n, means, products, omitted = moments
        return pa.RecordBatch.from_pylist([{"part": part, "used": n, "omitted": omitted, "means": means.tolist(),
                                            "products": products.ravel().tolist()}],
                                          pa.schema([("part", pa.int32()), ("used", pa.int64()), ("omitted", pa.int64()),
                                                     ("means", pa.list_(pa.float64())),
                                                     ("products", pa.list_(pa.float64()))]))

    def unpacked(row) -> tuple:
        return row["used"], np.array(row["means"]), np.array(row["products"]).reshape(size, size), row["omitted"]

    def fold(batches):
        from pyspark import TaskContext

        total = empty
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
            good = rows[np.isfinite(rows).all(axis=1)]
            means = good.mean(axis=0) if len(good) else np.zeros(size)
            total = merge_moments(total, (len(good), means, (good - means).T @ (good - means), len(rows) - len(good)))
        yield packed(TaskContext.get().partitionId() % 256, total)

    def merge(batches):
        found: dict[int, tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found[row["part"]] = merge_moments(found.get(row["part"], empty), unpacked(row))
        for part, moments in found.items():
            yield packed(part, moments)

    chosen = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, target])])
    total = empty
    for row in chosen.mapInArrow(fold, schema).repartition("part").mapInArrow(merge, schema).collect():  # 256 at most
        total = merge_moments(total, unpacked(row))
    n, means, products, omitted = total
    btb = np.zeros((size, size))
    btb[0, 0], btb[1:, 1:] = n, products[:-1, :-1]
    bty = np.append(n * means[-1], products[:-1, -1])
    return ColumnFit(["intercept", *features], solve_ridge(btb, bty, lam, means[:-1]), n, omitted)

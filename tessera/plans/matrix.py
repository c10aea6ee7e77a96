"""Least-squares jobs over the ``matrix_rows`` table (``row_id, x[16], y``).

Each function takes the session and the folder holding the tables and returns
a DataFrame.  The ``*_SQL`` constants state the deterministic results for
DuckDB over the same tables; tests compare the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import linalg
from tessera.sources.storage import run_dir, write_table
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

WIDTH = 16
LAMBDA_PATH = (0.0, 0.1, 1.0, 10.0, 100.0, 1000.0)

MATRIX_WITH_BIAS_SQL = """
SELECT row_id, list_concat([1.0::DOUBLE], x) AS b, y FROM matrix_rows
"""

VALIDATE_MATRIX_SQL = """
SELECT count(*) AS rows, count(y) AS rows_with_target,
       CAST(min(len(x)) AS INTEGER) AS min_width, CAST(max(len(x)) AS INTEGER) AS max_width,
       coalesce(count(y) = count(*) AND min(len(x)) = max(len(x)), false) AS complete
FROM matrix_rows
"""

GRAM_MATRIX_SQL = """
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       coalesce(sum(x[i + 1] * x[j + 1]), 0.0) AS value
FROM range(16) a(i) CROSS JOIN range(16) b(j) LEFT JOIN matrix_rows ON true
GROUP BY i, j
"""

CROSS_MOMENTS_SQL = """
SELECT 0 AS term, coalesce(sum(y), 0.0) AS value FROM matrix_rows WHERE y IS NOT NULL
UNION ALL
SELECT CAST(k + 1 AS INTEGER) AS term, coalesce(sum(x[k + 1] * y), 0.0) AS value
FROM range(16) t(k) LEFT JOIN (SELECT * FROM matrix_rows WHERE y IS NOT NULL) m ON true
GROUP BY k
"""


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_rows")


def matrix_with_bias(spark: SparkSession, root: str) -> DataFrame:
    """Design matrix rows ``[1, x...]`` with ``row_id`` and ``y`` carried over."""
    return linalg.matrix_with_bias(_rows(spark, root))


def validate_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Shape report: rows, rows with a target, smallest and largest width."""
    return linalg.validate_matrix(_rows(spark, root))


def gram_matrix(spark: SparkSession, root: str) -> DataFrame:
    """``X^T X`` of the 16 features over every row."""
    return linalg.gram_matrix(_rows(spark, root), WIDTH)


def cross_moments(spark: SparkSession, root: str) -> DataFrame:
    """``B^T y`` over rows with a target."""
    return linalg.cross_moments(_rows(spark, root), WIDTH)


def fit_coefficients(spark: SparkSession, root: str, lam: float = 0.0):
    """The fitted coefficients as a NumPy array, plus the normal equations."""
    eq = linalg.normal_equations(_rows(spark, root), WIDTH)
    linalg.check_shape(eq, WIDTH)
    return linalg.solve_ridge(eq.btb, eq.bty, lam, eq.shift), eq


def ridge_regression_run(spark: SparkSession, root: str, lam: float = 0.0,
                         out_dir: str | None = None) -> DataFrame:
    """Fit ridge regression with an intercept in one pass and store the coefficients.

    Rows without a target are left out of the fit and reported.  Every row
    must have 16 features, else the job fails.  Writes ``coefficients`` and
    ``report`` tables under ``out_dir`` (a new run folder by default).
    """
    beta, eq = fit_coefficients(spark, root, lam)
    if eq.rows_with_target < eq.rows:
        log.warning("%d of %d matrix rows have no target and were left out",
                    eq.rows - eq.rows_with_target, eq.rows)
    out = out_dir or run_dir(spark, "ridge_regression")
    coef = linalg.coefficients_frame(spark, beta)
    write_table(coef.coalesce(1), f"{out}/coefficients")
    report = spark.createDataFrame(
        [(eq.rows, eq.rows_with_target, eq.rows - eq.rows_with_target,
          eq.min_width, eq.max_width, float(lam))],
        "rows long, rows_with_target long, rows_without_target long, "
        "min_width int, max_width int, lambda double")
    write_table(report.coalesce(1), f"{out}/report")
    return spark.read.parquet(f"{out}/coefficients")


def ridge_lambda_path(spark: SparkSession, root: str,
                      lambdas=LAMBDA_PATH) -> DataFrame:
    """Coefficients for several penalties from one pass over the data."""
    eq = linalg.normal_equations(_rows(spark, root), WIDTH)
    linalg.check_shape(eq, WIDTH)
    rows = [(lam, term, float(c)) for lam, beta in linalg.ridge_path(eq, lambdas)
            for term, c in enumerate(beta)]
    return spark.createDataFrame(rows, "lambda double, term int, coefficient double")


def predict_linear(spark: SparkSession, root: str) -> DataFrame:
    """Score every row with the least-squares fit and report its residual."""
    beta, _ = fit_coefficients(spark, root, 0.0)
    return linalg.predict_linear(_rows(spark, root), beta)


def ridge_residual_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared residual of the least-squares fit over rows with a target."""
    return linalg.residual_rmse(predict_linear(spark, root))

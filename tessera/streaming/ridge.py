"""Least-squares coefficients kept current over a stream of matrix rows.

The state is the normal equations of all rows so far, a few hundred numbers
around a fixed point that the first batch chooses.  Every micro-batch adds
its own sums and writes the total under ``<out>_moments/batch_id=<n>``; a
replayed batch starts from the total before it and overwrites its own, so no
row counts twice.  Coefficients are written as soon as the rows determine
them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import linalg
from tessera.sources.storage import path_exists

TOTALS = "kind string, i int, j int, value double"


def _totals_before(spark: SparkSession, path: str, batch_id: int) -> dict[tuple[str, int, int], float]:
    """The stored sums of the last batch before ``batch_id``."""
    if not path_exists(spark, path):
        return {}
    log = spark.read.schema(f"{TOTALS}, batch_id bigint").parquet(path).where(F.col("batch_id") < batch_id)
    last = log.agg(F.max("batch_id")).first()[0]
    return {(r.kind, r.i, r.j): r.value for r in log.where(F.col("batch_id") == last).collect()}


def ridge_fit(rows: DataFrame, out: str, checkpoint: str, lam: float = 0.0,
              width: int = linalg.DEFAULT_WIDTH, available_now: bool = True) -> StreamingQuery:
    """Start the stream; batches write ``(term, coefficient)`` of the fit so far."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = _totals_before(spark, f"{out}_moments", batch_id)
        point = [v for (kind, i, _), v in sorted(totals.items()) if kind == "shift"]
        shift = np.array(point) if point else linalg.a_point(batch, width)
        for r in linalg.moments(batch, width, shift=shift).collect():
            key = (r.kind, r.i, r.j)
            if r.kind in ("min_width", "max_width"):
                totals[key] = r.value
            else:
                totals[key] = totals.get(key, 0.0) + r.value
        eq = linalg.equations_from_rows([(*key, value) for key, value in totals.items()], width)
        if not eq.rows:
            return
        totals |= {("shift", i, 0): float(v) for i, v in enumerate(shift)}
        (spark.createDataFrame([(*key, value) for key, value in totals.items()], TOTALS).coalesce(1)
         .write.mode("overwrite").parquet(f"{out}_moments/batch_id={batch_id}"))
        try:
            beta = linalg.solve_ridge(eq.btb, eq.bty, lam, shift)
        except linalg.SingularSystem:  # more rows may still determine the fit
            return
        (linalg.coefficients_frame(spark, beta).coalesce(1).write.mode("overwrite")
         .parquet(f"{out}/batch_id={batch_id}"))

    writer = rows.select("x", "y").writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """Coefficients of the latest batch; an error if the rows never determined any."""
    if not path_exists(spark, out):
        raise linalg.SingularSystem("singular system: the rows so far do not determine the coefficients")
    log = spark.read.parquet(out)
    last = log.agg(F.max("batch_id")).scalar()
    return log.filter(F.col("batch_id") == last).select("term", "coefficient")

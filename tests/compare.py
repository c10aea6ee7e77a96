"""Compare a Spark result with a DuckDB result, row for row, floats within tolerance."""

from __future__ import annotations

import math

import duckdb

TABLES = ["rating_lines", "catalog_lines", "flight_lines", "headline_lines", "new_headlines",
          "rec_requests", "matrix_rows"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else
                                              str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_match(spark_df, con, sql: str, tol: float = 1e-6) -> tuple[bool, str]:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    exp_raw = rel.fetchall()
    idx = [names.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in exp_raw]
    if len(got) != len(exp):
        return False, f"row counts differ: {len(got)} vs {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for a, b in zip(got, exp):
        if not _close(a, b, tol):
            return False, f"first difference: {a} vs {b}"
    return True, ""


def shuffled(df) -> tuple[int, int]:
    """Run ``df`` and return the rows and bytes that its shuffles wrote."""
    query = df._jdf.queryExecution()
    query.toRdd().count()
    total, plans = [0, 0], [query.executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind == "ShuffleQueryStageExec":
            plans.append(plan.plan())
        elif kind == "BroadcastQueryStageExec":
            plans.append(plan.plan())
        else:
            if kind == "ShuffleExchangeExec":
                for i, name in enumerate(("shuffleRecordsWritten", "shuffleBytesWritten")):
                    total[i] += plan.metrics().apply(name).value()
            children = plan.children()
            plans += [children.apply(i) for i in range(children.size())]
    return total[0], total[1]

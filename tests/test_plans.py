"""Plan shape and incremental merge behaviour."""

import os

from pyspark.sql import functions as F

from tessera.operators import ratings as rt
from tessera.plans import delay, matrix, recommendation
from tessera.sources.tables import RATING_LINES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(delay.flight_ingest_report(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in text


def test_recommendation_has_no_nested_loop_or_cartesian_join(spark, data_dir):
    text = plan_text(recommendation.recommend_formula(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "WindowGroupLimit" in text


def test_gram_matrix_runs_no_row_at_a_time_python(spark, data_dir):
    text = plan_text(matrix.gram_matrix(spark, f"{data_dir}/sf0.001"))
    assert "MapInArrow" in text or "PythonMapInArrow" in text
    assert "BatchEvalPython" not in text


def _landing(spark, n_files=4, per_file=25):
    """Made-up rating lines in several landing files; later files resend and revise pairs."""
    rows = []
    n = 0
    for f in range(n_files):
        for k in range(per_file):
            user, item = k % 6, (k * 7 + f) % 5
            ts = 1_700_000_000 + (k * 13 + f * 5) % 40
            rows.append((n, f"r{f}.dat", None, f"{user}::{item}::{1 + (n % 5)}::{ts}"))
            n += 1
    rows.append((n, "r3.dat", None, rows[0][3]))  # a line resent in a later file
    return spark.createDataFrame(rows, RATING_LINES)


def test_upsert_one_at_a_time_equals_all_at_once(spark, scratch):
    lines = _landing(spark)
    root = f"{scratch}/tables"
    lines.coalesce(1).write.parquet(f"{root}/rating_lines_tmp")
    files = [f for f in os.listdir(f"{root}/rating_lines_tmp") if f.endswith(".parquet")]
    os.rename(f"{root}/rating_lines_tmp/{files[0]}", f"{root}/rating_lines.parquet")
    one = recommendation.upsert_latest_ratings(spark, root, f"{scratch}/one", files_per_merge=1,
                                               compact_every=3)
    all_ = recommendation.upsert_latest_ratings(spark, root, f"{scratch}/all")
    assert sorted(one.collect()) == sorted(all_.collect())
    again = recommendation.upsert_latest_ratings(spark, root, f"{scratch}/one", files_per_merge=1,
                                                 compact_every=3)
    assert sorted(again.collect()) == sorted(one.collect())
    log = spark.read.parquet(f"{scratch}/one/merged_files")
    assert log.count() == 4 and log.agg(F.max("version")).first()[0] == 4
    assert [r.version for r in log.filter("full").collect()] == [3]
    from tessera.sources import ingest
    expected = rt.latest_per_pair(ingest.parse_ratings(lines))
    assert sorted(one.collect()) == sorted(expected.select(*one.columns).collect())

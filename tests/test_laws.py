"""Stated laws of trained outputs, on the tables themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import delay, matrix, recommendation, topics


def _check_tree(nodes, max_depth):
    rows = {r.node_id: r for r in nodes.collect()}
    children = {}
    for r in rows.values():
        if r.parent_id is not None:
            children.setdefault(r.parent_id, []).append(r.node_id)
    roots = [r for r in rows.values() if r.parent_id is None]
    assert len(roots) == 1 and roots[0].depth == 0
    for r in rows.values():
        assert r.depth <= max_depth and r.prediction in (0.0, 1.0)
        if r.is_leaf:
            assert r.node_id not in children and r.feature_index is None
        else:
            assert len(children[r.node_id]) == 2
            assert (r.threshold is None) != (r.left_categories is None)
            if r.left_categories is not None:
                assert r.feature_index in (0, 1, 4, 6, 7)
            for c in children[r.node_id]:
                assert rows[c].depth == r.depth + 1


@pytest.mark.parametrize("job,depth", [(delay.fit_delay_tree, 3), (delay.fit_delay_tree_deep, 9)])
def test_tree_node_tables(spark, data_dir, scratch, job, depth):
    _check_tree(job(spark, f"{data_dir}/sf0.01", out_dir=scratch), depth)


def test_kmeans_centres_numbered_without_gaps(spark, data_dir, scratch):
    centres = topics.fit_kmeans(spark, f"{data_dir}/sf0.01", out_dir=scratch).collect()
    ids = sorted(r.cluster_id for r in centres)
    assert 0 < len(ids) <= 100 and ids == list(range(len(ids)))
    assert all(len(r.center) == 100 and np.all(np.isfinite(r.center)) for r in centres)


def test_tuning_marks_the_lowest_rmse(spark, data_dir, scratch):
    rows = sorted(recommendation.tune_als(spark, f"{data_dir}/sf0.01", out_dir=scratch).collect(),
                  key=lambda r: r.grid_index)
    assert [(r.rank, r.reg_param, r.max_iter) for r in rows] == [
        (8, 0.1, 10), (8, 10.0, 10), (12, 0.1, 10), (12, 10.0, 10)]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].grid_index == min(rows, key=lambda r: (r.validation_rmse, r.grid_index)).grid_index


def test_fitted_factors_cover_train_ids(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    factors = recommendation.fit_als(spark, root, out_dir=scratch)
    train = spark.read.parquet(f"{scratch}/splits").filter("split = 'train'")
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    items = {r.item_id for r in train.select("item_id").distinct().collect()}
    got = factors.collect()
    assert {r.id for r in got if r.side == "user"} == users
    assert {r.id for r in got if r.side == "item"} == items
    assert all(len(r.factors) == 8 for r in got)
    again = recommendation.fit_als(spark, root, out_dir=f"{scratch}/again")
    first = {(r.side, r.id): r.factors for r in got}
    assert all(np.allclose(first[(r.side, r.id)], r.factors, atol=1e-6) for r in again.collect())


def test_lambda_path_shrinks(spark, data_dir):
    path = matrix.ridge_lambda_path(spark, f"{data_dir}/sf0.01").collect()
    norms = {}
    for r in path:
        norms.setdefault(r["lambda"], []).append(r.coefficient)
    ordered = [np.linalg.norm(norms[k]) for k in sorted(norms)]
    assert len(ordered) == 6 and all(len(v) == 17 for v in norms.values())
    assert all(a >= b - 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_error_rate_counts_test_rows(spark, data_dir, scratch):
    rate = delay.delay_error_rate(spark, f"{data_dir}/sf0.01", out_dir=scratch).first()
    split = spark.read.parquet(f"{scratch}/split")
    assert rate.test_rows == split.filter(F.col("split") == "test").count()
    assert rate.error_rate == pytest.approx(rate.wrong_rows / rate.test_rows)

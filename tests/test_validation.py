"""Fold assignment and masked cross-validation against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventpulse.plans import validation
from eventpulse.sources.tables import MODEL_ROWS_SCHEMA


def _rows(spark, n, masked, seed=0, noise=0.1):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        x = [float(rnd.randrange(0, 50)), float(rnd.randrange(0, 10)), float(rnd.randrange(1, 8)), float(i % 2)]
        y = 2.0 + 0.5 * x[0] - 1.5 * x[1] + 0.3 * x[2] + 4 * x[3] + rnd.gauss(0, noise * 10)
        out.append((1000 + 7 * i, x, y, i in masked))
    return out


def test_stratified_hand_case(spark):
    rows = spark.createDataFrame(_rows(spark, 20, {0, 4, 8, 12, 16}), MODEL_ROWS_SCHEMA)
    folds = validation.stratified_kfold_assign(rows, "in_subset", 5, 0).join(rows, "row_id")
    got = folds.groupBy("fold").agg(F.count("*").alias("n"), F.count_if("in_subset").alias("m")).collect()
    assert sorted((r.n, r.m) for r in got) == [(4, 1)] * 5


def test_kfold_balanced_repeatable_and_deduplicated(spark):
    data = _rows(spark, 503, set(range(0, 503, 3)))
    rows = spark.createDataFrame(data + data[:10], MODEL_ROWS_SCHEMA)
    a = {r.row_id: r.fold for r in validation.kfold_assign(rows, 5, 0).collect()}
    b = {r.row_id: r.fold for r in validation.kfold_assign(rows.repartition(9), 5, 0).collect()}
    assert a == b and len(a) == 503
    sizes = np.bincount(list(a.values()))
    assert sizes.max() - sizes.min() <= 1
    s = validation.stratified_kfold_assign(rows, "in_subset", 5, 0).join(rows.dropDuplicates(["row_id"]), "row_id")
    per = s.groupBy("in_subset", "fold").count().collect()
    for flag in (True, False):
        c = [r["count"] for r in per if r.in_subset == flag]
        assert max(c) - min(c) <= 1
    total = [r["count"] for r in s.groupBy("fold").count().collect()]
    assert max(total) - min(total) <= 1


def _ols_r2(train_x, train_y, test_x, test_y):
    X = np.column_stack([np.ones(len(train_x)), train_x])
    beta = np.linalg.lstsq(X, train_y, rcond=None)[0]
    pred = np.column_stack([np.ones(len(test_x)), test_x]) @ beta
    return 1 - np.sum((test_y - pred) ** 2) / np.sum((test_y - np.mean(test_y)) ** 2)


def test_cross_validation_matches_numpy_least_squares(spark):
    data = _rows(spark, 400, set(range(0, 400, 4)), noise=1.0)
    rows = spark.createDataFrame(data, MODEL_ROWS_SCHEMA)
    folds = {r.row_id: r.fold for r in validation.kfold_assign(rows, 5, 0).collect()}
    x = {rid: np.array(f) for rid, f, _, _ in data}
    y = {rid: lab for rid, _, lab, _ in data}
    m = {rid: mask for rid, _, _, mask in data}
    for side in ("test", "train"):
        got = {r.fold: r for r in validation.cross_validate(rows, 5, 0, "in_subset", side).collect()}
        for f in range(5):
            train = [r for r in folds if folds[r] != f and (side == "test" or m[r])]
            test = [r for r in folds if folds[r] == f and (side == "train" or m[r])]
            want = _ols_r2(np.array([x[r] for r in train]), np.array([y[r] for r in train]),
                           np.array([x[r] for r in test]), np.array([y[r] for r in test]))
            assert got[f].n_train == len(train) and got[f].n_test == len(test)
            assert abs(got[f].r2 - want) < 1e-6


def test_estimator_path_matches_least_squares(spark):
    rows = spark.createDataFrame(_rows(spark, 200, set(range(0, 200, 3)), noise=1.0), MODEL_ROWS_SCHEMA)
    fast = {r.fold: r for r in validation.cross_validate(rows, 5, 0, "in_subset", "test").collect()}
    ml = {r.fold: r for r in validation.cross_validate(rows, 5, 0, "in_subset", "test",
                                                         estimator=validation.default_regressor()).collect()}
    for f in range(5):
        assert (fast[f].n_train, fast[f].n_test) == (ml[f].n_train, ml[f].n_test)
        assert abs(fast[f].r2 - ml[f].r2) < 1e-6


def test_rank_deficient_features_use_minimum_norm(spark):
    data = [(i, [float(i % 7), float(i % 7), 1.0], 3.0 + 2.0 * (i % 7) + (i % 3) * 0.1, True) for i in range(60)]
    rows = spark.createDataFrame(data, MODEL_ROWS_SCHEMA)
    got = validation.cross_validate(rows, 3, 0, None, "test").collect()
    assert all(r.r2 is not None and r.r2 > 0.9 for r in got)


def test_without_mask_both_sides_are_plain_kfold(spark):
    rows = spark.createDataFrame(_rows(spark, 150, set(), noise=1.0), MODEL_ROWS_SCHEMA)
    a = sorted(validation.cross_validate(rows, 5, 0, None, "test").collect())
    b = sorted(validation.cross_validate(rows, 5, 0, None, "train").collect())
    assert [(r.fold, r.n_train, r.n_test) for r in a] == [(r.fold, r.n_train, r.n_test) for r in b]
    assert all(abs(x.r2 - y.r2) < 1e-9 for x, y in zip(a, b))


def test_wide_tables_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2_000, 500))
    y = x @ rng.normal(size=500) + 3 + rng.normal(size=2_000) * 5
    rows = spark.createDataFrame(
        pa.table({"row_id": np.arange(2_000), "features": list(x), "label": y, "in_subset": rng.random(2_000) < 0.3}))
    rows = rows.repartition(8)
    folds = {r.row_id: r.fold for r in validation.kfold_assign(rows).collect()}
    fold = np.array([folds[i] for i in range(2_000)])
    masked = np.array([r.in_subset for r in rows.orderBy("row_id").collect()])
    for row in validation.cross_validate(rows).collect():
        train, test = fold != row.fold, (fold == row.fold) & masked
        wide = np.column_stack([np.ones(2_000), x])
        beta, *_ = np.linalg.lstsq(wide[train], y[train])
        left = y[test] - wide[test] @ beta
        assert (row.n_train, row.n_test) == (train.sum(), test.sum())
        assert abs(row.r2 - (1 - left @ left / ((y[test] - y[test].mean()) ** 2).sum())) < 1e-8

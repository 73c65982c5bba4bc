import numpy as np
import pytest

from gridwell.operators import learn
from gridwell.operators.splits import stratified


def test_stratified_split_is_exact_for_every_class(spark):
    sizes = {"a": 90, "b": 10, "c": 1, "d": 47}
    rows = [(k, i) for k, n in sizes.items() for i in range(n)]
    split = stratified(spark.createDataFrame(rows, "label string, step long"), "label", ["step"], 0.7)
    train = {r.label: r["count"] for r in split.where("split = 'train'").groupBy("label").count().collect()}
    assert train == {k: n * 7 // 10 for k, n in sizes.items() if n * 7 // 10}
    assert split.count() == len(rows)


def test_linear_svr_reaches_the_smallest_objective(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(120, 2))
    y = 3 * x[:, 0] - x[:, 1] + 5 + rng.standard_t(2, size=120) * 0.3
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")
    coef = learn.linear_svr(df, ["a", "b"], "y")
    best = learn.svr_objective(df, coef, ["a", "b"], "y")
    for step in 0.05 * np.vstack([np.eye(3), -np.eye(3), rng.normal(size=(4, 3))]):
        other = 0.5 * np.sum((coef + step)[1:] ** 2) + np.abs(y - np.column_stack([np.ones(120), x]) @ (coef + step)).sum()
        assert best <= other * 1.0001
    assert coef == pytest.approx([5, 3, -1], abs=0.3)


def test_kernel_svm_separates_classes_that_no_line_does_without_storing_mapped_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2))
    ring = np.digitize(np.hypot(*x.T), [0.8, 1.5])
    rows = [(i, *map(float, p), "abc"[r]) for i, (p, r) in enumerate(zip(x, ring))]
    df = spark.createDataFrame(rows, "id long, x double, y double, label string")
    stored = set(spark.sparkContext._jsc.getPersistentRDDs().keys())
    found = learn.kernel_svm(df.where("id < 400"), df.where("id >= 400"), ["x", "y"], "label").toPandas()
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keys()) <= stored
    assert sorted(found["id"]) == list(range(400, 600))
    assert (found["_pred"] == found["label"]).mean() > 0.9


def test_hinge_readout_comes_near_the_smallest_objective(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 2))
    code = (x[:, 0] + 0.3 * rng.normal(size=300) > 0).astype(int)
    df = spark.createDataFrame([(*map(float, a), int(c)) for a, c in zip(x, code)], "a double, b double, code int")
    fmap, reg, sign = (lambda rows: rows / np.sqrt(2)), 0.01, 2 * code - 1

    def objective(w):
        return np.maximum(0, 1 - sign * (w[0] + fmap(x) @ w[1:])).mean() + reg / 2 * np.sum(w[1:] ** 2) / 2

    found = learn.hinge_readout(df, ["a", "b"], "code", 2, fmap, 2, reg)[:, 1]
    others = found + np.concatenate([rng.normal(size=(500, 3)) * s for s in (0.03, 0.1, 0.3, 1.0)])
    assert objective(found) <= min(map(objective, others)) * 1.01

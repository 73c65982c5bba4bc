import numpy as np
import pandas as pd

from gridwell.operators.neighbourhood import distance_outliers, local_outlier_factor


def brute_lof(v: np.ndarray, steps: np.ndarray, k: int) -> np.ndarray:
    n = len(v)
    d = np.abs(v[:, None] - v[None, :])
    nbrs = []
    for i in range(n):
        order = sorted((d[i, j], steps[j], j) for j in range(n) if j != i)[:k]
        nbrs.append([j for _, _, j in order])
    kdist = np.array([d[i, nbrs[i][-1]] for i in range(n)])
    lrd = np.array([1.0 / (np.mean([max(kdist[o], d[i, o]) for o in nbrs[i]]) + 1e-10) for i in range(n)])
    return np.array([np.mean([lrd[o] / lrd[i] for o in nbrs[i]]) for i in range(n)])


def test_lof_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    vals = np.round(rng.normal(size=90), 1)
    vals[:12] = 0.5
    vals[40] = 9.0
    steps = rng.permutation(90) * 3
    rows = [("p", int(s), float(v)) for s, v in zip(steps, vals)]
    rows += [("q", i, float(i)) for i in range(4)]
    df = spark.createDataFrame(rows, "participant string, step long, value double")
    got = local_outlier_factor(df, ["participant"], "value", "step", 5, block_rows=16).toPandas()
    assert set(got.participant) == {"p"}
    got = got.set_index("step")["lof"]
    ref = brute_lof(vals, steps, 5)
    for s, r in zip(steps, ref):
        assert abs(got[int(s)] - r) <= 1e-9 * max(1.0, abs(r))


def test_distance_outliers_match_brute_force(spark):
    rng = np.random.default_rng(4)
    u = np.concatenate([rng.random(60) * 0.3, [0.95, 0.2, 0.2, 0.2]])
    rows = [("p", i, float(x)) for i, x in enumerate(u)]
    df = spark.createDataFrame(rows, "participant string, step long, u double")
    got = distance_outliers(df, ["participant"], "u", 0.10, 0.99).toPandas().set_index("step")
    f = np.array([(np.abs(u - x) > 0.10).mean() for x in u])
    assert np.allclose(got.loc[range(len(u)), "f"].to_numpy(), f)
    assert (got.loc[range(len(u)), "outlier"].to_numpy() == (f > 0.99)).all()

import numpy as np
import pandas as pd
import pytest

from gridwell.operators import forecast as fc
from gridwell.operators.impute import interpolate


def test_interpolation_example_and_edges(spark):
    rows = [("a", s, v) for s, v in zip(range(5), [None, 1.0, None, 3.0, None])]
    rows += [("b", 0, None), ("b", 7, 2.0), ("b", 10, 5.0)]
    df = spark.createDataFrame(rows, "participant string, step long, v double")
    got = {(r.participant, r.step): r.v for r in interpolate(df, ["participant"], "step", ["v"], block=2).collect()}
    assert [got[("a", s)] for s in range(5)] == [1.0, 1.0, 2.0, 3.0, 3.0]
    assert got[("b", 0)] == 2.0 and got[("b", 10)] == 5.0


def test_ewma_example(spark):
    df = spark.createDataFrame([("p", i, float(v)) for i, v in enumerate([1, 2, 3])],
                               "participant string, pos long, value double")
    got = [r.e for r in fc.ewma(df, ["participant"], "value", {"e": 0.2}).orderBy("pos").collect()]
    assert got == pytest.approx([1.0, 1.555556, 2.147541], abs=1e-6)


def brute_patterns(ind: np.ndarray, ws: int):
    n, k = ind.shape
    out = []
    for t in range(n):
        w = ind[max(0, t - ws + 1): t + 1]
        flags = [bool(w[:, a].any()) for a in range(k)]
        for a in range(k):
            for b in range(k):
                ia = np.nonzero(w[:, a])[0]
                ib = np.nonzero(w[:, b])[0]
                flags.append(bool(len(ia) and len(ib) and ia.min() < ib.max()))
        for a in range(k):
            for b in range(a + 1, k):
                flags.append(bool((w[:, a] & w[:, b]).any()))
        out.append(flags)
    return np.array(out)


def test_ewma_outlasts_a_gap_longer_than_its_reach(spark):
    values = [4.0, 6.0, *[None] * 1000, 9.0, None]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "participant string, pos long, value double")
    got = [r.e for r in fc.ewma(df, ["participant"], "value", {"e": 0.2}, block_rows=100).orderBy("pos").collect()]
    assert got == pytest.approx(pd.Series(values, dtype=float).ewm(alpha=0.2).mean().tolist())

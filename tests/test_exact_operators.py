"""Exact sensor operators against plain NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridwell.operators.forecast import autocorrelation, partial_autocorrelation, seasonal_decompose
from gridwell.operators.grid import steps_overlapping
from gridwell.operators.learn import gaussian_nb
from gridwell.plans.wearable_grid import minmax_apply


def series(spark, **named):
    rows = [(k, i, float(v)) for k, values in named.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, pos long, x double")


def test_autocorrelation(spark):
    x = np.random.default_rng(3).normal(size=300).cumsum()
    got = {(r.k, r.lag): r.acf for r in autocorrelation(series(spark, a=x, flat=[2, 2, 2], one=[5]), ["k"], "x", 20).collect()}
    d = x - x.mean()
    want = {("a", h): (d[:-h] @ d[h:]) / (d @ d) for h in range(1, 21)} | {("flat", 1): None, ("flat", 2): None}
    assert got.keys() == want.keys()
    assert all(got[k] is None if v is None else got[k] == pytest.approx(v) for k, v in want.items())


def test_partial_autocorrelation_solves_the_yule_walker_equations(spark):
    x = np.random.default_rng(4).normal(size=200).cumsum()
    n, d = len(x), x - x.mean()
    g = np.array([d[:n - h] @ d[h:] / (n - h) for h in range(11)])
    got = [r.pacf for r in partial_autocorrelation(series(spark, a=x), ["k"], "x", 10).orderBy("lag").collect()]
    for h in range(1, 11):
        system = g[np.abs(np.subtract.outer(np.arange(h), np.arange(h)))]
        assert got[h - 1] == pytest.approx(np.linalg.solve(system, g[1:h + 1])[-1])


@pytest.mark.parametrize("period", [4, 7])
def test_seasonal_decompose(spark, period):
    x = np.random.default_rng(period).normal(size=60) + np.arange(60) * 0.3
    got = seasonal_decompose(series(spark, a=x, short=x[:2 * period - 1]), ["k"], "x", period).orderBy("position").collect()
    assert [(r.k, r.position) for r in got] == [("a", i) for i in range(60)]
    half = period // 2
    weights = np.ones(period) if period % 2 else np.array([0.5, *[1] * (period - 1), 0.5])
    trend = np.full(60, np.nan)
    trend[half:60 - half] = np.convolve(x, weights / period, "valid")
    phases = np.array([np.nanmean((x - trend)[p::period]) for p in range(period)])
    seasonal = (phases - phases.mean())[np.arange(60) % period]
    assert [np.nan if r.trend is None else r.trend for r in got] == pytest.approx(trend, nan_ok=True)
    assert [r.seasonal for r in got] == pytest.approx(seasonal)
    assert [r.deseason for r in got] == pytest.approx(x - seasonal)


def test_minmax_keeps_gaps_and_maps_constants_to_the_lower_bound(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, None, 5.0), (3, 6.0, 5.0), (4, 3.0, None)], "id int, x double, y double")
    bounds = df.agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"), F.min("y").alias("_lo1"), F.max("y").alias("_hi1"))
    got = minmax_apply(df, bounds, ["x", "y"], -1.0, 1.0).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, -1.0, -1.0), (2, None, -1.0), (3, 1.0, -1.0), (4, -0.5, None)]


def test_intervals_meet_every_step_they_touch_across_buckets(spark):
    step = 250_000_000
    rng = np.random.default_rng(9)
    steps = [int(s) for s in rng.integers(-20_000, 60_000, 200)]
    starts = [int(s) for s in rng.integers(-20_000 * step, 60_000 * step, 20)]
    spans = [(s, s + int(w)) for s, w in zip(starts, rng.integers(1, 20_000 * step, 20))] + [(4 * step, 5 * step)]
    points = spark.createDataFrame([("p", s) for s in {*steps, 3, 4, 5}], "k string, step long")
    intervals = spark.createDataFrame([("p", *s) for s in spans], "k string, a long, b long")
    got = sorted((r.step, r.a, r.b) for r in steps_overlapping(points, intervals, ["k"], step, "a", "b").collect())
    assert got == sorted((s, a, b) for s in {*steps, 3, 4, 5} for a, b in spans if a < (s + 1) * step and b > s * step)


def test_naive_bayes_far_from_zero(spark):
    rng = np.random.default_rng(11)
    centres = {"run": (1e6, 3.0), "sit": (1e6 + 2, 0.0), "walk": (1e6 + 1, -3.0)}
    rows = [(label, *map(float, rng.normal(c, 1.0))) for label, c in centres.items() for _ in range(60)]
    df = spark.createDataFrame(rows, "label string, x double, y double")
    got = gaussian_nb(df, df, ["x", "y"], "label").select("x", "y", "prediction", "probability").collect()

    labels, data = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    names = sorted(centres)
    means = np.array([data[labels == n].mean(axis=0) for n in names])
    variances = np.array([data[labels == n].var(axis=0) for n in names]) + 1e-9 * data.var(axis=0).max()
    for r in got:
        score = -(((np.array([r.x, r.y]) - means) ** 2 / variances + np.log(2 * np.pi * variances)).sum(axis=1)) / 2
        shares = np.exp(score - score.max())
        assert r.prediction == names[score.argmax()]
        assert r.probability == pytest.approx(1 / shares.sum(), rel=1e-5)

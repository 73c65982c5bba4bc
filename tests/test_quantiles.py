import numpy as np
import pytest

from gridwell.operators.impute import fill_with_stat
from gridwell.operators.profile import box_stats, describe
from gridwell.operators.quantiles import quantiles, value_counts
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def groups():
    """Values by group: one with most rows and many ties, a small one, a single row, and one whose key is NULL."""
    rng = np.random.default_rng(5)
    return {"hot": np.round(rng.normal(0, 3, 3000), 1), "few": np.array([4.0, -1.0, 2.5, 2.5]),
            "one": np.array([7.0]), None: rng.normal(50, 9, 101)}


@pytest.fixture(scope="module")
def rows(spark, groups):
    data = [(k, float(v)) for k, values in groups.items() for v in values]
    return spark.createDataFrame([*data, ("hot", None), ("few", float("nan")), ("none", None)], "k string, v double")


def test_quantiles_match_numpy(rows, groups):
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    counts = value_counts(rows.where("not isnan(v) or v is null"), ["k"], F.col("v"))
    for interpolate, method in ((True, "linear"), (False, "lower")):
        got = {r.k: (r.n, r.q) for r in quantiles(counts, probs, interpolate).select("key.k", "n", "q").collect()}
        assert got.keys() == groups.keys()
        for k, values in groups.items():
            assert got[k][0] == len(values)
            assert got[k][1] == pytest.approx(np.quantile(values, probs, method=method), abs=1e-12)


def test_describe_keeps_groups_without_values_and_null_keys(rows, groups):
    got = {r.k: r for r in describe(rows, ["k"], "v").collect()}
    assert got.keys() == {*groups, "none"}
    assert (got["none"].n, got["none"].q50) == (0, None)
    assert got["one"].std is None
    for k, values in groups.items():
        assert [got[k].q25, got[k].q50, got[k].q75] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))


def test_box_stats_counts_repeated_fliers(rows, groups):
    got = {r.k: r for r in box_stats(rows, "k", "v").collect()}
    for k, values in groups.items():
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert (got[k].whisker_low, got[k].whisker_high) == (inside.min(), inside.max())
        assert (got[k].n, got[k].n_fliers) == (len(values), len(values) - len(inside))


def test_median_fills_only_gaps(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", None, None), ("a", 4.0, None), ("b", None, 3.0)],
                               "k string, x double, y double")
    got = sorted((r.k, r.x, r.y) for r in fill_with_stat(df, ["k"], ["x", "y"], "median").na.fill(-1.0).collect())
    assert got == [("a", 1.0, -1.0), ("a", 2.5, -1.0), ("a", 4.0, -1.0), ("b", -1.0, 3.0)]


def test_empty_table(spark):
    assert describe(spark.createDataFrame([], "k string, v double"), ["k"], "v").count() == 0

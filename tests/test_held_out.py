import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwell.operators.bayes import accuracy_by_key, held_out_models, held_out_predictions
from gridwell.operators.learn import gaussian_nb
from gridwell.plans.validation import motion_windows, weekly_scores
from gridwell.plans.models import ACC6
from gridwell.plans.study import Study
from gridwell.sources.results import read_results, save_results


def predicted(train, labels, x):
    """Gaussian naive Bayes written out for one row: the label, or None where no feature varies or there are no rows."""
    if len(train) == 0 or (widest := train.var(axis=0).max()) == 0:
        return None
    costs = []
    for label in sorted(set(labels)):
        own = train[labels == label]
        spread = own.var(axis=0) + 1e-9 * widest
        score = math.log(len(own) / len(train)) - (np.log(2 * math.pi * spread) / 2 + (x - own.mean(axis=0)) ** 2 / (2 * spread)).sum()
        costs.append((-score, label))
    return min(costs)[1]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows far from zero, with a key that holds a third of all, a label of one key only and a constant key."""
    rng = np.random.default_rng(3)
    keys = np.where(rng.random(400) < 0.35, 2, rng.integers(0, 7, 400))
    labels = np.array(["a", "b", "c"])[rng.integers(0, 3, 400)]
    labels[keys == 6] = "only here"
    x = 1e6 + rng.normal(size=(400, 3)) + np.array([0, 1, 2])[(labels == "b").astype(int)][:, None]
    x[keys == 0] = 5.0
    return keys, labels, x


@pytest.mark.parametrize("later", [True, False])
def test_held_out_predictions_equal_refitting_for_every_key(spark, rows, later):
    keys, labels, x = rows
    frame = spark.createDataFrame([(i, int(k), str(l), *map(float, v)) for i, (k, l, v) in enumerate(zip(keys, labels, x))],
                                  "id int, key int, label string, f0 double, f1 double, f2 double")
    found = {r.id: (r.n_train, r.prediction) for r in
             held_out_predictions(frame, "key", ["f0", "f1", "f2"], "label", later).collect()}
    for i, key in enumerate(keys):
        seen = keys != key if later else keys < key
        assert found[i] == (seen.sum(), predicted(x[seen], labels[seen], x[i]))


def test_rows_and_class_lists_agree_with_one_model(spark, rows):
    keys, labels, x = rows
    frame = spark.createDataFrame([(i, str(l), *map(float, v)) for i, (l, v) in enumerate(zip(labels, x))],
                                  "id int, label string, f0 double, f1 double, f2 double")
    train, test = frame.where("id % 3 > 0"), frame.where("id % 3 = 0")
    known = np.arange(len(x)) % 3 > 0
    got = gaussian_nb(train, test, ["f0", "f1", "f2"], "label").collect()
    assert len(got) == (~known).sum() and all(1 / 4 <= r.probability <= 1 for r in got)
    assert all(r.prediction == predicted(x[known], labels[known], x[r.id]) for r in got)
    assert gaussian_nb(train.limit(0), test, ["f0"], "label").count() == 0


def test_single_key_and_constant_features_have_no_model(spark):
    frame = spark.createDataFrame([(1, "a", 0.1), (1, "b", 0.1), (2, "a", 0.1)], "key int, label string, f double")
    assert {r.key: (r.n_train, len(r.model)) for r in held_out_models(frame, "key", ["f"], "label").collect()} == {1: (1, 0), 2: (2, 0)}
    scores = accuracy_by_key(held_out_predictions(frame.where("key = 1"), "key", ["f"], "label"), "key", "label").collect()
    assert [tuple(r) for r in scores] == [(1, 0, 2, None)]


def test_later_weeks_never_change_earlier_scores(spark):
    rng = np.random.default_rng(8)
    made_up = [(day, "Sitting" if v[0] > 0 else "Walking", *map(float, v)) for day, v in
               zip(np.sort(rng.integers(0, 28, 300)).tolist(), rng.normal(size=(300, 6)))]
    frame = spark.createDataFrame(made_up, "day int, label string, " + ", ".join(f"{f} double" for f in ACC6)).withColumn(
        "ts", F.expr("timestamp'2026-03-02 00:00:00' + make_interval(0, 0, 0, day)"))
    everything = {r.week_start: tuple(r) for r in weekly_scores(frame).collect()}
    earlier = {r.week_start: tuple(r) for r in weekly_scores(frame.where("day < 14")).collect()}
    assert len(everything) == 4 and len(earlier) == 2
    assert all(everything[w] == row for w, row in earlier.items())
    first, *rest = [everything[w] for w in sorted(everything)]
    assert first[1] == 0 and first[3] is None and all(r[3] > 0.7 for r in rest)


def test_a_rerun_replaces_its_own_entries_only(spark, tmp_path):
    path = str(tmp_path / "scores")
    save_results(spark.createDataFrame([(1, 0.5), (2, 0.6), (None, 0.1)], "week int, accuracy double"), path)
    save_results(spark.createDataFrame([(2, None)], "week int, accuracy double"), path)
    assert {tuple(r) for r in read_results(spark, path, ["week"]).collect()} == {(1, 0.5), (2, None), (None, 0.1)}
    assert read_results(spark, path, ["week"], history=True).count() == 4


def test_motion_windows_equal_pandas(spark, small):
    src = Study(spark, small)
    found, feats = motion_windows(src)
    found = found.toPandas().set_index(["participant", "folder", "window"])
    samples = src.tables.phone_samples.where("time_s >= 0").toPandas()
    last = samples[samples.sensor == "Accelerometer"].groupby(["participant", "folder"]).time_s.max()
    length = last.map(lambda m: 300 if abs(m - 300) < abs(m - 600) else 600).rename("length")
    samples = samples.join(length, on=["participant", "folder"]).query("time_s <= length")
    samples["window"] = (samples.time_s // 15).astype(int)
    gyr = samples[samples.sensor == "Gyroscope"].groupby(["participant", "folder", "window"]).y
    joined = found.join(gyr.agg(m="mean", s=lambda v: v.std(ddof=0)))
    assert len(found) > 20 and len(feats) == 24
    assert np.allclose(joined.gyr_y_mean, joined.m) and np.allclose(joined.gyr_y_std, joined.s)

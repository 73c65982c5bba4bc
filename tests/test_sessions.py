import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridwell.operators.kalman import kalman_levels
from gridwell.operators.lags import best_lag
from gridwell.operators.sessions import numbered_stretches, session_spans
from gridwell.plans import study, wearable_sessions

SECOND = 1_000_000_000
READING = "participant string, device string, sensor string, timestamps long, value double"


def filtered(steps, values, q=1.0, r=16.0):
    level, var, last, out = None, None, None, []
    for s, v in zip(steps, values):
        if level is not None:
            var += q * (s - last)
            if v is not None:
                k = var / (var + r)
                level, var = level + k * (v - level), (1 - k) * var
        elif v is not None:
            level, var = v, r
        last = s
        out.append(level)
    return out


def test_kalman_levels_match_one_pass_over_the_series(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for p, first in (("a", -40), ("b", 1000)):
        steps = first + np.cumsum(rng.integers(1, 40, 150))
        dense = [float(v) for v in rng.normal(1000, 5, 150)]
        sparse = [float(v) if rng.random() < 0.05 else None for v in rng.normal(0, 5, 150)]
        rows += [(p, int(s), x, y, None) for s, x, y in zip(steps, dense, sparse)]
        want |= {(p, int(s)): w for s, *w in zip(steps, filtered(steps, dense), filtered(steps, sparse))}
    df = spark.createDataFrame(rows, "participant string, step long, x double, y double, z double")
    got = kalman_levels(df, ["participant"], ["x", "y", "z"], block_steps=64).collect()
    assert len(got) == len(rows)
    for r in got:
        x, y = want[(r.participant, r.step)]
        assert r.x_kalman == pytest.approx(x, abs=1e-9) and r.z_kalman is None
        assert r.y_kalman is None if y is None else r.y_kalman == pytest.approx(y, abs=1e-9)


def test_sessions_split_only_beyond_the_gap(spark):
    times = [("a", s * SECOND) for s in (0, 60, 121, 60)] + [("b", 5 * SECOND), ("b", 65 * SECOND + 1), ("b", None)]
    df = spark.createDataFrame(times, "participant string, timestamps long")
    got = {tuple(r) for r in session_spans(numbered_stretches(df)).collect()}
    assert got == {("a", 1, 0, 60 * SECOND, 3), ("a", 2, 121 * SECOND, 121 * SECOND, 1),
                   ("b", 1, 5 * SECOND, 5 * SECOND, 1), ("b", 2, 65 * SECOND + 1, 65 * SECOND + 1, 1)}


def test_sessions_hold_every_sample(spark, odd, tmp_path):
    got = wearable_sessions.recording_sessions(spark, odd, str(tmp_path)).toPandas()
    names = ("wearable_motion", "wearable_readings", "wearable_followup")
    raw = pd.concat([pd.read_parquet(f"{odd}/{n}.parquet")[["participant", "timestamps"]] for n in names]).dropna()
    raw = raw.sort_values(["participant", "timestamps"])
    raw["session"] = (raw.groupby("participant").timestamps.diff() > 60 * SECOND).groupby(raw.participant).cumsum() + 1
    want = raw.groupby(["participant", "session"]).timestamps.agg(["min", "max", "size"]).reset_index()
    assert sorted(map(tuple, got.to_numpy())) == sorted(map(tuple, want.to_numpy()))
    steps = spark.read.parquet(str(tmp_path / "steps"))
    assert steps.count() == len((raw.assign(step=raw.timestamps // 250_000_000))[["participant", "step"]].drop_duplicates())


def test_best_lag_matches_correlations(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=400)
    y = np.roll(x, 7) + rng.normal(scale=0.3, size=400)
    x[rng.random(400) < 0.1] = np.nan
    rows = [("a", i, None if np.isnan(v) else float(v), float(w)) for i, (v, w) in enumerate(zip(x, y))]
    rows += [("still", i, 1.0, float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "participant string, step long, x double, y double")
    got = best_lag(df, ["participant"], "x", "y", 10, 120, block_steps=50).collect()
    pairs = pd.DataFrame({"x": x, "y": pd.Series(y).shift(-7)}).dropna()
    assert [(r.participant, r.lag, r.n_pairs) for r in got] == [("a", 7, len(pairs))]
    assert got[0].correlation == pytest.approx(pairs.x.corr(pairs.y), abs=1e-9)


def test_daily_summary_cuts_days_and_joins_overlaps(spark, tmp_path):
    midnight = 20_000 * 86_400 * SECOND
    labels = [("a", midnight - 600 * SECOND, midnight + 300 * SECOND, " walking"),
              ("a", midnight, midnight + 600 * SECOND, "Walking"), ("a", midnight, None, "Running"),
              ("a", midnight + 900 * SECOND, midnight + 960 * SECOND, "WALKING")]
    beats = [(0, 70.0), (0, 70.0), (599, 90.0), (600, 200.0), (30, 0.0), (40, float("nan")), (50, None), (901, 80.0)]
    spark.createDataFrame(labels, "participant string, label_start long, label_end long, label string") \
        .write.parquet(str(tmp_path / "activity_labels.parquet"))
    spark.createDataFrame([("a", "smartwatch", "heart_rate", midnight + s * SECOND, v) for s, v in beats], READING) \
        .write.parquet(str(tmp_path / "wearable_readings.parquet"))
    got = {tuple(r) for r in wearable_sessions.daily_activity_summary(spark, str(tmp_path)).collect()}
    day = dt.date(1970, 1, 1) + dt.timedelta(days=20_000)
    assert got == {("a", day - dt.timedelta(days=1), "Walking", 10.0, 0, None, None),
                   ("a", day, "Walking", 11.0, 3, 80.0, 90.0)}


def test_trips_measure_the_averaged_track(spark, odd):
    got = study.location_trip_summary(spark, odd).toPandas()
    fixes = pd.read_parquet(f"{odd}/location_fixes.parquet").drop_duplicates()
    fixes = fixes.dropna(subset=["time_s", "latitude", "longitude"])
    lengths = {(r.participant, r.folder): r.length_s
               for r in study.phone.recording_lengths(study.Study(spark, odd).good()).collect()}
    assert len(got)
    for r in got.itertuples():
        f = fixes[(fixes.participant == r.participant) & (fixes.folder == r.folder)]
        f = f[f.time_s <= lengths[(r.participant, r.folder)]]
        track = np.radians(f.groupby(f.time_s // 15)[["latitude", "longitude"]].mean().to_numpy())
        xyz = np.column_stack([np.cos(track[:, 0]) * np.cos(track[:, 1]), np.cos(track[:, 0]) * np.sin(track[:, 1]),
                               np.sin(track[:, 0])])
        hops = 2 * np.arcsin(np.linalg.norm(np.diff(xyz, axis=0), axis=1) / 2)
        assert r.n_fixes == len(f) and r.distance_m == pytest.approx(6_371_000 * hops.sum(), abs=1e-3)
        assert r.speed_median == pytest.approx(f.velocity.median(), nan_ok=True)
        assert r.speed_share == pytest.approx(f.velocity.notna().mean())


def test_words_keep_letters_that_lower_case_to_two(spark):
    df = spark.createDataFrame([("İzmir, 2nd RUN",)], "comment string")
    assert df.select(study.words("comment").alias("w")).first().w == ["i̇zmir", "2nd", "run"]

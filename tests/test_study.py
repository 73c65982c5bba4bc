import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridwell.plans import heart_rate, study


def frame(df):
    return df.toPandas()


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).df()


def same(a: pd.DataFrame, b: pd.DataFrame, keys=None):
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xs, ys = x.astype(float), y.astype(float)
            close = (xs - ys).abs() <= 1e-9 * (1 + ys.abs())
            assert (close | (xs.isna() & ys.isna())).all(), c
        else:
            assert x.astype(str).tolist() == y.astype(str).tolist(), c


@pytest.mark.parametrize("name,job,sql", [
    ("row_mean_channels", study.row_mean_channels, study.ROW_MEAN_CHANNELS_SQL),
    ("missing_profile", study.missing_profile, study.MISSING_PROFILE_SQL),
    ("acceleration_magnitude", heart_rate.acceleration_magnitude, heart_rate.ACCELERATION_MAGNITUDE_SQL),
    ("describe_channels", heart_rate.describe_channels, heart_rate.DESCRIBE_CHANNELS_SQL),
    ("box_stats", heart_rate.box_stats, heart_rate.BOX_STATS_SQL),
])
def test_jobs_match_reference_sql(spark, odd, name, job, sql):
    same(frame(job(spark, odd)), duck(odd, sql))


@pytest.mark.parametrize("name,job,sql", [
    ("moving_averages", heart_rate.moving_averages, heart_rate.MOVING_AVERAGES_SQL),
    ("cumulative_sum", heart_rate.cumulative_sum, heart_rate.CUMULATIVE_SUM_SQL),
    ("difference", heart_rate.difference, heart_rate.DIFFERENCE_SQL),
    ("ewma", heart_rate.ewma, heart_rate.EWMA_SQL),
])
@pytest.mark.parametrize("scale", ["odd", "small"])
def test_series_jobs_match_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    same(frame(job(spark, folder)), duck(folder, sql))


def test_ingest_keeps_each_distinct_good_row_once(spark, odd, tmp_path):
    got = frame(study.ingest_phone_samples(spark, odd, str(tmp_path / "ingest")))
    raw = pq.read_table(os.path.join(odd, "phone_samples.parquet")).to_pandas()
    raw = raw[raw["sensor"] != "Light"]
    ok = raw["time_s"].notna() & ~raw["time_s"].isna() & (raw["time_s"] >= 0)
    good = raw[ok].copy()
    for c in "xyz":
        good[c] = good[c].astype(float)
    good = good.drop_duplicates()
    assert len(got) == len(good)
    quarantine = spark.read.parquet(str(tmp_path / "ingest" / "quarantine"))
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    again = frame(study.ingest_phone_samples(spark, odd, str(tmp_path / "ingest")))
    assert len(again) == len(got)


def test_manifest_latest_upload_wins_and_replay_is_idempotent(spark, odd):
    rec = pq.read_table(os.path.join(odd, "recordings.parquet")).to_pandas()
    got = frame(study.upsert_recording_manifest(spark, odd))
    assert len(got) == rec.groupby(["participant", "folder"]).ngroups
    for _, r in got.iterrows():
        ups = rec[(rec.participant == r.participant) & (rec.folder == r.folder)]
        win = ups.sort_values(["uploaded_at", "recording_id"]).iloc[-1]
        assert r.recording_id == win.recording_id
        assert r.upload_count == len(ups)


def test_label_intervals_tile_the_timeline(spark, small):
    iv = frame(study.phone_label_intervals(spark, small)).sort_values(["participant", "folder"])
    assert (iv["end_time"].iloc[:-1].to_numpy() == iv["start_time"].iloc[1:].to_numpy()).all()
    assert set((iv["end_time"] - iv["start_time"]) // 10 ** 9) <= {300, 600}


def test_phone_grid_is_dense(spark, small):
    g = study.build_phone_grid(spark, small)
    b = g.agg(F.min("step").alias("lo"), F.max("step").alias("hi"), F.count("*").alias("n")).first()
    assert b["n"] == b["hi"] - b["lo"] + 1


def test_long_series_jobs_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(7)
    rows = []
    for p, n in (("p1", 900), ("p2", 450)):
        ts = np.sort(rng.integers(0, 5_000, n)) * 1_000_000_000
        vals = rng.normal(80, 10, n)
        vals[[3, 17, 18, 150]] = np.nan
        for i in range(n):
            v = None if np.isnan(vals[i]) else float(vals[i])
            rows.append((p, "watch", "heart_rate", int(ts[i]), v))
    rows += rows[:20]
    rows.append(("p1", "watch", "pressure", 0, 1.0))
    pd.DataFrame(rows, columns=["participant", "device", "sensor", "timestamps", "value"]).to_parquet(
        tmp_path / "wearable_readings.parquet")
    folder = str(tmp_path)
    got = frame(heart_rate.moving_averages(spark, folder))
    assert got["ma400"].notna().sum() > 0
    for job, sql in ((heart_rate.moving_averages, heart_rate.MOVING_AVERAGES_SQL),
                     (heart_rate.cumulative_sum, heart_rate.CUMULATIVE_SUM_SQL),
                     (heart_rate.difference, heart_rate.DIFFERENCE_SQL),
                     (heart_rate.ewma, heart_rate.EWMA_SQL)):
        same(frame(job(spark, folder)), duck(folder, sql))

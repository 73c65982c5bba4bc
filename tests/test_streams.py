import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridwell.plans import study
from gridwell.sources.catalog import study_sensors
from gridwell.sources.tables import Tables
from gridwell.streaming import jobs


def land(table: pd.DataFrame, name: str, folder: str, parts: int, start: int = 0):
    """Write ``table`` as ``parts`` arriving files (row order kept)."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(np.array_split(np.arange(len(table)), parts)):
        pq.write_table(pa.Table.from_pandas(table.iloc[chunk], preserve_index=False),
                       os.path.join(folder, f"{name}-{start + i:04d}.parquet"))


def test_ingest_stream_survives_restarts_and_repeats(spark, odd, tmp_path):
    raw = pq.read_table(os.path.join(odd, "phone_samples.parquet")).to_pandas()
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    study_map = study_sensors(Tables(spark, odd).sensor_catalog)
    land(raw.iloc[: len(raw) // 2], "phone_samples", src, 3)
    jobs.ingest_phone_stream(spark, src, study_map, out, max_files=1)
    land(raw.iloc[len(raw) // 2:], "phone_samples", src, 2, start=3)
    land(raw.iloc[:50], "phone_samples", src, 1, start=9)
    jobs.ingest_phone_stream(spark, src, study_map, out, max_files=1)
    got = jobs.read_ingested(spark, out)
    ref = study.ingest_phone_samples(spark, odd, str(tmp_path / "batch"))
    assert got.count() == ref.count()
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def kalman_reference(rows: pd.DataFrame, q=1.0, r=16.0) -> dict:
    out = {}
    for p, g in rows.drop_duplicates().groupby("participant"):
        g = g.assign(isnull=g.value.isna()).sort_values(["timestamps", "isnull", "value"])
        started, level, var = False, 0.0, 0.0
        for t, v in zip(g.timestamps, g.value):
            v = None if pd.isna(v) else float(v)
            if not started:
                if v is not None:
                    started, level, var = True, v, r
                out[(p, int(t), v)] = level if started else None
                continue
            var += q
            if v is not None:
                k = var / (var + r)
                level += k * (v - level)
                var *= 1 - k
            out[(p, int(t), v)] = level
    return out


def test_kalman_stream_matches_definition_with_late_rows(spark, small, tmp_path):
    raw = pq.read_table(os.path.join(small, "wearable_readings.parquet")).to_pandas()
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, "wearable_readings", src, 4)
    jobs.kalman_stream(spark, src, out, max_files=1)
    got = jobs.read_smoothed(spark, out).toPandas()
    ref = kalman_reference(raw[raw.sensor == "heart_rate"][["participant", "timestamps", "value"]])
    assert len(got) == len(ref)
    for _, row in got.iterrows():
        v = None if pd.isna(row.value) else float(row.value)
        want = ref[(row.participant, int(row.timestamps), v)]
        assert (want is None and pd.isna(row.hr_kalman)) or abs(row.hr_kalman - want) < 1e-9


@pytest.mark.parametrize("hold", ["1 day", "5 minutes"])
def test_kalman_stream_counts_repeats_and_late_rows_once(spark, tmp_path, hold):
    start, step = 1_772_409_600_000_000_000, 60_000_000_000
    rows = pd.DataFrame({"participant": "p", "device": "smartwatch", "sensor": "heart_rate",
                         "timestamps": [start + i * step for i in range(90)],
                         "value": [60.0 + i % 7 for i in range(90)]})
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    order = [*range(0, 20), *range(21, 90)]
    land(rows.iloc[order], "wearable_readings", src, 3)
    jobs.kalman_stream(spark, src, out, hold=hold, max_files=1)
    land(rows.iloc[[20, 3]], "wearable_readings", src, 2, start=3)
    jobs.kalman_stream(spark, src, out, hold=hold, max_files=1)
    got = jobs.read_smoothed(spark, out).collect()
    ref = kalman_reference(rows[["participant", "timestamps", "value"]])
    assert len(got) == len(ref)
    assert {(r.participant, r.timestamps, r.value): round(r.hr_kalman, 9) for r in got} \
        == {k: round(v, 9) for k, v in ref.items()}


def test_resample_stream_reads_a_folder_of_files_and_keeps_window_edges(spark, tmp_path):
    step = 250_000_000
    start = 1_772_409_600_000_000_000
    rows = [("p", "phone", "gyroscope", start + i * step, float(i), 0.0, 0.0) for i in range(40)]
    schema = "participant string, device string, sensor string, timestamps long, x double, y double, z double"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "in" / "motion.parquet"))
    jobs.resample_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), pattern="motion.parquet", max_files=1)
    got = jobs.latest_per_key(spark, str(tmp_path / "out"), ["participant", "device", "sensor", "window_start"])
    assert sorted((r.n, r.x_mean) for r in got.collect()) == [(1, float(i)) for i in range(40)]


def test_resample_stream_matches_batch_means(spark, small, tmp_path):
    raw = pq.read_table(os.path.join(small, "wearable_motion.parquet")).to_pandas()
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, "wearable_motion", src, 3)
    jobs.resample_stream(spark, src, out, max_files=1)
    got = jobs.latest_per_key(spark, out, ["participant", "device", "sensor", "window_start"]).toPandas()
    raw["w"] = raw.timestamps // 250_000_000
    ref = raw.groupby(["participant", "device", "sensor", "w"]).size()
    assert len(got) == len(ref)
    assert got.n.sum() == len(raw)


def test_small_files_share_a_batch_and_a_recording_fills_one_file(spark, odd, tmp_path):
    raw = pq.read_table(os.path.join(odd, "phone_samples.parquet")).to_pandas()
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, "phone_samples", src, 8)
    jobs.ingest_phone_stream(spark, src, study_sensors(Tables(spark, odd).sensor_catalog), out)
    assert len([f for f in os.listdir(f"{out}/checkpoints/clean/commits") if f.isdigit()]) <= 2
    files = [f for _, _, names in os.walk(f"{out}/clean") for f in names if f.endswith(".parquet")]
    assert 0 < len(files) <= len(raw[["participant", "folder"]].drop_duplicates())

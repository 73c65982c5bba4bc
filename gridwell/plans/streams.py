"""Stream jobs run to completion over a folder's tables (``availableNow``), results read back.

Each run uses a fresh output folder under the checkpoint folder; the
streaming functions in ``gridwell.streaming.jobs`` take explicit source and
output paths for use on live landing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwell.session import configure, scratch_dir
from gridwell.sources.catalog import study_sensors
from gridwell.sources.tables import Tables
from gridwell.streaming import jobs


def stream_ingest_phone_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or scratch_dir(spark, "phone_stream")
    jobs.ingest_phone_stream(spark, folder, study_sensors(Tables(spark, folder).sensor_catalog), out,
                             pattern="phone_samples.parquet")
    return jobs.read_ingested(spark, out)


def stream_resample_wearables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or scratch_dir(spark, "wearable_stream")
    jobs.resample_stream(spark, folder, out, pattern="wearable_motion.parquet")
    keys = ["participant", "device", "sensor", "window_start"]
    return jobs.latest_per_key(spark, out, keys).select(*keys, "n", "x_mean", "y_mean", "z_mean")


def stream_kalman_heart_rate(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or scratch_dir(spark, "kalman_stream")
    jobs.kalman_stream(spark, folder, out, pattern="wearable_readings.parquet")
    return jobs.read_smoothed(spark, out)

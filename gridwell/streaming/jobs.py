"""Restartable Structured Streaming jobs over arriving sample files.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again resumes where it left off; a job run with the
``availableNow`` trigger processes what has landed and stops.

* ``ingest_phone_stream``: the ingest rules of the batch job, with streaming
  de-duplication over whole rows (state in the checkpoint) into a file sink,
  whose commit log writes every row once; bad rows go to a quarantine sink.
* ``resample_stream``: 250 ms means per (participant, device, sensor) under a
  watermark; each micro-batch upserts the windows it changed, keyed by window,
  so late rows within the bound still count.
* ``kalman_stream``: a causal local-level Kalman filter per participant in
  ``applyInPandasWithState``.  Rows wait in state until the watermark passes
  them, are then filtered in time order and emitted as final; rows not yet
  final are emitted provisionally and again whenever a late row changes them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from gridwell.functions.scalars import clean_double
from gridwell.operators.grid import floor_div
from gridwell.operators.kalman import kalman_levels
from gridwell.operators.series import POS, with_positions
from gridwell.sources import phone
from gridwell.sources.tables import SCHEMAS

BATCH = "batch_id"
DAY_NS = 86_400_000_000_000
BATCH_BYTES = 256 * 1024 * 1024


def _source(spark: SparkSession, name: str, source: str, pattern: str | None, max_files: int | None):
    """A file stream of table ``name`` from the folder ``source``.

    ``pattern`` names the table in that folder, be it one file or a folder of
    files; without it all files in ``source`` belong to the table.  A
    micro-batch takes ``BATCH_BYTES`` bytes of files, or ``max_files`` of them: every
    batch costs a commit of all state, however few rows it brings.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # Written as a glob, the name may stand for a file as well as a folder.
    return reader.parquet(f"{source}/[{pattern[0]}]{pattern[1:]}" if pattern else source)


def _run(writer, trigger_once: bool = True):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------------ ingest

def ingest_phone_stream(spark: SparkSession, source: str, study: dict[str, list[str]], out: str,
                        pattern: str | None = None, max_files: int | None = None) -> None:
    """Ingest the sample files under ``source`` into ``out/clean`` and ``out/quarantine``.

    ``out/checkpoints`` keeps the progress of both sinks.
    """
    raw = _source(spark, "phone_samples", source, pattern, max_files)
    tagged = phone.classify_samples(raw, study)
    good = (tagged.where(F.col("reason").isNull())
            .select("participant", "folder", F.substring_index("folder", "-", 1).alias("activity"), "sensor",
                    "time_s", clean_double("x").alias("x"), clean_double("y").alias("y"),
                    clean_double("z").alias("z"))
            .dropDuplicates()
            # A recording's rows go to one task, so that a batch doesn't write a file per task and participant.
            .repartition("participant", "folder"))
    _run(good.writeStream.format("parquet").outputMode("append").partitionBy("participant")
         .option("checkpointLocation", f"{out}/checkpoints/clean").option("path", f"{out}/clean"))
    bad = tagged.where(F.col("reason").isNotNull())
    _run(bad.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out}/checkpoints/quarantine").option("path", f"{out}/quarantine"))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema("participant string, folder string, activity string, sensor string, "
                              "time_s double, x double, y double, z double")
            .parquet(f"{out}/clean").select(*phone.SAMPLE_COLUMNS))


# ---------------------------------------------------------------- resample

def _upsert_batches(out: str):
    """foreachBatch writer: each batch's rows land in their own folder, rewritten on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batches/{BATCH}={batch_id}")
    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key of an upsert folder."""
    rows = spark.read.parquet(f"{out}/batches")
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)


def resample_stream(spark: SparkSession, source: str, out: str, step_ms: int = 250,
                    lateness: str = "30 minutes", pattern: str | None = None, max_files: int | None = None) -> None:
    raw = _source(spark, "wearable_motion", source, pattern, max_files)
    timed = raw.withColumn("event_time", F.timestamp_micros(F.expr("timestamps div 1000")))
    agg = (timed.withWatermark("event_time", lateness)
           .groupBy("participant", "device", "sensor", F.window("event_time", f"{step_ms} milliseconds"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg(clean_double("x")).alias("x_mean"),
                F.avg(clean_double("y")).alias("y_mean"), F.avg(clean_double("z")).alias("z_mean")))
    rows = agg.select("participant", "device", "sensor", F.col("window.start").alias("window_start"),
                      "n", "x_mean", "y_mean", "z_mean")
    _run(rows.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))
         .option("checkpointLocation", f"{out}/checkpoint"))


# ------------------------------------------------------------------ kalman

KALMAN_OUT = "participant string, timestamps bigint, value double, hr_kalman double, final boolean"
KALMAN_STATE = ("started boolean, level double, var double, done_ts bigint, "
                "buf_ts array<bigint>, buf_val array<double>, buf_null array<boolean>")


def _kalman_step(level, var, started, value, q, r):
    if not started:
        if value is None:
            return level, var, False, None
        return value, r, True, value
    var = var + q
    if value is not None:
        gain = var / (var + r)
        level = level + gain * (value - level)
        var = (1 - gain) * var
    return level, var, True, level


def kalman_state_fn(q: float, r: float):
    """The per-participant function for ``applyInPandasWithState``."""

    def fn(key, batches, state):
        if state.exists:
            started, level, var, done_ts, buf_ts, buf_val, buf_null = state.get
            buf = list(zip(buf_ts, buf_val, buf_null))
        else:
            started, level, var, done_ts, buf = False, 0.0, 0.0, None, []
        seen = {(t, None if n else v) for t, v, n in buf}
        first_new, out = None, []
        for pdf in batches:
            for t, v in zip(pdf["timestamps"], pdf["value"]):
                t, v = int(t), None if pd.isna(v) else float(v)
                if (t, v) in seen:
                    continue
                if done_ts is not None and t <= done_ts:
                    out.append((key[0], t, v, None, None))
                    continue
                seen.add((t, v))
                buf.append((t, 0.0 if v is None else v, v is None))
                first_new = t if first_new is None else min(first_new, t)
        buf.sort(key=lambda b: (b[0], b[2], b[1]))
        wm_ns = max(0, state.getCurrentWatermarkMs()) * 1_000_000
        kept = []
        for t, v, is_null in buf:
            val = None if is_null else v
            if t <= wm_ns:
                level, var, started, emit = _kalman_step(level, var, started, val, q, r)
                out.append((key[0], t, val, emit, True))
                done_ts = t
            else:
                kept.append((t, v, is_null))
        p_level, p_var, p_started = level, var, started
        for t, v, is_null in kept:
            val = None if is_null else v
            p_level, p_var, p_started, emit = _kalman_step(p_level, p_var, p_started, val, q, r)
            if first_new is not None and t >= first_new:
                out.append((key[0], t, val, emit, False))
        state.update((started, float(level), float(var), done_ts, [b[0] for b in kept], [b[1] for b in kept],
                      [b[2] for b in kept]))
        yield pd.DataFrame(out, columns=["participant", "timestamps", "value", "hr_kalman", "final"])

    return fn


def kalman_stream(spark: SparkSession, source: str, out: str, q: float = 1.0, r: float = 16.0,
                  hold: str = "1 day", pattern: str | None = None, max_files: int | None = None) -> None:
    """Smooth heart rate per participant as readings arrive.

    Readings are held for ``hold``, so late ones are placed by their time and
    repeats count once.  Readings that arrive later than that are stored with
    ``final`` NULL; ``read_smoothed`` places them.
    """
    raw = _source(spark, "wearable_readings", source, pattern, max_files)
    hr = (raw.where(F.col("sensor") == "heart_rate")
          .withColumn("event_time", F.timestamp_micros(F.expr("timestamps div 1000")))
          .withWatermark("event_time", hold)
          .select("participant", "timestamps", "value", "event_time"))
    smoothed = hr.groupBy("participant").applyInPandasWithState(
        kalman_state_fn(q, r), KALMAN_OUT, KALMAN_STATE, "update", GroupStateTimeout.NoTimeout)
    _run(smoothed.writeStream.outputMode("update").foreachBatch(_upsert_batches(out))
         .option("checkpointLocation", f"{out}/checkpoint"))


def read_smoothed(spark: SparkSession, out: str, q: float = 1.0, r: float = 16.0) -> DataFrame:
    """Every distinct reading with its level, from the output of ``kalman_stream`` with the same ``q`` and ``r``.

    Participants with readings that came after their time was final are
    filtered again from the stored readings.
    """
    columns = ["participant", "timestamps", "value", "hr_kalman"]
    rows = latest_per_key(spark, out, columns[:3])
    late = spark.read.parquet(f"{out}/batches").where(F.col("final").isNull()).select("participant").distinct()
    again = with_positions(rows.join(late, "participant", "left_semi").drop("hr_kalman"), ["participant"],
                           [F.col("timestamps"), F.col("value").asc_nulls_last()],
                           floor_div("timestamps", DAY_NS))
    levels = kalman_levels(again, ["participant"], ["value"], q, r, step=POS)
    placed = again.join(levels, ["participant", POS]).withColumnRenamed("value_kalman", "hr_kalman")
    return rows.join(late, "participant", "left_anti").select(*columns).unionByName(placed.select(*columns))

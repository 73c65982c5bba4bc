"""Jobs on when and how the wearables were worn: sessions, clocks, causal smoothing, daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.functions.scalars import clean_double, vector_length
from gridwell.operators.coverage import session_coverage
from gridwell.operators.grid import HOUR_NS, floor_div, intervals_by_bucket
from gridwell.operators.kalman import kalman_levels
from gridwell.operators.lags import best_lag
from gridwell.operators.sessions import numbered_stretches, session_spans, with_session
from gridwell.plans.common import FINE_MS, Wearable
from gridwell.plans.wearable_grid import masked_grid
from gridwell.session import materialize, scratch_dir
from gridwell.sources.tables import Tables, write_table
from gridwell.sources.wearable import clean_labels

STEP_NS = FINE_MS * 1_000_000
DAY_NS = 24 * HOUR_NS


def sample_times(tables: Tables) -> DataFrame:
    """Participant and time of every wearable sample, those of the follow-up wave included."""
    parts = [t.select("participant", "timestamps")
             for t in (tables.wearable_motion, tables.wearable_readings, tables.wearable_followup)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recording_sessions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of every participant, split at gaps of more than a minute.

    Also writes ``steps``, the session of every occupied 250 ms grid step, so
    that windows and filters can stop at session edges.
    """
    out = out_dir or scratch_dir(spark, "recording_sessions")
    times = sample_times(Tables(spark, folder))
    write_table(numbered_stretches(times), f"{out}/stretches")
    stretches = spark.read.parquet(f"{out}/stretches")
    steps = (times.where(F.col("timestamps").isNotNull())
             .select("participant", floor_div("timestamps", STEP_NS).alias("step")).distinct())
    write_table(with_session(steps, stretches, STEP_NS), f"{out}/steps")
    return session_spans(stretches)


def kalman_filter_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel of the 250 ms grid smoothed causally, as ``<channel>_kalman``."""
    src = Wearable(spark, folder)
    return kalman_levels(src.grid(FINE_MS), ["participant"], src.channels)


def device_clock_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the shift of up to 10 s at which phone and watch movements match best.

    A positive offset means that the watch shows a movement later.
    """
    src = Wearable(spark, folder)
    length = {d: vector_length(*[f"acc_{d}_{a}" for a in "xyz"]).alias(d) for d in ("phone", "watch")}
    moves = masked_grid(src).select("participant", "step", *length.values())
    moves = with_session(moves, numbered_stretches(sample_times(src.tables)), STEP_NS)
    best = best_lag(moves, ["participant", "session"], "phone", "watch", reach=10_000 // FINE_MS, min_pairs=120)
    return best.select("participant", "session", (F.col("lag") * FINE_MS).cast("int").alias("offset_ms"),
                       "correlation", "n_pairs")


# ------------------------------------------------------------------- days

def activity_days(labels: DataFrame) -> DataFrame:
    """Disjoint intervals of each participant's day (days since 1970, UTC) and activity."""
    day = F.col("_bucket")
    cut = intervals_by_bucket(clean_labels(labels), "label_start", "label_end", DAY_NS).select(
        "participant", "activity", day.alias("day"), F.greatest("label_start", day * DAY_NS).alias("start"),
        F.least("label_end", (day + 1) * DAY_NS).alias("end"))
    keys = ["participant", "activity", "day"]
    w = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (cut.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(w))
            .groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run"))


def daily_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per participant, UTC day and logged activity, with the heart rate measured meanwhile.

    Overlapping entries of one activity count once.  Heart rates of 0 (lost
    contact) are left out.
    """
    tables = Tables(spark, folder)
    spans = activity_days(tables.activity_labels)
    keys = ["participant", "day", "activity"]
    minutes = spans.groupBy(*keys).agg((F.sum(F.col("end") - F.col("start")) / F.lit(60e9)).alias("minutes"))
    beats = (tables.wearable_readings
             .where((F.col("sensor") == "heart_rate") & (F.col("value") > 0) & ~F.isnan("value")).distinct()
             .select("participant", "timestamps", "value", floor_div("timestamps", HOUR_NS).alias("_bucket")))
    rates = (beats.join(intervals_by_bucket(spans, "start", "end", HOUR_NS), ["participant", "_bucket"])
             .where((F.col("timestamps") >= F.col("start")) & (F.col("timestamps") < F.col("end")))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("hr_mean"),
                                 F.max("value").alias("hr_max")))
    return minutes.join(rates, keys, "left").select(
        "participant", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "activity", "minutes",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "hr_mean", "hr_max")


def wearable_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and sensor: usable samples, covered minutes and the longest silence, to find loose straps and dead devices.

    A sample is usable when it has all its values; a heart rate of 0 means lost contact.
    """
    t = Tables(spark, folder)
    present = [clean_double(c).isNotNull() for c in ("x", "y", "z", "value")]
    columns = ["participant", "device", "sensor", "timestamps"]
    readings = t.wearable_readings.unionByName(t.wearable_followup)
    contact = (F.col("sensor") != "heart_rate") | (F.col("value") > 0)
    samples = t.wearable_motion.select(*columns, (present[0] & present[1] & present[2]).alias("usable")).unionByName(
        readings.select(*columns, (present[3] & contact).alias("usable")))
    stretches = materialize(numbered_stretches(samples))
    return session_coverage(samples, stretches, session_spans(stretches))


WEARABLE_COVERAGE_SQL = """
WITH samples AS (
    SELECT participant, device, sensor, timestamps,
           coalesce(NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z), false) AS usable FROM wearable_motion
    UNION ALL
    SELECT participant, device, sensor, timestamps,
           coalesce(NOT isnan(value) AND (sensor <> 'heart_rate' OR value > 0), false)
    FROM (SELECT * FROM wearable_readings UNION ALL SELECT * FROM wearable_followup)),
times AS (
    SELECT participant, timestamps,
           timestamps - lag(timestamps) OVER (PARTITION BY participant ORDER BY timestamps) AS pause
    FROM (SELECT DISTINCT participant, timestamps FROM samples)),
numbered AS (
    SELECT participant, timestamps,
           sum((pause IS NULL OR pause > 60000000000)::int) OVER (PARTITION BY participant ORDER BY timestamps)::int AS session
    FROM times),
wanted AS (
    SELECT participant, session, device, sensor, min(timestamps) AS t0, max(timestamps) AS t1
    FROM numbered JOIN (SELECT DISTINCT participant, device, sensor FROM samples) USING (participant)
    GROUP BY ALL),
placed AS (SELECT * FROM samples JOIN numbered USING (participant, timestamps)),
marks AS (
    SELECT participant, session, device, sensor, timestamps AS t FROM placed WHERE usable
    UNION ALL SELECT participant, session, device, sensor, t0 FROM wanted
    UNION ALL SELECT participant, session, device, sensor, t1 FROM wanted),
pauses AS (
    SELECT participant, session, device, sensor,
           t - lag(t) OVER (PARTITION BY participant, session, device, sensor ORDER BY t) AS pause
    FROM marks),
longest AS (SELECT participant, session, device, sensor, max(pause) / 1e9 AS longest_gap_s FROM pauses GROUP BY ALL)
SELECT participant, session, device, sensor, count(p.timestamps) AS n_rows,
       count(DISTINCT p.timestamps) FILTER (usable) AS n_usable, t1 // 60000000000 - t0 // 60000000000 + 1 AS minutes,
       count(DISTINCT p.timestamps // 60000000000) FILTER (usable) AS covered, longest_gap_s
FROM wanted LEFT JOIN placed p USING (participant, session, device, sensor)
JOIN longest USING (participant, session, device, sensor)
GROUP BY participant, session, device, sensor, t0, t1, longest_gap_s
"""

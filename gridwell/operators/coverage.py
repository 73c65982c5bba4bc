"""How much of each session a sensor covers with usable samples, and its longest silence.

Samples are first summed per clock minute.  A minute never spans two sessions,
so the ordered window over a session sees one row per minute and sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwell.operators.grid import floor_div
from gridwell.operators.sessions import GAP_NS

SENSOR = ["participant", "device", "sensor"]


def minute_coverage(samples: DataFrame) -> DataFrame:
    """Per sensor and minute: rows, distinct times of usable rows, the first and last of them and the longest gap between.

    ``samples`` holds ``participant, device, sensor, timestamps, usable``.
    """
    minute = [*SENSOR, "stretch"]
    times = (samples.where(F.col("timestamps").isNotNull())
             .groupBy(*SENSOR, floor_div("timestamps", GAP_NS).alias("stretch"), "timestamps")
             .agg(F.count("*").alias("n"), F.max("usable").alias("usable"))
             .withColumn("good", F.when(F.col("usable"), F.col("timestamps"))))
    before = F.last("good", ignorenulls=True).over(
        Window.partitionBy(*minute).orderBy("timestamps").rowsBetween(Window.unboundedPreceding, -1))
    return times.withColumn("gap", F.col("good") - before).groupBy(*minute).agg(
        F.sum("n").alias("n_rows"), F.count("good").alias("n_usable"),
        F.min("good").alias("first"), F.max("good").alias("last"), F.max("gap").alias("gap"))


def session_coverage(samples: DataFrame, stretches: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per session and sensor of its participant, also for sensors that were silent throughout.

    ``stretches`` and ``spans`` come from ``operators.sessions``.
    """
    minutes = minute_coverage(samples).join(stretches.select("participant", "stretch", "session"), ["participant", "stretch"])
    key = [*SENSOR, "session"]
    before = F.last("last", ignorenulls=True).over(
        Window.partitionBy(*key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    seen = minutes.withColumn("pause", F.col("first") - before).groupBy(*key).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_usable").alias("n_usable"), F.count("first").alias("covered"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.greatest(F.max("gap"), F.max("pause")).alias("gap"))
    start, end = F.col("start_ns"), F.col("end_ns")
    longest = F.when(F.col("first").isNull(), end - start).otherwise(
        F.greatest("gap", F.col("first") - start, end - F.col("last")))
    zero = F.lit(0).cast("long")
    return (samples.select(*SENSOR).distinct().join(spans, "participant").join(seen, key, "left")
            .select("participant", "session", "device", "sensor",
                    F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_usable", zero).alias("n_usable"),
                    (floor_div(end, GAP_NS) - floor_div(start, GAP_NS) + 1).alias("minutes"),
                    F.coalesce("covered", zero).alias("covered"), (longest / 1e9).alias("longest_gap_s")))

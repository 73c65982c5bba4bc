"""Sessions: stretches of a participant's samples without a long gap.

Samples are first counted per stretch of time as long as the gap.  Two samples
in one such stretch are never further apart than the gap, so sessions can only
split between stretches, and the ordered window sees one row per stretch
instead of every sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwell.operators.grid import floor_div

GAP_NS = 60_000_000_000


def numbered_stretches(samples: DataFrame, gap_ns: int = GAP_NS) -> DataFrame:
    """Each participant's occupied stretches of ``gap_ns`` with their session (1, 2, ... by time).

    A session starts where more than ``gap_ns`` lie since the sample before.
    Samples without a time belong to no session.
    """
    stretches = (samples.where(F.col("timestamps").isNotNull())
                 .groupBy("participant", floor_div("timestamps", gap_ns).alias("stretch"))
                 .agg(F.min("timestamps").alias("first_ns"), F.max("timestamps").alias("last_ns"),
                      F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("participant").orderBy("stretch")
    starts = F.coalesce(F.col("first_ns") - F.lag("last_ns").over(w) > gap_ns, F.lit(True))
    return (stretches.withColumn("_starts", starts.cast("int"))
            .withColumn("session", F.sum("_starts").over(w).cast("int")).drop("_starts"))


def session_spans(stretches: DataFrame) -> DataFrame:
    """One row per session: its first and last sample and how many it holds."""
    return stretches.groupBy("participant", "session").agg(
        F.min("first_ns").alias("start_ns"), F.max("last_ns").alias("end_ns"), F.sum("n").alias("n_samples"))


def with_session(grid: DataFrame, stretches: DataFrame, step_ns: int, gap_ns: int = GAP_NS) -> DataFrame:
    """Give each occupied grid step its session; a whole number of steps must make up ``gap_ns``."""
    if gap_ns % step_ns:
        raise ValueError("the gap must be a whole number of steps")
    numbers = stretches.select("participant", F.col("stretch").alias("_stretch"), "session")
    return (grid.withColumn("_stretch", floor_div("step", gap_ns // step_ns))
            .join(numbers, ["participant", "_stretch"]).drop("_stretch"))

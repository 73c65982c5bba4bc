"""Study design B: phone and smartwatch samples with logged activity intervals.

Samples carry absolute epoch-nanosecond time.  ``wearable_grid`` resamples
both sample tables of every participant onto a fixed step and marks the
logged activities on it: one row per participant and step holding at least
one sample, a mean column per catalog channel and a 0/1 column per activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.grid import resample_means, step_start_ts, steps_overlapping
from gridwell.sources.catalog import Channel, grid_channels

# The eight logged activities, in the order the indicator columns take.
ACTIVITY_NAMES = ["OnTable", "Sitting", "WashingHands", "Walking", "Standing", "Driving", "Eating", "Running"]
LABEL_PREFIX = "label"
LABEL_COLUMNS = [LABEL_PREFIX + n for n in ACTIVITY_NAMES]
KEYS = ["participant", "step"]
AXES = ["x", "y", "z"]


def samples(motion: DataFrame, readings: DataFrame) -> DataFrame:
    """Both sample tables in one shape; a one-channel reading sits in ``x``."""
    m = motion.select("participant", "device", "sensor", "timestamps", "x", "y", "z")
    r = readings.select("participant", "device", "sensor", "timestamps", F.col("value").alias("x"),
                        F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("z"))
    return m.unionByName(r)


def channel_specs(channels: list[Channel]):
    return [(c.name, (F.col("sensor") == c.sensor) & (F.col("device") == c.device), F.col(AXES[c.position]))
            for c in channels]


def clean_labels(labels: DataFrame) -> DataFrame:
    """Activity intervals that cover time, under their canonical names.

    Names are matched after trimming spaces, ignoring case.  An interval
    without an end, ending at or before its start, or with another name
    covers nothing.  Start and end are kept as logged (a swapped pair is
    dropped, not repaired).
    """
    key = F.lower(F.trim(F.col("label")))
    canon = None
    for n in ACTIVITY_NAMES:
        canon = (F.when(key == n.lower(), F.lit(n)) if canon is None
                 else canon.when(key == n.lower(), F.lit(n)))
    return (labels.where(F.col("label_end").isNotNull() & (F.col("label_end") > F.col("label_start")))
            .select("participant", "label_start", "label_end", canon.alias("activity"))
            .where(F.col("activity").isNotNull()))


def label_indicators(points: DataFrame, labels: DataFrame, step_ns: int) -> DataFrame:
    """0/1 activity columns for each (participant, step) of ``points`` hit by a label."""
    hits = steps_overlapping(points.select(*KEYS), clean_labels(labels), ["participant"], step_ns,
                             "label_start", "label_end")
    return hits.groupBy(*KEYS).agg(*[
        F.max(F.when(F.col("activity") == n, 1).otherwise(0)).alias(LABEL_PREFIX + n)
        for n in ACTIVITY_NAMES])


def wearable_grid(motion: DataFrame, readings: DataFrame, labels: DataFrame, catalog: DataFrame,
                  step_ms: int) -> DataFrame:
    """The labelled grid at ``step_ms`` milliseconds.

    One shuffle on ``(participant, step)`` computes every channel mean with
    partial aggregation; label indicators come from a bucketed interval join
    and meet the means on the same keys.
    """
    step_ns = step_ms * 1_000_000
    channels = grid_channels(catalog, "course")
    means = resample_means(samples(motion, readings), ["participant"], "timestamps", step_ns,
                           channel_specs(channels))
    ind = label_indicators(means, labels, step_ns)
    grid = means.join(ind, on=KEYS, how="left")
    return grid.select(
        "participant", "step", step_start_ts("step", step_ns).alias("ts"),
        *[F.col(c.name) for c in channels],
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in LABEL_COLUMNS])


def channel_names(catalog: DataFrame) -> list[str]:
    return [c.name for c in grid_channels(catalog, "course")]

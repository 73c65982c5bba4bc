"""Study design A: phone recording folders.

A recording is a ``(participant, folder)`` upload holding one file per sensor,
with time in seconds from the recording's start.  This module validates the
raw samples, snaps each recording to its nominal length, trims the overrun
and stitches all recordings end to end on one absolute timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwell.functions.scalars import activity_of_folder, clean_double

# Start of the stitched study timeline: 2023-06-01 12:00:00 UTC, epoch ns.
TIMELINE_ORIGIN_NS = 1_685_620_800_000_000_000
# Nominal recording lengths in seconds; a recording snaps to the nearer one,
# the longer on an exact tie.
NOMINAL_LENGTHS_S = (300, 600)
LEAD_SENSOR = "Accelerometer"
IGNORED_SENSOR = "Light"
LOCATION = "Location"
# location_fixes columns in the order of the Location.csv channels.
LOCATION_COLUMNS = ("latitude", "longitude", "height", "velocity", "direction", "horizontal", "vertical")

SAMPLE_COLUMNS = ["participant", "folder", "activity", "sensor", "time_s", "x", "y", "z"]


def bad_reason(valid_sensors: list[str]) -> Column:
    """Why a sample row is quarantined, or NULL for a good row."""
    t = F.col("time_s")
    return (F.when(t.isNull(), F.lit("time_missing"))
            .when(F.isnan(t), F.lit("time_nan"))
            .when(t < 0, F.lit("time_negative"))
            .when(~F.col("sensor").isin(valid_sensors), F.lit("unknown_sensor")))


def sample_sensors(study: dict[str, list[str]]) -> list[str]:
    """Study sensors whose samples come in ``phone_samples`` (not Light, not Location)."""
    return sorted(s for s in study if s not in (IGNORED_SENSOR, LOCATION))


def classify_samples(samples: DataFrame, study: dict[str, list[str]]) -> DataFrame:
    """Tag every non-Light sample row with ``reason`` (NULL when the row is good)."""
    valid = sorted(s for s in study if s != IGNORED_SENSOR)
    return (samples.where(F.col("sensor").isNull() | (F.col("sensor") != IGNORED_SENSOR))
            .withColumn("reason", bad_reason(valid)))


def good_samples(samples: DataFrame, study: dict[str, list[str]]) -> DataFrame:
    """Valid sample rows, NaN channels as NULL, with the folder's activity; repeats kept."""
    tagged = classify_samples(samples, study)
    return (tagged.where(F.col("reason").isNull())
            .select("participant", "folder", activity_of_folder("folder").alias("activity"), "sensor",
                    "time_s", clean_double("x").alias("x"), clean_double("y").alias("y"),
                    clean_double("z").alias("z")))


def quarantined(samples: DataFrame, study: dict[str, list[str]]) -> DataFrame:
    """Bad sample rows with the reason they were held back."""
    return classify_samples(samples, study).where(F.col("reason").isNotNull())


def clean_samples(samples: DataFrame, study: dict[str, list[str]]) -> DataFrame:
    """Good rows, each distinct row once (a hash shuffle on the whole row, so no key is hot)."""
    return good_samples(samples, study).select(*SAMPLE_COLUMNS).distinct()


def recording_lengths(good: DataFrame) -> DataFrame:
    """Nominal length ``L`` of every recording with valid lead-sensor rows.

    ``m`` is the largest lead-sensor time; ``L`` is 300 when ``m`` is strictly
    nearer 300 than 600, else 600.
    """
    short, long_ = NOMINAL_LENGTHS_S
    m = F.max("time_s")
    return (good.where(F.col("sensor") == LEAD_SENSOR)
            .groupBy("participant", "folder")
            .agg(F.when(F.abs(m - short) < F.abs(m - long_), F.lit(short)).otherwise(F.lit(long_))
                 .cast("int").alias("length_s")))


def recording_offsets(lengths: DataFrame) -> DataFrame:
    """Offset of each recording on the stitched timeline: the sum of earlier lengths.

    Recordings are ordered by participant, then folder.  The running sum is a
    window over the one-row-per-recording table, which is tiny next to the
    samples (one row per upload), so its single ordered partition is cheap.
    """
    w = Window.orderBy("participant", "folder").rowsBetween(Window.unboundedPreceding, -1)
    return lengths.withColumn("offset_s", F.coalesce(F.sum("length_s").over(w), F.lit(0)).cast("long"))


def timeline_ns(offset_s: Column, time_s: Column) -> Column:
    """Origin + offset (whole seconds, exact in integers) + time_s rounded to the nanosecond."""
    return (F.lit(TIMELINE_ORIGIN_NS) + offset_s.cast("long") * F.lit(1_000_000_000)
            + F.round(time_s * F.lit(1e9)).cast("long"))


def label_intervals(offsets: DataFrame) -> DataFrame:
    """One activity interval per recording; each ends where the next one starts."""
    start = F.lit(TIMELINE_ORIGIN_NS) + F.col("offset_s") * F.lit(1_000_000_000)
    return offsets.select(
        "participant", "folder",
        start.alias("start_time"),
        (start + F.col("length_s").cast("long") * F.lit(1_000_000_000)).alias("end_time"),
        activity_of_folder("folder").alias("activity"))


def merged_rows(good: DataFrame, fixes: DataFrame, study: dict[str, list[str]],
                offsets: DataFrame) -> DataFrame:
    """All sensor rows of every recording on the stitched timeline.

    ``vals`` holds the row's channels in catalog order; rows after the
    recording's nominal end, and rows of recordings without a length, are
    dropped.
    """
    axes = [F.col("x"), F.col("y"), F.col("z")]
    sel = None
    for s in sample_sensors(study):
        expr = F.array(*axes[: min(len(study[s]), 3)])
        sel = F.when(F.col("sensor") == s, expr) if sel is None else sel.when(F.col("sensor") == s, expr)
    motion = good.where(F.col("sensor").isin(sample_sensors(study))).select(
        "participant", "folder", "sensor", "time_s", sel.alias("vals"))
    loc = fixes.select("participant", "folder", F.lit(LOCATION).alias("sensor"), "time_s",
                       F.array(*[clean_double(c) for c in LOCATION_COLUMNS]).alias("vals"))
    rows = motion.unionByName(loc)
    return (rows.join(offsets, on=["participant", "folder"], how="inner")
            .where(F.col("time_s") <= F.col("length_s"))
            .select("participant", "folder", "sensor",
                    timeline_ns(F.col("offset_s"), F.col("time_s")).alias("ts_ns"), "vals"))

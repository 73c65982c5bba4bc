"""Profiles of raw channels: summary statistics, box-plot numbers, kernel densities.

Quantiles are exact and linearly interpolated (position ``p (n - 1)`` of the
sorted values).  Densities are
evaluated on a (value, count) table, so repeated readings are summed once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.functions.scalars import clean_double
from gridwell.operators.quantiles import quantiles, value_counts


QUARTILES = (0.25, 0.5, 0.75)


def describe(long: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of ``value`` per key."""
    v = clean_double(value)
    q = quantiles(value_counts(long, keys, v), QUARTILES)
    stats = long.groupBy(F.struct(*keys).alias("key")).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    return (stats.join(q.select("key", "q"), "key", "left")
            .select("key.*", "n", "mean", "std", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"))


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the most extreme values inside, and flier counts."""
    counts = value_counts(df, [key], clean_double(value))
    q = quantiles(counts, QUARTILES).select(
        "key", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    low = F.min(F.when(F.col("v") >= lo_fence, F.col("v")))
    high = F.max(F.when(F.col("v") <= hi_fence, F.col("v")))
    whiskers = (counts.join(q, "key").groupBy("key", "n", "q1", "median", "q3")
                .agg(low.alias("whisker_low"), high.alias("whisker_high")))
    outside = (F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))
    return (counts.join(whiskers, "key").groupBy("key", "n", "q1", "median", "q3", "whisker_low", "whisker_high")
            .agg(F.sum(F.when(outside, F.col("c")).otherwise(0)).alias("n_fliers"))
            .select("key.*", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers"))


def kernel_density(df: DataFrame, key: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth ``s n^(-1/5)`` on ``points`` even points."""
    v = clean_double(value)
    clean = df.select(key, v.alias("v")).where(F.col("v").isNotNull())
    stats = clean.groupBy(key).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                                   F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    counts = clean.groupBy(key, "v").agg(F.count(F.lit(1)).alias("c"))
    grid = stats.select(key, "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    grid = grid.withColumn("x", F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (points - 1))
    pairs = grid.join(counts, on=key, how="inner")
    u = (F.col("x") - F.col("v")) / F.col("h")
    dens = pairs.groupBy(key, "i", "x", "n", "h").agg(F.sum(F.col("c") * F.exp(-0.5 * u * u)).alias("_s"))
    return dens.select(key, F.col("i").cast("int"), "x",
                       (F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))

"""Regular time grids: resampling samples to steps and marking intervals on them.

A step is ``floor(t / g)`` in integer arithmetic (epoch nanoseconds do not fit
a double exactly).  Resampling is one hash aggregate keyed by the series keys
and the step, with partial aggregation on the map side, so a hot participant
is combined before the shuffle.  Intervals (activity labels) are matched to
steps by an equi-join on coarse time buckets plus the exact overlap test,
which keeps the interval join from becoming a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.functions.scalars import clean_double

HOUR_NS = 3_600_000_000_000


def floor_div(c: Column | str, d: int) -> Column:
    """Exact floor division of a BIGINT by a positive integer.

    ``c - pmod(c, d)`` is an exact multiple of ``d``, so the double quotient
    is within far less than 0.5 of an integer and rounding recovers it.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def step_start_ts(step: Column | str, step_ns: int) -> Column:
    """Start of a step as a TIMESTAMP (microsecond precision)."""
    step = F.col(step) if isinstance(step, str) else step
    if step_ns % 1000 == 0:
        return F.timestamp_micros(step * F.lit(step_ns // 1000))
    return F.timestamp_micros(F.floor(step * F.lit(step_ns) / 1000).cast("long"))


def bucket_size_ns(step_ns: int) -> int:
    """A bucket of whole steps, about an hour long, for interval joins."""
    return step_ns * max(1, HOUR_NS // step_ns)


def resample_means(samples: DataFrame, keys: Sequence[str], ts_ns: str, step_ns: int,
                   channels: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Mean per step of each channel.

    ``channels`` holds ``(name, selects_row, value)``: the grid column, the
    predicate picking the rows that carry it and the value expression.  NaN
    counts as missing; a step without a value is NULL.
    """
    aggs = [F.avg(F.when(sel, clean_double(val))).alias(name) for name, sel, val in channels]
    return (samples.withColumn("step", floor_div(F.col(ts_ns), step_ns))
            .groupBy(*keys, "step").agg(*aggs))


def intervals_by_bucket(intervals: DataFrame, start: str, end: str, bucket_ns: int) -> DataFrame:
    """Copy each half-open interval ``[start, end)`` into every bucket it touches."""
    return intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(floor_div(F.col(start), bucket_ns), floor_div(F.col(end) - 1, bucket_ns))))


def steps_overlapping(points: DataFrame, intervals: DataFrame, keys: Sequence[str], step_ns: int,
                      start: str, end: str) -> DataFrame:
    """Pairs of (step row, interval) whose time ranges overlap.

    ``points`` carries ``keys`` and ``step``; a step covers
    ``[step * g, (step + 1) * g)``.  Both sides meet on
    ``(keys, bucket)`` where a bucket is a whole number of steps, so a step
    sits in one bucket and the join is an equi-join.
    """
    bucket_ns = bucket_size_ns(step_ns)
    per_bucket = bucket_ns // step_ns
    p = points.withColumn("_bucket", floor_div(F.col("step"), per_bucket))
    iv = intervals_by_bucket(intervals, start, end, bucket_ns)
    lo = F.col("step") * F.lit(step_ns)
    hi = (F.col("step") + 1) * F.lit(step_ns)
    return (p.join(iv, on=[*keys, "_bucket"], how="inner")
            .where((F.col(start) < hi) & (F.col(end) > lo))
            .drop("_bucket"))


def dense_steps(spark, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Every step from ``lo`` to ``hi`` inclusive, generated in parallel."""
    n = hi - lo + 1
    parts = partitions or max(1, min(4096, n // 200_000 + 1))
    return spark.range(lo, hi + 1, 1, parts).withColumnRenamed("id", "step")

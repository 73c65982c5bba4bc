"""Exact quantiles of groups of any size.

Equal values are counted first.  The distinct ones are dealt to range
partitions in their order, so the row count of each partition tells which
ones hold the wanted ranks, and only these are ranked value by value.  No
group is sorted in one task or held in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwell.session import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """``key`` (a struct of ``keys``), ``v``, its row count ``c`` and the range partition ``part``; no NULL values.

    Keys in a struct compare equal when both are NULL, so a NULL key is a group like any other.
    """
    counts = (df.select(F.struct(*keys).alias("key"), value.alias("v")).where(F.col("v").isNotNull())
              .groupBy("key", "v").agg(F.count(F.lit(1)).alias("c")))
    return materialize(counts.repartitionByRange("key", "v").withColumn("part", F.spark_partition_id()))


def quantiles(counts: DataFrame, probs: Sequence[float], interpolate: bool = True) -> DataFrame:
    """``key``, its row count ``n`` and ``q``, the quantiles at position ``p (n - 1)`` of its sorted values.

    Between two values the quantile is interpolated, or without
    ``interpolate`` the lower one.  ``counts`` comes from ``value_counts``.
    """
    whole = Window.partitionBy("key")
    parts = (counts.groupBy("key", "part").agg(F.sum("c").alias("rows"))
             .withColumn("n", F.sum("rows").over(whole))
             .withColumn("before", F.sum("rows").over(whole.orderBy("part")) - F.col("rows")))
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [rank for place in places for rank in (F.floor(place), F.ceil(place))]
    holds = [(rank >= F.col("before")) & (rank < F.col("before") + F.col("rows")) for rank in ranks]
    needed = parts.where(F.exists(F.array(*holds), lambda hit: hit)).drop("rows")
    upto = F.col("before") + F.sum("c").over(Window.partitionBy("key", "part").orderBy("v"))
    ranked = counts.join(needed, ["key", "part"]).withColumn("upto", upto)
    found = ranked.groupBy("key", "n").agg(*[
        F.max(F.when((rank >= F.col("upto") - F.col("c")) & (rank < F.col("upto")), F.col("v"))).alias(f"r{i}")
        for i, rank in enumerate(ranks)])
    out = []
    for i, place in enumerate(places):
        low, high, share = F.col(f"r{2 * i}"), F.col(f"r{2 * i + 1}"), place - F.floor(place)
        out.append(F.when(low == high, low).otherwise(low * (1 - share) + high * share) if interpolate else low)
    return found.select("key", "n", F.array(*out).alias("q"))

"""Gap filling for grid channels, per series.

* ``fill_with_stat``: a missing value takes the series' mean or exact median
  of that channel.
* ``interpolate``: linear in the ordering column between the nearest present
  values before and after; edges take the nearest present value.  The
  nearest values come from blocked scans (see ``series.carry_last``), so one
  long series does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.quantiles import quantiles, value_counts
from gridwell.operators.series import carry_last

INTERPOLATION_BLOCK = 16384


def medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``keys`` and the exact median of each column as ``<c>__fill``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols]))
    long = df.select(*keys, pairs.alias("_pair")).select(*keys, "_pair.name", "_pair.x")
    found = quantiles(value_counts(long, [*keys, "name"], F.col("x")), [0.5]).select("key.*", F.col("q")[0].alias("q"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == c, F.col("q"))).alias(f"{c}__fill") for c in cols])


def fill_with_stat(df: DataFrame, keys: Sequence[str], cols: Sequence[str], stat: str = "mean") -> DataFrame:
    if stat == "mean":
        fills = df.groupBy(*keys).agg(*[F.avg(c).alias(f"{c}__fill") for c in cols])
    elif stat == "median":
        fills = medians(df, keys, cols)
    else:
        raise ValueError(f"unknown fill statistic {stat!r}")
    joined = df.join(fills, on=list(keys), how="left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"{c}__fill")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def interpolate(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                block: int = INTERPOLATION_BLOCK) -> DataFrame:
    """Linear interpolation in ``order`` (a numeric column such as ``step``)."""
    blk = F.floor(F.col(order) / block)
    fwd = carry_last(df, keys, order, cols, blk, reverse=False)
    renamed = {f"{c}_cv": f"{c}__v0" for c in cols} | {f"{c}_co": f"{c}__s0" for c in cols}
    fwd = fwd.select(*[F.col(n).alias(renamed.get(n, n)) for n in fwd.columns])
    both = carry_last(fwd, keys, order, cols, blk, reverse=True)
    out = []
    for name in df.columns:
        if name not in cols:
            out.append(F.col(name))
            continue
        v0, s0 = F.col(f"{name}__v0"), F.col(f"{name}__s0")
        v1, s1 = F.col(f"{name}_cv"), F.col(f"{name}_co")
        between = v0 + (v1 - v0) * (F.col(order) - s0) / (s1 - s0)
        filled = (F.when(F.col(name).isNotNull(), F.col(name))
                  .when(s0.isNotNull() & s1.isNotNull() & (s1 != s0), between)
                  .when(s0.isNotNull(), v0)
                  .otherwise(v1))
        out.append(filled.alias(name))
    return both.select(*out)

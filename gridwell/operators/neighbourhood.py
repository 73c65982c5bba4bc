"""Neighbourhood outlier scores of one-dimensional values within each series.

Both operators first collapse each series to its distinct values with their
multiplicity (a map-side combined aggregate), so a value repeated a million
times is one row; results are functions of the value and are joined back.

* ``distance_outliers`` (Knorr & Ng): the share of the series' rows farther
  than ``dmin`` from a value.  Counts inside ``[v - dmin, v + dmin]`` come
  from cumulative counts at probe points: probes and values are merged into
  one ordered event stream per series, positioned in blocks and summed with
  the blocked running sum, so no task holds a whole series.
* ``local_outlier_factor`` (Breunig et al.): the K nearest rows of a value
  come from at most K distinct values on each side, so ``kdist``, ``lrd`` and
  ``lof`` need the 3K nearest distinct values.  Sorted distinct values are cut
  into blocks with 3K rows of overlap and each block is scored in NumPy.
  Ties between rows at equal distance go to the smaller step; the K smallest
  steps of every distinct value are kept for that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.series import BLOCK_ROWS, POS, framed, running_sum, with_positions

SALT = 64
COARSE_BLOCKS = 4096


def _value_block(keys: Sequence[str], value: str, df: DataFrame) -> DataFrame:
    """Attach ``_cb``, a coarse block that never decreases with ``value`` inside a series."""
    b = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    j = df.join(b, list(keys))
    span = F.col("_hi") - F.col("_lo")
    cb = F.when(span > 0, F.floor((F.col(value) - F.col("_lo")) / span * COARSE_BLOCKS)).otherwise(F.lit(0))
    return j.withColumn("_cb", cb.cast("long")).drop("_lo", "_hi")


def distance_outliers(df: DataFrame, keys: Sequence[str], value: str, dmin: float, fmin: float) -> DataFrame:
    """Add ``f`` (share of the series' rows farther than ``dmin``) and ``outlier`` (``f > fmin``).

    ``value`` must be non-NULL.
    """
    keys = list(keys)
    distinct = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_m"))
    totals = distinct.groupBy(*keys).agg(F.sum("_m").alias("_N"))
    events = (distinct.select(*keys, F.col(value).alias("_key"), F.lit(1).alias("_kind"), F.col("_m").alias("_w"),
                              F.col(value).alias("_v"))
              .unionByName(distinct.select(*keys, (F.col(value) + dmin).alias("_key"), F.lit(2).alias("_kind"),
                                           F.lit(0).cast("long").alias("_w"), F.col(value).alias("_v")))
              .unionByName(distinct.select(*keys, (F.col(value) - dmin).alias("_key"), F.lit(0).alias("_kind"),
                                           F.lit(0).cast("long").alias("_w"), F.col(value).alias("_v"))))
    blocked = _value_block(keys, "_key", events)
    positioned = with_positions(blocked, keys, [F.col("_key"), F.col("_kind")], F.col("_cb")).drop("_cb")
    summed = running_sum(positioned, keys, "_w", "_cum")
    probes = summed.where(F.col("_kind") != 1).groupBy(*keys, "_v").agg(
        F.max(F.when(F.col("_kind") == 2, F.col("_cum"))).alias("_upto_hi"),
        F.max(F.when(F.col("_kind") == 0, F.col("_cum"))).alias("_below_lo"))
    share = probes.join(totals, keys).select(
        *keys, F.col("_v").alias(value),
        ((F.col("_N") - (F.col("_upto_hi") - F.col("_below_lo"))) / F.col("_N")).alias("f"))
    return df.join(share, [*keys, value]).withColumn("outlier", F.col("f") > fmin)


def _k_smallest_steps(df: DataFrame, keys: Sequence[str], value: str, step: str, k: int) -> DataFrame:
    """Per distinct value: multiplicity and its ``k`` smallest steps, combined in two salted stages."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(step)), F.lit(SALT)))
    part = salted.groupBy(*keys, value, "_salt").agg(
        F.count(F.lit(1)).alias("_m"), F.slice(F.array_sort(F.collect_list(step)), 1, k).alias("_s"))
    return part.groupBy(*keys, value).agg(
        F.sum("_m").alias("_m"), F.slice(F.array_sort(F.flatten(F.collect_list("_s"))), 1, k).alias("_steps"))


def _score_block(u: np.ndarray, m: np.ndarray, steps: list, k: int):
    """kdist, lrd and lof of every distinct value of one sorted block."""
    n = len(u)
    kdist = np.full(n, np.nan)
    for i in range(n):
        lo, hi = max(0, i - k), min(n, i + k + 1)
        d = [(0.0, m[i] - 1)] + [(abs(u[i] - u[j]), m[j]) for j in range(lo, hi) if j != i]
        d.sort()
        seen = 0
        for dist, cnt in d:
            seen += cnt
            if seen >= k:
                kdist[i] = dist
                break
    nbrs = []
    lrd = np.full(n, np.nan)
    for i in range(n):
        own = min(m[i] - 1, k)
        picks = {i: own} if own > 0 else {}
        need = k - own
        if need > 0:
            lo, hi = max(0, i - k), min(n, i + k + 1)
            cands = sorted((abs(u[i] - u[j]), s, j) for j in range(lo, hi) if j != i for s in steps[j])
            for _, _, j in cands[:need]:
                picks[j] = picks.get(j, 0) + 1
        nbrs.append(picks)
        if sum(picks.values()) < k or any(np.isnan(kdist[j]) for j in picks):
            continue
        reach = sum(c * max(kdist[j], abs(u[i] - u[j])) for j, c in picks.items())
        lrd[i] = 1.0 / (reach / k + 1e-10)
    lof = np.full(n, np.nan)
    for i in range(n):
        if np.isnan(lrd[i]) or any(np.isnan(lrd[j]) for j in nbrs[i]):
            continue
        lof[i] = sum(c * lrd[j] for j, c in nbrs[i].items()) / k / lrd[i]
    return kdist, lrd, lof


def local_outlier_factor(df: DataFrame, keys: Sequence[str], value: str, step: str, k: int = 5,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``lof`` to every row of series with more than ``k`` rows; ``value`` must be non-NULL."""
    keys = list(keys)
    distinct = _k_smallest_steps(df, keys, value, step, k)
    sizes = distinct.groupBy(*keys).agg(F.sum("_m").alias("_N"))
    distinct = distinct.join(sizes.where(F.col("_N") > k), keys)
    positioned = with_positions(_value_block(keys, value, distinct), keys, [F.col(value)], F.col("_cb")).drop("_cb")
    reach = 3 * k
    staged, _ = framed(positioned, keys, before=reach, after=reach, block_rows=block_rows)
    key_types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{key_types}, `{value}` double, lof double"

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS)
        u = pdf[value].to_numpy(dtype=float)
        m = pdf["_m"].to_numpy(dtype=np.int64)
        steps = [list(s) for s in pdf["_steps"]]
        _, _, lof = _score_block(u, m, steps, k)
        keep = ~pdf["_copy"].to_numpy(dtype=bool)
        out = pdf.loc[keep, keys].copy()
        out[value] = u[keep]
        out["lof"] = lof[keep]
        return out

    scored = staged.select(*keys, value, "_m", "_steps", POS, "_copy", "_pb").groupBy(*keys, "_pb").applyInPandas(
        score, schema)
    return df.join(scored, [*keys, value])

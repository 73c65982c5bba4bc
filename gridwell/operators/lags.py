"""The time shift at which two gridded series agree best, from sums over blocks of steps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.grid import floor_div

BLOCK_STEPS = 16384
SUMS = ("sx", "sy", "sxx", "syy", "sxy")
BOUNDS = ("lo_x", "hi_x", "lo_y", "hi_y")


def best_lag(df: DataFrame, keys: Sequence[str], first: str, second: str, reach: int, min_pairs: int,
             block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Per series, the lag h in -reach..reach with the highest correlation of ``first`` at s, ``second`` at s + h.

    Lags with fewer than ``min_pairs`` pairs or a constant side don't count;
    a series without a lag that counts has no row.  Ties go to the smaller
    absolute lag, then to the negative one.  Returns the keys, ``lag``,
    ``correlation`` and ``n_pairs``.

    Every block of steps also gets the rows up to ``reach`` steps around it and
    sends on one row of sums per lag.
    """
    keys = list(keys)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    own = floor_div("step", block_steps)
    near = F.array_distinct(F.array(own, floor_div(F.col("step") - reach, block_steps),
                                    floor_div(F.col("step") + reach, block_steps)))
    rows = df.select(*keys, "step", first, second, F.explode(near).alias("_block"))
    fields = ["lag", "n", *SUMS, *BOUNDS]

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        place = (pdf["step"] - pdf["_block"] * block_steps + reach).to_numpy()
        x, y = np.full((2, block_steps + 2 * reach), np.nan)
        x[place], y[place] = pdf[first], pdf[second]
        x = x[reach:reach + block_steps]
        out = []
        for lag in range(-reach, reach + 1):
            other = y[reach + lag:reach + lag + block_steps]
            both = ~(np.isnan(x) | np.isnan(other))
            if both.any():
                a, b = x[both], other[both]
                out.append((lag, len(a), a.sum(), b.sum(), (a * a).sum(), (b * b).sum(), (a * b).sum(),
                            a.min(), a.max(), b.min(), b.max()))
        table = pd.DataFrame(out, columns=fields)
        for i, k in enumerate(keys):
            table.insert(i, k, pdf[k].iloc[0])
        return table

    ddl = ", ".join([*[f"`{k}` {types[k]}" for k in keys], "lag int", "n bigint",
                     *[f"{c} double" for c in (*SUMS, *BOUNDS)]])
    total = (rows.groupBy(*keys, "_block").applyInPandas(sums, ddl).groupBy(*keys, "lag")
             .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in SUMS],
                  *[(F.min if c.startswith("lo") else F.max)(c).alias(c) for c in BOUNDS])
             .where((F.col("n") >= min_pairs) & (F.col("lo_x") < F.col("hi_x")) & (F.col("lo_y") < F.col("hi_y"))))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    r = ((n * F.col("sxy") - sx * sy)
         / (F.sqrt(n * F.col("sxx") - sx * sx) * F.sqrt(n * F.col("syy") - sy * sy)))
    best = total.groupBy(*keys).agg(F.max(F.struct(
        r.alias("correlation"), (-F.abs("lag")).alias("near"), (-F.col("lag")).alias("back"),
        n.alias("n_pairs"))).alias("b"))
    return best.select(*keys, (-F.col("b.back")).alias("lag"), "b.correlation", "b.n_pairs")

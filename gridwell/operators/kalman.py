"""A causal local-level Kalman filter over gridded series, in blocks of steps.

What a block of rows does to the filter is a small summary per channel, and
summaries can be chained.  So every block is summarised on its own, the
summaries of a series are chained into the state at the start of each block,
and then all blocks are filtered side by side.  The result is that of one pass
over the whole series, however long it is and however far apart its values lie.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.grid import floor_div

BLOCK_STEPS = 16384
BLOCK = "_block"
# Per channel: level = gain * (m + P * pull) / (1 + P * weight) + shift and
# variance = gain^2 * P / (1 + P * weight) + spread, from level m and variance P before the block.
SUMMARY = ("gain", "shift", "spread", "pull", "weight")


def block_summary(x: np.ndarray, waits: np.ndarray, rest: float, q: float, r: float) -> list[np.ndarray]:
    """The summary of rows ``x`` (rows by channels, NaN missing), each ``waits`` steps after the one before."""
    width = x.shape[1]
    gain, shift, spread, pull, weight = np.ones(width), *np.zeros((4, width))
    for row, wait in zip(x, waits):
        spread = spread + q * wait
        seen = ~np.isnan(row)
        part = 1.0 + spread / r
        ahead = np.where(seen, row - shift, 0.0)
        pull = pull + gain * ahead / (r * part)
        weight = weight + np.where(seen, gain * gain / (r * part), 0.0)
        shift = shift + spread * ahead / (r * part)
        gain = np.where(seen, gain / part, gain)
        spread = np.where(seen, spread / part, spread)
    return [gain, shift, spread + q * rest, pull, weight]


def after_block(level: np.ndarray, var: np.ndarray, summary: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Level and variance after a block; a series that has no value yet has infinite variance."""
    gain, shift, spread, pull, weight = summary
    new = np.isinf(var)
    with np.errstate(divide="ignore", invalid="ignore"):
        m = np.where(new, gain * pull / weight, gain * (level + var * pull) / (1.0 + var * weight)) + shift
        v = np.where(new, gain * gain / weight, gain * gain * var / (1.0 + var * weight)) + spread
    still_new = new & (weight == 0)
    return np.where(still_new, np.nan, m), np.where(still_new, np.inf, v)


def filter_rows(x: np.ndarray, waits: np.ndarray, level: np.ndarray, var: np.ndarray, q: float,
                r: float) -> np.ndarray:
    """The level after every row."""
    out = np.empty_like(x)
    for i, (row, wait) in enumerate(zip(x, waits)):
        var = var + q * wait
        seen, new = ~np.isnan(row), np.isinf(var)
        k = 1.0 / (1.0 + r / var)
        level = np.where(seen, np.where(new, row, level + k * (row - level)), level)
        var = np.where(seen, r * k, var)
        out[i] = level
    return out


def kalman_levels(df: DataFrame, keys: Sequence[str], cols: Sequence[str], q: float = 1.0, r: float = 16.0,
                  step: str = "step", suffix: str = "_kalman", block_steps: int = BLOCK_STEPS) -> DataFrame:
    """``keys``, ``step`` and ``<c>_kalman``, the filtered level of each column after the row.

    ``q`` is the process variance of one step and ``r`` the measurement
    variance, above 0.  Steps are unique within a series; absent steps and NULLs
    are missing measurements.  Rows before a column's first value get NULL.
    """
    keys, cols = list(keys), list(cols)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    key_ddl = ", ".join(f"`{k}` {types[k]}" for k in keys)
    rows = df.select(*keys, step, *[F.col(c).cast("double").alias(c) for c in cols],
                     floor_div(F.col(step), block_steps).alias(BLOCK))

    def ordered(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        pdf = pdf.sort_values(step)
        place = pdf[step].to_numpy() - pdf[BLOCK].to_numpy() * block_steps
        return pdf, pdf[cols].to_numpy(dtype=float), np.diff(place, prepend=-1)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, x, waits = ordered(pdf)
        parts = block_summary(x, waits, block_steps - waits.sum(), q, r)
        return pdf[[*keys, BLOCK]].head(1).assign(**{n: [p] for n, p in zip(SUMMARY, parts)})

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK)
        level, var = np.full(len(cols), np.nan), np.full(len(cols), np.inf)
        levels, variances, due = [], [], None
        for block, *parts in zip(pdf[BLOCK], *[pdf[n] for n in SUMMARY]):
            if due is not None:
                var = var + q * (block - due) * block_steps
            levels.append(level)
            variances.append(var)
            level, var = after_block(level, var, [np.asarray(p, dtype=float) for p in parts])
            due = block + 1
        return pdf[[*keys, BLOCK]].assign(level=levels, var=variances)

    def run(pdf: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        pdf, x, waits = ordered(pdf)
        levels = filter_rows(x, waits, np.asarray(start["level"].iloc[0], dtype=float),
                             np.asarray(start["var"].iloc[0], dtype=float), q, r)
        out = pdf[[*keys, step]].reset_index(drop=True)
        return pd.concat([out, pd.DataFrame(levels, columns=[c + suffix for c in cols])], axis=1)

    summaries = rows.groupBy(*keys, BLOCK).applyInPandas(
        summarise, f"{key_ddl}, {BLOCK} bigint, " + ", ".join(f"{n} array<double>" for n in SUMMARY))
    starts = summaries.groupBy(*keys).applyInPandas(
        chain, f"{key_ddl}, {BLOCK} bigint, level array<double>, var array<double>")
    return (rows.groupBy(*keys, BLOCK).cogroup(starts.groupBy(*keys, BLOCK))
            .applyInPandas(run, f"{key_ddl}, `{step}` bigint, " + ", ".join(f"`{c}{suffix}` double" for c in cols)))

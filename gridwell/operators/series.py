"""Ordered-series building blocks that stay parallel when one series is huge.

A window partitioned only by the series keys puts a whole series into one
task; when one participant holds a third of all rows that task is the job.
The helpers here split every series into blocks and carry the little state a
window needs across block borders:

* ``with_positions`` numbers the rows of each series (0-based) from per-block
  row counts and a prefix sum over the small block table.
* ``framed`` re-blocks rows by position and copies the ``before`` rows ahead
  of each block (and ``after`` rows behind it) into it, so any frame of at most
  that reach is complete inside one block.  Copies are flagged and dropped
  after the window has run.
* ``running_sum`` and ``carry_last`` finish per-block scans with one summary
  row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
POS = "pos"
BLOCK = "_pb"
COPY = "_copy"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   coarse_block: Column, pos: str = POS) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row in its series by ``order``.

    ``coarse_block`` must be a non-decreasing function of the order (for
    example ``floor(step / 4096)``); it bounds the rows one task ranks.
    ``order`` must be unique within a series for positions to be stable.
    """
    keys = list(keys)
    blk = "_cb"
    staged = df.withColumn(blk, coarse_block)
    counts = staged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, blk, F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    ranked = staged.join(offsets, on=[*keys, blk], how="inner")
    wr = Window.partitionBy(*keys, blk).orderBy(*order)
    return (ranked.withColumn(pos, (F.row_number().over(wr) - 1 + F.col("_off")).cast("long"))
            .drop(blk, "_off"))


def with_series_length(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Attach the row count of each series (a map-side combined aggregate joined back)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, on=list(keys), how="inner")


def framed(df: DataFrame, keys: Sequence[str], before: int, after: int = 0,
           pos: str = POS, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, Window]:
    """Re-block rows by position with ``before``/``after`` rows of overlap.

    Returns the staged rows and the window ``(keys, block) ORDER BY pos`` on
    which frames of reach ``before`` rows back and ``after`` rows ahead are
    exact.  Each row is emitted for its own block and, when it lies within
    reach of a block edge, as a flagged copy for the neighbouring block: one
    ``explode`` over the input, so the input plan runs once.  Drop rows with
    ``_copy`` true after computing window columns.
    """
    size = max(block_rows, 4 * before, 4 * after, 1)
    blk = F.floor(F.col(pos) / size)
    offset = F.col(pos) % size
    targets = [F.struct(blk.alias("b"), F.lit(False).alias("c"))]
    if before > 0:
        targets.append(F.when(offset >= size - before, F.struct((blk + 1).alias("b"), F.lit(True).alias("c"))))
    if after > 0:
        targets.append(F.when(offset < after, F.struct((blk - 1).alias("b"), F.lit(True).alias("c"))))
    arr = F.array(*targets) if len(targets) == 1 else F.filter(F.array(*targets), lambda t: t.isNotNull())
    staged = (df.withColumn("_tgt", F.explode(arr))
              .withColumn(BLOCK, F.col("_tgt.b")).withColumn(COPY, F.col("_tgt.c")).drop("_tgt"))
    window = Window.partitionBy(*keys, BLOCK).orderBy(pos)
    return staged, window


def originals(df: DataFrame) -> DataFrame:
    """Drop the overlap copies made by ``framed``."""
    return df.where(~F.col(COPY)).drop(COPY, BLOCK)


def running_sum(df: DataFrame, keys: Sequence[str], value: str, out: str,
                pos: str = POS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Sum of non-NULL ``value`` over rows 0..t of each series, exact and blocked.

    Within a block a running window; across blocks the totals of earlier
    blocks, from a window over the one-row-per-block table.
    """
    keys = list(keys)
    staged = df.withColumn(BLOCK, F.floor(F.col(pos) / block_rows))
    w_in = Window.partitionBy(*keys, BLOCK).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_local", F.sum(value).over(w_in))
    totals = staged.groupBy(*keys, BLOCK).agg(F.sum(value).alias("_tot"))
    w_b = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BLOCK, F.sum("_tot").over(w_b).alias("_carry"))
    joined = local.join(carry, on=[*keys, BLOCK], how="inner")
    total = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_local"), F.lit(0.0)) + F.coalesce(F.col("_carry"), F.lit(0.0)))
    return joined.withColumn(out, total).drop("_local", "_carry", BLOCK)


def carry_last(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
               block: Column, reverse: bool = False) -> DataFrame:
    """For every row and column, the nearest present value at or before the row.

    With ``reverse`` the nearest at or after it.  Adds ``<c>_cv`` (the value)
    and ``<c>_co`` (the ``order`` value it was found at).  Scans run within
    blocks; the last present value of every earlier block is carried in from
    the small per-block summary table.  Value and position travel together
    as one struct, so each column costs one window expression per scan.
    """
    keys = list(keys)
    blk = "_cb2"
    staged = df.withColumn(blk, block)
    direction = F.col(order).desc() if reverse else F.col(order).asc()
    w_in = Window.partitionBy(*keys, blk).orderBy(direction).rowsBetween(Window.unboundedPreceding, 0)
    w_blocks = (Window.partitionBy(*keys).orderBy(F.col(blk).desc() if reverse else F.col(blk).asc())
                .rowsBetween(Window.unboundedPreceding, -1))
    edge = F.min if reverse else F.max

    def present(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v")))

    staged = staged.select("*", *[F.last(present(c), ignorenulls=True).over(w_in).alias(f"{c}_cs") for c in cols])
    summary = staged.groupBy(*keys, blk).agg(*[edge(present(c)).alias(f"{c}_bs") for c in cols])
    carry = summary.select(*keys, blk, *[F.last(f"{c}_bs", ignorenulls=True).over(w_blocks).alias(f"{c}_ps")
                                         for c in cols])
    out = staged.join(carry, on=[*keys, blk], how="inner")
    final = []
    for c in cols:
        got = F.coalesce(F.col(f"{c}_cs"), F.col(f"{c}_ps"))
        final += [got["v"].alias(f"{c}_cv"), got["o"].alias(f"{c}_co")]
    return out.select(*[F.col(n) for n in df.columns], *final)

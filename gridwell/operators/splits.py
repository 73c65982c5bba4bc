"""Train/test splits that are exact, seeded and parallel.

Ranks inside a class or a series come from ``series.with_positions``, whose
blocks bound the rows one task ranks, so a class holding a third of the rows
is still ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.operators.series import with_positions, with_series_length

HASH_BLOCKS = 1024


def share_of(fraction: float, n: Column) -> Column:
    """``floor(fraction * n)`` in whole numbers, so that 0.7 of 90 is 63."""
    exact = Fraction(str(fraction))
    return F.floor((n * exact.numerator - (n * exact.numerator) % exact.denominator) / exact.denominator)


def seeded_hash(cols: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified(df: DataFrame, label: str, ids: Sequence[str], fraction: float, seed: int = 7) -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows of each class go to train, picked by a seeded hash.

    Adds ``split`` ('train' / 'test').  Reruns with the same seed agree.
    """
    h = seeded_hash(ids, seed)
    staged = df.withColumn("_h", h)
    block = F.floor((F.col("_h").cast("double") + 9.223372036854775808e18) / 1.8446744073709552e19 * HASH_BLOCKS)
    ranked = with_positions(staged, [label], [F.col("_h"), *[F.col(i) for i in ids]], block, pos="_rank")
    ranked = with_series_length(ranked, [label], "_n")
    cut = share_of(fraction, F.col("_n"))
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, "train").otherwise("test")) \
        .drop("_h", "_rank", "_n")


def leading(df: DataFrame, keys: Sequence[str], pos: str, fraction: float) -> DataFrame:
    """The first ``floor(fraction * n)`` rows of each series train, the rest test (needs ``pos``)."""
    sized = with_series_length(df, keys, "_n")
    return sized.withColumn("split", F.when(F.col(pos) < share_of(fraction, F.col("_n")), "train")
                            .otherwise("test")).drop("_n")


def by_time(df: DataFrame, ts: str, t0: str, t1: str, t2: str) -> DataFrame:
    """Train in [t0, t1), test in [t1, t2); other rows are left out."""
    t = F.col(ts)
    a, b, c = (F.to_timestamp(F.lit(x)) for x in (t0, t1, t2))
    return (df.withColumn("split", F.when((t >= a) & (t < b), "train").when((t >= b) & (t < c), "test"))
            .where(F.col("split").isNotNull()))

"""Scalar column functions used across the jobs.

All of them build Catalyst expressions, so they run inside whole-stage code
generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so averages and extremes skip it like a missing value."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def activity_of_folder(folder: ColumnOrName) -> Column:
    """The activity of a recording folder: the text before the first '-' (U+002D).

    A folder without '-' is its own activity; case, spaces and other dash
    characters are kept as they are.
    """
    return F.substring_index(_col(folder), "-", 1)


def vector_length(*axes: ColumnOrName) -> Column:
    """Euclidean length of a sample; NULL when any axis is NULL or NaN."""
    terms = [clean_double(a) for a in axes]
    total = terms[0] * terms[0]
    for t in terms[1:]:
        total = total + t * t
    return F.sqrt(total)


def row_mean(cols: Sequence[ColumnOrName]) -> tuple[Column, Column]:
    """Mean of the present (non-NULL, non-NaN) values of a row, and their count."""
    present = [clean_double(c) for c in cols]
    n = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in present), F.lit(0))
    s = sum((F.coalesce(p, F.lit(0.0)) for p in present), F.lit(0.0))
    return F.when(n > 0, s / n), n.cast("int")


HALF_MAX = 65504.0
HALF_MIN_EXPONENT = -14
HALF_MANTISSA_BITS = 10


def round_to_half(c: ColumnOrName) -> Column:
    """Round a double to the nearest IEEE 754 binary16 value, ties to even.

    The spacing of half-precision values around ``|x|`` is
    ``2^(max(e, -14) - 10)`` with ``e = floor(log2 |x|)``; the exponent is
    corrected against exact powers of two so that a ``log2`` rounding error
    cannot shift it.  Beyond 65504 the result is signed infinity, below the
    smallest subnormal it is signed zero; NULL and NaN pass through.
    """
    x = _col(c)
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    e1 = (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
          .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
          .otherwise(e0))
    e = F.greatest(e1, F.lit(HALF_MIN_EXPONENT))
    ulp = F.pow(F.lit(2.0), e - HALF_MANTISSA_BITS)
    r = F.bround(a / ulp, 0) * ulp
    r = F.when(r > HALF_MAX, F.lit(float("inf"))).otherwise(r)
    signed = F.when(x < 0, -r).otherwise(r)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(x) | (a == 0) | (a == float("inf")), x)
            .otherwise(signed))

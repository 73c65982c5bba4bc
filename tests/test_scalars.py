import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwell.functions.scalars import activity_of_folder, round_to_half, row_mean, vector_length


def test_round_to_half_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(0, 50, 300)) + list(rng.normal(0, 1e-5, 50)) + [
        0.0, -0.0, 65504.0, 65519.9, 65520.0, -70000.0, 1e-8, 2.0 ** -24, 2.0 ** -25, 1.0 + 2.0 ** -11,
        1.0 + 3 * 2.0 ** -11, float("nan"), None, 3.14159]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "x double")
    got = [r[0] for r in df.select(round_to_half("x")).collect()]
    for v, g in zip(vals, got):
        if v is None:
            assert g is None
        elif math.isnan(v):
            assert math.isnan(g)
        else:
            assert g == float(np.float16(v)), v
    twice = df.select(round_to_half(round_to_half("x")).alias("a"), round_to_half("x").alias("b"))
    assert twice.where(~F.col("a").eqNullSafe(F.col("b")) & ~F.isnan("a")).count() == 0


def test_activity_of_folder_keeps_case_and_other_dashes(spark):
    # made-up folder names, including irregular ones
    rows = [("Stairs-up-2",), ("Walking",), ("walking -3",), ("Cycling–1",), ("Sitting_2 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "f string").select(activity_of_folder("f")).collect()]
    assert got == ["Stairs", "Walking", "walking ", "Cycling–1", "Sitting_2 "]


def test_row_mean_and_length_skip_missing(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (float("nan"), None, None), (3.0, 4.0, 0.0)], "x double, y double, z double")
    mean, n = row_mean(["x", "y", "z"])
    got = df.select(mean.alias("m"), n.alias("n"), vector_length("x", "y", "z").alias("l")).collect()
    assert (got[0]["m"], got[0]["n"], got[0]["l"]) == (2.0, 2, None)
    assert (got[1]["m"], got[1]["n"]) == (None, 0)
    assert got[2]["l"] == 5.0

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridwell.plans import  wearable_grid
from gridwell.plans.common import Wearable


def test_grid_means_match_pandas(spark, small):
    grid = Wearable(spark, small).grid(250).toPandas().set_index(["participant", "step"])
    m = pq.read_table(os.path.join(small, "wearable_motion.parquet")).to_pandas()
    m = m[(m.sensor == "accelerometer") & (m.device == "phone")]
    m["step"] = m["timestamps"] // 250_000_000
    ref = m.groupby(["participant", "step"])["x"].mean()
    got = grid["acc_phone_x"].reindex(ref.index)
    assert np.allclose(got.to_numpy(dtype=float), ref.to_numpy(dtype=float), equal_nan=True)


def test_chauvenet_mask_matches_definition(spark, small):
    src = Wearable(spark, small)
    grid = src.grid(250).toPandas()
    masked = wearable_grid.clean_wearable_outliers(spark, small).toPandas()
    both = grid.merge(masked, on=["participant", "step"], suffixes=("", "_m"))
    for p, g in both.groupby("participant"):
        v = g["hr_watch_rate"].dropna()
        if len(v) < 2 or v.std(ddof=1) == 0:
            continue
        z = (g["hr_watch_rate"] - v.mean()).abs() / (v.std(ddof=1) * math.sqrt(2))
        out = z.map(lambda t: math.erfc(t) if not pd.isna(t) else np.nan) < 1 / (2 * len(v))
        assert (g.loc[out, "hr_watch_rate_m"].isna()).all()
        assert (g.loc[~out & g["hr_watch_rate"].notna(), "hr_watch_rate_m"].notna()).all()

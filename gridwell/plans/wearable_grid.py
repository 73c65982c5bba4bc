"""Design B jobs on the labelled wearable grid: building, profiling, cleaning.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables, and
returns a DataFrame; jobs that persist a table also take ``out_dir``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators.impute import fill_with_stat, interpolate
from gridwell.operators.outliers import chauvenet_mask, flag_report, with_chauvenet_flags
from gridwell.operators.windows import rolling
from gridwell.plans.common import COARSE_MS, FINE_MS, Wearable
from gridwell.session import scratch_dir
from gridwell.sources.wearable import ACTIVITY_NAMES, LABEL_COLUMNS

CHAUVENET_C = 2.0


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def build_wearable_grid(spark: SparkSession, folder: str, step_ms: int = FINE_MS,
                        out_dir: str | None = None) -> DataFrame:
    """Build and write the 250 ms and 60 s grids and their side-by-side profile.

    Returns the grid at ``step_ms`` read back from its written table.
    """
    src = Wearable(spark, folder)
    out = out_dir or scratch_dir(spark, "wearable_grid")
    paths = {}
    for ms in sorted({FINE_MS, COARSE_MS, step_ms}):
        paths[ms] = f"{out}/grid_{ms}ms"
        _write(src.grid(ms), paths[ms])
    fine = spark.read.parquet(paths[FINE_MS])
    coarse = spark.read.parquet(paths[COARSE_MS])
    _write(grid_profile_pair(fine, coarse, src.channels), f"{out}/granularity_profile")
    return spark.read.parquet(paths[step_ms])


def grid_profile(grid: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, missing share, mean, sample std, min and max of each column, one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    wide = grid.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}, _m{i}, _s{i}, _lo{i}, _hi{i}" for i, c in enumerate(columns))
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (channel, n, mean, std, min, max)", "_rows")
    return long.select(
        "channel", F.col("_rows").cast("long").alias("rows"),
        F.try_divide((F.col("_rows") - F.col("n")).cast("double"), F.col("_rows")).alias("missing"),
        "mean", "std", "min", "max")


def grid_profile_pair(fine: DataFrame, coarse: DataFrame, channels: list[str]) -> DataFrame:
    cols = channels + LABEL_COLUMNS

    def named(df, p):
        return grid_profile(df, cols).select("channel", *[F.col(k).alias(f"{p}_{k}") for k in
                                                         ("rows", "missing", "mean", "std", "min", "max")])
    return named(fine, "fine").join(named(coarse, "coarse"), on="channel", how="full")


def compare_grid_granularities(spark: SparkSession, folder: str) -> DataFrame:
    """Channel statistics of the 250 ms and 60 s grids side by side."""
    src = Wearable(spark, folder)
    return grid_profile_pair(src.grid(FINE_MS), src.grid(COARSE_MS), src.channels)


def masked_grid(src: Wearable, step_ms: int = FINE_MS) -> DataFrame:
    """The grid with Chauvenet outliers (C = 2, per participant and channel) set to NULL."""
    return chauvenet_mask(src.grid(step_ms), ["participant"], src.channels, CHAUVENET_C)


def clean_wearable_outliers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Mask Chauvenet outliers in every channel of the 250 ms grid and write the result."""
    src = Wearable(spark, folder)
    masked = masked_grid(src).drop("ts")
    path = out_dir or scratch_dir(spark, "masked_grid")
    _write(masked, path)
    return spark.read.parquet(path)


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many values Chauvenet's rule flags, per channel and in total."""
    src = Wearable(spark, folder)
    flagged = with_chauvenet_flags(src.grid(FINE_MS), ["participant"], src.channels, CHAUVENET_C)
    return flag_report(flagged, src.channels)


def collapsed_labels(grid: DataFrame) -> DataFrame:
    """``label_first``: the first indicator holding the row's largest value (the
    reference behaviour, so a row with none set gets the first activity);
    ``label_strict``: the one indicator set when exactly one is, else NULL."""
    ind = F.array(*[F.col(c) for c in LABEL_COLUMNS])
    names = F.array(*[F.lit(n) for n in ACTIVITY_NAMES])
    first = F.element_at(names, F.array_position(ind, F.array_max(ind)).cast("int"))
    n_set = sum((F.col(c) for c in LABEL_COLUMNS), F.lit(0))
    strict = F.when(n_set == 1, F.element_at(names, F.array_position(ind, F.lit(1)).cast("int")))
    return grid.withColumn("label_first", first).withColumn("label_strict", strict)


def collapse_label_indicators(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    return collapsed_labels(src.grid(FINE_MS)).select("participant", "step", "label_first", "label_strict")


def incomplete_rows_dropped(grid: DataFrame, channels: list[str]) -> DataFrame:
    ok = None
    for c in channels:
        cond = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        ok = cond if ok is None else ok & cond
    return grid.where(ok)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Grid rows whose channels are all present (labels never count as missing)."""
    src = Wearable(spark, folder)
    return incomplete_rows_dropped(src.grid(FINE_MS), src.channels)


def pick_columns(columns: list[str], pattern: str, mode: str = "substring") -> list[str]:
    """Column names matching ``pattern`` by ``exact`` name, ``substring`` or ``regex`` search."""
    if mode == "exact":
        return [c for c in columns if c == pattern]
    if mode == "substring":
        return [c for c in columns if pattern in c]
    if mode == "regex":
        rx = re.compile(pattern)
        return [c for c in columns if rx.search(c)]
    raise ValueError(f"unknown selection mode {mode!r}")


def select_channels(spark: SparkSession, folder: str, pattern: str = "acc_", mode: str = "substring") -> DataFrame:
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS)
    keys = ["participant", "step"]
    rest = [c for c in grid.columns if c not in keys]
    return grid.select(*keys, *pick_columns(rest, pattern, mode))


def minmax_apply(df: DataFrame, bounds_wide: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """``(x - mn) / d * (hi - lo) + lo`` with ``d = mx - mn``, 1 when 0.

    ``bounds_wide`` is the one-row table of bounds, cross-joined as a
    broadcast (its size is one row by construction).
    """
    joined = df.crossJoin(F.broadcast(bounds_wide))
    out = []
    for i, c in enumerate(df.columns):
        if c in cols:
            j = cols.index(c)
            d = F.col(f"_hi{j}") - F.col(f"_lo{j}")
            d = F.when(d == 0, F.lit(1.0)).otherwise(d)
            out.append(((F.col(c) - F.col(f"_lo{j}")) / d * (hi - lo) + lo).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def minmax_scale_channels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scale every channel into [0, 1] and save the bounds for the inverse."""
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS).select("participant", "step", *src.channels)
    cols = src.channels
    wide = grid.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
    path = out_dir or scratch_dir(spark, "minmax")
    _write(wide.selectExpr(f"stack({len(cols)}, " + ", ".join(
        f"'{c}', _lo{i}, _hi{i}" for i, c in enumerate(cols)) + ") as (channel, mn, mx)"), f"{path}/bounds")
    return minmax_apply(grid, wide, cols)


def minmax_inverse(spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Scaled heart rate mapped back to beats per minute with the saved bounds."""
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS).select("participant", "step", *src.channels)
    cols = src.channels
    wide = grid.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
    scaled = minmax_apply(grid, wide, cols, lo, hi)
    j = cols.index("hr_watch_rate")
    restored = ((F.col("hr_watch_rate") - lo) / (hi - lo) * (F.col(f"_hi{j}") - F.col(f"_lo{j}"))
                + F.col(f"_lo{j}"))
    return (scaled.select("participant", "step", "hr_watch_rate")
            .crossJoin(F.broadcast(wide.select(f"_lo{j}", f"_hi{j}")))
            .select("participant", "step", restored.alias("hr_watch_rate")))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS).select("participant", "step", *src.channels)
    return fill_with_stat(grid, ["participant"], src.channels, "mean")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS).select("participant", "step", *src.channels)
    return fill_with_stat(grid, ["participant"], src.channels, "median")


def impute_interpolate(spark: SparkSession, folder: str) -> DataFrame:
    src = Wearable(spark, folder)
    grid = src.grid(FINE_MS).select("participant", "step", *src.channels)
    return interpolate(grid, ["participant"], "step", src.channels)


def heart_rate_minute_clean(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Minute heart rate: Chauvenet-masked, gaps interpolated, trailing 7-minute mean and spread.

    Written as the cleaned minute table and returned read back.
    """
    src = Wearable(spark, folder)
    minute = src.grid(COARSE_MS).select("participant", "step", "ts", F.col("hr_watch_rate").alias("hr"))
    masked = chauvenet_mask(minute, ["participant"], ["hr"], CHAUVENET_C)
    filled = interpolate(masked, ["participant"], "step", ["hr"])
    feats = rolling(src.positioned(filled), ["participant"], ["hr"], 7, aggs=("mean", "std"),
                    name=lambda c, a, ws: f"hr_{a}_{ws}")
    result = feats.select("participant", "step", "ts", "hr", "hr_mean_7", "hr_std_7")
    path = out_dir or scratch_dir(spark, "heart_rate_minute")
    _write(result, path)
    return spark.read.parquet(path)


def rolling_stats(spark: SparkSession, folder: str, ws: int = 120,
                  channels: tuple[str, ...] = ("acc_phone_x", "hr_watch_rate")) -> DataFrame:
    """Trailing-window mean, median, std, min and max over ``ws`` grid rows."""
    src = Wearable(spark, folder)
    grid = src.positioned(src.grid(FINE_MS).select("participant", "step", *channels))
    feats = rolling(grid, ["participant"], list(channels), ws)
    names = [f"{c}_temp_{a}_ws_{ws}" for c in channels for a in ("mean", "median", "std", "min", "max")]
    return feats.select("participant", "step", *names)


OUTLIER_COLUMNS = ("acc_phone_x", "light_phone_lux")


def grid_values_long(src: Wearable, columns=OUTLIER_COLUMNS) -> DataFrame:
    """(participant, step, column, value) for the non-NULL values of ``columns``."""
    g = src.grid(FINE_MS)
    stack = ", ".join(f"'{c}', {c}" for c in columns)
    return g.selectExpr("participant", "step", f"stack({len(columns)}, {stack}) as (column, value)").where(
        F.col("value").isNotNull())


def distance_outliers(spark: SparkSession, folder: str, dmin: float = 0.10, fmin: float = 0.99) -> DataFrame:
    """Simple distance-based outliers of min-max normalised values, per participant and column."""
    from gridwell.operators.neighbourhood import distance_outliers as flag
    long = grid_values_long(Wearable(spark, folder))
    keys = ["participant", "column"]
    b = long.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    norm = long.join(b, keys).withColumn(
        "_u", F.when(span > 0, (F.col("value") - F.col("_lo")) / span).otherwise(F.lit(0.0)))
    flagged = flag(norm, keys, "_u", dmin, fmin)
    return flagged.select("participant", "step", "column", "value", F.col("outlier").alias("simple_dist_outlier"))


def local_outlier_factor(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Local outlier factor (K = 5, absolute difference) per participant and column."""
    from gridwell.operators.neighbourhood import local_outlier_factor as lof
    long = grid_values_long(Wearable(spark, folder))
    return lof(long, ["participant", "column"], "value", "step", k).select(
        "participant", "step", "column", "value", "lof")

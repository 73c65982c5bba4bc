"""Cleaning chains and window features for both study designs.

Design B (wearable, 250 ms, fs 4 Hz): Chauvenet masking, interpolation, an
order-10 low-pass at 1.5 Hz on 18 motion channels and seven principal
components; then rolling means and spreads over 5 s, 30 s and 5 min, label
patterns over 1,200 rows and 40-row spectra, thinned to every 11th row.

Design A (study, 125 ms, fs 8 Hz): values of low likelihood under a
six-component mixture are masked, gaps interpolated and twelve periodic
channels low-passed at 3 Hz; then rolling statistics over 120 rows and
20-row spectra with summaries, thinned to every 36th row.  The study grid is
one stitched timeline, so its "series" is the whole grid and positions are
steps from the first one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.operators import components, mixture, spectral
from gridwell.operators.filters import lowpass
from gridwell.operators.impute import interpolate
from gridwell.operators.patterns import pattern_flags, pattern_names
from gridwell.operators.series import POS, framed, originals
from gridwell.operators.windows import frame_arrays, stride, strided_windows
from gridwell.plans.common import FINE_MS, Wearable
from gridwell.plans.study import Study, phone_grid
from gridwell.plans.wearable_grid import masked_grid
from gridwell.session import materialize, scratch_dir
from gridwell.sources.catalog import grid_channels
from gridwell.sources.tables import write_table
from gridwell.sources.wearable import LABEL_COLUMNS

IDS = ["participant", "step"]
WEAR_FS = 1000.0 / FINE_MS
WEAR_CUTOFF = 1.5
STUDY_FS = 8.0
STUDY_CUTOFF = 3.0
ORDER = 10
PCA_COMPONENTS = 7
MIXTURE_COMPONENTS = 6
LIKELIHOOD_FLOOR = 1e-5
PERIODIC_PREFIXES = ("acc_", "gyr_", "linear_", "mag_")


def motion_channels(channels: list[str]) -> list[str]:
    """The 18 tri-axial motion channels (accelerometer, gyroscope, magnetometer on both devices)."""
    return [c for c in channels if c.startswith(("acc_", "gyr_", "mag_"))]


def pca_inputs(channels: list[str]) -> list[str]:
    return [c for c in channels if c != "hr_watch_rate"]


# ------------------------------------------------------------------ PCA

def complete_pca_rows(src: Wearable) -> tuple[DataFrame, list[str]]:
    cols = pca_inputs(src.channels)
    ok = None
    for c in cols:
        ok = F.col(c).isNotNull() if ok is None else ok & F.col(c).isNotNull()
    return src.grid(FINE_MS).where(ok), cols


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of variance per principal component of the standardised channels (heart rate left out)."""
    rows, cols = complete_pca_rows(Wearable(spark, folder))
    kept, _, _, vals, _ = components.correlation_eigen(rows, cols)
    total = float(vals.sum()) if len(vals) else 0.0
    data = [(i + 1, float(v) / total) for i, v in enumerate(vals)] if total > 0 else []
    return spark.createDataFrame(data, "component int, ratio double")


def pca_project(spark: SparkSession, folder: str, n: int = PCA_COMPONENTS) -> DataFrame:
    """Seven principal component scores per complete grid row."""
    rows, cols = complete_pca_rows(Wearable(spark, folder))
    kept, means, sds, _, vecs = components.correlation_eigen(rows, cols)
    return rows.select(*IDS, *components.scores(kept, means, sds, vecs, n))


# ---------------------------------------------------------- design B chain

def cleaned_wearable(src: Wearable) -> DataFrame:
    """Masked, interpolated, low-passed grid with PCA scores (kept for the job's later reads)."""
    chans = src.channels
    masked = masked_grid(src)
    filled = interpolate(masked, ["participant"], "step", chans)
    filled = src.positioned(filled)
    filtered = materialize(lowpass(materialize(filled), ["participant"], motion_channels(chans),
                                   WEAR_CUTOFF, WEAR_FS, ORDER))
    cols = pca_inputs(chans)
    complete = filtered
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    kept, means, sds, _, vecs = components.correlation_eigen(complete, cols)
    return filtered.select("*", *components.scores(kept, means, sds, vecs, PCA_COMPONENTS))


def clean_wearable_signals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned wearable grid: masked, interpolated, low-passed, with seven components; written."""
    src = Wearable(spark, folder)
    out = out_dir or scratch_dir(spark, "wearable_clean")
    write_table(cleaned_wearable(src), out)
    return spark.read.parquet(out)


def lowpass_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-phase order-10 Butterworth at 1.5 Hz (fs 4 Hz) on the 18 gap-filled motion channels."""
    src = Wearable(spark, folder)
    chans = motion_channels(src.channels)
    filled = src.positioned(interpolate(src.grid(FINE_MS).select(*IDS, *chans), ["participant"], "step", chans))
    out = lowpass(filled, ["participant"], chans, WEAR_CUTOFF, WEAR_FS, ORDER)
    return out.select(*IDS, *chans, *[f"{c}_lowpass" for c in chans])


def window_mean_std(df: DataFrame, keys: list[str], cols: list[str], ws: int) -> DataFrame:
    """Trailing ``ws``-row mean and population std (NULL until ``ws`` rows), from block-local running sums.

    Running sums restart in every position block, so they stay small and the
    window sum is a difference of two of them: constant work per row however
    long the window.
    """
    staged, w = framed(df, keys, before=ws)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    parts = []
    for c in cols:
        v = F.col(c)
        parts += [F.sum(F.when(v.isNotNull(), 1).otherwise(0)).over(run).alias(f"_n_{c}"),
                  F.sum(F.coalesce(v, F.lit(0.0))).over(run).alias(f"_s_{c}"),
                  F.sum(F.coalesce(v * v, F.lit(0.0))).over(run).alias(f"_q_{c}")]
    summed = staged.select("*", *parts)
    out = []
    for c in cols:
        n = F.col(f"_n_{c}") - F.coalesce(F.lag(f"_n_{c}", ws).over(w), F.lit(0))
        s = F.col(f"_s_{c}") - F.coalesce(F.lag(f"_s_{c}", ws).over(w), F.lit(0.0))
        q = F.col(f"_q_{c}") - F.coalesce(F.lag(f"_q_{c}", ws).over(w), F.lit(0.0))
        full = F.col(POS) >= ws - 1
        mean = F.when(full & (n > 0), s / n)
        std = F.when(full & (n > 0), F.sqrt(F.greatest(q / n - (s / n) * (s / n), F.lit(0.0))))
        out += [mean.alias(f"{c}_temp_mean_ws_{ws}"), std.alias(f"{c}_temp_std_ws_{ws}")]
    drop = [f"_{k}_{c}" for c in cols for k in "nsq"]
    return originals(summed.select("*", *out).drop(*drop))


def spectra_columns(df: DataFrame, cols: list[str], ws: int, fs: float) -> list:
    """Bin amplitudes and summaries of the ``<c>_amplitudes`` arrays."""
    freqs = spectral.frequencies(ws, fs)
    out = []
    for c in cols:
        amps = F.col(f"{c}_amplitudes")
        out += [amps[k].alias(spectral.bin_name(c, f, ws)) for k, f in enumerate(freqs)]
        out += [spectral.max_frequency(amps, freqs).alias(f"{c}_max_freq"),
                spectral.weighted_frequency(amps, freqs).alias(f"{c}_freq_weighted"),
                spectral.spectral_entropy(amps).alias(f"{c}_pse")]
    return out


def wearable_window_features(spark: SparkSession, folder: str, s: int = 11, out_dir: str | None = None) -> DataFrame:
    """Rolling, pattern and spectral features of the cleaned wearable grid, every ``s``-th row kept.

    The stride is applied before the spectra, so the transforms run on the
    kept rows only.
    """
    src = Wearable(spark, folder)
    clean = cleaned_wearable(src)
    base = [f"{c}_lowpass" for c in motion_channels(src.channels)]
    temporal = base + ["hr_watch_rate", "pca_1"]
    feats = materialize(clean)
    for ws in (20, 120, 1200):
        feats = window_mean_std(feats, ["participant"], temporal, ws)
    feats = pattern_flags(materialize(feats), ["participant"], LABEL_COLUMNS, 1200)
    names = pattern_names(LABEL_COLUMNS)
    feats = feats.select(*[c for c in feats.columns if not c.startswith("_pat_")],
                         *[F.col(f"_pat_{j}").cast("int").alias("temp_pattern_" + n.replace("(", "_").replace(")", "_"))
                           for j, n in enumerate(names)])
    framed_rows = frame_arrays(materialize(feats), ["participant"], base, 40)
    kept = stride(framed_rows, s)
    kept = materialize(spectral.with_amplitudes(kept, [f"{c}_frame" for c in base], 40))
    out = kept.select(*[c for c in kept.columns if not c.endswith("_amplitudes")], *spectra_columns(kept, base, 40, WEAR_FS))
    path = out_dir or scratch_dir(spark, "wearable_features")
    write_table(out, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------- design A chain

def study_channels(src: Study) -> list[str]:
    return [c.name for c in grid_channels(src.tables.sensor_catalog, "study")]


def periodic_channels(channels: list[str]) -> list[str]:
    return [c for c in channels if c.startswith(PERIODIC_PREFIXES)]


def mixture_scored(grid: DataFrame, channels: list[str]) -> DataFrame:
    """(step, channel, value, likelihood, outlier) for every present value of ``channels``."""
    stack = ", ".join(f"'{c}', {c}" for c in channels)
    long = grid.selectExpr("step", f"stack({len(channels)}, {stack}) as (channel, value)").where(
        F.col("value").isNotNull())
    params = mixture.fit_mixture(grid, channels, MIXTURE_COMPONENTS)
    lik = long.join(F.broadcast(params), "channel").withColumn(
        "likelihood", mixture.likelihood(F.col("value"), MIXTURE_COMPONENTS))
    return lik.select("step", "channel", "value", "likelihood",
                      (F.col("likelihood") < LIKELIHOOD_FLOOR).alias("outlier"))


def mixture_outlier_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every study grid value under its channel's six-component mixture; < 1e-5 is an outlier."""
    src = Study(spark, folder)
    grid = phone_grid(src).persist(StorageLevel.MEMORY_AND_DISK)
    return mixture_scored(grid, study_channels(src))


def cleaned_study_grid(src: Study) -> DataFrame:
    chans = study_channels(src)
    grid = phone_grid(src).persist(StorageLevel.MEMORY_AND_DISK)
    flags = mixture_scored(grid, chans).where(F.col("outlier")).groupBy("step").agg(
        F.collect_set("channel").alias("_masked"))
    masked = grid.join(flags, "step", "left").select(
        "step", "ts", *[F.when(F.array_contains(F.coalesce("_masked", F.array().cast("array<string>")), c),
                               F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in chans],
        "activities")
    keyed = masked.withColumn("_series", F.lit(0))
    filled = materialize(interpolate(keyed, ["_series"], "step", chans))
    lo = filled.agg(F.min("step")).first()[0] or 0
    positioned = filled.withColumn(POS, F.col("step") - F.lit(int(lo)))
    periodic = periodic_channels(chans)
    return materialize(lowpass(positioned, ["_series"], periodic, STUDY_CUTOFF, STUDY_FS, ORDER))


def clean_phone_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 125 ms study grid after mixture masking, interpolation and a 3 Hz low-pass; written."""
    out = out_dir or scratch_dir(spark, "phone_clean")
    write_table(cleaned_study_grid(Study(spark, folder)).drop("_series", POS), out)
    return spark.read.parquet(out)


def phone_window_features(spark: SparkSession, folder: str, s: int = 36, out_dir: str | None = None) -> DataFrame:
    """Rolling statistics (120 rows) and 20-row spectra of the twelve periodic channels, every 36th row."""
    src = Study(spark, folder)
    clean = cleaned_study_grid(src)
    periodic = [f"{c}_lowpass" for c in periodic_channels(study_channels(src))]
    windows = strided_windows(clean, ["_series"], periodic, s, 120, 20)
    kept = spectral.with_amplitudes(windows, [f"{c}_frame" for c in periodic], 20)
    out = kept.select(*[c for c in kept.columns if not c.endswith("_amplitudes") and c not in ("_series", POS)],
                      *spectra_columns(kept, periodic, 20, STUDY_FS))
    path = out_dir or scratch_dir(spark, "phone_features")
    write_table(out, path)
    return spark.read.parquet(path)

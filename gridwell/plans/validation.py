"""How well activities are recognised on data that the model has not seen: later weeks and other people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.functions.scalars import clean_double
from gridwell.operators.bayes import accuracy_by_key, held_out_predictions
from gridwell.plans.common import FINE_MS, Wearable
from gridwell.plans.models import ACC6
from gridwell.plans.study import RECORDING, Study
from gridwell.plans.wearable_grid import collapsed_labels
from gridwell.session import scratch_dir
from gridwell.sources.phone import recording_lengths
from gridwell.sources.results import read_results, save_results

WINDOW_S = 15
STUDY_ACTIVITIES = ["Walking", "Running", "Cycling", "Sitting", "Standing", "Stairs"]
MOTION_SENSORS = {"acc": "Accelerometer", "gyr": "Gyroscope", "linear": "Linear Acceleration", "mag": "Magnetometer"}


def weekly_scores(rows: DataFrame) -> DataFrame:
    """``week_start, n_train, n_test, accuracy`` for each week of labelled rows, by a model of all weeks before it."""
    weekly = rows.select(F.date_trunc("week", "ts").alias("week_start"), "label", *ACC6)
    return accuracy_by_key(held_out_predictions(weekly, "week_start", ACC6, "label", later=False), "week_start", "label")


def weekly_model_retraining(spark: SparkSession, folder: str, results_path: str | None = None,
                            weeks: list[str] | None = None) -> DataFrame:
    """Retrain the activity classifier for every week, test it on that week and keep the scores.

    ``weeks`` (Mondays, such as "2026-03-09") limits the run to some weeks; the entries of
    the others stay as they are in the results table under ``results_path``.
    """
    grid = collapsed_labels(Wearable(spark, folder).grid(FINE_MS))
    rows = grid.withColumn("label", F.col("label_strict")).dropna(subset=["label", *ACC6])
    scores = weekly_scores(rows)
    if weeks is not None:
        scores = scores.where(F.to_date("week_start").isin([F.to_date(F.lit(w)) for w in weeks]))
    path = results_path or scratch_dir(spark, "weekly_scores")
    save_results(scores, path)
    return read_results(spark, path, ["week_start"])


def motion_windows(src: Study) -> tuple[DataFrame, list[str]]:
    """Mean and deviation of every motion channel in each 15 s of a recording, with its activity, complete windows only.

    The activity is the one that the folder's name begins with in any case.
    """
    good = src.good()
    kept = (good.where(F.col("sensor").isin(list(MOTION_SENSORS.values())))
            .join(recording_lengths(good), RECORDING).where("time_s <= length_s"))
    feats, aggs = [], []
    for prefix, sensor in MOTION_SENSORS.items():
        for axis in "xyz":
            value = F.when(F.col("sensor") == sensor, clean_double(axis))
            for name, fn in (("mean", F.avg), ("std", F.stddev_pop)):
                feats.append(f"{prefix}_{axis}_{name}")
                aggs.append(fn(value).alias(feats[-1]))
    windows = kept.groupBy(*RECORDING, F.floor(F.col("time_s") / WINDOW_S).alias("window")).agg(*aggs)
    begins = [F.when(F.lower("folder").startswith(a.lower()), F.lit(a)) for a in STUDY_ACTIVITIES]
    return windows.withColumn("label", reduce(F.coalesce, begins)).dropna(subset=["label", *feats]), feats


def unseen_participant_accuracy(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hold out each participant in turn, train on all others and count how many of their windows are recognised.

    The prediction of every window is written, to see where and for whom the
    classifier fails.
    """
    windows, feats = motion_windows(Study(spark, folder))
    stored = scratch_dir(spark, "motion_windows")
    windows.write.parquet(stored)
    predicted = held_out_predictions(spark.read.parquet(stored), "participant", feats, "label")
    path = out_dir or scratch_dir(spark, "unseen_participants")
    predicted.select(*RECORDING, "window", "label", "prediction", "n_train").write.parquet(path)
    return accuracy_by_key(spark.read.parquet(path), "participant", "label").select(
        "participant", F.col("n_test").alias("n"), "accuracy")

"""Lasting results of repeated runs.

Runs only ever add to a results table.  The latest entry of each key counts, so a
rerun replaces its own entries and no other, runs can't harm each other, and
earlier results stay on record.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_results(results: DataFrame, path: str) -> None:
    """Add one run's results to the table under ``path``, which is made if it doesn't exist."""
    (results.withColumn("saved_ns", F.lit(time.time_ns())).withColumn("run_id", F.lit(uuid.uuid4().hex))
     .write.mode("append").parquet(path))


def read_results(spark: SparkSession, path: str, keys: list[str], history: bool = False) -> DataFrame:
    """The latest entry for each value of ``keys``, or with ``history`` all entries with the time and id of their run."""
    entries = spark.read.parquet(path)
    if history:
        return entries
    columns = [c for c in entries.columns if c not in ("saved_ns", "run_id")]
    latest = F.max_by(F.struct(*columns), F.struct("saved_ns", "run_id"))
    return entries.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(latest.alias("entry")).select("entry.*")

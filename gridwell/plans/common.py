"""Shared inputs of the jobs: the design B grid and the heart-rate series."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.operators.series import with_positions
from gridwell.sources import wearable as wb
from gridwell.sources.tables import Tables

FINE_MS = 250
COARSE_MS = 60_000
GRID_BLOCK_STEPS = 16384


class Wearable:
    """The design B tables of one folder and the grids built from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self._grids: dict[int, DataFrame] = {}

    @cached_property
    def catalog(self) -> DataFrame:
        return self.tables.sensor_catalog

    @cached_property
    def channels(self) -> list[str]:
        return wb.channel_names(self.catalog)

    def grid(self, step_ms: int = FINE_MS) -> DataFrame:
        """The labelled grid at ``step_ms``, built once per job and kept (memory, spilling to disk).

        A job reads its grid several times (statistics, then the rows they
        are joined back to); keeping it avoids re-aggregating the raw
        samples for each read.  Lost blocks are rebuilt from the plan.
        """
        if step_ms not in self._grids:
            t = self.tables
            g = wb.wearable_grid(t.wearable_motion, t.wearable_readings, t.activity_labels, self.catalog, step_ms)
            self._grids[step_ms] = g.persist(StorageLevel.MEMORY_AND_DISK)
        return self._grids[step_ms]

    def positioned(self, df: DataFrame) -> DataFrame:
        """Add ``pos``, the row's 0-based place in its participant's series."""
        return with_positions(df, ["participant"], ["step"], F.floor(F.col("step") / GRID_BLOCK_STEPS))


def heart_rate_series(readings: DataFrame, drop_null: bool = False) -> DataFrame:
    """Each participant's distinct heart-rate readings, ordered by time, then value (NULL last).

    Adds ``pos``.  Equal times keep all their distinct values.
    """
    hr = (readings.where(F.col("sensor") == "heart_rate")
          .select("participant", "device", "sensor", "timestamps", "value").distinct()
          .select("participant", "timestamps", "value"))
    if drop_null:
        hr = hr.where(F.col("value").isNotNull())
    day_ns = 86_400_000_000_000
    return with_positions(hr, ["participant"], [F.col("timestamps"), F.col("value").asc_nulls_last()],
                          F.floor(F.col("timestamps") / day_ns))

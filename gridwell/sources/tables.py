"""Readers for the sensor tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers pin
the schema instead of inferring it, so a column whose type drifted fails at
read time rather than deep inside a job, and Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "sensor_catalog": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("grid_prefix", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("loaded", T.BooleanType()),
    ]),
    "recordings": T.StructType([
        T.StructField("recording_id", T.LongType()),
        T.StructField("participant", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("device", T.StructType([
            T.StructField("model", T.StringType()),
            T.StructField("os", T.StringType()),
            T.StructField("app_version", T.StringType()),
        ])),
        T.StructField("file_count", T.IntegerType()),
        T.StructField("comment", T.StringType()),
    ]),
    "phone_samples": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]),
    "location_fixes": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("direction", T.DoubleType()),
        T.StructField("horizontal", T.DoubleType()),
        T.StructField("vertical", T.DoubleType()),
    ]),
    "wearable_motion": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamps", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]),
    "wearable_readings": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamps", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "wearable_followup": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamps", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "activity_labels": T.StructType([
        T.StructField("participant", T.StringType()),
        T.StructField("label_start", T.LongType()),
        T.StructField("label_end", T.LongType()),
        T.StructField("label", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table under its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).phone_samples``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run left there.

    A rerun over the same input rewrites the same rows, so the table is the
    same after any number of runs.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)

"""Import of studies that are handed over as folders of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridwell.session import configure, scratch_dir
from gridwell.sources.recording_folders import read_recordings, scan_recordings
from gridwell.sources.tables import read_table


def load_recording_folders(spark: SparkSession, study: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read every sensor file of the study under ``study``, store all samples as one table and return it.

    ``folder`` holds the tables, of which only the sensor catalog is read.
    """
    configure(spark)
    path = out_dir or scratch_dir(spark, "study_samples")
    read_recordings(spark, study, read_table(spark, folder, "sensor_catalog")).write.parquet(path)
    return spark.read.parquet(path)


def recording_folder_inventory(spark: SparkSession, study: str, folder: str) -> DataFrame:
    """What each recording of the study under ``study`` holds and lacks, to review an upload before it is loaded."""
    configure(spark)
    return scan_recordings(spark, study, read_table(spark, folder, "sensor_catalog"))

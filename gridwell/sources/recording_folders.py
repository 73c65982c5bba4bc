"""Studies handed over as folders: ``<participant>/<recording>/<sensor>.csv`` under one top folder.

Only the top folder and the sensor catalog are known beforehand.  The driver
lists participants and recordings, Spark lists and reads the files.  Names are
taken as they are, even those that file listings usually hide or treat as
patterns (``_x``, ``.x``, ``a=b``, ``[x]``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.functions.scalars import activity_of_folder

SAMPLES = "participant string, folder string, sensor string, time_s double, vals array<double>"
INVENTORY = ("participant string, folder string, activity string, files int, bytes bigint, "
             "sensors array<string>, missing_sensors array<string>")


def recording_paths(spark: SparkSession, top: str) -> list[str]:
    """Paths of all recordings under ``top``: one listing for the participants and one for each of them."""
    root = spark._jvm.org.apache.hadoop.fs.Path(top)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def folders(path) -> list:
        return [s.getPath() for s in files.listStatus(path) if s.isDirectory()]

    return [r.toString() for participant in folders(root) for r in folders(participant)]


def study_files(catalog: DataFrame) -> DataFrame:
    """``file, sensor, channels`` of the sensor files that a study loads."""
    return (catalog.where("family = 'study' AND loaded")
            .select(F.col("source_file").alias("file"), "sensor", F.size("channels").alias("channels")))


def path_part(from_end: int) -> Column:
    """A part of the row's file path, counted from the end; the path comes with its special characters encoded."""
    part = F.element_at(F.split("_metadata.file_path", "/"), -from_end)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def read_recordings(spark: SparkSession, top: str, catalog: DataFrame) -> DataFrame:
    """Every line of every loaded sensor file: ``participant, folder, sensor, time_s, vals``.

    The first field is the time, the others are the sensor's channels by
    position; the header line is skipped whatever it says.  Empty fields, fields
    that a line lacks and text that is no number are null, fields beyond the
    sensor's channels are left out.  Repeated lines are kept.  A recording may
    lack any file.  A study without recordings gives no rows.
    """
    recordings = recording_paths(spark, top)
    if not recordings:
        return spark.createDataFrame([], SAMPLES)
    known = study_files(catalog)
    wanted = ",".join(r.file for r in known.collect())
    # The separator occurs in no file, so that files of any width can be read as one column without their headers.
    lines = (spark.read.schema("line string").option("header", True).option("sep", "\x01").option("quote", "")
             .option("recursiveFileLookup", True).option("pathGlobFilter", f"{{{wanted}}}")
             .option("__globPaths__", False).csv(recordings))
    fields = lines.select(path_part(3).alias("participant"), path_part(2).alias("folder"), path_part(1).alias("file"),
                          F.split(F.translate("line", '"', ""), ",").alias("fields"))
    number = lambda i: F.get("fields", i).try_cast("double")
    return fields.join(F.broadcast(known), "file").select(
        "participant", "folder", "sensor", number(F.lit(0)).alias("time_s"),
        F.transform(F.sequence(F.lit(1), "channels"), number).alias("vals"))


def scan_recordings(spark: SparkSession, top: str, catalog: DataFrame) -> DataFrame:
    """One row for each recording that holds a file: its activity, files, size, and which loaded sensors it has or lacks.

    Only the files' names and sizes are read.
    """
    recordings = recording_paths(spark, top)
    if not recordings:
        return spark.createDataFrame([], INVENTORY)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("__globPaths__", False)
             .load(recordings).select(path_part(3).alias("participant"), path_part(2).alias("folder"),
                                      path_part(1).alias("file"), "length"))
    known = study_files(catalog)
    everything = F.array_sort(F.array(*[F.lit(r.sensor) for r in known.collect()]).cast("array<string>"))
    return (files.join(F.broadcast(known), "file", "left").groupBy("participant", "folder")
            .agg(F.count("*").cast("int").alias("files"), F.sum("length").alias("bytes"),
                 F.array_sort(F.collect_set("sensor")).alias("sensors"))
            .select("participant", "folder", activity_of_folder("folder").alias("activity"), "files", "bytes", "sensors",
                    F.array_except(everything, "sensors").alias("missing_sensors")))

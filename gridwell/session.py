"""Session set-up and the shared folder that jobs write through.

Jobs that cut lineage or persist intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session (tests, laptops) gets a fresh folder when it is
unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_KEY = "spark.gridwell.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridwell") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, Arrow on, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors' Python workers.

    Pandas functions defined here are pickled by reference, so the workers
    need the package; it is zipped once per application and added like a
    ``--py-files`` archive.
    """
    marker = f"spark.gridwell.shipped.{spark.sparkContext.applicationId}"
    if spark.conf.get(marker, None) == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="gridwell-py-"), "gridwell.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("gridwell", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(marker, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session (tests, a laptop)
    without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        named = tempfile.mkdtemp(prefix="gridwell-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on, on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The state of streams grows with their distinct rows; RocksDB keeps it on disk instead of on the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    ship_package(spark)
    checkpoint_root(spark)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Long chains of windowed stages re-read their input many times; a
    checkpoint keeps plans small and lets a lost executor's work be re-read
    instead of recomputed from the raw samples.
    """
    configure(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared output root for one job run.

    The root is ``spark.gridwell.outputDir`` when set, else a ``tables``
    folder beside the session's checkpoint folder.
    """
    configure(spark)
    root = spark.conf.get(_OUTPUT_KEY, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/gridwell-tables"
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"

"""Study design A jobs: raw phone recordings to a labelled 125 ms grid, plus upkeep.

A recording is a ``(participant, folder)`` upload of one file per sensor with
time in seconds from its start.  The jobs validate and de-duplicate samples,
keep the upload manifest current, snap every recording to its nominal length,
stitch all recordings onto one absolute timeline, mark the activity intervals
and resample everything onto a 125 ms grid.  Each job takes ``(spark, folder)``
with ``folder`` holding the tables; jobs that persist tables also take
``out_dir`` (default: a fresh folder under the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwell.functions.scalars import activity_of_folder, round_to_half, row_mean
from gridwell.operators.grid import dense_steps, floor_div, step_start_ts, steps_overlapping
from gridwell.session import scratch_dir
from gridwell.sources import phone
from gridwell.sources.catalog import grid_channels, study_sensors
from gridwell.sources.tables import Tables, write_table

STEP_MS = 125
STEP_NS = STEP_MS * 1_000_000
RECORDING = ["participant", "folder"]


class Study:
    """The design A tables of one folder and the stages derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.study = study_sensors(self.tables.sensor_catalog)

    def good(self) -> DataFrame:
        return phone.good_samples(self.tables.phone_samples, self.study)

    def offsets(self) -> DataFrame:
        return phone.recording_offsets(phone.recording_lengths(self.good()))

    def intervals(self) -> DataFrame:
        return phone.label_intervals(self.offsets())

    def merged(self) -> DataFrame:
        return phone.merged_rows(self.good(), self.tables.location_fixes, self.study, self.offsets())


# ------------------------------------------------------------------ ingest

def ingest_phone_samples(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw samples, quarantine bad rows, drop exact repeats, write the clean table.

    The clean table is partitioned by participant; the quarantine table holds
    every bad row with its reason.  Both are rewritten whole, so a rerun over
    the same input leaves the same tables.
    """
    src = Study(spark, folder)
    out = out_dir or scratch_dir(spark, "phone_samples_clean")
    write_table(phone.quarantined(src.tables.phone_samples, src.study), f"{out}/quarantine")
    write_table(phone.clean_samples(src.tables.phone_samples, src.study), f"{out}/clean", ["participant"])
    return read_clean_samples(spark, f"{out}/clean")


CLEAN_SCHEMA = ("participant string, folder string, activity string, sensor string, "
                "time_s double, x double, y double, z double")


def read_clean_samples(spark: SparkSession, path: str) -> DataFrame:
    """The clean sample table under its fixed schema (the partition column typed, not inferred)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*phone.SAMPLE_COLUMNS)


# ---------------------------------------------------------------- manifest

MANIFEST_FIELDS = ["recording_id", "uploaded_at", "file_count", "model", "os", "app_version", "comment"]


def manifest_rows(uploads: DataFrame) -> DataFrame:
    """Upload rows in the manifest's merge shape: one candidate row and its upload id set."""
    return uploads.select(
        "participant", "folder",
        F.struct("uploaded_at", "recording_id", "file_count",
                 F.col("device.model").alias("model"), F.col("device.os").alias("os"),
                 F.col("device.app_version").alias("app_version"), "comment").alias("current"),
        F.array("recording_id").alias("upload_ids"))


def merge_manifest(state: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Fold a batch of uploads into the manifest state.

    The state keeps, per recording, the winning upload (latest
    ``uploaded_at``, then larger ``recording_id``; struct order gives that
    comparison) and the set of upload ids seen.  Both are a max and a set
    union, so merging is order-free and replaying a batch changes nothing.
    """
    rows = manifest_rows(uploads)
    if state is not None:
        rows = state.select("participant", "folder", "current", "upload_ids").unionByName(rows)
    return rows.groupBy(*RECORDING).agg(
        F.max("current").alias("current"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("upload_ids")))).alias("upload_ids"))


def manifest_view(state: DataFrame) -> DataFrame:
    c = F.col("current")
    return state.select(
        "participant", "folder", c["recording_id"].alias("recording_id"),
        activity_of_folder("folder").alias("activity"), c["uploaded_at"].alias("uploaded_at"),
        c["file_count"].alias("file_count"), c["model"].alias("model"), c["os"].alias("os"),
        c["app_version"].alias("app_version"), c["comment"].alias("comment"),
        F.size("upload_ids").cast("long").alias("upload_count"))


def upsert_manifest(spark: SparkSession, state_path: str | None, uploads: DataFrame, out_path: str) -> DataFrame:
    """Merge ``uploads`` into the manifest state at ``state_path`` and write the new state to ``out_path``."""
    state = spark.read.parquet(state_path) if state_path else None
    write_table(merge_manifest(state, uploads), out_path)
    return spark.read.parquet(out_path)


def upsert_recording_manifest(spark: SparkSession, folder: str, out_dir: str | None = None,
                              batches: int = 2) -> DataFrame:
    """Upsert all uploads into a manifest keyed by (participant, folder), batch by batch.

    Uploads arrive in ``batches`` parts (split by a hash of the upload id);
    the first part is replayed at the end, which leaves the manifest as it
    was.  Each state version is written to its own folder.
    """
    uploads = Tables(spark, folder).recordings
    out = out_dir or scratch_dir(spark, "recording_manifest")
    part = F.pmod(F.xxhash64("recording_id"), F.lit(batches))
    order = list(range(batches)) + [0]
    state_path = None
    for version, b in enumerate(order):
        path = f"{out}/state_v{version}"
        upsert_manifest(spark, state_path, uploads.where(part == b), path)
        state_path = path
    return manifest_view(spark.read.parquet(state_path))


# ------------------------------------------------------------- timeline

def merge_phone_recordings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Snap, trim and stitch every recording; write one merged table per sensor.

    Also writes a half-precision copy of every value and the label intervals
    (partitioned by participant, and as one table for all).
    """
    src = Study(spark, folder)
    out = out_dir or scratch_dir(spark, "phone_merged")
    write_table(src.merged(), f"{out}/merged", ["sensor"])
    merged = spark.read.parquet(f"{out}/merged").select("participant", "folder", "sensor", "ts_ns", "vals")
    half = merged.select("participant", "folder", "sensor", "ts_ns",
                         F.transform("vals", lambda v: round_to_half(v)).alias("vals"))
    write_table(half, f"{out}/merged_half", ["sensor"])
    intervals = src.intervals()
    write_table(intervals, f"{out}/labels_all")
    write_table(intervals, f"{out}/labels_by_participant", ["participant"])
    return merged


def phone_label_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One activity interval per recording on the stitched timeline."""
    return Study(spark, folder).intervals().select("participant", "folder", "start_time", "end_time", "activity")


def phone_grid(src: Study, step_ns: int = STEP_NS) -> DataFrame:
    """The stitched recordings on a dense ``step_ns`` grid with the active activities.

    Channel means are one aggregate keyed by step (partial aggregation before
    the shuffle).  The dense step range is generated in parallel and left
    joined to the means; activities come from a bucketed interval join.
    """
    channels = grid_channels(src.tables.sensor_catalog, "study")
    merged = src.merged().withColumn("step", floor_div(F.col("ts_ns"), step_ns))
    aggs = [F.avg(F.when(F.col("sensor") == c.sensor, F.col("vals")[c.position])).alias(c.name)
            for c in channels]
    means = merged.groupBy("step").agg(*aggs)
    bounds = means.agg(F.min("step").alias("lo"), F.max("step").alias("hi")).first()
    if bounds["lo"] is None:
        steps = means.select("step")
    else:
        steps = dense_steps(src.spark, int(bounds["lo"]), int(bounds["hi"]))
    hits = steps_overlapping(steps.select(F.lit(0).alias("_all"), "step"),
                             src.intervals().withColumn("_all", F.lit(0)),
                             ["_all"], step_ns, "start_time", "end_time")
    acts = hits.groupBy("step").agg(F.array_sort(F.collect_set("activity")).alias("activities"))
    grid = steps.join(means, "step", "left").join(acts, "step", "left")
    return grid.select("step", step_start_ts("step", step_ns).alias("ts"), *[c.name for c in channels],
                       F.coalesce("activities", F.array().cast("array<string>")).alias("activities"))


def build_phone_grid(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the 125 ms study grid and return it read back."""
    out = out_dir or scratch_dir(spark, "phone_grid")
    write_table(phone_grid(Study(spark, folder)), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- scalars

def quantize_half(spark: SparkSession, folder: str) -> DataFrame:
    """x, y, z rounded to the nearest half-precision value, as the study stores merged files."""
    s = Tables(spark, folder).phone_samples
    return s.select("participant", "folder", "sensor", "time_s", round_to_half("x").alias("x16"),
                    round_to_half("y").alias("y16"), round_to_half("z").alias("z16"))


def row_mean_channels(spark: SparkSession, folder: str) -> DataFrame:
    s = Tables(spark, folder).phone_samples
    mean, n = row_mean(["x", "y", "z"])
    return s.select("participant", "folder", "sensor", "time_s", mean.alias("row_mean"), n.alias("n_used"))


def activity_codes(intervals: DataFrame) -> DataFrame:
    """Distinct activities coded 0..k-1 in ascending binary order.

    The ranking window runs over the distinct activity values only (a handful
    of rows), never over samples.
    """
    acts = intervals.select("activity").distinct()
    return acts.select("activity", (F.row_number().over(Window.orderBy("activity")) - 1).cast("int").alias("code"))


def index_activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    return activity_codes(Study(spark, folder).intervals())


def one_hot_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording's activity one-hot over the sorted vocabulary of all recordings.

    The vocabulary is a one-row table (an array of the distinct activities)
    broadcast to the recordings; it grows with the number of activities only.
    """
    iv = Study(spark, folder).intervals()
    vocab = iv.agg(F.array_sort(F.collect_set("activity")).alias("vocab"))
    return (iv.crossJoin(F.broadcast(vocab))
            .select("participant", "folder", "activity",
                    F.transform("vocab", lambda w: F.when(w == F.col("activity"), 1).otherwise(0)).alias("one_hot")))


# --------------------------------------------------------------- profiles

def catalog_channel_slots(catalog: DataFrame) -> DataFrame:
    """(sensor, channel, slot) for study sensors; slot is x, y or z by channel position."""
    return catalog.where(F.col("family") == "study").select(
        "sensor", F.posexplode("channels").alias("pos", "channel")).where(F.col("pos") < 3).select(
        "sensor", "channel", F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit("z")),
                                          (F.col("pos") + 1).cast("int")).alias("slot"))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (NULL or NaN) values per study sensor channel, out of the sensor's rows."""
    t = Tables(spark, folder)
    def miss(c: str):
        return F.count_if(F.col(c).isNull() | F.isnan(F.col(c)))

    per = t.phone_samples.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_rows"), miss("x").alias("x"), miss("y").alias("y"), miss("z").alias("z"))
    long = per.selectExpr("sensor", "n_rows", "stack(3, 'x', x, 'y', y, 'z', z) as (slot, n_missing)")
    slots = catalog_channel_slots(t.sensor_catalog)
    return long.join(slots, ["sensor", "slot"]).select(
        "sensor", "channel", F.col("n_rows").cast("long"), F.col("n_missing").cast("long"),
        (F.col("n_missing") / F.col("n_rows")).alias("share"))


def recording_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording folder: length, rows, bad rows, repeated rows, missing sensor files, uploads."""
    src = Study(spark, folder)
    t = src.tables
    samples, fixes = t.phone_samples, t.location_fixes
    tagged = phone.classify_samples(samples, src.study)
    bad = tagged.groupBy(*RECORDING).agg(F.count_if(F.col("reason").isNotNull()).alias("n_bad"))

    def counts(df: DataFrame, name: str) -> DataFrame:
        cols = df.columns
        copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        return copies.groupBy(*RECORDING).agg(F.sum("_c").alias(f"{name}_rows"),
                                              F.sum(F.col("_c") - 1).alias(f"{name}_rep"))

    s_cnt, f_cnt = counts(samples, "s"), counts(fixes, "f")
    present = (samples.select(*RECORDING, "sensor").distinct()
               .unionByName(fixes.select(*RECORDING).distinct().withColumn("sensor", F.lit(phone.LOCATION)))
               .groupBy(*RECORDING).agg(F.collect_set("sensor").alias("_present")))
    loaded = sorted(s for s in src.study if s != phone.IGNORED_SENSOR)
    uploads = t.recordings.groupBy(*RECORDING).agg(F.count(F.lit(1)).alias("upload_count"))
    lengths = phone.recording_lengths(src.good())
    keys = (t.recordings.select(*RECORDING).unionByName(samples.select(*RECORDING))
            .unionByName(fixes.select(*RECORDING)).distinct())
    out = keys
    for part in (lengths, s_cnt, f_cnt, bad, present, uploads):
        out = out.join(part, RECORDING, "left")
    z = F.lit(0)
    return out.select(
        *RECORDING, F.col("length_s").cast("int").alias("length_s"),
        (F.coalesce("s_rows", z) + F.coalesce("f_rows", z)).cast("long").alias("n_rows"),
        F.coalesce("n_bad", z).cast("long").alias("n_bad"),
        (F.coalesce("s_rep", z) + F.coalesce("f_rep", z)).cast("long").alias("n_repeated"),
        F.array_sort(F.array_except(F.array(*[F.lit(s) for s in loaded]),
                                    F.coalesce("_present", F.array().cast("array<string>")))).alias("missing_sensors"),
        F.coalesce("upload_count", z).cast("long").alias("upload_count"))


# ------------------------------------------------------------------- trips

EARTH_RADIUS_M = 6_371_000.0
TRACK_POINT_S = 15


def location_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and speed of each recording from its location fixes.

    The track has one mean point per 15 s, since the noise of single fixes
    would make a person standing still seem to walk.
    """
    src = Study(spark, folder)
    valid = ~F.isnan("time_s") & ~F.isnan("latitude") & ~F.isnan("longitude")
    fixes = (src.tables.location_fixes.where(valid).distinct()
             .join(phone.recording_lengths(src.good()), RECORDING).where(F.col("time_s") <= F.col("length_s")))
    speed = F.when(~F.isnan("velocity"), F.col("velocity"))
    speeds = fixes.groupBy(*RECORDING).agg(
        F.count(F.lit(1)).alias("n_fixes"), F.avg(speed).alias("speed_mean"), F.stddev_pop(speed).alias("speed_std"),
        F.median(speed).alias("speed_median"), F.max(speed).alias("speed_max"),
        (F.count(speed) / F.count(F.lit(1))).alias("speed_share"))
    points = fixes.groupBy(*RECORDING, F.floor(F.col("time_s") / TRACK_POINT_S).alias("slot")).agg(
        F.radians(F.avg("latitude")).alias("lat"), F.radians(F.avg("longitude")).alias("lon"))
    w = Window.partitionBy(*RECORDING).orderBy("slot")
    lat, lon = F.lag("lat").over(w), F.lag("lon").over(w)
    chord = (F.pow(F.sin((F.col("lat") - lat) / 2), 2)
             + F.cos("lat") * F.cos(lat) * F.pow(F.sin((F.col("lon") - lon) / 2), 2))
    hops = points.select(*RECORDING, (2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))).alias("hop"))
    lengths = hops.groupBy(*RECORDING).agg(F.coalesce(F.sum("hop"), F.lit(0.0)).alias("distance_m"))
    return speeds.join(lengths, RECORDING).select(
        *RECORDING, "n_fixes", "distance_m", "speed_mean", "speed_std", "speed_median", "speed_max", "speed_share")


# ------------------------------------------------------------------- text

TOKEN = r"[\p{L}\p{Nd}]+"


def words(text: str) -> Column:
    """Runs of letters or digits, lower-cased after splitting, since lower-casing can add marks that split a word."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), F.lower)


def comment_terms(recordings: DataFrame) -> DataFrame:
    """(recording_id, term, tf) for the upload comments; tokens are lower-cased letter/digit runs."""
    docs = recordings.where(F.col("comment").isNotNull()).select("recording_id", "comment")
    toks = docs.select("recording_id", F.explode(words("comment")).alias("term"))
    return toks.groupBy("recording_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def text_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts and smoothed TF-IDF of the upload comments."""
    rec = Tables(spark, folder).recordings
    n_docs = rec.where(F.col("comment").isNotNull()).agg(F.count(F.lit(1)).alias("N"))
    tf = comment_terms(rec)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((1 + F.col("N")) / (1 + F.col("df"))) + 1
    return (tf.join(df, "term").crossJoin(F.broadcast(n_docs))
            .select("recording_id", "term", F.col("tf").cast("long"), F.col("df").cast("long"),
                    (F.col("tf") * idf).alias("tfidf")))


def text_topics(spark: SparkSession, folder: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Topic shares per upload comment from an online LDA over the comment terms."""
    rec = Tables(spark, folder).recordings
    docs = (rec.where(F.col("comment").isNotNull())
            .select("recording_id", words("comment").alias("tokens"))
            .where(F.size("tokens") > 0))
    if docs.isEmpty():
        return spark.createDataFrame([], "recording_id bigint, topic int, share double")
    terms = docs.select(F.explode("tokens")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=terms, minDF=1.0).fit(docs)
    counted = cv.transform(docs)
    lda = LDA(k=k, maxIter=30, seed=seed, featuresCol="tf", optimizer="online").fit(counted)
    shares = lda.transform(counted).select("recording_id", vector_to_array("topicDistribution").alias("d"))
    return shares.select("recording_id", F.posexplode("d").alias("topic", "share")).select(
        "recording_id", F.col("topic").cast("int"), "share")



# Reference SQL (DuckDB, tables as views under their names) for the exact
# scalar and profiling jobs above; the tests compare the Spark jobs with them.

ROW_MEAN_CHANNELS_SQL = """
WITH p AS (
    SELECT participant, folder, sensor, time_s,
           (CASE WHEN x IS NOT NULL AND NOT isnan(x) THEN 1 ELSE 0 END
            + CASE WHEN y IS NOT NULL AND NOT isnan(y) THEN 1 ELSE 0 END
            + CASE WHEN z IS NOT NULL AND NOT isnan(z) THEN 1 ELSE 0 END) AS n,
           (CASE WHEN x IS NOT NULL AND NOT isnan(x) THEN x ELSE 0.0 END
            + CASE WHEN y IS NOT NULL AND NOT isnan(y) THEN y ELSE 0.0 END
            + CASE WHEN z IS NOT NULL AND NOT isnan(z) THEN z ELSE 0.0 END) AS s
    FROM phone_samples)
SELECT participant, folder, sensor, time_s, CASE WHEN n > 0 THEN s / n END AS row_mean,
       CAST(n AS INTEGER) AS n_used
FROM p
"""

MISSING_PROFILE_SQL = """
WITH per AS (
    SELECT sensor, count(*) AS n_rows,
           count_if(x IS NULL OR isnan(x)) AS mx, count_if(y IS NULL OR isnan(y)) AS my,
           count_if(z IS NULL OR isnan(z)) AS mz
    FROM phone_samples GROUP BY sensor),
slots AS (
    SELECT sensor, unnest(channels) AS channel, generate_subscripts(channels, 1) AS pos
    FROM sensor_catalog WHERE family = 'study')
SELECT per.sensor, slots.channel, per.n_rows,
       CASE slots.pos WHEN 1 THEN mx WHEN 2 THEN my ELSE mz END AS n_missing,
       (CASE slots.pos WHEN 1 THEN mx WHEN 2 THEN my ELSE mz END) / per.n_rows AS share
FROM per JOIN slots ON per.sensor = slots.sensor
WHERE slots.pos <= 3
"""

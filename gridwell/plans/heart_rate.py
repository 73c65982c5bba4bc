"""Jobs on each participant's heart-rate series and on the raw reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.functions.scalars import vector_length
from gridwell.operators import forecast as fc
from gridwell.operators.profile import box_stats as box_stats_op
from gridwell.operators.profile import describe, kernel_density
from gridwell.operators.quantiles import quantiles, value_counts
from gridwell.operators.series import framed, originals, running_sum, with_positions
from gridwell.operators.similarity import dtw_distance, ks_distance, summary_distance
from gridwell.operators.windows import full_frame_mean, lagged_difference
from gridwell.plans.common import COARSE_MS, Wearable, heart_rate_series
from gridwell.sources.tables import Tables

MAX_LAG = 100
SEASON = 107


def _hr(spark: SparkSession, folder: str, drop_null: bool = False) -> DataFrame:
    return heart_rate_series(Tables(spark, folder).wearable_readings, drop_null)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 10-row and centred 400-row (rows t-199..t+200) means, complete frames only."""
    s = _hr(spark, folder)
    s = full_frame_mean(s, ["participant"], "value", 9, 0, "ma10")
    s = full_frame_mean(s, ["participant"], "value", 199, 200, "ma400")
    return s.select("participant", "timestamps", "value", "ma10", "ma400")


def cumulative_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of present values; NULL on rows whose own value is NULL."""
    s = running_sum(_hr(spark, folder), ["participant"], "value", "_run")
    return s.select("participant", "timestamps", "value",
                    F.when(F.col("value").isNotNull(), F.coalesce(F.col("_run"), F.lit(0.0))).alias("cumsum"))


def difference(spark: SparkSession, folder: str) -> DataFrame:
    s = lagged_difference(_hr(spark, folder), ["participant"], "value", "diff")
    return s.select("participant", "timestamps", "value", "diff")


def ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted exponentially weighted means with alpha 0.2 and 0.05."""
    s = _hr(spark, folder)
    out = fc.ewma(s, ["participant"], "value", {"ewma_02": 0.2, "ewma_005": 0.05})
    return out.select("participant", "timestamps", "value", "ewma_02", "ewma_005")


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return fc.autocorrelation(_hr(spark, folder, drop_null=True), ["participant"], "value", MAX_LAG)


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return fc.partial_autocorrelation(_hr(spark, folder, drop_null=True), ["participant"], "value", MAX_LAG)


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    return fc.adf_test(_hr(spark, folder, drop_null=True), "participant", "value")


def seasonal_decompose(spark: SparkSession, folder: str, period: int = SEASON) -> DataFrame:
    return fc.seasonal_decompose(_hr(spark, folder, drop_null=True), ["participant"], "value", period)


def arima_forecast(spark: SparkSession, folder: str, horizon: int = 100) -> DataFrame:
    """ARIMA(3,1,2) per participant: in-sample predictions and a forecast with 95% intervals."""
    return fc.arima_forecast(_hr(spark, folder, drop_null=True), "participant", "value", (3, 1, 2), horizon)


def seasonal_forecast(spark: SparkSession, folder: str, period: int = SEASON, horizon: int = 100) -> DataFrame:
    """Forecast the deseasonalised series with ARIMA(3,1,2), then add the season back.

    The season is estimated on the history only, and the forecast at
    position ``t`` takes the seasonal value of phase ``t mod period``.
    """
    dec = seasonal_decompose(spark, folder, period)
    deseason = dec.select("participant", F.col("position").alias("pos"), F.col("deseason").alias("value"))
    fcst = fc.arima_forecast(deseason, "participant", "value", (3, 1, 2), horizon)
    season = (dec.select("participant", (F.col("position") % period).alias("phase"), "seasonal")
              .groupBy("participant", "phase").agg(F.first("seasonal").alias("seasonal")))
    out = fcst.withColumn("phase", F.col("position") % period).join(season, ["participant", "phase"], "left")
    s = F.coalesce(F.col("seasonal"), F.lit(0.0))
    return out.select("participant", "kind", "position",
                      (F.col("value") + s).alias("value"), (F.col("prediction") + s).alias("prediction"),
                      "se", (F.col("lower") + s).alias("lower"), (F.col("upper") + s).alias("upper"))


def _distinct_hr(spark: SparkSession, folder: str) -> DataFrame:
    r = Tables(spark, folder).wearable_readings
    return (r.where(F.col("sensor") == "heart_rate")
            .select("participant", "device", "sensor", "timestamps", "value").distinct())


def series_summary_distance(spark: SparkSession, folder: str) -> DataFrame:
    return summary_distance(_distinct_hr(spark, folder), "participant", "value")


def series_ks_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ks_distance(_distinct_hr(spark, folder), "participant", "value")


def series_dtw(spark: SparkSession, folder: str, band: int = 10) -> DataFrame:
    """Banded DTW between participants' per-minute heart-rate series (60 s grid)."""
    grid = Wearable(spark, folder).grid(COARSE_MS).select("participant", "step", "hr_watch_rate")
    return dtw_distance(grid, "participant", "step", "hr_watch_rate", band)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return box_stats_op(Tables(spark, folder).wearable_readings, "sensor", "value")


def density_profile(spark: SparkSession, folder: str) -> DataFrame:
    return kernel_density(Tables(spark, folder).wearable_readings, "sensor", "value", 100)


def acceleration_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    m = Tables(spark, folder).wearable_motion
    return (m.where(F.col("sensor") == "accelerometer")
            .select("participant", "device", "timestamps", vector_length("x", "y", "z").alias("magnitude")))


def describe_channels(spark: SparkSession, folder: str) -> DataFrame:
    m = Tables(spark, folder).wearable_motion
    long = m.selectExpr("device", "sensor", "stack(3, 'x', x, 'y', y, 'z', z) as (channel, value)")
    return describe(long, ["device", "sensor", "channel"], "value")


def infer_sampling_step(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling step (lower median of gaps between distinct timestamps) and rate per series."""
    t = Tables(spark, folder)
    keys = ["participant", "device", "sensor"]
    ts = (t.wearable_motion.select(*keys, "timestamps")
          .unionByName(t.wearable_readings.select(*keys, "timestamps")).distinct())
    day_ns = 86_400_000_000_000
    pos = with_positions(ts, keys, ["timestamps"], F.floor(F.col("timestamps") / day_ns))
    staged, w = framed(pos, keys, before=1)
    gaps = originals(staged.withColumn("gap", F.col("timestamps") - F.lag("timestamps", 1).over(w)))
    middle = quantiles(value_counts(gaps, keys, F.col("gap")), [0.5], interpolate=False)
    step = F.col("q")[0]
    return (ts.select(F.struct(*keys).alias("key")).distinct().join(middle, "key", "left")
            .select("key.*", step.alias("step_ns"), (F.lit(1e9) / step).alias("rate_hz")))



# Reference SQL (DuckDB, tables as views under their names) for the exact
# profiling jobs above; the tests compare the Spark jobs with them.

# Each participant's heart-rate series, numbered 1..n in series order, shared by the three series queries below.
_HEART_RATE_SERIES_SQL = """
WITH hr AS (
    SELECT participant, timestamps, value
    FROM (SELECT DISTINCT participant, device, sensor, timestamps, value
          FROM wearable_readings WHERE sensor = 'heart_rate')),
s AS (
    SELECT participant, timestamps, value,
           row_number() OVER (PARTITION BY participant ORDER BY timestamps, value NULLS LAST) AS t,
           count(*) OVER (PARTITION BY participant) AS n
    FROM hr)
"""

MOVING_AVERAGES_SQL = _HEART_RATE_SERIES_SQL + """
SELECT participant, timestamps, value,
       CASE WHEN t >= 10 AND count(value) OVER w10 = 10 THEN avg(value) OVER w10 END AS ma10,
       CASE WHEN t >= 200 AND t + 200 <= n AND count(value) OVER w400 = 400 THEN avg(value) OVER w400 END AS ma400
FROM s
WINDOW w10 AS (PARTITION BY participant ORDER BY t ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w400 AS (PARTITION BY participant ORDER BY t ROWS BETWEEN 199 PRECEDING AND 200 FOLLOWING)
"""

CUMULATIVE_SUM_SQL = _HEART_RATE_SERIES_SQL + """
SELECT participant, timestamps, value,
       CASE WHEN value IS NOT NULL THEN
            sum(value) OVER (PARTITION BY participant ORDER BY t ROWS UNBOUNDED PRECEDING) END AS cumsum
FROM s
"""

DIFFERENCE_SQL = _HEART_RATE_SERIES_SQL + """
SELECT participant, timestamps, value,
       value - lag(value) OVER (PARTITION BY participant ORDER BY t) AS diff
FROM s
"""

# Weighted sum and weight total carried row by row: S(t) = (1 - a) S(t-1) + value(t), W(t) = (1 - a) W(t-1) + 1,
# with NULL rows adding nothing but still decaying both; ewma = S / W once W > 0.
EWMA_SQL = _HEART_RATE_SERIES_SQL.replace("WITH hr AS", "WITH RECURSIVE hr AS") + """,
r AS (
    SELECT participant, t, timestamps, value,
           coalesce(value, 0.0) AS s02, CAST(CASE WHEN value IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS w02,
           coalesce(value, 0.0) AS s005, CAST(CASE WHEN value IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS w005
    FROM s WHERE t = 1
    UNION ALL
    SELECT s.participant, s.t, s.timestamps, s.value,
           0.8 * r.s02 + coalesce(s.value, 0.0), 0.8 * r.w02 + CASE WHEN s.value IS NULL THEN 0.0 ELSE 1.0 END,
           0.95 * r.s005 + coalesce(s.value, 0.0), 0.95 * r.w005 + CASE WHEN s.value IS NULL THEN 0.0 ELSE 1.0 END
    FROM r JOIN s ON s.participant = r.participant AND s.t = r.t + 1)
SELECT participant, timestamps, value,
       CASE WHEN w02 > 0 THEN s02 / w02 END AS ewma_02,
       CASE WHEN w005 > 0 THEN s005 / w005 END AS ewma_005
FROM r
"""

ACCELERATION_MAGNITUDE_SQL = """
SELECT participant, device, timestamps,
       CASE WHEN x IS NULL OR y IS NULL OR z IS NULL OR isnan(x) OR isnan(y) OR isnan(z) THEN NULL
            ELSE sqrt(x * x + y * y + z * z) END AS magnitude
FROM wearable_motion
WHERE sensor = 'accelerometer'
"""

DESCRIBE_CHANNELS_SQL = """
WITH long AS (
    SELECT device, sensor, 'x' AS channel, x AS v FROM wearable_motion
    UNION ALL SELECT device, sensor, 'y', y FROM wearable_motion
    UNION ALL SELECT device, sensor, 'z', z FROM wearable_motion),
clean AS (SELECT device, sensor, channel, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM long)
SELECT device, sensor, channel, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM clean
GROUP BY device, sensor, channel
"""

BOX_STATS_SQL = """
WITH v AS (SELECT sensor, value AS v FROM wearable_readings WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT sensor, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY sensor),
w AS (SELECT q.sensor, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
             any_value(q.q3) AS q3,
             min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
             max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high
      FROM q JOIN v ON q.sensor = v.sensor GROUP BY q.sensor)
SELECT w.sensor, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(CASE WHEN v.v < w.whisker_low OR v.v > w.whisker_high THEN 1 END) AS n_fliers
FROM w JOIN v ON w.sensor = v.sensor
GROUP BY w.sensor, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high
"""

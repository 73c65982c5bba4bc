"""Time-series analysis and forecasting over many series at once.

* Autocovariance sums for lags ``1..H`` come from ``lead`` columns on
  position blocks with ``H`` rows of overlap, then one aggregate per series:
  all JVM-side.
* Small per-series solves (Durbin-Levinson on <= 101 autocorrelations, the
  ADF regressions, ARIMA by Hannan-Rissanen, echo state reservoirs) run in
  ``applyInPandas`` grouped by series.  These need one series in one worker.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwell.operators.series import BLOCK_ROWS, POS, carry_last, framed, originals


def lag_products(df: DataFrame, keys: list[str], value: str, max_lag: int) -> DataFrame:
    """Per series and lag h: ``sum_t (x_t - m)(x_{t+h} - m)`` over t = 0..n-1-h.

    Also returns ``n`` and ``m`` and, at lag 0, the sum of squares.  The
    series mean is joined in first, so the products are centred exactly.
    """
    stats = df.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("m"))
    centred = df.join(stats, on=keys, how="inner").withColumn("_c", F.col(value) - F.col("m"))
    staged, w = framed(centred, keys, before=0, after=max_lag)
    leads = [(F.col("_c") * F.lead("_c", h).over(w)).alias(f"_p{h}") for h in range(1, max_lag + 1)]
    rows = originals(staged.select(*keys, "n", "m", "_c", F.col("_copy"), F.col("_pb"), *leads))
    sums = rows.groupBy(*keys).agg(F.first("n").alias("n"), F.first("m").alias("m"),
                                   F.sum(F.col("_c") * F.col("_c")).alias("_p0"),
                                   *[F.sum(f"_p{h}").alias(f"_p{h}") for h in range(1, max_lag + 1)])
    stack = ", ".join(f"{h}, _p{h}" for h in range(0, max_lag + 1))
    return sums.selectExpr(*keys, "n", "m", f"stack({max_lag + 1}, {stack}) as (lag, s)")


def autocorrelation(series: DataFrame, keys: list[str], value: str, max_lag: int = 100) -> DataFrame:
    """acf(h) = sum (x_t - m)(x_{t+h} - m) / sum (x_t - m)^2 for h = 1..min(H, n-1)."""
    lp = lag_products(series, keys, value, max_lag)
    den = lp.where(F.col("lag") == 0).select(*keys, F.col("s").alias("_den"))
    return (lp.where((F.col("lag") >= 1) & (F.col("lag") <= F.col("n") - 1))
            .join(den, on=keys, how="inner")
            .select(*keys, F.col("lag").cast("int").alias("lag"),
                    F.when(F.col("_den") != 0, F.col("s") / F.col("_den")).alias("acf")))


def _durbin_levinson(rho: np.ndarray, max_lag: int) -> np.ndarray:
    """Partial autocorrelations 1..max_lag from autocorrelations rho[0..max_lag]."""
    pacf = np.zeros(max_lag + 1)
    phi = np.zeros(max_lag + 1)
    v = 1.0
    for h in range(1, max_lag + 1):
        acc = rho[h] - np.dot(phi[1:h], rho[h - 1:0:-1]) if h > 1 else rho[1]
        a = acc / v
        new = phi.copy()
        new[h] = a
        for j in range(1, h):
            new[j] = phi[j] - a * phi[h - j]
        phi = new
        v = v * (1 - a * a)
        pacf[h] = a
    return pacf[1:]


def partial_autocorrelation(series: DataFrame, keys: list[str], value: str, max_lag: int = 100) -> DataFrame:
    """Yule-Walker partial autocorrelation with the 1.96 / sqrt(n) band.

    g(k) divides by n - k; lags 1..min(H, floor(n/2) - 1); none when g(0) = 0.
    """
    lp = lag_products(series, keys, value, max_lag)
    schema = ", ".join(f"{k} string" for k in keys) + ", lag int, pacf double, band double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        n = int(pdf["n"].iloc[0])
        s = pdf["s"].to_numpy(dtype=float)
        lags = pdf["lag"].to_numpy()
        H = min(max_lag, n // 2 - 1)
        if H < 1 or n < 1:
            return pd.DataFrame(columns=[*keys, "lag", "pacf", "band"])
        g = s[: H + 1] / (n - lags[: H + 1])
        if g[0] == 0:
            return pd.DataFrame(columns=[*keys, "lag", "pacf", "band"])
        rho = g / g[0]
        vals = _durbin_levinson(rho, H)
        out = pd.DataFrame({"lag": np.arange(1, H + 1, dtype="int32"), "pacf": vals,
                            "band": 1.96 / math.sqrt(n)})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "lag", "pacf", "band"]]

    return lp.groupBy(*keys).applyInPandas(solve, schema)


# MacKinnon (2010) response-surface coefficients for the constant-only ADF
# critical values at 1%, 5% and 10%: crit = b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid)


def adf_statistic(x: np.ndarray):
    """Augmented Dickey-Fuller with a constant, lag by AIC; None when too short."""
    n = len(x)
    if n < 4:
        return None
    maxlag = int(math.floor(12 * (n / 100.0) ** 0.25))
    d = np.diff(x)  # d[i] = x[i+1] - x[i], i.e. d_t for t = i + 2 (1-based)

    def design(p: int, t0: int):
        rows_t = np.arange(t0, n + 1)  # 1-based t
        if len(rows_t) == 0:
            return None, None
        y = d[rows_t - 2]
        cols = [np.ones(len(rows_t)), x[rows_t - 2]]
        for j in range(1, p + 1):
            cols.append(d[rows_t - 2 - j])
        return np.column_stack(cols), y

    best_p, best_aic = None, None
    t0 = maxlag + 2
    for p in range(0, maxlag + 1):
        X, y = design(p, t0)
        if X is None or X.shape[0] <= X.shape[1]:
            continue
        _, ssr = _ols(X, y)
        c = X.shape[0]
        aic = c * math.log(ssr / c) + 2 * (p + 2) if ssr > 0 else -math.inf
        if best_aic is None or aic < best_aic:
            best_p, best_aic = p, aic
    if best_p is None:
        return None
    X, y = design(best_p, best_p + 2)
    nobs = X.shape[0]
    if nobs <= best_p + 3:
        return None
    beta, ssr = _ols(X, y)
    dof = nobs - X.shape[1]
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    stat = beta[1] / math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    crit = {k: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3 for k, (b0, b1, b2, b3) in ADF_CRITICAL.items()}
    return stat, best_p, nobs, crit


def adf_test(series: DataFrame, key: str, value: str) -> DataFrame:
    schema = (f"{key} string, statistic double, used_lag int, nobs bigint, crit_1 double, crit_5 double, "
              "crit_10 double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(POS)[value].to_numpy(dtype=float)
        res = adf_statistic(x)
        if res is None:
            return pd.DataFrame(columns=[key, "statistic", "used_lag", "nobs", "crit_1", "crit_5", "crit_10"])
        stat, p, nobs, crit = res
        return pd.DataFrame([{key: pdf[key].iloc[0], "statistic": stat, "used_lag": p, "nobs": nobs, **crit}])

    return series.select(key, POS, value).groupBy(key).applyInPandas(run, schema)


def seasonal_decompose(series: DataFrame, keys: list[str], value: str, period: int) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    Positions must be 0..n-1 (``pos``).  Series shorter than two periods give
    no rows.
    """
    half = period // 2
    lens = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    s = series.join(lens, on=keys, how="inner").where(F.col("_n") >= 2 * period)
    staged, w = framed(s, keys, before=half, after=half)
    frame = w.rowsBetween(-half, half)
    if period % 2 == 1:
        trend = F.avg(value).over(frame)
    else:
        ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
        trend = (F.sum(value).over(frame) - 0.5 * ends) / period
    ok = (F.col(POS) >= half) & (F.col(POS) <= F.col("_n") - 1 - half)
    with_trend = originals(staged.withColumn("trend", F.when(ok, trend)))
    phased = with_trend.withColumn("_phase", F.col(POS) % period)
    phase_mean = (phased.where(F.col("trend").isNotNull())
                  .groupBy(*keys, "_phase").agg(F.avg(F.col(value) - F.col("trend")).alias("_pm")))
    centre = phase_mean.groupBy(*keys).agg(F.avg("_pm").alias("_pc"))
    season = phase_mean.join(centre, on=keys).select(*keys, "_phase", (F.col("_pm") - F.col("_pc")).alias("seasonal"))
    out = phased.join(season, on=[*keys, "_phase"], how="left")
    return out.select(*keys, F.col(POS).alias("position"), F.col(value).alias("value"), "trend", "seasonal",
                      (F.col(value) - F.col("trend") - F.col("seasonal")).alias("resid"),
                      (F.col(value) - F.col("seasonal")).alias("deseason"))


def _arma_residuals(y: np.ndarray, phi: np.ndarray, theta: np.ndarray, c: float) -> np.ndarray:
    p, q = len(phi), len(theta)
    e = np.zeros(len(y))
    for t in range(len(y)):
        pred = c
        for i in range(1, p + 1):
            if t - i >= 0:
                pred += phi[i - 1] * y[t - i]
        for j in range(1, q + 1):
            if t - j >= 0:
                pred += theta[j - 1] * e[t - j]
        e[t] = y[t] - pred
    return e


def hannan_rissanen(y: np.ndarray, p: int, q: int):
    """ARMA(p, q) with a constant by the two-stage Hannan-Rissanen regressions."""
    n = len(y)
    m = min(max(p + q + 5, int(round(math.log(max(n, 2)) ** 2))), max(1, n // 3))
    if n < m + max(p, q) + 3:
        return None
    X = np.column_stack([np.ones(n - m)] + [y[m - i:n - i] for i in range(1, m + 1)])
    b, _ = _ols(X, y[m:])
    e = np.zeros(n)
    e[m:] = y[m:] - X @ b
    start = m + max(p, q)
    if n - start <= p + q + 2:
        return None
    cols = [np.ones(n - start)] + [y[start - i:n - i] for i in range(1, p + 1)] + \
           [e[start - j:n - j] for j in range(1, q + 1)]
    beta, ssr = _ols(np.column_stack(cols), y[start:])
    c, phi, theta = beta[0], beta[1:1 + p], beta[1 + p:]
    resid = _arma_residuals(y, phi, theta, c)
    sigma2 = float(np.mean(resid[start:] ** 2))
    return c, phi, theta, sigma2, resid


def arima_fit_forecast(x: np.ndarray, p: int, d: int, q: int, horizon: int, z: float = 1.959963984540054):
    """In-sample one-step predictions and an h-step forecast with standard errors.

    The differenced series is an ARMA(p, q) with a constant (Hannan-Rissanen
    estimates, not maximum likelihood); forecasts are integrated back and
    their errors come from the psi weights of the integrated model.
    """
    if len(x) <= d + 1:
        return None
    y = np.diff(x, n=d) if d > 0 else x.copy()
    fit = hannan_rissanen(y, p, q)
    if fit is None:
        return None
    c, phi, theta, sigma2, resid = fit
    pred_y = y - resid
    fitted = np.full(len(x), np.nan)
    if d == 1:
        fitted[1:] = x[:-1] + pred_y
    elif d == 0:
        fitted = pred_y
    yy = list(y)
    ee = list(resid)
    fut = []
    for h in range(horizon):
        t = len(yy)
        v = c + sum(phi[i - 1] * yy[t - i] for i in range(1, p + 1) if t - i >= 0) + \
            sum(theta[j - 1] * ee[t - j] for j in range(1, q + 1) if t - j >= 0)
        yy.append(v)
        ee.append(0.0)
        fut.append(v)
    fut = np.array(fut)
    level = np.cumsum(fut) + x[-1] if d == 1 else fut
    # psi weights of the ARMA part, then of its integration
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        acc = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, p) + 1):
            acc += phi[i - 1] * psi[j - i]
        psi[j] = acc
    if d == 1:
        psi = np.cumsum(psi)
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return fitted, level, se, z


def arima_forecast(series: DataFrame, key: str, value: str, order=(3, 1, 2), horizon: int = 100) -> DataFrame:
    """Per series: fitted rows (kind 'fit') and ``horizon`` forecast rows (kind 'forecast')."""
    p, d, q = order
    schema = (f"{key} string, kind string, position bigint, value double, prediction double, "
              "se double, lower double, upper double")
    cols = [key, "kind", "position", "value", "prediction", "se", "lower", "upper"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS)
        x = pdf[value].to_numpy(dtype=float)
        res = arima_fit_forecast(x, p, d, q, horizon)
        if res is None:
            return pd.DataFrame(columns=cols)
        fitted, level, se, z = res
        n = len(x)
        fit = pd.DataFrame({"kind": "fit", "position": np.arange(n, dtype="int64"), "value": x,
                            "prediction": fitted, "se": np.nan, "lower": np.nan, "upper": np.nan})
        fc = pd.DataFrame({"kind": "forecast", "position": np.arange(n, n + horizon, dtype="int64"),
                           "value": np.nan, "prediction": level, "se": se,
                           "lower": level - z * se, "upper": level + z * se})
        out = pd.concat([fit, fc], ignore_index=True)
        out.insert(0, key, pdf[key].iloc[0])
        return out[cols]

    return series.select(key, POS, value).groupBy(key).applyInPandas(run, schema)


def ewma(series: DataFrame, keys: list[str], value: str, alphas: dict[str, float], tol: float = 1e-17,
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adjusted exponentially weighted means, NULL rows counting in the distance.

    Each position block is warmed up by the rows before it; the overlap is
    sized so that the weight of anything older is below ``tol`` of the
    newest, which leaves the result exact in double precision.  A row without
    a value has the mean of the last row with one, however far back that is.
    """
    reach = max(int(math.ceil(math.log(tol) / math.log(1 - a))) for a in alphas.values())
    staged, _ = framed(series, keys, before=reach, block_rows=block_rows)
    names = list(alphas)
    schema_fields = [f for f in series.schema.fields] + []
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_fields)
    ddl += "".join(f", {n} double" for n in names) + ", _copy boolean"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS)
        v = pdf[value].astype("float64")
        for n in names:
            pdf[n] = v.ewm(alpha=alphas[n], adjust=True, ignore_na=False).mean()
        return pdf[[f.name for f in schema_fields] + names + ["_copy"]]

    out = staged.groupBy(*keys, "_pb").applyInPandas(run, ddl).where(~F.col("_copy")).drop("_copy")
    known = out.select(*series.columns, *[F.when(~F.isnan(n), F.col(n)).alias(n) for n in names])
    carried = carry_last(known, keys, POS, names, F.floor(F.col(POS) / block_rows))
    return carried.select(*series.columns, *[F.col(f"{n}_cv").alias(n) for n in names])

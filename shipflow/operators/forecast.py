"""Forecasting jobs over many series at once.

Spark reduces facts to daily series, appends each series' future days, joins the holiday and
event calendars and regressors, then shuffles once so each series meets its fit in one grouped
pandas call. Routing, clamping, residual correction and ensembling are native Spark again.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import replace
from functools import wraps

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import fits
from ..functions.calendar import calendar_dummies, event_flags
from ..session import cut_lineage
from .baseline import clamp_forecast, forecast_recent_mean, future_days

EPOCH = "1970-01-01"
#: What a series that a model cannot fit raises; anything else is an error of the program.
UNFITTED = (fits.FitError, np.linalg.LinAlgError)
#: Days whose regressor values stand for the future.
RECENT_DAYS = 28
CUSTOM_REGRESSORS = ([f"dow_{i}" for i in range(7)] + ["period_1", "period_2", "period_3"]
                     + [f"season_{s}" for s in ("spring", "summer", "autumn", "winter")]
                     + ["move_season", "new_term", "covid_lockdown", "no_event"])


def also_total(forecaster: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a forecaster take ``keys=[]``: one series without keys, such as all shipments together."""
    signature = inspect.signature(forecaster)

    @wraps(forecaster)
    def run(*args, **kw):
        given = signature.bind(*args, **kw).arguments
        if given["keys"]:
            return forecaster(*args, **kw)
        keyed = lambda x: x.withColumn("_total", F.lit(True)) if isinstance(x, DataFrame) else x
        more = {k: keyed(v) for k, v in given.pop("kw", {}).items()}
        given = {k: v if k == "holidays" else keyed(v) for k, v in given.items()} | more
        return forecaster(**(given | {"keys": ["_total"]})).drop("_total")
    return run


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def forecast_schema(df: DataFrame, keys: list[str], extra: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType(_key_fields(df, keys) + [
        T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("is_future", T.BooleanType()), T.StructField("fit_ok", T.BooleanType()),
        *(extra or [])])


def design_frame(series: DataFrame, keys: list[str], periods: int, holidays: DataFrame | None = None,
                 regressors: DataFrame | None = None, regressor_cols: list[str] | None = None) -> DataFrame:
    """History rows plus future rows (y null), with holiday names and regressors attached.

    Days without a regressor value, all future days among them, take its recent mean (``carry_forward``).
    """
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = future_days(last, keys, periods).withColumn("y", F.lit(None).cast("double"))
    frame = series.select(*keys, "ds", F.col("y").cast("double")).unionByName(future.select(*keys, "ds", "y"))
    frame = frame.withColumn("_day", F.datediff("ds", F.lit(EPOCH).cast("date")))
    if holidays is not None:
        names = (holidays.where(F.col("holiday_date").isNotNull())
                         .groupBy(F.col("holiday_date").alias("ds"))
                         .agg(F.array_sort(F.collect_set("holiday")).alias("holidays")))
        frame = frame.join(F.broadcast(names), "ds", "left")
    else:
        frame = frame.withColumn("holidays", F.lit(None).cast("array<string>"))
    if regressors is not None:
        frame = frame.join(regressors, [*keys, "ds"], "left")
    return carry_forward(frame, keys, regressor_cols) if regressor_cols else frame


def carry_forward(frame: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fill gaps in ``columns`` with the mean of the series' last ``RECENT_DAYS`` observed days of that weekday.

    Weekdays without a value there take the mean of all these days, and series without any take 0.
    """
    frame = frame.withColumns({"_weekday": F.dayofweek("ds"), **{c: F.col(c).cast("double") for c in columns}})
    seen = frame.where(F.col("y").isNotNull())
    last = seen.groupBy(*keys).agg(F.max("ds").alias("_last"))
    recent = seen.join(last, keys).where(F.col("ds") > F.date_sub("_last", RECENT_DAYS))
    by_weekday = recent.groupBy(*keys, "_weekday").agg(*[F.avg(c).alias(f"_{c}_weekday") for c in columns])
    overall = recent.groupBy(*keys).agg(*[F.avg(c).alias(f"_{c}_recent") for c in columns])
    filled = frame.join(by_weekday, [*keys, "_weekday"], "left").join(overall, keys, "left")
    return (filled.withColumns({c: F.coalesce(c, f"_{c}_weekday", f"_{c}_recent", F.lit(0.0)) for c in columns})
                  .drop("_weekday", *[f"_{c}_{of}" for c in columns for of in ("weekday", "recent")]))


def _holiday_matrix(pdf: pd.DataFrame) -> np.ndarray | None:
    lists = pdf["holidays"].tolist()
    names = sorted({h for hs in lists if hs is not None for h in hs})
    if not names:
        return None
    idx = {n: i for i, n in enumerate(names)}
    M = np.zeros((len(pdf), len(names)))
    for r, hs in enumerate(lists):
        if hs is not None:
            for h in hs:
                M[r, idx[h]] = 1.0
    return M


def _empty_result(pdf: pd.DataFrame, keys: list[str], extra: dict | None = None) -> pd.DataFrame:
    row = {k: pdf[k].iloc[0] for k in keys}
    row.update(ds=None, yhat=np.nan, yhat_lower=np.nan, yhat_upper=np.nan, is_future=None, fit_ok=False)
    row.update(extra or {})
    return pd.DataFrame([row])


def _additive_group(keys: list[str], spec: fits.AdditiveSpec, regressor_cols: list[str], custom: bool,
                    min_points: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        days = pdf["_day"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        hist = np.isfinite(y)
        if hist.sum() < min_points:
            return _empty_result(pdf, keys)
        try:
            use = spec
            if "changepoint_prior" in pdf.columns and pd.notna(pdf["changepoint_prior"].iloc[0]):
                use = tuned_spec(float(pdf["changepoint_prior"].iloc[0]), float(pdf["seasonality_prior"].iloc[0]),
                                 int(pdf["monthly_order"].iloc[0]))
            if custom:
                cps = fits.spring_autumn_changepoints(int(days[hist].min()), int(days[hist].max()))
                use = replace(use, changepoint_dates=cps)
            reg = pdf[regressor_cols].to_numpy(dtype=float) if regressor_cols else None
            yhat, lo, hi = fits.additive_fit(days, y, use, _holiday_matrix(pdf), reg)
        except UNFITTED:
            return _empty_result(pdf, keys)
        out = pdf[keys + ["ds"]].copy()
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = yhat, lo, hi
        out["is_future"] = ~hist
        out["fit_ok"] = True
        return out
    return run


ADDITIVE = fits.AdditiveSpec()


def tuned_spec(changepoint_prior: float, seasonality_prior: float, monthly_order: int) -> fits.AdditiveSpec:
    """The additive model as tuned by the grid search: yearly and monthly seasonality, no weekly."""
    return fits.AdditiveSpec(changepoint_prior=changepoint_prior, seasonality_prior=seasonality_prior,
                             seasonalities=[(365.25, 10), (30.5, monthly_order)])


CUSTOM = fits.AdditiveSpec(changepoint_prior=0.5, seasonality_prior=10.0,
                           seasonalities=[(365.25, 10), (7.0, 10), (30.5, 10), (91.3125, 5)])


@also_total
def fit_additive(series: DataFrame, keys: list[str], periods: int = 30, holidays: DataFrame | None = None,
                 custom: bool = False, regressors: DataFrame | None = None, regressor_cols: list[str] | None = None,
                 spec: fits.AdditiveSpec | None = None, min_points: int = 2,
                 params: DataFrame | None = None) -> DataFrame:
    """Additive (or custom) model per series: history and future rows, with fit_ok per series.

    ``params`` (keys, changepoint_prior, seasonality_prior, monthly_order), such as the grid search's
    best candidates, sets the model of each series it lists.
    """
    regressor_cols = list(regressor_cols or [])
    frame = design_frame(series, keys, periods, holidays, regressors, regressor_cols)
    if params is not None:
        frame = frame.join(params.select(*keys, "changepoint_prior", "seasonality_prior", "monthly_order"), keys, "left")
    if custom:
        frame = frame.withColumns({**calendar_dummies("ds"), **event_flags("ds")})
        for c in CUSTOM_REGRESSORS:
            frame = frame.withColumn(c, F.col(c).cast("double"))
        regressor_cols = CUSTOM_REGRESSORS + [c for c in regressor_cols if c not in CUSTOM_REGRESSORS]
    use = spec or (CUSTOM if custom else ADDITIVE)
    fn = _additive_group(keys, use, regressor_cols, custom, min_points)
    return frame.groupBy(*keys).applyInPandas(fn, forecast_schema(series, keys))


@also_total
def forecast_additive(series: DataFrame, keys: list[str], periods: int = 30, holidays: DataFrame | None = None,
                      clamp: bool = False, **kw) -> DataFrame:
    """History and future rows with 80% bounds; ``clamp`` also limits them as ``clamp_forecast`` does."""
    fc = fit_additive(series, keys, periods, holidays, **kw).where("fit_ok")
    if clamp:
        fc = clamp_forecast(fc, series, keys)
    return fc.drop("fit_ok")


@also_total
def forecast_safe(series: DataFrame, keys: list[str], periods: int = 30, holidays: DataFrame | None = None,
                  custom: bool = False, min_points: int = 10, **kw) -> DataFrame:
    """Fitted model for series with at least min_points rows, the recent-mean fallback otherwise."""
    counts = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    big = series.join(counts.where(F.col("_n") >= min_points).select(*keys), keys, "left_semi")
    fitted = cut_lineage(fit_additive(big, keys, periods, holidays, custom=custom, min_points=min_points, **kw))
    ok = fitted.where("fit_ok")
    ok = clamp_forecast(ok, series, keys).drop("fit_ok").withColumn(
        "method", F.lit("custom" if custom else "additive"))
    ok_keys = ok.select(*keys).distinct()
    rest = series.join(ok_keys, [series[k].eqNullSafe(ok_keys[k]) for k in keys], "left_anti") if keys else \
        series.where(F.lit(False))
    fallback = (forecast_recent_mean(rest, keys, periods).withColumn("is_future", F.lit(True))
                .withColumn("method", F.lit("recent_mean")))
    return ok.unionByName(fallback)


def _sarima_group(keys, steps, d, D, s, seasonal, exog_cols, truncate, z):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        hist = pdf[pdf["y"].notna()]
        fut = pdf[pdf["y"].isna()]
        try:
            y = hist["y"].to_numpy(dtype=float)
            beta = None
            if exog_cols:
                X = hist[exog_cols].to_numpy(dtype=float)
                dX = fits._difference(X, d, D, s)
                dy = fits._difference(y, d, D, s)
                beta = np.linalg.lstsq(dX, dy, rcond=None)[0] if len(dy) > X.shape[1] else np.zeros(X.shape[1])
                y = y - X @ beta
            yhat, lo, hi, _ = fits.sarima_forecast(y, len(fut), d, D, s, seasonal, z)
            if beta is not None:
                shift = fut[exog_cols].to_numpy(dtype=float) @ beta
                yhat, lo, hi = yhat + shift, lo + shift, hi + shift
        except UNFITTED:
            return _empty_result(pdf, keys)
        out = fut[keys + ["ds"]].copy()
        vals = [yhat, lo, hi]
        if truncate:
            vals = [np.trunc(v) for v in vals]
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = vals
        out["is_future"] = True
        out["fit_ok"] = True
        return out
    return run


@also_total
def forecast_arima(series: DataFrame, keys: list[str], steps: int = 10) -> DataFrame:
    """ARIMA(1,1,1) point forecasts per daily series (bounds at 95%)."""
    frame = design_frame(series, keys, steps)
    fn = _sarima_group(keys, steps, 1, 0, 0, False, [], False, fits.Z95)
    return frame.groupBy(*keys).applyInPandas(fn, forecast_schema(series, keys)).where("fit_ok").drop("fit_ok")


@also_total
def forecast_sarimax(series: DataFrame, keys: list[str], periods: int = 30, season: int = 12,
                     regressors: DataFrame | None = None, exog_cols: list[str] | None = None) -> DataFrame:
    """Seasonal ARIMA (1,1,1)x(1,1,1)_season with summed regressors (recent weekday means in the future), truncated values."""
    exog_cols = list(exog_cols or [])
    frame = design_frame(series, keys, periods, None, regressors, exog_cols)
    fn = _sarima_group(keys, periods, 1, 1, season, True, exog_cols, True, fits.Z95)
    return frame.groupBy(*keys).applyInPandas(fn, forecast_schema(series, keys)).where("fit_ok").drop("fit_ok")


def _hw_group(keys, steps, period):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        hist = pdf[pdf["y"].notna()]
        fut = pdf[pdf["y"].isna()]
        try:
            yhat = np.round(fits.holt_winters_forecast(hist["y"].to_numpy(dtype=float), len(fut), period))
        except UNFITTED:
            return _empty_result(pdf, keys)
        out = fut[keys + ["ds"]].copy()
        out["yhat"] = out["yhat_lower"] = out["yhat_upper"] = yhat
        out["is_future"] = True
        out["fit_ok"] = True
        return out
    return run


@also_total
def forecast_holt_winters(series: DataFrame, keys: list[str], periods: int = 30, seasonal_periods: int = 365) -> DataFrame:
    """Additive-trend, additive-season smoothing per series, rounded; bounds equal the forecast."""
    frame = design_frame(series, keys, periods)
    fn = _hw_group(keys, periods, seasonal_periods)
    return frame.groupBy(*keys).applyInPandas(fn, forecast_schema(series, keys)).where("fit_ok").drop("fit_ok")


def _harmonic_group(keys):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        y = pdf["y"].to_numpy(dtype=float)
        try:
            p, lo, hi = fits.harmonic_forecast(pdf["_day"].to_numpy(dtype=float), y)
        except UNFITTED:
            return _empty_result(pdf, keys)
        fut = ~np.isfinite(y)
        out = pdf.loc[fut, keys + ["ds"]].copy()
        out["yhat"], out["yhat_lower"], out["yhat_upper"] = np.round(p[fut]), np.round(lo[fut]), np.round(hi[fut])
        out["is_future"] = True
        out["fit_ok"] = True
        return out
    return run


@also_total
def forecast_multiseasonal(series: DataFrame, keys: list[str], periods: int = 30) -> DataFrame:
    """Weekly and yearly seasons together with AR(1) errors and 95% bounds, rounded."""
    frame = design_frame(series, keys, periods)
    return (frame.groupBy(*keys).applyInPandas(_harmonic_group(keys), forecast_schema(series, keys))
                 .where("fit_ok").drop("fit_ok"))


DEFAULT_WEIGHTS = {"additive": 0.3, "sarimax": 0.2, "holt_winters": 0.2, "multiseasonal": 0.2, "corrected": 0.1}


def ensemble(members: dict[str, DataFrame], keys: list[str], weights: dict[str, float] | None = None) -> DataFrame:
    """Rounded weighted sum of member forecasts aligned on (keys, ds); weights are not normalised.

    Only dates that every member of a series covers are kept. Where a member has no forecast for a series, the others
    take over its weight. A member without bounds contributes its yhat.
    """
    weights = {m: float(w) for m, w in (weights or DEFAULT_WEIGHTS).items() if m in members}
    values = ("yhat", "yhat_lower", "yhat_upper")
    parts = None
    for name, df in members.items():
        bounds = [F.coalesce(F.col(c), F.col("yhat")).alias(c) if c in df.columns else F.col("yhat").alias(c) for c in values]
        part = df.select(*keys, "ds", F.lit(weights.get(name, 0.0)).alias("_weight"), F.lit(name).alias("_member"), *bounds)
        parts = part if parts is None else parts.unionByName(part)
    of_series = parts.groupBy(*keys).agg(F.count_distinct("_member").alias("_members"))
    days = parts.groupBy(*keys, "ds").agg(F.count(F.lit(1)).alias("_n"), F.sum("_weight").alias("_present"),
                                          *[F.sum(F.col(c) * F.col("_weight")).alias(c) for c in values])
    share = F.try_divide(F.lit(sum(weights.values())), F.col("_present"))
    return (days.join(of_series, keys).where("_n = _members")
                .select(*keys, "ds", *[F.bround(F.col(c) * share, 0).alias(c) for c in values]))

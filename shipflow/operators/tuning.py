"""Cross-validated tuning and in-sample backtests of the additive model.

The grid search repeats each series once per cutoff, keyed by (keys, cutoff); each group fits
every candidate on its training rows and scores the horizon, and Spark averages the scores over
cutoffs and picks the best candidate per series.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fits
from .evaluate import EPS, cutoffs
from .forecast import EPOCH, UNFITTED, fit_additive, tuned_spec

# Candidate values of the tuning grid: changepoint prior, seasonality prior, monthly Fourier order.
CHANGEPOINT_PRIORS = [0.1, 0.5, 1.0, 2.0]
SEASONALITY_PRIORS = [1.0, 10.0, 20.0, 50.0]
MONTHLY_ORDERS = [5, 10, 15, 20]


def candidate_grid() -> list[tuple[int, float, float, int]]:
    return [(i, cp, sp, mo) for i, (cp, sp, mo) in
            enumerate(product(CHANGEPOINT_PRIORS, SEASONALITY_PRIORS, MONTHLY_ORDERS))]


def _score_group(keys: list[str], grid):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        days = pdf["_day"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        train = pdf["_train"].to_numpy(dtype=bool)
        y_fit = np.where(train, y, np.nan)
        test = ~train
        rows = []
        for cand, cp, sp, mo in grid:
            spec = tuned_spec(cp, sp, mo)
            try:
                yhat, _, _ = fits.additive_fit(days, y_fit, spec)
                err = np.abs(y[test] - yhat[test]) / np.maximum(np.abs(y[test]), EPS)
                mape = float(np.mean(err)) if err.size else np.nan
            except UNFITTED:
                mape = np.nan
            rows.append((cand, cp, sp, mo, mape))
        out = pd.DataFrame(rows, columns=["candidate", "changepoint_prior", "seasonality_prior", "monthly_order", "mape"])
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["cutoff"] = pdf["cutoff"].iloc[0]
        return out
    return run


def grid_search(series: DataFrame, keys: list[str], initial: int = 365, period: int = 180,
                horizon: int = 30) -> DataFrame:
    """Per series, the candidate with the lowest mean cross-validated MAPE (first candidate wins ties)."""
    cuts = cutoffs(series, keys, initial, period, horizon)
    rows = (series.join(cuts, keys).where(F.col("ds") <= F.date_add("cutoff", horizon))
                  .withColumn("_train", F.col("ds") <= F.col("cutoff"))
                  .withColumn("_day", F.datediff("ds", F.lit(EPOCH).cast("date"))))
    key_ddl = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    schema = (f"candidate int, changepoint_prior double, seasonality_prior double, monthly_order int, "
              f"mape double, {key_ddl}, cutoff date")
    scores = rows.groupBy(*keys, "cutoff").applyInPandas(_score_group(keys, candidate_grid()), schema)
    mean = (scores.groupBy(*keys, "candidate", "changepoint_prior", "seasonality_prior", "monthly_order")
                  .agg(F.avg("mape").alias("mean_mape"), F.count(F.lit(1)).alias("cutoffs")))
    best = mean.where(F.col("mean_mape").isNotNull()).groupBy(*keys).agg(
        F.min_by(F.struct("candidate", "changepoint_prior", "seasonality_prior", "monthly_order", "mean_mape",
                          "cutoffs"), F.struct("mean_mape", "candidate")).alias("b"))
    return best.select(*keys, "b.*")


def backtest(series: DataFrame, keys: list[str], holidays: DataFrame | None = None) -> DataFrame:
    """In-sample additive fit with each day's absolute percentage error against the actual value."""
    fitted = fit_additive(series, keys, 0, holidays).where("fit_ok").where(~F.col("is_future"))
    joined = fitted.join(series.select(*keys, "ds", "y"), [*keys, "ds"])
    rate = F.when(F.col("y") != 0, F.abs(F.col("yhat") - F.col("y")) / F.col("y") * 100)
    return joined.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper", rate.alias("error_rate"))

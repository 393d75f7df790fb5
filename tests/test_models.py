"""Forecasters recover known structure from synthetic series (made up for the test) and behave per series."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipflow.functions import fits
from shipflow.operators import forecast, residual, series, tuning
from shipflow.plans.shipments import shipments_table


def _frame(spark, values: dict[str, np.ndarray], start=dt.date(2023, 1, 1)):
    rows = [(k, start + dt.timedelta(days=i), float(v)) for k, ys in values.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "category string, ds date, y double")


def test_additive_kernel_recovers_weekly_pattern():
    rng = np.random.default_rng(1)
    n = 500
    t = np.arange(n)
    y = 50 + 0.1 * t + 8 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, n)
    days = np.arange(n + 14, dtype=float)
    yy = np.r_[y, np.full(14, np.nan)]
    yhat, lo, hi = fits.additive_fit(days, yy, fits.AdditiveSpec())
    truth = 50 + 0.1 * np.arange(n, n + 14) + 8 * np.sin(2 * np.pi * np.arange(n, n + 14) / 7)
    assert np.max(np.abs(yhat[n:] - truth)) < 3.0
    assert np.all(lo <= yhat) and np.all(yhat <= hi)


def test_arima_kernel_recovers_coefficients():
    rng = np.random.default_rng(2)
    e = rng.normal(0, 1, 2000)
    w = np.zeros(2000)
    for i in range(1, 2000):
        w[i] = 0.5 * w[i - 1] + e[i] + 0.3 * e[i - 1]
    _, lo, hi, (phi, theta, _, _) = fits.sarima_forecast(np.cumsum(w), 10)
    assert phi == pytest.approx(0.5, abs=0.1) and theta == pytest.approx(0.3, abs=0.1)
    assert np.all(np.diff(hi - lo) >= 0)


def test_holt_winters_follows_trend_and_season():
    t = np.arange(70)
    y = 100 + 2 * t + 10 * (t % 7 == 0)
    f = fits.holt_winters_forecast(y.astype(float), 7, period=7)
    assert f[0] == pytest.approx(100 + 2 * 70 + 10, abs=4)
    assert f[6] == pytest.approx(100 + 2 * 76, abs=4)


def test_forecasts_have_horizon_and_ordered_bounds(spark):
    rng = np.random.default_rng(3)
    ys = {"a": 20 + rng.normal(0, 1, 120), "b": 5 + np.arange(120) * 0.05 + rng.normal(0, 0.5, 120)}
    s = _frame(spark, ys)
    for fc in (forecast.forecast_additive(s, ["category"], 14, clamp=False),
               forecast.forecast_multiseasonal(s, ["category"], 14),
               forecast.forecast_arima(s, ["category"], 14)):
        fut = fc.where(F.col("is_future"))
        assert fut.groupBy("category").count().where("count = 14").count() == 2
        assert fut.where("yhat_lower > yhat OR yhat > yhat_upper").count() == 0


def test_series_do_not_affect_each_other(spark):
    rng = np.random.default_rng(4)
    a = 30 + rng.normal(0, 2, 200)
    alone = forecast.forecast_additive(_frame(spark, {"a": a}), ["category"], 7, clamp=False)
    both = forecast.forecast_additive(_frame(spark, {"a": a, "b": 1000 + rng.normal(0, 50, 200)}),
                                      ["category"], 7, clamp=False).where("category = 'a'")
    x = {r.ds: r.yhat for r in alone.collect()}
    y = {r.ds: r.yhat for r in both.repartition(3).collect()}
    assert x.keys() == y.keys() and all(abs(x[k] - y[k]) < 1e-9 for k in x)


def test_safe_routing_uses_fallback_for_short_series(spark):
    s = _frame(spark, {"long": 10 + np.sin(np.arange(60)), "short": np.array([1.0, 2.0, 3.0])})
    out = forecast.forecast_safe(s, ["category"], 5)
    methods = {r.category: r.method for r in out.select("category", "method").distinct().collect()}
    assert methods == {"long": "additive", "short": "recent_mean"}
    short = out.where("category = 'short'").collect()
    assert len(short) == 5 and all(r.yhat == pytest.approx(2.0) for r in short)


def test_ensemble_is_weighted_sum_on_common_dates(spark):
    a = spark.createDataFrame([("k", dt.date(2025, 1, d), 10.0, 8.0, 12.0) for d in (1, 2)],
                              "category string, ds date, yhat double, yhat_lower double, yhat_upper double")
    b = spark.createDataFrame([("k", dt.date(2025, 1, 2), 20.0)], "category string, ds date, yhat double")
    out = forecast.ensemble({"additive": a, "corrected": b}, ["category"]).collect()
    assert len(out) == 1 and out[0].yhat == 5.0 and out[0].yhat_lower == pytest.approx(round(0.3 * 8 + 0.1 * 20))


def test_residual_correction_floors_at_zero(spark):
    rng = np.random.default_rng(5)
    s = _frame(spark, {"a": 5 + rng.normal(0, 1, 90), "b": 50 + rng.normal(0, 5, 90)})
    hol = spark.createDataFrame([(dt.date(2023, 1, 1), "신정")], "holiday_date date, holiday string")
    fitted = forecast.fit_additive(s, ["category"], 10, hol).where("fit_ok")
    table = residual.residual_training_table(s, ["category"], hol, lambda known, keys, n: forecast.fit_additive(known, keys, n, hol), 40, 10, 10)
    model = residual.train_residual_model(table, max_iter=5)
    out = residual.correct_forecast(model, fitted.where("is_future"), s, ["category"], hol)
    assert out.count() == 20 and out.where("yhat_corrected < 0").count() == 0


def test_grid_search_picks_one_candidate_per_series(spark):
    rng = np.random.default_rng(6)
    s = _frame(spark, {"a": 10 + 3 * np.sin(np.arange(600) / 30.5 * 2 * np.pi) + rng.normal(0, 0.3, 600)})
    best = tuning.grid_search(s, ["category"], initial=365, period=90, horizon=30).collect()
    assert len(best) == 1 and best[0].cutoffs >= 2 and 0 <= best[0].candidate < 64


def test_tuned_parameters_reach_the_fit(spark):
    rng = np.random.default_rng(7)
    s = _frame(spark, {"a": 10 + rng.normal(0, 1, 120), "b": 10 + rng.normal(0, 1, 120)})
    params = spark.createDataFrame([("a", 2.0, 1.0, 5)], "category string, changepoint_prior double, "
                                   "seasonality_prior double, monthly_order int")
    tuned = forecast.fit_additive(s, ["category"], 5, params=params).where("category = 'a'").collect()
    plain = forecast.fit_additive(s, ["category"], 5).where("category = 'a'").collect()
    assert len(tuned) == len(plain) == 125
    assert any(abs(x.yhat - y.yhat) > 1e-9 for x, y in zip(sorted(tuned, key=lambda r: r.ds),
                                                          sorted(plain, key=lambda r: r.ds)))


def test_one_bulk_order_does_not_bend_the_forecast():
    rng = np.random.default_rng(6)
    n = 400
    y = 20 + 5 * np.sin(2 * np.pi * np.arange(n) / 7) + rng.normal(0, 1, n)
    y[250] = 5000
    yhat, _, _ = fits.additive_fit(np.arange(n + 28.0), np.r_[y, np.full(28, np.nan)], fits.AdditiveSpec(seasonalities=[(7.0, 3)]))
    assert yhat[n:].mean() == pytest.approx(20, abs=2)


def test_future_regressors_take_recent_weekday_means(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(35)]
    s = _frame(spark, {"a": np.ones(35), "b": np.ones(3)}, start)
    known = spark.createDataFrame([("a", d, 999.0 if i < 7 else float(d.weekday())) for i, d in enumerate(days)],
                                  "category string, ds date, price double")
    frame = forecast.design_frame(s, ["category"], 7, regressors=known, regressor_cols=["price"])
    rows = frame.where("y IS NULL").collect()
    assert len(rows) == 14
    assert all(r.price == (r.ds.weekday() if r.category == "a" else 0.0) for r in rows)


def test_held_out_month_of_regressor_forecasts(spark, data_root):
    """On the days that shipped, the forecast total stays near the actual one."""
    ship = shipments_table(spark, os.path.join(data_root, "sf0.01"))
    cut = F.lit("2025-06-01").cast("date")
    known = ship.where(F.col("ship_date") <= cut)
    s = series.category_series(known)
    actual = series.category_series(ship).where((F.col("ds") > cut) & (F.col("ds") <= F.date_add(cut, 28)))
    custom = forecast.forecast_additive(s, ["category"], 28, clamp=False, custom=True,
                                        regressors=series.price_per_box(known), regressor_cols=["price_per_box"])
    seasonal = forecast.forecast_sarimax(s, ["category"], 28, 12, series.regressor_sums(known), ["units_sum", "amount_sum"])
    ratios = {}
    for name, fc in (("custom", custom), ("seasonal", seasonal)):
        both = actual.join(fc.where("is_future").select("category", "ds", "yhat"), ["category", "ds"])
        ratios[name] = both.agg(F.sum("yhat") / F.sum("y")).first()[0]
    assert all(0.75 <= r <= 1.25 for r in ratios.values()), ratios


def test_residuals_are_of_unseen_days_and_correct_the_forecast(spark):
    # Made up for the test: a level that the first days of each month raise, which the base forecast cannot know.
    rng = np.random.default_rng(8)
    start, n = dt.date(2023, 1, 1), 600
    lift = np.array([20.0 if (start + dt.timedelta(days=i)).day <= 10 else 0.0 for i in range(n)])
    s = _frame(spark, {c: 50 + lift + rng.normal(0, 1, n) for c in "ab"}, start)
    known, unseen = s.where("ds < '2024-07-20'"), s.where("ds >= '2024-07-20'")
    hol = spark.createDataFrame([(start, "신정")], "holiday_date date, holiday string")
    base = lambda train, keys, days: forecast.fit_additive(train, keys, days, spec=fits.AdditiveSpec(n_changepoints=0, seasonalities=[(7.0, 2)]))
    table = residual.residual_training_table(known, ["category"], hol, base, period=45)
    assert table.where("ds <= cutoff").count() == 0 and table.count() > 200
    changed = known.withColumn("y", F.when(F.col("ds") == "2024-06-20", F.lit(9999.0)).otherwise(F.col("y")))
    features = [F.round(c, 9) for c in residual.FEATURES]
    on_the_day = lambda x: sorted(map(tuple, residual.residual_training_table(x, ["category"], hol, base, period=45).where(
        "ds = '2024-06-20' AND cutoff >= '2024-06-01'").select(*features).collect()))
    assert on_the_day(known) == on_the_day(changed) != []
    model = residual.train_residual_model(table)
    out = residual.correct_forecast(model, base(known, ["category"], 34), known, ["category"], hol).join(unseen, ["category", "ds"])
    plain, corrected = out.agg(F.avg(F.abs(F.col("yhat") - F.col("y"))), F.avg(F.abs(F.col("yhat_corrected") - F.col("y")))).first()
    assert corrected < 0.7 * plain

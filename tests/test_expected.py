"""Two-part forecasts: calendar totals of series with days that ship nothing."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipflow.operators import expected, forecast
from shipflow.plans import forecast as jobs
from shipflow.plans.shipments import shipments_table


def test_days_without_shipments_lower_the_expected_total(spark):
    # Made up for the test: 40 boxes on Mondays, Wednesdays and every second Friday, nothing on other days.
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(420)]
    rows = [("a", d, 40.0) for i, d in enumerate(days) if d.weekday() in (0, 2) or (d.weekday() == 4 and i // 7 % 2)]
    s = spark.createDataFrame([*rows, ("b", start, 3.0)], "category string, ds date, y double")
    out = expected.forecast_expected(s, ["category"], 28).collect()
    a = {r.ds: r for r in out if r.category == "a"}
    assert len(a) == 28 and sum(r.yhat for r in a.values()) == pytest.approx(40 * (4 + 4 + 2), rel=0.05)
    assert {r.ds.weekday(): round(r.chance, 1) for r in a.values()} == {0: 1.0, 1: 0, 2: 1.0, 3: 0, 4: 0.5, 5: 0, 6: 0}
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)
    assert {r.if_shipped for r in out if r.category == "b"} == {3.0}


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_total_forecast_holds_out_four_weeks(spark, data_root, name):
    base = os.path.join(data_root, name)
    rows = jobs.forecast_total(spark, base).collect()
    total = shipments_table(spark, base).where("boxes IS NOT NULL AND ship_date IS NOT NULL").groupBy("ship_date").agg(F.sum("boxes").alias("y")).collect()
    actual, end = {r.ship_date: r.y for r in total}, max(r.ship_date for r in total)
    held = {r.ds: r for r in rows if r.part == "holdout"}
    assert {d: r.y for d, r in held.items()} == {d: y for d, y in actual.items() if d > end - dt.timedelta(days=28)}
    ahead = [r for r in rows if r.part == "future"]
    assert sorted(r.ds for r in ahead) == [end + dt.timedelta(days=i) for i in range(1, 366)] and all(r.y is None for r in ahead)
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    assert sum(r.yhat for r in held.values()) == pytest.approx(sum(r.y for r in held.values()), rel=0.25)
    year = sum(y for d, y in actual.items() if d > end - dt.timedelta(days=365))
    assert 0.5 * year <= sum(r.yhat for r in ahead) <= 2 * year
    inside = np.mean([r.yhat_lower <= r.y <= r.yhat_upper for r in held.values()])
    assert inside >= 0.65


def test_filters_and_short_histories(spark, data_root):
    base = os.path.join(data_root, "odd")
    ship = shipments_table(spark, base)
    top = ship.groupBy("category").count().orderBy(F.desc("count")).first().category
    assert jobs.forecast_total(spark, base, categories=top, periods=10).where("part = 'future'").count() == 10
    hol = spark.createDataFrame([], "holiday_date date, holiday string")
    few = ship.where("ship_date > '2025-06-20'")
    assert expected.forecast_total(few, hol, 5).where("yhat IS NULL OR yhat_lower > yhat OR yhat > yhat_upper").count() == 0
    assert expected.forecast_total(ship.limit(0), hol, 5).count() == 0


def test_forecasters_take_one_series_without_keys(spark):
    s = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i % 7) for i in range(100)], "ds date, y double")
    for fc in (forecast.forecast_additive(s, [], 5), forecast.forecast_safe(s, [], 5), forecast.forecast_arima(s, [], 5)):
        assert "_total" not in fc.columns and fc.where("is_future").count() == 5

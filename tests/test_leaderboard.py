"""Forecasters compared on weeks that none of them has seen."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shipflow.operators import baseline, forecast, series
from shipflow.plans import forecast as jobs
from shipflow.plans.shipments import shipments_table


def test_leaderboard_ranks_and_stores_the_best(spark, data_root, run_dir):
    base = os.path.join(data_root, "sf0.01")
    ranked = defaultdict(dict)
    for r in jobs.forecast_leaderboard(spark, base, table_root=f"{run_dir}/best").collect():
        ranked[r.category][r.model] = r
    s = series.category_series(shipments_table(spark, base)).collect()
    end = max(r.ds for r in s)
    cut = end - dt.timedelta(days=28)
    days = defaultdict(lambda: [0, 0])
    for r in s:
        days[r.category][r.ds > cut] += 1
    assert set(ranked) == {c for c, (before, after) in days.items() if before and after}
    for category, models in ranked.items():
        assert set(models) == set(jobs.FORECASTERS) and {r.n for r in models.values()} == {days[category][1]}
        fitted = sorted((r.mae, m) for m, r in models.items() if r.mae is not None)
        assert [models[m].rank for _, m in fitted] == list(range(1, len(fitted) + 1))
        assert days[category][0] < 365 or len(fitted) == len(models)
    both = [(m["additive"], m["recent_mean"]) for m in ranked.values() if m["additive"].mae is not None]
    assert sum(a.n * a.mae for a, _ in both) <= 2 * sum(b.n * b.mae for _, b in both)
    known = series.category_series(shipments_table(spark, base)).where(F.col("ds") <= F.lit(cut))
    flat = {r.category: r.level for r in baseline.recent_mean_level(known, ["category"]).collect()}
    for category, models in ranked.items():
        errors = [abs(r.y - flat[category]) for r in s if r.category == category and r.ds > cut]
        assert models["recent_mean"].mae == pytest.approx(sum(errors) / len(errors))
    best = defaultdict(set)
    for r in spark.read.parquet(f"{run_dir}/best/v=1").collect():
        best[r.category, r.model].add(r.ds)
    assert set(best) == {(c, m) for c, models in ranked.items() for m, r in models.items() if r.rank == 1}
    assert all(len(found) == 30 for found in best.values())


def test_other_members_take_over_a_missing_weight(spark):
    rows = lambda *x: spark.createDataFrame([(c, dt.date(2025, 1, 1), float(v)) for c, v in x], "category string, ds date, yhat double")
    out = forecast.ensemble({"additive": rows(("a", 10), ("b", 10)), "sarimax": rows(("a", 20))}, ["category"], {"additive": 0.6, "sarimax": 0.4})
    assert {r.category: r.yhat for r in out.collect()} == {"a": 14.0, "b": 10.0}

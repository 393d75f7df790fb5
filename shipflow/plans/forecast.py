"""Forecasting jobs: per-category (or per-item) series from the shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import baseline, evaluate, expected, forecast, residual, sales, series, tuning
from ..session import checkpoint_root, cut_lineage
from ..sources.tables import read_table
from ..sources.versioned import add_version
from .shipments import shipments_table

CATEGORY = ["category"]
REGRESSORS = ["units_sum", "amount_sum"]
PRICE = ["price_per_box"]
RANKED = ["category", "model", "n", "mae", "mape", "rank"]


def _inputs(spark: SparkSession, base_dir: str):
    ship = shipments_table(spark, base_dir)
    return ship, series.category_series(ship), read_table(spark, base_dir, "holiday_days")


def forecast_additive(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    _, s, hol = _inputs(spark, base_dir)
    return forecast.forecast_additive(s, CATEGORY, periods, hol)


def forecast_custom(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    ship, s, hol = _inputs(spark, base_dir)
    return forecast.forecast_additive(s, CATEGORY, periods, hol, custom=True, regressors=series.price_per_box(ship),
                                      regressor_cols=PRICE)


def forecast_total(spark: SparkSession, base_dir: str, items=None, categories=None, periods: int = 365) -> DataFrame:
    """Expected boxes of all (filtered) shipments for each coming day, and the last four weeks held out."""
    ship = sales.filter_shipments(shipments_table(spark, base_dir), items, categories)
    return expected.forecast_total(ship, read_table(spark, base_dir, "holiday_days"), periods)


def forecast_safe(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    """Every (category, item) series routed to the fitted model or the recent-mean fallback."""
    ship = shipments_table(spark, base_dir)
    hol = read_table(spark, base_dir, "holiday_days")
    return forecast.forecast_safe(series.daily_series(ship), ["category", "item"], periods, hol)


def category_forecast(spark: SparkSession, base_dir: str, category: str | None = None,
                      periods: int = 30) -> DataFrame:
    """One forecast per category, or per item within ``category`` when one is given."""
    ship = shipments_table(spark, base_dir)
    hol = read_table(spark, base_dir, "holiday_days")
    if category is None:
        return forecast.forecast_safe(series.category_series(ship), CATEGORY, periods, hol)
    items = series.daily_series(ship.where(F.col("category") == category))
    return forecast.forecast_safe(items, ["category", "item"], periods, hol)


def forecast_arima(spark: SparkSession, base_dir: str, steps: int = 10) -> DataFrame:
    _, s, _ = _inputs(spark, base_dir)
    return forecast.forecast_arima(s, CATEGORY, steps)


def forecast_sarimax(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    ship, s, _ = _inputs(spark, base_dir)
    return forecast.forecast_sarimax(s, CATEGORY, periods, 12, series.regressor_sums(ship), REGRESSORS)


def forecast_holt_winters(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    _, s, _ = _inputs(spark, base_dir)
    return forecast.forecast_holt_winters(s, CATEGORY, periods, 365)


def forecast_multiseasonal(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    _, s, _ = _inputs(spark, base_dir)
    return forecast.forecast_multiseasonal(s, CATEGORY, periods)


def _fitted(s: DataFrame, hol: DataFrame, periods: int, params: DataFrame | None = None) -> DataFrame:
    """The additive fit, checkpointed to the shared folder since several steps reuse it."""
    return cut_lineage(forecast.fit_additive(s, CATEGORY, periods, hol, params=params).where("fit_ok"))


def _residual_model(s: DataFrame, hol: DataFrame, custom: bool = False, prices: DataFrame | None = None):
    """The model of what the additive (or custom) forecast misses on days it has not seen."""
    def forecaster(known: DataFrame, keys: list[str], days: int) -> DataFrame:
        of_known = prices.join(known.select(*keys, "ds"), [*CATEGORY, "ds"]) if prices is not None else None
        return forecast.fit_additive(known, keys, days, hol, custom=custom, regressors=of_known,
                                     regressor_cols=PRICE if prices is not None else None).where("fit_ok")
    return residual.train_residual_model(residual.residual_training_table(s, CATEGORY, hol, forecaster))


def train_residual_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature importances of the residual model trained over every category."""
    _, s, hol = _inputs(spark, base_dir)
    return residual.feature_importances(_residual_model(s, hol), spark)


def correct_forecast(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    _, s, hol = _inputs(spark, base_dir)
    return residual.correct_forecast(_residual_model(s, hol), _fitted(s, hol, periods), s, CATEGORY, hol)


def _members(ship: DataFrame, s: DataFrame, hol: DataFrame, periods: int, fitted: DataFrame | None = None) -> dict[str, DataFrame]:
    """Forecasts that the ensemble combines, each fitted to the series ``s`` of the shipments ``ship``."""
    add = (_fitted(s, hol, periods) if fitted is None else fitted).where("is_future")
    corrected = residual.correct_forecast(_residual_model(s, hol), add, s, CATEGORY, hol)
    return {
        "additive": add,
        "sarimax": forecast.forecast_sarimax(s, CATEGORY, periods, 12, series.regressor_sums(ship), REGRESSORS),
        "holt_winters": forecast.forecast_holt_winters(s, CATEGORY, periods, 365),
        "multiseasonal": forecast.forecast_multiseasonal(s, CATEGORY, periods),
        "corrected": corrected.select(*CATEGORY, "ds", F.col("yhat_corrected").alias("yhat")),
    }


#: Every forecaster, as a function of shipments, their daily series, holidays and the number of days.
FORECASTERS = {
    "additive": lambda ship, s, hol, n: forecast.forecast_additive(s, CATEGORY, n, hol),
    "custom": lambda ship, s, hol, n: forecast.forecast_additive(s, CATEGORY, n, hol, custom=True, regressors=series.price_per_box(ship),
                                                                 regressor_cols=PRICE),
    "arima": lambda ship, s, hol, n: forecast.forecast_arima(s, CATEGORY, n),
    "sarimax": lambda ship, s, hol, n: forecast.forecast_sarimax(s, CATEGORY, n, 12, series.regressor_sums(ship), REGRESSORS),
    "holt_winters": lambda ship, s, hol, n: forecast.forecast_holt_winters(s, CATEGORY, n, 365),
    "multiseasonal": lambda ship, s, hol, n: forecast.forecast_multiseasonal(s, CATEGORY, n),
    "recent_mean": lambda ship, s, hol, n: baseline.forecast_recent_mean(s, CATEGORY, n),
    "ensemble": lambda ship, s, hol, n: forecast.ensemble(_members(ship, s, hol, n), CATEGORY),
}


def forecast_leaderboard(spark: SparkSession, base_dir: str, held_out: int = 28, periods: int = 30, table_root: str | None = None) -> DataFrame:
    """Errors and ranks of every forecaster over the last four weeks, which none of them has seen.

    Each category's best forecaster is then fitted to all days, and its next ``periods`` days become a new version of the
    table under ``table_root`` (by default in the session's shared folder).
    """
    ship, s, hol = _inputs(spark, base_dir)
    s = cut_lineage(s)
    end = s.agg(F.max("ds")).first()[0]
    if end is None:
        return evaluate.rank_forecasts(s, {m: s.withColumn("yhat", F.col("y")) for m in FORECASTERS}, CATEGORY).select(*RANKED)
    cut = F.date_sub(F.lit(end), held_out)
    actual = s.where(F.col("ds") > cut)
    known = s.where(F.col("ds") <= cut).join(actual.select(*CATEGORY).distinct(), CATEGORY, "left_semi")
    first_end = known.groupBy(*CATEGORY).agg(F.max("ds").alias("ds")).agg(F.min("ds")).first()[0] or end
    actual = actual.join(known.select(*CATEGORY).distinct(), CATEGORY, "left_semi")
    seen = ship.where(F.col("ship_date") <= cut)
    ranked = cut_lineage(evaluate.rank_forecasts(
        actual, {m: fit(seen, known, hol, (end - first_end).days) for m, fit in FORECASTERS.items()}, CATEGORY).select(*RANKED))
    best = ranked.where("rank = 1").select(*CATEGORY, "model")
    last, ahead = s.groupBy(*CATEGORY).agg(F.max("ds").alias("_last")), None
    for (model,) in best.select("model").distinct().collect():
        found = FORECASTERS[model](ship, s, hol, periods).join(best.where(F.col("model") == model), CATEGORY).join(last, CATEGORY)
        won = found.where(F.col("ds") > F.col("_last")).select(*CATEGORY, "model", "ds", "yhat", "yhat_lower", "yhat_upper")
        ahead = won if ahead is None else ahead.unionByName(won)
    if ahead is not None:
        add_version(ahead, table_root or f"{checkpoint_root(spark)}/best_forecasts")
    return ranked


def ensemble(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    return forecast.ensemble(_members(*_inputs(spark, base_dir), periods), CATEGORY)


def backtest(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
             to_date=None) -> DataFrame:
    ship = sales.filter_shipments(shipments_table(spark, base_dir), items, categories, from_date, to_date)
    return tuning.backtest(series.category_series(ship), CATEGORY, read_table(spark, base_dir, "holiday_days"))


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    _, s, _ = _inputs(spark, base_dir)
    return tuning.grid_search(s, CATEGORY)


def detect_drift(spark: SparkSession, base_dir: str, window: int = 30, threshold: float = 0.2) -> DataFrame:
    """Drift of the additive model: its error on each category's last ``window`` days, which it has not seen."""
    _, s, hol = _inputs(spark, base_dir)
    order = Window.partitionBy(*CATEGORY).orderBy(F.desc("ds"))
    ranked = s.withColumn("_r", F.row_number().over(order))
    recent, known = ranked.where(F.col("_r") <= window).drop("_r"), ranked.where(F.col("_r") > window).drop("_r")
    ends = known.groupBy(*CATEGORY).agg(F.max("ds").alias("_a")).join(recent.groupBy(*CATEGORY).agg(F.max("ds").alias("_b")), CATEGORY)
    days = ends.agg(F.max(F.datediff("_b", "_a"))).first()[0] or window
    return evaluate.detect_drift(recent, forecast.fit_additive(known, CATEGORY, days, hol).where("fit_ok"), CATEGORY, window, threshold)


def forecast_request(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                     to_date=None, last_date=None, periods: int = 30, use_custom: bool = True) -> DataFrame:
    """Filter, forecast each category with the custom model or fallback; with last_date add errors and corrections."""
    ship = sales.filter_shipments(shipments_table(spark, base_dir), items, categories, from_date, to_date)
    s = series.category_series(ship)
    hol = read_table(spark, base_dir, "holiday_days")
    fc = forecast.forecast_safe(s, CATEGORY, periods, hol, custom=use_custom, regressors=series.price_per_box(ship),
                                regressor_cols=PRICE)
    if last_date is None:
        return fc.withColumn("yhat_corrected", F.lit(None).cast("double"))
    cut = F.lit(str(last_date)).cast("date")
    metrics = evaluate.error_metrics(s, fc.where(~F.col("is_future")), CATEGORY)
    model = _residual_model(s, hol, use_custom, series.price_per_box(ship))
    corr = residual.correct_forecast(model, fc.where(F.col("ds") > cut).withColumn("is_future", F.lit(True)),
                                     s, CATEGORY, hol)
    out = fc.where(F.col("ds") > cut).join(corr.select(*CATEGORY, "ds", "yhat_corrected"), [*CATEGORY, "ds"], "left")
    return out.join(metrics, CATEGORY, "left")


def nightly_forecast_batch(spark: SparkSession, base_dir: str, periods: int = 30) -> DataFrame:
    """Tune, fit four model families, correct residuals, ensemble, and flag drift per category.

    The additive member uses each category's best grid-search parameters.
    """
    ship, s, hol = _inputs(spark, base_dir)
    best = cut_lineage(tuning.grid_search(s, CATEGORY))
    fitted = _fitted(s, hol, periods, best)
    members = _members(ship, s, hol, periods, fitted)
    combined = forecast.ensemble(members, CATEGORY)
    history = fitted.where(~F.col("is_future"))
    drift = evaluate.detect_drift(s, history, CATEGORY).select(*CATEGORY, F.col("mape").alias("drift_mape"), "drift")
    return (combined.join(best.select(*CATEGORY, "changepoint_prior", "seasonality_prior", "monthly_order"),
                          CATEGORY, "left")
                    .join(drift, CATEGORY, "left"))


def dense_trend(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                to_date=None) -> DataFrame:
    """The dense daily trend with the in-sample backtest error rate of the total series beside each day."""
    ship = sales.filter_shipments(shipments_table(spark, base_dir), items, categories)
    total = (series.daily_series(ship).groupBy("ds").agg(F.sum("y").alias("y"))
             .withColumn("scope", F.lit("all")))
    bt = tuning.backtest(total, ["scope"], read_table(spark, base_dir, "holiday_days"))
    return sales.dense_trend(ship, bt, items=None, categories=None, from_date=from_date, to_date=to_date)

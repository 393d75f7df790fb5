"""Residual correction: one boosted-tree model over all series, trained on what a base forecast missed.

The base model forecasts past days from rolling cutoffs, so every residual belongs to a day it had not seen. Features
are calendar dummies, event and holiday flags, and the lags and slope known at the forecast origin, in training as in
use, so no feature holds anything of the predicted day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_dummies, event_flags
from ..session import cut_lineage
from .evaluate import Forecaster, cutoffs
from .series import holiday_flags, lag_and_slope

CALENDAR_FEATURES = ([f"dow_{i}" for i in range(7)] + ["period_1", "period_2", "period_3"]
                     + [f"season_{s}" for s in ("spring", "summer", "autumn", "winter")]
                     + ["move_season", "new_term", "covid_lockdown", "no_event", "holiday"])
LAG_FEATURES = ["lag1", "lag7", "slope7"]
FEATURES = CALENDAR_FEATURES + LAG_FEATURES
#: Shares of a predicted residual that are tried out.
SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]


def _calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    out = df.join(F.broadcast(holiday_flags(holidays)), "ds", "left")
    out = out.withColumns({**calendar_dummies("ds"), **event_flags("ds")})
    return out.withColumn("holiday", F.coalesce("holiday", F.lit(0)).cast("int"))


def _scale(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(F.greatest(F.avg(F.abs("y")), F.lit(1.0)).alias("_scale"))


def _scaled_lags(rows: DataFrame) -> DataFrame:
    """Lags and slope as multiples of the series' usual day, so that large and small series compare."""
    return rows.withColumns({c: F.col(c) / F.col("_scale") for c in LAG_FEATURES})


def residual_training_table(series: DataFrame, keys: list[str], holidays: DataFrame, forecaster: Forecaster, initial: int = 365,
                            period: int = 90, horizon: int = 30) -> DataFrame:
    """Features and scaled residual label (y - yhat) / mean |y| of the days after each cutoff.

    Cutoffs lie ``period`` days apart, from ``initial`` days after a series begins to ``horizon`` before it ends. Series
    too short for one have no rows.
    """
    cuts = cutoffs(series, keys, initial, period, horizon)
    each = [*keys, "cutoff"]
    known = series.join(cuts, keys).where(F.col("ds") <= F.col("cutoff")).select(*each, "ds", "y")
    missed = forecaster(known, each, horizon).where("is_future").select(*each, "ds", "yhat").join(series.select(*keys, "ds", "y"), [*keys, "ds"])
    rows = _calendar(missed.join(origin_lags(known, each), each), holidays).join(_scale(known, each), each)
    return _scaled_lags(rows).withColumn("label", (F.col("y") - F.col("yhat")) / F.col("_scale")).where("label IS NOT NULL")


@dataclass
class ResidualModel:
    """The fitted trees, and the share of their prediction that proved right on later days."""

    trees: PipelineModel
    share: float


def train_residual_model(training: DataFrame, max_iter: int = 12, max_depth: int = 4, step_size: float = 0.2,
                         seed: int = 42) -> ResidualModel | None:
    """The model fitted to all cutoffs; None if there are not at least two.

    How much of the correction to apply is tried out first: trees fitted to the earlier cutoffs predict the days after the
    later ones, and the share with the smallest absolute error counts. It is 0 where residuals do not repeat.
    """
    training = cut_lineage(training.select(*FEATURES, "label", "cutoff"))
    times = [r.cutoff for r in training.select("cutoff").distinct().orderBy("cutoff").collect()]
    if len(times) < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    trees = Pipeline(stages=[assembler, GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                                                     stepSize=step_size, seed=seed)])
    later = F.col("cutoff") > F.lit(times[(len(times) - 1) // 2])
    tried = trees.fit(training.where(~later)).transform(training.where(later))
    errors = tried.agg(*[F.avg(F.abs(F.col("label") - share * F.col("prediction"))) for share in SHARES]).first()
    return ResidualModel(trees.fit(training), SHARES[errors.index(min(errors))])


def feature_importances(model: ResidualModel | None, spark) -> DataFrame:
    imp = model.trees.stages[-1].featureImportances.toArray().tolist() if model else [0.0] * len(FEATURES)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, imp)], "feature string, importance double")


def origin_lags(series: DataFrame, keys: list[str]) -> DataFrame:
    """Lag features known at each series' forecast origin."""
    feats = lag_and_slope(series.select(*keys, "ds", "y"), keys)
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = feats.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 7)
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_r") == 1, F.col("y"))).alias("lag1"),
        F.coalesce(F.max(F.when(F.col("_r") == 7, F.col("y"))), F.lit(0.0)).alias("lag7"),
        F.max(F.when(F.col("_r") == 1, F.col("slope7"))).alias("slope7"))


def correct_forecast(model: ResidualModel | None, forecast: DataFrame, series: DataFrame, keys: list[str],
                     holidays: DataFrame) -> DataFrame:
    """yhat_corrected = max(0, round(yhat + predicted residual)); the plain yhat where prediction fails."""
    fut = forecast.where(F.col("is_future")) if "is_future" in forecast.columns else forecast
    rows = _calendar(fut.join(origin_lags(series, keys), keys, "left"), holidays).join(_scale(series, keys), keys, "left")
    scored = model.trees.transform(_scaled_lags(rows)) if model else rows.withColumn("prediction", F.lit(None).cast("double"))
    pred = F.col("prediction") * F.col("_scale") * (model.share if model else 0.0)
    corrected = F.when(pred.isNull() | F.isnan(pred), F.col("yhat")).otherwise(
        F.greatest(F.bround(F.col("yhat") + pred, 0), F.lit(0.0)))
    return scored.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper", corrected.alias("yhat_corrected"))

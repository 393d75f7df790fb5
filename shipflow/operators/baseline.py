"""Native forecasters and forecast post-processing: recent-mean fallback, clamping, future frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_COLS = ["ds", "yhat", "yhat_lower", "yhat_upper"]


def future_days(last: DataFrame, keys: list[str], periods: int, last_col: str = "_last") -> DataFrame:
    """periods daily rows after each series' last date (a bounded spine per series)."""
    if periods <= 0:
        return last.select(*keys, F.lit(None).cast("date").alias("ds")).where(F.lit(False))
    return last.select(*keys, F.explode(F.sequence(F.date_add(last_col, 1), F.date_add(last_col, periods)))
                       .alias("ds"), *[c for c in last.columns if c not in keys and c != last_col])


def recent_mean_level(series: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: last date and 0.7 * mean(last 7) + 0.3 * mean(last 14) with 14+ rows, else mean(last 7)."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = series.withColumn("_r", F.row_number().over(w))
    agg = ranked.groupBy(*keys).agg(
        F.max("ds").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(F.col("_r") <= 7, F.col("y"))).alias("_m7"),
        F.avg(F.when(F.col("_r") <= 14, F.col("y"))).alias("_m14"),
    )
    level = F.when(F.col("_n") >= 14, 0.7 * F.col("_m7") + 0.3 * F.col("_m14")).otherwise(
        F.coalesce(F.col("_m7"), F.lit(0.0)))
    return agg.select(*keys, "_last", level.alias("level"))


def forecast_recent_mean(series: DataFrame, keys: list[str], periods: int = 30) -> DataFrame:
    """Flat forecast of the recent-mean level for periods days after each series ends."""
    level = recent_mean_level(series, keys)
    fut = future_days(level, keys, periods)
    return fut.select(*keys, "ds", F.col("level").alias("yhat"), F.col("level").alias("yhat_lower"),
                      F.col("level").alias("yhat_upper"))


def last_actual(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(F.max_by("y", "ds").alias("_last_y"))


def clamp_forecast(forecast: DataFrame, series: DataFrame, keys: list[str], cap_ratio: float | None = 1.1,
                   cols: tuple[str, ...] = ("yhat", "yhat_lower", "yhat_upper")) -> DataFrame:
    """Round half to even, floor at 0, cap at ceil(cap_ratio * last actual) computed in doubles."""
    out = forecast
    if cap_ratio is not None:
        out = out.join(last_actual(series, keys), keys, "left") \
                 .withColumn("_cap", F.ceil(F.lit(float(cap_ratio)) * F.col("_last_y").cast("double")).cast("double"))
    for c in cols:
        v = F.greatest(F.bround(F.col(c), 0), F.lit(0.0))
        if cap_ratio is not None:
            v = F.when(F.col("_cap").isNull(), v).otherwise(F.least(v, F.col("_cap")))
        out = out.withColumn(c, F.when(F.col(c).isNull(), None).otherwise(v))
    return out.drop("_last_y", "_cap")


def actuals_with_forecast(series: DataFrame, forecast: DataFrame, keys: list[str]) -> DataFrame:
    """Actual rows followed by forecast rows (corrected value when present), floored at 0."""
    actual = series.select(*keys, "ds", F.col("y").cast("double").alias("value"), F.lit(False).alias("is_future"))
    pred = F.col("yhat_corrected") if "yhat_corrected" in forecast.columns else F.lit(None).cast("double")
    future = forecast.select(*keys, "ds", F.greatest(F.coalesce(pred, F.col("yhat")), F.lit(0.0)).alias("value"),
                             F.lit(True).alias("is_future"))
    return actual.unionByName(future)

"""Daily series and their features: the inputs of every forecaster.

Series are long DataFrames ``(*keys, ds, y)``. Windows partition by the series keys and run on
data already reduced to daily grain, so a partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_dummies, event_flags
from ..functions.cells import sum0

SERIES_KEYS = ["category", "item"]


def daily_series(shipments: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Rows with a date, a box count and every key reduced to (keys, ds, y); missing days stay absent."""
    cond = F.col("ship_date").isNotNull() & F.col("boxes").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (shipments.where(cond).groupBy(*keys, F.col("ship_date").alias("ds"))
                     .agg(F.sum("boxes").alias("y")))


def category_series(shipments: DataFrame) -> DataFrame:
    """daily_series summed per (category, ds)."""
    return daily_series(shipments).groupBy("category", "ds").agg(F.sum("y").alias("y"))


def daily_price_per_box(shipments: DataFrame) -> DataFrame:
    """Per (category, item, day): the sum of per-line amount / boxes ratios (null on zero boxes)."""
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col("item").isNotNull()
                           & F.col("category").isNotNull())
    ratio = F.try_divide(F.col("amount").cast("double"), F.col("boxes"))
    ratio = F.when(F.col("boxes") != 0, ratio)
    return (rows.groupBy("category", "item", "ship_date")
                .agg(F.coalesce(F.sum(ratio), F.lit(0.0)).alias("price_per_box")))


def regressor_sums(shipments: DataFrame, key: str = "category") -> DataFrame:
    """Daily sums of the exogenous columns (units, amount) per key; 0 when all null."""
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col(key).isNotNull())
    return (rows.groupBy(key, F.col("ship_date").alias("ds"))
                .agg(sum0("units").alias("units_sum"), sum0(F.col("amount").cast("double")).alias("amount_sum")))


def price_per_box(shipments: DataFrame, key: str = "category") -> DataFrame:
    """Daily amount for each box per key; null on days without boxes."""
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col(key).isNotNull())
    price = F.try_divide(F.sum(F.col("amount").cast("double")), F.sum(F.col("boxes").cast("double")))
    return rows.groupBy(key, F.col("ship_date").alias("ds")).agg(price.alias("price_per_box"))


def lag_and_slope(series: DataFrame, keys: list[str], value: str = "y") -> DataFrame:
    """lag1, lag7 (by row, 0 when missing), diff1, diff7 and the 7-row least-squares slope."""
    w = Window.partitionBy(*keys).orderBy("ds")
    last7 = w.rowsBetween(-6, 0)
    out = series.withColumn("_rn", F.row_number().over(w).cast("double"))
    out = out.withColumns({
        "lag1": F.lag(value, 1, 0.0).over(w).cast("double"),
        "lag7": F.lag(value, 7, 0.0).over(w).cast("double"),
        "_n7": F.count(F.lit(1)).over(last7),
        "_s7": F.regr_slope(F.col(value), F.col("_rn")).over(last7),
    })
    return (out.withColumns({
        "diff1": F.col(value) - F.col("lag1"),
        "diff7": F.col(value) - F.col("lag7"),
        "slope7": F.when(F.col("_n7") >= 7, F.coalesce("_s7", F.lit(0.0))).otherwise(F.lit(0.0)),
    }).drop("_rn", "_n7", "_s7"))


def holiday_flags(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates (a fixed calendar, broadcast when joined)."""
    return holidays.select(F.col("holiday_date").alias("ds")).where(F.col("ds").isNotNull()).distinct() \
                   .withColumn("holiday", F.lit(1))


def forecast_features(shipments: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily per-category design table: dummies, events, holidays, regressor sums, lags and slope."""
    series = category_series(shipments)
    sums = regressor_sums(shipments)
    table = (series.join(sums, ["category", "ds"], "left")
                   .join(F.broadcast(holiday_flags(holidays)), "ds", "left"))
    table = table.withColumns({**calendar_dummies("ds"), **event_flags("ds")}).withColumns({
        "holiday": F.coalesce("holiday", F.lit(0)).cast("int"),
        "units_sum": F.coalesce("units_sum", F.lit(0.0)),
        "amount_sum": F.coalesce("amount_sum", F.lit(0.0)),
    })
    table = lag_and_slope(table, ["category"])
    cols = (["category", "ds", "y"] + [f"dow_{i}" for i in range(7)] + ["period_1", "period_2", "period_3"]
            + [f"season_{s}" for s in ("spring", "summer", "autumn", "winter")]
            + ["move_season", "new_term", "covid_lockdown", "no_event", "holiday", "units_sum", "amount_sum",
               "lag1", "lag7", "diff1", "diff7", "slope7"])
    return table.select(*cols)


def seasonal_decompose(series: DataFrame, keys: list[str], period: int = 7, multiplicative: bool = False) -> DataFrame:
    """Classical decomposition by row position: centred moving average, position means.

    The parts add up to ``y``. If ``multiplicative``, they multiply to it, the seasonal factors average 1, and days with
    nothing or less are left out.
    """
    if multiplicative:
        series = series.where("y > 0")
    p = int(period)
    k = p // 2
    w = Window.partitionBy(*keys).orderBy("ds")
    wk = Window.partitionBy(*keys)
    rows = series.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(wk))
    rows = rows.where(F.col("_n") >= 2 * p)
    if p % 2 == 1:
        trend = F.avg("y").over(w.rowsBetween(-k, k))
    else:
        inner = F.sum("y").over(w.rowsBetween(-k + 1, k - 1))
        ends = F.lag("y", k).over(w) + F.lead("y", k).over(w)
        trend = (inner + 0.5 * ends) / p
    inside = (F.col("_i") >= k) & (F.col("_i") <= F.col("_n") - 1 - k)
    rows = rows.withColumn("trend", F.when(inside, trend)).withColumn("_pos", F.col("_i") % p)
    pos_means = (rows.where(F.col("trend").isNotNull()).groupBy(*keys, "_pos")
                     .agg(F.avg(F.col("y") / F.col("trend") if multiplicative else F.col("y") - F.col("trend")).alias("_pm")))
    level = F.avg("_pm").over(Window.partitionBy(*keys))
    centred = pos_means.withColumn("seasonal", F.col("_pm") / level if multiplicative else F.col("_pm") - level)
    out = rows.join(centred.select(*keys, "_pos", "seasonal"), [*keys, "_pos"], "left")
    rest = F.col("y") / (F.col("trend") * F.col("seasonal")) if multiplicative else F.col("y") - F.col("trend") - F.col("seasonal")
    out = out.withColumn("resid", rest)
    return out.select(*keys, "ds", "y", "trend", "seasonal", "resid")

"""Expected boxes of every calendar day, in two parts: the chance that a day ships, and how much it ships then.

Daily series leave out days without shipments, so a model fitted to them tells what a day ships if it ships at all.
Totals over calendar days also need the share of days that do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fits
from .baseline import recent_mean_level
from .forecast import also_total, fit_additive

#: Few changepoints and slow seasons: a year ahead follows the long run, not the last weeks.
AMOUNT = fits.AdditiveSpec(n_changepoints=5, changepoint_prior=0.01, seasonalities=[(365.25, 4), (7.0, 3)])
#: Days whose shipping share stands for the future, in whole weeks.
SHARE_DAYS = 364
#: Outside 80% bounds lies a tenth of the days on either side.
TAIL = 0.1


def ship_chance(series: DataFrame, keys: list[str], days: int = SHARE_DAYS) -> DataFrame:
    """keys, weekday (1 is Sunday) and the share of such days that shipped, over the series' last ``days``."""
    ends = series.groupBy(*keys).agg(F.max("ds").alias("_last"), F.min("ds").alias("_first"))
    recent = series.join(ends, keys).where(F.col("ds") > F.date_sub("_last", days))
    weeks = F.greatest(F.floor(F.least(F.datediff("_last", "_first") + 1, F.lit(days)) / 7), F.lit(1))
    return (recent.groupBy(*keys, F.dayofweek("ds").alias("weekday"), weeks.alias("_weeks")).agg(F.count_distinct("ds").alias("_n"))
                  .select(*keys, "weekday", F.least(F.col("_n") / F.col("_weeks"), F.lit(1.0)).alias("chance")))


@also_total
def forecast_expected(series: DataFrame, keys: list[str], periods: int = 365, holidays: DataFrame | None = None,
                      regressors: DataFrame | None = None, regressor_cols: list[str] | None = None) -> DataFrame:
    """One row per series and day after its last one, never null or negative.

    ``if_shipped`` with its 80% bounds is the forecast of a day that ships, ``chance`` how likely it does, and ``yhat``
    their product. Its bounds reach down to 0 where more than a tenth of such days ship nothing. A series that the model
    cannot fit takes its recent mean.
    """
    fitted = fit_additive(series, keys, periods, holidays, regressors=regressors, regressor_cols=regressor_cols, spec=AMOUNT)
    fitted = fitted.where("fit_ok AND is_future").select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper")
    level = recent_mean_level(series, keys)
    days = level.select(*keys, "level", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"))
    frame = (days.withColumn("weekday", F.dayofweek("ds")).join(fitted, [*keys, "ds"], "left")
                 .join(ship_chance(series, keys), [*keys, "weekday"], "left"))
    shipped = lambda c: F.greatest(F.coalesce(c, "level"), F.lit(0.0))
    chance = F.coalesce("chance", F.lit(0.0))
    frame = frame.select(*keys, "ds", chance.alias("chance"), shipped("yhat").alias("if_shipped"), shipped("yhat_lower").alias("if_shipped_lower"),
                         shipped("yhat_upper").alias("if_shipped_upper"))
    yhat = F.col("chance") * F.col("if_shipped")
    return frame.select("*", yhat.alias("yhat"),
                        F.when(F.col("chance") < 1 - TAIL, 0.0).otherwise(F.least("if_shipped_lower", yhat)).alias("yhat_lower"),
                        F.when(F.col("chance") < TAIL, yhat).otherwise(F.greatest("if_shipped_upper", yhat)).alias("yhat_upper"))


def forecast_total(shipments: DataFrame, holidays: DataFrame, periods: int = 365, held_out: int = 28) -> DataFrame:
    """All shipments together as one series: the next ``periods`` days, and the last ``held_out`` days beside the actual boxes.

    Both parts are series of one job, each trained on its own past, with the price of a box as regressor. Held-out rows
    exist for days that shipped, so they show the forecast of such a day; ``future`` rows show the expected boxes.
    """
    price = F.try_divide(F.col("amount").cast("double"), F.col("boxes"))
    daily = (shipments.where("ship_date IS NOT NULL AND boxes IS NOT NULL").groupBy(F.col("ship_date").alias("ds"))
                      .agg(F.sum("boxes").alias("y"), F.sum(price).alias("price")))
    last = daily.agg(F.max("ds").alias("_end"))
    parts = F.explode(F.array(F.struct(F.lit("holdout").alias("part"), F.date_sub("_end", held_out).alias("cut")),
                              F.struct(F.lit("future").alias("part"), F.col("_end").alias("cut"))))
    seen = daily.join(F.broadcast(last.select(parts.alias("_p")).select("_p.*")), F.col("ds") <= F.col("cut"))
    found = forecast_expected(seen.select("part", "ds", "y"), ["part"], max(periods, held_out), holidays, seen.select("part", "ds", "price"), ["price"])
    bounds = ["yhat", "yhat_lower", "yhat_upper"]
    tail = daily.join(F.broadcast(last), F.col("ds") > F.date_sub("_end", held_out)).select("ds", F.col("y").cast("double"))
    shown = found.where("part = 'holdout'").select("ds", *[F.col(c.replace("yhat", "if_shipped")).alias(c) for c in bounds])
    holdout = tail.join(shown, "ds", "left").select(F.lit("holdout").alias("part"), "ds", "y", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in bounds])
    ahead = found.where("part = 'future'").join(F.broadcast(last), F.col("ds") <= F.date_add("_end", periods))
    return holdout.union(ahead.select("part", "ds", F.lit(None).cast("double"), *bounds))

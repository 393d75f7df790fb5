"""Hourly counters: the keyed hourly table and the intraday views built on it.

The hourly sheet is wide (one row per site and day, one column per hour) and its values are
cumulative within the day. The keyed table has one row per (site, day, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import HOURLY_DATE_FORMATS, parse_date, parse_number
from .sync import ORDER_COLS, last_in_source_order

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]
HOURLY_KEY = ["site", "day", "hour"]


def unpivot_hours(sheet: DataFrame) -> DataFrame:
    """One row per sheet row and hour; unreadable days (such as repeated header rows) are dropped."""
    ids = [*ORDER_COLS, "site", "day_text"]
    long = sheet.select(*ids, *HOUR_COLUMNS).unpivot(ids, HOUR_COLUMNS, "hour_col", "cell")
    return (long.select(*ORDER_COLS, "site",
                        parse_date("day_text", HOURLY_DATE_FORMATS).alias("day"),
                        F.substring("hour_col", 2, 2).cast("int").alias("hour"),
                        parse_number("cell").alias("cum"))
                .where(F.col("day").isNotNull()))


# Header words locating the date, weekday and total columns of an hourly sheet.
DAY_HEADERS = ["날짜", "일자"]
WEEKDAY_HEADER = "요일"
TOTAL_HEADER = "합계"


def unpivot_sheet(sheet: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Melt a sheet with its own headers: the date, weekday and total columns are found by header
    words (an error when one is missing) and every column whose header is a number is an hour.

    Returns ``keep`` columns plus (day_text, hour, cell); blank cells stay as rows with null cells.
    """
    keep = keep or [c for c in ORDER_COLS + ["site"] if c in sheet.columns]

    def find(words):
        hits = [c for c in sheet.columns if any(w in c for w in words)]
        if not hits:
            raise ValueError(f"no column with a header containing {words}")
        return hits[0]
    day, _, _ = find(DAY_HEADERS), find([WEEKDAY_HEADER]), find([TOTAL_HEADER])
    hours = [c for c in sheet.columns if c.strip().isdigit()]
    long = sheet.select(*keep, F.col(f"`{day}`").alias("day_text"), *[F.col(f"`{h}`").alias(f"h_{h.strip()}") for h in hours])
    melted = long.unpivot([*keep, "day_text"], [f"h_{h.strip()}" for h in hours], "hour_col", "cell")
    return melted.select(*keep, "day_text", F.substring_index("hour_col", "_", -1).cast("int").alias("hour"), "cell")


def hourly_table(sheet: DataFrame) -> DataFrame:
    """Final state of the hourly upsert: the last row in source order per (site, day, hour)."""
    rows = unpivot_hours(sheet)
    best = last_in_source_order(rows, HOURLY_KEY, ["cum"], keep_order=True)
    return best.select(*HOURLY_KEY, "cum", F.col("pulled_at").cast("timestamp_ntz").alias("updated_at"))


def hourly_vector(hourly: DataFrame) -> DataFrame:
    """Per (site, day): 24 cumulative values, null where the hour is absent or null."""
    per_day = hourly.groupBy("site", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "cum"))).alias("_m"))
    values = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.try_element_at(F.col("_m"), h))
    return per_day.select("site", "day", values.cast("array<double>").alias("values"))


def hourly_increments(hourly: DataFrame) -> DataFrame:
    """Increments against the nearest earlier non-null hour and against the adjacent hour."""
    w = Window.partitionBy("site", "day").orderBy("hour")
    prev_nonnull = F.last("cum", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_row = F.lag(F.struct("hour", "cum")).over(w)
    adjacent = F.when(prev_row["hour"] == F.col("hour") - 1, F.col("cum") - prev_row["cum"])
    return hourly.select("site", "day", "hour", "cum",
                         (F.col("cum") - prev_nonnull).alias("inc_prev_nonnull"),
                         adjacent.alias("inc_adjacent"))


def latest_day(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("site").agg(F.max("day").alias("_d"))


def recent_days(hourly: DataFrame, days: int) -> DataFrame:
    """Readings of each site's latest day, ``_d``, and the ``days`` days before it.

    No site needs days before those of the site that stopped first; that bound reaches the table scan.
    """
    last = latest_day(hourly)
    oldest = last.agg(F.date_sub(F.min("_d"), days)).scalar()
    return hourly.where(F.col("day") >= oldest).join(last, "site").where(F.col("day") >= F.date_sub("_d", days))


def hour_spine(sites: DataFrame) -> DataFrame:
    return sites.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def weekday_hour_profile(hourly: DataFrame, days_back: int = 28) -> DataFrame:
    """Mean cumulative value by weekday (Monday 0) and hour over days L-days_back..L, on a full grid."""
    last = latest_day(hourly)
    recent = (recent_days(hourly, days_back).groupBy("site", F.weekday("day").alias("weekday"), "hour")
                                            .agg(F.avg("cum").alias("mean_cum")))
    grid = hour_spine(last.select("site", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")))
    return grid.join(recent, ["site", "weekday", "hour"], "left").select(
        "site", F.col("weekday").cast("int"), F.col("hour").cast("int"), "mean_cum")


def intraday_compare(hourly: DataFrame) -> DataFrame:
    """Each site's latest day beside the two days before it, hour by hour."""
    last = latest_day(hourly)
    recent = recent_days(hourly, 2)
    offset = F.datediff("_d", "day")
    cells = recent.groupBy("site", "hour").agg(
        *[F.max(F.when(offset == i, F.col("cum"))).alias(name)
          for i, name in enumerate(["today", "yesterday", "two_days_ago"])])
    return (hour_spine(last).join(cells, ["site", "hour"], "left")
            .select("site", F.col("_d").alias("day"), F.col("hour").cast("int"), "today", "yesterday",
                    "two_days_ago"))


def mean_hourly_increment(hourly: DataFrame, last: DataFrame, days: int = 7) -> DataFrame:
    """Per site and hour: mean increment over days D-days..D-1, null as 0 and floored at 0."""
    prior = hourly.join(last, "site").where((F.col("day") < F.col("_d")) & (F.col("day") >= F.date_sub("_d", days)))
    inc = hourly_increments(prior.select("site", "day", "hour", "cum"))
    m = inc.groupBy("site", "hour").agg(F.avg("inc_prev_nonnull").alias("_m"))
    return m.select("site", "hour", F.greatest(F.coalesce("_m", F.lit(0.0)), F.lit(0.0)).alias("m"))


def intraday_projection(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Projected cumulative value of every hour of each site's latest day.

    Hours up to the last actual reading carry the latest actual forward; later hours add the mean
    hourly increments of the prior days to the last actual.
    """
    last = latest_day(hourly)
    window_rows = recent_days(hourly, days)
    m = mean_hourly_increment(window_rows.select("site", "day", "hour", "cum"), last, days)
    today = window_rows.where(F.col("day") == F.col("_d")).select(
        "site", "hour", F.when(F.col("cum").isNotNull(),
                               F.col("cum").cast("bigint").cast("double")).alias("actual"))
    grid = hour_spine(last).join(today, ["site", "hour"], "left").join(m, ["site", "hour"], "left")
    ws = Window.partitionBy("site")
    w = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("_L", F.max(F.when(F.col("actual").isNotNull(), F.col("hour"))).over(ws))
    grid = grid.withColumn("_ff", F.coalesce(F.last("actual", ignorenulls=True).over(w), F.lit(0.0)))
    base = F.coalesce(F.max(F.when(F.col("hour") == F.col("_L"), F.col("actual"))).over(ws), F.lit(0.0))
    after = F.col("hour") > F.coalesce(F.col("_L"), F.lit(-1))
    grid = grid.withColumn("_msum", F.sum(F.when(after, F.coalesce("m", F.lit(0.0))).otherwise(0.0)).over(w))
    value = F.when(after, base + F.col("_msum")).otherwise(F.col("_ff"))
    return grid.select("site", F.col("_d").alias("day"), F.col("hour").cast("int"),
                       F.bround(value, 0).alias("value"), F.col("actual").isNotNull().alias("is_actual"))


def intraday_backtest(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Error of the projected final count by site and hour: how far off a projection made at that hour was.

    Every day but a site's latest is projected anew for each hour, as if later readings were unknown, from the mean
    increments of the ``days`` calendar days before it. Days without a reading, or without one in those days, are left out.
    Returns site, hour (0 to 22), n (days), bias, mae and mape.
    """
    cells = hourly_vector(hourly).select("site", "day", F.posexplode("values").alias("hour", "cum"))
    by_day = Window.partitionBy("site", "day")
    so_far = by_day.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    earlier = by_day.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = by_day.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    by_hour = Window.partitionBy("site", "hour")
    before = by_hour.orderBy("_day").rangeBetween(-days, -1)
    past = (cells.withColumn("_inc", F.col("cum") - F.last("cum", ignorenulls=True).over(earlier))
                 .withColumn("_day", F.unix_date("day"))
                 .withColumns({"_m": F.greatest(F.coalesce(F.avg("_inc").over(before), F.lit(0.0)), F.lit(0.0)),
                               "_known": F.count("cum").over(before), "_latest": F.max("day").over(by_hour)}))
    rest = F.coalesce(F.sum("_m").over(later), F.lit(0.0))
    shown = past.withColumn("_from_here", F.col("cum") + rest).withColumns({
        "_projected": F.coalesce(F.last("_from_here", ignorenulls=True).over(so_far), F.sum("_m").over(by_day)),
        "_final": F.max_by("cum", F.when(F.col("cum").isNotNull(), F.col("hour"))).over(by_day),
        "_known": F.sum("_known").over(by_day)})
    error = F.col("_projected") - F.col("_final")
    return (shown.where("day < _latest AND _final IS NOT NULL AND _known > 0 AND hour < 23").groupBy("site", "hour")
                 .agg(F.count("*").alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
                      F.avg(F.abs(error) / F.greatest(F.abs("_final"), F.lit(2.0 ** -52))).alias("mape")))

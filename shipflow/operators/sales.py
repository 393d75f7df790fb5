"""Sales analytics over the shipments table: trends, calendar rollups, headline figures, rankings.

Inputs are the keyed shipments table (ship_date, item, category, boxes, units, amount, seq_no,
tiers). Sums skip nulls and give 0 when every value is null; rows with a null grouping key are
dropped, as a spreadsheet user expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import with_time_dims
from ..functions.cells import AMOUNT_TYPE, sum0
from ..functions.ranking import number_rows

TOTAL_LABEL = "합계"  # label of the total row in the category pivot


def as_list(value) -> list | None:
    """One value or a list; None, '' and [] mean no filter."""
    if value is None:
        return None
    if isinstance(value, str):
        return None if value == "" else [value]
    values = [v for v in value]
    return values or None


def filter_shipments(df: DataFrame, items=None, categories=None, from_date=None, to_date=None) -> DataFrame:
    """Item and category filters (one value or a list) and inclusive date bounds."""
    cond = F.lit(True)
    item_list, cat_list = as_list(items), as_list(categories)
    if item_list:
        cond = cond & F.col("item").isin(item_list)
    if cat_list:
        cond = cond & F.col("category").isin(cat_list)
    if from_date is not None:
        cond = cond & (F.col("ship_date") >= F.lit(str(from_date)).cast("date"))
    if to_date is not None:
        cond = cond & (F.col("ship_date") <= F.lit(str(to_date)).cast("date"))
    return df.where(cond)


def measure_sums(with_units: bool = False) -> list[Column]:
    cols = [sum0("boxes").alias("boxes")]
    if with_units:
        cols.append(sum0("units").alias("units"))
    cols.append(sum0("amount", AMOUNT_TYPE).alias("amount"))
    return cols


def daily_totals(shipments: DataFrame, with_units: bool = False) -> DataFrame:
    """One row per non-null ship_date: boxes (units) and amount summed."""
    return (shipments.where(F.col("ship_date").isNotNull()).groupBy("ship_date")
            .agg(*measure_sums(with_units)))


def daily_category_trend(shipments: DataFrame, items=None, categories=None, from_date=None,
                         to_date=None) -> DataFrame:
    rows = filter_shipments(shipments, items, categories, from_date, to_date)
    return (rows.where(F.col("ship_date").isNotNull() & F.col("category").isNotNull())
                .groupBy("ship_date", "category").agg(*measure_sums()))


def trend_view(shipments: DataFrame, items=None, categories=None, from_date=None, to_date=None) -> DataFrame:
    """Daily sums on a dense calendar, with the same day one calendar year earlier beside each."""
    all_kept = filter_shipments(shipments, items, categories).where(F.col("ship_date").isNotNull())
    kept = all_kept
    # Only the requested days and the same days a year earlier are summed, so date bounds reach the scan.
    if from_date is not None:
        kept = kept.where(F.col("ship_date") >= F.add_months(F.lit(str(from_date)).cast("date"), -12))
    if to_date is not None:
        kept = kept.where(F.col("ship_date") <= F.lit(str(to_date)).cast("date"))
    daily = kept.groupBy("ship_date").agg(*measure_sums())
    bounds = all_kept.agg(F.min("ship_date").alias("lo"), F.max("ship_date").alias("hi"))
    start = F.lit(str(from_date)).cast("date") if from_date is not None else F.col("lo")
    end = F.least(F.lit(str(to_date)).cast("date"), F.col("hi")) if to_date is not None else F.col("hi")
    spine = (bounds.where(start <= end)
             .select(F.explode(F.sequence(start, end)).alias("ship_date")))
    prev = daily.select(F.col("ship_date").alias("prev_date"), F.col("boxes").alias("prev_boxes"),
                        F.col("amount").alias("prev_amount"))
    out = (spine.join(daily, "ship_date", "left")
                .join(prev, F.add_months(F.col("ship_date"), -12) == F.col("prev_date"), "left"))
    return out.select("ship_date", "boxes", "amount", "prev_boxes", "prev_amount")


def dense_trend(shipments: DataFrame, backtest: DataFrame | None = None, **filters) -> DataFrame:
    """The dense trend with each day's backtest error rate beside it (null where none)."""
    view = trend_view(shipments, **filters)
    if backtest is None:
        return view.withColumn("error_rate", F.lit(None).cast("double"))
    rates = backtest.groupBy(F.col("ds").alias("ship_date")).agg(F.avg("error_rate").alias("error_rate"))
    return view.join(rates, "ship_date", "left")


OVERVIEW_DIMENSIONS = ["year", "month", "week", "period", "weekday"]


def overview(shipments: DataFrame) -> DataFrame:
    """Sums by each of year, month, ISO week, ten-day period and weekday (grouping sets)."""
    dims = with_time_dims(shipments.where(F.col("ship_date").isNotNull()))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("bucket"))
                      for d in OVERVIEW_DIMENSIONS])
    return (dims.select(F.inline(pairs), "boxes", "units", "amount")
                .groupBy("dimension", "bucket").agg(*measure_sums(with_units=True)))


def item_calendar_totals(shipments: DataFrame) -> DataFrame:
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col("item").isNotNull()
                           & F.col("category").isNotNull())
    return (with_time_dims(rows).groupBy("item", "category", *OVERVIEW_DIMENSIONS)
            .agg(*measure_sums(with_units=True)))


def period_totals(shipments: DataFrame, period: str = "month", measure: str = "boxes") -> DataFrame:
    """A measure by calendar month (label yyyy-MM) or Monday-to-Sunday week (label Mon/Sun)."""
    rows = shipments.where(F.col("ship_date").isNotNull())
    value = sum0(F.col(measure).cast("double")).alias("value")
    if period == "month":
        return (rows.groupBy(F.trunc("ship_date", "month").alias("month_start")).agg(value)
                    .select("month_start", F.date_format("month_start", "yyyy-MM").alias("label"), "value"))
    if period == "week":
        start = F.date_trunc("week", F.col("ship_date")).cast("date")
        return (rows.groupBy(start.alias("week_start")).agg(value)
                    .select("week_start",
                            F.concat(F.date_format("week_start", "yyyy-MM-dd"), F.lit("/"),
                                     F.date_format(F.date_add("week_start", 6), "yyyy-MM-dd")).alias("label"),
                            "value"))
    raise ValueError(f"unsupported period {period!r}: use 'month' or 'week'")


def _mean2(total: Column, days: Column) -> Column:
    """total / days in exact decimal arithmetic, rounded half to even to 2 places."""
    return F.bround(total.cast("decimal(30,6)") / days.cast("decimal(10,0)"), 2).cast("double")


def kpi_columns() -> list[Column]:
    """Headline figures over daily sums (columns ship_date, boxes, amount)."""
    return [
        F.sum("boxes").alias("boxes"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
        F.count(F.lit(1)).cast("int").alias("days"),
        _mean2(F.sum("boxes"), F.count(F.lit(1))).alias("mean_boxes"),
        _mean2(F.sum("amount"), F.count(F.lit(1))).alias("mean_amount"),
        F.min_by("ship_date", F.struct(-F.col("boxes"), F.col("ship_date"))).alias("peak_boxes_day"),
        F.min_by("ship_date", F.struct(-F.col("amount"), F.col("ship_date"))).alias("peak_amount_day"),
    ]


def period_kpis(shipments: DataFrame, items=None, categories=None, from_date=None, to_date=None) -> DataFrame:
    """Per category: totals, days with rows, rounded daily means and peak days."""
    daily = daily_category_trend(shipments, items, categories, from_date, to_date)
    return daily.groupBy("category").agg(*kpi_columns())


def overall_kpis(daily: DataFrame) -> DataFrame:
    return daily.agg(*kpi_columns())


def due_periods_of_dates(daily: DataFrame) -> DataFrame:
    """For each daily row, the report periods containing it that the scheduler makes due.

    Run dates go from the day after the first date to the day after the last. A day period is
    due the next day, a Monday-Sunday week on the Monday after, a month on the 1st after it.
    Each date lies in exactly one period of each kind, so periods come from date arithmetic and
    need no range join.
    """
    span = daily.agg(F.min("ship_date").alias("first"), F.max("ship_date").alias("last"))
    week_start = F.date_trunc("week", F.col("ship_date")).cast("date")
    month_start = F.trunc("ship_date", "month")
    kinds = F.array(
        F.struct(F.lit("day").alias("kind"), F.col("ship_date").alias("start_date"),
                 F.col("ship_date").alias("end_date")),
        F.struct(F.lit("week").alias("kind"), week_start.alias("start_date"),
                 F.date_add(week_start, 6).alias("end_date")),
        F.struct(F.lit("month").alias("kind"), month_start.alias("start_date"),
                 F.last_day("ship_date").alias("end_date")),
    )
    exploded = daily.crossJoin(F.broadcast(span)).select("*", F.inline(kinds))
    run_date = F.date_add("end_date", 1)
    due = (run_date >= F.date_add("first", 1)) & (run_date <= F.date_add("last", 1))
    return exploded.where(due).drop("first", "last")


def due_period_kpis(shipments: DataFrame) -> DataFrame:
    daily = daily_totals(shipments)
    periods = due_periods_of_dates(daily)
    return periods.groupBy("kind", "start_date", "end_date").agg(*kpi_columns())


def sales_summary(shipments: DataFrame, items=None, categories=None) -> DataFrame:
    """Boxes and amount per item and per category, ranked by amount (ties by name).

    Rows are summed once per (item, category) pair and both levels roll up from that aggregate.
    """
    rows = filter_shipments(shipments, items, categories)
    pairs = rows.groupBy("item", "category").agg(F.sum("boxes").alias("boxes"), F.sum("amount").alias("amount"))
    levels = []
    for level in ("item", "category"):
        agg = (pairs.where(F.col(level).isNotNull()).groupBy(F.col(level).alias("name"))
               .agg(sum0("boxes").alias("boxes"), sum0("amount", AMOUNT_TYPE).alias("amount"))
               .withColumn("level", F.lit(level)))
        levels.append(agg)
    both = levels[0].unionByName(levels[1])
    ranked = number_rows(both, [F.col("amount").desc(), F.col("name").asc()], name="rank", kind="int", group_by=["level"])
    return ranked.select("level", "name", "boxes", "amount", "rank")


def top_items(shipments: DataFrame, n: int = 10, items=None, categories=None) -> DataFrame:
    """The n items with the largest amount (ties by name): a distributed top-k."""
    rows = filter_shipments(shipments, items, categories).where(F.col("item").isNotNull())
    per_item = rows.groupBy("item").agg(sum0("amount", AMOUNT_TYPE).alias("amount"), sum0("boxes").alias("boxes"))
    top = per_item.orderBy(F.col("amount").desc(), F.col("item").asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("item"))))\
              .select(F.col("rank").cast("int"), "item", "amount", "boxes")


def top_item_per_day(shipments: DataFrame) -> DataFrame:
    """Per day, the item with most boxes (ties to the smallest name); boxes truncated to a long."""
    rows = shipments.where(F.col("ship_date").isNotNull() & F.col("item").isNotNull())
    per = rows.groupBy("ship_date", "item").agg(sum0("boxes").alias("boxes"))
    best = per.groupBy("ship_date").agg(F.min_by(F.struct("item", "boxes"),
                                                 F.struct(-F.col("boxes"), F.col("item"))).alias("b"))
    return best.select("ship_date", F.col("b.item").alias("item"), F.col("b.boxes").cast("bigint").alias("boxes"))


def edge_days(shipments: DataFrame, items=None, categories=None, from_date=None, to_date=None,
              n: int = 5) -> DataFrame:
    """First and last n daily totals, or every day when there are 2n or fewer."""
    daily = daily_totals(filter_shipments(shipments, items, categories, from_date, to_date))
    first = daily.orderBy("ship_date").limit(n).select("ship_date", F.lit(1).alias("_f"))
    last = daily.orderBy(F.col("ship_date").desc()).limit(n).select("ship_date", F.lit(1).alias("_l"))
    count = daily.agg(F.count(F.lit(1)).alias("_n"))
    tagged = daily.join(first, "ship_date", "left").join(last, "ship_date", "left").crossJoin(F.broadcast(count))
    edge = (F.when(F.col("_n") <= 2 * n, "all").when(F.col("_f") == 1, "first").when(F.col("_l") == 1, "last"))
    return tagged.withColumn("edge", edge).where(F.col("edge").isNotNull()).select("ship_date", "boxes", "amount", "edge")


def _with_range(rows: DataFrame, from_date, to_date) -> tuple[DataFrame, Column, Column]:
    """Rows with the comparison range; the default range is the 30 days ending at the last ship_date."""
    if from_date is not None and to_date is not None:
        return rows, F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    last = rows.agg(F.max("ship_date").alias("_last"))
    to_c = F.lit(str(to_date)).cast("date") if to_date is not None else F.col("_last")
    from_c = F.lit(str(from_date)).cast("date") if from_date is not None else F.date_sub(to_c, 29)
    return rows.crossJoin(F.broadcast(last)), from_c, to_c


def _growth(rows: DataFrame, keys: list[str], from_c: Column, to_c: Column, lag_days: int) -> DataFrame:
    """Boxes in the range and in the range lag_days earlier per key; keys with prior boxes > 0."""
    d = F.col("ship_date")
    in_curr = d.between(from_c, to_c)
    in_prev = d.between(F.date_sub(from_c, lag_days), F.date_sub(to_c, lag_days))
    per = (rows.where(d.isNotNull() & (in_curr | in_prev)).groupBy(*keys)
               .agg(sum0(F.when(in_curr, F.col("boxes"))).cast("double").alias("curr_boxes"),
                    sum0(F.when(in_prev, F.col("boxes"))).cast("double").alias("prev_boxes")))
    return (per.where(F.col("prev_boxes") > 0)
               .withColumn("pct", (F.col("curr_boxes") - F.col("prev_boxes")) / F.col("prev_boxes") * 100))


def yoy_growth(shipments: DataFrame, from_date=None, to_date=None, items=None, categories=None,
               level: str = "category", lag_days: int = 365) -> DataFrame:
    """Boxes in a range against the range lag_days earlier (365 days, not a calendar year), per category."""
    rows, from_c, to_c = _with_range(filter_shipments(shipments, items, categories), from_date, to_date)
    return _growth(rows.where(F.col(level).isNotNull()), [level], from_c, to_c, lag_days)


def top_growth(shipments: DataFrame, from_date=None, to_date=None, items=None, categories=None,
               n_categories: int = 5, n_items: int = 5, lag_days: int = 365) -> DataFrame:
    """Top categories by year-over-year growth and, within each, the top items (a distributed top-k)."""
    rows, from_c, to_c = _with_range(filter_shipments(shipments, items, categories), from_date, to_date)
    cats = _growth(rows.where(F.col("category").isNotNull()), ["category"], from_c, to_c, lag_days)
    top = cats.orderBy(F.col("pct").desc(), F.col("category")).limit(n_categories)
    top = top.withColumn("cat_rank", F.row_number().over(Window.orderBy(F.col("pct").desc(), F.col("category"))))
    chosen = rows.join(F.broadcast(top.select("category")), "category", "left_semi").where(F.col("item").isNotNull())
    item_rows = _growth(chosen, ["category", "item"], from_c, to_c, lag_days).withColumnRenamed("pct", "item_pct")
    w = Window.partitionBy("category").orderBy(F.col("item_pct").desc(), F.col("item"))
    ranked = item_rows.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= n_items)
    out = top.join(ranked.select("category", "item", "item_pct", "item_rank"), "category", "left")
    return out.select(F.col("cat_rank").cast("int"), "category", F.col("pct").alias("cat_pct"),
                      F.col("item_rank").cast("int"), "item", "item_pct")


def category_day_pivot(shipments: DataFrame, n_dates: int = 5) -> DataFrame:
    """Category by latest-n-dates table with a total row, shares of each day's largest category."""
    daily = daily_category_trend(shipments)
    dates = (daily.select("ship_date").distinct().orderBy(F.col("ship_date").desc()).limit(n_dates)
             .withColumn("date_rank", F.row_number().over(Window.orderBy(F.col("ship_date").desc())).cast("int")))
    cells = daily.join(F.broadcast(dates), "ship_date")
    cats = cells.select("category").distinct()
    grid = cats.crossJoin(F.broadcast(dates))
    full = grid.join(cells, ["category", "ship_date", "date_rank"], "left")
    day_max = cells.groupBy("date_rank").agg(F.max("boxes").alias("_max"))
    full = full.join(F.broadcast(day_max), "date_rank", "left")
    share = F.when((F.col("_max") > 0) & F.col("boxes").isNotNull(), F.least(F.col("boxes") / F.col("_max"), F.lit(1.0)))
    full = full.withColumn("share", share)
    first = full.where(F.col("date_rank") == 1).select("category", F.col("boxes").alias("_b1"))
    ranked = number_rows(first, [F.col("_b1").desc_nulls_last(), F.col("category").asc()], name="position", kind="int")
    body = full.join(ranked.select("category", "position"), "category", "left")
    totals = (cells.groupBy("date_rank", "ship_date").agg(F.sum("boxes").alias("boxes"),
                                                          F.sum("amount").cast(AMOUNT_TYPE).alias("amount"))
              .select(F.lit(TOTAL_LABEL).alias("category"), "date_rank", "ship_date", "boxes", "amount",
                      F.lit(None).cast("double").alias("share"), F.lit(None).cast("int").alias("position")))
    cols = ["category", "date_rank", "ship_date", "boxes", "amount", "share", "position"]
    return body.select(*cols).unionByName(totals.select(*cols))


def trend_line(daily_by_key: DataFrame, key: str = "category", date_col: str = "ship_date",
               value: str = "boxes", x_axis: str = "days") -> DataFrame:
    """Least-squares line of value per key.

    ``x_axis="days"`` (actual series): x is days since the key's first date, gaps skipped.
    ``x_axis="index"`` (forecast rows): x is the row index in date order.
    """
    if x_axis == "index":
        x = (F.row_number().over(Window.partitionBy(key).orderBy(date_col)) - 1).cast("double")
        rows = daily_by_key.withColumn("_x", x)
    else:
        first = daily_by_key.groupBy(key).agg(F.min(date_col).alias("_d0"))
        x = F.datediff(F.col(date_col), F.col("_d0")).cast("double")
        rows = daily_by_key.join(first, key).withColumn("_x", x).drop("_d0")
    fit = rows.groupBy(key).agg(F.when(F.count_distinct("_x") >= 2, F.regr_slope(value, "_x")).alias("_s"),
                                F.regr_intercept(value, "_x").alias("_i"), F.avg(value).alias("_m"))
    fit = fit.select(key, F.coalesce("_s", F.lit(0.0)).alias("slope"),
                     F.when(F.col("_s").isNull(), F.col("_m")).otherwise(F.col("_i")).alias("intercept"))
    return (rows.join(fit, key)
                .select(key, date_col, value, (F.col("intercept") + F.col("slope") * F.col("_x")).alias("fitted"),
                        "slope", "intercept"))


def preset_ranges(end: Column) -> Column:
    """Array of (scope, preset, from_date, to_date) for the dashboard and report presets ending at end."""
    week_from = F.date_sub(end, 6)
    month_from = F.add_months(end, -1)
    quarter_from = F.make_date(F.year(end), (F.quarter(end) - 1) * 3 + 1, F.lit(1))
    year_from = F.add_months(end, -12)

    def r(scope, preset, lo):
        return F.struct(F.lit(scope).alias("scope"), F.lit(preset).alias("preset"), lo.alias("from_date"),
                        end.alias("to_date"))
    return F.array(
        r("trend", "day", end), r("trend", "week", week_from), r("trend", "month", month_from),
        r("trend", "quarter", quarter_from), r("trend", "year", year_from),
        r("report", "day", end), r("report", "week", week_from), r("report", "month", F.date_add(month_from, 1)),
        r("report", "quarter", week_from), r("report", "year", week_from),
    )


def preset_range_totals(shipments: DataFrame, end=None) -> DataFrame:
    """Totals of the preset ranges; each daily row is matched to the presets that contain it."""
    daily = daily_totals(shipments)
    if end is None:
        anchor = daily.agg(F.max("ship_date").alias("_end"))
    else:
        anchor = daily.sparkSession.range(1).select(F.lit(str(end)).cast("date").alias("_end"))
    ranges = anchor.select(F.inline(preset_ranges(F.col("_end"))))
    keys = ["scope", "preset", "from_date", "to_date"]
    inside = (daily["ship_date"] >= ranges["from_date"]) & (daily["ship_date"] <= ranges["to_date"])
    sums = (daily.join(F.broadcast(ranges), inside).groupBy(*keys)
                 .agg(F.sum("boxes").alias("boxes"), F.sum("amount").alias("amount")))
    return ranges.join(sums, keys, "left").select(
        *keys, F.coalesce("boxes", F.lit(0.0)).alias("boxes"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE).alias("amount"))


def distinct_members(shipments: DataFrame, member: str, within: str, values=None) -> DataFrame:
    """Distinct non-null names of one column, optionally only rows whose other column is listed."""
    rows = shipments
    wanted = as_list(values)
    if wanted:
        rows = rows.where(F.col(within).isin(wanted))
    names = rows.where(F.col(member).isNotNull()).select(member).distinct()
    return number_rows(names, [F.collate(F.col(member), "ko").asc(), F.col(member).asc()], name="position", kind="int")

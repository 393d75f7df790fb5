"""Small worked examples with known answers: nulls, duplicates, gaps and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipflow.functions.calendar import with_time_dims
from shipflow.functions.text import clean_barcode, parse_price_text
from shipflow.operators import baseline, intraday, inventory, sales, series, sync

from .helpers import hour_rows, ship_rows

D = dt.date

# A dirty sheet: a repeated key, a thousands separator, junk numbers, a blank category, an unreadable date.
DIRTY = [
    ("2025-05-01", "A", "X", "10", "100", "1,000"),
    ("2025-05-01", "A", "X", "12", "120", "1,200"),
    ("2025-05-01", "B", "Y", "1,005", "10050", "50,000"),
    ("2025-05-11", "A", "X", "abc", " ", "300"),
    ("2025-05-21", "B", "", "7", "70", "700"),
    ("junk", "A", "X", "5", "50", "500"),
]


@pytest.fixture()
def dirty(spark):
    return sync.shipment_sync(ship_rows(spark, DIRTY))


def test_sync_keeps_last_row_per_key(dirty):
    rows = dirty.collect()
    assert len(rows) == 5
    ax = [r for r in rows if r.item == "A" and r.category == "X" and r.ship_date == D(2025, 5, 1)]
    assert ax[0].boxes == 12.0 and float(ax[0].amount) == 1200.0


def test_daily_totals(dirty):
    got = {r.ship_date: (r.boxes, float(r.amount)) for r in sales.daily_totals(dirty).collect()}
    assert got == {D(2025, 5, 1): (1017.0, 51200.0), D(2025, 5, 11): (0.0, 300.0), D(2025, 5, 21): (7.0, 700.0)}


def test_category_trend_drops_null_category(dirty):
    assert sales.daily_category_trend(dirty).count() == 3


def test_daily_series_drops_null_values(dirty):
    assert series.daily_series(dirty).count() == 2


def test_overview_periods(dirty):
    got = {r.bucket: r.boxes for r in sales.overview(dirty).where("dimension = 'period'").collect()}
    assert got == {"start": 1017.0, "mid": 0.0, "end": 7.0}


def test_headline_figures(dirty):
    k = sales.overall_kpis(sales.daily_totals(dirty)).collect()[0]
    assert (k.boxes, float(k.amount), k.days) == (1024.0, 52200.0, 3)
    assert (k.mean_boxes, k.mean_amount) == (341.33, 17400.0)
    assert k.peak_boxes_day == D(2025, 5, 1) and k.peak_amount_day == D(2025, 5, 1)


def test_row_checks_flag_reasons(spark):
    got = {r.row_no: r.problems for r in sync.shipment_row_checks(ship_rows(spark, DIRTY)).collect()}
    assert got == {5: ["bad_boxes"], 7: ["bad_date"]}


def test_replayed_rows_count_once(spark):
    raw = ship_rows(spark, DIRTY)
    assert sync.shipment_sync(raw.unionByName(raw)).count() == 5


def test_upsert_keeps_keys_missing_from_newer_pulls(spark):
    old = ship_rows(spark, [("2025-05-01", "A", "X", "1"), ("2025-05-02", "A", "X", "2")],
                    pulled_at=dt.datetime(2025, 6, 29))
    new = ship_rows(spark, [("2025-05-01", "A", "X", None)], pulled_at=dt.datetime(2025, 6, 30))
    got = {r.ship_date: r.boxes for r in sync.upsert_all_pulls(old.unionByName(new)).collect()}
    assert got == {D(2025, 5, 1): None, D(2025, 5, 2): 2.0}
    stale = sync.stale_keys(old.unionByName(new)).collect()
    assert [(r.ship_date, r.item) for r in stale] == [(D(2025, 5, 2), "A")]


def _hours(vals):
    cells = [None if v is None else str(v) for v in vals]
    return cells + [cells[3]] * 20


def test_intraday_projection(spark):
    t0 = dt.datetime(2025, 6, 29, 23)
    rows = [
        (t0, "f1", 2, "S", "2025-06-27", _hours([0, 10, 30, 60])),
        (t0, "f1", 3, "S", "2025-06-28", _hours([5, 20, None, 80])),
        (t0, "f1", 4, "S", "2025-06-29", _hours([2, 14, None, None])),
    ]
    hourly = intraday.hourly_table(hour_rows(spark, rows))
    last = intraday.latest_day(hourly)
    m = {r.hour: r.m for r in intraday.mean_hourly_increment(hourly, last).collect()}
    assert [m[h] for h in range(4)] == [0.0, 12.5, 20.0, 45.0]
    proj = {r.hour: r.value for r in intraday.intraday_projection(hourly).collect()}
    assert [proj[h] for h in range(4)] == [2.0, 14.0, 34.0, 79.0]


def test_intraday_projection_with_gap(spark):
    t0 = dt.datetime(2025, 6, 29, 23)
    rows = [
        (t0, "f1", 2, "S", "2025-06-27", _hours([0, 10, 30, 60])),
        (t0, "f1", 3, "S", "2025-06-28", _hours([5, 20, None, 80])),
        (t0, "f1", 4, "S", "2025-06-29", _hours([2, None, 40, None])),
    ]
    proj = {r.hour: r.value for r in intraday.intraday_projection(intraday.hourly_table(hour_rows(spark, rows))).collect()}
    assert [proj[h] for h in range(4)] == [2.0, 2.0, 40.0, 85.0]


def test_later_poll_wins_even_with_null(spark):
    rows = [
        (dt.datetime(2025, 6, 29, 10), "f1", 2, "S", "2025-06-29", _hours([1, 2, 3, 4])),
        (dt.datetime(2025, 6, 29, 13), "f2", 2, "S", "2025/6/29", _hours([1, None, 3, 5])),
        (dt.datetime(2025, 6, 29, 13), "f2", 3, "S", "날짜", _hours([0, 1, 2, 3])),
    ]
    got = {r.hour: r.cum for r in intraday.hourly_table(hour_rows(spark, rows)).collect()}
    assert (got[1], got[3]) == (None, 5.0) and len(got) == 24


def _series(spark, ys, key="k"):
    start = D(2025, 1, 1)
    return spark.createDataFrame([(key, start + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys)],
                                 "category string, ds date, y double")


def test_recent_mean(spark):
    a = baseline.forecast_recent_mean(_series(spark, range(1, 10)), ["category"], 3).collect()
    b = baseline.forecast_recent_mean(_series(spark, range(1, 15)), ["category"], 3).collect()
    assert len(a) == 3 and a[0].yhat == pytest.approx(6.0)
    assert b[0].yhat == pytest.approx(9.95)


def test_clamp(spark):
    s = _series(spark, [50])
    fc = spark.createDataFrame([("k", D(2025, 1, 2), -3.2, -8.0, 2.5), ("k", D(2025, 1, 3), 70.5, 60.4, 90.0)],
                               "category string, ds date, yhat double, yhat_lower double, yhat_upper double")
    got = {r.ds: (r.yhat, r.yhat_lower, r.yhat_upper) for r in baseline.clamp_forecast(fc, s, ["category"]).collect()}
    assert got == {D(2025, 1, 2): (0.0, 0.0, 2.0), D(2025, 1, 3): (56.0, 56.0, 56.0)}


def test_decompose(spark):
    out = series.seasonal_decompose(_series(spark, [1, 3, 2, 4, 3, 5, 4, 6]), ["category"], 2).orderBy("ds").collect()
    assert out[0].trend is None and out[-1].trend is None
    assert [r.trend for r in out[1:-1]] == pytest.approx([2.25, 2.75, 3.25, 3.75, 4.25, 4.75])
    assert [r.seasonal for r in out] == pytest.approx([-0.75, 0.75] * 4)
    assert [r.resid for r in out[1:-1]] == pytest.approx([0.0] * 6)


def test_rolling_slope(spark):
    out = series.lag_and_slope(_series(spark, range(2, 17, 2)), ["category"]).orderBy("ds").collect()
    assert [r.slope7 for r in out] == pytest.approx([0, 0, 0, 0, 0, 0, 2, 2])
    assert [r.lag1 for r in out[:2]] == [0.0, 2.0]


def test_yoy_growth(spark):
    rows = [("2024-05-10", "a", "X", "100"), ("2025-05-10", "a", "X", "150"), ("2024-05-10", "a", "Y", "80"),
            ("2025-05-10", "a", "Z", "9")]
    ship = sync.shipment_sync(ship_rows(spark, rows))
    got = {r.category: r.pct for r in sales.yoy_growth(ship, "2025-05-01", "2025-05-31").collect()}
    assert got == pytest.approx({"X": 50.0, "Y": -100.0})


def test_calendar_fields(spark):
    r = with_time_dims(spark.createDataFrame([(D(2024, 12, 31),)], "ship_date date")).collect()[0]
    assert (r.year, r.week, r.period, r.weekday) == (2024, 1, "end", 2)


def test_due_periods_on_a_monday(spark):
    days = spark.createDataFrame([(D(2025, 8, d), 1.0, 1) for d in range(1, 32)], "ship_date date, boxes double, amount int")
    due = sales.due_periods_of_dates(days).where(F.date_add("end_date", 1) == F.lit("2025-09-01").cast("date"))
    got = {(r.kind, r.start_date, r.end_date) for r in due.select("kind", "start_date", "end_date").distinct().collect()}
    assert got == {("day", D(2025, 8, 31), D(2025, 8, 31)), ("week", D(2025, 8, 25), D(2025, 8, 31)),
                   ("month", D(2025, 8, 1), D(2025, 8, 31))}


def test_low_stock_and_location_order(spark):
    rows = [(1, "A-1", 39.0, 10.0), (2, "10", 40.0, 10.0), (3, "2", None, 1.0), (4, None, 5.0, None)]
    inv = spark.createDataFrame(
        [(D(2025, 6, 29), "09:00", loc, "c", "i", "8801.00", st, avg, None, dt.datetime(2025, 6, 29), "f", n)
         for n, loc, st, avg in rows],
        "snap_date date, snap_time string, location string, category string, item string, barcode string, "
        "stock double, avg_daily_out double, tiers bigint, pulled_at timestamp_ntz, src_file string, row_no bigint")
    view = inventory.inventory_view(inv)
    assert [r.location for r in view.orderBy("position").collect()] == ["2", "10", "A-1", None]
    low = {r.location for r in inventory.low_stock_alerts(view).collect()}
    assert low == {"A-1", "2"}


def test_barcode_and_price_text(spark):
    df = spark.createDataFrame([("8801.00", "12,900원"), ("8801.50", "품절"), (None, None)], "b string, p string")
    got = df.select(clean_barcode("b").alias("b"), parse_price_text("p").alias("p")).collect()
    assert [(r.b, r.p) for r in got] == [("8801", 12900), ("8801.50", None), ("", None)]


def test_fixed_date_holidays(spark):
    from shipflow.functions.calendar import fixed_date_holidays

    got = {(r.holiday_date, r.holiday) for r in fixed_date_holidays(spark, 2025, 2025).collect()}
    assert (D(2025, 10, 9), "한글날") in got and len(got) == 8


def test_dense_trend_has_gaps_and_rates(spark):
    rows = [("2025-05-01", "A", "X", "10", "1", "100"), ("2025-05-03", "A", "X", "20", "2", "200")]
    ship = sync.shipment_sync(ship_rows(spark, rows))
    bt = spark.createDataFrame([("X", D(2025, 5, 3), 12.5)], "category string, ds date, error_rate double")
    got = {r.ship_date: (r.boxes, r.error_rate) for r in sales.dense_trend(ship, bt).collect()}
    assert got == {D(2025, 5, 1): (10.0, None), D(2025, 5, 2): (None, None), D(2025, 5, 3): (20.0, 12.5)}


def test_trend_view_bounds_and_prior_year(spark):
    rows = [("2024-02-29", "A", "X", "5"), ("2025-02-28", "A", "X", "7"), ("2025-03-01", "B", "Y", "1"),
            ("2025-03-05", "A", "X", "2")]
    ship = sync.shipment_sync(ship_rows(spark, rows))
    got = sales.trend_view(ship, items="A", from_date="2025-02-27", to_date="2025-03-03").orderBy("ship_date").collect()
    assert [r.ship_date for r in got] == [D(2025, 2, 27), D(2025, 2, 28), D(2025, 3, 1), D(2025, 3, 2), D(2025, 3, 3)]
    assert got[1].boxes == 7.0 and got[1].prev_boxes is None and got[2].boxes is None
    leap = sales.trend_view(ship, items=["A"]).where("ship_date = '2025-02-28'").collect()[0]
    assert leap.prev_boxes is None
    ship2 = sync.shipment_sync(ship_rows(spark, [("2024-02-28", "A", "X", "3"), ("2025-02-28", "A", "X", "4")]))
    assert sales.trend_view(ship2).where("ship_date = '2025-02-28'").collect()[0].prev_boxes == 3.0


def test_menu_order_is_korean_and_natural(spark):
    from shipflow.functions.ranking import number_rows
    from shipflow.functions.text import natural_key

    names = spark.createDataFrame([("다",), ("가",), ("나",)], "n string")
    got = number_rows(names, [F.collate(F.col("n"), "ko").asc(), F.col("n").asc()], name="p").orderBy("p").collect()
    assert [r.n for r in got] == ["가", "나", "다"]
    locs = spark.createDataFrame([("A-10",), ("A-2",), ("B-1",), ("3",)], "loc string")
    ordered = [r.loc for r in locs.orderBy(natural_key("loc")).collect()]
    assert ordered == ["3", "A-2", "A-10", "B-1"]


def test_filters_matching_nothing_give_empty_results(spark, small_dir):
    from shipflow.plans import inventory as inventory_jobs

    assert inventory_jobs.inventory_view(spark, small_dir, {"location": ["no such place"]}).count() == 0
    assert sales.top_items(sync.shipment_sync(ship_rows(spark, DIRTY)), categories=["none"]).count() == 0
    empty = sync.shipment_sync(ship_rows(spark, DIRTY)).limit(0)
    assert sales.sales_summary(empty).count() == 0 and sales.trend_view(empty).count() == 0


def test_change_log_replays_to_the_last_pull(spark):
    pull = lambda day, rows: ship_rows(spark, rows, pulled_at=dt.datetime(2025, 6, day), src_file=f"{day}.csv")
    raw = (pull(1, [("2025-05-01", "A", "X", "1"), ("2025-05-01", None, None, "2"), ("2025-05-02", "B", "X", "3")])
           .union(pull(2, [("2025-05-01", "A", "X", "1"), ("2025-05-01", None, None, None), ("2025-05-03", "C", "X", "4")]))
           .union(pull(4, [("2025-05-02", "B", "X", "3"), ("2025-05-01", "A", "X", "9"), ("2025-05-01", "A", "X", "1")])))
    log = sync.shipment_change_log(raw).collect()
    assert sorted((r.pulled_at.day, r.change, r.item or "") for r in log) == [
        (2, "added", "C"), (2, "changed", ""), (2, "removed", "B"), (4, "added", "B"), (4, "removed", ""), (4, "removed", "C")]
    table = {tuple(r[:3]): tuple(r[3:]) for r in sync.sync_pull(raw.where("src_file = '1.csv'")).collect()}
    for r in sorted(log, key=lambda r: r.pulled_at):
        key = (r.ship_date, r.item, r.category)
        assert table.pop(key, None) == (tuple(r.before) if r.before else None)
        if r.after:
            table[key] = tuple(r.after)
    assert table == {tuple(r[:3]): tuple(r[3:]) for r in sync.shipment_sync(raw).collect()}


def test_multiplicative_parts(spark):
    s = spark.createDataFrame([("a", D(2025, 1, i + 1), float(y)) for i, y in enumerate([1, 3, 2, 0, 4, 3, 5, 4, 6])], "category string, ds date, y double")
    rows = series.seasonal_decompose(s, ["category"], 2, multiplicative=True).orderBy("ds").collect()
    assert [round(r.seasonal, 5) for r in rows] == [0.77558, 1.22442] * 4 and round(rows[1].resid, 5) == 1.08895 and rows[0].resid is None


def test_insights_are_stored_once(spark, odd_dir, run_dir):
    from shipflow.plans import reports
    from shipflow.sources.versioned import versions

    asked = spark.sparkContext.accumulator(0)

    def summarise(pdf):
        asked.add(len(pdf))
        return pdf.assign(summary="sold " + pdf["note_date"].astype(str))

    first = reports.insight_store(spark, odd_dir, f"{run_dir}/insights", summarise).collect()
    count = asked.value
    again = reports.insight_store(spark, odd_dir, f"{run_dir}/insights", summarise).collect()
    assert sorted(first) == sorted(again) and asked.value == count > 0 and len(versions(spark, f"{run_dir}/insights")) == 1


def test_product_report_takes_the_newest_readable_page(spark):
    from shipflow.operators import pages

    # Made-up pages: a readable one, a newer blocked one, a tie, a url that was never readable.
    page = lambda name, *reviews: f'<h1 class="prod-title">{name}</h1>' + "".join(f'<div class="review-content"> {r} </div>' for r in reviews)
    day = lambda d: dt.datetime(2025, 6, d)
    rows = [(1, "u", day(1), page("old", "no")), (2, "u", day(2), page("new", "b", "", "a")), (3, "u", day(3), "<p>blocked</p>"),
            (4, "v", day(1), page("x")), (5, "v", day(1), page("y")), (6, "w", day(1), None), (7, "w", day(2), "")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, html string")
    got = {r.url: r for r in pages.product_report(df).collect()}
    assert {u: (r.page_id, r.product_name, r.error) for u, r in got.items()} == {"u": (2, "new", None), "v": (5, "y", None), "w": (7, None, "not_found")}
    assert [x.text for x in got["u"].reviews] == ["b", "", "a"] and got["u"].qna == got["w"].reviews == []

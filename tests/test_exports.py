"""Jobs without a statement: round trips and brute-force checks over the small tables."""

import json
import os

import pytest

from shipflow.operators import reports
from shipflow.operators import sales as sales_ops
from shipflow.plans import ingest, inventory, sales
from shipflow.plans import reports as report_jobs
from shipflow.plans.shipments import shipments_table
from shipflow.plans.sql import load_sql
from shipflow.sources import sinks

from .oracle import duck


def test_json_records_round_trip(spark, small_dir, run_dir):
    out = os.path.join(run_dir, "trend")
    records = ingest.trend_json_export(spark, small_dir, out)
    daily = {r.ship_date.isoformat(): r
             for r in sales_ops.daily_totals(shipments_table(spark, small_dir), with_units=True).collect()}
    lines = [json.loads(line) for f in sorted(os.listdir(out)) if f.startswith("part-")
             for line in open(os.path.join(out, f), encoding="utf-8")]
    assert len(lines) == records.count() == len(daily)
    for rec in lines:
        d = daily[rec["date"]]
        assert rec["boxes"] == d.boxes and rec["units"] == d.units and rec["amount"] == pytest.approx(float(d.amount))


def test_member_lists_match_distinct_values(spark, small_dir):
    con = duck(small_dir)
    ship = con.execute(load_sql("shipment_sync")).df()
    items = sales.item_list(spark, small_dir).toPandas()
    assert set(items["item"]) == set(ship["item"].dropna())
    assert sorted(items["position"]) == list(range(1, len(items) + 1))
    cats = sales.category_list(spark, small_dir, items=[items["item"].iloc[0]]).toPandas()
    assert set(cats["category"]) == set(ship.loc[ship["item"] == items["item"].iloc[0], "category"].dropna())


def test_facets_cover_every_column(spark, small_dir):
    facets = inventory.inventory_facets(spark, small_dir).toPandas()
    table = inventory.inventory_table(spark, small_dir).toPandas()
    for col in ["snap_time", "location", "category", "item", "barcode"]:
        want = set(table[col].fillna(""))
        got = set(facets.loc[facets["column_name"] == col, "value"])
        assert got == want
    loc = facets[facets["column_name"] == "location"].sort_values("position")["value"].tolist()
    assert len(loc) == len(set(loc))


def test_inventory_csv_file_has_bom_and_quotes(spark, small_dir, run_dir):
    lines = inventory.inventory_csv_export(spark, small_dir)
    out = os.path.join(run_dir, "csv")
    sinks.write_lines(lines, out, num_files=1)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    with open(os.path.join(out, part), "rb") as fh:
        data = fh.read()
    assert data.startswith("﻿일자,시간".encode("utf-8"))
    body = data.decode("utf-8").splitlines()
    assert len(body) == lines.count() and all(b.startswith('"') for b in body[1:])


def test_detailed_report_agrees_with_its_parts(spark, small_dir):
    rep = report_jobs.detailed_report(spark, small_dir).collect()
    assert len(rep) == 1
    r = rep[0]
    summary = sales.sales_summary(spark, small_dir).toPandas()
    assert len(r.top_items) == min(10, len(r.by_item))
    assert [x.name for x in r.by_item[:10]] == [x.name for x in r.top_items]
    assert r.kpis.days == len(r.daily) and r.from_date == r.daily[0].ship_date
    assert len(r.by_category) == (summary["level"] == "category").sum()


def test_cached_report_is_reused(spark, small_dir, run_dir):
    calls = []

    def build():
        calls.append(1)
        return report_jobs.detailed_report(spark, small_dir)
    first = reports.cached_report(spark, build, run_dir, "detailed", {"from": None}).collect()
    second = reports.cached_report(spark, build, run_dir, "detailed", {"from": None}).collect()
    assert first[0].kpis.days == second[0].kpis.days
    assert os.path.exists(os.path.join(run_dir, "detailed"))


def test_markdown_report_lists_every_day(spark, small_dir):
    md = report_jobs.markdown_report(spark, small_dir).collect()[0]
    days = sales_ops.daily_totals(shipments_table(spark, small_dir)).count()
    assert md.markdown.count("\n| 20") == days



def test_cached_detailed_report_equals_the_direct_one(spark, small_dir):
    direct = report_jobs.detailed_report(spark, small_dir, cache=False).collect()[0]
    first = report_jobs.detailed_report(spark, small_dir).collect()[0]
    again = report_jobs.detailed_report(spark, small_dir).collect()[0]
    assert direct == first == again


def test_inventory_export_writes_one_file(spark, small_dir, run_dir):
    out = os.path.join(run_dir, "inventory_csv")
    inventory.export_inventory_csv(spark, small_dir, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1


def test_quarantine_table_holds_the_flagged_rows(spark, small_dir, run_dir):
    from shipflow.plans import shipments

    stored = shipments.shipment_quarantine(spark, small_dir, os.path.join(run_dir, "quarantine"))
    assert stored.count() == shipments.shipment_row_checks(spark, small_dir).count() > 0

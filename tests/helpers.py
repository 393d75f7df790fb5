"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from shipflow.operators.intraday import HOUR_COLUMNS
from shipflow.operators.sync import SHIPMENT_COLUMNS

PULL = dt.datetime(2025, 6, 30, 0, 0, 5)


def ship_rows(spark, rows, pulled_at=PULL, src_file="landing/shipments/p1/export_000.csv", start_row=2):
    """Sheet rows (ship_date, item, category, boxes, units, amount[, seq_no, tiers]) as landed text."""
    data = []
    for i, r in enumerate(rows):
        r = list(r) + [None] * (len(SHIPMENT_COLUMNS) - len(r))
        data.append((src_file, pulled_at, start_row + i, *r))
    schema = "src_file string, pulled_at timestamp_ntz, row_no bigint, " + ", ".join(f"{c} string" for c in SHIPMENT_COLUMNS)
    return spark.createDataFrame(data, schema)


def hour_rows(spark, rows):
    """(pulled_at, src_file, row_no, site, day_text, [24 cells]) as landed hourly sheet rows."""
    data = [(src, pulled, row_no, site, day, None, None, *cells) for pulled, src, row_no, site, day, cells in rows]
    schema = ("src_file string, pulled_at timestamp_ntz, row_no bigint, site string, day_text string, "
              "weekday_text string, total_text string, " + ", ".join(f"{c} string" for c in HOUR_COLUMNS))
    return spark.createDataFrame(data, schema)

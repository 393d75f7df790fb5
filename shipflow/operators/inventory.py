"""Inventory views over the keyed inventory table: latest snapshot, low stock, facets, CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import NUMBER_PATTERN, shortest_text, strip
from ..functions.latest import at_latest
from ..functions.ranking import number_rows
from ..functions.text import clean_barcode, natural_key
from .sync import INVENTORY_COLUMNS, ORDER_COLS

VIEW_COLUMNS = ["snap_time", "location", "category", "item", "barcode", "stock", "avg_daily_out", "tiers"]
# Header line of the inventory export, in column order.
EXPORT_HEADER = ["일자", "시간", "로케이션", "분류", "품명", "바코드", "전산 재고 수량", "일 평균 출고 수량", "단수"]
BOM = "﻿"


def _display(c: str):
    """Cell value as shown in the sheet view (and matched by filters)."""
    if c in ("stock", "avg_daily_out", "tiers"):
        return shortest_text(F.col(c))
    if c == "snap_date":
        return F.date_format(c, "yyyy-MM-dd")
    return F.col(c)


def inventory_view(inventory: DataFrame, filters: dict[str, list] | None = None) -> DataFrame:
    """Latest snapshot date, cleaned barcodes, optional value filters, numeric locations first.

    ``inventory`` must carry the source order columns of its surviving rows.
    """
    rows = at_latest(inventory, "snap_date").withColumn("barcode", clean_barcode("barcode"))
    for column, allowed in (filters or {}).items():
        if allowed:
            rows = rows.where(F.coalesce(_display(column), F.lit("")).isin([str(v) for v in allowed]))
    loc = strip("location")
    numeric = F.when(loc.rlike(NUMBER_PATTERN), loc.try_cast("double"))
    order = [numeric.asc_nulls_last(), *[F.col(c).asc() for c in ORDER_COLS]]
    ranked = number_rows(rows, order, name="position", kind="int")
    return ranked.select("position", *VIEW_COLUMNS, *ORDER_COLS)


def low_stock_alerts(view: DataFrame, days: float = 4) -> DataFrame:
    """Rows whose stock covers fewer than ``days`` days of average outbound volume (strictly)."""
    low = F.coalesce(F.col("stock"), F.lit(0.0)) < F.lit(float(days)) * F.col("avg_daily_out")
    return view.where(F.col("avg_daily_out").isNotNull() & low).select(
        "position", "location", "item", "barcode", "stock", "avg_daily_out")


def inventory_facets(inventory: DataFrame) -> DataFrame:
    """Distinct display values of every column (null shown as ''), with a menu position."""
    values = inventory.select(*[F.coalesce(_display(c), F.lit("")).alias(c) for c in INVENTORY_COLUMNS])
    long = values.unpivot([], INVENTORY_COLUMNS, "column_name", "value").distinct()
    loc = long.where(F.col("column_name") == "location")
    others = long.where(F.col("column_name") != "location")
    loc_ranked = number_rows(loc, [natural_key("value").asc(), F.col("value").asc()], name="position", kind="int",
                             group_by=["column_name"])
    other_ranked = number_rows(others, [F.collate(F.col("value"), "ko").asc(), F.col("value").asc()],
                               name="position", kind="int", group_by=["column_name"])
    return loc_ranked.unionByName(other_ranked).select("column_name", "value", "position")


def _quoted(c) -> F.Column:
    return F.concat(F.lit('"'), F.coalesce(c, F.lit("")), F.lit('"'))


def inventory_csv_lines(inventory: DataFrame) -> DataFrame:
    """Every inventory row as a quoted CSV line in source order, after a BOM-prefixed header line."""
    line = F.concat_ws(",", *[_quoted(_display(c)) for c in INVENTORY_COLUMNS])
    body = number_rows(inventory.select(*ORDER_COLS, line.alias("line")), [F.col(c).asc() for c in ORDER_COLS],
                       name="_n")
    rows = body.select((F.col("_n") + 1).cast("bigint").alias("line_no"), "line")
    header = inventory.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("line_no"),
                                                    F.lit(BOM + ",".join(EXPORT_HEADER)).alias("line"))
    return header.unionByName(rows)

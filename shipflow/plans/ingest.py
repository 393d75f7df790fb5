"""Ingest jobs: typing stored sheets by header, JSON export of daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sales, sync
from ..sources import sheets, sinks
from ..sources.tables import read_table
from .shipments import shipments_table


def _as_sheet(raw: DataFrame, headers: dict[str, str]) -> DataFrame:
    back = {v: k for k, v in headers.items()}
    return sync.newest_pull(raw).select(*[F.col(c).alias(back.get(c, c)) for c in raw.columns])


def cast_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the newest shipment and inventory sheets by header; report each column's type and counts."""
    order = ["src_file", "pulled_at", "row_no"]
    out = None
    for name, headers in (("ship_rows", sync.SHIPMENT_HEADERS), ("stock_rows", sync.INVENTORY_HEADERS)):
        typed = sheets.cast_by_name(_as_sheet(read_table(spark, base_dir, name), headers), keep=order)
        cols = [c for c in typed.columns if c not in order]
        aggs = [F.count(F.col(f"`{c}`")).alias(f"v{i}") for i, c in enumerate(cols)] + [F.count(F.lit(1)).alias("_n")]
        stats = typed.agg(*aggs)
        dtypes = dict(typed.dtypes)
        entries = F.array(*[F.struct(F.lit(name).alias("sheet"), F.lit(c).alias("column_name"),
                                     F.lit(dtypes[c]).alias("data_type"), F.col(f"v{i}").alias("non_null_count"),
                                     (F.col("_n") - F.col(f"v{i}")).alias("null_count"))
                            for i, c in enumerate(cols)])
        part = stats.select(F.inline(entries))
        out = part if out is None else out.unionByName(part)
    return out


def trend_json_export(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily totals as JSON records; written as JSON lines when ``out_path`` is given."""
    records = sinks.json_records(sales.daily_totals(shipments_table(spark, base_dir), with_units=True))
    if out_path:
        sinks.write_json_lines(records, out_path)
    return records

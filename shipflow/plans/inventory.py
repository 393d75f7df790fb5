"""Inventory jobs over the keyed inventory table synced from the newest inventory export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import inventory, sync
from ..sources.derived import stored_table
from ..sources.tables import read_table, table_path


def inventory_table(spark: SparkSession, base_dir: str, keep_order: bool = False) -> DataFrame:
    """The keyed inventory table with its rows' source order (stored once per export)."""
    table = stored_table(spark, "inventory", [table_path(base_dir, "stock_rows")],
                         lambda: sync.inventory_sync(read_table(spark, base_dir, "stock_rows"), keep_order=True))
    return table if keep_order else table.select(*sync.INVENTORY_COLUMNS)


def inventory_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.inventory_sync(read_table(spark, base_dir, "stock_rows"))


def inventory_view(spark: SparkSession, base_dir: str, filters=None) -> DataFrame:
    view = inventory.inventory_view(inventory_table(spark, base_dir, keep_order=True), filters)
    return view.select("position", *inventory.VIEW_COLUMNS)


def low_stock_alerts(spark: SparkSession, base_dir: str, days: float = 4) -> DataFrame:
    view = inventory.inventory_view(inventory_table(spark, base_dir, keep_order=True))
    return inventory.low_stock_alerts(view, days)


def inventory_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.inventory_facets(inventory_table(spark, base_dir))


def inventory_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.inventory_csv_lines(inventory_table(spark, base_dir, keep_order=True))


def publish_inventory(spark: SparkSession, base_dir: str, table_root: str, allow_empty: bool = False) -> DataFrame:
    """The three-hourly inventory sync written as a new stored version."""
    from .shipments import publish_table

    raw = read_table(spark, base_dir, "stock_rows")
    return publish_table(spark, sync.inventory_sync(raw), raw, table_root, allow_empty)


def export_inventory_csv(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the inventory export as one UTF-8 CSV file (byte-order mark, quoted values) in a new folder."""
    from ..sources.sinks import write_lines

    lines = inventory_csv_export(spark, base_dir)
    write_lines(lines, out_path, num_files=1)
    return lines

"""Landed sheet exports as streams: each completed pull replaces the tables made from the pull before.

Shipment exports refresh the shipments, overview and daily-total tables, inventory exports the inventory table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import sales, sync
from ..sources.versioned import add_version, read_version
from .complete_pulls import sheet_schema, start_pull_stream

SHIP_ROWS_SCHEMA = sheet_schema(sync.SHIPMENT_COLUMNS)
STOCK_ROWS_SCHEMA = sheet_schema(list(sync.INVENTORY_HEADERS.values()))


def daily_totals_table(shipments: DataFrame) -> DataFrame:
    return sales.daily_totals(shipments, with_units=True).select("ship_date", "boxes", "units", "amount")


def publish_shipments(pull: DataFrame, root: str) -> None:
    stored = add_version(sync.sync_pull(pull), f"{root}/shipments")
    add_version(sales.overview(stored), f"{root}/overview")
    add_version(daily_totals_table(stored), f"{root}/daily_totals")


def publish_inventory(pull: DataFrame, root: str) -> None:
    add_version(sync.inventory_sync(pull), f"{root}/inventory")


def start_snapshot_stream(spark: SparkSession, landing_dir: str, manifest_dir: str, state_root: str, checkpoint_dir: str,
                          **options) -> StreamingQuery:
    """The shipments stream; ``options`` are those of ``start_pull_stream``."""
    return start_pull_stream(spark, landing_dir, manifest_dir, state_root, checkpoint_dir, SHIP_ROWS_SCHEMA, publish_shipments, **options)


def start_inventory_stream(spark: SparkSession, landing_dir: str, manifest_dir: str, state_root: str, checkpoint_dir: str,
                           **options) -> StreamingQuery:
    """The inventory stream; ``options`` are those of ``start_pull_stream``."""
    return start_pull_stream(spark, landing_dir, manifest_dir, state_root, checkpoint_dir, STOCK_ROWS_SCHEMA, publish_inventory, **options)


def daily_totals_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_version(spark, f"{state_root}/daily_totals")


def inventory_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_version(spark, f"{state_root}/inventory")

"""Jobs over the shipment sheet exports: sync, merge, checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sync
from ..sources.derived import stored_table
from ..sources.tables import read_table, table_path


def shipments_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed shipments table synced from the newest landed export (stored once per export)."""
    return stored_table(spark, "shipments", [table_path(base_dir, "ship_rows")],
                        lambda: sync.shipment_sync(read_table(spark, base_dir, "ship_rows")), sort_by=["ship_date"])


def shipment_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.shipment_sync(read_table(spark, base_dir, "ship_rows"))


def upsert_all_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.upsert_all_pulls(read_table(spark, base_dir, "ship_rows"))


def stale_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.stale_keys(read_table(spark, base_dir, "ship_rows"))


def shipment_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.shipment_change_log(read_table(spark, base_dir, "ship_rows"))


def sheet_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.sheet_reconcile(read_table(spark, base_dir, "ship_rows"))


def shipment_row_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync.shipment_row_checks(read_table(spark, base_dir, "ship_rows"))


def shipment_quarantine(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the flagged rows of the newest export to a new quarantine table and return them."""
    flagged = shipment_row_checks(spark, base_dir)
    flagged.write.parquet(out_path)
    return spark.read.parquet(out_path)


def publish_table(spark: SparkSession, table: DataFrame, source_rows: DataFrame, table_root: str,
                  allow_empty: bool = False) -> DataFrame:
    """Write a synced table as the next version under table_root, switched in only when complete.

    An empty newest pull leaves the stored table unchanged unless ``allow_empty`` is set.
    """
    from ..sources import versioned

    current = versioned.latest_version(spark, table_root)
    if not allow_empty and sync.newest_pull(source_rows).limit(1).count() == 0 and current is not None:
        return versioned.read_version(spark, table_root, current)
    version = 0 if current is None else current + 1
    versioned.write_version(table, table_root, version)
    return versioned.read_version(spark, table_root, version)


def publish_shipments(spark: SparkSession, base_dir: str, table_root: str, allow_empty: bool = False) -> DataFrame:
    """The daily (and on-demand) sync: the shipments table written as a new stored version."""
    raw = read_table(spark, base_dir, "ship_rows")
    return publish_table(spark, sync.shipment_sync(raw), raw, table_root, allow_empty)

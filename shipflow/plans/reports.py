"""Report and insight jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..session import checkpoint_root, cut_lineage
from ..sources.derived import fingerprint
from ..sources.tables import read_table, table_path
from ..sources.versioned import add_version, read_version
from .shipments import shipments_table


def insight_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.insight_context(shipments_table(spark, base_dir))


def insight_backfill(spark: SparkSession, base_dir: str, summariser=None) -> DataFrame:
    return reports.insight_backfill(shipments_table(spark, base_dir), read_table(spark, base_dir, "insight_notes"),
                                    summariser)


def insight_store(spark: SparkSession, base_dir: str, table_root: str | None = None, summariser=None) -> DataFrame:
    """The stored insights, one per date, after adding those of shipment days that have none.

    The table under ``table_root`` (by default a folder for ``base_dir`` in the session's shared folder) gets a new version
    only if something changed, and days that it already holds are not summarised again.
    """
    root = table_root or f"{checkpoint_root(spark)}/insights-{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"
    before = read_version(spark, root)
    added = before.where("is_new").select("note_date", "summary") if before is not None else None
    table = cut_lineage(reports.insight_table(shipments_table(spark, base_dir), read_table(spark, base_dir, "insight_notes"), added, summariser))
    if before is not None and before.exceptAll(table).isEmpty() and table.exceptAll(before).isEmpty():
        return before
    return add_version(table, root)


def detailed_report(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                    to_date=None, cache: bool = True) -> DataFrame:
    """The nested report; stored as a JSON document keyed by its request and reused for 24 hours
    when the session names a shared checkpoint folder."""
    def build():
        return reports.detailed_report(shipments_table(spark, base_dir), items, categories, from_date, to_date)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not cache or not root:
        return build()
    params = {"base_dir": base_dir, "items": items, "categories": categories, "from_date": from_date,
              "to_date": to_date, "input": fingerprint(spark, [table_path(base_dir, "ship_rows")])}
    return reports.cached_report(spark, build, f"{root.rstrip('/')}/report-cache", "detailed", params)


def markdown_report(spark: SparkSession, base_dir: str, items=None, categories=None, from_date=None,
                    to_date=None) -> DataFrame:
    return reports.markdown_report(shipments_table(spark, base_dir), items, categories, from_date, to_date)

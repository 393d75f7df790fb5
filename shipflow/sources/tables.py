"""Reading the landed tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per landed table (``ship_rows``, ``hour_sheet``,
``stock_rows``, ``access_lines``, ``product_pages``, ``ip_names``, ``insight_notes``,
``holiday_days``). The folder is always an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    single = os.path.join(base_dir, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in base_dir else os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               date_col: str | None = None, from_date=None, to_date=None) -> DataFrame:
    """A stored table, optionally only some columns and an inclusive date range (both reach the scan)."""
    from pyspark.sql import functions as F

    df = read_table(spark, base_dir, name)
    if date_col is not None:
        if from_date is not None:
            df = df.where(F.col(date_col) >= F.lit(str(from_date)).cast("date"))
        if to_date is not None:
            df = df.where(F.col(date_col) <= F.lit(str(to_date)).cast("date"))
    return df.select(*columns) if columns else df

"""Hourly counter jobs over the keyed hourly table (final state of the hourly upsert)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import intraday
from ..sources.derived import stored_table
from ..sources.tables import read_table, table_path


def hourly_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed hourly table, final state of the hourly upsert (stored once per landed sheet)."""
    return stored_table(spark, "hourly", [table_path(base_dir, "hour_sheet")],
                        lambda: intraday.hourly_table(read_table(spark, base_dir, "hour_sheet")))


def hourly_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.hourly_vector(hourly_table(spark, base_dir))


def hourly_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.hourly_increments(hourly_table(spark, base_dir))


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.weekday_hour_profile(hourly_table(spark, base_dir))


def intraday_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.intraday_compare(hourly_table(spark, base_dir))


def intraday_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.intraday_projection(hourly_table(spark, base_dir))


def intraday_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return intraday.intraday_backtest(hourly_table(spark, base_dir))

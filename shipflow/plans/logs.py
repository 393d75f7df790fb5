"""Request log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs
from ..sources.access_log import parse_access_log as parse_lines
from ..sources.tables import read_table


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, base_dir, "access_lines"))


def access_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.access_log_report(parse_access_log(spark, base_dir), read_table(spark, base_dir, "ip_names"))


def unnamed_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.unnamed_visitors(parse_access_log(spark, base_dir), read_table(spark, base_dir, "ip_names"))

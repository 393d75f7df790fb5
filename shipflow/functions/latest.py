"""Filters on the latest value of a column that reach the table scan.

The latest value is a scalar subquery. Spark runs it first and hands its result to the Parquet reader, which then
skips files and row groups of older data. A join with the latest value would read all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, column: str) -> Column:
    """The largest value of ``column`` in ``df``; null if there is none."""
    return df.agg(F.max(column)).scalar()


def at_latest(df: DataFrame, column: str) -> DataFrame:
    """The rows with the largest value of ``column``."""
    return df.where(F.col(column) == latest(df, column))

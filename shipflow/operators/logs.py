"""Visitor analytics over the parsed request log and saved address-to-name labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _labelled(parsed: DataFrame, names: DataFrame) -> DataFrame:
    return parsed.join(names.select("ip", F.col("name").alias("_name")), "ip", "left")


def access_log_report(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Per hour of day: request count and sorted distinct visitor names (the address when unnamed)."""
    reqs = _labelled(parsed.where(F.col("ts").isNotNull() & F.col("ip").isNotNull()), names)
    visitor = F.when(F.col("_name").isNotNull() & (F.col("_name") != ""), F.col("_name")).otherwise(F.col("ip"))
    reqs = reqs.select(F.hour("ts").cast("int").alias("hour"), visitor.alias("visitor"))
    # one aggregation: counts and visitor sets are both combined map-side before the shuffle
    return reqs.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"),
                                    F.array_sort(F.collect_set("visitor")).alias("visitors"))


def unnamed_visitors(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Logged addresses whose saved name is absent, null, empty or the address itself."""
    reqs = _labelled(parsed.where(F.col("ip").isNotNull()), names)
    unnamed = F.col("_name").isNull() | (F.col("_name") == "") | (F.col("_name") == F.col("ip"))
    return reqs.where(unnamed).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))

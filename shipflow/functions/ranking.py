"""Consecutive numbering of rows in a total order without moving every row into one task.

Spark's ``row_number()`` over an unpartitioned window sends the whole table to one task. Here
the rows are range-partitioned on the order, numbered inside each partition, and shifted by
the row counts of the partitions before them (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                group_by: list[str] | None = None, num_partitions: int | None = None, kind: str = "bigint") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order), per ``group_by`` group.

    ``kind`` is the type of the numbers; ``int`` suits short lists only.

    The numbered partitions are checkpointed (when a checkpoint folder is configured) so the
    per-partition counts and the rows come from the same materialised partitions.
    """
    group_by = group_by or []
    full_order = [F.col(g).asc_nulls_first() for g in group_by] + list(order)
    n = num_partitions or _num_partitions(df)
    tagged = cut_lineage(df.repartitionByRange(n, *full_order)
                           .sortWithinPartitions(*full_order)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_local", F.monotonically_increasing_id()
                                       - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    indexed = (tagged.join(F.broadcast(offsets), "_pid")
                     .withColumn("_gidx", F.col("_offset") + F.col("_local")))
    if group_by:
        starts = indexed.groupBy(*group_by).agg(F.min("_gidx").alias("_start"))
        indexed = indexed.join(starts, [indexed[g].eqNullSafe(starts[g]) for g in group_by]) \
                         .select(indexed["*"], starts["_start"])
        pos = F.col("_gidx") - F.col("_start") + 1
    else:
        pos = F.col("_gidx") + 1
    return indexed.withColumn(name, pos.cast(kind)).drop("_pid", "_local", "_offset", "_gidx", "_start")


def running_totals(df: DataFrame, column: str, order: list[Column], name: str, group_by: str) -> DataFrame:
    """Add ``name``, the sum of ``column`` over the rows of a ``group_by`` group up to this one in ``order`` (a total order).

    Rows are range-partitioned on the order; each partition sums its own rows and adds the totals of those before it.
    """
    ranged = cut_lineage(df.repartitionByRange(_num_partitions(df), F.col(group_by).asc_nulls_first(), *order)
                           .withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy(group_by, "_pid").agg(F.sum(column).alias("_total"))
    before = totals.select(F.col(group_by).alias("_group"), "_pid", (F.sum("_total").over(
        Window.partitionBy(group_by).orderBy("_pid")) - F.col("_total")).alias("_before"))
    within = ranged.withColumn(name, F.sum(column).over(Window.partitionBy(group_by, "_pid").orderBy(*order)))
    return (within.join(F.broadcast(before.withColumnRenamed("_pid", "_part")),
                        F.col(group_by).eqNullSafe(F.col("_group")) & (F.col("_pid") == F.col("_part")))
                  .withColumn(name, F.col(name) + F.col("_before")).drop("_pid", "_part", "_group", "_before"))

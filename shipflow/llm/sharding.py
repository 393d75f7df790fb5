"""Spread records over weighted shards by rendezvous hashing, in DataFrame functions only.

Every shard bids for a record with a score from a hash of the record's key and the shard's number; the highest bid
wins. A shard's bids do not depend on the others, so a new shard takes records only into itself, a removed one gives
up only its own, and a changed weight moves no more than it must.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Blocks in which the records of each shard are numbered.
BLOCKS = 1024


def rendezvous_shard(keys: list[Column], weights: Mapping[int, float]) -> Column:
    """Number of the shard that wins the record with these keys; a shard of twice the weight wins twice as many.

    A null key counts as one more value. Shards without weight get nothing.
    """
    shards = {int(s): float(w) for s, w in weights.items() if w > 0}
    if not shards:
        raise ValueError("at least one shard needs a weight above 0")
    key = F.xxhash64(F.struct(*[F.struct(k.isNull(), k) for k in keys]))

    def bid(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.ln(drawn)).alias("bid"), F.lit(-shard).alias("shard"))

    return -F.array_max(F.array(*[bid(s, w) for s, w in sorted(shards.items())]))["shard"]


def number_in_shards(records: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Add ``slot`` bigint: the places 0, 1, 2, ... of the records within their ``shard``.

    Records are dealt to ``blocks`` by their position in the input, whatever they hold, so neither a large shard nor a
    repeated key fills one task; each block then starts where the one before it ends. An existing column named ``slot``
    is replaced.
    """
    placed = stored(records.drop("slot").withColumn("_at", F.monotonically_increasing_id())
                           .withColumn("_block", F.pmod(F.xxhash64("_at"), F.lit(blocks)).cast("int")), "sharded")
    sizes = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_block").orderBy("_at")
    return (placed.join(starts, ["shard", "_block"]).withColumn("slot", F.col("_start") + F.row_number().over(order) - 1)
                  .select(*records.drop("slot").columns, "slot"))


def shard_records(records: DataFrame, keys: list[str], weights: Mapping[int, float], added: Mapping[int, float] | None = None) -> DataFrame:
    """``records`` with ``shard`` int and ``slot`` bigint, and with ``grown_shard`` int if ``added`` shards are planned.

    The keys and the shards alone decide, so records of equal keys share a shard, and ``grown_shard`` differs from
    ``shard`` only where an added shard wins. Existing columns of these names are replaced; repeated rows get a slot each.
    """
    by = [F.col(k) for k in keys]
    placed = records.withColumns({"_shard": rendezvous_shard(by, weights)} | (
        {"_grown": rendezvous_shard(by, {**weights, **added})} if added else {}))
    placed = placed.drop("shard", "grown_shard").withColumnsRenamed({"_shard": "shard", "_grown": "grown_shard"})
    return number_in_shards(placed)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a folder ``shard=N`` for each shard, in files of up to ``rows_per_file`` records in slot order."""
    part = F.floor(F.col("slot") / rows_per_file)
    (sharded.withColumn("_part", part).repartition("shard", "_part").sortWithinPartitions("shard", "slot").drop("_part")
            .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path))

"""Helpers the corpus operators share: stored intermediate tables, text keys and connected groups."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Applications whose workers have this package.
SENT: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder in ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every executor shares")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="shipflow-"))
    return root.rstrip("/")


def send_package(spark: SparkSession) -> None:
    """Send this package to the workers, for functions that refer to its classes or caches by name.

    It goes out once per Spark application, so executors need no install of it.
    """
    application = spark.sparkContext.applicationId
    if application not in SENT:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="shipflow-"), "package")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        SENT.add(application)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then start from files that outlive a lost executor, instead of from the whole
    lineage, and see the same rows however often they read them.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_during(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for as long as the block runs; then the folder that was written for it is removed."""
    spark, path = df.sparkSession, f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def identified(docs: DataFrame) -> DataFrame:
    """Text with ``id`` (a null doc_id comes first) and ``tag``, which tells rows of one doc_id apart by their text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(-2 ** 63)).cast("bigint").alias("id"),
                       F.hash(text).alias("tag"))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, also where ``use`` refers to it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def may_match(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among the values in the only column of ``keys``.

    Filters a large side before a join shuffles it. The keys' hashes mark bits of a map of 2^27 bits, so at
    most 16 MB are broadcast whatever the number of keys. Rows that match always pass; the more keys, the
    more others pass too, and the join that follows drops them.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 27)).cast("bigint")
    split = lambda c: [F.floor(bit(c) / 32768).alias("_bucket"), (bit(c) % 32768).alias("_bit")]
    maps = keys.select(*split(keys.columns[0])).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    # as numbers of 64 bits, since reading one byte for each row of ``df`` takes far longer
    words = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("_map", i * 8 + 1, F.lit(8))), 16, -10).cast("bigint"))
    marked = F.expr("getbit(_words[cast(_bit div 64 as int)], cast(_bit % 64 as int) ^ 56) = 1")  # the first byte is the highest
    return (df.select("*", *split(column)).join(F.broadcast(maps.select("_bucket", words.alias("_words"))), "_bucket")
              .where(marked).drop("_bucket", "_bit", "_words"))


def pieces(texts, limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts, or their bytes, as UTF-8 in runs of about ``limit`` bytes, so array work on them has bounded memory."""
    run, size = [], 0
    for text in texts:
        data = text if isinstance(text, bytes) else b"" if text is None else text.encode("utf-8", "surrogatepass")
        if run and size + len(data) > limit:
            yield run
            run, size = [], 0
        run.append(data)
        size += len(data)
    if run:
        yield run


def connected(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Distributed union-find: the smallest id that each linked id is connected to.

    ``links`` has bigint columns ``a`` and ``b``. Alternating large-star and small-star steps hang
    every id on a smaller neighbour until all hang directly on the smallest id of their component;
    the number of rounds grows with the logarithm of a component's size. Minima are aggregated
    before the shuffle, so an id with millions of neighbours stays spread over tasks.

    Returns ``id`` and ``component`` for every id that occurs in a link between different ids.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        else:
            sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = sides.join(least, "u")
        if large:
            moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return moved.where("a != b").distinct()

    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    for _ in range(max_rounds):
        edges = stored(star(star(edges, True), False), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")

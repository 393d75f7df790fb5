"""Keyed tables written once per landed input and reused by every job that reads them.

The sync jobs' results (the shipments, inventory and hourly tables) feed dozens of analytics jobs.
When the session names a shared checkpoint folder, each is written there once per version of its
landed input (identified by the input files' paths, sizes and modification times) and later
jobs read the stored table instead of re-running the sync. A table is written to a fresh folder
and renamed into place only when complete, so readers never see a partial table. Without a
checkpoint folder the table is simply computed inline.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration()


@lru_cache(maxsize=1)
def code_version() -> str:
    """Digest of this package's source, so a changed job never reuses a table built by older code."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(folder, f), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:16]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Stable digest of the code version and the files under the given paths (names, sizes, times)."""
    jvm, conf = _hadoop(spark)
    parts = [code_version()]
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:24]


def _root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root.rstrip("/") if root else None


def stored_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 sort_by: list[str] | None = None) -> DataFrame:
    """The table ``build()`` stored under the checkpoint folder for this version of ``inputs``."""
    root = _root(spark)
    if root is None:
        return build()
    path = f"{root}/shipflow-tables/{name}-{fingerprint(spark, inputs)}"
    jvm, conf = _hadoop(spark)
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(final, "_SUCCESS")):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        df = build()
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.parquet(tmp)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), final):
            fs.delete(jvm.org.apache.hadoop.fs.Path(tmp), True)
    return spark.read.parquet(path)

"""Tables stored as numbered versions on shared storage.

A version is written to a fresh folder and renamed to ``<root>/v=<version>`` once complete, so
readers never see a half-written table and nothing being read is ever rewritten. Writing a
version that already exists (a replayed batch, which yields the same rows) keeps the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under root, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    import uuid

    spark = df.sparkSession
    path = version_path(root, version)
    fs, final, jvm = _fs(spark, path)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(final, "_SUCCESS")):
        return path
    tmp = f"{root.rstrip('/')}/_tmp-v={version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(tmp)
    fs.mkdirs(final.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), final):
        fs.delete(jvm.org.apache.hadoop.fs.Path(tmp), True)
    return path


def add_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the version after the latest one and read it back.

    For merges that give the same table when rows arrive again. The number does not come from a stream's
    batch, so a stream that starts over with a fresh checkpoint goes on from the stored table.
    """
    version = (latest_version(df.sparkSession, root) or 0) + 1
    write_version(df, root, version)
    return read_version(df.sparkSession, root, version)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    v = latest_version(spark, root) if version is None else version
    return None if v is None else spark.read.parquet(version_path(root, v))

"""A stream of landed sheet exports that publishes a pull only once it is complete.

A pull may land as several files and over several batches. Each batch is staged as it comes. A manifest, written by
whoever lands the files, tells how many rows each file of a pull has; a pull is complete when all of them are there.
The newest complete pull is published, and the tables of the pull before it stay in place until then.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.versioned import add_version, read_version, version_path, versions, write_version

ROW_KEY = ["pulled_at", "src_file", "row_no"]


def sheet_schema(columns: list[str]) -> T.StructType:
    """Source columns of a landed row, then the sheet's cells as text."""
    source = [T.StructField("src_file", T.StringType()), T.StructField("pulled_at", T.TimestampNTZType()), T.StructField("row_no", T.LongType())]
    return T.StructType(source + [T.StructField(c, T.StringType()) for c in columns])


def pull_manifest(rows: DataFrame) -> DataFrame:
    """pulled_at, src_file and n_rows: what has to arrive for the pulls in ``rows`` to be complete."""
    return rows.groupBy("pulled_at", "src_file").agg(F.count_distinct("row_no").alias("n_rows"))


def moment(at: datetime) -> Column:
    """A pull time as a constant without zone, as the tables hold it."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def newest_complete_pull(staged: DataFrame, manifest: DataFrame) -> datetime | None:
    """Time of the newest pull of which every row in the manifest is staged; None if there is none."""
    here = staged.groupBy("pulled_at", "src_file").agg(F.count_distinct("row_no").alias("_here"))
    due = manifest.groupBy("pulled_at", "src_file").agg(F.max("n_rows").alias("n_rows"))
    whole = (due.join(here, ["pulled_at", "src_file"], "left").groupBy("pulled_at")
                .agg(F.min(F.coalesce(F.col("_here") >= F.col("n_rows"), F.lit(False))).alias("whole")))
    return whole.where("whole").agg(F.max("pulled_at")).first()[0]


def read_versions(spark: SparkSession, root: str, chosen: list[int]) -> DataFrame:
    """The chosen versions of a table, with their number in ``v``."""
    return spark.read.option("basePath", root).parquet(*[version_path(root, v) for v in chosen])


def arrived_pulls(spark: SparkSession, staging: str, counts: str, chosen: list[int], manifest: DataFrame) -> list[datetime]:
    """Pulls with at least as many rows in the chosen batches as the manifest asks for, repeated rows included.

    Each batch is counted once and its counts are kept, so the staged rows are not read again for every batch.
    """
    for v in sorted(set(chosen) - set(versions(spark, counts))):
        write_version(read_version(spark, staging, v).groupBy("pulled_at", "src_file").agg(F.count("*").alias("n")), counts, v)
    here = read_versions(spark, counts, chosen).groupBy("pulled_at", "src_file").agg(F.sum("n").alias("_here"))
    due = manifest.groupBy("pulled_at", "src_file").agg(F.max("n_rows").alias("n_rows"))
    whole = due.join(here, ["pulled_at", "src_file"], "left").groupBy("pulled_at").agg(
        F.min(F.coalesce(F.col("_here") >= F.col("n_rows"), F.lit(False))).alias("whole"))
    return [r.pulled_at for r in whole.where("whole").select("pulled_at").collect()]


def apply_batch(spark: SparkSession, batch: DataFrame, manifest_dir: str, root: str, publish: Callable[[DataFrame, str], None]) -> None:
    """Stage a batch, and publish the newest pull that it completes.

    ``refresh_status`` keeps the published pull and the first staged batch with newer rows, so that earlier ones are not
    read again. A file that comes again adds nothing, and neither does a pull older than the published one.
    """
    staging = f"{root}/staged"
    add_version(batch, staging)
    status = read_version(spark, f"{root}/refresh_status")
    done = status.first() if status is not None else None
    chosen = [v for v in versions(spark, staging) if not done or v >= done.first_open]
    staged = read_versions(spark, staging, chosen)
    manifest = spark.read.parquet(manifest_dir)
    if done:
        staged, manifest = (x.where(F.col("pulled_at") > moment(done.pull)) for x in (staged, manifest))
    pull = None
    for at in sorted(arrived_pulls(spark, staging, f"{root}/staged_counts", chosen, manifest), reverse=True):
        pull = pull or newest_complete_pull(*(x.where(F.col("pulled_at") == moment(at)) for x in (staged, manifest)))
    if pull is None:
        return
    publish(staged.where(F.col("pulled_at") == moment(pull)).drop("v").dropDuplicates(ROW_KEY), root)
    newer = staged.where(F.col("pulled_at") > moment(pull)).agg(F.min("v")).first()[0]
    first_open = versions(spark, staging)[-1] + 1 if newer is None else newer
    add_version(spark.range(1).select(moment(pull).alias("pull"), F.lit(first_open).cast("bigint").alias("first_open"),
                                      F.current_timestamp().cast("timestamp_ntz").alias("refreshed_at")), f"{root}/refresh_status")


def start_pull_stream(spark: SparkSession, landing_dir: str, manifest_dir: str, state_root: str, checkpoint_dir: str, schema: T.StructType,
                      publish: Callable[[DataFrame, str], None], available_now: bool = False, interval: str = "1 day",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read ``landing_dir`` as a stream and hand each newest complete pull to ``publish`` with ``state_root``.

    The manifest of a pull has to be in ``manifest_dir`` before the pull's last file lands.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, manifest_dir, state_root, publish)

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

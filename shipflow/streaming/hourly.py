"""Hourly counter polls as a stream: unpivot, profile, upsert by (site, day, hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.intraday import HOUR_COLUMNS, HOURLY_KEY, unpivot_hours
from ..operators.sync import last_in_source_order
from ..sources.versioned import add_version, read_version

HOUR_SHEET_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("pulled_at", T.TimestampNTZType()),
     T.StructField("row_no", T.LongType()), T.StructField("site", T.StringType()),
     T.StructField("day_text", T.StringType()), T.StructField("weekday_text", T.StringType()),
     T.StructField("total_text", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in HOUR_COLUMNS])

STATE_COLUMNS = [*HOURLY_KEY, "cum", "pulled_at", "src_file", "row_no"]


def profile_polls(rows: DataFrame) -> DataFrame:
    """Per poll file: count, mean, std, min, quartiles and max of the unpivoted values."""
    return rows.groupBy("src_file", "site").agg(
        F.count("cum").alias("count"), F.avg("cum").alias("mean"), F.stddev_samp("cum").alias("std"),
        F.min("cum").alias("min"), F.percentile("cum", 0.25).alias("p25"), F.percentile("cum", 0.5).alias("p50"),
        F.percentile("cum", 0.75).alias("p75"), F.max("cum").alias("max"))


def merge_polls(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Stored state plus new rows; the last row in source order wins per key, even with a null value."""
    new = rows.select(*STATE_COLUMNS)
    both = new if state is None else state.select(*STATE_COLUMNS).unionByName(new)
    return last_in_source_order(both, HOURLY_KEY, ["cum"], keep_order=True).select(*STATE_COLUMNS)


def hourly_view(state: DataFrame) -> DataFrame:
    """The hourly table as queries see it."""
    return state.select(*HOURLY_KEY, "cum", F.col("pulled_at").cast("timestamp_ntz").alias("updated_at"))


def apply_batch(spark: SparkSession, batch: DataFrame, table_dir: str, profile_dir: str, status_dir: str) -> None:
    rows = unpivot_hours(batch)
    stored = add_version(merge_polls(read_version(spark, table_dir), rows), table_dir)
    add_version(profile_polls(rows), profile_dir)
    status = stored.groupBy("site").agg(F.max("pulled_at").alias("last_ingested_at"))
    add_version(status, status_dir)


def start_hourly_stream(spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str,
                        available_now: bool = False, interval: str = "1 hour",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the hourly upsert stream over landed poll files (Parquet with the hour sheet columns).

    New polls are picked up every ``interval`` (or all available ones, then stop). Progress is kept
    in ``checkpoint_dir``, so a restart neither loses nor re-applies polls.
    """
    reader = spark.readStream.schema(HOUR_SHEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    polls = reader.parquet(landing_dir)
    table_dir, profile_dir, status_dir = (f"{state_root}/hourly", f"{state_root}/hourly_profile",
                                          f"{state_root}/hourly_status")

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, table_dir, profile_dir, status_dir)

    writer = polls.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def hourly_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    state = read_version(spark, f"{state_root}/hourly")
    return None if state is None else hourly_view(state)

"""Landed shipment pulls merged one batch at a time into a stored table (no deletes).

Each batch of newly landed files is upserted by key into the stored table, the row last in source
order winning; the stored rows keep their source order, so a replayed or late pull changes nothing
and a restart resumes from the first file not yet applied (progress is in the checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import sync
from ..sources.versioned import add_version, read_version
from .snapshots import SHIP_ROWS_SCHEMA


def apply_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    state = read_version(spark, table_dir)
    if state is None:
        merged = sync.last_shipments(sync.parse_shipment_cells(batch), keep_order=True)
    else:
        merged = sync.upsert_into(state, batch)
    add_version(merged.select(*sync.SHIPMENT_COLUMNS, *sync.ORDER_COLS), table_dir)


def start_upsert_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = False, interval: str = "1 day",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(SHIP_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                apply_batch(spark, batch, table_dir)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def upserted_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    state = read_version(spark, table_dir)
    return None if state is None else state.select(*sync.SHIPMENT_COLUMNS)

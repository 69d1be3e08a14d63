"""Continuous ingest of fetched station files with Structured Streaming.

A file stream over a drop folder of station_text files (Parquet) feeds
``foreachBatch``; each micro-batch is merged into the versioned store of
stationclimate.plans.incremental, whose processed-files ledger makes a
replayed batch a no-op. The stream's own checkpoint records which files were
offered, so a restarted query resumes where it stopped. The state is the
stored table itself: no per-station state is kept in memory, and a busy
station's lines are spread over tasks like any other's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationclimate.plans.incremental import IncrementalStationLoad
from stationclimate.schema import STATION_TEXT


def start_station_ingest(
    spark: SparkSession,
    drop_folder: str,
    store: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the folder is drained."""
    loader = IncrementalStationLoad(spark, store)
    reader = spark.readStream.schema(STATION_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(drop_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        loader.run(batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_records(spark: SparkSession, store: str) -> DataFrame:
    """The current records table the stream maintains."""
    return IncrementalStationLoad(spark, store).records()

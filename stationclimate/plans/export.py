"""Export current records as clean CSV, one file per station, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationclimate.sources.clean_csv import read_written_csv, typed_clean_csv, write_clean_csv


def export_clean_csv(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the records, one CSV per station, and return them as read back."""
    write_clean_csv(records, path, key="station")
    return typed_clean_csv(read_written_csv(spark, path))

"""Build the four normalised tables from current records and the station registry.

Keys are computed from the data, never from insertion order, so separate
runs of the builders agree and every reference resolves:

* ``location_id`` is the rank of the registry row's file name (1, 2, ...),
  computed with a range partitioning and per-partition offsets, so no task
  sees the whole registry;
* ``date_id`` is ``year * 100 + month`` (years have 4 digits, months 1-2);
* ``metric_id`` and ``observation_id`` are ``location_id * 1_000_000 + date_id``,
  one per (station, year, month).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationclimate.functions.calendar import date_key, season
from stationclimate.schema import MEASURE_NAMES, VALUE_COLUMNS

# date_id = year * 100 + month stays below this for 4-digit years.
DATE_KEY_SPAN = 1_000_000


class RegistryError(ValueError):
    """Raised when station names are NULL or repeated."""


def rank_rows(df: DataFrame, key: str, name: str = "rank") -> DataFrame:
    """Add the 1-based rank of a unique, non-NULL ``key`` as a bigint column.

    The rows are range-partitioned on the key and persisted, so the count of
    each partition and its rows are read from the same copy; each
    partition's row count gives its offset. Only the per-partition counts,
    one row per partition, are ever combined in one place. Ranks depend on
    the keys alone, so a recomputed partition gives the same ranks.
    """
    ranged = (
        df.repartitionByRange(key)
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(key))
    # One offset per partition: a bounded table.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_offset")
    )


def check_registry(registry: DataFrame) -> None:
    """Fail when a station name is NULL or shared by two registry rows."""
    bad = (
        registry.groupBy("name")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("name").isNull() | (F.col("c") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        shown = ", ".join(repr(r["name"]) for r in bad)
        raise RegistryError(f"station names must be unique and not NULL; offending: {shown}")


def ranked_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with their location_id."""
    return rank_rows(registry, "file_name", "location_id")


def build_locations(registry: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """One keyed row per registry row, name and coordinates as given."""
    check_registry(registry)
    ranked = ranked if ranked is not None else ranked_registry(registry)
    return ranked.select("location_id", "name", "latitude", "longitude", "elevation_m")


def loaded_records(records: DataFrame, ranked: DataFrame) -> DataFrame:
    """Current records of registered stations, with location_id and the computed keys.

    The registry side is one row per station; the planner broadcasts it when
    its measured size allows and shuffles both sides otherwise.
    """
    ids = ranked.select(F.col("file_name").alias("station"), "location_id")
    date_id = date_key(F.col("year"), F.col("month"))
    return records.join(ids, "station").select(
        "*",
        date_id.alias("date_id"),
        (F.col("location_id") * DATE_KEY_SPAN + date_id).alias("metric_id"),
    )


def unregistered_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Current records whose station file has no registry row."""
    names = registry.select(F.col("file_name").alias("station"))
    return records.join(names, "station", "left_anti")


def build_date_time(loaded: DataFrame) -> DataFrame:
    """One keyed row per distinct (year, month) of the loaded records, with its season."""
    return (
        loaded.select("year", "month").distinct()
        .select(date_key(F.col("year"), F.col("month")).alias("date_id"), "year", "month",
                season(F.col("month")).alias("season"))
    )


def build_weather_metrics(loaded: DataFrame) -> DataFrame:
    """One keyed measurement row per loaded record, flags as 0/1 integers."""
    cols = [F.col(c) if c in MEASURE_NAMES else F.col(c).cast("int").alias(c) for c in VALUE_COLUMNS]
    return loaded.select("metric_id", *cols)


def build_observations(loaded: DataFrame) -> DataFrame:
    """One row per loaded record linking its station, month and measurement row."""
    return loaded.select(
        F.col("metric_id").alias("observation_id"), "location_id", "date_id", "metric_id"
    )


def build_tables(spark: SparkSession, records: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """All four tables as DataFrames over one ranked registry."""
    check_registry(registry)
    ranked = ranked_registry(registry)
    loaded = loaded_records(records, ranked)
    return {
        "locations": build_locations(registry, ranked),
        "date_time": build_date_time(loaded),
        "weather_metrics": build_weather_metrics(loaded),
        "observations": build_observations(loaded),
    }


__all__ = [
    "rank_rows", "check_registry", "ranked_registry", "build_locations", "loaded_records",
    "unregistered_records", "build_date_time", "build_weather_metrics", "build_observations",
    "build_tables", "RegistryError",
]

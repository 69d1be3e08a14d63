"""Parquet tables of a station data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationclimate.schema import INPUT_TABLES, NORMALISED_TABLES


class TablesNotLoaded(RuntimeError):
    """Raised when the stored station tables were never written."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table (station_text, station_registry, ...) under ``root``.

    The schema is declared, so only the listed columns are read and a filter
    or projection reaches the Parquet scan.
    """
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_level(spark: SparkSession, root: str, name: str) -> bool:
    """True when the folder holds ``<name>=<value>`` subfolders."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{name}=") for st in fs.listStatus(path))


def open_station_tables(
    spark: SparkSession, root: str, names: dict[str, str] | None = None, views: bool = True
) -> dict[str, DataFrame]:
    """Open the four normalised tables stored under ``root`` for querying.

    A table is looked up as ``<root>/<stored name>.parquet`` or as a plain
    folder ``<root>/<stored name>``; ``names`` maps locations, date_time,
    weather_metrics and observations to their stored names when these differ
    (the archive export calls them legacy_locations, ..., legacy_metrics,
    legacy_observations). Each is registered as a temporary view under its
    model name, so plain SQL can join them. Raises TablesNotLoaded, naming
    every missing table, when any was never written.
    """
    names = names or {}
    found: dict[str, DataFrame] = {}
    missing = []
    for name, schema in NORMALISED_TABLES.items():
        stored = names.get(name, name)
        candidates = [table_path(root, stored), f"{root.rstrip('/')}/{stored}"]
        path = next((p for p in candidates if path_exists(spark, p)), None)
        if path is None:
            missing.append(stored)
            continue
        found[name] = spark.read.schema(schema).parquet(path)
    if missing:
        raise TablesNotLoaded(
            f"station tables not found under {root}: {', '.join(missing)}; "
            "run the loader (load_station_tables) first"
        )
    if views:
        for name, df in found.items():
            df.createOrReplaceTempView(name)
    return found

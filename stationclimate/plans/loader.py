"""The loader job: full refresh of the four normalised tables.

Steps, in order, none of which writes before every check has passed:

1. Station names in the registry must be unique and not NULL.
2. Current records are matched to registry rows by file name; records of
   unregistered station files are set apart (quarantined), not dropped.
3. The four tables are built with computed keys and checked against every
   primary-key, not-null, unique and foreign-key rule.
4. Only then are the quarantine and the four tables written, each replacing
   its previous content in full.
5. A load report gives the observation count, the calendar's year range and
   the three latest records.

The current records are persisted once, so the three tables derived from
them, their checks and the quarantine read one copy instead of re-parsing
the raw text each time; the written tables are the durable result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.functions.calendar import season
from stationclimate.operators import archive, integrity, normalise
from stationclimate.operators.csv_cells import station_of_export
from stationclimate.schema import MEASURE_NAMES, NORMALISED_TABLES, VALUE_COLUMNS
from stationclimate.session import written
from stationclimate.sources.clean_csv import read_clean_csv, typed_clean_csv
from stationclimate.sources.tables import open_station_tables


# Rows are sorted within each written file on these keys, so Parquet min/max
# statistics let a filter on them skip files.
SORT_KEYS = {
    "locations": ["location_id"],
    "date_time": ["date_id"],
    "weather_metrics": ["metric_id"],
    "observations": ["location_id", "date_id"],
}


class ConstraintViolation(RuntimeError):
    """Raised when built tables break a declared rule; nothing is written."""


@dataclass
class LoadReport:
    n_observations: int
    min_year: int | None
    max_year: int | None
    latest: list[tuple]

    def __str__(self) -> str:
        lines = [f"{self.n_observations} monthly observations stored ({self.min_year} to {self.max_year})",
                 "Latest months:"]
        lines += [f"  {row}" for row in self.latest]
        return "\n".join(lines)


def _violations(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    report = integrity.check_constraints(tables).where(F.col("n_violations") > 0)
    return [(r["table_name"], r["rule"], r["n_violations"]) for r in report.collect()]


def write_station_tables(
    spark: SparkSession, records: DataFrame, registry: DataFrame, out_root: str
) -> LoadReport:
    """Rebuild ``<out_root>/{locations,date_time,weather_metrics,observations}`` in full.

    Records of unregistered station files go to ``<out_root>/quarantine``.
    Raises RegistryError or ConstraintViolation, writing nothing, when a rule
    breaks.
    """
    normalise.check_registry(registry)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = normalise.ranked_registry(registry)
    loaded = normalise.loaded_records(records, ranked).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {
        "locations": normalise.build_locations(registry, ranked),
        "date_time": normalise.build_date_time(loaded),
        "weather_metrics": normalise.build_weather_metrics(loaded),
        "observations": normalise.build_observations(loaded),
    }
    broken = _violations(tables)
    if broken:
        raise ConstraintViolation(f"load refused, nothing written: {broken}")

    root = out_root.rstrip("/")
    normalise.unregistered_records(records, registry).write.mode("overwrite").parquet(f"{root}/quarantine")
    for name, df in tables.items():
        (
            df.select(*NORMALISED_TABLES[name].fieldNames())
            .sortWithinPartitions(*SORT_KEYS[name])
            .write.mode("overwrite")
            .parquet(f"{root}/{name}")
        )

    stored = open_station_tables(spark, root, views=False)
    summary = archive.load_summary(stored).first()
    latest = archive.latest_observations(stored, 3).collect()
    return LoadReport(
        n_observations=summary["n_observations"] or 0,
        min_year=summary["min_year"],
        max_year=summary["max_year"],
        latest=[tuple(r) for r in latest],
    )


def joined_back(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored tables joined into one row per observation with name and season."""
    wide = archive.observations_wide(tables)
    names = tables["locations"].select("location_id", "name")
    return wide.join(names, "location_id").select(
        "name", "year", "month", F.coalesce("season", season(F.col("month"))).alias("season"),
        *[F.col(c) if c in MEASURE_NAMES else F.col(c).cast("int").alias(c) for c in VALUE_COLUMNS],
    )


def load_station_tables(
    spark: SparkSession, records: DataFrame, registry: DataFrame, out_root: str
) -> tuple[DataFrame, LoadReport]:
    """Run the full refresh and return the written tables joined back, with the report."""
    report = write_station_tables(spark, records, registry, out_root)
    return joined_back(open_station_tables(spark, out_root, views=False)), report


def load_csv_exports(spark: SparkSession, path: str, out_root: str) -> tuple[DataFrame, LoadReport]:
    """Load a folder of clean CSV exports into the four tables, replacing them in full.

    A station is named by its file, up to ``_clean.csv``, and has no coordinates.
    Raises ConstraintViolation, writing nothing, when two rows share a station
    and month. Returns the written tables joined back, with the report.
    """
    cells = read_clean_csv(spark, path)
    records = typed_clean_csv(cells.withColumn("station", station_of_export(F.col("csv_file"))))
    records = written(records, "csv-records")
    stations = records.select(
        F.col("station").alias("file_name"), F.col("station").alias("name"),
        *[F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude", "elevation_m")]).distinct()
    return load_station_tables(spark, records, stations, out_root)

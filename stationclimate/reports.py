"""Ready-made reports over a station data folder.

Each function takes a SparkSession and the folder holding the station tables
(``station_text``, ``station_registry``, ``monthly_csv`` and the four
``legacy_`` archive tables, one Parquet dataset each) and returns a lazy
DataFrame. They are thin: read the inputs with declared schemas, call the
operators, name the output columns.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationclimate.operators import (
    archive,
    climate,
    combined,
    csv_cells,
    current,
    droughts,
    extremes,
    integrity,
    neighbours,
    normalise,
    parsing,
    revisions,
    trend_test,
)
from stationclimate.plans import charts, export, loader, repair, sql_suite
from stationclimate.schema import LEGACY_NAMES
from stationclimate.session import run_folder
from stationclimate.sources import tables as tables_source
from stationclimate.sources.tables import read_table

_log = logging.getLogger("stationclimate")

# Default parameters of the parameterised reports.
RAINFALL_TREND_YEAR = 1990
LOOKUP_HINT = ""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_text")


def records(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly records of every fetched station file."""
    return current.current_monthly_records(_lines(spark, root))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_registry")


def _csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monthly_csv")


def archive_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The archive export's four tables, keyed by their names without the prefix."""
    return {key: read_table(spark, root, name) for key, name in LEGACY_NAMES.items()}


# Raw text, parsing and fetch bookkeeping.

def scan_station_text(spark: SparkSession, root: str) -> DataFrame:
    return parsing.scan_station_text(_lines(spark, root))


def parse_station_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = parsing.parse_station_rows(_lines(spark, root), distinct=True)
    return rows.drop("fetched_at")


def decode_measures(spark: SparkSession, root: str) -> DataFrame:
    rows = parsing.parsed_records(_lines(spark, root), distinct=True)
    return rows.select(*parsing.DECODED_COLUMNS)


def parse_summary(spark: SparkSession, root: str) -> DataFrame:
    return parsing.parse_summary(parsing.parsed_records(_lines(spark, root), distinct=True))


def current_monthly_records(spark: SparkSession, root: str) -> DataFrame:
    return records(spark, root)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rejected lines, written to a quarantine folder of their own and read back."""
    rejected = parsing.rejected_lines(current.latest_fetch_lines(_lines(spark, root)))
    quarantine = run_folder(spark, "rejected-lines")
    rejected.write.parquet(quarantine)
    return spark.read.schema(rejected.schema).parquet(quarantine)


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return current.repeated_deliveries(_lines(spark, root))


def unregistered_station_files(spark: SparkSession, root: str) -> DataFrame:
    return current.unregistered_station_files(_lines(spark, root), _registry(spark, root))


def month_revisions(spark: SparkSession, root: str) -> DataFrame:
    return current.month_revisions(parsing.parsed_records(_lines(spark, root)))


def provisional_months(spark: SparkSession, root: str) -> DataFrame:
    return current.provisional_months(_lines(spark, root))


def registry_header_check(spark: SparkSession, root: str) -> DataFrame:
    return current.registry_header_check(_lines(spark, root), _registry(spark, root))


def revision_summary_by_fetch(spark: SparkSession, root: str) -> DataFrame:
    return revisions.revision_summary_by_fetch(_lines(spark, root))


def record_history(spark: SparkSession, root: str) -> DataFrame:
    return revisions.record_history(_lines(spark, root))


def station_freshness(spark: SparkSession, root: str) -> DataFrame:
    return current.station_freshness(_lines(spark, root))


# Per-station climate.

def derive_season(spark: SparkSession, root: str) -> DataFrame:
    return climate.derive_season(records(spark, root))


def rainfall_trend(spark: SparkSession, root: str, year: int = RAINFALL_TREND_YEAR) -> DataFrame:
    return climate.rainfall_trend(records(spark, root), year)


def avg_temp_by_month(spark: SparkSession, root: str) -> DataFrame:
    return climate.avg_temp_by_month(records(spark, root))


def rainfall_by_season(spark: SparkSession, root: str) -> DataFrame:
    return climate.rainfall_by_season(records(spark, root))


def sunshine_norms(spark: SparkSession, root: str) -> DataFrame:
    return climate.sunshine_norms(records(spark, root))


def classify_sunshine(spark: SparkSession, root: str) -> DataFrame:
    return climate.classify_sunshine(records(spark, root))


def sunny_vs_cloudy(spark: SparkSession, root: str) -> DataFrame:
    return climate.sunny_vs_cloudy(records(spark, root))


def decade_trends(spark: SparkSession, root: str) -> DataFrame:
    return climate.decade_trends(records(spark, root))


def monthly_rainfall_profile(spark: SparkSession, root: str) -> DataFrame:
    return climate.monthly_rainfall_profile(records(spark, root))


def annual_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return climate.annual_temperature_trend(records(spark, root))


def decade_tmax_bands(spark: SparkSession, root: str) -> DataFrame:
    return climate.decade_tmax_bands(records(spark, root))


def decade_warming(spark: SparkSession, root: str) -> DataFrame:
    return climate.decade_warming(records(spark, root))


def sunshine_record_start(spark: SparkSession, root: str) -> DataFrame:
    return climate.sunshine_record_start(records(spark, root))


def warming_leaderboard(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return climate.warming_leaderboard(records(spark, root), n)


def station_climate_summary(spark: SparkSession, root: str) -> DataFrame:
    return climate.station_climate_summary(records(spark, root))


def data_quality_by_station(spark: SparkSession, root: str) -> DataFrame:
    return climate.data_quality_by_station(records(spark, root))


def stations_reporting_by_year(spark: SparkSession, root: str) -> DataFrame:
    return climate.stations_reporting_by_year(records(spark, root))


def station_month_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return climate.station_month_anomalies(records(spark, root))


def station_record_gaps(spark: SparkSession, root: str) -> DataFrame:
    return climate.station_record_gaps(records(spark, root))


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return climate.station_catalog(records(spark, root), _registry(spark, root))


def hottest_months(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return extremes.hottest_months(records(spark, root), n)


def coldest_months(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return extremes.coldest_months(records(spark, root), n)


def wettest_months(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return extremes.wettest_months(records(spark, root), n)


def driest_months(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return extremes.driest_months(records(spark, root), n)


def drought_index(spark: SparkSession, root: str) -> DataFrame:
    return droughts.drought_index(records(spark, root))


def drought_events(spark: SparkSession, root: str) -> DataFrame:
    return droughts.drought_events(drought_index(spark, root))


def temperature_trend_test(spark: SparkSession, root: str) -> DataFrame:
    return trend_test.temperature_trend_test(records(spark, root))


# Temperatures against the nearest stations.

def neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.neighbour_check(records(spark, root), _registry(spark, root))


def complete_temperature_series(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.complete_temperature_series(records(spark, root), _registry(spark, root))


def station_breaks(spark: SparkSession, root: str) -> DataFrame:
    return neighbours.station_breaks(neighbours.judged_readings(records(spark, root), _registry(spark, root)))


# The whole network pooled.

def network_decade_trends(spark: SparkSession, root: str) -> DataFrame:
    return climate.decade_trends(records(spark, root), by_station=False)


def network_annual_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return climate.annual_temperature_trend(records(spark, root), by_station=False)


def network_rainfall_by_season(spark: SparkSession, root: str) -> DataFrame:
    return climate.rainfall_by_season(records(spark, root), by_station=False)


def network_avg_temp_by_month(spark: SparkSession, root: str) -> DataFrame:
    return climate.avg_temp_by_month(records(spark, root), by_station=False)


def network_sunny_vs_cloudy(spark: SparkSession, root: str) -> DataFrame:
    return climate.sunny_vs_cloudy(records(spark, root), by_station=False)


def network_hottest_months(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return extremes.hottest_months(records(spark, root), n, by_station=False)


def network_coldest_months(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return extremes.coldest_months(records(spark, root), n, by_station=False)


def network_wettest_months(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return extremes.wettest_months(records(spark, root), n, by_station=False)


def network_driest_months(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return extremes.driest_months(records(spark, root), n, by_station=False)


# Clean CSV exports.

def normalise_flags(spark: SparkSession, root: str) -> DataFrame:
    return csv_cells.normalise_flags(_csv(spark, root))


def nan_to_null(spark: SparkSession, root: str) -> DataFrame:
    return csv_cells.nan_to_null(_csv(spark, root))


def csv_flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return csv_cells.csv_flag_anomalies(_csv(spark, root))


# The archive export.

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_constraints(archive_tables(spark, root), names=LEGACY_NAMES)


def observations_wide(spark: SparkSession, root: str) -> DataFrame:
    return archive.observations_wide(archive_tables(spark, root))


def station_observations(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    return archive.station_observations(archive_tables(spark, root), name)


def station_lookup(spark: SparkSession, root: str, hint: str = LOOKUP_HINT) -> DataFrame:
    return archive.station_lookup(read_table(spark, root, "legacy_locations"), hint)


def station_list(spark: SparkSession, root: str) -> DataFrame:
    return archive.station_list(read_table(spark, root, "legacy_locations"))


def recent_weather(spark: SparkSession, root: str, hint: str = LOOKUP_HINT, n: int = 6) -> DataFrame:
    return archive.recent_weather(archive_tables(spark, root), hint, n)


def latest_observations(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return archive.latest_observations(archive_tables(spark, root), n)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return archive.load_summary(archive_tables(spark, root))


def legacy_decade_trends(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_decade_trends(archive_tables(spark, root))


def combined_station_history(spark: SparkSession, root: str) -> DataFrame:
    exports = csv_cells.import_clean_csv(_csv(spark, root))
    return combined.combined_station_history(records(spark, root), exports, archive_tables(spark, root))


# The normalised tables built from current records.

def _loaded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    registry = _registry(spark, root)
    ranked = normalise.ranked_registry(registry)
    return normalise.loaded_records(records(spark, root), ranked), ranked


def build_locations(spark: SparkSession, root: str) -> DataFrame:
    return normalise.build_locations(_registry(spark, root))


def build_date_time(spark: SparkSession, root: str) -> DataFrame:
    loaded, _ = _loaded(spark, root)
    return normalise.build_date_time(loaded)


def build_weather_metrics(spark: SparkSession, root: str) -> DataFrame:
    loaded, _ = _loaded(spark, root)
    return normalise.build_weather_metrics(loaded)


def build_observations(spark: SparkSession, root: str) -> DataFrame:
    loaded, _ = _loaded(spark, root)
    return normalise.build_observations(loaded)


# Jobs that write: each call takes a fresh folder under the session's
# checkpoint root and returns a DataFrame over what it wrote.

def load_station_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the four tables from current records; returns them joined back."""
    out = run_folder(spark, "station-tables")
    joined, report = loader.load_station_tables(spark, records(spark, root), _registry(spark, root), out)
    _log.info("station tables written to %s\n%s", out, report)
    return joined


def repair_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive's tables repaired into a fresh folder; returns the removed rows with their reasons."""
    return repair.repair_archive(archive_tables(spark, root), run_folder(spark, "repaired-archive"), LEGACY_NAMES)


def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Current records written as one CSV per station, then read back."""
    return export.export_clean_csv(spark, records(spark, root), run_folder(spark, "clean-csv"))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """The three chart series stacked into one table."""
    return charts.long_form(charts.chart_series(records(spark, root)))


def open_station_tables(spark: SparkSession, root: str) -> DataFrame:
    """Open the archive's four tables as views; one row per table with its row count."""
    tables = tables_source.open_station_tables(spark, root, names=LEGACY_NAMES)
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.lit(LEGACY_NAMES[name]).alias("stored_as"), "n_rows")
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def analysis_sql_suite(spark: SparkSession, root: str) -> DataFrame:
    """The standard analyses run as plain SQL over the archive's four tables."""
    tables_source.open_station_tables(spark, root, names=LEGACY_NAMES)
    return sql_suite.stacked(sql_suite.run_analysis_sql(spark))

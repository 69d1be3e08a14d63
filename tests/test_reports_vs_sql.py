"""Every report with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from stationclimate import reports
from stationclimate.operators import archive, climate, csv_cells, current, extremes, integrity, parsing, revisions
from stationclimate.sources.tables import read_table

CASES = {
    "derive_season": (reports.derive_season, climate.DERIVE_SEASON_SQL),
    "rainfall_trend": (reports.rainfall_trend, climate.RAINFALL_TREND_SQL),
    "avg_temp_by_month": (reports.avg_temp_by_month, climate.AVG_TEMP_BY_MONTH_SQL),
    "rainfall_by_season": (reports.rainfall_by_season, climate.RAINFALL_BY_SEASON_SQL),
    "sunshine_norms": (reports.sunshine_norms, climate.SUNSHINE_NORMS_SQL),
    "classify_sunshine": (reports.classify_sunshine, climate.CLASSIFY_SUNSHINE_SQL),
    "sunny_vs_cloudy": (reports.sunny_vs_cloudy, climate.SUNNY_VS_CLOUDY_SQL),
    "decade_trends": (reports.decade_trends, climate.DECADE_TRENDS_SQL),
    "monthly_rainfall_profile": (reports.monthly_rainfall_profile, climate.MONTHLY_RAINFALL_PROFILE_SQL),
    "annual_temperature_trend": (reports.annual_temperature_trend, climate.ANNUAL_TEMPERATURE_TREND_SQL),
    "decade_tmax_bands": (reports.decade_tmax_bands, climate.DECADE_TMAX_BANDS_SQL),
    "scan_station_text": (reports.scan_station_text, parsing.SCAN_STATION_TEXT_SQL),
    "parse_station_rows": (reports.parse_station_rows, parsing.PARSE_STATION_ROWS_SQL),
    "decode_measures": (reports.decode_measures, parsing.DECODE_MEASURES_SQL),
    "parse_summary": (reports.parse_summary, parsing.PARSE_SUMMARY_SQL),
    "current_monthly_records": (reports.current_monthly_records, current.CURRENT_MONTHLY_RECORDS_SQL),
    "rejected_lines": (reports.rejected_lines, parsing.REJECTED_LINES_SQL),
    "repeated_deliveries": (reports.repeated_deliveries, current.REPEATED_DELIVERIES_SQL),
    "unregistered_station_files": (reports.unregistered_station_files, current.UNREGISTERED_STATION_FILES_SQL),
    "month_revisions": (reports.month_revisions, current.MONTH_REVISIONS_SQL),
    "check_constraints": (reports.check_constraints, integrity.CHECK_CONSTRAINTS_SQL),
    "observations_wide": (reports.observations_wide, archive.OBSERVATIONS_WIDE_SQL),
    "station_observations": (reports.station_observations, archive.STATION_OBSERVATIONS_SQL),
    "station_lookup": (reports.station_lookup, archive.STATION_LOOKUP_SQL),
    "station_list": (reports.station_list, archive.STATION_LIST_SQL),
    "recent_weather": (reports.recent_weather, archive.RECENT_WEATHER_SQL),
    "latest_observations": (reports.latest_observations, archive.LATEST_OBSERVATIONS_SQL),
    "load_summary": (reports.load_summary, archive.LOAD_SUMMARY_SQL),
    "legacy_decade_trends": (reports.legacy_decade_trends, archive.LEGACY_DECADE_TRENDS_SQL),
    "network_decade_trends": (reports.network_decade_trends, climate.NETWORK_DECADE_TRENDS_SQL),
    "network_annual_temperature_trend": (reports.network_annual_temperature_trend,
                                         climate.NETWORK_ANNUAL_TEMPERATURE_TREND_SQL),
    "network_hottest_months": (reports.network_hottest_months, extremes.NETWORK_HOTTEST_MONTHS_SQL),
    "network_rainfall_by_season": (reports.network_rainfall_by_season, climate.NETWORK_RAINFALL_BY_SEASON_SQL),
    "network_avg_temp_by_month": (reports.network_avg_temp_by_month, climate.NETWORK_AVG_TEMP_BY_MONTH_SQL),
    "station_catalog": (reports.station_catalog, climate.STATION_CATALOG_SQL),
    "csv_flag_anomalies": (reports.csv_flag_anomalies, csv_cells.CSV_FLAG_ANOMALIES_SQL),
    "network_coldest_months": (reports.network_coldest_months, extremes.NETWORK_COLDEST_MONTHS_SQL),
    "network_wettest_months": (reports.network_wettest_months, extremes.NETWORK_WETTEST_MONTHS_SQL),
    "network_driest_months": (reports.network_driest_months, extremes.NETWORK_DRIEST_MONTHS_SQL),
    "network_sunny_vs_cloudy": (reports.network_sunny_vs_cloudy, climate.NETWORK_SUNNY_VS_CLOUDY_SQL),
    "station_freshness": (reports.station_freshness, current.STATION_FRESHNESS_SQL),
    "hottest_months": (reports.hottest_months, extremes.HOTTEST_MONTHS_SQL),
    "coldest_months": (reports.coldest_months, extremes.COLDEST_MONTHS_SQL),
    "wettest_months": (reports.wettest_months, extremes.WETTEST_MONTHS_SQL),
    "driest_months": (reports.driest_months, extremes.DRIEST_MONTHS_SQL),
    "decade_warming": (reports.decade_warming, climate.DECADE_WARMING_SQL),
    "sunshine_record_start": (reports.sunshine_record_start, climate.SUNSHINE_RECORD_START_SQL),
    "warming_leaderboard": (reports.warming_leaderboard, climate.WARMING_LEADERBOARD_SQL),
    "station_climate_summary": (reports.station_climate_summary, climate.STATION_CLIMATE_SUMMARY_SQL),
    "data_quality_by_station": (reports.data_quality_by_station, climate.DATA_QUALITY_BY_STATION_SQL),
    "stations_reporting_by_year": (reports.stations_reporting_by_year, climate.STATIONS_REPORTING_BY_YEAR_SQL),
    "import_clean_csv": (lambda spark, root: csv_cells.import_clean_csv(read_table(spark, root, "monthly_csv")),
                         csv_cells.IMPORT_CLEAN_CSV_SQL),
    "normalise_flags": (reports.normalise_flags, csv_cells.NORMALISE_FLAGS_SQL),
    "nan_to_null": (reports.nan_to_null, csv_cells.NAN_TO_NULL_SQL),
    "station_month_anomalies": (reports.station_month_anomalies, climate.STATION_MONTH_ANOMALIES_SQL),
    "station_record_gaps": (reports.station_record_gaps, climate.STATION_RECORD_GAPS_SQL),
    "provisional_months": (reports.provisional_months, current.PROVISIONAL_MONTHS_SQL),
    "registry_header_check": (reports.registry_header_check, current.REGISTRY_HEADER_CHECK_SQL),
    "record_history": (reports.record_history, revisions.RECORD_HISTORY_SQL),
    "revision_summary_by_fetch": (reports.revision_summary_by_fetch, revisions.REVISION_SUMMARY_BY_FETCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    report, sql = CASES[name]
    assert_same(report(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    report, sql = CASES[name]
    assert_same(report(spark, odd), odd, sql)

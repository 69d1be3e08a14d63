"""Worked results for one small made-up station file, per station and pooled."""

from __future__ import annotations

import datetime as dt

import pytest

from stationclimate.operators import climate, current, extremes, parsing
from station_rows import TESTVILLE, file_rows, lines_frame, station_lines


@pytest.fixture(scope="module")
def records(spark):
    return current.current_monthly_records(station_lines(spark)).drop("source", "fetched_at").cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_seven_records_parse(spark, records):
    assert records.count() == 7
    summary = parsing.parse_summary(parsing.parsed_records(station_lines(spark), distinct=True)).first()
    assert (summary["n_records"], summary["first_year"], summary["last_year"]) == (7, 1928, 1930)


def test_rainfall_trend(records):
    assert rows(climate.rainfall_trend(records, 1929), "month", "rain_mm") == [(1, 10.5), (7, None)]
    assert climate.rainfall_trend(records, 1800).count() == 0


def test_avg_temp_by_month(records):
    assert rows(climate.avg_temp_by_month(records), "month", "avg_tmax_c", "avg_tmin_c") == [
        (1, 6.0, -0.8), (4, None, 4.0), (7, 24.0, 12.5), (10, 15.0, 7.0), (12, 6.0, -1.5)]


def test_rainfall_by_season(records):
    got = rows(climate.rainfall_by_season(records), "season", "total_rain_mm_all_years", "avg_rain_mm_per_month")
    assert got == sorted([("Winter", 131.0, 43.7), ("Autumn", 120.0, 120.0), ("Summer", 30.0, 30.0),
                          ("Spring", 0.5, 0.5)])


def test_sunshine(records):
    assert rows(climate.sunshine_norms(records), "month", "avg_sun") == [(1, 60.0), (7, 200.0), (10, 90.0)]
    assert rows(climate.sunny_vs_cloudy(records), "classification", "n_months") == [
        ("Cloudier than average", 1), ("Sunnier than average", 4)]


def test_decades(records):
    assert rows(climate.decade_trends(records), "decade", "avg_tmax_c", "avg_tmin_c", "avg_rain_mm") == [
        (1920, 11.3, 3.0, 25.3), (1930, 15.7, 6.0, 57.8)]
    bands = rows(climate.decade_tmax_bands(records), "decade", "label", "avg_tmax_c", "band")
    assert [(d, lab, b) for d, lab, _, b in bands] == [(1920, "1920s", "cool"), (1930, "1930s", "warm")]
    assert bands[0][2] == pytest.approx(34 / 3) and bands[1][2] == pytest.approx(47 / 3)
    warm = climate.decade_warming(records).first()
    assert (warm["first_decade"], warm["last_decade"], warm["delta_tmax_c"], warm["delta_tmin_c"]) == (
        1920, 1930, 4.4, 3.0)


def test_profile_and_trend(records):
    assert rows(climate.monthly_rainfall_profile(records), "month", "month_name", "avg_rain_mm") == [
        (1, "Jan", 45.5), (4, "Apr", 0.5), (7, "Jul", 30.0), (10, "Oct", 120.0), (12, "Dec", 40.0)]
    assert climate.annual_temperature_trend(records).count() == 0


def test_extremes(records):
    assert rows(extremes.hottest_months(records, 3), "year", "month", "tmax_c", "rank") == [
        (1929, 7, 24.0, 1), (1930, 7, 24.0, 2), (1930, 10, 15.0, 3)]
    assert rows(extremes.coldest_months(records, 2), "year", "month", "air_frost_days", "rank") == [
        (1928, 12, 14.0, 2), (1929, 1, 20.0, 1)]
    assert rows(extremes.wettest_months(records, 1), "year", "month", "rain_mm") == [(1930, 10, 120.0)]
    assert rows(extremes.driest_months(records, 1), "year", "month", "rain_mm") == [(1930, 4, 0.5)]
    assert rows(climate.sunshine_record_start(records), "first_year") == [(1929,)]


def test_pooled_equals_per_station_for_one_station(records):
    per = rows(climate.decade_trends(records), "decade", "avg_tmax_c", "avg_tmin_c", "avg_rain_mm")
    pooled = rows(climate.decade_trends(records, by_station=False), "decade", "avg_tmax_c", "avg_tmin_c",
                  "avg_rain_mm")
    assert per == pooled


def test_twelve_month_year_and_threshold(spark):
    # A made-up station with one complete year, one year missing a tmin, and
    # a decade whose mean maximum is exactly the band threshold.
    full = [f"2001 {m:2d} 14.5 {m}.0 0 10.0 100.0" for m in range(1, 13)]
    gap = [f"2002 {m:2d} 14.5 {'---' if m == 6 else '5.0'} 0 10.0 100.0" for m in range(1, 13)]
    lines = lines_frame(spark, file_rows("raw/a/b.txt", "\n".join(full + gap), dt.datetime(2025, 1, 1)))
    recs = current.current_monthly_records(lines)
    trend = climate.annual_temperature_trend(recs).collect()
    assert [(r["year"], r["avg_tmax_c"], r["avg_tmin_c"]) for r in trend] == [(2001, 14.5, 6.5)]
    assert climate.decade_tmax_bands(recs).first()["band"] == "warm"
    seasons = {r["month"]: r["season"] for r in climate.derive_season(recs).collect()}
    assert [seasons[m] for m in (12, 1, 3, 6, 9, 11)] == ["Winter", "Winter", "Spring", "Summer", "Autumn", "Autumn"]


def test_month_thirteen_is_autumn(spark):
    lines = lines_frame(spark, file_rows("raw/a/c.txt", "1999 13 1.0 1.0 1 1.0 1.0\n1999 0 1.0 1.0 1 1.0 1.0",
                                         dt.datetime(2025, 1, 1)))
    recs = current.current_monthly_records(lines)
    assert rows(climate.derive_season(recs), "month", "season") == [(0, "Autumn"), (13, "Autumn")]
    assert rows(climate.monthly_rainfall_profile(recs), "month", "month_name") == [(0, None), (13, None)]


def test_source_text_is_whole():
    assert TESTVILLE.count("\n") == 13


def test_record_gaps_and_anomalies(records):
    gaps = climate.station_record_gaps(records).first()
    assert (gaps["first_year"], gaps["first_month"], gaps["last_year"], gaps["last_month"]) == (1928, 12, 1930, 10)
    assert (gaps["n_months_expected"], gaps["n_months_present"], gaps["n_months_missing"]) == (23, 7, 16)
    jan = {r["year"]: r for r in climate.station_month_anomalies(records).where("month = 1").collect()}
    assert jan[1929]["tmax_c_norm"] == 6.0 and jan[1929]["tmax_c_anomaly"] == -2.0
    assert jan[1930]["rain_mm_anomaly"] == 35.0


def test_provisional_months(spark):
    got = [(r["year"], r["month"]) for r in current.provisional_months(station_lines(spark)).collect()]
    assert got == [(1930, 7)]


def test_registry_header_check(spark):
    from stationclimate.schema import STATION_REGISTRY

    # Made-up registry rows: one with padded blanks, one with a changed letter and a moved site.
    registry = spark.createDataFrame([("testvilledata.txt", " Testville ", 50.0, -1.0, 10.0),
                                      ("otherdata.txt", "Other", 0.0, 0.0, 0.0)], STATION_REGISTRY)
    row = current.registry_header_check(station_lines(spark), registry).first()
    assert (row["header_name"], row["header_latitude"], row["header_longitude"], row["header_elevation_m"]) == (
        "Testville", 50.0, -1.0, 10.0)
    assert row["name_matches"] and row["location_matches"]
    moved = spark.createDataFrame([("testvilledata.txt", "Testvílle", 50.1, -1.0, 10.0)], STATION_REGISTRY)
    row = current.registry_header_check(station_lines(spark), moved).first()
    assert not row["name_matches"] and not row["location_matches"]

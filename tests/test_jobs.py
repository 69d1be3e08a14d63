"""The writing jobs on small made-up inputs: loader, parser, exports, readers."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from stationclimate.operators import current, integrity, normalise, parsing
from stationclimate.plans import export, loader, parser, sql_suite
from stationclimate.schema import STATION_REGISTRY, VALUE_COLUMNS
from stationclimate.sources.clean_csv import read_clean_csv, typed_clean_csv
from stationclimate.sources.station_files import read_station_files
from stationclimate.sources.tables import TablesNotLoaded, open_station_tables
from station_rows import file_rows, lines_frame

A = "Made-up A\n2000 1 1.0 0.5 1 10.0 50.0\n2000 2 2.0 0.5* 2 20.0 60.0#\n2000 12 3.0 1.0 3 --- ---"
B = "Made-up B\n2001 6 20.0 10.0 0 5.0 200.0\nSite closed"


def _lines(spark):
    return lines_frame(spark, file_rows("raw/2025/01/01/000000/a.txt", A, dt.datetime(2025, 1, 1))
                       + file_rows("raw/2025/01/02/000000/b.txt", B, dt.datetime(2025, 1, 2))
                       + file_rows("raw/2025/01/02/000000/c.txt", B, dt.datetime(2025, 1, 2)))


def _registry(spark, names=("Station A", "Station B")):
    return spark.createDataFrame([("a.txt", names[0], 50.0, -1.0, 10.0), ("b.txt", names[1], None, None, None)],
                                 STATION_REGISTRY)


def test_loader_round_trip(spark, scratch):
    recs = current.current_monthly_records(_lines(spark))
    joined, report = loader.load_station_tables(spark, recs, _registry(spark), scratch)
    got = sorted((r["name"], r["year"], r["month"], r["season"], r["tmin_estimated"], r["rain_mm"])
                 for r in joined.collect())
    assert got == [("Station A", 2000, 1, "Winter", 0, 10.0), ("Station A", 2000, 2, "Winter", 1, 20.0),
                   ("Station A", 2000, 12, "Winter", 0, None), ("Station B", 2001, 6, "Summer", 0, 5.0)]
    assert (report.n_observations, report.min_year, report.max_year) == (4, 2000, 2001)
    assert [r[2:4] for r in report.latest] == [(2001, 6), (2000, 12), (2000, 2)]
    stored = open_station_tables(spark, scratch, views=False)
    assert all(r["n_violations"] == 0 for r in integrity.check_constraints(stored).collect())
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert {r["station"] for r in quarantined.collect()} == {"c.txt"}


def test_loader_refuses_bad_registry(spark, scratch):
    recs = current.current_monthly_records(_lines(spark))
    with pytest.raises(normalise.RegistryError):
        loader.load_station_tables(spark, recs, _registry(spark, ("Same", "Same")), scratch)
    assert os.listdir(scratch) == []
    with pytest.raises(TablesNotLoaded):
        open_station_tables(spark, scratch)


def test_constraint_counts(spark):
    loc = spark.createDataFrame([(1, "x", None, None, None), (1, "x", None, None, None), (None, None, None, None, None)],
                                "location_id long, name string, latitude double, longitude double, elevation_m double")
    dtm = spark.createDataFrame([(200001, 2000, 1, "Winter"), (200002, 2000, 1, None)],
                                "date_id long, year int, month int, season string")
    wm = spark.createDataFrame([(5, *([None] * 10))], "metric_id long, " + ", ".join(
        f"{c} {'double' if c.endswith(('_c', '_days', '_mm', '_hours')) else 'int'}" for c in VALUE_COLUMNS))
    obs = spark.createDataFrame([(1, 1, 200001, 5), (2, 1, 200001, 6), (3, 9, 999, None)],
                                "observation_id long, location_id long, date_id long, metric_id long")
    got = {(r["table_name"], r["rule"]): r["n_violations"] for r in integrity.check_constraints(
        {"locations": loc, "date_time": dtm, "weather_metrics": wm, "observations": obs}).collect()}
    assert got[("locations", "primary_key")] == 3
    assert got[("locations", "name_not_null")] == 1
    assert got[("locations", "name_unique")] == 2
    assert got[("date_time", "not_null")] == 1
    assert got[("date_time", "year_month_unique")] == 2
    assert got[("observations", "not_null")] == 1
    assert got[("observations", "location_date_unique")] == 2
    assert got[("observations", "location_fk")] == 1
    assert got[("observations", "date_fk")] == 1
    assert got[("observations", "metric_fk")] == 1
    assert got[("weather_metrics", "primary_key")] == 0
    assert len(got) == 13


def test_rank_rows_are_dense(spark):
    df = spark.range(0, 1000, 1, 7).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("key"))
    ranked = normalise.rank_rows(df, "key").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["rank"] == int(r["key"][1:]) + 1 for r in ranked)


def test_export_one_file_per_station(spark, scratch):
    recs = current.current_monthly_records(_lines(spark))
    back = export.export_clean_csv(spark, recs, scratch)
    files = glob.glob(f"{scratch}/*/*.csv")
    assert len(files) == 3
    with open(sorted(files)[0], encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.split(",")[:5] == ["station", "year", "month", "tmax_c", "tmax_estimated"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(r) for r in recs.select("station", "year", "month", *VALUE_COLUMNS).collect())


def test_clean_csv_reader_normalises_flags(spark, scratch):
    # A made-up export with odd flag spellings and a NaN measure.
    path = os.path.join(scratch, "x_clean.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("station,year,month,tmax_c,tmax_estimated,tmin_c,tmin_estimated,air_frost_days,"
                 "air_frost_estimated,rain_mm,rain_estimated,sun_hours,sun_estimated\n")
        fh.write("x,2000,1,nan,1,2.0,maybe,,True,3.5,FALSE,4.0,true\n")
    row = typed_clean_csv(read_clean_csv(spark, scratch)).first()
    assert (row["tmax_c"], row["tmax_estimated"], row["tmin_estimated"], row["air_frost_days"]) == (None, True, False, None)
    assert (row["rain_mm"], row["rain_estimated"], row["sun_estimated"]) == (3.5, False, True)


def test_parser_job(spark, scratch):
    out = parser.parse_station_files(_lines(spark), scratch)
    assert out.records.count() == 5
    assert len(glob.glob(f"{scratch}/clean_csv/*/*.csv")) == 3
    summary = {r["source"]: (r["n_records"], r["first_year"], r["last_year"])
               for r in spark.read.parquet(out.summary_path).collect()}
    assert summary["raw/2025/01/01/000000/a.txt"] == (3, 2000, 2000)
    headers_only = lines_frame(spark, file_rows("raw/x/h.txt", "Made-up\nheader only", dt.datetime(2025, 1, 1)))
    with pytest.raises(parser.NothingParsed):
        parser.parse_station_files(headers_only, os.path.join(scratch, "empty"))
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_station_file_reader(spark, scratch):
    # Made-up fetched files with CRLF endings, a tab-separated line and no final newline.
    folder = os.path.join(scratch, "raw", "2025", "03", "04", "050607")
    os.makedirs(folder)
    with open(os.path.join(folder, "t.txt"), "wb") as fh:
        fh.write(b"Made-up\r\n2000\t1\t1.0\t1.0\t1\t1.0\t1.0\r\n2000 2 1.0 1.0 1 1.0 1.0")
    lines = read_station_files(spark, scratch)
    got = sorted((r["source"], r["fetched_at"], r["line_no"], r["line"]) for r in lines.collect())
    assert [g[2:] for g in got] == [(1, "Made-up\r"), (2, "2000\t1\t1.0\t1.0\t1\t1.0\t1.0\r"),
                                    (3, "2000 2 1.0 1.0 1 1.0 1.0")]
    assert got[0][0] == "raw/2025/03/04/050607/t.txt"
    assert got[0][1] == dt.datetime(2025, 3, 4, 5, 6, 7)
    assert parsing.parsed_records(lines).count() == 2


def test_sql_suite_matches_dataframe_analysis(spark, scratch):
    recs = current.current_monthly_records(_lines(spark))
    loader.write_station_tables(spark, recs, _registry(spark), scratch)
    open_station_tables(spark, scratch)
    results = sql_suite.run_analysis_sql(spark)
    assert set(results) == {"avg_temp_by_month", "rainfall_by_season", "hottest_months", "frostiest_months",
                            "sunny_vs_cloudy", "decade_trends"}
    decades = sorted(tuple(r) for r in results["decade_trends"].collect())
    # Registered stations only: a.txt's three months and b.txt's one.
    assert decades == [(2000, 6.5, 3.0, 11.7)]
    assert sql_suite.stacked(results).count() == sum(df.count() for df in results.values())
    # The tables are joined once for all analyses, so none broadcasts measurements of its own.
    assert "Join" not in sql_suite.stacked(results)._jdf.queryExecution().executedPlan().toString()


def test_chart_series_job(spark, scratch):
    from stationclimate.plans import charts

    recs = current.current_monthly_records(_lines(spark))
    paths = charts.write_chart_series(recs, scratch)
    assert set(paths) == set(charts.SERIES)
    profile = spark.read.parquet(paths["monthly_rainfall_profile"]).collect()
    assert sorted((r["station"], r["month"], r["month_name"]) for r in profile)[:2] == [
        ("a.txt", 1, "Jan"), ("a.txt", 2, "Feb")]
    long = charts.long_form(charts.chart_series(recs))
    assert long.columns == charts.LONG_COLUMNS
    assert {r["series"] for r in long.collect()} == {"monthly_rainfall_profile", "decade_tmax_bands"}


def test_open_archive_tables(spark, sf001):
    from stationclimate import reports

    got = {r["table_name"]: (r["stored_as"], r["n_rows"]) for r in reports.open_station_tables(spark, sf001).collect()}
    assert set(got) == {"locations", "date_time", "weather_metrics", "observations"}
    assert got["weather_metrics"][0] == "legacy_metrics"
    assert spark.sql("SELECT COUNT(*) FROM observations").first()[0] == got["observations"][1]

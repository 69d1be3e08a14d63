"""Files delivered twice, fetches without data, odd CSV files and very large readings."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from stationclimate.functions.stats import exact_mean
from stationclimate.operators import csv_cells, current, parsing
from stationclimate.plans.incremental import IncrementalStationLoad
from stationclimate.schema import STATION_TEXT
from stationclimate.sources.clean_csv import HeaderMissing, read_clean_csv
from stationclimate.sources.tables import read_table

LINE = "2000 1 5.0 1.0 3 20.0 40.0"


def lines_of(spark, source, day, numbered):
    return spark.createDataFrame([(source, dt.datetime(2025, 1, day), n, text) for n, text in numbered], STATION_TEXT)


def test_copies_of_a_file_with_gaps_in_its_numbers(spark):
    once = lines_of(spark, "raw/1/a.txt", 1, [(2, "A"), (7, LINE)])
    lines = once.union(once).union(lines_of(spark, "raw/1/b.txt", 1, [(1, "B"), (2, LINE)]))
    assert parsing.scan_station_text(lines).count() == 4
    assert parsing.parsed_records(lines, distinct=True).count() == 2
    found = current.repeated_deliveries(lines).collect()
    assert [(r.source, r.n_copies, r.n_lines) for r in found] == [("raw/1/a.txt", 2, 2)]


def test_partly_repeated_file(spark):
    lines = lines_of(spark, "raw/1/a.txt", 1, [(1, "A"), (2, LINE), (4, "x"), (4, "x"), (4, "x"), (5, "y"), (5, "y")])
    found = current.repeated_deliveries(lines.union(lines_of(spark, "raw/1/b.txt", 1, [(1, "B")]))).collect()
    assert [(r.source, r.n_copies, r.n_lines) for r in found] == [("raw/1/a.txt", 3, 4)]


def test_latest_fetch_without_data_replaces_the_station(spark, scratch):
    full, bare = lines_of(spark, "raw/1/a.txt", 1, [(1, "A"), (2, LINE)]), lines_of(spark, "raw/2/a.txt", 2, [(1, "A")])
    for name, batches in {"late": (full, bare), "early": (bare, full)}.items():
        store = IncrementalStationLoad(spark, f"{scratch}/{name}")
        for batch in batches:
            store.run(batch)
        assert store.records().count() == current.current_monthly_records(full.union(bare)).count() == 0


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    Path(scratch, "a.csv").write_text("station,year,month,tmax_c,tmax_estimated\nA,2000,1,5.5,True\n")
    Path(scratch, "b.csv").write_text("tmax_estimated,month,tmax_c,year,station\n true ,2,6.5,2001,B\n")
    found = read_clean_csv(spark, scratch).orderBy("year").collect()
    assert [(r.station, r.year, r.month, r.tmax_c, r.tmax_estimated, r.rain_mm) for r in found] == [
        ("A", "2000", "1", "5.5", "True", None), ("B", "2001", "2", "6.5", " true ", None)]


def test_wide_csv_files_are_read_whole(spark, scratch):
    extra = [f"x{i}" for i in range(67)]
    Path(scratch, "a.csv").write_text(",".join([*extra, "rain_mm", "month", "year"]) + "\n" + ",".join(["0"] * 67 + ["7.5", "3", "1999"]) + "\n")
    found = read_clean_csv(spark, scratch, extra=("x66",)).collect()
    assert [(r.year, r.month, r.rain_mm, r.x66, r.station) for r in found] == [("1999", "3", "7.5", "0", None)]


def test_csv_files_without_a_header_are_refused(spark, scratch):
    Path(scratch, "a.csv").write_text("year,month\n2000,1\n")
    Path(scratch, "b.csv").write_text("2000,2\n")
    with pytest.raises(HeaderMissing, match="b.csv"):
        read_clean_csv(spark, scratch)


def test_flags_are_not_trimmed(spark):
    from stationclimate.schema import FLAG_NAMES
    texts = ["TRUE", "1", " true ", "1 ", None]
    cells = spark.createDataFrame([("x.csv", i, *[t] * len(FLAG_NAMES)) for i, t in enumerate(texts)],
                                  "csv_file string, line_no int, " + ", ".join(f"{f} string" for f in FLAG_NAMES))
    assert [r[2] for r in csv_cells.normalise_flags(cells).orderBy("line_no").collect()] == [1, 1, 0, 0, 0]


def test_very_large_readings_count(spark):
    assert spark.createDataFrame([(3e12,), (1e12,)], "x double").select(exact_mean("x")).first()[0] == 2e12


def test_added_files_are_seen(spark, scratch):
    path = f"{scratch}/station_text.parquet"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    for day in (1, 2):
        lines_of(spark, f"raw/{day}/a.txt", day, [(1, LINE)]).write.mode("append").parquet(path)
        assert read_table(spark, scratch, "station_text").count() == day
    spark.conf.unset("spark.sql.files.maxPartitionBytes")

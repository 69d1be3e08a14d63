"""Clean CSV exports: what lies in the folder and how it is read back."""

from __future__ import annotations

import os

import pytest

from stationclimate.plans.export import export_clean_csv
from stationclimate.schema import RECORD_VALUES
from stationclimate.sources.clean_csv import read_written_csv


def _records(spark):
    # Made-up readings of two stations.
    schema = "station string, year int, month int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RECORD_VALUES.fields)
    values = (1.5, True, None, False, 0.0, False, 12.25, False, None, False)
    return spark.createDataFrame([(s, 1990, m, *values) for s in ("a, bdata.txt", "cdata.txt") for m in (1, 2)], schema)


def test_export_holds_one_file_per_station_and_reads_each_once(spark, scratch):
    records = _records(spark)
    back = export_clean_csv(spark, records, f"{scratch}/out")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, records.collect()))
    files = [name for folder, _, names in os.walk(f"{scratch}/out") if "file_key=" in folder for name in names]
    assert len(files) == 2 and all(name.endswith(".csv") for name in files)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan csv") == 1 and "Join" not in plan


def test_written_files_with_another_header_are_refused(spark, scratch):
    _records(spark).select("year", "month", "station").write.option("header", True).csv(f"{scratch}/other")
    with pytest.raises(Exception, match="header"):
        read_written_csv(spark, f"{scratch}/other").collect()

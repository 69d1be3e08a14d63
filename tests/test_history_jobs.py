"""Record history, archive repair, CSV loads and the combined history against plain versions."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from stationclimate import reports
from stationclimate.operators import csv_cells
from stationclimate.operators.integrity import check_constraints
from stationclimate.plans.loader import ConstraintViolation, load_csv_exports
from stationclimate.plans.repair import repair_archive
from stationclimate.schema import NORMALISED_TABLES, VALUE_COLUMNS
from stationclimate.sources.tables import open_station_tables, read_table


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_open_versions_are_the_current_records(spark, request, root):
    folder = request.getfixturevalue(root)
    columns = ["station", "year", "month", *VALUE_COLUMNS]
    still = reports.record_history(spark, folder).where("valid_to is null").select(*columns)
    assert sorted(map(str, still.collect())) == sorted(map(str, reports.records(spark, folder).select(*columns).collect()))


def plain_repair(t):
    """Ids of removed rows with their reasons, found one step after the other."""
    gone, seen = {}, {}
    for table, keys, reason in (("locations", ("name",), "name_repeated"), ("date_time", ("year", "month"), "month_repeated")):
        for r in sorted(t[table], key=lambda r: r[0]):
            key = (table, *(r[k] for k in keys))
            if None not in key and seen.setdefault(key, r[0]) != r[0]:
                gone[table, r[0]] = reason
    left = {table: {r[0] for r in t[table]} - {i for name, i in gone if name == table} for table in ("locations", "date_time", "weather_metrics")}
    pairs = set()
    for r in sorted(t["observations"], key=lambda r: r.observation_id):
        reason = ("location_missing" if r.location_id not in left["locations"] else "date_missing" if r.date_id not in left["date_time"]
                  else "metric_missing" if r.metric_id not in left["weather_metrics"] else "observation_repeated" if (r.location_id, r.date_id) in pairs else None)
        if reason:
            gone["observations", r.observation_id] = reason
        else:
            pairs.add((r.location_id, r.date_id))
    return gone


def broken_tables(spark):
    """A made-up archive that breaks every rule, partly only after an earlier step."""
    rows = {
        "locations": [(1, "A", None, None, None), (2, "B", 1.0, 1.0, 1.0), (3, "A", None, None, None), (4, "a", None, None, None)],
        "date_time": [(1, 2000, 1, "Winter"), (2, 2000, 1, "Winter"), (3, 2000, 2, "Winter"), (9, 2000, 1, "Winter")],
        "weather_metrics": [(i, *[1.0, 0] * 5) for i in (1, 2, 3, 4, 8)],
        "observations": [(1, 3, 1, 1), (2, 1, 1, 2), (3, 1, 1, 3), (4, 1, 2, 4), (5, 2, 3, 7), (6, 2, 3, 4), (7, 9, 9, 9), (8, 2, 3, 8)],
    }
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in NORMALISED_TABLES.items()}


@pytest.mark.parametrize("root", [None, "sf001", "odd"])
def test_repair(spark, request, scratch, root):
    tables = broken_tables(spark) if root is None else reports.archive_tables(spark, request.getfixturevalue(root))
    before = {name: df.collect() for name, df in tables.items()}
    removed = {(r.table_name, r.id): r.reason for r in repair_archive(tables, f"{scratch}/out").collect()}
    assert removed == plain_repair(before) and removed
    stored = open_station_tables(spark, f"{scratch}/out", views=False)
    assert check_constraints(stored).where("n_violations > 0").collect() == []
    for name, df in stored.items():
        assert sorted(map(str, df.collect())) == sorted(str(r) for r in before[name] if (name, r[0]) not in removed)


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_combined_history(spark, request, root):
    folder = request.getfixturevalue(root)
    key = lambda name: re.sub("[ \t_]", "", name.lower())
    tables = reports.archive_tables(spark, folder)
    names = {r.location_id: r.name for r in tables["locations"].collect()}
    dates = {r.date_id: (r.year, r.month) for r in tables["date_time"].collect()}
    metrics = {r.metric_id: tuple(r)[1:] for r in tables["weather_metrics"].collect()}
    values = lambda r: tuple(r[c] for c in VALUE_COLUMNS)
    rows = [(re.sub(r"data\.txt\Z", "", key(r.station)), r.year, r.month, (2, r.station, 0), values(r)) for r in reports.records(spark, folder).collect()]
    rows += [(key(r.station), r.year, r.month, (1, r.csv_file, r.line_no), values(r))
             for r in csv_cells.import_clean_csv(read_table(spark, folder, "monthly_csv")).collect()]
    rows += [(key(names[r.location_id]), *dates[r.date_id], (0, "", r.observation_id),
              tuple(v if i % 2 == 0 else v == 1 for i, v in enumerate(metrics[r.metric_id])))
             for r in tables["observations"].collect() if r.location_id in names and r.date_id in dates and r.metric_id in metrics]
    best, stores = {}, {}
    for k, y, m, rank, v in rows:
        stores.setdefault((k, y, m), set()).add(rank[0])
        best[k, y, m] = max(best.get((k, y, m), ((-1,), None)), (rank, v), key=lambda x: x[0])
    want = {k: (["archive", "exports", "files"][rank[0]], len(stores[k]), *v) for k, (rank, v) in best.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in reports.combined_station_history(spark, folder).collect()} == want


def test_csv_load_reads_headers_and_refuses_repeats(spark, scratch):
    folder = Path(scratch, "in")
    folder.mkdir()
    (folder / "North_Hill_clean.csv").write_text("year,month,tmax_c,tmax_estimated\n2000,1,5.5,TRUE\n2000,7,nan,yes\n")
    (folder / "South_clean.csv").write_text("tmax_estimated,month,tmax_c,year\n1,12,x,1999\n")
    joined, report = load_csv_exports(spark, str(folder), f"{scratch}/out")
    found = sorted((r.name, r.year, r.month, r.season, r.tmax_c, r.tmax_estimated, r.rain_mm) for r in joined.collect())
    assert found == [("North_Hill", 2000, 1, "Winter", 5.5, 1, None), ("North_Hill", 2000, 7, "Summer", None, 0, None),
                     ("South", 1999, 12, "Winter", None, 1, None)]
    assert (report.n_observations, report.min_year, report.max_year, len(report.latest)) == (3, 1999, 2000, 3)
    (folder / "South_clean.csv").write_text("year,month\n2000,1\n2000,01\n")
    with pytest.raises(ConstraintViolation):
        load_csv_exports(spark, str(folder), f"{scratch}/none")
    assert not Path(scratch, "none").exists()
